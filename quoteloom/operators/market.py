"""Market analytics over stored ticks: order costs, series that move together, and zones compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.time import to_store_time, truncate_wall
from quoteloom.schema import ASK_PRICES, ASK_VOLUMES
from quoteloom.session import pin

SERIES = ["symbol", "exchange"]
#: Returns that differ by less are one value; they have no correlation.
SAME_RETURN = 1e-12
#: Returns that are compared with one series at a time.
_CELLS = 200_000


def positive(c: str) -> Column:
    """Whether a measure is finite and above 0 (null and NaN are not)."""
    return F.coalesce((F.col(c) > 0) & (F.col(c) < F.lit(float("inf"))), F.lit(False))


def order_costs(ticks: DataFrame, sizes: list[float]) -> DataFrame:
    """Per series and order size: how many books fill a market buy order, and what it costs against their middle.

    An order takes the ask levels from the best one down, each up to its volume.
    Every tick with a bid and an ask is a book.  The sizes are columns of one pass
    over the ticks, so each tick is read once.
    """
    books = ticks.where(positive("bid_price_1") & positive("bid_volume_1") & positive("ask_price_1") & positive("ask_volume_1"))
    mid = (F.col("bid_price_1") + F.col("ask_price_1")) / 2
    levels = [(F.when(positive(p) & positive(v), F.col(v)).otherwise(0.0), F.coalesce(p, F.lit(0.0)), p) for p, v in zip(ASK_PRICES, ASK_VOLUMES, strict=True)]

    def cost(size: float) -> Column:
        left, paid = F.lit(float(size)), F.lit(0.0)
        for volume, price, name in levels:
            taken = F.least(volume, left)
            paid, left = paid + F.when(positive(name), taken * price).otherwise(0.0), left - taken
        return F.when(left <= 0, (paid / size - mid) / mid)

    priced = books.select(*SERIES, *[cost(size).alias(f"_{i}") for i, size in enumerate(sizes)])
    stats = [F.struct(F.lit(float(s)).alias("size"), F.count(f"_{i}").alias("filled"), F.avg(f"_{i}").alias("mean_cost"), F.max(f"_{i}").alias("max_cost")) for i, s in enumerate(sizes)]
    found = priced.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("books"), F.array(*stats).alias("_sizes"))
    return found.select(*SERIES, "books", F.inline("_sizes")).select(*SERIES, "size", "books", "filled", "mean_cost", "max_cost")


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Logarithm of each series' last price of an hour over that of the hour before; none if either has no tick."""
    last = F.max(F.struct("datetime", "last_price"))["last_price"].alias("close")
    closes = ticks.where(positive("last_price")).groupBy(*SERIES, truncate_wall("datetime", "hour").alias("hour")).agg(last)
    before = Window.partitionBy(*SERIES).orderBy("hour")
    follows = F.lag("hour").over(before) + F.expr("INTERVAL 1 HOUR") == F.col("hour")
    return closes.withColumn("ret", F.when(follows, F.log(F.col("close") / F.lag("close").over(before)))).where("ret IS NOT NULL").drop("close")


def correlations(returns: DataFrame, min_hours: int, per_block: int = 256) -> DataFrame:
    """Pearson's correlation of every pair of series over the hours in which both have a return.

    The series are dealt into blocks of about ``per_block``, and every two blocks are
    compared in one group.  So each return is sent once per block and not once per
    series, and no row is made for a pair and hour.
    """
    hour = F.datediff(F.to_date("hour"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("hour")
    series = pin(returns.groupBy(*SERIES).agg(F.collect_list(hour).alias("hours"), F.collect_list("ret").alias("rets")))
    blocks = max(1, -(-series.count() // per_block))
    dealt = series.withColumn("block", F.pmod(F.xxhash64(*SERIES), F.lit(blocks)).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    groups = met.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    schema = ", ".join(f"{c}_{s} string" for s in "ab" for c in SERIES) + ", hours long, correlation double"
    return groups.applyInArrow(lambda key, rows: _correlate_blocks(key, rows, min_hours), schema)


def _correlate_blocks(key: tuple, rows: pa.Table, min_hours: int) -> pa.Table:
    """Correlate each series of the lower block with those of the higher one, or within one block with those after it."""
    names = list(zip(*(rows[c].to_pylist() for c in SERIES)))
    order = sorted(range(len(names)), key=lambda i: [(c is not None, c) for c in names[i]])
    block = rows["block"].to_numpy()[order]
    names = [names[i] for i in order]
    hours = [np.asarray(rows["hours"][i].values) for i in order]
    known = np.unique(np.concatenate(hours))
    returns = np.full((len(order), len(known)), np.nan)
    for line, (at, i) in enumerate(zip(hours, order)):
        returns[line, np.searchsorted(known, at)] = np.asarray(rows["rets"][i].values)
    low, high = (k.as_py() for k in key)
    found: list[tuple] = []
    for i in np.flatnonzero(block == low):
        others = np.flatnonzero(block == high)
        others = others[others > i] if low == high else others
        at = ~np.isnan(returns[i])
        size = max(1, _CELLS // max(1, at.sum()))
        for part in (others[k : k + size] for k in range(0, len(others), size)):
            common, values = _pearson(returns[i, at], returns[np.ix_(part, at)])
            found += [(*names[min(i, j)], *names[max(i, j)], int(n), None if np.isnan(r) else float(r))
                      for j, n, r in zip(part, common, values) if n >= max(1, min_hours)]
    columns = [f"{c}_{s}" for s in "ab" for c in SERIES] + ["hours", "correlation"]
    types = [pa.string()] * 4 + [pa.int64(), pa.float64()]
    return pa.table([pa.array(v, t) for v, t in zip(zip(*found) if found else [()] * 6, types)], names=columns)


def _pearson(one: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common values (not NaN) of ``one`` with each line of ``many``, and their correlation; NaN where either is flat."""
    both = ~np.isnan(many)
    n = both.sum(axis=1)
    flat, off = np.zeros(len(many), bool), []
    for side in (np.broadcast_to(one, many.shape), many):
        spread = np.max(side, axis=1, where=both, initial=-np.inf) - np.min(side, axis=1, where=both, initial=np.inf)
        flat |= spread < SAME_RETURN
        mean = np.sum(side, axis=1, where=both) / np.maximum(n, 1)
        off.append(np.where(both, side - mean[:, None], 0.0))
    dot = lambda x, y: np.einsum("ij,ij->i", x, y)
    with np.errstate(all="ignore"):
        value = dot(*off) / np.sqrt(dot(off[0], off[0]) * dot(off[1], off[1]))
    return n, np.where(flat, np.nan, value)


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Each series' last price on every calendar day from its first tick to the last day of all.

    A day without a tick has the close of the day before.  Of ticks at one time
    the highest price counts.
    """
    last = F.max(F.struct("datetime", "last_price"))["last_price"].alias("close")
    traded = pin(ticks.where(positive("last_price")).groupBy(*SERIES, F.to_date("datetime").alias("day")).agg(last))
    end = F.lit(traded.agg(F.max("day")).first()[0]).cast("date")
    following = F.lead("day").over(Window.partitionBy(*SERIES).orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), end)
    return traded.withColumn("_until", until).select(*SERIES, F.explode(F.sequence("day", "_until")).alias("day"), "close")


def momentum_portfolio(closes: DataFrame, top: int, lookback: int) -> DataFrame:
    """Per day, what holding the ``top`` series that rose most gained against holding all.

    A series is ranked by how its close the day before compares with that of
    ``lookback`` days earlier, so a day's picks are known before it starts; equal
    ones go by name.  ``equity`` is the product of all ``growth`` so far; it alone
    is computed in one task, over a row for each day.
    """
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    before = F.lag("close").over(by_day)
    scored = closes.select(
        *SERIES, "day", (F.col("close") / before).alias("growth"), (before / F.lag("close", 1 + lookback).over(by_day)).alias("score")
    ).where("score IS NOT NULL")
    market = scored.groupBy("day").agg(F.avg("growth").alias("market"))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), *SERIES))
    held = scored.withColumn("place", place).where(F.col("place") <= top).groupBy("day").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat_ws(".", *SERIES).alias("name"))))["name"].alias("picks"), F.avg("growth").alias("growth")
    )
    equity = F.product("growth").over(Window.orderBy("day")).alias("equity")
    return held.join(market, "day").select("day", "picks", "growth", "market", equity)


def zone_losses(accepted: DataFrame, zones: list[str]) -> DataFrame:
    """Per zone, what a store in it would keep and lose of ``accepted`` feed rows, saved into an empty store.

    ``lost_rows``: rows not stored whose instant no stored row of the series has.
    ``mixed_keys``: stored keys whose rows happened at different instants.
    """
    places = F.inline(F.array(*[F.struct(F.lit(z).alias("zone"), to_store_time("datetime", z).alias("store_time")) for z in zones]))
    rows = accepted.select(*SERIES, "datetime", "batch_id", places)
    counted = rows.groupBy("zone", *SERIES, "store_time", "datetime", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    key, moment = Window.partitionBy("zone", *SERIES, "store_time"), Window.partitionBy("zone", *SERIES, "datetime")
    saved = counted.withColumn("stored", F.col("batch_id") == F.min("batch_id").over(key))
    kept = F.when(F.col("stored"), F.col("datetime"))
    marked = saved.withColumn("known", F.max("stored").over(moment)).withColumn("mixed", F.min(kept).over(key) < F.max(kept).over(key))
    keys = marked.groupBy("zone", *SERIES, "store_time").agg(
        F.sum(F.when(F.col("stored"), F.col("n")).otherwise(0)).alias("stored"), F.sum(F.when(F.col("stored"), 0).otherwise(F.col("n"))).alias("skipped"),
        F.sum(F.when(F.col("known"), 0).otherwise(F.col("n"))).alias("lost"), F.max("mixed").alias("mixed"),
    )
    return keys.groupBy("zone").agg(
        F.sum("stored").alias("stored_rows"), F.sum("skipped").alias("skipped_rows"), F.sum("lost").alias("lost_rows"), F.count_if("mixed").alias("mixed_keys")
    )
