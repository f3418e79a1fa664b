"""Backtest of a moving-average crossover on every bar series.

A window over a whole series would put a busy series into one task.  Closes
are therefore numbered first (running totals over the days of a series plus a
number within the day), and the moving averages run over slices of equal row
count.  Each slice also receives the closes just before it that its first
averages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.schema import BAR

#: Fast and slow window lengths, in closes.
WINDOW_PAIRS = ((5, 20), (10, 30), (20, 60))

#: Averages closer than this share of the slow one count as equal.
TOLERANCE = 1e-10


def numbered_closes(bars: DataFrame) -> DataFrame:
    """One usable close per series and time (the largest, if several), numbered from 1 in time order."""
    series = list(BAR.series)
    usable = (F.col("close_price") > 0) & (F.col("close_price") < float("inf"))
    closes = bars.where(usable).groupBy(*series, "datetime").agg(F.max("close_price").alias("close"))
    closes = closes.withColumn("_day", F.to_date("datetime"))
    earlier = Window.partitionBy(*series).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = closes.groupBy(*series, "_day").agg(F.count(F.lit(1)).alias("_rows")).select(
        *series, "_day", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy(*series, "_day").orderBy("datetime"))
    return closes.join(days, [*series, "_day"]).select(*series, "close", (F.col("_before") + within).alias("n"))


def crossover_grid(bars: DataFrame, pairs=WINDOW_PAIRS, slice_rows: int = 50_000) -> DataFrame:
    """Growth and trades per series and (fast, slow) pair.

    The position after a close is 1 while the fast average lies above the slow
    one, and earns the change to the next close.  Series with no more closes
    than the slow window do not appear; a series never held has growth 1.
    """
    series = list(BAR.series)
    reach = max(slow for _, slow in pairs)
    at = F.col("n") - 1
    home = F.floor(at / slice_rows)
    last = F.floor((at + reach) / slice_rows)
    sliced = numbered_closes(bars).select("*", home.alias("_home"), F.explode(F.sequence(home, last)).alias("_slice"))
    order = Window.partitionBy(*series, "_slice").orderBy("n")

    def mean(length: int):
        return F.avg("close").over(order.rowsBetween(1 - length, 0))

    above = {
        f"_above_{i}": F.when(F.col("n") >= slow, mean(fast) - mean(slow) > TOLERANCE * mean(slow)).otherwise(False)
        for i, (fast, slow) in enumerate(pairs)
    }
    held = {f"_held_{i}": F.lag(f"_above_{i}", 1, False).over(order) for i in range(len(pairs))}
    change = {"_change": F.col("close") / F.lag("close").over(order)}
    rows = sliced.withColumns(above).withColumns(held | change).where(F.col("_slice") == F.col("_home"))
    results = [
        F.struct(
            F.lit(fast).alias("fast"), F.lit(slow).alias("slow"), F.count(F.lit(1)).alias("bars"),
            F.count_if(f"_held_{i}").alias("held_bars"),
            F.count_if(F.col(f"_held_{i}") != F.col(f"_above_{i}")).alias("trades"),
            F.coalesce(F.product(F.when(F.col(f"_held_{i}"), F.col("_change"))), F.lit(1.0)).alias("growth"),
        )
        for i, (fast, slow) in enumerate(pairs)
    ]
    return rows.groupBy(*series).agg(F.array(*results).alias("_grid")).select(*series, F.inline("_grid")).where("bars > slow")
