"""Data-quality reports over feeds and stored rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.time import to_store_time, wall_micros
from quoteloom.schema import ASK_PRICES, BID_PRICES, Kind


def _valid(*cols: str) -> Column:
    """All values present and not NaN."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(c) for c in cols])


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def book_problem() -> Column:
    """First failing check of a tick's five-level book, or null.

    A level is present when its price is non-null and above 0.  ``crossed``:
    best bid at or above best ask; ``bid_order``: present bids do not strictly
    fall from level 1 to 5; ``ask_order``: present asks do not strictly rise.
    Comparing every pair of present levels is the same as checking the
    sequence of present levels, and stays one generated expression.
    """
    def present(c):
        return F.col(c).isNotNull() & (F.col(c) > 0)

    def ordered(prices, falling):
        pairs = []
        for i in range(len(prices)):
            for j in range(i + 1, len(prices)):
                a, b = prices[i], prices[j]
                ok = (F.col(a) > F.col(b)) if falling else (F.col(a) < F.col(b))
                pairs.append(~(present(a) & present(b)) | ok)
        return _all(pairs)

    crossed = present("bid_price_1") & present("ask_price_1") & (F.col("bid_price_1") >= F.col("ask_price_1"))
    return (
        F.when(crossed, F.lit("crossed"))
        .when(~ordered(BID_PRICES, True), F.lit("bid_order"))
        .when(~ordered(ASK_PRICES, False), F.lit("ask_order"))
    )


def ohlc_problem() -> Column:
    """First check a bar fails, on present non-NaN values, or null."""
    def outside(c):
        below = F.when(_valid(c, "low_price"), F.col(c) < F.col("low_price")).otherwise(False)
        above = F.when(_valid(c, "high_price"), F.col(c) > F.col("high_price")).otherwise(False)
        return below | above

    high_below_low = F.when(_valid("high_price", "low_price"),
                            F.col("high_price") < F.col("low_price")).otherwise(False)
    negative = F.when(_valid("volume"), F.col("volume") < 0).otherwise(False)
    return (
        F.when(high_below_low, F.lit("high_below_low"))
        .when(outside("open_price"), F.lit("open_outside"))
        .when(outside("close_price"), F.lit("close_outside"))
        .when(negative, F.lit("negative_volume"))
    )


def duplicate_keys(stored: DataFrame, kind: Kind) -> DataFrame:
    """Keys held by two or more rows: ``copies`` and distinct ``versions``.

    Repeated keys are found first from the key columns alone, so only their
    few rows are shuffled whole to count distinct versions (nulls and NaN
    group together).
    """
    key = kind.key
    repeated = (
        stored.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )
    candidates = stored.join(repeated.select(*key), key, "left_semi")
    versions = (
        candidates.groupBy(*kind.column_names).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key).agg(F.count(F.lit(1)).alias("versions"))
    )
    return repeated.join(versions, key).select(*kind.series, "datetime", "copies", "versions")


def ignored_corrections(rows: DataFrame, stored_before: DataFrame, kind: Kind) -> DataFrame:
    """Skipped feed rows whose measures differ from every row stored under their key.

    ``rows`` are resolved feed rows (``batch_id``, store columns, ``stored``);
    ``stored_before`` is the store before the save.  A row skipped because its
    key was already stored is compared with the rows stored under that key
    when its batch arrived: the store's rows when the key was there before,
    else the rows of the earlier batch that stored it.  Nulls agree with
    nulls and NaN with NaN.  Over a partitioned store, the key semi-join lets
    dynamic partition pruning skip series without skipped rows.
    """
    key = kind.key
    skipped = rows.where(~F.col("stored"))
    keys = skipped.select(*key).distinct()
    versions = stored_before.select(*key, *kind.measures).join(keys, key, "left_semi").unionByName(
        rows.where("stored").select(*key, *kind.measures)
    )
    cond = [skipped[c] == versions[c] for c in key] + [
        skipped[m].eqNullSafe(versions[m]) for m in kind.measures
    ]
    return skipped.join(versions, cond, "left_anti").select("batch_id", *kind.column_names)


def late_rows(rows: DataFrame, stored_before: DataFrame, kind: Kind) -> DataFrame:
    """Per series: stored feed rows older than the newest row stored before their batch.

    ``before_start`` rows lie below every earlier stored row of the series.
    Works on one row per (series, batch): a window over those small summaries
    carries the running first/last time forward, then rows are compared.
    """
    series = list(kind.series)
    new = rows.where("stored")
    hist = stored_before.join(new.select(*series).distinct(), series, "left_semi").groupBy(*series).agg(
        F.min("datetime").alias("_h_lo"), F.max("datetime").alias("_h_hi")
    )
    per_batch = new.groupBy(*series, "batch_id").agg(
        F.min("datetime").alias("_b_lo"), F.max("datetime").alias("_b_hi")
    )
    earlier = Window.partitionBy(*series).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        per_batch.join(hist, series, "left")
        .withColumn("_p_lo", F.least("_h_lo", F.min("_b_lo").over(earlier)))
        .withColumn("_p_hi", F.greatest("_h_hi", F.max("_b_hi").over(earlier)))
        .select(*series, "batch_id", "_p_lo", "_p_hi")
    )
    flagged = new.join(prior, [*series, "batch_id"]).where(F.col("datetime") < F.col("_p_hi"))
    return flagged.groupBy(*series).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count(F.when(F.col("datetime") < F.col("_p_lo"), 1)).alias("before_start_rows"),
        F.min("datetime").alias("earliest"),
    )


def batch_report(checked: DataFrame, resolved: DataFrame, kind: Kind) -> DataFrame:
    """Per feed batch: rows, accepted, stored and skipped rows, series and latest arrival."""
    series_value = F.struct(*[F.col(c) for c in kind.series])
    base = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("accepted").alias("accepted"),
        F.count_distinct(series_value).alias("series"),
        F.max("received_at").alias("received_at"),
    )
    outcome = resolved.groupBy("batch_id").agg(
        F.count(F.when(F.col("stored"), 1)).alias("stored_rows"),
        F.count(F.when(~F.col("stored"), 1)).alias("skipped_rows"),
    )
    return base.join(outcome, "batch_id", "left").select(
        F.lit(kind.name).alias("kind"),
        "batch_id", "rows", "accepted",
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce("skipped_rows", F.lit(0)).cast("long").alias("skipped_rows"),
        "series", "received_at",
    )


def series_health(kind: Kind, stored: DataFrame, drift: DataFrame, duplicates: DataFrame, gaps: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per series of any of the given reports or of ``stored``: its overview status and how many rows each report has.

    Every source is reduced to counts per series before they meet in one
    aggregate, where null keys of rejected rows are a value like any other.
    """
    reports = {"duplicate_keys": duplicates, "gaps": gaps, "quarantined_rows": rejected}
    keys = [F.col(c) if c in kind.series else F.lit(None).cast("string").alias(c) for c in ("symbol", "exchange", "interval")]
    status = F.lit(None).cast("string").alias("overview_drift")
    none = [F.lit(0).cast("long").alias(c) for c in reports]
    parts = [stored.select(*keys).distinct().select("*", status, *none), drift.select(*keys, F.col("status").alias("overview_drift"), *none)]
    for name, report in reports.items():
        counted = report.groupBy(*kind.series).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counted.select(*keys, status, *[F.col("_n").alias(c) if c == name else F.lit(0).cast("long").alias(c) for c in reports]))
    return reduce(DataFrame.unionByName, parts).groupBy(F.lit(kind.name).alias("kind"), "symbol", "exchange", "interval").agg(
        F.max("overview_drift").alias("overview_drift"), *[F.sum(c).alias(c) for c in reports]
    )


def reconcile_minutes(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each one-minute bar with the priced ticks of its 60 seconds, and whether any lies outside its low and high.

    Bars and ticks meet on (series, clock minute); a bar that does not start on
    a full minute looks into both minutes that it covers.  Equal bars are
    compared once and given back as often as they are stored.
    """
    minute = lambda c: F.floor(c / F.lit(60_000_000)).cast("long")
    bar = ["symbol", "exchange", "datetime", "low_price", "high_price"]
    start = wall_micros("datetime")
    spans = (
        bars.where("interval = '1m'").groupBy(*bar).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
        .select("*", start.alias("_from"), F.explode(F.sequence(minute(start), minute(start + 59_999_999))).alias("_minute"))
    )
    prices = ticks.where(_valid("last_price")).select(
        "symbol", "exchange", "last_price", wall_micros("datetime").alias("_at"), minute(wall_micros("datetime")).alias("_minute")
    )
    t, b = prices.alias("t"), spans.alias("b")
    same = [F.col(f"t.{c}") == F.col(f"b.{c}") for c in ("symbol", "exchange", "_minute")]
    met = b.join(t, _all([*same, F.col("_at") >= F.col("_from"), F.col("_at") < F.col("_from") + 60_000_000]), "left")
    beyond = (_valid("low_price") & (F.col("last_price") < F.col("low_price"))) | (_valid("high_price") & (F.col("last_price") > F.col("high_price")))
    found = met.groupBy(*[F.col(f"b.{c}") for c in bar], "_copies").agg(
        F.count("last_price").alias("ticks"), F.min("last_price").alias("tick_low"), F.max("last_price").alias("tick_high"),
        F.count(F.when(beyond, 1)).alias("outside"),
    )
    verdict = F.when(F.col("ticks") == 0, "no_ticks").when(F.col("outside") > 0, "contradicted").otherwise("confirmed")
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(
        *bar, "ticks", "tick_low", "tick_high", "outside", verdict.alias("verdict")
    )


def repeated_hour_collisions(feed: DataFrame, db_tz: str) -> DataFrame:
    """Store keys that two or more distinct instants map to in ``db_tz``.

    Happens only in the repeated clock hour when daylight saving ends.
    """
    rows = feed.select("symbol", "exchange", "datetime", to_store_time("datetime", db_tz).alias("store_time"))
    per_instant = rows.groupBy("symbol", "exchange", "store_time", F.unix_micros("datetime").alias("_i")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_instant.groupBy("symbol", "exchange", "store_time")
        .agg(F.count(F.lit(1)).alias("instants"), F.sum("_n").cast("long").alias("rows"))
        .where(F.col("instants") >= 2)
    )
