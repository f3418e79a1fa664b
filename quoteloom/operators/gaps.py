"""Gaps between consecutive distinct times of each series.

A plain ``lag`` over a window partitioned by series would put a whole busy
series into one task.  Instead, times are split into fixed time buckets per
series: ``lag`` runs inside each (series, bucket), and the first time of each
bucket is paired with the last time of the series' previous non-empty bucket,
found by a window over the much smaller per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.time import wall_micros
from quoteloom.session import bounded_broadcast


def consecutive_times(rows: DataFrame, group: list[str], bucket_micros) -> DataFrame:
    """Every pair (``prev``, ``datetime``) of consecutive distinct times per group.

    ``bucket_micros`` is a column or number giving each row's bucket width.
    """
    keyed = rows.select(*group, "datetime").withColumn(
        "_b", F.floor(wall_micros("datetime") / bucket_micros).cast("long")
    )
    distinct = keyed.repartition(*group, "_b").dropDuplicates([*group, "_b", "datetime"])
    within = Window.partitionBy(*group, "_b").orderBy("datetime")
    paired = distinct.withColumn("prev", F.lag("datetime").over(within))

    per_bucket = distinct.groupBy(*group, "_b").agg(F.max("datetime").alias("_last"))
    across = Window.partitionBy(*group).orderBy("_b")
    carried = per_bucket.withColumn("_prev_last", F.lag("_last").over(across)).drop("_last")

    inner = paired.where(F.col("prev").isNotNull()).select(*group, "prev", "datetime")
    edges = (
        paired.where(F.col("prev").isNull())
        .join(carried, [*group, "_b"])
        .where(F.col("_prev_last").isNotNull())
        .select(*group, F.col("_prev_last").alias("prev"), "datetime")
    )
    return inner.unionByName(edges)


def bar_gaps(bars: DataFrame, interval_codes: DataFrame, periods_per_bucket: int = 1024) -> DataFrame:
    """Holes in each bar series: consecutive bars more than one period apart.

    ``missing`` is the number of whole periods strictly between them.  Series
    whose interval has no period in ``interval_codes`` are skipped.
    """
    periods = interval_codes.select(F.col("code").alias("interval"), F.col("seconds").alias("_period"))
    series = ["symbol", "exchange", "interval"]
    rows = bars.join(bounded_broadcast(periods), "interval")
    width = F.col("_period") * F.lit(1_000_000 * periods_per_bucket)
    pairs = consecutive_times(rows.select(*series, "datetime", "_period"), [*series, "_period"], width)
    diff = wall_micros("datetime") - wall_micros("prev")
    period = F.col("_period") * F.lit(1_000_000)
    return pairs.where(diff > period).select(
        *series,
        F.col("prev").alias("gap_start"),
        F.col("datetime").alias("gap_end"),
        (F.ceil(diff / period) - 1).cast("long").alias("missing"),
    )


def tick_gaps(ticks: DataFrame, max_silence_seconds: float = 300, bucket_seconds: int = 3600) -> DataFrame:
    """Silent stretches: consecutive distinct tick times more than the threshold apart."""
    series = ["symbol", "exchange"]
    pairs = consecutive_times(ticks, series, F.lit(bucket_seconds * 1_000_000))
    seconds = (wall_micros("datetime") - wall_micros("prev")) / F.lit(1_000_000.0)
    return pairs.where(seconds > F.lit(float(max_silence_seconds))).select(
        *series,
        F.col("prev").alias("gap_start"),
        F.col("datetime").alias("gap_end"),
        seconds.alias("seconds"),
    )
