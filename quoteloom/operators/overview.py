"""The per-series overview: priced-row count, first and last store time.

Listings read the overview instead of the data, so it must be kept in step
with every save and delete.  These operators compute it from scratch, extend
it for the series a save touched, merge changed rows into the persisted table
and compare the persisted table with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.schema import Kind


def count_priced(stored: DataFrame, kind: Kind) -> DataFrame:
    """Per stored series: rows whose price column is not null (NaN counts)."""
    return stored.groupBy(*kind.series).agg(F.count(kind.priced).alias("count"))


def rebuild_overview(stored: DataFrame, kind: Kind) -> DataFrame:
    """Overview computed from stored rows; series without rows do not appear."""
    return stored.groupBy(*kind.series).agg(
        F.count(kind.priced).alias("count"),
        F.min("datetime").alias("start"),
        F.max("datetime").alias("end"),
    )


def extend_overview(old: DataFrame, ranges: DataFrame, recount: DataFrame, kind: Kind) -> DataFrame:
    """New overview rows for the series in ``ranges``.

    ``ranges`` holds each touched series' ``lo`` and ``hi`` over the accepted
    feed rows, ``recount`` the priced-row count over the stored rows after the
    save.  The range only widens: a null or missing old bound is skipped.
    """
    series = list(kind.series)
    old = old.select(*series, F.col("start").alias("_old_start"), F.col("end").alias("_old_end"))
    return (
        ranges.join(old, series, "left")
        .join(recount.select(*series, F.col("count").alias("_count")), series, "left")
        .select(
            *series,
            F.coalesce(F.col("_count"), F.lit(0)).cast("long").alias("count"),
            F.least("_old_start", "lo").alias("start"),
            F.greatest("_old_end", "hi").alias("end"),
        )
    )


def add_to_overview(old: DataFrame, ranges: DataFrame, added: DataFrame, recount: DataFrame, kind: Kind) -> DataFrame:
    """New overview rows for the series in ``ranges`` after a save.

    As :func:`extend_overview`, but a series whose ``old`` row is ``exact`` gets the
    priced rows ``added`` by the save on top of its count; ``recount`` needs to cover
    the others only.
    """
    series = list(kind.series)
    exact = old.where("exact").select(*series, F.col("count").alias("_before"))
    grown = exact.join(added.withColumnRenamed("count", "_added"), series, "left").select(
        *series, (F.col("_before") + F.coalesce("_added", F.lit(0))).alias("count")
    )
    return extend_overview(old, ranges, grown.unionByName(recount.select(*series, "count")), kind)


def upsert_overview(old: DataFrame, changed: DataFrame, kind: Kind) -> DataFrame:
    """Persisted rows of unchanged series, plus every changed row."""
    series = list(kind.series)
    keep = old.join(changed.select(*series), series, "left_anti")
    return keep.select(*kind.overview_columns).unionByName(changed.select(*kind.overview_columns))


def audit_overview(persisted: DataFrame, truth: DataFrame, kind: Kind) -> DataFrame:
    """Series where the persisted overview and the data disagree.

    ``missing``: only the data has the series; ``orphan``: only the overview
    has it; ``stale``: both have it but count, start or end differ (two nulls
    agree, a null differs from any value).
    """
    series = list(kind.series)
    p = persisted.select(
        *series,
        F.col("count").alias("stored_count"),
        F.col("start").alias("stored_start"),
        F.col("end").alias("stored_end"),
        F.lit(True).alias("_in_p"),
    )
    t = truth.select(
        *series,
        F.col("count").alias("true_count"),
        F.col("start").alias("true_start"),
        F.col("end").alias("true_end"),
        F.lit(True).alias("_in_t"),
    )
    same = (
        F.col("stored_count").eqNullSafe(F.col("true_count"))
        & F.col("stored_start").eqNullSafe(F.col("true_start"))
        & F.col("stored_end").eqNullSafe(F.col("true_end"))
    )
    status = (
        F.when(F.col("_in_p").isNull(), F.lit("missing"))
        .when(F.col("_in_t").isNull(), F.lit("orphan"))
        .when(~same, F.lit("stale"))
    )
    return (
        p.join(t, series, "full_outer")
        .withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            *series, "status",
            "stored_count", "stored_start", "stored_end",
            "true_count", "true_start", "true_end",
        )
    )
