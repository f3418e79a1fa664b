"""From raw feed batches to the rows a first-write-wins save stores.

Steps, each a plain DataFrame transformation:

1. :func:`check_batches` flags rows that break the key or code rules and
   rejects every batch holding such a row.
2. :func:`normalize` turns rows of accepted batches into store form, with
   ``datetime`` moved to wall-clock time in the store zone.
3. :func:`resolve_first_writes` marks which rows the save stores: a row is
   stored when its key is neither already in the store nor in an earlier
   accepted batch.  All rows of the first batch holding a new key are stored,
   since two real quotes may share a time.  Stored rows never change.

Step 3 handles any number of batches in one pass: a single aggregate over the
key finds each key's first batch, so applying batches "in ascending batch_id"
needs no loop on the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.codes import flag_problems
from quoteloom.functions.time import DEFAULT_DB_TZ, to_store_time
from quoteloom.operators.series import localize, restrict_to_series
from quoteloom.schema import Kind
from quoteloom.session import is_member


def check_batches(
    feed: DataFrame,
    kind: Kind,
    exchange_codes,
    interval_codes=None,
) -> DataFrame:
    """Feed rows plus ``problem``, ``bad`` (the row breaks a rule) and ``accepted`` (its batch passes)."""
    return accept_batches(flag_bad_rows(feed, kind, exchange_codes, interval_codes))


def flag_bad_rows(feed: DataFrame, kind: Kind, exchange_codes, interval_codes=None) -> DataFrame:
    """Feed rows plus ``problem`` and ``bad``."""
    return flag_problems(feed, kind, exchange_codes, interval_codes).withColumn("bad", F.col("problem").isNotNull())


def accept_batches(flagged: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Add ``accepted``: whether no row of the same ``batch`` is bad."""
    # Few batches are rejected, so their ids are a literal list and the wide rows are never shuffled by batch.
    rejected = flagged.where("bad").select(F.col(batch).alias("_id"))
    return is_member(flagged, batch, rejected, "_id", "_rejected").withColumn("accepted", ~F.col("_rejected")).drop("_rejected")


def normalize(checked: DataFrame, kind: Kind, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Rows of accepted batches as ``batch_id`` plus the store columns.

    ``datetime`` becomes store time; ``localtime`` is kept as given; text is
    not trimmed or recased; gateway_name, vt_symbol and received_at drop out.
    """
    cols = [
        to_store_time("datetime", db_tz).alias("datetime") if c == "datetime" else F.col(c)
        for c in kind.column_names
    ]
    return checked.where(F.col("accepted")).select("batch_id", *cols)


def quarantined(checked: DataFrame, kind: Kind) -> DataFrame:
    """Every row of each rejected batch, unchanged, plus ``bad`` for the rows that break a rule."""
    return checked.where(~F.col("accepted")).select(*kind.feed_schema.fieldNames(), "bad")


def repair_keys(rows: DataFrame, exchange_codes) -> DataFrame:
    """Fill a lost symbol, and replace an unknown exchange, from ``vt_symbol`` split at its last dot.

    A ``vt_symbol`` that is null or has no dot repairs nothing.
    """
    part = lambda n: F.regexp_extract("vt_symbol", r"(?s)^(.*)\.([^.]*)$", n)
    told = F.coalesce(F.contains("vt_symbol", F.lit(".")), F.lit(False))
    lost = F.coalesce(F.col("symbol") == "", F.lit(True))
    return is_member(rows, "exchange", exchange_codes, "code", "_known").withColumns({
        "symbol": F.when(told & lost, part(1)).otherwise(F.col("symbol")),
        "exchange": F.when(told & ~F.col("_known"), part(2)).otherwise(F.col("exchange")),
    }).drop("_known")


def release_report(checked: DataFrame, resolved: DataFrame, kind: Kind) -> DataFrame:
    """Per repaired batch: rows, how many the repair mended, and what the save did with them."""
    batches = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("was_bad") & ~F.col("bad")).alias("repaired_rows"), F.min("accepted").alias("released")
    )
    saved = resolved.groupBy("batch_id").agg(F.count_if("stored").alias("stored_rows"), F.count_if(~F.col("stored")).alias("skipped_rows"))
    return batches.join(saved, "batch_id", "left").na.fill(0, ["stored_rows", "skipped_rows"]).select(
        F.lit(kind.name).alias("kind"), "batch_id", "rows", "repaired_rows", "released", "stored_rows", "skipped_rows"
    )


def touched_ranges(rows: DataFrame, kind: Kind) -> DataFrame:
    """Per series in ``rows``: least (``lo``) and greatest (``hi``) store time."""
    return rows.groupBy(*kind.series).agg(
        F.min("datetime").alias("lo"), F.max("datetime").alias("hi")
    )


def within_span(stored: DataFrame, span: tuple | None) -> DataFrame:
    """Stored rows inside a literal time span, as :func:`within_spans`; null bounds hold nothing."""
    if span is None:
        return stored
    return within_spans(stored, [] if span[0] is None else [span])


def within_spans(stored: DataFrame, spans: list[tuple]) -> DataFrame:
    """Stored rows inside any of the literal, closed time spans.

    Files are time-sorted within each series, so literal ranges on
    ``datetime`` let Parquet skip whole row groups outside them.
    """
    # Text literals cast to TIMESTAMP_NTZ carry no zone, whatever the session's.
    at = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    inside = [F.col("datetime").between(at(lo), at(hi)) for lo, hi in spans]
    return stored.where(reduce(lambda a, b: a | b, inside) if inside else F.lit(False))


def stored_keys_near(stored: DataFrame, rows: DataFrame, kind: Kind, prune: bool = False) -> DataFrame:
    """Keys of stored rows that could collide with ``rows``.

    Only the series present in ``rows`` and their time span can collide, so
    the stored side is joined to the per-series span of ``rows`` and never
    read or shuffled whole.  Over a partitioned store, set ``prune``: the
    per-series summary is then computed once and held as a small literal
    table, which limits the scan to those series' partitions and, through
    the overall time span, to matching row groups of the time-sorted files,
    whatever the planner's size estimates.  Without it, dynamic partition
    pruning applies when the planner broadcasts the summary.
    """
    series = list(kind.series)
    per_series = touched_ranges(rows, kind)
    candidates = stored.select(*kind.key)
    if prune:
        per_series, listed = localize(per_series)
        candidates = restrict_to_series(candidates, per_series, series, listed)
        candidates = within_span(candidates, tuple(per_series.agg(F.min("lo"), F.max("hi")).first()))
    return (
        candidates.join(per_series, series)
        .where(F.col("datetime").between(F.col("lo"), F.col("hi")))
        .select(*kind.key)
    )


def resolve_first_writes(rows: DataFrame, stored: DataFrame, kind: Kind, prune: bool = False) -> DataFrame:
    """Add ``stored``: whether the first-write-wins save stores the row.

    ``rows`` are normalized rows of accepted batches, whose order ``batch_id`` gives;
    ``stored`` is what the store held before them; ``prune`` is as for
    :func:`stored_keys_near`.
    """
    key = kind.key
    held = stored_keys_near(stored, rows, kind, prune)
    claims = rows.select(*key, "batch_id", F.lit(False).alias("_held")).unionByName(
        held.select(*key, F.lit(None).cast(rows.schema["batch_id"].dataType).alias("batch_id"), F.lit(True).alias("_held"))
    )
    # Partial aggregation runs before the shuffle, so a key repeated many
    # times costs one row per map task.
    first = claims.groupBy(*key).agg(
        F.min("batch_id").alias("_first"), F.max("_held").alias("_held")
    )
    return (
        rows.join(first, key)
        .withColumn("stored", ~F.col("_held") & (F.col("batch_id") == F.col("_first")))
        .select(*rows.columns, "stored")
    )


def summarize(rows: DataFrame, kind: Kind, by_batch: bool = True) -> DataFrame:
    """Per (batch and) series: rows with a price, first and last store time.

    NaN prices count (they are not null); unpriced rows still widen the range.
    """
    group = (["batch_id"] if by_batch else []) + list(kind.series)
    return rows.groupBy(*group).agg(
        F.count(kind.priced).alias("count"),
        F.min("datetime").alias("start"),
        F.max("datetime").alias("end"),
    )


def not_in_store(rows: DataFrame, stored: DataFrame, kind: Kind) -> DataFrame:
    """Rows whose key is not held by any stored row (same-key rows of ``rows`` all kept)."""
    return rows.join(stored_keys_near(stored, rows, kind), kind.key, "left_anti").select(*rows.columns)
