"""Reads of the store: range loads, overview lookups and listings, snapshots,
coverage and inventory reports."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.time import DEFAULT_DB_TZ, parse_bound, wall_micros
from quoteloom.operators.ingest import within_span, within_spans
from quoteloom.operators.series import localize, restrict_to_series
from quoteloom.schema import LOAD_GATEWAY_NAME, Kind

# Series of a range load that are read by a scan of their own, and time spans that one scan is filtered by.
OWN_SCANS, MAX_SPANS = 8, 32

# Width of the time buckets that split a range join: a request is matched
# only against stored rows of its series in the buckets its range covers.
# An hour keeps one bucket of even a very busy series small, while a ten-day
# request still expands to only 240 bucket rows.
DEFAULT_BUCKET_SECONDS = 3_600

# Requests, counted once for each day they cover, that are few enough to be sent to every task.
SENT_REQUESTS, DAY_SECONDS = 200_000, 86_400


def resolve_bounds(requests: DataFrame, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per request: ``range_start``/``range_end`` as store times and ``is_empty``.

    Text that fits neither bound form gives null bounds and counts as empty.
    """
    lo = parse_bound("start_text", db_tz)
    hi = parse_bound("end_text", db_tz)
    return requests.select(
        "request_id",
        lo.alias("range_start"),
        hi.alias("range_end"),
        F.coalesce(lo > hi, F.lit(True)).alias("is_empty"),
    )


def _bucket(c, seconds: int):
    return F.floor(wall_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def merge_ranges(bounds: DataFrame, series: list[str]) -> DataFrame:
    """The times that each series is asked for: its closed ranges, with overlapping ones joined.

    Ranges with the same start are combined before the sweep, so that a series
    which very many requests name alike stays cheap.
    """
    starts = bounds.groupBy(*series, "range_start").agg(F.max("range_end").alias("range_end"))
    so_far = Window.partitionBy(*series).orderBy("range_start")
    latest = F.max("range_end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("range_start") > latest, F.lit(True)).cast("int")
    runs = starts.withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(so_far))
    return runs.groupBy(*series, "_run").agg(
        F.min("range_start").alias("range_start"), F.max("range_end").alias("range_end")
    ).drop("_run")


def within_ranges(stored: DataFrame, ranges: DataFrame, series: list[str]) -> DataFrame:
    """Stored rows of the series in ``ranges``, read within the merged ranges of :func:`merge_ranges`.

    Literal times let Parquet skip row groups of the time-sorted files, but only
    one set of them applies to a scan.  The series asked for the longest times
    therefore get a scan each, so that one very wide request does not widen the
    others' reads; all further series share a scan over the ranges of any of
    them.  Very many ranges are read as one span.
    """
    _, listed = localize(ranges)
    if listed is None:
        span = ranges.agg(F.min("range_start"), F.max("range_end")).first()
        return within_span(restrict_to_series(stored, ranges, series), tuple(span))
    asked: dict[tuple, list[tuple]] = {}
    for row in listed:
        asked.setdefault(tuple(row[c] for c in series), []).append((row["range_start"], row["range_end"]))
    longest = sorted(asked, key=lambda s: sum((hi - lo for lo, hi in asked[s]), timedelta()), reverse=True)
    groups = [[s] for s in longest[:OWN_SCANS]] + [longest[OWN_SCANS:]]
    scans = []
    for group in filter(None, groups):
        rows = restrict_to_series(stored, ranges, series, [dict(zip(series, s, strict=True)) for s in group])
        scans.append(within_spans(rows, _fewer_spans([span for s in group for span in asked[s]])))
    return reduce(DataFrame.unionAll, scans) if scans else stored.where(F.lit(False))


def _fewer_spans(spans: list[tuple]) -> list[tuple]:
    """At most ``MAX_SPANS`` spans that cover all given ones, apart by the widest gaps."""
    joined: list[tuple] = []
    for lo, hi in sorted(spans):
        if joined and lo <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(hi, joined[-1][1]))
        else:
            joined.append((lo, hi))
    widest = sorted(range(1, len(joined)), key=lambda i: joined[i][0] - joined[i - 1][1], reverse=True)
    cuts = [0, *sorted(widest[: MAX_SPANS - 1]), len(joined)]
    return [(joined[a][0], joined[b - 1][1]) for a, b in pairwise(cuts)]


def load_ranges(
    stored: DataFrame,
    requests: DataFrame,
    kind: Kind,
    db_tz: str = DEFAULT_DB_TZ,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    by_request: bool = True,
) -> DataFrame:
    """Answer load requests: every stored row of the request's series within
    its closed range, as ``request_id`` + store columns + ``gateway_name``.

    Only the requested series' partitions are read, within the ranges asked of
    them (see :func:`within_ranges`).  The range join is an equi-join on (series, time bucket)
    followed by the exact bound check.  Each request is expanded into the buckets its range
    covers, so a busy series is spread over many join tasks instead of one,
    and requests for the same series never multiply each other's work beyond
    their own ranges.  Rows come back ordered by request and time.

    The answers can be many times as large as the store, as many requests may want
    the same rows.  Without ``by_request`` only the rows of each request are in time
    order, and the answers are not shuffled: the stored rows are put in order, by
    series and time over many tasks, and each task answers all requests from its
    slice.  Very many requests are still answered in the first way.
    """
    series = list(kind.series)
    bounds = requests.select(
        "request_id", *series,
        parse_bound("start_text", db_tz).alias("range_start"),
        parse_bound("end_text", db_tz).alias("range_end"),
    ).where(F.col("range_start") <= F.col("range_end"))
    stored = within_ranges(stored, merge_ranges(bounds, series), series)
    # A range may reach far beyond what is stored; only buckets that can hold rows are made.
    first, last = stored.agg(F.min("datetime"), F.max("datetime")).first()

    def bucketed(seconds: int) -> DataFrame:
        at = lambda t: _bucket(F.lit(t and t.isoformat(sep=" ")).cast("timestamp_ntz"), seconds)
        low, high = F.greatest(_bucket("range_start", seconds), at(first)), F.least(_bucket("range_end", seconds), at(last))
        return bounds.withColumn("_bucket", F.explode(F.when(low <= high, F.sequence(low, high))))

    asked = bucketed(DAY_SECONDS)
    sent = not by_request and asked.limit(SENT_REQUESTS + 1).count() <= SENT_REQUESTS
    if sent:
        # With their number given, slices are not merged for being small: their answers may be large.
        slices = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        stored, asked, bucket_seconds = stored.repartitionByRange(slices, *series, "datetime"), F.broadcast(asked), DAY_SECONDS
    else:
        asked = bucketed(bucket_seconds)
    matched = stored.withColumn("_bucket", _bucket("datetime", bucket_seconds)).join(asked, [*series, "_bucket"]).where(
        F.col("datetime").between(F.col("range_start"), F.col("range_end"))
    )
    answers = matched.select("request_id", *kind.column_names, F.lit(LOAD_GATEWAY_NAME).alias("gateway_name"))
    return answers.sortWithinPartitions("request_id", "datetime") if sent else answers.orderBy("request_id", "datetime")


def replay_loads(stored: DataFrame, loads: DataFrame, deletes: DataFrame, kind: Kind, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """What each load request returned when loads and whole-series deletes ran in time order.

    Deleted series stay empty, so a load returns nothing if any delete of its
    series was asked for earlier, and else what the store holds; at equal times
    the load goes first.
    """
    series = list(kind.series)
    gone = deletes.groupBy(*series).agg(F.min("requested_at").alias("_gone"))
    asked = loads.join(gone, series, "left").withColumn("deleted", F.coalesce(F.col("_gone") < F.col("requested_at"), F.lit(False)))
    found = load_ranges(stored, asked.where(~F.col("deleted")), kind, db_tz).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time")
    )
    return asked.join(found, "request_id", "left").select(
        "request_id", "kind", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "first_time", "last_time", "deleted"
    )


def load_series(stored: DataFrame, kind: Kind, series: dict, start: str, end: str,
                db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """One series over the closed range [start, end] (store-zone text), in time order.

    The series filter is on partition columns, so only that partition is read.
    """
    cond = F.lit(True)
    for c in kind.series:
        cond = cond & (F.col(c) == F.lit(series[c]))
    lo, hi = parse_bound(F.lit(start), db_tz), parse_bound(F.lit(end), db_tz)
    return (
        stored.where(cond & F.col("datetime").between(lo, hi))
        .select(*kind.column_names, F.lit(LOAD_GATEWAY_NAME).alias("gateway_name"))
        .orderBy("datetime")
    )


def lookup_overview(overview: DataFrame, requests: DataFrame, kind: Kind) -> DataFrame:
    """The persisted overview row of each request's series, when there is one."""
    series = list(kind.series)
    return requests.select("request_id", *series).join(overview, series).select(
        "request_id", *kind.overview_columns
    )


def checked_overview(overview: DataFrame, kind: Kind, exchange_codes: DataFrame,
                     interval_codes: DataFrame | None = None) -> DataFrame:
    """The overview as persisted, failing the whole listing on an unknown code."""
    from quoteloom.session import is_member

    df = is_member(overview, "exchange", exchange_codes, "code", "_ex_ok")
    ok = F.col("_ex_ok")
    if kind.has_interval:
        df = is_member(df, "interval", interval_codes, "code", "_iv_ok")
        ok = ok & F.col("_iv_ok")
    unknown = df.where(~ok).select(*kind.series).first()
    if unknown:
        raise ValueError(f"overview row with an unknown code: {' '.join(map(str, unknown))}")
    return df.select(*kind.overview_columns)


def snapshot_at(stored: DataFrame, kind: Kind, at: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per series, every row at its latest time at or before ``at``.

    An aggregate finds each series' latest time (partial aggregation keeps a
    busy series cheap); the join back reads only rows at those times.
    """
    series = list(kind.series)
    bound = parse_bound(F.lit(at), db_tz)
    latest = stored.where(F.col("datetime") <= bound).groupBy(*series).agg(
        F.max("datetime").alias("datetime")
    )
    return stored.join(latest, [*series, "datetime"], "left_semi").select(*kind.column_names)


def daily_coverage(stored: DataFrame, kind: Kind) -> DataFrame:
    """Per series and store-zone calendar day: rows, priced rows, first and last time."""
    return stored.groupBy(*kind.series, F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(kind.priced).alias("priced"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
    )


def inventory(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per instrument (symbol, exchange): bar intervals, row counts, first and last time."""
    b = bars.groupBy("symbol", "exchange").agg(
        F.count(F.lit(1)).alias("bar_rows"),
        F.array_sort(F.collect_set("interval")).alias("_intervals"),
        F.min("datetime").alias("_b_first"),
        F.max("datetime").alias("_b_last"),
    )
    t = ticks.groupBy("symbol", "exchange").agg(
        F.count(F.lit(1)).alias("tick_rows"),
        F.min("datetime").alias("_t_first"),
        F.max("datetime").alias("_t_last"),
    )
    return b.join(t, ["symbol", "exchange"], "full_outer").select(
        "symbol", "exchange",
        F.coalesce("bar_rows", F.lit(0)).cast("long").alias("bar_rows"),
        F.coalesce("tick_rows", F.lit(0)).cast("long").alias("tick_rows"),
        F.coalesce("_intervals", F.array().cast("array<string>")).alias("intervals"),
        F.least("_b_first", "_t_first").alias("first_time"),
        F.greatest("_b_last", "_t_last").alias("last_time"),
    )
