"""Jobs over the raw feeds: checks, normalisation and what a save would do.

None of these write; they show a save's effect before (or instead of) it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.codes import flag_problems
from quoteloom.functions.time import DEFAULT_DB_TZ, to_store_time
from quoteloom.operators.ingest import (
    check_batches,
    normalize,
    not_in_store,
    resolve_first_writes,
    summarize,
    touched_ranges,
)
from quoteloom.operators.overview import count_priced, extend_overview, upsert_overview
from quoteloom.operators.quality import (
    batch_report,
    book_problem,
    ignored_corrections,
    late_rows,
    ohlc_problem,
    repeated_hour_collisions,
)
from quoteloom.operators.series import restrict_to_series
from quoteloom.operators.stats import feed_lag
from quoteloom.plans.sql import accepted_cte, bad_row, cols, key_match, q, resolved_cte
from quoteloom.schema import BAR, TICK, Kind
from quoteloom.session import pin
from quoteloom.sources.tables import read_codes, read_feed, read_history, read_overview


def checked_feed(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    ex, iv = read_codes(spark, data_dir)
    return check_batches(read_feed(spark, data_dir, kind), kind, ex, iv if kind.has_interval else None)


def normalized_feed(spark: SparkSession, data_dir: str, kind: Kind, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    return normalize(checked_feed(spark, data_dir, kind), kind, db_tz)


def resolved_feed(spark: SparkSession, data_dir: str, kind: Kind, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Normalized feed rows with ``stored``, as a save on top of the history would decide."""
    return resolve_first_writes(normalized_feed(spark, data_dir, kind, db_tz), read_history(spark, data_dir, kind), kind)


# -- normalize ---------------------------------------------------------------

def normalize_bars(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Bar feed rows of accepted batches in the store's 11-column form, plus batch_id."""
    return normalized_feed(spark, data_dir, BAR, db_tz)


def normalize_ticks(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Tick feed rows of accepted batches in the store's 36-column form, plus batch_id."""
    return normalized_feed(spark, data_dir, TICK, db_tz)


NORMALIZED_BARS_SQL = f"WITH {accepted_cte(BAR)} SELECT * FROM accepted"
NORMALIZED_TICKS_SQL = f"WITH {accepted_cte(TICK)} SELECT * FROM accepted"


# -- key and code checks -------------------------------------------------------

def check_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the store would refuse, with the first failing field."""
    ex, iv = read_codes(spark, data_dir)
    out = []
    for kind in (BAR, TICK):
        flagged = flag_problems(read_feed(spark, data_dir, kind), kind, ex, iv if kind.has_interval else None)
        interval = F.col("interval") if kind.has_interval else F.lit(None).cast("string")
        out.append(
            flagged.where(F.col("problem").isNotNull()).select(
                F.lit(kind.name).alias("kind"), "batch_id", "symbol", "exchange",
                interval.alias("interval"), "problem",
            )
        )
    return out[0].unionByName(out[1])


def _problem_case(kind: Kind) -> str:
    case = (
        "CASE WHEN symbol IS NULL OR symbol = '' THEN 'symbol' "
        "WHEN exchange IS NULL OR exchange = '' OR exchange NOT IN (SELECT code FROM exchange_codes) "
        "THEN 'exchange' "
    )
    return case + ("ELSE 'interval' END" if kind.has_interval else "END")


REFUSED_FEED_ROWS_SQL = (
    f"SELECT 'bar' AS kind, batch_id, symbol, exchange, \"interval\", {_problem_case(BAR)} AS problem "
    f"FROM bar_feed b WHERE {bad_row(BAR, 'b')} "
    f"UNION ALL SELECT 'tick' AS kind, batch_id, symbol, exchange, CAST(NULL AS VARCHAR) AS \"interval\", "
    f"{_problem_case(TICK)} AS problem FROM tick_feed t WHERE {bad_row(TICK, 't')}"
)


def check_tick_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed ticks whose five-level book is crossed or out of order."""
    feed = read_feed(spark, data_dir, TICK)
    return feed.select("batch_id", "symbol", "exchange", "datetime", book_problem().alias("problem")).where(
        F.col("problem").isNotNull()
    )


def _strict(levels: str, descending: bool) -> str:
    present = f"list_filter([{levels}], lambda x: x IS NOT NULL AND x > 0)"
    ordered = f"list_reverse_sort({present})" if descending else f"list_sort({present})"
    return f"({present} = {ordered} AND len({present}) = len(list_distinct({present})))"


BAD_BOOKS_SQL = (
    "SELECT * FROM (SELECT batch_id, symbol, exchange, datetime, CASE "
    "WHEN bid_price_1 > 0 AND ask_price_1 > 0 AND bid_price_1 >= ask_price_1 THEN 'crossed' "
    f"WHEN NOT {_strict(', '.join(f'bid_price_{i}' for i in range(1, 6)), True)} THEN 'bid_order' "
    f"WHEN NOT {_strict(', '.join(f'ask_price_{i}' for i in range(1, 6)), False)} THEN 'ask_order' "
    "END AS problem FROM tick_feed) WHERE problem IS NOT NULL"
)


def check_bar_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed bars whose prices or volume contradict each other."""
    feed = read_feed(spark, data_dir, BAR)
    return feed.select(
        "batch_id", "symbol", "exchange", "interval", "datetime", ohlc_problem().alias("problem")
    ).where(F.col("problem").isNotNull())


def _ok(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


BAD_OHLC_SQL = (
    "SELECT * FROM (SELECT batch_id, symbol, exchange, \"interval\", datetime, CASE "
    f"WHEN {_ok('high_price')} AND {_ok('low_price')} AND high_price < low_price THEN 'high_below_low' "
    f"WHEN ({_ok('open_price')} AND {_ok('low_price')} AND open_price < low_price) "
    f"OR ({_ok('open_price')} AND {_ok('high_price')} AND open_price > high_price) THEN 'open_outside' "
    f"WHEN ({_ok('close_price')} AND {_ok('low_price')} AND close_price < low_price) "
    f"OR ({_ok('close_price')} AND {_ok('high_price')} AND close_price > high_price) THEN 'close_outside' "
    f"WHEN {_ok('volume')} AND volume < 0 THEN 'negative_volume' "
    "END AS problem FROM bar_feed) WHERE problem IS NOT NULL"
)


# -- what a save would store ---------------------------------------------------

def new_bars(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Normalized feed bars whose key is not in the bar history."""
    return not_in_store(normalized_feed(spark, data_dir, BAR, db_tz), read_history(spark, data_dir, BAR), BAR)


def new_ticks(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Normalized feed ticks whose key is not in the tick history."""
    return not_in_store(normalized_feed(spark, data_dir, TICK, db_tz), read_history(spark, data_dir, TICK), TICK)


def _unseen_sql(kind: Kind) -> str:
    return (
        f"WITH {accepted_cte(kind)} SELECT a.* FROM accepted a WHERE NOT EXISTS "
        f"(SELECT 1 FROM {kind.name}_history h WHERE {key_match(kind, 'h', 'a')})"
    )


UNSEEN_BARS_SQL = _unseen_sql(BAR)
UNSEEN_TICKS_SQL = _unseen_sql(TICK)


def summarize_bars(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per accepted bar batch and series: priced rows, first and last store time."""
    return summarize(normalized_feed(spark, data_dir, BAR, db_tz), BAR)


def summarize_ticks(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per accepted tick batch and series: priced rows, first and last store time."""
    return summarize(normalized_feed(spark, data_dir, TICK, db_tz), TICK)


def _batch_summary_sql(kind: Kind) -> str:
    group = cols(["batch_id", *kind.series])
    return (
        f"WITH {accepted_cte(kind)} SELECT {group}, count({kind.priced}) AS count, "
        f"min(datetime) AS start, max(datetime) AS \"end\" FROM accepted GROUP BY {group}"
    )


BAR_BATCH_SUMMARY_SQL = _batch_summary_sql(BAR)
TICK_BATCH_SUMMARY_SQL = _batch_summary_sql(TICK)


def _upsert(spark, data_dir, kind, db_tz):
    changed = summarize(normalized_feed(spark, data_dir, kind, db_tz), kind, by_batch=False)
    return upsert_overview(read_overview(spark, data_dir, kind), changed, kind)


def upsert_bar_overview(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Persisted bar overview with the rows of feed-changed series replaced by the feed summary."""
    return _upsert(spark, data_dir, BAR, db_tz)


def upsert_tick_overview(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Persisted tick overview with the rows of feed-changed series replaced by the feed summary."""
    return _upsert(spark, data_dir, TICK, db_tz)


def _series_match(kind: Kind, left: str, right: str) -> str:
    return " AND ".join(f"{left}.{q(c)} = {right}.{q(c)}" for c in kind.series)


def _upsert_sql(kind: Kind) -> str:
    s = cols(kind.series)
    return (
        f"WITH {accepted_cte(kind)}, changed AS (SELECT {s}, count({kind.priced}) AS count, "
        f"min(datetime) AS start, max(datetime) AS \"end\" FROM accepted GROUP BY {s}) "
        f"SELECT {cols(kind.overview_columns, 'o.')} FROM {kind.name}_overview o WHERE NOT EXISTS "
        f"(SELECT 1 FROM changed c WHERE {_series_match(kind, 'c', 'o')}) "
        f"UNION ALL SELECT {cols(kind.overview_columns)} FROM changed"
    )


UPSERTED_BAR_OVERVIEW_SQL = _upsert_sql(BAR)
UPSERTED_TICK_OVERVIEW_SQL = _upsert_sql(TICK)


def extended_overview(spark: SparkSession, data_dir: str, kind: Kind, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """New overview rows of the series the feed touches, as the save would leave them."""
    history = read_history(spark, data_dir, kind)
    resolved = pin(resolved_feed(spark, data_dir, kind, db_tz).select(*kind.key, kind.priced, "stored"))
    ranges = touched_ranges(resolved, kind)
    after = restrict_to_series(history, ranges, list(kind.series)).select(*kind.series, kind.priced).unionByName(
        resolved.where("stored").select(*kind.series, kind.priced)
    )
    return extend_overview(read_overview(spark, data_dir, kind), ranges, count_priced(after, kind), kind)


def extend_bar_overview(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Bar overview rows of feed-touched series: recounted, range widened."""
    return extended_overview(spark, data_dir, BAR, db_tz)


def extend_tick_overview(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Tick overview rows of feed-touched series: recounted, range widened."""
    return extended_overview(spark, data_dir, TICK, db_tz)


def extended_overview_sql(kind: Kind) -> str:
    """CTEs up to ``extended``: the recounted, widened rows of touched series."""
    s = cols(kind.series)
    return (
        f"{resolved_cte(kind)}, ranges AS (SELECT {s}, min(datetime) AS lo, max(datetime) AS hi "
        f"FROM accepted GROUP BY {s}), after_save AS (SELECT {s}, {kind.priced} FROM {kind.name}_history "
        f"UNION ALL SELECT {s}, {kind.priced} FROM resolved WHERE stored), "
        f"recount AS (SELECT {s}, count({kind.priced}) AS cnt FROM after_save GROUP BY {s}), "
        f"extended AS (SELECT {cols(kind.series, 'r.')}, coalesce(rc.cnt, 0) AS count, "
        f"least(o.start, r.lo) AS start, greatest(o.\"end\", r.hi) AS \"end\" FROM ranges r "
        f"LEFT JOIN {kind.name}_overview o ON {_series_match(kind, 'o', 'r')} "
        f"LEFT JOIN recount rc ON {_series_match(kind, 'rc', 'r')})"
    )


EXTENDED_BAR_OVERVIEW_SQL = f"WITH {extended_overview_sql(BAR)} SELECT * FROM extended"
EXTENDED_TICK_OVERVIEW_SQL = f"WITH {extended_overview_sql(TICK)} SELECT * FROM extended"


def ignored_bar_corrections(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Feed bars skipped by first-write-wins although their values differ from what is stored."""
    return ignored_corrections(pin(resolved_feed(spark, data_dir, BAR, db_tz)), read_history(spark, data_dir, BAR), BAR)


def ignored_tick_corrections(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Feed ticks skipped by first-write-wins although their values differ from what is stored."""
    return ignored_corrections(pin(resolved_feed(spark, data_dir, TICK, db_tz)), read_history(spark, data_dir, TICK), TICK)


def _ignored_sql(kind: Kind) -> str:
    km = ", ".join(q(c) for c in [*kind.key, *kind.measures])
    same = " AND ".join(
        [f"v.{q(c)} = s.{q(c)}" for c in kind.key] + [f"v.{q(m)} IS NOT DISTINCT FROM s.{q(m)}" for m in kind.measures]
    )
    return (
        f"WITH {resolved_cte(kind)}, versions AS (SELECT {km} FROM {kind.name}_history "
        f"UNION ALL SELECT {km} FROM resolved WHERE stored) "
        f"SELECT s.batch_id, {cols(kind.column_names, 's.')} FROM resolved s WHERE NOT s.stored "
        f"AND NOT EXISTS (SELECT 1 FROM versions v WHERE {same})"
    )


IGNORED_BAR_CORRECTIONS_SQL = _ignored_sql(BAR)
IGNORED_TICK_CORRECTIONS_SQL = _ignored_sql(TICK)


def late_feed_rows(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per series: stored feed rows older than the newest row stored before their batch."""
    out = []
    for kind in (BAR, TICK):
        history = read_history(spark, data_dir, kind)
        resolved = pin(resolved_feed(spark, data_dir, kind, db_tz).select("batch_id", *kind.key, "stored"))
        late = late_rows(resolved, history, kind)
        interval = F.col("interval") if kind.has_interval else F.lit(None).cast("string")
        out.append(late.select(
            F.lit(kind.name).alias("kind"), "symbol", "exchange", interval.alias("interval"),
            "late_rows", "before_start_rows", "earliest",
        ))
    return out[0].unionByName(out[1])


def _late_sql(kind: Kind) -> str:
    s = cols(kind.series)

    def m(alias):
        return _series_match(kind, alias, "n")

    interval = '"interval"' if kind.has_interval else 'CAST(NULL AS VARCHAR) AS "interval"'
    return (
        f"SELECT '{kind.name}' AS kind, symbol, exchange, {interval}, count(*) AS late_rows, "
        "count(*) FILTER (WHERE datetime < p_lo) AS before_start_rows, min(datetime) AS earliest FROM ("
        f"SELECT n.*, greatest((SELECT max(h.datetime) FROM {kind.name}_history h WHERE {m('h')}), "
        f"(SELECT max(e.datetime) FROM resolved e WHERE e.stored AND e.batch_id < n.batch_id AND {m('e')})) AS p_hi, "
        f"least((SELECT min(h.datetime) FROM {kind.name}_history h WHERE {m('h')}), "
        f"(SELECT min(e.datetime) FROM resolved e WHERE e.stored AND e.batch_id < n.batch_id AND {m('e')})) AS p_lo "
        f"FROM resolved n WHERE n.stored) WHERE datetime < p_hi GROUP BY {s}"
    )


LATE_FEED_ROWS_SQL = (
    f"SELECT * FROM (WITH {resolved_cte(BAR)} {_late_sql(BAR)}) "
    f"UNION ALL SELECT * FROM (WITH {resolved_cte(TICK)} {_late_sql(TICK)})"
)


def ingest_batch_report(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Per feed batch of both feeds: accepted or not, rows stored and skipped."""
    out = []
    for kind in (BAR, TICK):
        checked = checked_feed(spark, data_dir, kind)
        resolved = resolve_first_writes(normalize(checked, kind, db_tz), read_history(spark, data_dir, kind), kind)
        out.append(batch_report(checked, resolved, kind))
    return out[0].unionByName(out[1])


def _report_sql(kind: Kind) -> str:
    series = ", ".join(f"'{c}': {q(c)}" for c in kind.series)
    return (
        f"SELECT * FROM (WITH {resolved_cte(kind)}, outcome AS (SELECT batch_id, count(*) FILTER (WHERE stored) AS st, "
        f"count(*) FILTER (WHERE NOT stored) AS sk FROM resolved GROUP BY batch_id) "
        f"SELECT '{kind.name}' AS kind, f.batch_id, count(*) AS rows, "
        f"f.batch_id NOT IN (SELECT b.batch_id FROM {kind.name}_feed b WHERE {bad_row(kind, 'b')}) AS accepted, "
        f"coalesce(any_value(o.st), 0) AS stored_rows, coalesce(any_value(o.sk), 0) AS skipped_rows, "
        f"count(DISTINCT {{{series}}}) AS series, max(f.received_at) AS received_at "
        f"FROM {kind.name}_feed f LEFT JOIN outcome o ON o.batch_id = f.batch_id GROUP BY f.batch_id)"
    )


INGEST_BATCH_REPORT_SQL = f"{_report_sql(BAR)} UNION ALL {_report_sql(TICK)}"


# -- time --------------------------------------------------------------------------

def to_store_time_job(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Each feed tick's instant next to its wall-clock time in ``db_tz``."""
    feed = read_feed(spark, data_dir, TICK)
    return feed.select("batch_id", "symbol", "exchange", "datetime", to_store_time("datetime", db_tz).alias("store_time"))


STORE_TIMES_SQL = "SELECT batch_id, symbol, exchange, datetime, timezone('UTC', datetime) AS store_time FROM tick_feed"


def dst_key_collisions(spark: SparkSession, data_dir: str, db_tz: str = "America/New_York") -> DataFrame:
    """Store keys that distinct feed instants would share in ``db_tz``'s repeated hour."""
    return repeated_hour_collisions(read_feed(spark, data_dir, TICK), db_tz)


REPEATED_HOUR_KEYS_SQL = (
    "SELECT symbol, exchange, timezone('America/New_York', datetime) AS store_time, "
    "count(DISTINCT datetime) AS instants, count(*) AS rows FROM tick_feed GROUP BY ALL "
    "HAVING count(DISTINCT datetime) >= 2"
)


def feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway: how late feed ticks arrive (count, p50, p95, max)."""
    return feed_lag(read_feed(spark, data_dir, TICK))
