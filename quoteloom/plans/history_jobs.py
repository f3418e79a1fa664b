"""Jobs over stored rows and the persisted overview that do not write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.functions.time import DEFAULT_DB_TZ, from_store_time
from quoteloom.operators.backtest import TOLERANCE, WINDOW_PAIRS, crossover_grid
from quoteloom.operators.bars import resample_bars as roll_up
from quoteloom.operators.gaps import bar_gaps as find_bar_gaps
from quoteloom.operators.gaps import tick_gaps as find_tick_gaps
from quoteloom.operators.overview import audit_overview, count_priced, rebuild_overview
from quoteloom.operators.quality import duplicate_keys, reconcile_minutes
from quoteloom.operators.query import (
    checked_overview,
    daily_coverage,
    inventory,
    lookup_overview,
    resolve_bounds,
    snapshot_at,
)
from quoteloom.operators.stats import distinct_times, spread_quantiles
from quoteloom.plans.sql import cols, q
from quoteloom.schema import BAR, TICK, Kind
from quoteloom.sources.tables import read_codes, read_history, read_overview, read_requests, read_table


def _group_sql(kind: Kind, select: str, extra_group: str = "") -> str:
    g = cols(kind.series) + extra_group
    return f"SELECT {g}, {select} FROM {kind.name}_history GROUP BY {g}"


def count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored bar series: rows with a close price."""
    return count_priced(read_history(spark, data_dir, BAR), BAR)


def count_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored tick series: rows with a last price."""
    return count_priced(read_history(spark, data_dir, TICK), TICK)


PRICED_BARS_PER_SERIES_SQL = _group_sql(BAR, "count(close_price) AS count")
PRICED_TICKS_PER_SERIES_SQL = _group_sql(TICK, "count(last_price) AS count")


def rebuilt_overview(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    return rebuild_overview(read_history(spark, data_dir, kind), kind)


def _truth_sql(kind: Kind) -> str:
    return _group_sql(kind, f'count({kind.priced}) AS count, min(datetime) AS start, max(datetime) AS "end"')


BAR_OVERVIEW_FROM_DATA_SQL = _truth_sql(BAR)
TICK_OVERVIEW_FROM_DATA_SQL = _truth_sql(TICK)


def audit_bar_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar series where the persisted overview disagrees with the stored bars."""
    return audit_overview(read_overview(spark, data_dir, BAR), rebuilt_overview(spark, data_dir, BAR), BAR)


def audit_tick_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick series where the persisted overview disagrees with the stored ticks."""
    return audit_overview(read_overview(spark, data_dir, TICK), rebuilt_overview(spark, data_dir, TICK), TICK)


def _audit_sql(kind: Kind) -> str:
    on = " AND ".join(f"p.{q(c)} = t.{q(c)}" for c in kind.series)
    series = ", ".join(f"coalesce(p.{q(c)}, t.{q(c)}) AS {q(c)}" for c in kind.series)
    differ = (
        'p.count IS DISTINCT FROM t.count OR p.start IS DISTINCT FROM t.start OR p."end" IS DISTINCT FROM t."end"'
    )
    return (
        f"WITH truth AS ({_truth_sql(kind)}), p AS (SELECT *, true AS in_p FROM {kind.name}_overview), "
        "t AS (SELECT *, true AS in_t FROM truth) "
        f"SELECT * FROM (SELECT {series}, CASE WHEN p.in_p IS NULL THEN 'missing' WHEN t.in_t IS NULL THEN 'orphan' "
        f"WHEN {differ} THEN 'stale' END AS status, p.count AS stored_count, p.start AS stored_start, "
        'p."end" AS stored_end, t.count AS true_count, t.start AS true_start, t."end" AS true_end '
        f"FROM p FULL OUTER JOIN t ON {on}) WHERE status IS NOT NULL"
    )


OVERVIEW_DISAGREEMENTS_BAR_SQL = _audit_sql(BAR)
OVERVIEW_DISAGREEMENTS_TICK_SQL = _audit_sql(TICK)


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bar keys held by several rows: copies and distinct versions."""
    return duplicate_keys(read_history(spark, data_dir, BAR), BAR)


def duplicate_tick_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tick keys held by several rows: copies and distinct versions."""
    return duplicate_keys(read_history(spark, data_dir, TICK), TICK)


def _dup_sql(kind: Kind) -> str:
    k = cols(kind.key)
    return (
        f"SELECT {k}, sum(n) AS copies, count(*) AS versions FROM (SELECT {cols(kind.column_names)}, count(*) AS n "
        f"FROM {kind.name}_history GROUP BY ALL) GROUP BY {k} HAVING sum(n) >= 2"
    )


REPEATED_BAR_KEYS_SQL = _dup_sql(BAR)
REPEATED_TICK_KEYS_SQL = _dup_sql(TICK)


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in stored bar series longer than one bar period."""
    _, iv = read_codes(spark, data_dir)
    return find_bar_gaps(read_history(spark, data_dir, BAR), iv)


BAR_HOLES_SQL = (
    "WITH d AS (SELECT DISTINCT symbol, exchange, \"interval\", datetime FROM bar_history), "
    "p AS (SELECT d.*, lag(datetime) OVER (PARTITION BY symbol, exchange, \"interval\" ORDER BY datetime) AS prev, "
    "c.seconds FROM d JOIN interval_codes c ON c.code = d.\"interval\") "
    "SELECT symbol, exchange, \"interval\", prev AS gap_start, datetime AS gap_end, "
    "CAST(ceil((epoch_us(datetime) - epoch_us(prev)) / (seconds * 1000000.0)) - 1 AS BIGINT) AS missing "
    "FROM p WHERE prev IS NOT NULL AND epoch_us(datetime) - epoch_us(prev) > seconds * 1000000"
)


def tick_gaps(spark: SparkSession, data_dir: str, max_silence_seconds: float = 300) -> DataFrame:
    """Silent stretches in stored tick series longer than ``max_silence_seconds``."""
    return find_tick_gaps(read_history(spark, data_dir, TICK), max_silence_seconds)


TICK_SILENCES_SQL = (
    "WITH d AS (SELECT DISTINCT symbol, exchange, datetime FROM tick_history), "
    "p AS (SELECT d.*, lag(datetime) OVER (PARTITION BY symbol, exchange ORDER BY datetime) AS prev FROM d) "
    "SELECT symbol, exchange, prev AS gap_start, datetime AS gap_end, "
    "(epoch_us(datetime) - epoch_us(prev)) / 1000000.0 AS seconds FROM p "
    "WHERE prev IS NOT NULL AND (epoch_us(datetime) - epoch_us(prev)) / 1000000.0 > 300"
)


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored one-minute bars rolled up into one-hour bars."""
    return roll_up(read_history(spark, data_dir, BAR))


def _ok(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c})"


HOURLY_BARS_SQL = (
    "SELECT symbol, exchange, date_trunc('hour', datetime) AS datetime, '1h' AS \"interval\", "
    f"first(open_price ORDER BY datetime, open_price DESC) FILTER (WHERE {_ok('open_price')}) AS open_price, "
    f"max(high_price) FILTER (WHERE {_ok('high_price')}) AS high_price, "
    f"min(low_price) FILTER (WHERE {_ok('low_price')}) AS low_price, "
    f"first(close_price ORDER BY datetime DESC, close_price DESC) FILTER (WHERE {_ok('close_price')}) AS close_price, "
    f"sum(volume) FILTER (WHERE {_ok('volume')}) AS volume, "
    f"sum(turnover) FILTER (WHERE {_ok('turnover')}) AS turnover, "
    f"first(open_interest ORDER BY datetime DESC, open_interest DESC) FILTER (WHERE {_ok('open_interest')}) "
    "AS open_interest FROM bar_history WHERE \"interval\" = '1m' GROUP BY 1, 2, 3"
)


def tick_snapshot_at(spark: SparkSession, data_dir: str, at: str = "2025-06-20 00:00:00",
                     db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Each tick series' latest rows at or before ``at`` (store-zone text)."""
    return snapshot_at(read_history(spark, data_dir, TICK), TICK, at, db_tz)


LATEST_TICKS_SQL = (
    "SELECT h.* FROM tick_history h JOIN (SELECT symbol, exchange, max(datetime) AS datetime FROM tick_history "
    "WHERE datetime <= TIMESTAMP '2025-06-20 00:00:00' GROUP BY ALL) m USING (symbol, exchange, datetime)"
)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick series: count and estimated median and p99 of the top-of-book spread."""
    return spread_quantiles(read_history(spark, data_dir, TICK))


def approx_distinct_tick_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick series: exact rows and estimated distinct tick times."""
    return distinct_times(read_history(spark, data_dir, TICK))


def daily_tick_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick series and day: ticks, priced ticks, first and last time."""
    return daily_coverage(read_history(spark, data_dir, TICK), TICK)


DAILY_TICK_COVERAGE_SQL = (
    "SELECT symbol, exchange, CAST(datetime AS DATE) AS day, count(*) AS ticks, count(last_price) AS priced, "
    "min(datetime) AS first_time, max(datetime) AS last_time FROM tick_history GROUP BY ALL"
)


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument: bar intervals, bar and tick rows, first and last time."""
    return inventory(read_history(spark, data_dir, BAR), read_history(spark, data_dir, TICK))


INSTRUMENTS_SQL = (
    "WITH b AS (SELECT symbol, exchange, count(*) AS bar_rows, list_sort(list_distinct(list(\"interval\"))) AS iv, "
    "min(datetime) AS b1, max(datetime) AS b2 FROM bar_history GROUP BY ALL), "
    "t AS (SELECT symbol, exchange, count(*) AS tick_rows, min(datetime) AS t1, max(datetime) AS t2 "
    "FROM tick_history GROUP BY ALL) "
    "SELECT coalesce(b.symbol, t.symbol) AS symbol, coalesce(b.exchange, t.exchange) AS exchange, "
    "coalesce(bar_rows, 0) AS bar_rows, coalesce(tick_rows, 0) AS tick_rows, "
    "coalesce(iv, CAST([] AS VARCHAR[])) AS intervals, least(b1, t1) AS first_time, greatest(b2, t2) AS last_time "
    "FROM b FULL OUTER JOIN t ON b.symbol = t.symbol AND b.exchange = t.exchange"
)


def from_store_time_job(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Each stored tick's wall-clock time next to the instant it denotes in ``db_tz``."""
    h = read_history(spark, data_dir, TICK)
    return h.select("symbol", "exchange", "datetime", from_store_time("datetime", db_tz).alias("instant"))


INSTANTS_SQL = "SELECT symbol, exchange, datetime, timezone('UTC', datetime) AS instant FROM tick_history"


def resolve_range_bounds(spark: SparkSession, data_dir: str, db_tz: str = DEFAULT_DB_TZ) -> DataFrame:
    """Each load request's text bounds as store times, and whether the range is empty."""
    return resolve_bounds(read_table(spark, data_dir, "load_requests"), db_tz)


def bound_sql(c: str) -> str:
    """DuckDB: range-bound text to a UTC store time (null when it fits no form)."""
    base = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"
    return (
        f"CASE WHEN regexp_full_match({c}, '{base}') THEN try_cast({c} AS TIMESTAMP) "
        f"WHEN regexp_full_match({c}, '{base}[+-]\\d{{2}}:\\d{{2}}') "
        f"THEN timezone('UTC', try_cast({c} AS TIMESTAMPTZ)) END"
    )


RANGE_BOUNDS_SQL = (
    f"SELECT request_id, {bound_sql('start_text')} AS range_start, {bound_sql('end_text')} AS range_end, "
    f"coalesce({bound_sql('start_text')} > {bound_sql('end_text')}, true) AS is_empty FROM load_requests"
)


def list_bar_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every persisted bar overview row; fails on an exchange or interval outside the allow-lists."""
    ex, iv = read_codes(spark, data_dir)
    return checked_overview(read_overview(spark, data_dir, BAR), BAR, ex, iv)


def list_tick_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every persisted tick overview row; fails on an exchange outside the allow-list."""
    ex, _ = read_codes(spark, data_dir)
    return checked_overview(read_overview(spark, data_dir, TICK), TICK, ex)


BAR_OVERVIEW_LISTING_SQL = (
    "SELECT symbol, exchange, \"interval\", count, start, \"end\" FROM bar_overview "
    "WHERE CASE WHEN exchange IN (SELECT code FROM exchange_codes) AND \"interval\" IN (SELECT code FROM interval_codes) "
    "THEN true ELSE error('overview row with an unknown code') END"
)
TICK_OVERVIEW_LISTING_SQL = (
    "SELECT symbol, exchange, count, start, \"end\" FROM tick_overview "
    "WHERE CASE WHEN exchange IN (SELECT code FROM exchange_codes) THEN true "
    "ELSE error('overview row with an unknown code') END"
)


def lookup_bar_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bar load request, its series' persisted overview row."""
    return lookup_overview(read_overview(spark, data_dir, BAR), read_requests(spark, data_dir, "load_requests", BAR), BAR)


def lookup_tick_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tick load request, its series' persisted overview row."""
    return lookup_overview(read_overview(spark, data_dir, TICK), read_requests(spark, data_dir, "load_requests", TICK), TICK)


def _lookup_sql(kind: Kind) -> str:
    on = " AND ".join(f"o.{q(c)} = r.{q(c)}" for c in kind.series)
    return (
        f"SELECT r.request_id, {cols(kind.overview_columns, 'o.')} FROM load_requests r "
        f"JOIN {kind.name}_overview o ON {on} WHERE r.kind = '{kind.name}'"
    )


REQUESTED_BAR_OVERVIEW_SQL = _lookup_sql(BAR)
REQUESTED_TICK_OVERVIEW_SQL = _lookup_sql(TICK)


def reconcile_bars_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored one-minute bar against the stored ticks of its minute."""
    return reconcile_minutes(read_history(spark, data_dir, BAR), read_history(spark, data_dir, TICK))


BARS_AGAINST_TICKS_SQL = (
    "WITH b AS (SELECT row_number() OVER () AS id, * FROM bar_history WHERE \"interval\" = '1m'), "
    f"t AS (SELECT * FROM tick_history WHERE {_ok('last_price')}), "
    "m AS (SELECT b.id, count(t.last_price) AS ticks, min(t.last_price) AS tick_low, max(t.last_price) AS tick_high, "
    f"count(*) FILTER (WHERE ({_ok('b.low_price')} AND t.last_price < b.low_price) "
    f"OR ({_ok('b.high_price')} AND t.last_price > b.high_price)) AS outside "
    "FROM b LEFT JOIN t ON t.symbol = b.symbol AND t.exchange = b.exchange AND t.datetime >= b.datetime "
    "AND t.datetime < b.datetime + INTERVAL 60 SECOND GROUP BY b.id) "
    "SELECT symbol, exchange, datetime, low_price, high_price, ticks, tick_low, tick_high, outside, "
    "CASE WHEN ticks = 0 THEN 'no_ticks' WHEN outside > 0 THEN 'contradicted' ELSE 'confirmed' END AS verdict "
    "FROM b JOIN m USING (id)"
)


def backtest_crossover_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth and trades of a moving-average crossover on every stored bar series, per window pair."""
    return crossover_grid(read_history(spark, data_dir, BAR))


def _crossover_sql(fast: int, slow: int) -> str:
    def mean(length):
        return f"avg(close) OVER (s ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW)"

    s = cols(BAR.series)
    return (
        f"SELECT {s}, {fast} AS fast, {slow} AS slow, count(*) AS bars, count(*) FILTER (WHERE held) AS held_bars, "
        "count(*) FILTER (WHERE held <> above) AS trades, coalesce(product(change) FILTER (WHERE held), 1) AS growth "
        f"FROM (SELECT *, lag(above, 1, false) OVER s AS held, close / lag(close) OVER s AS change FROM (SELECT *, "
        f"row_number() OVER s >= {slow} AND {mean(fast)} - {mean(slow)} > {TOLERANCE} * {mean(slow)} AS above "
        f"FROM closes WINDOW s AS (PARTITION BY {s} ORDER BY datetime)) "
        f"WINDOW s AS (PARTITION BY {s} ORDER BY datetime)) GROUP BY {s} HAVING count(*) > {slow}"
    )


CROSSOVER_RESULTS_SQL = (
    f"WITH closes AS (SELECT {cols(BAR.series)}, datetime, max(close_price) AS close FROM bar_history "
    f"WHERE close_price > 0 AND isfinite(close_price) GROUP BY ALL) "
    + " UNION ALL ".join(_crossover_sql(*pair) for pair in WINDOW_PAIRS)
)
