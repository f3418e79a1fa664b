"""Analytics jobs over the stored ticks, with the SQL (DuckDB dialect) that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators.ingest import check_batches
from quoteloom.operators.market import correlations, daily_closes, hourly_returns, momentum_portfolio, order_costs, zone_losses
from quoteloom.plans.sql import bad_row
from quoteloom.schema import TICK
from quoteloom.sources.tables import read_codes, read_history, read_table

ORDER_SIZES = (10.0, 100.0, 300.0)
ZONES = ("UTC", "Asia/Shanghai", "America/New_York", "Europe/Berlin")


def order_cost_by_size(spark: SparkSession, data_dir: str, sizes=ORDER_SIZES) -> DataFrame:
    """What market buy orders of several sizes would have cost on each series' stored books."""
    return order_costs(read_history(spark, data_dir, TICK), list(sizes))


def correlate_series(spark: SparkSession, data_dir: str, min_hours: int = 12) -> DataFrame:
    """Which stored instruments move together, by their hourly returns."""
    return correlations(hourly_returns(read_history(spark, data_dir, TICK)), min_hours)


def backtest_momentum_portfolio(spark: SparkSession, data_dir: str, top: int = 3, lookback: int = 5) -> DataFrame:
    """What a portfolio of the instruments that rose most would have gained each day, against holding all."""
    return momentum_portfolio(daily_closes(read_history(spark, data_dir, TICK)), top, lookback)


def compare_store_zones(spark: SparkSession, data_dir: str, zones=ZONES) -> DataFrame:
    """How many ticks a store in each zone would lose or mix up when clocks go back."""
    feed = read_table(spark, data_dir, "clock_change_feed")
    return zone_losses(check_batches(feed, TICK, read_codes(spark, data_dir)[0]).where("accepted"), list(zones))


def _usable(column: str) -> str:
    return f"coalesce({column} > 0 AND {column} < 'infinity'::DOUBLE, false)"


def _books_sql() -> str:
    """Books with the volume on offer up to each ask level and what all of it costs."""
    volumes = [f"CASE WHEN {_usable(f'ask_price_{i}')} AND {_usable(f'ask_volume_{i}')} THEN ask_volume_{i} ELSE 0 END AS v{i}" for i in range(1, 6)]
    prices = [f"CASE WHEN {_usable(f'ask_price_{i}')} THEN ask_price_{i} ELSE 0 END AS p{i}" for i in range(1, 6)]
    top = " AND ".join(_usable(f"{side}_{what}_1") for side in ("bid", "ask") for what in ("price", "volume"))
    return f"SELECT symbol, exchange, (bid_price_1 + ask_price_1) / 2 AS mid, {', '.join(volumes + prices)} FROM tick_history WHERE {top}"


def _paid_sql() -> str:
    before = ["0", "v1", "v1 + v2", "v1 + v2 + v3", "v1 + v2 + v3 + v4"]
    return " + ".join(f"p{i} * greatest(0, least(v{i}, size - ({b})))" for i, b in enumerate(before, 1))


ORDER_COSTS_SQL = (
    f"WITH books AS ({_books_sql()}), orders AS (SELECT symbol, exchange, size, "
    f"CASE WHEN v1 + v2 + v3 + v4 + v5 >= size THEN (({_paid_sql()}) / size - mid) / mid END AS cost "
    "FROM books, (VALUES (10::DOUBLE), (100), (300)) s(size)) "
    "SELECT symbol, exchange, size, count(*) AS books, count(cost) AS filled, avg(cost) AS mean_cost, max(cost) AS max_cost "
    "FROM orders GROUP BY ALL"
)

CORRELATED_SERIES_SQL = (
    "WITH closes AS (SELECT symbol, exchange, date_trunc('hour', datetime) AS hour, "
    "first(last_price ORDER BY datetime DESC, last_price DESC) AS close FROM tick_history "
    f"WHERE {_usable('last_price')} GROUP BY 1, 2, 3), "
    "returns AS (SELECT n.symbol, n.exchange, n.hour, ln(n.close / b.close) AS ret FROM closes n JOIN closes b "
    "ON n.symbol = b.symbol AND n.exchange = b.exchange AND n.hour = b.hour + INTERVAL 1 HOUR) "
    "SELECT a.symbol AS symbol_a, a.exchange AS exchange_a, b.symbol AS symbol_b, b.exchange AS exchange_b, count(*) AS hours, "
    "CASE WHEN max(a.ret) - min(a.ret) >= 1e-12 AND max(b.ret) - min(b.ret) >= 1e-12 THEN corr(a.ret, b.ret) END AS correlation "
    "FROM returns a JOIN returns b ON a.hour = b.hour AND (a.symbol < b.symbol OR (a.symbol = b.symbol AND a.exchange < b.exchange)) "
    "GROUP BY 1, 2, 3, 4 HAVING count(*) >= 12"
)

MOMENTUM_PORTFOLIO_SQL = (
    "WITH traded AS (SELECT symbol, exchange, datetime::DATE AS day, first(last_price ORDER BY datetime DESC, last_price DESC) AS close "
    f"FROM tick_history WHERE {_usable('last_price')} GROUP BY 1, 2, 3), "
    "days AS (SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM traded), "
    "closes AS (SELECT s.symbol, s.exchange, d.day, (SELECT arg_max(t.close, t.day) FROM traded t WHERE t.symbol = s.symbol "
    "AND t.exchange = s.exchange AND t.day <= d.day) AS close FROM (SELECT DISTINCT symbol, exchange FROM traded) s, days d), "
    "scored AS (SELECT n.symbol, n.exchange, n.day, n.close / p.close AS growth, p.close / b.close AS score FROM closes n "
    "JOIN closes p ON p.symbol = n.symbol AND p.exchange = n.exchange AND p.day = n.day - 1 "
    "JOIN closes b ON b.symbol = n.symbol AND b.exchange = n.exchange AND b.day = n.day - 6 WHERE b.close IS NOT NULL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, symbol, exchange) AS place FROM scored), "
    "daily AS (SELECT day, list(symbol || '.' || exchange ORDER BY place) FILTER (place <= 3) AS picks, "
    "avg(growth) FILTER (place <= 3) AS growth, avg(growth) AS market FROM ranked GROUP BY day) "
    "SELECT *, product(growth) OVER (ORDER BY day) AS equity FROM daily"
)

ZONE_LOSSES_SQL = (
    "WITH placed AS (SELECT zone, symbol, exchange, datetime AS instant, batch_id, timezone(zone, datetime) AS store_time "
    "FROM clock_change_feed f, (VALUES ('UTC'), ('Asia/Shanghai'), ('America/New_York'), ('Europe/Berlin')) z(zone) "
    f"WHERE batch_id NOT IN (SELECT b.batch_id FROM clock_change_feed b WHERE {bad_row(TICK, 'b')})), "
    "saved AS (SELECT *, batch_id = min(batch_id) OVER (PARTITION BY zone, symbol, exchange, store_time) AS stored FROM placed), "
    "known AS (SELECT *, bool_or(stored) OVER (PARTITION BY zone, symbol, exchange, instant) AS known FROM saved), "
    "mixed AS (SELECT zone, count(*) AS keys FROM (SELECT zone, symbol, exchange, store_time FROM saved WHERE stored "
    "GROUP BY ALL HAVING count(DISTINCT instant) > 1) GROUP BY zone) "
    "SELECT zone, count(*) FILTER (stored) AS stored_rows, count(*) FILTER (NOT stored) AS skipped_rows, "
    "count(*) FILTER (NOT known) AS lost_rows, coalesce((SELECT keys FROM mixed m WHERE m.zone = k.zone), 0) AS mixed_keys "
    "FROM known k GROUP BY zone"
)
