"""Column functions and operators on small inputs, checked against plain Python."""

import math
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import BAR, TICK, utc
from test_support import data_dir
from quoteloom.functions.time import from_store_time, parse_bound, rezone, to_store_time
from quoteloom.operators.bars import bars_from_ticks, resample_bars
from quoteloom.operators.gaps import consecutive_times
from quoteloom.operators.ingest import resolve_first_writes
from quoteloom.operators.quality import book_problem, ohlc_problem
from quoteloom.operators.stats import distinct_times, feed_lag, spread_quantiles
from quoteloom.sources.tables import read_feed, read_history


@pytest.fixture
def los_angeles(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def test_store_time_does_not_depend_on_session_zone(spark, los_angeles):
    df = spark.createDataFrame([(utc(2024, 1, 2, 1, 30, 0, 123456),)], "t timestamp")
    row = df.select(
        to_store_time("t", "Asia/Shanghai").alias("s"),
        to_store_time("t", "UTC").alias("u"),
        F.unix_micros(from_store_time(to_store_time("t", "Asia/Shanghai"), "Asia/Shanghai")).alias("back"),
        F.unix_micros("t").alias("micros"),
    ).first()
    assert row["s"] == datetime(2024, 1, 2, 9, 30, 0, 123456)
    assert row["u"] == datetime(2024, 1, 2, 1, 30, 0, 123456)
    assert row["back"] == row["micros"]


def test_rezone_keeps_the_instant(spark):
    df = spark.createDataFrame([(datetime(2025, 6, 1, 16, 0),)], "t timestamp_ntz")
    assert df.select(rezone("t", "UTC", "Asia/Shanghai")).first()[0] == datetime(2025, 6, 2, 0, 0)


@pytest.mark.parametrize("text,expected", [
    ("2025-06-11 02:55:38", datetime(2025, 6, 11, 2, 55, 38)),
    ("2025-06-11 02:55:38.000001", datetime(2025, 6, 11, 2, 55, 38, 1)),
    ("2025-06-11 02:55:38+08:00", datetime(2025, 6, 10, 18, 55, 38)),
    ("2025-06-11 02:55:38.5+00:00", datetime(2025, 6, 11, 2, 55, 38, 500000)),
    ("2025-06-11 02:55:38-05:30", None),
    ("2025-06-11T02:55:38", None),
    ("2025-06-11", None),
    ("junk", None),
    ("2025-13-40 00:00:00", None),
    (None, None),
])
def test_parse_bound(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_bound("t")).first()[0] == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 40)), min_size=0, max_size=40))
def test_consecutive_times_match_a_sorted_scan(spark, points):
    base = datetime(2025, 6, 1)
    rows = [(s, base + timedelta(seconds=t)) for s, t in points]
    df = spark.createDataFrame(rows, "symbol string, datetime timestamp_ntz")
    got = sorted(tuple(r) for r in consecutive_times(df, ["symbol"], F.lit(7_000_000)).collect())
    want = []
    for s in ("A", "B"):
        times = sorted({t for sym, t in rows if sym == s})
        want += [(s, a, b) for a, b in zip(times, times[1:])]
    assert got == sorted(want)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 4), st.integers(0, 5)), min_size=1, max_size=25),
    st.lists(st.integers(0, 5), max_size=4),
)
def test_first_write_wins_matches_a_batch_by_batch_model(spark, feed_rows, held):
    """Set-based decision equals applying batches one at a time in batch order."""
    base = datetime(2025, 6, 1)
    rows = [(b, "S", "X", base + timedelta(minutes=t), float(i)) for i, (b, t) in enumerate(feed_rows)]
    batch = spark.createDataFrame(rows, "batch_id long, symbol string, exchange string, datetime timestamp_ntz, last_price double")
    stored = spark.createDataFrame([("S", "X", base + timedelta(minutes=t)) for t in held],
                                   "symbol string, exchange string, datetime timestamp_ntz")
    got = sorted((r["batch_id"], r["datetime"], r["last_price"]) for r in
                 resolve_first_writes(batch, stored, TICK).where("stored").collect())
    seen = {base + timedelta(minutes=t) for t in held}
    want = []
    for b in sorted({r[0] for r in rows}):
        new = [r for r in rows if r[0] == b and r[3] not in seen]
        want += [(r[0], r[3], r[4]) for r in new]
        seen |= {r[3] for r in new}
    assert got == sorted(want)


def test_minute_bars_break_ties_towards_the_largest(spark):
    m = datetime(2025, 6, 2, 10, 0)
    ticks = spark.createDataFrame([
        ("S", "X", m + timedelta(seconds=1), 5.0, 2.0, 100.0),
        ("S", "X", m + timedelta(seconds=1), 7.0, None, 90.0),
        ("S", "X", m + timedelta(seconds=30), 6.0, 1.0, None),
        ("S", "X", m + timedelta(seconds=59), 4.0, 3.0, 80.0),
        ("S", "X", m + timedelta(seconds=59), 9.0, 1.0, 70.0),
        ("S", "X", m + timedelta(seconds=20), float("nan"), 5.0, 1.0),
        ("S", "X", m + timedelta(seconds=21), None, 5.0, 1.0),
    ], "symbol string, exchange string, datetime timestamp_ntz, last_price double, last_volume double, open_interest double")
    bar = bars_from_ticks(ticks).first().asDict()
    assert bar["datetime"] == m and bar["interval"] == "1m"
    assert (bar["open_price"], bar["close_price"]) == (7.0, 9.0)
    assert (bar["high_price"], bar["low_price"]) == (9.0, 4.0)
    assert bar["volume"] == 7.0
    assert bar["turnover"] == 5 * 2 + 6 * 1 + 4 * 3 + 9 * 1
    assert bar["open_interest"] == 80.0


def test_hourly_roll_up_skips_nulls_and_nan_per_column(spark):
    h = datetime(2025, 6, 2, 10, 0)
    nan = float("nan")
    bars = spark.createDataFrame([
        ("S", "X", h, "1m", None, nan, 1.0, None, 5.0, 2.0, 10.0),
        ("S", "X", h + timedelta(minutes=1), "1m", 3.0, 30.0, 2.0, 8.0, 9.0, 1.0, nan),
        ("S", "X", h + timedelta(minutes=2), "1m", 4.0, None, None, nan, 6.0, 3.0, 11.0),
        ("S", "X", h + timedelta(minutes=3), "1h", 100.0, 100.0, 100.0, 100.0, 100.0, 100.0, 100.0),
    ], BAR.schema)
    bar = resample_bars(bars).first().asDict()
    assert bar["interval"] == "1h" and bar["datetime"] == h
    assert bar["open_price"] == 8.0 and bar["close_price"] == 11.0
    assert bar["high_price"] == 9.0 and bar["low_price"] == 1.0
    assert bar["volume"] == 7.0 and bar["turnover"] == 30.0 and bar["open_interest"] == 2.0


def test_book_and_ohlc_checks(spark):
    nan = float("nan")
    books = spark.createDataFrame([
        (10.0, 9.0, 8.0, 0.0, None, 11.0, 12.0, 13.0, None, 0.0),
        (10.0, 9.0, 8.0, 7.0, 6.0, 10.0, 12.0, 13.0, 14.0, 15.0),
        (10.0, 10.0, 8.0, None, None, 11.0, 12.0, 13.0, 14.0, 15.0),
        (10.0, 0.0, 11.0, None, None, 12.0, 13.0, 13.0, 14.0, 15.0),
        (10.0, 9.0, None, 8.0, None, 11.0, 10.5, None, None, None),
    ], ", ".join(f"bid_price_{i} double" for i in range(1, 6)) + ", " +
       ", ".join(f"ask_price_{i} double" for i in range(1, 6)))
    assert [r[0] for r in books.select(book_problem()).collect()] == [
        None, "crossed", "bid_order", "bid_order", "ask_order"]
    bars = spark.createDataFrame([
        (1.0, 5.0, 4.0, 2.0, 1.0), (3.0, 2.0, 1.0, 2.0, 1.0), (5.0, 6.0, 4.0, 7.0, 1.0),
        (5.0, 6.0, 4.0, 5.0, -1.0), (nan, 1.0, 2.0, 9.0, 1.0), (5.0, None, 4.0, 3.0, nan),
    ], "open_price double, high_price double, low_price double, close_price double, volume double")
    assert [r[0] for r in bars.select(ohlc_problem()).collect()] == [
        "open_outside", "open_outside", "close_outside", "negative_volume", "high_below_low", "close_outside"]


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= slack for r in ranks)


def test_spread_quantiles_are_within_the_rank_bound(spark):
    ticks = read_history(spark, data_dir("sf0.01"), TICK)
    got = {(r["symbol"], r["exchange"]): r for r in spread_quantiles(ticks).collect()}
    pdf = ticks.select("symbol", "exchange", "bid_price_1", "ask_price_1").toPandas()
    ok = pdf.bid_price_1.notna() & pdf.ask_price_1.notna() & (pdf.bid_price_1 > 0) & (pdf.ask_price_1 > 0)
    ok &= ~pdf.bid_price_1.isna() & ~pdf.ask_price_1.isna()
    pdf = pdf[ok].assign(spread=lambda d: d.ask_price_1 - d.bid_price_1)
    assert len(got) == pdf.groupby(["symbol", "exchange"]).ngroups
    for key, g in pdf.groupby(["symbol", "exchange"]):
        row = got[key]
        assert row["n"] == len(g)
        assert _rank_ok(g.spread.tolist(), row["p50"], 0.5)
        assert _rank_ok(g.spread.tolist(), row["p99"], 0.99)


def test_feed_lag_quantiles_are_within_the_rank_bound(spark):
    feed = read_feed(spark, data_dir("sf0.01"), TICK)
    got = {r["gateway_name"]: r for r in feed_lag(feed).collect()}
    pdf = feed.select("gateway_name", (F.unix_micros("received_at") - F.unix_micros("datetime")).alias("us")).toPandas()
    for gw, g in pdf.groupby("gateway_name"):
        lags = (g.us / 1e6).tolist()
        assert got[gw]["n"] == len(lags) and got[gw]["max_lag"] == max(lags)
        assert _rank_ok(lags, got[gw]["p50"], 0.5) and _rank_ok(lags, got[gw]["p95"], 0.95)


def test_distinct_times_are_close(spark):
    ticks = read_history(spark, data_dir("sf0.01"), TICK)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in ticks.groupBy("symbol", "exchange").agg(
        F.count(F.lit(1)), F.count_distinct("datetime")).collect()}
    for r in distinct_times(ticks).collect():
        rows, distinct = exact[(r["symbol"], r["exchange"])]
        assert r["rows"] == rows
        assert abs(r["distinct_times"] - distinct) <= 0.05 * distinct



def test_span_pushdown_is_zone_free(spark, los_angeles):
    from quoteloom.operators.ingest import within_span

    df = spark.createDataFrame([(datetime(2025, 6, 2, 10, 0, 0, 5),), (datetime(2025, 6, 2, 11),)], "datetime timestamp_ntz")
    kept = within_span(df, (datetime(2025, 6, 2, 10, 0, 0, 5), datetime(2025, 6, 2, 10, 30))).collect()
    assert [r[0] for r in kept] == [datetime(2025, 6, 2, 10, 0, 0, 5)]
    assert within_span(df, (None, None)).count() == 0


def test_local_table_round_trips_values(spark, los_angeles):
    from quoteloom.operators.series import local_table

    schema = "s string, n long, x double, t timestamp_ntz, i timestamp"
    rows = spark.createDataFrame(
        [("a'b", 1, 2.5, datetime(2025, 6, 2, 10, 0, 0, 7), utc(2025, 6, 2, 1, 0)), (None, None, None, None, None)], schema
    ).collect()
    table = local_table(spark, rows, spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, table.collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert local_table(spark, [], table.schema).count() == 0


def test_series_lists_cost_the_same_few_calls_however_long(spark, monkeypatch):
    from quoteloom.operators.series import local_table, restrict_to_series

    rows = spark.range(3).select(F.col("id").cast("string").alias("symbol"), F.lit("${spark.master}").alias("exchange"))
    client, calls = type(spark.sparkContext._gateway._gateway_client), []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda self, *a, **k: calls.append(1) or send(self, *a, **k))

    def cost(n):
        listed = [{"symbol": str(i), "exchange": "${spark.master}"} for i in range(n)]
        calls.clear()
        held = local_table(spark, listed, rows.schema)
        kept = restrict_to_series(rows, held, ["symbol", "exchange"], listed)
        return len(calls), kept.count(), held.count()

    assert cost(2)[1:] == (2, 2)
    calls_for_few, calls_for_many = cost(2)[0], cost(1000)[0]
    assert calls_for_many < calls_for_few + 100


def test_correlations_across_blocks_without_a_row_per_pair_and_hour(spark):
    import numpy as np

    from quoteloom.operators.market import correlations

    rng = np.random.default_rng(5)
    hours = [datetime(2025, 6, 2, h) for h in range(20)]
    series = {f"S{i}": {h: float(v) for h, v in zip(hours, rng.normal(size=20)) if rng.random() < 0.8} for i in range(7)}
    series["S3"] = dict.fromkeys(hours, 0.25)  # has no correlation
    rows = [(s, "X", h, v) for s, held in series.items() for h, v in held.items()]
    found = correlations(spark.createDataFrame(rows, "symbol string, exchange string, hour timestamp_ntz, ret double"), 12, per_block=2)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r["symbol_a"], r["symbol_b"]): (r["hours"], r["correlation"]) for r in found.collect()}
    for a in series:
        for b in series:
            common = sorted(series[a].keys() & series[b].keys())
            if a >= b or len(common) < 12:
                assert (a, b) not in got
                continue
            n, value = got.pop((a, b))
            assert n == len(common)
            if "S3" in (a, b):
                assert value is None
            else:
                assert value == pytest.approx(np.corrcoef([series[a][h] for h in common], [series[b][h] for h in common])[0, 1])
    assert not got
