"""Batches, ranges and zones that must not lose or mix up rows.  All values are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rows import BAR, TICK, codes, feed, stored_prices, utc
from quoteloom.operators import query as query_module
from quoteloom.operators import series as series_module
from quoteloom.operators.backtest import crossover_grid
from quoteloom.operators.bars import bars_from_ticks, complete_minutes, resample_bars
from quoteloom.operators.quality import repeated_hour_collisions
from quoteloom.operators.query import checked_overview, load_ranges
from quoteloom import store as store_module
from quoteloom.store import MarketStore

T1, T2 = utc(2024, 1, 2, 9, 30), utc(2024, 1, 3, 9, 31)


def save(spark, store, kind, rows):
    ex, iv = codes(spark)
    store.save_feed(kind, feed(spark, kind, rows), ex, iv if kind is BAR else None)


def test_two_rejected_batches_with_one_id_are_both_quarantined(spark):
    store = MarketStore.scratch(spark)
    for symbol in ("S1", "S2", "S1"):  # the last is a replay
        save(spark, store, TICK, [dict(symbol=symbol, exchange="nowhere", at=T1, price=1.0)] * 2)
    assert sorted(r.symbol for r in store.quarantine(TICK).collect()) == ["S1", "S1", "S2", "S2"]


def test_saves_prune_by_time_with_many_series(spark, monkeypatch):
    monkeypatch.setattr(series_module.localize, "__defaults__", (1,))
    store = MarketStore.scratch(spark)
    rows = [dict(symbol=s, at=T1, price=1.0) for s in ("S1", "S2", "S3")]
    save(spark, store, TICK, rows)
    save(spark, store, TICK, [r | {"price": 2.0} for r in rows] + [dict(symbol="S1", at=T2, price=3.0)])
    assert sorted(p for *_, p in stored_prices(store, TICK)) == [1.0, 1.0, 1.0, 3.0]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_bars_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        text = ["2025-03-09 02:30:10.5", "2025-03-09 03:30:10", "2025-11-02 01:30:00", "2025-11-02 01:59:59.999999"]
        ticks = spark.createDataFrame([("S", "X", t, 1.0) for t in text], "symbol string, exchange string, t string, last_price double").selectExpr(
            "symbol", "exchange", "cast(t AS timestamp_ntz) AS datetime", "last_price", "1D AS last_volume", "0D AS open_interest"
        )
        bars = bars_from_ticks(ticks)
        minutes = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 30), datetime(2025, 11, 2, 1, 30), datetime(2025, 11, 2, 1, 59)]
        assert sorted(r.datetime for r in bars.collect()) == minutes
        assert sorted(r.datetime for r in resample_bars(bars).collect()) == sorted({m.replace(minute=0) for m in minutes})
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_endless_and_malformed_requests_leave_others_intact(spark):
    store = MarketStore.scratch(spark)
    save(spark, store, TICK, [dict(symbol="S1", at=t, price=1.0) for t in (T2, T1)])
    day = "2024-01-02 00:00:00"
    requests = spark.createDataFrame(
        [(2, "0001-01-01 00:00:00", "9999-12-31 00:00:00"), (1, day + "+00:00", "2024-01-04 00:00:00"), (3, day + "+99:99", day), (4, day + "-05:30", day)],
        "request_id long, start_text string, end_text string",
    ).selectExpr("*", "'S1' AS symbol", "'XA' AS exchange")
    got = [(r.request_id, r.datetime.day) for r in load_ranges(store.data(TICK), requests, TICK).collect()]
    assert got == [(1, 2), (1, 3), (2, 2), (2, 3)]


@pytest.mark.parametrize("own_scans", [8, 1, 0])
def test_each_series_is_read_within_its_own_ranges(spark, monkeypatch, own_scans):
    """S1 is asked for all six days in overlapping parts, S2 and S3 for single days."""
    monkeypatch.setattr(query_module, "OWN_SCANS", own_scans)
    monkeypatch.setattr(query_module, "MAX_SPANS", 2)
    store = MarketStore.scratch(spark)
    days = [utc(2024, 1, d, 9) for d in range(2, 8)]
    save(spark, store, TICK, [dict(symbol=s, at=t, price=1.0) for s in ("S1", "S2", "S3", "S4") for t in days])
    asked = [("S1", 2, 4), ("S1", 3, 5), ("S1", 5, 8), ("S1", 3, 4), ("S2", 2, 3), ("S2", 7, 8), ("S3", 4, 5)]
    requests = spark.createDataFrame(
        [(i, s, "XA", f"2024-01-0{a} 00:00:00", f"2024-01-0{b} 00:00:00") for i, (s, a, b) in enumerate(asked)],
        "request_id long, symbol string, exchange string, start_text string, end_text string",
    )
    bounds = requests.selectExpr("symbol", "exchange", "cast(start_text AS timestamp_ntz) AS range_start", "cast(end_text AS timestamp_ntz) AS range_end")
    merged = query_module.merge_ranges(bounds, list(TICK.series))
    spans = sorted((r.symbol, r.range_start.day, r.range_end.day) for r in merged.collect())
    assert spans == [("S1", 2, 8), ("S2", 2, 3), ("S2", 7, 8), ("S3", 4, 5)]
    read = sorted((r.symbol, r.datetime.day) for r in query_module.within_ranges(store.data(TICK), merged, list(TICK.series)).collect())
    own = sorted((s, d) for s, a, b in spans for d in range(a, b))
    assert read == own if own_scans == 8 else set(own) <= set(read)
    got = [(r.request_id, r.datetime.day) for r in load_ranges(store.data(TICK), requests, TICK).collect()]
    assert got == [(i, d) for i, (_, a, b) in enumerate(asked) for d in range(a, b)]


def test_overview_listing_fails_before_it_returns_rows(spark):
    overview = spark.createDataFrame([("S", "XA", 1), ("S", "??", 1)], "symbol string, exchange string, count long").selectExpr(
        "*", "cast(NULL AS timestamp_ntz) AS start", "cast(NULL AS timestamp_ntz) AS end"
    )
    with pytest.raises(ValueError, match="unknown code"):
        checked_overview(overview, TICK, codes(spark)[0])
    assert checked_overview(overview.where("exchange = 'XA'"), TICK, codes(spark)[0]).count() == 1


def test_rezoning_ticks_leaves_bars_in_their_zone(spark):
    store = MarketStore.scratch(spark)
    for kind in (BAR, TICK):
        save(spark, store, kind, [dict(symbol="S1", at=T1, price=1.0)])
    store.rezone(TICK, "Asia/Shanghai")
    again = MarketStore(spark, store.database, store.location)
    for kind in (BAR, TICK):
        save(spark, again, kind, [dict(symbol="S1", at=T1, price=2.0)])
    assert stored_prices(again, BAR) == [("S1", datetime(2024, 1, 2, 9, 30), 1.0)]
    assert stored_prices(again, TICK) == [("S1", datetime(2024, 1, 2, 17, 30), 1.0)]


def test_released_batches_leave_the_quarantine(spark):
    store = MarketStore.scratch(spark)
    mendable = dict(batch_id=1, symbol="", exchange="xa", vt_symbol="S.1.XA", at=T1, price=1.0)
    save(spark, store, TICK, [mendable, dict(batch_id=2, symbol=None, vt_symbol="none", at=T1, price=1.0)])
    report = store.release_quarantine(TICK, codes(spark)[0])
    assert sorted(tuple(r)[1:] for r in report.collect()) == [(1, 1, 1, True, 1, 0), (2, 1, 0, False, 0, 0)]
    assert [r.batch_id for r in store.quarantine(TICK).collect()] == [2]
    assert [(r.symbol, r.exchange, r["count"]) for r in store.overview(TICK).collect()] == [("S.1", "XA", 1)]


def test_stopped_overview_write_leaves_the_old_version(spark, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_EVERY", 2)
    store = MarketStore.scratch(spark)
    save(spark, store, TICK, [dict(symbol="S1", at=T1, price=1.0)])
    before = store.overview(TICK).collect()

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "_set_properties", stop)
        store.replace_overview(TICK, store.overview(TICK).where("false"))
    assert store.overview(TICK).collect() == before
    for price in (2.0, 3.0, 4.0):
        save(spark, store, TICK, [dict(symbol="S1", at=T2, price=price)])
    assert [r["count"] for r in store.overview(TICK).collect()] == [2]
    versions = {r.partition.split("/")[0] for r in spark.sql(f"SHOW PARTITIONS {store.overview_table(TICK)}").collect()}
    assert len(versions) == 2


@pytest.mark.parametrize("stop_at", ["replace_overview", "_set_properties"])
def test_stopped_move_to_another_zone_shifts_nothing_twice(spark, monkeypatch, stop_at):
    store = MarketStore.scratch(spark)
    save(spark, store, TICK, [dict(symbol="S1", at=T1, price=1.0)])
    real = getattr(store, stop_at)

    def stop(*args, **values):
        if stop_at == "replace_overview" or (args[0] == store.table(TICK) and "db_tz" in values):
            raise KeyboardInterrupt
        real(*args, **values)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, stop_at, stop)
        store.move_zone("Asia/Shanghai")
    again = MarketStore(spark, store.database, store.location)
    again.move_zone("Asia/Shanghai")
    save(spark, again, TICK, [dict(symbol="S1", at=T1, price=2.0)])
    assert stored_prices(again, TICK) == [("S1", datetime(2024, 1, 2, 17, 30), 1.0)]
    assert [(r.start, r.end) for r in again.overview(TICK).collect()] == [(datetime(2024, 1, 2, 17, 30),) * 2]


def test_minutes_without_a_bar_are_built_from_ticks(spark):
    store = MarketStore.scratch(spark)
    save(spark, store, BAR, [dict(symbol="S1", at=T1, price=9.0), dict(symbol="S1", interval="1h", at=T2, price=9.0)])
    save(spark, store, TICK, [dict(symbol="S1", at=t, price=1.0) for t in (T1, T2)])
    rows = complete_minutes(store.data(BAR), store.data(TICK)).orderBy("datetime").collect()
    assert [(r.interval, r.close_price, r.source) for r in rows] == [("1m", 9.0, "bar"), ("1m", 1.0, "tick")]


@pytest.mark.parametrize("zone,hour", [("America/New_York", utc(2024, 11, 3, 5, 30)), ("Europe/Berlin", utc(2024, 10, 27, 0, 30))])
def test_instants_an_hour_apart_share_a_key_when_clocks_go_back(spark, zone, hour):
    times = [hour, hour + timedelta(hours=1), hour + timedelta(hours=1), hour + timedelta(hours=2)]
    ticks = feed(spark, TICK, [dict(symbol="S1", at=t) for t in times])
    found = repeated_hour_collisions(ticks, zone).collect()
    assert [(r.store_time.hour, r.instants, r.rows) for r in found] == [(1 if "York" in zone else 2, 2, 3)]


def test_second_import_adds_only_new_keys(spark):
    store = MarketStore.scratch(spark)
    other = MarketStore.scratch(spark)
    save(spark, other, TICK, [dict(symbol="S1", at=T1, price=1.0)] * 2)
    store.import_rows(TICK, other.data(TICK))
    save(spark, other, TICK, [dict(symbol="S1", at=T2, price=2.0)])
    store.import_rows(TICK, other.data(TICK))
    assert [p for *_, p in stored_prices(store, TICK)] == [1.0, 1.0, 2.0]
    assert [r["count"] for r in store.overview(TICK).collect()] == [3]


def test_backtest_does_not_depend_on_slices(spark):
    """Made-up closes that swing, so that every window pair trades."""
    bars = spark.range(400).selectExpr(
        "'S1' AS symbol", "'XA' AS exchange", "'1m' AS interval", "timestamp_ntz'2024-01-01 20:00:00' + make_dt_interval(0, 0, id) AS datetime",
        "100 + 10 * sin(id / 25) AS close_price",
    )
    whole, sliced = (crossover_grid(bars, slice_rows=n).orderBy("fast").collect() for n in (50_000, 25))
    assert all(r.trades > 3 and r.growth > 1 for r in whole)
    assert [r[:8] for r in sliced] == [r[:8] for r in whole]
    assert [r.growth for r in sliced] == pytest.approx([r.growth for r in whole])


def test_ranks_follow_time_in_a_series_with_bursts(spark):
    """Made-up ticks: one an hour for a hundred hours, then eight hundred in one minute, some at one time."""
    rows = spark.range(900).selectExpr(
        "'S' AS symbol", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, least(id, 100), 0, greatest(id - 100, 0) DIV 3 / 10) AS datetime"
    )
    ranked = series_module.time_ranks(rows.union(rows.limit(1).selectExpr("'T'", "datetime")), ["symbol"])
    got = ranked.where("symbol = 'S'").orderBy("_rank").collect()
    assert [r["_rank"] for r in got] == list(range(900))
    assert [r.datetime for r in got] == sorted(r.datetime for r in got)
    assert [r["_rank"] for r in ranked.where("symbol = 'T'").collect()] == [0]
