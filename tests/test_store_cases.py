"""Store behaviour on small hand-built batches, for bars and ticks alike."""

from datetime import datetime, timedelta

import pytest

from rows import BAR, TICK, codes, feed, naive, overview_rows, stored_prices, utc
from quoteloom.functions.time import from_store_time
from quoteloom.operators.query import load_series
from quoteloom.store import MarketStore

T1, T2, T3 = utc(2024, 1, 2, 9, 30), utc(2024, 1, 2, 9, 31), utc(2024, 1, 2, 9, 32)
KINDS = [BAR, TICK]


def save(spark, store, kind, rows):
    ex, iv = codes(spark)
    store.save_feed(kind, feed(spark, kind, rows), ex, iv if kind is BAR else None)


def series(kind, symbol="S1", exchange="XA", interval="1m"):
    base = {"symbol": symbol, "exchange": exchange}
    if kind is BAR:
        base["interval"] = interval
    return base


def overview_row(kind, count, start, end, symbol="S1", exchange="XA", interval="1m"):
    head = (symbol, exchange, interval) if kind is BAR else (symbol, exchange)
    return (*head, count, naive(start), naive(end))


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_first_write_wins(spark, kind):
    store = MarketStore.scratch(spark)
    save(spark, store, kind, [dict(symbol="S1", at=T1, price=10.0)])
    save(spark, store, kind, [dict(symbol="S1", at=T1, price=99.0), dict(symbol="S1", at=T2, price=11.0)])
    assert stored_prices(store, kind) == [("S1", naive(T1), 10.0), ("S1", naive(T2), 11.0)]
    assert overview_rows(store, kind) == [overview_row(kind, 2, T1, T2)]


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_replay_changes_nothing(spark, kind):
    store = MarketStore.scratch(spark)
    rows = [dict(symbol="S1", at=T1, price=10.0), dict(symbol="S1", at=T2, price=11.0)]
    save(spark, store, kind, rows)
    first = (stored_prices(store, kind), overview_rows(store, kind))
    save(spark, store, kind, rows)
    assert (stored_prices(store, kind), overview_rows(store, kind)) == first


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_backfill_widens_range_and_loads_in_order(spark, kind):
    store = MarketStore.scratch(spark)
    save(spark, store, kind, [dict(symbol="S1", at=T3, price=3.0)])
    save(spark, store, kind, [dict(symbol="S1", at=T1, price=1.0)])
    loaded = load_series(store.data(kind), kind, series(kind), "2024-01-01 00:00:00", "2024-01-03 00:00:00")
    assert [r["datetime"] for r in loaded.collect()] == [naive(T1), naive(T3)]
    assert overview_rows(store, kind) == [overview_row(kind, 2, T1, T3)]


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_same_key_in_one_batch_is_kept_twice(spark, kind):
    store = MarketStore.scratch(spark)
    save(spark, store, kind, [dict(symbol="S1", at=T1, price=10.0), dict(symbol="S1", at=T1, price=11.0)])
    assert len(stored_prices(store, kind)) == 2
    assert overview_rows(store, kind) == [overview_row(kind, 2, T1, T1)]


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_null_price_widens_range_but_is_not_counted(spark, kind):
    store = MarketStore.scratch(spark)
    save(spark, store, kind, [dict(symbol="S1", at=T1, price=10.0), dict(symbol="S1", at=T2, price=None)])
    assert len(stored_prices(store, kind)) == 2
    assert overview_rows(store, kind) == [overview_row(kind, 1, T1, T2)]
    req = spark.createDataFrame([(1, *series(kind).values())], ["request_id", *series(kind)])
    assert [r["count"] for r in store.delete_requests(kind, req).collect()] == [1]


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_mixed_batch_gets_one_overview_row_per_series(spark, kind):
    store = MarketStore.scratch(spark)
    rows = [dict(symbol=s, exchange=e, at=T1, price=1.0) for s in ("S1", "S2") for e in ("XA", "XB")]
    save(spark, store, kind, rows)
    ov = store.overview(kind)
    assert ov.count() == 4
    assert ("interval" in ov.columns) == (kind is BAR)


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_empty_batch_is_a_no_op(spark, kind):
    store = MarketStore.scratch(spark)
    save(spark, store, kind, [dict(symbol="S1", at=T1, price=10.0)])
    before = (stored_prices(store, kind), overview_rows(store, kind))
    save(spark, store, kind, [])
    assert (stored_prices(store, kind), overview_rows(store, kind)) == before


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_closed_range_includes_both_bounds_only(spark, kind):
    store = MarketStore.scratch(spark)
    lo, hi = utc(2024, 1, 2, 10), utc(2024, 1, 2, 11)
    micro = timedelta(microseconds=1)
    save(spark, store, kind, [dict(symbol="S1", at=t, price=1.0) for t in (lo - micro, lo, hi, hi + micro)])
    got = load_series(store.data(kind), kind, series(kind), "2024-01-02 10:00:00", "2024-01-02 11:00:00")
    assert [r["datetime"] for r in got.collect()] == [naive(lo), naive(hi)]
    empty = load_series(store.data(kind), kind, series(kind), "2024-01-02 11:00:00", "2024-01-02 10:00:00")
    assert empty.count() == 0 and empty.columns == [*kind.column_names, "gateway_name"]


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_unknown_series_loads_empty_and_deletes_zero(spark, kind):
    store = MarketStore.scratch(spark)
    assert load_series(store.data(kind), kind, series(kind, "NOPE"), "2024-01-01 00:00:00",
                       "2024-12-31 00:00:00").count() == 0
    req = spark.createDataFrame([(7, *series(kind, "NOPE").values())], ["request_id", *series(kind)])
    assert [tuple(r) for r in store.delete_requests(kind, req).collect()] == [(7, *series(kind, "NOPE").values(), 0)]


def test_delete_keeps_other_intervals_of_the_symbol(spark):
    store = MarketStore.scratch(spark)
    save(spark, store, BAR, [dict(symbol="S1", interval="1h", at=T1, price=1.0),
                             dict(symbol="S1", interval="d", at=T1, price=2.0)])
    req = spark.createDataFrame([(1, "S1", "XA", "1h")], "request_id long, symbol string, exchange string, interval string")
    assert [r["count"] for r in store.delete_requests(BAR, req).collect()] == [1]
    assert [r["interval"] for r in store.data(BAR).collect()] == ["d"]
    assert [r[2] for r in overview_rows(store, BAR)] == ["d"]


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_delete_then_save_lets_new_values_in(spark, kind):
    store = MarketStore.scratch(spark)
    save(spark, store, kind, [dict(symbol="S1", at=T1, price=10.0)])
    req = spark.createDataFrame([(1, *series(kind).values())], ["request_id", *series(kind)])
    store.delete_requests(kind, req).collect()
    assert store.data(kind).count() == 0 and store.overview(kind).count() == 0
    save(spark, store, kind, [dict(symbol="S1", at=T1, price=99.0)])
    assert stored_prices(store, kind) == [("S1", naive(T1), 99.0)]
    assert overview_rows(store, kind) == [overview_row(kind, 1, T1, T1)]


def test_repeated_delete_requests_count_once(spark):
    store = MarketStore.scratch(spark)
    save(spark, store, TICK, [dict(symbol="S1", at=T1, price=1.0), dict(symbol="S1", at=T2, price=2.0)])
    req = spark.createDataFrame([(5, "S1", "XA"), (9, "S1", "XA")], "request_id long, symbol string, exchange string")
    assert sorted(tuple(r) for r in store.delete_requests(TICK, req).collect()) == [(5, "S1", "XA", 2), (9, "S1", "XA", 0)]


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_precision_survives(spark, kind):
    store = MarketStore.scratch(spark)
    save(spark, store, kind, [dict(symbol="S1", at=T1, price=3850.2, volume=16777217.0)])
    row = store.data(kind).first()
    assert row["volume"] == 16777217.0 and row[kind.priced] == 3850.2


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_store_zone(spark, kind):
    store = MarketStore.scratch(spark, db_tz="Asia/Shanghai")
    at = utc(2024, 1, 2, 1, 30)
    save(spark, store, kind, [dict(symbol="S1", at=at, price=1.0)])
    assert store.data(kind).first()["datetime"] == datetime(2024, 1, 2, 9, 30)
    found = load_series(store.data(kind), kind, series(kind), "2024-01-02 01:30:00+00:00",
                        "2024-01-02 01:30:00+00:00", db_tz="Asia/Shanghai")
    assert found.count() == 1
    instant = store.data(kind).select(from_store_time("datetime", "Asia/Shanghai").alias("i")).first()["i"]
    assert instant.timestamp() == at.timestamp()


def test_repeated_hour_maps_two_instants_to_one_key(spark):
    store = MarketStore.scratch(spark, db_tz="America/New_York")
    save(spark, store, TICK, [dict(symbol="S1", at=utc(2024, 11, 3, 5, 30), price=1.0)])
    save(spark, store, TICK, [dict(symbol="S1", at=utc(2024, 11, 3, 6, 30), price=2.0)])
    assert stored_prices(store, TICK) == [("S1", datetime(2024, 11, 3, 1, 30), 1.0)]


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_interrupted_save_is_repaired_by_rerun(spark, kind):
    store = MarketStore.scratch(spark)
    ex, iv = codes(spark)
    rows = feed(spark, kind, [dict(symbol="S1", at=T1, price=1.0), dict(symbol="S1", at=T2, price=2.0)])
    result = store.resolve_feed(kind, rows, ex, iv if kind is BAR else None)
    store.append(kind, result.rows.where("stored").select(*kind.column_names))
    assert store.overview(kind).count() == 0
    store.save_feed(kind, rows, ex, iv if kind is BAR else None)
    assert len(stored_prices(store, kind)) == 2
    assert overview_rows(store, kind) == [overview_row(kind, 2, T1, T2)]


@pytest.mark.parametrize("bad", [dict(symbol=None), dict(symbol=""), dict(exchange=None), dict(exchange="xa"),
                                 dict(exchange="XA "), dict(exchange="ZZ")])
@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_bad_key_rejects_the_whole_batch(spark, kind, bad):
    store = MarketStore.scratch(spark)
    good = dict(symbol="S1", at=T1, price=1.0)
    save(spark, store, kind, [good, dict(good, at=T2, **bad)])
    assert store.data(kind).count() == 0
    assert sorted(r["bad"] for r in store.quarantine(kind).collect()) == [False, True]


@pytest.mark.parametrize("bad", [None, "", "1H", "1min"])
def test_bad_interval_rejects_the_bar_batch(spark, bad):
    store = MarketStore.scratch(spark)
    save(spark, store, BAR, [dict(symbol="S1", at=T1, price=1.0), dict(symbol="S1", interval=bad, at=T2, price=1.0)])
    assert store.data(BAR).count() == 0


# Made-up symbols with leading zeros, separators, quotes, CJK text and odd lengths.
AWKWARD = ["000001", "BTC/USDT", "a=b", "O'X", "螺纹", "Z" * 60, "trailing ", "%41", "a\\b"]


@pytest.mark.parametrize("kind", KINDS, ids=lambda k: k.name)
def test_awkward_symbols_round_trip(spark, kind):
    store = MarketStore.scratch(spark)
    save(spark, store, kind, [dict(symbol=s, at=T1, price=1.0) for s in AWKWARD])
    assert sorted(r["symbol"] for r in store.data(kind).collect()) == sorted(AWKWARD)
    for s in AWKWARD:
        got = load_series(store.data(kind), kind, series(kind, s), "2024-01-01 00:00:00", "2024-01-03 00:00:00")
        assert [r["symbol"] for r in got.collect()] == [s]
    keys = ["request_id", *series(kind)]
    req = spark.createDataFrame([(i, *series(kind, s).values()) for i, s in enumerate(AWKWARD)], keys)
    assert all(r["count"] == 1 for r in store.delete_requests(kind, req).collect())
    assert store.data(kind).count() == 0 and store.overview(kind).count() == 0


def test_rezone_moves_times_and_overview(spark):
    store = MarketStore.scratch(spark)
    save(spark, store, TICK, [dict(symbol="S1", at=T1, price=1.0)])
    store.rezone(TICK, "Asia/Shanghai")
    assert store.data(TICK).first()["datetime"] == naive(T1) + timedelta(hours=8)
    assert overview_rows(store, TICK)[0][3:] == (naive(T1) + timedelta(hours=8),) * 2
