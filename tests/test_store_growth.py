"""Saves into long series, stopped saves, and stores that a new catalog opens.  All values are made up for the tests."""

import shutil

import pytest

from rows import BAR, TICK, codes, feed, overview_rows, stored_prices, utc
from quoteloom import store as store_module
from quoteloom.operators.overview import rebuild_overview
from quoteloom.store import MarketStore

TIMES = [utc(2024, 1, 2, 9, minute) for minute in range(8)]


def save(spark, store, kind, rows):
    ex, iv = codes(spark)
    store.save_feed(kind, feed(spark, kind, rows), ex, iv if kind is BAR else None)


def recounted(store, kind):
    return sorted(tuple(r) for r in rebuild_overview(store.data(kind), kind).collect())


@pytest.fixture
def read_files(monkeypatch):
    """Stored files that counts were taken from."""
    files: list = []

    def count(rows, kind, real=store_module.count_priced):
        files.extend(rows.inputFiles())
        return real(rows, kind)

    monkeypatch.setattr(store_module, "count_priced", count)
    return files


@pytest.mark.parametrize("kind", [BAR, TICK], ids=lambda k: k.name)
def test_a_save_counts_no_rows_that_were_there_before(spark, read_files, monkeypatch, kind):
    monkeypatch.setattr(store_module, "FOLD_EVERY", 3)
    store = MarketStore.scratch(spark)
    save(spark, store, kind, [dict(symbol="S1", at=TIMES[3], price=1.0), dict(symbol="S2", at=TIMES[3], price=None)])
    read_files.clear()
    save(spark, store, kind, [dict(symbol="S1", at=TIMES[5], price=None), dict(symbol="S2", at=TIMES[3], price=9.0)])
    save(spark, store, kind, [dict(symbol=s, at=TIMES[1], price=float("nan")) for s in ("S1", "S2")] * 2)
    assert not read_files
    assert [r[-3] for r in overview_rows(store, kind)] == [3, 2]
    assert overview_rows(store, kind) == recounted(store, kind)


def test_counts_that_others_kept_are_taken_again(spark, read_files):
    """A seeded overview may be stale; only series that a save touches are corrected."""
    store, other = MarketStore.scratch(spark), MarketStore.scratch(spark)
    save(spark, other, TICK, [dict(symbol=s, at=TIMES[0], price=1.0) for s in ("S1", "S2")])
    store.seed(TICK, other.data(TICK), other.overview(TICK).selectExpr("symbol", "exchange", "count + 70 AS count", "start", "end"))
    read_files.clear()
    save(spark, store, TICK, [dict(symbol="S1", at=TIMES[1], price=1.0)])
    assert len(read_files) == 2 and all("symbol=S1" in f for f in read_files)
    assert [r[2] for r in overview_rows(store, TICK)] == [2, 71]


@pytest.mark.parametrize("stop_at", ["_write_layout", "_change_overview", "_mark"])
def test_a_stopped_save_is_repaired(spark, monkeypatch, stop_at):
    store = MarketStore.scratch(spark)
    first = [dict(symbol=s, at=TIMES[0], price=1.0) for s in ("S1", "S2")]
    save(spark, store, TICK, first)

    def stop(*args, real=getattr(store, stop_at)):
        if stop_at != "_mark" or args[1] == "":
            raise KeyboardInterrupt
        return real(*args)

    second = [dict(symbol=s, at=TIMES[1], price=2.0) for s in ("S1", "S2")]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, stop_at, stop)
        save(spark, store, TICK, second)
    save(spark, store, TICK, [dict(symbol="S2", at=TIMES[2], price=3.0)])  # another save comes first
    save(spark, store, TICK, second)
    assert overview_rows(store, TICK) == recounted(store, TICK)
    assert [r[2] for r in overview_rows(store, TICK)] == [2, 3]


def test_a_copied_folder_opens_without_its_catalog(spark, tmp_path):
    store = MarketStore(spark, "made_up_store", str(tmp_path / "store"), "Asia/Shanghai")
    symbols = ["000001", "BTC/USDT", "a=b", "O'X %", "螺纹"]
    for kind in (BAR, TICK):
        save(spark, store, kind, [dict(symbol=s, at=TIMES[0], price=1.0) for s in symbols])
    save(spark, store, TICK, [dict(symbol="S", exchange="??", at=TIMES[0], price=1.0)])
    shutil.copytree(tmp_path / "store", tmp_path / "copy")
    copy = MarketStore(spark, "made_up_copy", str(tmp_path / "copy"))
    for kind in (BAR, TICK):
        assert copy.zone(kind) == "Asia/Shanghai"
        assert stored_prices(copy, kind) == stored_prices(store, kind)
        assert overview_rows(copy, kind) == overview_rows(store, kind)
    assert copy.quarantine(TICK).count() == 1
    save(spark, copy, TICK, [dict(symbol=s, at=TIMES[i], price=2.0) for s in symbols for i in (0, 1)])
    copy.drop_series(TICK, copy.overview(TICK).where("symbol = '000001'"))
    copy.move_zone("UTC")
    again = MarketStore(spark, "made_up_third", str(tmp_path / "copy"))
    assert (again.zone(TICK), again.zone(BAR)) == ("UTC", "UTC")
    assert overview_rows(again, TICK) == recounted(again, TICK) and len(stored_prices(again, TICK)) == 8
    assert len(stored_prices(store, TICK)) == 5  # the first store is left alone


def files_of(store, kind):
    """Rows and first time of each stored file of one series, by time, by file name."""
    found = store.data(kind).selectExpr("_metadata.file_path AS f", "datetime").groupBy("f").agg({"*": "count", "datetime": "min"}).collect()
    return dict(sorted(((r.f, (r["count(1)"], r["min(datetime)"])) for r in found), key=lambda x: x[1][1]))


def test_repeated_compaction_fills_files_and_leaves_full_ones(spark):
    store, kept = MarketStore.scratch(spark), {}
    for day in range(2, 8):
        save(spark, store, TICK, [dict(symbol="S1", at=utc(2024, 1, day, 9, m), price=1.0 + m) for m in range(4)])
        store.compact(TICK, rows_per_file=10)
        files = files_of(store, TICK)
        sizes = [n for n, _ in files.values()]
        assert max(sizes) <= 10 and all(a + b > 10 for a, b in zip(sizes, sizes[1:], strict=False))
        assert all(files[f] == size for f, size in kept.items())
        kept = {f: size for f, size in files.items() if "part=0" not in f}
    assert len(kept) == 2 and {n for n, _ in kept.values()} == {10}
    before = files_of(store, TICK)
    assert store.compact(TICK, rows_per_file=10).isEmpty() and files_of(store, TICK) == before
    assert len(stored_prices(store, TICK)) == 24 and overview_rows(store, TICK) == recounted(store, TICK)
    store.drop_series(TICK, store.overview(TICK))
    assert not stored_prices(store, TICK)


@pytest.mark.parametrize("stop_at", ["_drop", "_set_properties"])
def test_a_stopped_compaction_loses_and_repeats_no_row(spark, monkeypatch, stop_at):
    store = MarketStore.scratch(spark)
    for minute in range(4):
        save(spark, store, TICK, [dict(symbol=s, at=TIMES[minute], price=float(minute)) for s in ("S1", "a=b")])
    before = sorted(stored_prices(store, TICK))

    def stop(*args, real=getattr(store, stop_at), **values):
        if stop_at == "_drop" or values.get("moved_copy") == "":
            raise KeyboardInterrupt
        return real(*args, **values)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, stop_at, stop)
        store.compact(TICK, rows_per_file=2)
    again = MarketStore(spark, store.database, store.location)
    assert sorted(stored_prices(again, TICK)) == before
    assert again.compact(TICK, rows_per_file=2).isEmpty()


def test_a_small_save_of_many_series_is_written_by_several_tasks(spark):
    store = MarketStore.scratch(spark)

    def writers():
        """Numbers of the tasks that wrote the stored files, as Spark puts them into the file names."""
        return {f.rsplit("/", 1)[1].split("-")[1] for f in store.data(BAR).inputFiles()}

    for time in TIMES[:2]:
        save(spark, store, BAR, [dict(symbol=f"S{i}", at=time, price=1.0) for i in range(40)])
        assert len(writers()) > 2
    store.compact(BAR)
    assert len(writers()) > 2
    assert store.data(BAR).count() == 80 and {r["files"] for r in store.file_counts(BAR).collect()} == {1}


def many_series(spark, daily: int, minutes: int):
    """Made-up bars: ``daily`` series of one daily bar and six of ``minutes`` minute bars."""
    columns = [f"CAST(NULL AS double) AS {c}" for c in BAR.measures]
    at = "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, id) AS datetime"
    rows = spark.range(daily).selectExpr("concat('D', id) AS symbol", "'XA' AS exchange", "'d' AS interval", at.replace("id", "0"), *columns)
    busy = spark.range(6 * minutes).selectExpr("concat('M', id % 6) AS symbol", "'XA' AS exchange", "'1m' AS interval", at, *columns)
    return rows.unionByName(busy).select(*BAR.column_names)


def test_series_of_few_rows_are_written_by_several_tasks(spark):
    store = MarketStore.scratch(spark)
    store.seed(BAR, many_series(spark, 150, 400))
    names = [f.rsplit("/", 1)[1] for f in store.data(BAR).inputFiles() if "interval=d" in f]
    writers = [name.split("-")[1] for name in names]
    assert len(names) == 150 and max(map(writers.count, writers)) < 100
    assert store.data(BAR).count() == 150 + 6 * 400


def test_folders_of_many_series_are_listed_in_few_tasks(spark):
    store = MarketStore.scratch(spark)
    store.seed(BAR, many_series(spark, 60, 1))
    spark.sparkContext.setJobGroup("listing", "")
    assert store.data(BAR).count() == 66
    spark.sparkContext.setJobGroup("after", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism


def test_a_micro_batch_lies_in_one_folder_and_takes_the_place_of_its_first_attempt(spark):
    store, ex = MarketStore.scratch(spark), codes(spark)[0]
    one, two = (feed(spark, TICK, [dict(symbol="S1", at=TIMES[i], price=float(i))]) for i in range(2))
    last = store.take(TICK, one, "a.b", 0, ex)
    assert store.take(TICK, two, "a.b", 1, ex, after=last) == 2
    assert store.take(TICK, two, "a.b", 1, ex) == 2
    assert [tuple(a) for a in store.waiting(TICK)] == [(1, "a.b", 0, 0), (2, "a.b", 1, 0)]
    assert {f.split("/tick_waiting/")[1].count("/") for f in store.read(store.waiting_table(TICK)).inputFiles()} == {1}
    assert [p for *_, p in stored_prices(store, TICK)] == [0.0, 1.0]
