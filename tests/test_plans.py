"""Physical plans: loads read only the requested partitions, scans read only the
columns they need, and no plan runs Python code per row."""

import contextlib
import io

import pytest

from test_support import data_dir
from quoteloom.operators.query import load_series
from quoteloom.plans import feed_jobs, history_jobs
from quoteloom.schema import BAR, TICK
from quoteloom.sources.tables import read_history
from quoteloom.store import MarketStore

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def store(spark):
    s = MarketStore.scratch(spark)
    s.seed(TICK, read_history(spark, data_dir("sf0.001"), TICK))
    s.seed(BAR, read_history(spark, data_dir("sf0.001"), BAR))
    return s


def test_series_load_prunes_partitions(spark, store):
    row = store.data(TICK).first()
    df = load_series(store.data(TICK), TICK, {"symbol": row["symbol"], "exchange": row["exchange"]},
                     "2025-06-01 00:00:00", "2025-07-01 00:00:00")
    plan = plan_of(df)
    filters = next(line for line in plan.splitlines() if line.startswith("PartitionFilters:"))
    assert "(symbol#" in filters and "(exchange#" in filters
    location = next(line for line in plan.splitlines() if line.startswith("Location:"))
    assert location.count("symbol=") == 1
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in plan


def test_count_reads_one_column(spark):
    plan = plan_of(history_jobs.count_bars(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<symbol:string,exchange:string,interval:string,close_price:double>" in plan


@pytest.mark.parametrize("job", [
    feed_jobs.normalize_ticks, feed_jobs.check_tick_books, feed_jobs.new_ticks, feed_jobs.late_feed_rows,
    feed_jobs.ingest_batch_report, feed_jobs.feed_lag_quantiles, history_jobs.tick_gaps, history_jobs.bar_gaps,
    history_jobs.resample_bars, history_jobs.approx_spread_quantiles, history_jobs.store_inventory,
    history_jobs.duplicate_tick_keys, history_jobs.resolve_range_bounds,
], ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_range_loads_join_on_time_buckets(spark, store):
    from quoteloom.operators.query import load_ranges
    from quoteloom.sources.tables import read_requests

    df = load_ranges(store.data(TICK), read_requests(spark, data_dir("sf0.001"), "load_requests", TICK), TICK)
    plan = plan_of(df)
    join_keys = [line for line in plan.splitlines() if line.startswith("Left keys") or line.startswith("Right keys")]
    assert join_keys and all("_bucket" in line for line in join_keys if "symbol" in line)
    assert not any("request_id" in line for line in join_keys)
    assert "explode(" in plan and "sequence(" in plan


def test_gap_windows_are_split_by_time_bucket(spark):
    plan = plan_of(history_jobs.tick_gaps(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments: [lag(datetime")]
    assert windows and all("_b" in line for line in windows)


def test_answers_of_range_loads_are_not_shuffled(spark, monkeypatch):
    """Two hundred made-up ticks of two series in several slices, wanted by overlapping requests."""
    from quoteloom.operators import query

    ticks = spark.range(200).selectExpr(
        "concat('S', id % 2) AS symbol", "'XA' AS exchange", "timestamp_ntz'2024-01-01 20:00:00' + make_dt_interval(0, 0, (id * 37 % 200) * 5) AS datetime",
        *[f"cast(null AS {t}) AS {c}" for c, t in ((f.name, f.dataType.simpleString()) for f in TICK.schema) if c not in TICK.key],
    )
    requests = spark.range(9).selectExpr(
        "id AS request_id", "concat('S', id % 2) AS symbol", "'XA' AS exchange",
        "concat('2024-01-0', 1 + id % 2, ' 0', id, ':00:00') AS start_text", "'9999-12-31 00:00:00' AS end_text",
    )
    loaded = query.load_ranges(ticks, requests, TICK, by_request=False)
    assert "rangepartitioning(request_id" not in plan_of(loaded)
    answers = [(r.request_id, r.datetime) for r in loaded.select("request_id", "datetime").collect()]
    each = {i: [t for j, t in answers if i == j] for i in range(9)}
    assert all(times and times == sorted(times) for times in each.values())
    monkeypatch.setattr(query, "SENT_REQUESTS", 0)
    ordered = query.load_ranges(ticks, requests, TICK, by_request=False).collect()
    assert [(r.request_id, r.datetime) for r in ordered] == sorted(answers)
