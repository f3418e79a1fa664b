"""Store invariants under random sequences of saves and deletes."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rows import TICK, codes, feed, utc
from quoteloom.operators.overview import rebuild_overview
from quoteloom.store import MarketStore

SYMBOLS = ["S1", "S2"]

save_step = st.lists(
    st.tuples(st.sampled_from(SYMBOLS), st.integers(0, 6), st.one_of(st.none(), st.floats(1, 9))),
    min_size=0, max_size=6,
).map(lambda rows: ("save", rows))
delete_step = st.sampled_from(SYMBOLS).map(lambda s: ("delete", s))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, v if v is not None else 0) for v in t])


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(save_step, delete_step), min_size=1, max_size=3))
def test_overview_always_matches_the_data(spark, steps):
    store = MarketStore.scratch(spark)
    ex, _ = codes(spark)
    for i, (op, arg) in enumerate(steps):
        if op == "save":
            batch = feed(spark, TICK, [dict(symbol=s, at=utc(2025, 6, 2, 9, m), price=p, batch_id=i)
                                       for s, m, p in arg])
            store.save_feed(TICK, batch, ex)
            before = rows_of(store.data(TICK))
            store.save_feed(TICK, batch, ex)
            assert rows_of(store.data(TICK)) == before
        else:
            req = spark.createDataFrame([(i, arg, "XA")], "request_id long, symbol string, exchange string")
            store.delete_requests(TICK, req).collect()
        assert rows_of(store.overview(TICK)) == rows_of(rebuild_overview(store.data(TICK), TICK))
