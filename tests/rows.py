"""Small hand-built inputs for store tests.  All symbols, codes and prices
here are made up for the tests."""

from datetime import datetime, timezone

from quoteloom.schema import BAR, TICK

EXCHANGES = ["XA", "XB"]
INTERVALS = ["1m", "1h", "d"]


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def codes(spark):
    ex = spark.createDataFrame([(c,) for c in EXCHANGES], "code string")
    iv = spark.createDataFrame([(c,) for c in INTERVALS], "code string")
    return ex, iv


def feed(spark, kind, rows):
    """Feed rows of ``kind`` from dicts; missing columns are null.

    ``price`` fills the counted price column; ``at`` is the instant.
    """
    names = kind.feed_schema.fieldNames()
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("batch_id", 1)
        r.setdefault("received_at", r["at"])
        r.setdefault("gateway_name", "GW")
        r.setdefault("exchange", "XA")
        if kind is BAR:
            r.setdefault("interval", "1m")
        r["datetime"] = r.pop("at")
        if "price" in r:
            r[kind.priced] = r.pop("price")
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, kind.feed_schema)


def stored_prices(store, kind):
    df = store.data(kind).orderBy("datetime", kind.priced)
    return [(r["symbol"], r["datetime"], r[kind.priced]) for r in df.collect()]


def overview_rows(store, kind):
    return sorted(tuple(r) for r in store.overview(kind).collect())


def naive(dt: datetime) -> datetime:
    return dt.replace(tzinfo=None)

