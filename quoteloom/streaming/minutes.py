"""Mergeable state of minute bars, kept for the ticks that streams store.

Each partial covers some neighbouring micro-batches of one stream.  It is written
before their ticks are appended and then stays as it is, so no tick is counted
twice when a stopped save is repeated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.bars import minute_bar_state
from quoteloom.operators.series import restrict_to_series

STATE_COLUMNS = ["symbol", "exchange", "_minute", "_open", "_close", "_high", "_low", "_volume", "_turnover", "_oi"]

PARTIAL_KEY = ["stream", "epoch", "span"]


class Partial(NamedTuple):
    """State of the ``span`` micro-batches of a stream that end with ``epoch``."""

    stream: str
    epoch: int
    span: int

    def covers(self, stream: str, epoch: int) -> bool:
        return self.stream == stream and self.epoch - self.span < epoch <= self.epoch


def minute_state_table(store) -> str:
    """Create (once) the table of minute-bar partials."""
    columns = (
        "(symbol string, exchange string, _minute timestamp_ntz, "
        "_open struct<t:timestamp_ntz,v:double>, _close struct<t:timestamp_ntz,v:double>, "
        "_high double, _low double, _volume double, _turnover double, "
        "_oi struct<t:timestamp_ntz,v:double>, stream string, epoch bigint, span bigint) "
        "USING parquet PARTITIONED BY (stream, epoch, span) OPTIONS ('partitionOverwriteMode' = 'dynamic')"
    )
    store.tables.create({"minute_bar_state": (columns, {})})
    return store.tables.full_name("minute_bar_state")


def written_partials(store) -> tuple[list[Partial], list[Partial]]:
    """The written partials that count, and those that a merged one has replaced."""
    listed = store.spark.sql(f"SHOW PARTITIONS {minute_state_table(store)}").collect()
    parts = [dict(p.split("=", 1) for p in row[0].split("/")) for row in listed]
    partials = [Partial(p["stream"], int(p["epoch"]), int(p["span"])) for p in parts]
    replaced = {p for p in partials if any(q.span > p.span and q.covers(p.stream, p.epoch) for q in partials)}
    return [p for p in partials if p not in replaced], sorted(replaced)


def not_covered(arrivals: list, live: list[Partial]) -> list[Partial]:
    """A partial for each waiting micro-batch whose minutes are kept and not written yet."""
    return [Partial(a.stream, a.epoch, 1) for a in arrivals if a.minutes and not any(p.covers(a.stream, a.epoch) for p in live)]


def put_state(store, state: DataFrame, partial: Partial) -> None:
    key = [F.lit(value).alias(name) for name, value in partial._asdict().items()]
    state.select(*STATE_COLUMNS, *key).write.insertInto(minute_state_table(store), overwrite=True)


def state_of(store, partials: list[Partial]) -> DataFrame:
    rows = store.read(minute_state_table(store))
    return restrict_to_series(rows, rows, PARTIAL_KEY, [p._asdict() for p in partials]).select(*STATE_COLUMNS)


def rows_of(stored: DataFrame, arrivals: list, partials: list[Partial]) -> DataFrame:
    """Rows (known by ``batch_id.arrival``) of the micro-batches that ``partials`` stand for."""
    numbers = [a.arrival for a in arrivals if any(p.covers(a.stream, a.epoch) for p in partials)]
    return stored.where(F.col("batch_id.arrival").isin(numbers))


def keep_minute_state(store, stored: DataFrame, arrivals: list) -> None:
    """Write the state of waiting ticks that are about to be stored, one partial for each stream."""
    if not arrivals:
        return
    missing = not_covered(arrivals, written_partials(store)[0])
    for stream in sorted({p.stream for p in missing}):
        mine = [p for p in missing if p.stream == stream]
        first, last = min(p.epoch for p in mine), max(p.epoch for p in mine)
        put_state(store, minute_bar_state(rows_of(stored, arrivals, mine)), Partial(stream, last, last - first + 1))
