"""Table layouts of the market store.

Bars (OHLCV candles) and ticks (quote snapshots with five book levels) differ
only in their columns, their series key, their partition order and the column
whose non-null values the overview counts.  Every operator is written once
over a :class:`Kind` so the two record types cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_NTZ = T.TimestampNTZType()
_TS = T.TimestampType()
_L = T.LongType()


def _fields(pairs):
    return [T.StructField(n, t, True) for n, t in pairs]


BAR_MEASURES = [
    "volume", "turnover", "open_interest",
    "open_price", "high_price", "low_price", "close_price",
]

# Five book levels per side, level 1 being the best price.
BOOK_LEVELS = range(1, 6)
BID_PRICES = [f"bid_price_{i}" for i in BOOK_LEVELS]
ASK_PRICES = [f"ask_price_{i}" for i in BOOK_LEVELS]
BID_VOLUMES = [f"bid_volume_{i}" for i in BOOK_LEVELS]
ASK_VOLUMES = [f"ask_volume_{i}" for i in BOOK_LEVELS]

TICK_MEASURES = [
    "volume", "turnover", "open_interest", "last_price", "last_volume",
    "limit_up", "limit_down", "open_price", "high_price", "low_price", "pre_close",
    *BID_PRICES, *ASK_PRICES, *BID_VOLUMES, *ASK_VOLUMES,
]

BAR_COLUMNS = [("symbol", _S), ("exchange", _S), ("datetime", _NTZ), ("interval", _S)] + [
    (m, _D) for m in BAR_MEASURES
]
TICK_COLUMNS = (
    [("symbol", _S), ("exchange", _S), ("datetime", _NTZ), ("name", _S)]
    + [(m, _D) for m in TICK_MEASURES]
    + [("localtime", _NTZ)]
)

# Raw feed rows as gateways deliver them: the store columns plus arrival data,
# with ``datetime`` as an instant rather than store wall-clock time.
_FEED_HEAD = [("batch_id", _L), ("received_at", _TS), ("gateway_name", _S)]

BAR_FEED_COLUMNS = _FEED_HEAD + [
    ("symbol", _S), ("exchange", _S), ("vt_symbol", _S), ("datetime", _TS), ("interval", _S),
] + [(m, _D) for m in BAR_MEASURES]

TICK_FEED_COLUMNS = _FEED_HEAD + [
    ("symbol", _S), ("exchange", _S), ("vt_symbol", _S), ("datetime", _TS), ("name", _S),
] + [(m, _D) for m in TICK_MEASURES] + [("localtime", _NTZ)]


@dataclass(frozen=True)
class Kind:
    """Description of one record type held by the store."""

    name: str
    columns: tuple
    feed_columns: tuple
    series: tuple
    partition_cols: tuple
    priced: str
    measures: tuple

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def key(self) -> list[str]:
        return [*self.series, "datetime"]

    @property
    def data_columns(self) -> list[str]:
        """Store columns that are not partition columns, in logical order."""
        return [c for c in self.column_names if c not in self.partition_cols]

    @property
    def table_columns(self) -> list[str]:
        """Physical column order of the partitioned table: partitions last, with the ``part`` of a series."""
        return [*self.data_columns, *self.partition_cols, "part"]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(_fields(self.columns))

    @property
    def feed_schema(self) -> T.StructType:
        return T.StructType(_fields(self.feed_columns))

    @property
    def has_interval(self) -> bool:
        return "interval" in self.series

    @property
    def overview_columns(self) -> list[str]:
        return [*self.series, "count", "start", "end"]

    @property
    def overview_schema(self) -> T.StructType:
        return T.StructType(
            _fields([(c, _S) for c in self.series] + [("count", _L), ("start", _NTZ), ("end", _NTZ)])
        )


BAR = Kind(
    name="bar",
    columns=tuple(BAR_COLUMNS),
    feed_columns=tuple(BAR_FEED_COLUMNS),
    series=("symbol", "exchange", "interval"),
    partition_cols=("interval", "exchange", "symbol"),
    priced="close_price",
    measures=tuple(BAR_MEASURES),
)

TICK = Kind(
    name="tick",
    columns=tuple(TICK_COLUMNS),
    feed_columns=tuple(TICK_FEED_COLUMNS),
    series=("symbol", "exchange"),
    partition_cols=("exchange", "symbol"),
    priced="last_price",
    measures=tuple(TICK_MEASURES),
)

KINDS = {"bar": BAR, "tick": TICK}

# Tag that loads attach to every returned row, marking it as read from the store.
LOAD_GATEWAY_NAME = "DB"
