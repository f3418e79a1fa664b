"""quoteloom: a Spark store and query layer for market time series.

Bars (OHLCV candles) and ticks (quote snapshots with five book levels) are
saved first-write-wins into Parquet tables partitioned by series, loaded by
series and time range, summarised in a maintained per-series overview,
deleted by series and compacted, all with DataFrames, Spark SQL and
Structured Streaming.
"""

from quoteloom.schema import BAR, TICK, Kind
from quoteloom.store import MarketStore

__all__ = ["BAR", "TICK", "Kind", "MarketStore"]
