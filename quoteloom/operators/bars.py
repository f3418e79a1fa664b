"""Building bars: one-minute bars from ticks and hourly roll-ups of minute bars.

Each bar field is an associative aggregate, so Spark combines partial
results map-side and a busy series costs no more than a quiet one:

- open: the price at the earliest time (ties: the largest price), kept as
  ``min(struct(time, -price))``;
- close and open interest: the value at the latest time (ties: the
  largest), kept as ``max(struct(time, value))``;
- high/low: max/min; volume and turnover: sums.

The same partial state can be merged again later, which is what keeps
streamed minute bars right when late ticks arrive (see
:func:`minute_bar_state` and :func:`finish_minute_bars`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.time import truncate_wall


def _usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def _first_by_time(value: str, when: Column | None = None) -> Column:
    cond = _usable(value) if when is None else when
    return F.min(F.when(cond, F.struct(F.col("datetime").alias("t"), (-F.col(value)).alias("v"))))


def _last_by_time(value: str, when: Column | None = None) -> Column:
    cond = _usable(value) if when is None else when
    return F.max(F.when(cond, F.struct(F.col("datetime").alias("t"), F.col(value).alias("v"))))


def minute_bar_state(ticks: DataFrame) -> DataFrame:
    """Mergeable per-minute state from priced ticks (null or NaN prices are ignored)."""
    priced = ticks.where(_usable("last_price")).withColumn(
        "_minute", truncate_wall("datetime", "minute")
    )
    return priced.groupBy("symbol", "exchange", "_minute").agg(
        F.min(F.struct(F.col("datetime").alias("t"), (-F.col("last_price")).alias("v"))).alias("_open"),
        F.max(F.struct(F.col("datetime").alias("t"), F.col("last_price").alias("v"))).alias("_close"),
        F.max("last_price").alias("_high"),
        F.min("last_price").alias("_low"),
        F.sum(F.coalesce("last_volume", F.lit(0.0))).alias("_volume"),
        F.sum(F.col("last_price") * F.col("last_volume")).alias("_turnover"),
        F.max(F.struct(F.col("datetime").alias("t"), F.col("open_interest").alias("v"))).alias("_oi"),
    )


def merge_minute_state(state: DataFrame) -> DataFrame:
    """Combine several partial states of the same minutes into one row each."""
    return state.groupBy("symbol", "exchange", "_minute").agg(
        F.min("_open").alias("_open"),
        F.max("_close").alias("_close"),
        F.max("_high").alias("_high"),
        F.min("_low").alias("_low"),
        F.sum("_volume").alias("_volume"),
        F.sum("_turnover").alias("_turnover"),
        F.max("_oi").alias("_oi"),
    )


def finish_minute_bars(state: DataFrame) -> DataFrame:
    """Turn merged minute state into bar rows with interval ``1m``."""
    return state.select(
        "symbol", "exchange",
        F.col("_minute").cast("timestamp_ntz").alias("datetime"),
        F.lit("1m").alias("interval"),
        (-F.col("_open.v")).alias("open_price"),
        F.col("_high").alias("high_price"),
        F.col("_low").alias("low_price"),
        F.col("_close.v").alias("close_price"),
        F.col("_volume").alias("volume"),
        F.col("_turnover").alias("turnover"),
        F.col("_oi.v").alias("open_interest"),
    )


def bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """One-minute OHLCV bars from stored ticks, one per (series, minute) with a priced tick."""
    return finish_minute_bars(minute_bar_state(ticks))


def complete_minutes(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every delivered one-minute bar, and for each minute without one the bar that its ticks give.

    ``source`` tells which it is.  Both inputs are read as they are now, so a bar
    or tick that arrives late counts from then on.
    """
    minute = ["symbol", "exchange", "datetime"]
    delivered = bars.where(F.col("interval") == "1m")
    built = bars_from_ticks(ticks).join(delivered.select(*minute), minute, "left_anti")
    return delivered.withColumn("source", F.lit("bar")).unionByName(built.withColumn("source", F.lit("tick")))


def _sum_usable(c: str) -> Column:
    return F.sum(F.when(_usable(c), F.col(c)))


def resample_bars(bars: DataFrame, source_interval: str = "1m", unit: str = "hour",
                  target_interval: str = "1h") -> DataFrame:
    """Roll ``source_interval`` bars up into ``unit`` bars per series.

    Nulls and NaN are skipped in every column separately: open is the first
    bar having an open (ties: the largest), close and open interest the last
    bar having one (ties: the largest), high/low the extremes, volume and
    turnover the sums (null when all are missing).
    """
    rows = bars.where(F.col("interval") == source_interval).withColumn(
        "_bucket", truncate_wall("datetime", unit)
    )
    agg = rows.groupBy("symbol", "exchange", "_bucket").agg(
        _first_by_time("open_price").alias("_open"),
        _last_by_time("close_price").alias("_close"),
        F.max(F.when(_usable("high_price"), F.col("high_price"))).alias("high_price"),
        F.min(F.when(_usable("low_price"), F.col("low_price"))).alias("low_price"),
        _sum_usable("volume").alias("volume"),
        _sum_usable("turnover").alias("turnover"),
        _last_by_time("open_interest").alias("_oi"),
    )
    return agg.select(
        "symbol", "exchange",
        F.col("_bucket").alias("datetime"),
        F.lit(target_interval).alias("interval"),
        (-F.col("_open.v")).alias("open_price"),
        "high_price", "low_price",
        F.col("_close.v").alias("close_price"),
        "volume", "turnover",
        F.col("_oi.v").alias("open_interest"),
    )
