"""Approximate per-group statistics with stated error bounds.

Both sketches merge map-side, so a busy series or gateway adds no skew:
``percentile_approx`` (Greenwald-Khanna) returns a value whose rank is within
``n / accuracy`` of the requested rank, and ``approx_count_distinct``
(HyperLogLog++) has relative standard deviation ``rsd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rank error of at most n / 10000: well inside a 1%-of-n requirement.
QUANTILE_ACCURACY = 10_000
# 1% relative standard deviation: about 2.5% at two standard deviations.
DISTINCT_RSD = 0.01


def _valid(c):
    return F.col(c).isNotNull() & ~F.isnan(c)


def spread_quantiles(ticks: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per series: exact count ``n`` of usable top-of-book spreads, estimated p50 and p99."""
    usable = _valid("bid_price_1") & _valid("ask_price_1") & (F.col("bid_price_1") > 0) & (F.col("ask_price_1") > 0)
    spreads = ticks.where(usable).select(
        "symbol", "exchange", (F.col("ask_price_1") - F.col("bid_price_1")).alias("spread")
    )
    q = F.percentile_approx("spread", [0.5, 0.99], accuracy)
    return spreads.groupBy("symbol", "exchange").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("symbol", "exchange", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def distinct_times(ticks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per series: exact row count and an estimate of its distinct tick times."""
    return ticks.groupBy("symbol", "exchange").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("datetime", rsd).alias("distinct_times"),
    )


def feed_lag(feed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per gateway: arrival lag (received_at - datetime, seconds) count, p50, p95, max."""
    lag = (F.unix_micros("received_at") - F.unix_micros("datetime")) / F.lit(1e6)
    lags = feed.select("gateway_name", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    return lags.groupBy("gateway_name").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("lag").alias("max_lag")
    ).select("gateway_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "max_lag")
