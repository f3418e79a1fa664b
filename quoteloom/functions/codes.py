"""Key and code checks applied to feed rows before they may enter the store.

A row is refused when a key column is null or empty, or a code is not exactly
one of the allow-list's codes (case and spaces count).  ``problem`` names the
first failing field in the order symbol, exchange, interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.schema import Kind
from quoteloom.session import is_member


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def flag_problems(
    df: DataFrame,
    kind: Kind,
    exchange_codes,
    interval_codes=None,
) -> DataFrame:
    """Add ``problem`` (null for a valid row) to feed rows of ``kind``."""
    df = is_member(df, "exchange", exchange_codes, "code", "_exchange_ok")
    problem = F.when(_blank("symbol"), F.lit("symbol")).when(
        _blank("exchange") | ~F.col("_exchange_ok"), F.lit("exchange")
    )
    drop = ["_exchange_ok"]
    if kind.has_interval:
        if interval_codes is None:
            raise ValueError("bar checks need the interval allow-list")
        df = is_member(df, "interval", interval_codes, "code", "_interval_ok")
        problem = problem.when(_blank("interval") | ~F.col("_interval_ok"), F.lit("interval"))
        drop.append("_interval_ok")
    return df.withColumn("problem", problem).drop(*drop)
