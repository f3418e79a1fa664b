"""Read input tables by name from a folder of Parquet files.

Each table is one ``<name>.parquet`` under ``data_dir``.  Parquet carries its
own schema, so text stays text (a symbol such as ``000001`` is never read as a
number) and times keep their zone semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.schema import BAR, TICK, Kind


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    """Raw feed rows of ``kind`` (``bar_feed`` or ``tick_feed``) in feed column order."""
    df = read_table(spark, data_dir, f"{kind.name}_feed")
    return df.select(*kind.feed_schema.fieldNames())


def read_history(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    """Rows already in store form (``bar_history`` or ``tick_history``)."""
    df = read_table(spark, data_dir, f"{kind.name}_history")
    return df.select(*kind.column_names)


def read_overview(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    df = read_table(spark, data_dir, f"{kind.name}_overview")
    return df.select(*kind.overview_columns)


def read_codes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The exchange and interval allow-lists."""
    return read_table(spark, data_dir, "exchange_codes"), read_table(spark, data_dir, "interval_codes")


def read_requests(spark: SparkSession, data_dir: str, name: str, kind: Kind) -> DataFrame:
    """Rows of ``load_requests`` or ``delete_requests`` for one record kind."""
    return read_table(spark, data_dir, name).where(f"kind = '{kind.name}'")


__all__ = ["BAR", "TICK", "read_table", "read_feed", "read_history", "read_overview",
           "read_codes", "read_requests"]
