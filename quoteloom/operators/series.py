"""Restricting a store scan to a set of series."""

from __future__ import annotations

from datetime import timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quoteloom.functions.time import truncate_wall
from quoteloom.session import SMALL_LIST_LIMIT


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value`` verbatim, also where it looks like a variable."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024") + "'"


def sql_literal(value: str | int) -> str:
    return sql_text(value) if isinstance(value, str) else f"{value}L"


def restrict_to_series(df: DataFrame, series: DataFrame, cols: list[str], listed: list | None = None) -> DataFrame:
    """Rows of ``df`` whose series (``cols``, exact text) appears in ``series``.

    A short list of series becomes a literal ``IN`` filter over the partition
    columns, which Spark answers by listing only those partitions.  A long
    list is a left-semi join instead, still pruned at run time by dynamic
    partition pruning.  ``listed`` may give the rows of ``series`` already
    collected, which saves the job that would collect them.
    """
    if listed is None:
        wanted = series.select(*cols).where(
            F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)
        ).distinct()
        listed = wanted.limit(SMALL_LIST_LIMIT + 1).collect()
        if len(listed) > SMALL_LIST_LIMIT:
            return df.join(wanted, cols, "left_semi")
    values = sorted({tuple(r[c] for c in cols) for r in listed if all(r[c] is not None for c in cols)})
    if not values:
        return df.where(F.lit(False))
    # One expression in SQL: built up of columns, a thousand series would cost seconds.
    named = lambda texts: "named_struct(" + ", ".join(f"'{c}', {t}" for c, t in zip(cols, texts)) + ")"
    listed_sql = ", ".join(named(map(sql_literal, t)) for t in values)
    return df.where(f"{named(f'`{c}`' for c in cols)} IN ({listed_sql})")


def time_ranks(rows: DataFrame, series: list[str]) -> DataFrame:
    """Add ``_rank``: a row's place (from 0) in its series by time.

    Only counts per minute pass through a window over the whole series.  The rows
    are ranked within their minute, so a busy series stays spread over many tasks.
    """
    rows = rows.withColumn("_minute", truncate_wall("datetime", "minute"))
    earlier = Window.partitionBy(*series).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy(*series, "_minute").agg(F.count(F.lit(1)).alias("_rows")).select(
        *series, "_minute", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy(*series, "_minute").orderBy("datetime")) - 1
    ranked = rows.withColumn("_within", within).join(minutes, [*series, "_minute"])
    return ranked.withColumn("_rank", F.col("_before") + F.col("_within")).drop("_minute", "_within", "_before")


# Largest summary held as a literal local table.
LOCAL_TABLE_LIMIT = SMALL_LIST_LIMIT


def local_table(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """A DataFrame of literal rows, handed to the JVM in one piece (no Python workers)."""
    instants = {f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)}
    # Collected instants are local times without a zone.
    value = lambda r, c: r[c].astimezone(timezone.utc) if c in instants and r[c] is not None else r[c]
    arrow = to_arrow_schema(schema)
    columns = [pa.array([value(r, f.name) for r in rows], f.type) for f in arrow]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema=arrow), schema)


def localize(df: DataFrame, limit: int = LOCAL_TABLE_LIMIT) -> tuple[DataFrame, list | None]:
    """``df`` computed once and held as a small literal table, with its rows,
    when it has at most ``limit`` rows; otherwise ``(df, None)``.

    Later uses then cost no job, and Spark knows the table's exact size, so a
    join with it is a broadcast of a checked size.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return df, None
    return local_table(df.sparkSession, rows, df.schema), rows
