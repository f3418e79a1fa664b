"""Shared pieces: document columns, Arrow batch mapping, words and their hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACES = r"[\x20\x09-\x0D]+"


def read(spark, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole ``text`` (null: empty), without any other column of ``docs``."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def map_batches(df: DataFrame, compute: Callable, schema: str) -> DataFrame:
    """Apply ``compute`` to the columns of each Arrow batch of ``df``.

    ``compute`` gets one Arrow array per column and returns the result's columns
    by name.  A batch without rows gives none.
    """
    columns = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(compute(*batch.columns), schema=columns)

    return df.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, judge: Callable, verdict: str) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose ``verdict`` by ``judge`` (of ids and texts) is true or 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = judge(batch.column("doc_id"), pc.fill_null(batch.column("text"), ""))
                yield batch.filter(pa.array(np.asarray(found[verdict]).astype(bool)))

    return docs.mapInArrow(run, docs.schema)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive words, by its first word."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n + k]
        out ^= out >> np.uint64(29)
    return out


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``width`` words that starts at one of ``starts``."""
    edges = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(np.minimum(starts + width, n), minlength=n + 1)[: n + 1]
    return np.cumsum(edges[:-1]) > 0
