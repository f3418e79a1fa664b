"""Byte-level BPE encoding and decoding of whole tables of text.

Encoding merges each distinct word of a task once, by the ranks of a vocabulary
file, and looks repeated words up.  Decoding looks each id up in a literal table
of pieces and joins them with Spark SQL functions.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import map_batches, texts
from quoteloom.llm.tokens import encoder, read_ranks


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each whole text, as the ranks in ``ranks_path`` say.

    Null texts count as empty and have no ids; control strings are ordinary text.
    """

    def ids(doc: pa.Array, text: pa.Array) -> dict:
        return {"doc_id": doc, "ids": [encoder(ranks_path).encode(t) for t in text.to_pylist()]}

    return map_batches(texts(docs), ids, "doc_id long, ids array<int>")


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for."""
    pieces = {rank: piece.hex() for piece, rank in read_ranks(ranks_path).items()}
    table = F.from_json(F.lit(json.dumps([pieces.get(i) for i in range(max(pieces) + 1)])), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.element_at(table, i + 1)), ""))


def digest(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the bytes that they decode to."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks_path), 256).alias("decoded_sha256"),
    )
