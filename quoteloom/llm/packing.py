"""Best-fit packing of tokenized documents into training sequences by large-item matching.

Pieces longer than a third of a sequence are matched at most two to a sequence,
each with the longest partner that still fits; shorter pieces then go to the
sequence with the smallest gap that takes them.  The matching depends on the
lengths alone, so it is planned over their histogram, which has at most one row
per possible length, and applied to all pieces in parallel by their rank among
pieces of the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quoteloom.llm.frames import map_batches, texts
from quoteloom.llm.tokens import encoder
from quoteloom.session import pin

#: Pieces of one length that one task ranks.
RANKED_TOGETHER = 250_000


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document with ``end_id`` after them, cut into pieces of ``capacity`` where longer.

    What does not fill a piece comes first.  Null texts count as empty and give
    one piece with the end id.
    """

    def cut(ids: pa.Array, text: pa.Array) -> dict:
        out: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
        encode = encoder(ranks_path).encode
        for doc, whole in zip(ids.to_pylist(), text.to_pylist(), strict=True):
            tokens = np.append(encode(whole), np.uint32(end_id)).astype("<u4")
            edges = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
            for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                for name, value in zip(out, (doc, k, a, b - a, zlib.crc32(tokens[a:b].tobytes())), strict=True):
                    out[name].append(value)
        return out

    return map_batches(texts(docs), cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, end rank, first sequence, pieces in each sequence, offset).

    ``counts``: how many pieces have each length.
    """
    left = {n: c for n, c in counts.items() if c}
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: runs of sequences (first, how many)
    sizes: list[int] = []  # gaps that have sequences, ascending
    plan, opened = [], 0

    def put(length: int, first: int, bins: int, each: int, gap: int) -> None:
        """Put ``each`` pieces into each of ``bins`` sequences from ``first`` on, which have ``gap`` tokens left."""
        plan.append((length, ranks[length], ranks[length] + bins * each, first, each, capacity - gap))
        ranks[length] += bins * each
        left[length] -= bins * each

    def keep(gap: int, first: int, bins: int) -> None:
        if gap and bins:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, bins))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        k = bisect_left(large, capacity - length + 1) - 1  # the longest partner that fits
        while k >= 0 and left[large[k]] <= (large[k] == length):
            k -= 1
        partner = large[k] if k >= 0 else 0
        bins = left[length] // 2 if partner == length else min(left[length], left[partner]) if partner else left[length]
        put(length, opened, bins, 1, capacity)
        if partner:
            put(partner, opened, bins, 1, capacity - length)
        keep(capacity - length - partner, opened, bins)
        opened += bins
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            gap = sizes[at] if at < len(sizes) else capacity
            each = min(gap // length, left[length])
            bins = left[length] // each
            if at < len(sizes):
                first, there = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
                bins = min(bins, there)
                keep(gap, first + bins, there - bins)
            else:
                first, opened = opened, opened + bins
            put(length, first, bins, each, gap)
            keep(gap - each * length, first, bins)
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``.

    Every sequence is gapless from offset 0.  Repeated rows are packed each; no
    piece gives no sequence.
    """
    pieces = pin(pieces)  # tokenized once, and the same rows for the plan and for the ranks
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row per length
    salts = 1 + max(counts.values(), default=0) // RANKED_TOGETHER
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    before = salted.groupBy("length", "_salt").count().select(
        "length", "_salt", (F.sum("count").over(W.partitionBy("length").orderBy("_salt")) - F.col("count")).alias("_before")
    )
    place = F.row_number().over(W.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = salted.withColumn("_place", place).join(before, ["length", "_salt"]).withColumn("_rank", F.col("_before") + F.col("_place"))
    rows = plan_sequences(counts, capacity)
    plan = pieces.sparkSession.createDataFrame(rows, "length long, _from long, _to long, _first long, _each long, _offset long")
    fits = (F.col("p.length") == F.col("s.length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    nth = F.col("_rank") - F.col("_from")
    return ranked.alias("p").join(F.broadcast(plan).alias("s"), fits).select(
        *(F.col(f"p.{c}") for c in pieces.columns),
        (F.col("_first") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("p.length")).cast("long").alias("offset"),
    )
