"""SimHash near-duplicate groups through a hierarchical index in Gray-code order.

Each text gets a 64-bit fingerprint of its word shingles.  Distinct fingerprints
that may differ in at most ``distance`` bits share two of four 16-bit blocks, so
they are dealt out by those shared bits.  Within such a group the fingerprints
are sorted by Gray rank, which puts similar ones side by side; runs of them form
leaves, and what their bit patterns have in common is factored into upper nodes.
A search adds up differences on its way down and drops a whole node as soon as
they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.components import connected
from quoteloom.llm.frames import map_batches
from quoteloom.session import pin

LEAF, FAN = 32, 16
#: Groups with more fingerprints are dealt out by 48 instead of 32 shared bits, which leaves at most 65,536 in each.
LARGE_GROUP = 20_000
MAX_DISTANCE = 2  # four blocks keep two alike up to here


def fingerprint(text: str, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of the lower-cased text's word shingles."""
    words = text.encode().lower().split()  # only A-Z have lower case in bytes
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    spaced = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:count].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(spaced[a:b], 42) for a, b in zip(starts, ends[-count:].tolist(), strict=True)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(count, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` (a number or text) and the ``fingerprint`` (long) of each document's whole text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
        lambda ids, text: {"doc_id": ids, "fingerprint": [fingerprint(t, shingle) for t in text.to_pylist()]},
        f"doc_id {id_type}, fingerprint long",
    )


def gray_rank(bits: Column) -> Column:
    """Place of a bit pattern in Gray-code order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _masks(blocks: list[int], width: int) -> list[int]:
    """Masks that keep two of the ``blocks`` (given by their lowest bit)."""
    block = (1 << width) - 1
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(block << a | block << b) for a, b in combinations(blocks, 2)]


def _shared(rows: DataFrame, masks: list[int]) -> DataFrame:
    """One row for each mask, with the bits that it keeps."""
    each = F.explode(F.array([F.lit(m) for m in masks])).alias("_mask")
    return rows.select("*", each).withColumn("_bits", F.col("fingerprint").bitwiseAND(F.col("_mask")))


class GrayIndex:
    """Fingerprints in Gray order under nodes that hold the bits all below them agree on."""

    def __init__(self, ordered: np.ndarray):
        self.ordered = ordered
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        common, pattern, fan = np.full(len(ordered), full), ordered, LEAF
        levels = [(common, pattern)]
        while len(pattern) > 1:
            cuts = np.arange(0, len(pattern), fan)
            ones, zeros = np.bitwise_and.reduceat(pattern & common, cuts), np.bitwise_and.reduceat(~pattern & common, cuts)
            common, pattern, fan = ones | zeros, ones, FAN
            levels.append((common, pattern))
        self.levels = levels[::-1]

    def search(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, place in the order) that differ in at most ``distance`` bits."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        differ = np.zeros(len(queries), np.int64)
        above = np.zeros(len(queries), np.uint64)
        for depth, (common, pattern) in enumerate(self.levels):
            if depth:
                fan = LEAF if depth == len(self.levels) - 1 else FAN
                child = node[:, None] * fan + np.arange(fan)
                there = child < len(pattern)
                repeat = np.broadcast_to(np.arange(len(node))[:, None], child.shape)[there]
                node, query, differ, above = child[there], query[repeat], differ[repeat], above[repeat]
            own = common[node] & ~above  # bits that no node above has compared
            differ = differ + np.bitwise_count((queries[query] ^ pattern[node]) & own)
            close = differ <= distance
            node, query, differ, above = node[close], query[close], differ[close], common[node[close]]
        return query, node


def link_group(ordered: np.ndarray, distance: int, block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every chain of close fingerprints: each to the first of its chain."""
    index, first = GrayIndex(ordered), np.arange(len(ordered))
    for at in range(0, len(ordered), block):
        a, b = index.search(ordered[at : at + block], distance)
        a = a + at
        while True:
            low = np.minimum(first[a], first[b])
            moved = first.copy()
            np.minimum.at(moved, first[a], low)
            np.minimum.at(moved, first[b], low)
            moved = moved[moved]
            if (moved == first).all():
                break
            first = moved
    rest = np.flatnonzero(first != np.arange(len(first)))
    return ordered[rest], ordered[first[rest]]


def close_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` whose chains are those of all fingerprints at most ``distance`` bits apart."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    coarse = _shared(distinct.select("fingerprint"), _masks([0, 16, 32, 48], 16))
    sizes = coarse.groupBy("_mask", "_bits").count().where("count > 1")
    grouped = coarse.join(sizes, ["_mask", "_bits"])
    # In a large group the other two blocks, as four of 8 bits, again have two alike.
    finer = F.lit(None).cast("array<long>")
    for a, b in combinations([0, 16, 32, 48], 2):
        rest = [s for s in (0, 16, 32, 48) if s not in (a, b)]
        mask = _masks([a, b], 16)[0]
        parts = [F.lit(m | mask) for m in _masks([rest[0], rest[0] + 8, rest[1], rest[1] + 8], 8)]
        finer = F.when(F.col("_mask") == mask, F.array(parts)).otherwise(finer)
    masks = F.when(F.col("count") > LARGE_GROUP, finer).otherwise(F.array("_mask"))
    dealt = grouped.select("fingerprint", F.explode(masks).alias("mask")).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    ordered = dealt.repartition("mask", "bits").sortWithinPartitions("mask", "bits", gray_rank(F.col("fingerprint")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):
            rows = rest if batch is None else np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            edges = np.flatnonzero((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)) + 1
            cuts = [0, *edges.tolist(), *([rows.shape[1]] if batch is None else [])]
            found = [link_group(rows[0, a:b].view(np.uint64), distance) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1]
            rest = rows[:, cuts[-1] :]
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return ordered.select("fingerprint", "mask", "bits").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without words (null too) share fingerprint zero.  Every row gets its result,
    repeated ones each.
    """
    marked = pin(fingerprints(docs, shingle))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    chains = connected(close_links(distinct, distance))
    known = distinct.join(chains, F.col("fingerprint") == F.col("node"), "left").withColumn("chain", F.coalesce("root", "fingerprint"))
    groups = known.groupBy("chain").agg(F.min("first").alias("component_id"))
    of = known.select("fingerprint", "chain").join(groups, "chain").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
