"""Ranked lexical search over a length-stratified index.

The index holds, for every document, how often each term of the queries occurs,
and groups documents by their length normaliser ``m``.  Within such a stratum a
term's share of a score depends on its number of occurrences alone, so it is
computed once for each number.  The greatest share of every term bounds what any
document of the stratum can score: strata are visited from the highest bound
down, and only for the queries whose best documents so far they could still beat.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.frames import map_batches, texts
from quoteloom.llm.neighbour_votes import FOLD
from quoteloom.session import pin

BLOCK_QUERIES, BLOCK_CHARS = 256, 100_000  # queries that are answered in one pass, and their text
VISIT = 512  # documents of a stratum that are scored at once
NO_ID = np.iinfo(np.int64).max  # a row without an id comes after all others


def terms(text: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters; only A-Z are lower-cased."""
    return text.encode().translate(FOLD).split()


@dataclass
class Queries:
    """A block of queries: their ids, a number for each term, and how often each query has it."""

    ids: list
    vocabulary: dict[bytes, int]
    counts: np.ndarray  # terms x queries

    @classmethod
    def of(cls, rows: list) -> Queries:
        found = [Counter(terms(r.text or "")) for r in rows]
        vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for f in found for t in f))}
        counts = np.zeros((len(vocabulary), len(rows)), np.float32)
        for k, f in enumerate(found):
            counts[[vocabulary[t] for t in f], k] = list(f.values())
        return cls([r.item_id for r in rows], vocabulary, counts)


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """Distinct queries in blocks of bounded size; a very long one has a block of its own."""
    block, size = [], 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        chars = len(row.text or "")
        if block and (len(block) == BLOCK_QUERIES or size + chars > BLOCK_CHARS):
            yield Queries.of(block)
            block, size = [], 0
        block.append(row)
        size += chars
    if block:
        yield Queries.of(block)


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and which terms of the vocabulary it has (``terms``) how often (``tfs``)."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(ids: pa.Array, text: pa.Array) -> dict:
        out: dict[str, list] = {"n": [], "terms": [], "tfs": []}
        for t in text.to_pylist():
            words = terms(t)
            found = Counter(map(known.value.get, words))
            found.pop(None, None)
            for name, value in zip(out, (len(words), np.fromiter(found, np.int32, len(found)).tobytes(), np.fromiter(found.values(), np.int32, len(found)).tobytes()), strict=True):
                out[name].append(value)
        return {"doc_id": ids, **out}

    return map_batches(texts(docs), count, "doc_id long, n long, terms binary, tfs binary")


def document_counts(index: DataFrame, size: int) -> np.ndarray:
    """How many documents have each of the ``size`` terms."""

    def add(packed: pa.Array) -> dict:
        seen = np.bincount(np.frombuffer(b"".join(packed.to_pylist()), np.int32), minlength=size)
        return {"term": np.flatnonzero(seen), "docs": seen[seen > 0]}

    out = np.zeros(size, np.int64)
    for r in map_batches(index.select("terms"), add, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        out[r.term] = r.docs  # at most one row for each term of the queries
    return out


@dataclass
class Stratum:
    """Documents of one normaliser, as a table of what each term adds to a document's score."""

    docs: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray  # documents x terms

    @classmethod
    def of(cls, docs: np.ndarray, m: int, rows: np.ndarray, found: np.ndarray, tfs: np.ndarray, weights: np.ndarray) -> Stratum:
        levels, level = np.unique(tfs, return_inverse=True)
        share = 1_000_000_000 * levels // (1000 * levels + 12 * m)
        there, term = np.unique(found, return_inverse=True)
        impacts = np.zeros((len(docs), len(there)), weights.dtype)
        impacts[rows, term] = weights[found] * share[level]
        return cls(docs, there, impacts)


class Best:
    """The ``k`` highest scores of each query so far; equal scores by the smaller document id."""

    def __init__(self, counts: np.ndarray, k: int):
        self.counts, self.k = counts, k
        self.least = np.ones(counts.shape[1])  # what a document must score to matter
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * counts.shape[1]

    def visit(self, strata: list[Stratum]) -> None:
        bounds = np.array([s.impacts.max(axis=0) @ self.counts[s.terms] for s in strata])
        for i in np.argsort(-bounds.max(axis=1), kind="stable"):
            stratum, live = strata[i], np.flatnonzero(bounds[i] >= self.least)
            scores = stratum.impacts @ self.counts[np.ix_(stratum.terms, live)]
            better = scores >= self.least[live]
            for j in np.flatnonzero(better.any(axis=0)):
                self._add(live[j], scores[better[:, j], j].astype(np.int64), stratum.docs[better[:, j]])

    def _add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = (np.concatenate(x) for x in zip(self.found[query], (scores, docs), strict=True))
        top = np.lexsort((docs, -scores))[: self.k]
        self.found[query] = scores[top], docs[top]
        if len(top) == self.k:
            self.least[query] = scores[top[-1]]


def _strata(batch: pa.RecordBatch, weights: np.ndarray) -> list[Stratum]:
    """The documents of a batch, which are sorted by normaliser, in parts of one normaliser each."""
    docs = np.array([NO_ID if d is None else d for d in batch["doc_id"].to_pylist()], np.int64)
    norms = batch["m"].to_numpy()
    packed = batch["terms"].to_pylist()
    found, tfs = (np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in (packed, batch["tfs"].to_pylist()))
    ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])])
    edges = [0, *(np.flatnonzero(norms[1:] != norms[:-1]) + 1).tolist(), len(norms)]
    out = []
    for first, end in zip(edges, edges[1:], strict=False):
        for a in range(first, end, VISIT):
            b = min(a + VISIT, end)
            part = slice(ends[a], ends[b])
            rows = np.repeat(np.arange(b - a), np.diff(ends[a : b + 1]))
            out.append(Stratum.of(docs[a:b], int(norms[a]), rows, found[part], tfs[part], weights))
    return out


def _answer(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    index = pin(postings(docs, queries.vocabulary))
    total, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = document_counts(index, len(queries.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    # Whole numbers are exact as doubles, which multiply faster, up to 2 ** 53.
    highest = 1_000_000 * int(weights.max(initial=0)) * int(queries.counts.sum(axis=0).max(initial=0))
    kind = np.float64 if highest < 2**53 else np.int64
    shared = docs.sparkSession.sparkContext.broadcast((weights.astype(kind), queries.counts.astype(kind), queries.ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, counts, ids = shared.value
        best = Best(counts, k)
        for batch in batches:
            if batch.num_rows:
                best.visit(_strata(batch, weights))
        for query, (scores, found) in enumerate(best.found):
            if len(found):
                same = [pa.array([value] * len(found), pa.int64()) for value in (query, ids[query])]
                yield pa.RecordBatch.from_arrays([*same, pa.array(found, mask=found == NO_ID), pa.array(scores)], ["query", "item_id", "doc_id", "score"])

    norm = F.expr(f"75 + (25 * n * {total}L) div {max(length, 1)}L")
    strata = index.where(F.length("terms") > 0).select("doc_id", norm.alias("m"), "terms", "tfs")
    # A stratum with very many documents is split by a hash of their ids.
    dealt = strata.repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m")
    found = dealt.mapInArrow(search, "query long, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each query: item_id, rank (from 1), doc_id, score.

    A document scores the weight of each term of the query that it has, repeats in
    the query included, times a share that grows with the term's occurrences and
    falls with the document's length.  Documents scoring 0 are left out, and equal
    scores go by the smaller ``doc_id``, none last.  Null and empty texts have no
    terms; repeated documents rank each, repeated queries are answered once.
    """
    answers = [_answer(docs, block, k) for block in query_blocks(queries)]
    if not answers:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = answers[0]
    for more in answers[1:]:
        result = result.union(more)
    return result
