"""Quality classifier: similar labelled documents vote on each document.

A text becomes a latent-semantic vector: counts of its words, character-shape
trigrams and repeated words, weighted by log frequency and rarity, projected on
the leading singular vectors.  Shapes tell junk from prose, words tell what the
prose is about.  The labelled vectors are a bounded sample and
are sent to every task, which takes exact cosine products with its documents
block by block and lets the nearest labelled neighbours vote by similarity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.frames import map_batches, texts, word_hashes
from quoteloom.llm.line_labels import KIND, SPACE

SHAPES = SPACE + 1
GAPS = 4  # a word equal to the one so many words before it
LOOKS = SHAPES**3 + GAPS
WORDS = 4096  # words are counted by their hash
TERMS = LOOKS + WORDS
#: Words are the same in upper and lower case (A-Z) and with or without ASCII punctuation.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_counts(text: str) -> np.ndarray:
    """How often each character-shape trigram, each repeated-word distance and each hashed word occurs in the whole text."""
    raw = text.encode()
    kinds = KIND[np.frombuffer(raw, np.uint8)]
    codes = (kinds[:-2] * SHAPES + kinds[1:-1]) * SHAPES + kinds[2:]
    out = np.bincount(codes, minlength=TERMS).astype(np.float32)
    words = raw.split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words))  # compared within this text only
    for gap in range(1, GAPS + 1):
        out[SHAPES**3 + gap - 1] = (hashes[gap:] == hashes[:-gap]).sum()
    folded = word_hashes(raw.translate(FOLD).split()) % np.uint64(WORDS)
    out[LOOKS:] = np.bincount(folded.astype(np.int64), minlength=WORDS)
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Weighted terms; looks and words, each with the shares they have among their kind, weigh the same."""
    kinds = []
    for part in (slice(0, LOOKS), slice(LOOKS, TERMS)):
        share = counts[:, part] / np.maximum(counts[:, part].sum(axis=1, keepdims=True), 1)
        kinds.append(unit(np.log1p(1000 * share) * rarity[part]))
    return np.concatenate(kinds, axis=1)


@dataclass
class Voters:
    """Term weights, the projection, and the labelled vectors with their labels."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit(weigh(counts, self.rarity) @ self.axes)

    def score(self, counts: np.ndarray, neighbours: int, block: int = 1024) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        out, k = np.empty(len(counts)), min(neighbours, len(self.labels))
        for at in range(0, len(counts), block):
            close = self.embed(counts[at : at + block]) @ self.vectors.T
            top = np.argpartition(-close, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(close, top, axis=1), 0) ** 8 + 1e-9
            out[at : at + block] = (weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0, 1)


def leading_axes(rows: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by subspace iteration: no matrix of terms by terms is made."""
    axes = np.random.default_rng(0).normal(size=(rows.shape[1], 2 * size)).astype(np.float32)
    for _ in range(steps):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turn = np.linalg.svd(rows @ axes, full_matrices=False)
    return (axes @ turn.T)[:, :size]


def fit_voters(counts: np.ndarray, labels: np.ndarray, size: int = 48) -> Voters:
    if not len(labels):
        return Voters(np.ones(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), labels)
    seen = np.count_nonzero(counts, axis=0)
    rarity = (np.log((1 + len(counts)) / (1 + seen)) + 1).astype(np.float32)
    weighted = np.empty(counts.shape, np.float32)
    for at in range(0, len(counts), 256):  # in blocks, as the whole table takes much memory
        weighted[at : at + 256] = weigh(counts[at : at + 256], rarity)
    axes = leading_axes(weighted, size)
    return Voters(rarity, axes, unit(weighted @ axes), labels)


def train_voters(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> Voters:
    """Fit to at most ``sample`` labelled documents, chosen by a hash of their id from all labelled ones."""
    judged = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("y"))
    chosen = judged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    picked = texts(docs).join(F.broadcast(chosen), "doc_id")

    def count(ids: pa.Array, text: pa.Array, y: pa.Array) -> dict:
        found = [term_counts(t) for t in text.to_pylist()]
        there = [np.flatnonzero(f) for f in found]  # most terms are not in a text
        return {"id": ids, "y": y, "terms": [t.astype(np.uint16).tobytes() for t in there], "counts": [f[t].tobytes() for f, t in zip(found, there, strict=True)]}

    counted = map_batches(picked, count, "id long, y int, terms binary, counts binary").collect()
    counted.sort(key=lambda r: r.id)
    table = np.zeros((len(counted), TERMS), np.float32)
    for row, r in zip(table, counted, strict=True):
        row[np.frombuffer(r.terms, np.uint16)] = np.frombuffer(r["counts"], np.float32)
    return fit_voters(table, np.array([r.y for r in counted], dtype=float))


def vote_judge(spark: SparkSession, voters: Voters, neighbours: int = 15, threshold: float = 0.7) -> Callable:
    """The scores of ``vote_quality`` over arrays of ids and texts, with the voters sent to every executor once."""
    shared = spark.sparkContext.broadcast(voters)

    def vote(ids: pa.Array, text: pa.Array) -> dict:
        found = text.to_pylist()
        scores = np.concatenate([
            shared.value.score(np.stack([term_counts(t) for t in found[i : i + 1024]]), neighbours) for i in range(0, len(found), 1024)
        ])
        return {"doc_id": ids, "score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return vote


def vote_quality(docs: DataFrame, voters: Voters, neighbours: int = 15, threshold: float = 0.7) -> DataFrame:
    """Per document: ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 at ``threshold`` or more).

    Every row is scored from its whole text alone; null counts as empty, and
    without any labelled document every score is 0.5.
    """
    return map_batches(texts(docs), vote_judge(docs.sparkSession, voters, neighbours, threshold), "doc_id long, score double, predicted int")
