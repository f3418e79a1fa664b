"""Toxicity: find the passages of a text whose words speak for a toxic one.

Words, and stems for rare forms, get log-odds of toxic against clean text with a
Dirichlet prior; those that are surely above zero make the lexicon.  All other
words share one slightly negative score.  One scan over a text then finds every
maximal passage, one that no longer or shorter passage around it outscores.
Scores of chance passages follow an extreme-value distribution that grows with
the length of the text; what passages score beyond it is added up and turned
into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import map_batches, texts
from quoteloom.session import pin

STEM = 6  # bytes
PRIOR = 0.3  # weight of the prior against all counted words
SURE = 3.0  # standard errors by which a word's log-odds must be above zero
FOLDS = 4  # one sampled document in so many sets the calibration, the others the lexicon
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    """Lower-cased runs of letters; any non-ASCII character counts as one."""
    return text.lower().encode().translate(LETTERS).split()


def log_odds(toxic: float, clean: float, all_toxic: float, all_clean: float) -> tuple[float, float]:
    """Log-odds of a word in toxic against clean text under the prior, and their standard error."""
    prior, total = PRIOR * (toxic + clean), PRIOR * (all_toxic + all_clean)
    odds = [(n + prior) / max(of + total - n - prior, 1e-9) for n, of in ((toxic, all_toxic), (clean, all_clean))]
    return float(np.log(odds[0] / odds[1])), float(np.sqrt(1 / (toxic + prior) + 1 / (clean + prior)))


def passages(places: list[int], scores: list[float], rest: float) -> list[tuple[int, int, float]]:
    """All maximal passages (first word, end, score), in order and in linear time.

    ``places`` have positive ``scores``; every word between them scores ``rest``.
    """
    found: list[tuple[float, float, int, int, int]] = []  # total before and after, first word, end, the nearest one that starts lower
    total, end = 0.0, 0
    for place, score in zip(places, scores, strict=True):
        low, first = total + rest * (place - end), place
        total, end = low + score, place + 1
        near = len(found) - 1
        while True:
            while near >= 0 and found[near][0] >= low:
                near = found[near][4]
            if near < 0 or found[near][1] >= total:
                found.append((low, total, first, end, near))
                break
            low, _, first, _, before = found[near]
            del found[near:]
            near = before
    return [(first, end, high - low) for low, high, first, end, _ in found]


@dataclass
class Lexicon:
    """Scores of words and stems, and what turns passages into a probability."""

    scores: dict[bytes, float]
    stems: dict[bytes, float]
    rest: float = 0.0
    decay: float = 1.0  # of the chance that a passage of a clean text scores higher
    rate: float = 1.0  # chance passages for each word of a clean text
    slope: float = 1.0
    level: float = 0.0

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words in ``text``, and its toxic passages."""
        own, scores, stems = words(text), self.scores, self.stems
        hits = [(i, scores.get(w) or stems[w[:STEM]]) for i, w in enumerate(own) if w in scores or w[:STEM] in stems]
        return len(own), passages([i for i, _ in hits], [s for _, s in hits], self.rest)

    def evidence(self, size: int, best: list[tuple[int, int, float]]) -> float:
        """What the passages score beyond chance in a text of ``size`` words."""
        chance = np.log(max(self.rate * size, 1e-9))
        return sum(max(0.0, self.decay * score - max(chance, 0.0)) for _, _, score in best)

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.level, -30, 30))))

    def calibrate(self, found: list[tuple[int, list[tuple[int, int, float]]]], toxic: np.ndarray) -> None:
        """Fit the extreme-value distribution to the clean texts and the probability to all."""
        clean = [f for f, y in zip(found, toxic, strict=True) if not y]
        sizes = np.array([n for n, _ in clean], float)
        highest = np.array([max((s for _, _, s in best), default=0.0) for _, best in clean])
        if sizes.sum():
            self.rate = len(clean) / float((sizes * np.exp(-self.decay * highest)).sum())
        x = np.array([[self.evidence(*f), 1.0] for f in found]).reshape(-1, 2)
        fit = np.zeros(2)
        for _ in range(50):  # Newton steps of a slightly damped logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            slope = x.T @ (toxic - p) - 1e-2 * fit
            fit = fit + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
        self.slope, self.level = max(float(fit[0]), 0.0), float(fit[1])


def train_lexicon(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Lexicon:
    """Learn from at most ``sample`` labelled documents of each kind, chosen by a hash of their id."""
    judged = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("y"))
    chosen = [judged.where(F.col("y") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    picked = pin(texts(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"))
    for_calibration = F.pmod(F.xxhash64("text"), F.lit(FOLDS)) == 0  # copies of a text go together

    def count(text: pa.Array, y: pa.Array) -> dict:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for t, label in zip(text.to_pylist(), y.to_pylist(), strict=True):
            own = set(words(t))  # each once, as some texts repeat a word very often
            seen[label].update(own)
            seen[label].update({w[:STEM] + b"*" for w in own})
        terms = list(seen[0] | seen[1])
        return {"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]}

    counted = map_batches(picked.where(~for_calibration).select("text", "y"), count, "term binary, clean long, toxic long")
    counts = pin(counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    stem = F.substring("term", -1, 1) == F.lit(b"*")
    clean, toxic = (n or 0 for n in counts.where(~stem).agg(F.sum("clean"), F.sum("toxic")).first())
    found = Lexicon({}, {})
    if not toxic or not clean:
        return found
    above = counts.where((F.col("toxic") > 2) & (F.col("toxic") * clean > F.col("clean") * toxic))
    left = [toxic, clean]
    for r in above.collect():
        score, error = log_odds(r.toxic, r.clean, toxic, clean)
        if score > SURE * error:
            term = bytes(r.term)
            if term.endswith(b"*"):
                found.stems[term[:-1]] = score
            else:
                found.scores[term] = score
                left = [left[0] - r.toxic, left[1] - r.clean]
    found.rest = min(float(np.log((left[0] + 1) / toxic) - np.log((left[1] + 1) / clean)), -1e-3)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def search(text: pa.Array, y: pa.Array) -> dict:
        best = [shared.value.passages(t) for t in text.to_pylist()]
        return {"y": y, "size": [n for n, _ in best], "scores": [[s for _, _, s in b] for _, b in best]}

    tried = map_batches(picked.where(for_calibration).select("text", "y"), search, "y int, size long, scores array<double>").collect()
    found.calibrate([(r.size, [(0, 0, s) for s in r.scores]) for r in tried], np.array([r.y for r in tried], float))
    return found


def toxicity_judge(docs: DataFrame, lexicon: Lexicon, threshold: float) -> Callable:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def judge(ids: pa.Array, text: pa.Array) -> dict:
        found = [shared.value.passages(t) for t in text.to_pylist()]
        scores = [shared.value.probability(shared.value.evidence(*f)) for f in found]
        spans = [[{"first": a, "end": b, "score": s} for a, b, s in best] for _, best in found]
        return {"doc_id": ids, "score": scores, "predicted": [int(s >= threshold) for s in scores], "passages": spans}

    return judge


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """Per document: ``score`` (0 to 1, higher: toxic likelier), ``predicted`` (1 at ``threshold`` or more) and its ``passages``.

    Passages are given by their first word, the end after their last word, and
    their score.  Every row is scored from its whole text alone, repeated ones
    each; null counts as empty, and a text without toxic words gets the lowest score.
    """
    schema = "doc_id long, score double, predicted int, passages array<struct<first: long, end: long, score: double>>"
    return map_batches(texts(docs), toxicity_judge(docs, lexicon, threshold), schema)
