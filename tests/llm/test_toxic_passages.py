"""Toxicity scores and passages, over texts made up for the tests."""

import random

import numpy as np
import pytest

from quoteloom.llm import toxic_passages
from quoteloom.llm.toxic_passages import Lexicon

DOCS = "doc_id long, text string, score string, passages int"  # two columns clash with results
BAD = ["grumblewort", "snarlbag", "mudwit"]  # made-up insults


def by_definition(values, first=0):
    """The best-scoring passage, and the same again on both sides of it."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    spans = [(round(sums[b] - sums[a], 9), a - b, -a, a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
    if not spans or max(spans)[0] <= 0:
        return []
    score, _, _, a, b = max(spans)
    return [*by_definition(values[:a], first), (first + a, first + b, score), *by_definition(values[b:], first + b)]


def test_passages_equal_their_definition():
    rng = random.Random(5)
    for _ in range(300):
        values = [rng.choice([-0.37, -0.37, -0.37, 1.13, 0.41, 2.03]) for _ in range(rng.randrange(25))]
        hits = [i for i, v in enumerate(values) if v > 0]
        got = toxic_passages.passages(hits, [values[i] for i in hits], -0.37)
        assert [(a, b, round(s, 6)) for a, b, s in got] == [(a, b, round(s, 6)) for a, b, s in by_definition(values)]


def test_many_hits_take_linear_time():
    hits = list(range(0, 600_000, 3))
    assert len(toxic_passages.passages(hits, [1.0] * len(hits), -0.6)) == len(hits)
    assert toxic_passages.passages(hits, [1.0] * len(hits), -0.4)[0][:2] == (0, hits[-1] + 1)


@pytest.fixture(scope="module")
def scored(spark):
    """Held-out documents with their label and result."""
    rng = random.Random(2)
    plain = [a + b for a in ("ro", "mi", "ta", "len", "su") for b in ("ka", "do", "ri", "ven", "pol", "sha", "ne")]
    docs, labels = [], []
    for i in range(900):
        text = [rng.choice(plain) for _ in range(rng.choice([20, 60, 300]))]
        if toxic := i % 6 == 0:
            for _ in range(3 + len(text) // 50):
                text.insert(rng.randrange(len(text)), rng.choice(BAD).upper() + rng.choice(["", "!", "###", "s"]))
        docs.append((i, " ".join(text)))
        labels.append((i, None if i % 50 == 3 else int(toxic)))
    odd = [(1000, None), (1001, ""), (1002, " - "), (1003, "ok"), (1004, "roka " * 100_000), (1004, docs[0][1]), (None, docs[0][1])]
    table = spark.createDataFrame([(*d, "", 1) for d in [*docs, *odd]], DOCS)
    lexicon = toxic_passages.train_lexicon(table, spark.createDataFrame(labels[:600] * 2, "doc_id long, toxic int"))
    return docs, odd, toxic_passages.score_toxicity(table, lexicon).collect()


def test_held_out_accuracy(scored):
    held = [r for r in scored[2] if r.doc_id is not None and 600 <= r.doc_id < 900]
    assert len(held) == 300
    assert np.mean([r.predicted == (r.doc_id % 6 == 0) for r in held]) > 0.98
    words = toxic_passages.words(dict(scored[0])[600])
    spans = next(r.passages for r in held if r.doc_id == 600)
    assert {w.rstrip(b"s") for p in spans for w in (words[p.first], words[p.end - 1])} <= {b.encode() for b in BAD}


def test_odd_rows_have_a_result_each(scored):
    docs, odd, rows = scored
    assert len(rows) == len(docs) + len(odd)
    least = min(r.score for r in rows)
    assert all(r.score == least and not r.predicted for r in rows if r.doc_id in (1000, 1001, 1002, 1003))
    assert sorted(r.predicted for r in rows if r.doc_id in (1004, None)) == [0, 1, 1]


def test_without_toxic_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words", "", 1), (2, None, "", 1)], DOCS)
    lexicon = toxic_passages.train_lexicon(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert lexicon.scores == {}
    assert [r.predicted for r in toxic_passages.score_toxicity(docs, lexicon).collect()] == [0, 0]
    assert toxic_passages.score_toxicity(docs.limit(0), Lexicon({}, {})).isEmpty()
