"""Ranked search against scoring every document, over texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from quoteloom.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string, m int", "item_id long, text string, rank string"  # with clashing names


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, items, k=20):
    found = [(d, Counter(terms(t))) for d, t in docs]
    total, length = sum(bool(f) for _, f in found), sum(f.total() for _, f in found)
    holding = Counter(t for _, f in found for t in f)
    out = {}
    for item, text in items:
        scores = []
        for doc, f in found:
            m = 75 + 25 * f.total() * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * f[t] // (1000 * f[t] + 12 * m)) for t in terms(text) if f[t]
            )
            scores.append((-score, doc is None, doc))
        out[item] = [(rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1) if s < 0]
    return {i: rows for i, rows in out.items() if rows}


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É1", "é1", "Über-mut", "a_b", "😀"]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.06)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.choice([3, 8, 8, 8, 40, 200]))) for i in range(300)]
    docs += [(300 + i, docs[7][1].upper()) for i in range(30)] + [(900, None), (901, ""), (902, " .,- "), (None, docs[7][1]), (903, "w1 " * 30_000)]
    items = [(i, text(12)) for i in range(9)] + [(20, docs[7][1]), (21, None), (22, "unseen"), (23, "w1 w1 w1, W1")]
    return docs, items


@pytest.mark.parametrize("block", [256, 3])
def test_best_documents_equal_scoring_all(spark, tables, block, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", block)
    docs, items = tables
    given = spark.createDataFrame([(*d, "", 1) for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in [*items, items[0]]], ITEMS)
    got: dict = {}
    for r in ranked_search.search(*given).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert {i: sorted(rows) for i, rows in got.items()} == expected(docs, items)


def test_sums_beyond_exact_doubles(spark, tables):
    docs = tables[0][:40]
    items = [(1, "w0 w1 w2 " * 600_000)]
    given = spark.createDataFrame([(*d, "", 1) for d in docs], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS)
    got = sorted((r["rank"], r.doc_id, r.score) for r in ranked_search.search(*given, k=3).collect())
    once = expected(docs, [(1, "w0 w1 w2")], 3)[1]
    assert got == [(rank, doc, 600_000 * score) for rank, doc, score in once]


def test_no_rows(spark):
    none, item = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "w1", "")], ITEMS)
    assert ranked_search.search(none, item).isEmpty()
    assert ranked_search.search(spark.createDataFrame([(1, "w1", "", 1)], DOCS), item.limit(0)).isEmpty()
