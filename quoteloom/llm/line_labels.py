"""Quality rules: label each line of a text as content or boilerplate and judge by the content share.

A linear-chain conditional random field scores a text's lines by their make-up
(capitals, symbols, separators, repeated words ...) and by the labels of the
lines next to them; Viterbi decoding finds the best label sequence.  The field
is fitted to a bounded sample of judged documents, whose lines all take their
document's label.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import covered, map_batches, texts, window_hashes

SPACES = b" \t\n\r\x0b\x0c"
#: Disjoint classes of bytes; their shares of a line tell content from boilerplate.
CLASSES = [b"|", b"#*$%&<>", b"!?", b".,;:", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b"/\\{}[]=_@~^+"]
OTHER, INNER, SPACE = len(CLASSES), len(CLASSES) + 1, len(CLASSES) + 2  # other first bytes of characters, later bytes, spaces
KIND = np.full(256, OTHER, np.int64)
KIND[0x80:0xC0] = INNER
KIND[list(SPACES)] = SPACE
for k, members in enumerate(CLASSES):
    KIND[list(members)] = k
WIDTH = len(CLASSES) + 6  # features of a line

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


@dataclass
class Text:
    """Counts over a whole text, and one row of features for each line that has a word."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    line_words: np.ndarray
    features: np.ndarray


def describe(text: str) -> Text:
    raw = text.encode()
    lines = raw.split(b"\n")
    words = raw.split()
    n = len(words)
    if not n:
        return Text(0, 0, 0, 0, 0, np.zeros(0, int), np.zeros((0, WIDTH)))
    per_line = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
    rows = np.flatnonzero(per_line)
    seen: set[bytes] = set()
    repeated = np.zeros(len(lines), bool)
    for i in rows.tolist():
        repeated[i] = lines[i] in seen
        seen.add(lines[i])
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)  # compared within this text only
    windows = window_hashes(hashes, 5)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    in_repeat = covered(np.flatnonzero(twice), 5, n)

    data = np.frombuffer(raw, np.uint8)
    line_of = np.repeat(np.arange(len(lines)) * (SPACE + 1), np.fromiter(map(len, lines), np.int64, len(lines)) + 1)[: len(data)]
    kinds = np.bincount(line_of + KIND[data], minlength=len(lines) * (SPACE + 1)).reshape(len(lines), -1)
    chars = kinds[rows, :INNER].sum(1)
    word_line = np.repeat(np.arange(len(lines)), per_line)
    as_before = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    share = lambda mask: np.bincount(word_line[mask], minlength=len(lines))[rows] / per_line[rows]
    features = np.column_stack([
        np.ones(len(rows)), 5 * kinds[rows, :OTHER] / chars[:, None], np.log1p(per_line[rows]) / 5, chars / per_line[rows] / 10, share(as_before), share(in_repeat), repeated[rows],
    ])
    return Text(n, int(chars.sum()), int(kinds[:, :2].sum()), int(repeated.sum()), int(in_repeat.sum()), per_line[rows], features)


@dataclass
class LineField:
    """Weights of a linear-chain conditional random field with labels 0 (boilerplate) and 1 (content)."""

    weights: np.ndarray  # features x labels
    moves: np.ndarray  # label before x label

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best label sequence (Viterbi); equal scores go to content."""
        if not len(features):
            return np.zeros(0, int)
        own = (features @ self.weights).tolist()
        (a, b), (c, d) = self.moves.tolist()
        x, y = own[0]
        back = []
        for p, q in own[1:]:
            back.append((x + a <= y + c, x + b <= y + d))
            x, y = max(x + a, y + c) + p, max(x + b, y + d) + q
        label = int(y >= x)
        out = [label]
        for step in reversed(back):
            label = int(step[label])
            out.append(label)
        return np.array(out[::-1])


def fit_field(sequences: list[np.ndarray], labels: list[int], rounds: int = 150, chunk: int = 32) -> LineField:
    """Fit by gradient ascent on the likelihood of the label sequences.

    Long texts count as several sequences of ``chunk`` lines.
    """
    parts = [(s[i : i + chunk], y) for s, y in zip(sequences, labels, strict=True) for i in range(0, len(s), chunk)]
    if len({y for _, y in parts}) < 2:  # nothing to tell apart: every line is content
        width = parts[0][0].shape[1] if parts else WIDTH
        return LineField(np.eye(1, width).T @ np.array([[0.0, 1.0]]), np.zeros((2, 2)))
    width = parts[0][0].shape[1]
    x = np.zeros((len(parts), chunk, width))
    on = np.zeros((len(parts), chunk), bool)
    for i, (s, _) in enumerate(parts):
        x[i, : len(s)], on[i, : len(s)] = s, True
    y = np.array([label for _, label in parts])
    weight = np.full(len(y), 1 / on.sum())
    truth = np.eye(2)[y]
    w, moves = np.zeros((width, 2)), np.zeros((2, 2))
    grads = [np.zeros_like(w), np.zeros_like(moves)]
    squares = [np.zeros_like(w), np.zeros_like(moves)]
    for step in range(1, rounds + 1):
        own = np.exp(np.clip(x @ w, -30, 30))
        move = np.exp(moves)
        ahead, behind = np.zeros_like(own), np.ones_like(own)
        ahead[:, 0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
        for t in range(1, chunk):
            a = (ahead[:, t - 1] @ move) * own[:, t]
            ahead[:, t] = np.where(on[:, t, None], a / a.sum(1, keepdims=True), ahead[:, t - 1])
        for t in range(chunk - 2, -1, -1):
            b = (behind[:, t + 1] * own[:, t + 1]) @ move.T
            behind[:, t] = np.where(on[:, t + 1, None], b / b.sum(1, keepdims=True), 1.0)
        node = ahead * behind
        node /= node.sum(2, keepdims=True)
        edge = ahead[:, :-1, :, None] * move * (own * behind)[:, 1:, None, :]
        edge /= edge.sum((2, 3), keepdims=True)
        gap = (truth[:, None] - node) * (on * weight[:, None])[..., None]
        edge_gap = (truth[:, None, :, None] * truth[:, None, None, :] - edge) * (on[:, 1:] * weight[:, None])[..., None, None]
        for k, (value, g) in enumerate(((w, np.einsum("ntf,ntl->fl", x, gap) - 1e-4 * w), (moves, edge_gap.sum((0, 1)) - 1e-2 * moves))):
            grads[k] = 0.9 * grads[k] + 0.1 * g
            squares[k] = 0.99 * squares[k] + 0.01 * g * g
            value += 0.2 * (grads[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return LineField(w, moves)


def train_field(docs: DataFrame, labels: DataFrame, sample: int = 1500) -> LineField:
    """Fit the field to at most ``sample`` judged documents of each label, chosen by a hash of their id."""
    judged = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("y"))
    chosen = [judged.where(F.col("y") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    picked = texts(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def lines(ids, text, y):
        found = [describe(t).features for t in text.to_pylist()]
        return {"y": y, "width": [f.shape[1] for f in found], "rows": [f.astype(np.float32).tobytes() for f in found]}

    rows = map_batches(picked, lines, "y int, width int, rows binary").collect()
    return fit_field([np.frombuffer(r.rows, np.float32).reshape(-1, r.width).astype(float) for r in rows], [r.y for r in rows])


def line_judge(field: LineField, content_share: float = 0.5) -> Callable:
    """The judgement of ``quality_rules`` over arrays of ids and texts."""

    def judge(ids: pa.Array, text: pa.Array) -> dict:
        out: dict[str, list] = {name: [] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept")}
        for t in text.to_pylist():
            d = describe(t)
            failed = d.n_words < 10 or 100 * d.n_repeat_words > 20 * d.n_words
            share = float(d.line_words @ field.decode(d.features)) / d.n_words if d.n_words else 0.0
            for name, value in zip(out, (d.n_words, d.word_chars, d.n_symbols, d.n_dup_lines, d.n_repeat_words, failed, share, not failed and share >= content_share), strict=True):
                out[name].append(value)
        return {"doc_id": ids, **out}

    return judge


def quality_rules(docs: DataFrame, field: LineField, content_share: float = 0.5) -> DataFrame:
    """Judge every document by its counts and by the share of its words in content lines.

    ``base_failed``: fewer than 10 words, or more than a fifth of them in
    repeated 5-word windows.  Of the others, those with at least
    ``content_share`` of their words in content lines are ``kept``.  A null text
    counts as empty and fails; repeated rows are judged each; no row is left out.
    """
    return map_batches(texts(docs), line_judge(field, content_share), RESULT)
