"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at single spaces between words, where the split of a
byte-level BPE vocabulary never depends on what stands on the other side.  A
segment tree over the leaves holds the characters and tokens below each node.
An edit cuts the leaves that it touches, together with one untouched leaf on
either side, into leaves again, encodes these and updates the sums above them.
Leaves keep their size this way, however many edits a text gets.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import map_batches
from quoteloom.llm.tokens import encoder

LEAF_CHARS = 256
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")

TREE = "doc_id long, text string, n_tokens long, leaf_chars array<int>, leaf_tokens array<int>"


def cut(text: str) -> list[str]:
    """Leaves of like size, about ``LEAF_CHARS`` characters or more, each but the first starting with a single space.

    Text without single spaces between words stays in one leaf.
    """
    count, edges = max(1, len(text) // LEAF_CHARS), [0]
    for k in range(1, count):
        if (near := k * len(text) // count) > edges[-1]:
            found = BOUNDARY.search(text, near)
            if not found:
                break
            edges.append(found.start())
    return [text[a:b] for a, b in zip(edges, [*edges[1:], len(text)], strict=True)]


class TokenTree:
    """Leaves of a text, and the sums of characters and tokens over every subtree."""

    def __init__(self, leaves: list[str], tokens: list[int], count: Callable[[str], int]):
        self.count, self.encoded = count, 0
        self._build(leaves, tokens)

    def _build(self, leaves: list[str], tokens: list[int]) -> None:
        self.leaves = leaves
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width : self.width + len(leaves)] = np.stack([[len(x) for x in leaves], tokens], axis=1)
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level : 2] + self.sums[level + 1 : 2 * level : 2]
            level //= 2

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and the place within it; the end belongs to the last."""
        place = min(place, int(self.sums[1, 0]) - 1) if self.sums[1, 0] else 0
        node = 1
        while node < self.width:
            node *= 2
            if place >= self.sums[node, 0] and self.sums[node + 1, 0]:
                place -= int(self.sums[node, 0])
                node += 1
        return node - self.width, place

    def _beside(self, leaf: int, step: int) -> int:
        """The nearest leaf with text on one side, or ``leaf`` itself."""
        at = leaf + step
        while 0 <= at < len(self.leaves) and not self.leaves[at]:
            at += step
        return at if 0 <= at < len(self.leaves) else leaf

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on; places beyond the text mean its end."""
        size = int(self.sums[1, 0])
        start = min(max(start, 0), size)
        removed = min(max(removed, 0), size - start)
        (first, _), (last, _) = self.leaf_at(start), self.leaf_at(max(start, start + removed - 1))
        low, high = self._beside(first, -1), self._beside(last, 1)
        before = start - self._chars_before(low)
        region = "".join(self.leaves[low : high + 1])
        region = region[:before] + inserted + region[before + removed :]
        self.encoded += len(region)
        pieces = cut(region)
        tokens = [self.count(x) for x in pieces]
        spare = high + 1 - low - len(pieces)
        if spare < 0:  # the text has grown by a leaf: new sums, but nothing else is encoded
            known = self.sums[self.width : self.width + len(self.leaves), 1].tolist()
            self._build(self.leaves[:low] + pieces + self.leaves[high + 1 :], known[:low] + tokens + known[high + 1 :])
            return
        for leaf, text, n in zip(range(low, high + 1), pieces + [""] * spare, tokens + [0] * spare, strict=True):
            self._put(leaf, text, n)

    def _chars_before(self, leaf: int) -> int:
        node, total = leaf + self.width, 0
        while node > 1:
            if node % 2:
                total += int(self.sums[node - 1, 0])
            node //= 2
        return total

    def _put(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.width
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Each whole text with its token count and the leaves of its tree.  Null texts count as empty, repeated rows each."""

    def count(ids: pa.Array, text: pa.Array) -> dict:
        encode = encoder(ranks_path).encode
        leaves = [cut(t) for t in text.to_pylist()]
        tokens = [[len(encode(x)) for x in found] for found in leaves]
        return {"doc_id": ids, "text": text, "n_tokens": [sum(t) for t in tokens], "leaf_chars": [[len(x) for x in found] for found in leaves], "leaf_tokens": tokens}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))), count, TREE)


def apply_edits(trees: DataFrame, ranks_path: str) -> DataFrame:
    """Apply the ``edits`` of each row of ``count_tokens``' result and bring its counts up to date.

    ``edits``: array of (start, removed, inserted), in order, each meant for the text
    as the ones before left it; null or empty: no change; null fields count as 0
    or empty.  ``n_encoded`` tells how many characters were encoded again.
    """

    def update(ids: pa.Array, text: pa.Array, chars: pa.Array, tokens: pa.Array, edits: pa.Array) -> dict:
        encode = encoder(ranks_path).encode
        out: dict[str, list] = {"text": [], "n_tokens": [], "leaf_chars": [], "leaf_tokens": [], "n_encoded": []}
        for whole, sizes, counts, changes in zip(text.to_pylist(), chars.to_pylist(), tokens.to_pylist(), edits.to_pylist(), strict=True):
            ends = list(accumulate(sizes))
            tree = TokenTree([whole[b - n : b] for n, b in zip(sizes, ends, strict=True)], counts, lambda t: len(encode(t)))
            for change in changes or []:
                if change:
                    tree.edit(change["start"] or 0, change["removed"] or 0, change["inserted"] or "")
            left = [i for i, x in enumerate(tree.leaves) if x] or [0]
            sums = tree.sums[tree.width + np.array(left)]
            for name, value in zip(out, ("".join(tree.leaves), tree.n_tokens, sums[:, 0], sums[:, 1], tree.encoded), strict=True):
                out[name].append(value)
        return {"doc_id": ids, **out}

    return map_batches(trees.select("doc_id", "text", "leaf_chars", "leaf_tokens", "edits"), update, TREE + ", n_encoded long")
