"""Byte-level BPE token ids of texts, with repeated words encoded once."""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

#: How a text is cut before merging; each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 200_000  # kept by each process; frequent words come early


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts as the ranks in ``path`` say; control strings are ordinary text."""

    def __init__(self, path: str):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids, as unsigned 32-bit numbers.

        A single space between words always starts a new match, so each word is
        looked up with the space before it.  A space next to other white space
        belongs to a run that is cut by what follows it; such texts are encoded whole.
        """
        first, *words = text.split(" ")
        found = [self.known.get(w) for w in words]
        if None in found:
            new = {w for w, ids in zip(words, found, strict=True) if ids is None}
            if any(not w or w[0].isspace() or w[-1].isspace() for w in new):
                return np.frombuffer(self._ids(text), np.uint32)
            fresh = {w: self._ids(" " + w) for w in new}
            if len(self.known) < KNOWN_WORDS:
                self.known |= fresh
            found = [ids if ids is not None else fresh[w] for w, ids in zip(words, found, strict=True)]
        if words and first[-1:].isspace():
            return np.frombuffer(self._ids(text), np.uint32)
        return np.frombuffer(self._ids(first) + b"".join(found), np.uint32)

    def _ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """One encoder for each path and process."""
    return Encoder(path)
