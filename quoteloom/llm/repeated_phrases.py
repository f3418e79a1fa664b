"""Substring deduplication: remove word passages that an earlier document already holds.

1. Every window of ``width`` words is hashed; a shuffle by hash finds, for each
   window that recurs, an earlier document that has it.
2. Documents are dealt into blocks of bounded size.  Each block gets the hashes
   that recur in its documents, and joins adjoining windows into whole passages.
3. The passages are compiled into Aho-Corasick automata of bounded size, and all
   texts of the block are streamed through them to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteloom.llm.frames import window_hashes, word_hashes
from quoteloom.llm.line_labels import KIND, SPACE

BLOCK_CHARS = 3_000_000  # text in a block of documents
SHARD_CHARS = 8_000_000  # text whose window hashes one task compares
SLICE_BYTES = 4_000_000  # text whose windows are hashed at once
AUTOMATON_WORDS = 500_000
#: Rows without an id come after all others: they get keys from here on, by a hash of their text.
NO_ID, NO_ID_KEYS = (1 << 63) - (1 << 32), 1 << 31


def _by_key(keys: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> Iterator[dict]:
    """One row of packed hashes and document ids for each key."""
    order = np.lexsort((docs, keys))
    keys, hashes, docs = keys[order], hashes[order], docs[order]
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield {"key": int(keys[a]), "hashes": hashes[a:b].tobytes(), "docs": docs[a:b].tobytes()}


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    return join("hashes", np.uint64), join("docs", np.int64)


def _first(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entries (hash, document) in order, the smallest document with the same hash, and whether it removes the entry's words."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    head = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    first = docs[np.flatnonzero(head)[np.cumsum(head) - 1]] if len(docs) else docs
    return hashes, docs, first, (docs > first) & (first < NO_ID)


def recurring(docs: DataFrame, width: int, shards: int, blocks: int) -> DataFrame:
    """Packed window hashes by document block (``key``), each with an earlier document that has the window.

    Within a batch of documents only the first one with a window asks for
    earlier ones elsewhere; the others know of it already, so that a window in
    very many documents does not gather in one task.  Documents without an id,
    which remove nothing from each other, ask each.
    """
    schema = "key int, hashes binary, docs binary, known boolean"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_slices, batches)):
            ids = batch.column(0).to_numpy()
            found = [np.unique(window_hashes(word_hashes(t.encode().split()), width)) for t in batch.column(1).to_pylist()]
            hashes, owners = np.concatenate([np.zeros(0, np.uint64), *found]), np.repeat(ids, [len(f) for f in found])
            hashes, owners, first, late = _first(hashes, owners)
            asks = ~late
            asks[1:] &= (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
            rows = [r | {"known": False} for r in _by_key((hashes[asks] % np.uint64(shards)).astype(np.int64), hashes[asks], owners[asks])]
            rows += [r | {"known": True} for r in _by_key(_block(owners[late], blocks), hashes[late], first[late])]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("key", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("known", pa.bool_())]))

    def answer(table: pa.Table) -> pa.Table:
        hashes, who, first, late = _first(*_unpack(table))
        return pa.Table.from_pylist(list(_by_key(_block(who[late], blocks), hashes[late], first[late])), schema=pa.schema([("key", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary())]))

    asked = docs.mapInArrow(ask, schema)
    # What is known already only passes through, spread over groups of its own.
    group = F.when(F.col("known"), -1 - F.col("key")).otherwise(F.col("key")).alias("group")

    def pass_or_answer(table: pa.Table) -> pa.Table:
        return table.select(["key", "hashes", "docs"]) if table["known"][0].as_py() else answer(table)

    return asked.select(group, "*").groupBy("group").applyInArrow(pass_or_answer, "key int, hashes binary, docs binary")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text each, so that memory doesn't follow the length of texts."""
    part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each document by a hash of its key, the same as ``_block_column``."""
    distinct, places = np.unique(keys, return_inverse=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(k.tobytes(), 42) for k in distinct.astype("<i8")), np.uint64, len(distinct))
    return np.mod(hashes.view(np.int64), blocks)[places]


def _block_column(blocks: int) -> Column:
    return F.pmod(F.xxhash64("row_key"), F.lit(blocks)).cast("int")


def passages(words: list[list[bytes]], ids: np.ndarray, hashes: np.ndarray, first: np.ndarray, width: int) -> dict[tuple, int]:
    """Maximal word passages all of whose windows an earlier document has, with the largest such document id."""
    order = np.lexsort((first, hashes))
    hashes, first = hashes[order], first[order]
    found: dict[tuple, int] = {}
    if not len(hashes):
        return found
    for text, doc in zip(words, ids.tolist(), strict=True):
        windows = window_hashes(word_hashes(text), width)
        at = np.minimum(np.searchsorted(hashes, windows), len(hashes) - 1)
        repeats = (hashes[at] == windows) & (first[at] < doc)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], repeats.astype(np.int8), [0]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            for start in range(a, b, AUTOMATON_WORDS // 2):  # parts of a very long passage share width - 1 words
                end = min(b, start + AUTOMATON_WORDS // 2)
                passage = tuple(text[start : end + width - 1])
                latest = int(first[at[start:end]].max())
                found[passage] = min(latest, found.get(passage, latest))
    return found


def automata(found: dict[tuple, int]) -> Iterator[tuple[dict[bytes, str], ahocorasick.Automaton]]:
    """Automata over words (each as one character) that together hold all passages."""
    codes: dict[bytes, str] = {}
    machine, size = ahocorasick.Automaton(), 0
    for passage, latest in found.items():
        if size and size + len(passage) > AUTOMATON_WORDS:
            machine.make_automaton()
            yield codes, machine
            codes, machine, size = {}, ahocorasick.Automaton(), 0
        for word in passage:
            if word not in codes:
                k = len(codes) + 1
                codes[word] = chr(k if k < 0xD800 else k + 0x800)  # surrogates are no characters
        machine.add_word("".join([codes[w] for w in passage]), (len(passage), latest))
        size += len(passage)
    if size:
        machine.make_automaton()
        yield codes, machine


def without(text: str, gone: np.ndarray) -> str:
    """``text`` without the words marked in ``gone`` and the white space after them."""
    data = np.frombuffer(text.encode(), np.uint8)
    in_word = np.concatenate([[False], KIND[data] != SPACE])
    starts = np.append(np.flatnonzero(in_word[1:] & ~in_word[:-1]), len(data))
    cut = np.repeat(gone, np.diff(starts))
    return data[np.concatenate([np.ones(starts[0], bool), ~cut])].tobytes().decode()


def remove_repeats(docs: DataFrame, width: int = 13, carry: Column | None = None) -> DataFrame:
    """Per document its ``text`` without repeated passages, ``n_words`` before, and ``n_removed``.

    A word goes if it lies in a window of ``width`` words that also starts in a
    document with a smaller ``doc_id``, judged on the input.  Null texts count as
    empty; texts of fewer words stay whole.  Rows that share an id do not remove
    each other's words, nor do rows without an id, which come after all others.
    ``carry``, an expression over ``docs``, is returned with each row as ``carried``.
    """
    whole = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), (F.lit(None).cast("int") if carry is None else carry).alias("carried")
    )
    whole = whole.withColumn("row_key", F.coalesce("doc_id", F.lit(NO_ID) + F.pmod(F.xxhash64("text"), F.lit(NO_ID_KEYS))))
    docs = whole.select("row_key", "text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, shards = 1 + chars // BLOCK_CHARS, 1 + chars // SHARD_CHARS

    def locate(table: pa.Table, hints: pa.Table) -> pa.Table:
        text = table["text"].to_pylist()
        words = [t.encode().split() for t in text]
        ids = table["row_key"].to_numpy()
        gone = [np.zeros(len(w), bool) for w in words]
        for codes, machine in automata(passages(words, ids, *_unpack(hints), width)):
            for k, doc in enumerate(ids.tolist()):
                spans = [(end + 1 - size, end + 1) for end, (size, latest) in machine.iter("".join([codes.get(w, "\0") for w in words[k]])) if latest < doc]
                for a, b in spans:
                    gone[k][a:b] = True
        left = [without(t, g) if g.any() else t for t, g in zip(text, gone, strict=True)]
        return pa.table({"doc_id": table["doc_id"], "text": left, "n_words": [len(w) for w in words], "n_removed": [int(g.sum()) for g in gone], "carried": table["carried"]})

    hints = recurring(docs, width, shards, blocks)
    result = T.StructType.fromDDL("doc_id long, text string, n_words long, n_removed long").add("carried", whole.schema["carried"].dataType)
    found = whole.groupBy(_block_column(blocks).alias("key")).cogroup(hints.groupBy("key")).applyInArrow(locate, result)
    return found.drop("carried") if carry is None else found
