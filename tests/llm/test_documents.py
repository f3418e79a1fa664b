"""Document operators against brute force, over rows made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quoteloom.llm import byte_pairs, edited_counts, line_labels, neighbour_votes, packing, repeated_phrases, simhash
from quoteloom.llm.jobs import ranks_path

SCHEMA = "doc_id long, text string, score double, kept string"  # two columns clash with names of results
LONG = "lorem ipsum dolor " * 4000


def table(spark, texts):
    return spark.createDataFrame([(i, t, 0.0, None) for i, t in texts], SCHEMA)


def sentences(rng, n, words=400):
    return " ".join(rng.choice(VOCABULARY[:words]) for _ in range(n))


VOCABULARY = ["".join(p) for p in zip("abcdefghijklmnopqrstuvwxyz" * 20, "aeiou" * 104, "nrstlmdk" * 65, "aeiouy" * 87, strict=False)]
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, LONG), (905, "é 😀 <|endoftext|>  x y"), (906, "one")]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    docs = [sentences(rng, rng.randrange(5, 120)) for _ in range(40)]
    passage = sentences(rng, 30)
    docs += [docs[3], docs[3].upper(), docs[5] + " tail", f"{docs[6]} {passage} {docs[7]}", f"x {passage}", passage[:60]]
    return [*enumerate(docs), *ODD]


def test_removes_each_window_that_an_earlier_document_has(spark, corpus, monkeypatch):
    monkeypatch.setattr(repeated_phrases, "BLOCK_CHARS", 20_000)
    got = {r.doc_id: r for r in repeated_phrases.remove_repeats(table(spark, corpus), 13).collect()}
    first: dict = {}
    for doc, text in corpus:
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc) < doc:
                gone[i : i + 13] = True
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), gone.sum())
        assert got[doc].text.encode().split() == [w for w, g in zip(words, gone, strict=True) if not g]
    assert sum(r.n_removed > 0 for r in got.values()) >= 4


def test_repeats_in_rows_of_one_id_and_without_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text), (1, text), (None, text)]
    got = repeated_phrases.remove_repeats(table(spark, rows), 13).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 20), (1, 0), (1, 0)]


def test_regular_and_missing_ids_spread_over_all_blocks(spark, monkeypatch):
    """Ids in steps of the number of blocks, and many rows without one; a passage is in all of them."""
    rng, shared, blocks = random.Random(2), " ".join(f"w{i}" for i in range(15)), 16
    rows = [(i * blocks if i < 400 else None, f"{sentences(rng, 20)} own{i} {shared}") for i in range(800)]
    keyed = spark.createDataFrame([(k,) for k in range(-blocks, 400 * blocks, blocks)], "row_key long")
    dealt = keyed.select("row_key", repeated_phrases._block_column(blocks).alias("b")).collect()
    assert repeated_phrases._block(np.array([r.row_key for r in dealt]), blocks).tolist() == [r.b for r in dealt]
    assert max(np.bincount([r.b for r in dealt])) < 60
    monkeypatch.setattr(repeated_phrases, "BLOCK_CHARS", sum(len(t) for _, t in rows) // (blocks - 1))
    got = repeated_phrases.remove_repeats(table(spark, rows), 13).collect()
    assert sorted(r.n_removed for r in got) == [0] + [15] * 799
    assert next(r.doc_id for r in got if not r.n_removed) == 0


def test_rows_without_id_leave_each_other_s_words(spark):
    shared = " ".join(f"w{i}" for i in range(15))
    got = repeated_phrases.remove_repeats(table(spark, [(None, f"{c} {shared}") for c in "abc"]), 13).collect()
    assert [r.n_removed for r in got] == [0, 0, 0]


def test_very_long_passages_go_over_several_automata(monkeypatch):
    monkeypatch.setattr(repeated_phrases, "AUTOMATON_WORDS", 30)
    found = {tuple(b"%d" % i for i in range(a, a + 20)): a for a in range(5)}
    machines = list(repeated_phrases.automata(found))
    assert len(machines) == 5 and sum(len(m) for _, m in machines) == 5


def expected_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, corpus):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(table(spark, corpus)).collect()}
    prints = {doc: expected_fingerprint(text) for doc, text in corpus}
    assert {d: int(r.fingerprint, 16) for d, r in got.items()} == prints
    assert got[901].component_id == got[902].component_id == 900  # no words: one group
    assert got[40].component_id == got[41].component_id == 3


@pytest.mark.parametrize("large", [3, 20_000])
def test_links_join_what_is_close(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "LARGE_GROUP", large)
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for p in list(prints)[:12]:
        for _ in range(8):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    rows = sorted(prints)
    root = {p: p for p in rows}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(rows):
        for b in rows[i:]:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = simhash.close_links(spark.createDataFrame([(signed(p),) for p in rows], "fingerprint long"), 2)
    chain = {r.node: r.root for r in simhash.connected(links).collect()}
    groups, expected = {}, {}
    for p in rows:
        groups.setdefault(chain.get(signed(p), signed(p)), set()).add(p)
        expected.setdefault(find(p), set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_pieces_have_the_vocabulary_s_ids_and_fill_sequences(spark, corpus):
    import os

    from tokenizers import Tokenizer

    capacity = 64
    pieces = packing.token_pieces(table(spark, corpus), ranks_path("byte_bpe_50k"), capacity)
    packed = packing.pack(pieces, capacity).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    by_doc: dict = {}
    for r in packed:
        by_doc.setdefault(r.doc_id, []).append(r)
    for doc, text in corpus:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts))) and sum(r.length for r in parts) == len(ids)
        assert all(r.length == capacity for r in parts[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in parts)
    sequences: dict = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / capacity + 1


def test_token_round_trip(spark, corpus):
    import tiktoken

    from quoteloom.llm.tokens import SPLIT, read_ranks

    path = ranks_path("byte_bpe_multi_50k")
    model = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    got = {r.doc_id: r for r in byte_pairs.digest(byte_pairs.encode(table(spark, corpus), path), path).collect()}
    for doc, text in corpus:
        ids = model.encode_ordinary(text or "")
        sha = lambda data: hashlib.sha256(data).hexdigest()
        assert (got[doc].n_tokens, got[doc].ids_sha256, got[doc].decoded_sha256) == (len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode()))


def test_edited_counts_equal_a_full_count(spark, corpus):
    path = ranks_path("byte_bpe_50k")
    edits = F.expr("array(named_struct('start', 7, 'removed', 3, 'inserted', ' new  words'), null, named_struct('start', 99999999, 'removed', 5, 'inserted', null))")
    counted = edited_counts.count_tokens(table(spark, corpus), path)
    once = edited_counts.apply_edits(counted.withColumn("edits", edits), path)
    twice = edited_counts.apply_edits(once.withColumn("edits", F.expr("array(named_struct('start', 300, 'removed', 900, 'inserted', ' x'))")), path).collect()
    encode = byte_pairs.encoder(path).encode
    for r in twice:
        text = dict(corpus)[r.doc_id] or ""
        text = text[:7] + " new  words" + text[10:]
        text = text[:300] + " x" + text[1200:]
        assert (r.text, r.n_tokens) == (text, len(encode(text)))
        assert r.doc_id != 904 or r.n_encoded < 5000  # of a text of 72,000 characters


def test_leaves_stay_small_over_many_edits():
    rng = random.Random(8)
    encode = byte_pairs.encoder(ranks_path("byte_bpe_50k")).encode
    text = sentences(rng, 12_000)
    leaves = edited_counts.cut(text)
    tree = edited_counts.TokenTree(leaves, [len(encode(x)) for x in leaves], lambda t: len(encode(t)))
    encoded = []
    for _ in range(1000):
        start, removed = rng.randrange(len(text)), rng.choice([0, 3, 40, 300])
        inserted = rng.choice(["", "x", " ", "  two", sentences(rng, 4), sentences(rng, 90)])
        before = tree.encoded
        tree.edit(start, removed, inserted)
        text = text[:start] + inserted + text[start + removed :]
        encoded.append(tree.encoded - before)
    assert "".join(tree.leaves) == text and tree.n_tokens == len(encode(text))
    assert np.mean(encoded[-100:]) < 1.5 * np.mean(encoded[:100]) < 3000


def judged(spark, n=240):
    rng = random.Random(1)
    good = lambda: ".\n".join(sentences(rng, 25).capitalize() for _ in range(4))
    bad = lambda: " | ".join(sentences(rng, 60).upper().split()) + " !!"
    rows = [(i, good() if i % 3 else bad()) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, n, 2)], "doc_id long, quality int, toxic int")
    return rows, labels


def test_line_labels_tell_content_from_boilerplate(spark):
    rows, labels = judged(spark)
    docs = table(spark, [*rows, *ODD, (907, "a b c d e " * 5)])
    got = {r.doc_id: r for r in line_labels.quality_rules(docs, line_labels.train_field(docs, labels)).collect()}
    assert all(got[i].kept == bool(i % 3) for i, _ in rows)
    assert got[900].base_failed and got[907].base_failed and got[907].n_repeat_words == 25 and not got[907].kept
    assert got[905].n_symbols == 4 and got[905].word_chars == 18


def test_line_counts():
    found = line_labels.describe("a b\n\na b\n # \na b \n\n#")
    assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines) == (8, 8, 2, 1)


def test_neighbour_votes_on_held_out_documents(spark):
    rows, labels = judged(spark)
    docs = table(spark, [*rows, *ODD])
    got = {r.doc_id: r for r in neighbour_votes.vote_quality(docs, neighbour_votes.train_voters(docs, labels)).collect()}
    assert np.mean([got[i].predicted == int(i % 3 > 0) for i, _ in rows if i % 2]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(rows) + len(ODD)
    none = neighbour_votes.train_voters(docs, labels.limit(0))
    assert {r.score for r in neighbour_votes.vote_quality(docs, none).collect()} == {0.5}


def test_neighbour_votes_tell_texts_apart_that_differ_in_words_only(spark):
    rng = random.Random(6)
    words = VOCABULARY[:200], VOCABULARY[200:400]  # all of four small letters
    docs = table(spark, [(i, " ".join(rng.choices(words[i % 2], k=80))) for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    got = neighbour_votes.vote_quality(docs, neighbour_votes.train_voters(docs, labels)).where("doc_id >= 100").collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in got]) > 0.95


def test_empty_tables(spark):
    docs = table(spark, [])
    path = ranks_path("byte_bpe_50k")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        repeated_phrases.remove_repeats(docs), simhash.near_duplicate_groups(docs), packing.pack(packing.token_pieces(docs, path)), byte_pairs.encode(docs, path),
        line_labels.quality_rules(docs, line_labels.train_field(docs, labels)), neighbour_votes.vote_quality(docs, neighbour_votes.train_voters(docs, labels)),
        edited_counts.count_tokens(docs, path),
    ):
        assert result.count() == 0
