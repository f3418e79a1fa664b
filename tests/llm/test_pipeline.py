"""The corpus pipeline and each of its stages, over rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, carried string"  # the last clashes with a column made inside
WORDS = [a + b + c for a in ("tea", "rye", "oat", "fig", "pear") for b in ("ma", "lo", "vi", "ten") for c in ("", "s", "ra", "nd")]
JUNK = "### | $$$ & %% | *** && " * 12


def prose(rng, n):
    return ". ".join(" ".join(rng.choice(WORDS) for _ in range(9)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents, a third of them junk, with odd rows, and labels of most."""
    rng, path = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, JUNK + str(i) if i % 3 == 0 else prose(rng, 6), i % 3 > 0) for i in range(90)]
    passage = prose(rng, 3)
    rows += [(200, f"{prose(rng, 5)} {passage}", True), (201, f"{passage} {prose(rng, 5)}", True)]
    odd = [(None, None), (None, ""), (300, " "), (300, None), (1, rows[1][1]), (301, rows[1][1]), (None, rows[2][1])]
    docs = [(i, t, "en", "s", len(t or ""), None) for i, t in [(i, t) for i, t, _ in rows] + odd]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(y), 0) for i, _, y in rows], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def stored(spark, path, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_every_stage_takes_what_the_one_before_kept(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts, sizes = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        texts[name] = {(r.doc_id, r.text) for r in docs.collect()}
        sizes[name] = docs.count()
    good = {i for i in range(90) if i % 3} | {200, 201}
    assert {i for i, _ in texts["quality_rules"]} - {None, 301} == good
    assert texts["quality_classifier"] == texts["quality_rules"]
    assert sizes["near_dedup"] == len(good)  # copies are gone, under the same id, another one and none
    assert {i for i, _ in texts["near_dedup"]} == good
    after = dict(texts["substring_dedup"])
    assert {i: t for i, t in after.items() if i != 201} == {i: t for i, t in texts["near_dedup"] if i != 201}
    assert 30 < len(after[201].split()) < 60
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == good


def test_one_row_of_each_near_duplicate_group_stays(spark, tmp_path):
    one, two, three, four = (f"{x} harvest was better than the one before" for x in ("tea", "rye", "oat", "fig"))
    rows = [(None, one), (7, two), (7, two), (None, three), (5, three), (-3, three), (7, four), (None, None), (None, "")]
    docs = stored(spark, tmp_path / "docs", rows, "doc_id long, text string")
    got = corpus_pipeline.near_dedup(spark, docs, "")
    assert got.columns == ["doc_id", "text"]
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(-3, three), (0, ""), (0, one), (7, four), (7, two)]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_no_documents_give_no_rows(spark, folder, tmp_path, stage):
    assert stage(spark, stored(spark, tmp_path / "none", []), folder).isEmpty()


def test_passages_go_whatever_the_other_columns(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(20))
    docs = stored(spark, tmp_path / "docs", [(1, text, None), (2, f"a {text} b", "x")], "doc_id long, text string, n_removed string")
    got = corpus_pipeline.substring_dedup(spark, docs, "").orderBy("doc_id")
    assert [tuple(r) for r in got.collect()] == [(1, text, None), (2, "a b", "x")]
    assert got.where(F.col("text").isNull()).isEmpty()
