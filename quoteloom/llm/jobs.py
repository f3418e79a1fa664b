"""Named jobs of (spark, data_dir) over the text tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm import byte_pairs, curve_search, line_labels, neighbour_votes, packing, page_text, ranked_search, repeated_phrases, simhash, toxic_passages
from quoteloom.llm.frames import SPACES, read

#: Labelled documents with this remainder of their id's CRC-32 are held out from training:
#: one in four for quality, one in three for toxicity.
HELD_OUT, HELD_OUT_TOXIC = 2, 1


def ranks_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


def held_out(parts: int = 4, part: int = HELD_OUT) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return curve_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def judge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read(spark, data_dir, "documents")
    return line_labels.quality_rules(docs, line_labels.train_field(docs, read(spark, data_dir, "labels")))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(read(spark, data_dir, "pages"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = read(spark, data_dir, "documents")
    voters = neighbour_votes.train_voters(docs, read(spark, data_dir, "labels").where(~held_out()))
    return neighbour_votes.vote_quality(docs, voters).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    path = ranks_path("byte_bpe_multi_50k")
    return byte_pairs.digest(byte_pairs.encode(read(spark, data_dir, "documents"), path), path)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read(spark, data_dir, "documents"), ranks_path("byte_bpe_50k")))


def remove_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are repeated passages, and a digest of the words that stay."""
    left = repeated_phrases.remove_repeats(read(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace("text", SPACES, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item's words."""
    return ranked_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs, held = read(spark, data_dir, "documents"), held_out(3, HELD_OUT_TOXIC)
    lexicon = toxic_passages.train_lexicon(docs, read(spark, data_dir, "labels").where(~held))
    return toxic_passages.score_toxicity(docs, lexicon).select("doc_id", held.alias("held_out"), "score", "predicted")
