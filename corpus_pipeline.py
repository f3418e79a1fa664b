"""From raw documents to packed training sequences, in stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm import line_labels, neighbour_votes, packing, repeated_phrases, simhash
from quoteloom.llm.frames import keep_rows, read
from quoteloom.llm.jobs import held_out, ranks_path
from quoteloom.session import new_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the counts and consist mostly of content lines.

    Null and empty texts go, as they have too few words; repeated rows are judged each.
    """
    field = line_labels.train_field(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return keep_rows(docs, line_labels.line_judge(field), "kept")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that similar labelled documents vote for; a null text counts as empty, repeated rows are judged each."""
    voters = neighbour_votes.train_voters(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels").where(~held_out()))
    return keep_rows(docs, neighbour_votes.vote_judge(spark, voters), "predicted")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that of the smallest id, and one without an id only if no other is there.

    Rows are told apart by their place in the Parquet files of ``docs``, as ids can
    be missing or repeated.  The place follows the id in a text that sorts like
    both, so the smallest key of a group names the row to keep.
    """
    place = docs.metadataColumn("_metadata")
    by_id = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    keyed = docs.withColumn("_row", F.concat(F.coalesce(by_id, F.lit("none")), F.lit(" "), place["file_name"], F.lit(" "), place["row_index"]))
    groups = simhash.near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return keyed.join(first, "_row", "left_semi").select(docs.columns)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; ``n_chars`` follows the text.

    Rows that share an id do not remove each other's passages, and a row without an
    id comes after all others.  Null texts become empty; every row stays.
    """
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    left = repeated_phrases.remove_repeats(docs, carry=F.struct(*(c for c in docs.columns if c not in new)))
    return left.select(*(new.get(c, F.col("carried")[c]).alias(c) for c in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token pieces of all documents into sequences; a null or empty text gives one piece, repeated rows one each."""
    return packing.pack(packing.token_pieces(docs, ranks_path("byte_bpe_50k")))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared work folder and read back."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
