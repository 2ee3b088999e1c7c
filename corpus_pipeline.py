"""Turns the raw documents into token ids for training a language model.

Each stage reads what the one before it wrote: low-quality documents go, passages that repeat
across documents are cut out, one document of each group of near duplicates stays, documents that
hold benchmark passages go, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlane.llm import decontamination, line_windows, piece_viterbi, queries, shingle_join, weak_labels
from fraudlane.llm.staging import Staging
from fraudlane.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return weak_labels.good_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages of whole lines that occur earlier, and drops documents of which
    nothing is left."""
    cut = line_windows.remove_repeated_lines(docs)
    left = cut.filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return shingle_join.near_duplicates_removed(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents in which a passage of a benchmark item occurs."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of every document."""
    encoded = piece_viterbi.encode_documents(docs, queries.piece_codec())
    return encoded.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the last one's result."""
    stage = Staging(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, function) in enumerate(STAGES):
        docs = stage.keep(function(spark, docs, sf_dir), f"stage-{number}")
    return docs
