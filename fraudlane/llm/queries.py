"""The text operators applied to the tables of a data folder, each to the whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (decontamination, disclosure, divergence, dom_boosting, line_windows, piece_viterbi,
               repeat_intervals, shingle_join, term_treap, weak_labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by near-equal wording: ``doc_id, n_shingles, component_id``."""
    return shingle_join.shingle_components(read_table(spark, data_dir, "documents"))


def quality_by_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text counts of every document and whether its histograms fit its language."""
    return divergence.divergence_rules(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word."""
    return decontamination.contamination(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of whole lines that occur earlier in the corpus."""
    return line_windows.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def quality_by_weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality classifier's score and verdict for every document."""
    return weak_labels.quality_scores(read_table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of SentencePiece pieces, and whether they decode to its text."""
    decoded = piece_viterbi.encode_documents(read_table(spark, data_dir, "documents"), piece_codec(), decoded=True)
    return decoded.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"), "token_ids",
                          F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def piece_codec(folder: str | None = None) -> piece_viterbi.PieceCodec:
    """The codec of the vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    path = Path(folder or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    return piece_viterbi.PieceCodec(path.read_bytes())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document, by kind and place."""
    found = disclosure.find_spans(read_table(spark, data_dir, "documents"), columns=["doc_id"])
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*disclosure.KINDS))
    return found.select("doc_id", *map(of_kind, disclosure.KINDS),
                        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", place), ",").alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = dom_boosting.main_texts(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the hash of the rest."""
    kept = repeat_intervals.without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents whose words fit each benchmark item best."""
    return term_treap.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
