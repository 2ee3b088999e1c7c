"""Keyword ranking of playbook documents by TF-IDF, as grouped aggregations and joins.

Documents are tokenised on the executors (maximal runs of Unicode letters or digits,
lower-cased); term counts per document, document frequencies and query scores are
``groupBy`` aggregations, and the top hits per query come from a ranking window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{Nd}]+"
TOP_K = 3
# Default keyword queries, one per playbook pattern.
DEFAULT_QUERIES = (
    ("q1", "micro charges new device"),
    ("q2", "foreign jewelry single large charge"),
    ("q3", "night password reset new device"),
    ("q4", "round amount exchange inbound funds"),
    ("q5", "frequent traveler hotel airline"),
)


def terms(text):
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def playbook_search(docs: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """``query_id, rank_no, doc_id, score`` for the ``k`` best documents per query."""
    text = F.concat_ws(" ", F.col("title"), F.col("body"))
    tf = (docs.select("doc_id", F.explode(terms(text)).alias("term"))
              .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    n_docs = docs.select("doc_id").distinct().count()
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df_.select("term", F.log(F.lit(float(n_docs)) / F.col("df")).alias("idf"))
    q = queries.select("query_id", F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
    scored = (q.join(idf, "term").join(tf, "term")
               .groupBy("query_id", "doc_id").agg(F.sum(F.col("tf") * F.col("idf")).alias("score"))
               .filter(F.col("score") > 0))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return (scored.withColumn("rank_no", F.row_number().over(w).cast("int"))
                  .filter(F.col("rank_no") <= k).select("query_id", "rank_no", "doc_id", "score"))


def default_queries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(DEFAULT_QUERIES), "query_id string, text string")
