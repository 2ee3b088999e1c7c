"""Triage queue selection and the views analysts use to work it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import QUEUE_COLUMNS

# Upstream scores from this value up are reviewed when the upstream decision is REVIEW.
MIN_REVIEW_SCORE = 70


def triage_queue(features: DataFrame, min_score: int = MIN_REVIEW_SCORE,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows needing review, with the columns of the queue and those in ``keep``.  Applied after the windows: approved and declined
    rows still count as history, so the filter must not be pushed below them."""
    return (features.filter((F.col("risk_score") >= min_score)
                            & (F.col("initial_decision") == "REVIEW"))
                    .select(*QUEUE_COLUMNS, *keep))


def review_inspection(features: DataFrame) -> DataFrame:
    """Flags and features of every REVIEW row, whatever its score."""
    return features.filter(F.col("initial_decision") == "REVIEW").select(
        "transaction_id", "customer_id", "amount_usd", "risk_score", "geo_mismatch",
        "is_new_merchant", "is_high_value_txn", "txn_count_15m", "is_new_device",
        "is_off_hours", "is_crypto_txn", "is_round_amount", "is_extreme_value")


def queue_depth(queue: DataFrame) -> DataFrame:
    return queue.agg(F.count(F.lit(1)).alias("queue_depth"))


def queue_by_time(queue: DataFrame, partitions: int | None = None) -> DataFrame:
    """The queue with its position when worked oldest first.

    A global ``row_number`` would pull the whole queue into one task.  Instead the
    queue is range-partitioned on (time, id), numbered within each partition, and each
    partition's offset is the running total of the (few) per-partition counts."""
    n = partitions or queue.sparkSession.sparkContext.defaultParallelism
    order = [F.col("transaction_ts").asc_nulls_last(), F.col("transaction_id").asc()]
    # Checkpointed so that numbering and counts see the same partition of every row.
    ranged = (queue.repartitionByRange(n, *order)
                   .withColumn("_pid", F.spark_partition_id())).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
                 .select((F.col("_offset") + F.col("_local")).cast("bigint").alias("position"), *QUEUE_COLUMNS))


def lookup_transactions(raw: DataFrame, ids=(), pattern: str | None = "TXN01%") -> DataFrame:
    """Authorization records whose id is listed or matches a LIKE pattern."""
    cond = F.lit(False)
    if ids:
        cond = cond | F.col("transaction_id").isin(list(ids))
    if pattern is not None:
        cond = cond | F.col("transaction_id").like(pattern)
    return raw.filter(cond)


def score_band_routing(current: DataFrame) -> DataFrame:
    """Band of the upstream score and whether the upstream decision agrees with it."""
    score = F.col("risk_score")
    band = (F.when(score < 70, "APPROVE").when(score < 95, "REVIEW")
             .when(score >= 95, "DECLINE"))
    initial = F.upper(F.trim(F.col("initial_decision")))
    return current.select("transaction_id", "risk_score", band.alias("band"),
                          F.coalesce(band == initial, F.lit(False)).alias("matches_initial"))
