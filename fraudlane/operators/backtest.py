"""Replay of the rule ladder under other thresholds, measured against fraud labels."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.flags import flag, is_extreme_value
from .rules import default_rules, verdict_columns

# Thresholds to combine: multiple of the monthly spend that makes an amount extreme, rows that
# make a burst, and the amount below which a charge is a test.
SPEND_FACTORS, BURST_COUNTS, MICRO_LIMITS = (3, 5, 8), (2, 3, 5), (5, 10, 25)
# A setting is good enough if it settles this share of the queue without an analyst, and fewer
# than this share of its labelled blocks are genuine.
MIN_REDUCTION, MAX_FALSE_BLOCKS = 0.6, 0.02


def rule_backtest(queue: DataFrame, suppression: DataFrame, truth: DataFrame, spend_factors=SPEND_FACTORS,
                  burst_counts=BURST_COUNTS, micro_limits=MICRO_LIMITS) -> DataFrame:
    """One row per combination of thresholds with its decisions and errors over the whole queue.

    ``queue`` needs ``avg_monthly_spend_usd``.  Each queue row is decided under all settings in
    one pass and only the counts per setting are shuffled."""
    names = ("spend_factor", "burst_count", "micro_limit")
    settings = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, values)])
                         for values in itertools.product(spend_factors, burst_counts, micro_limits)])
    travel = suppression.select("transaction_id", "established", "travel")
    rows = (queue.join(travel, "transaction_id", "left")
                 .join(truth.select("transaction_id", "is_fraud"), "transaction_id", "left")
                 .select("*", F.inline(settings))
                 .withColumn("is_extreme_value", is_extreme_value(
                     F.col("amount_usd"), F.col("avg_monthly_spend_usd"), F.col("spend_factor"))))
    decision = verdict_columns(flag(F.col("established")), flag(F.col("travel")),
                               default_rules(F.col("burst_count"), F.col("micro_limit")))["decision"]
    blocked = F.col("_decision") == "AUTO_BLOCK"
    counts = (rows.withColumn("_decision", decision).groupBy(*names).agg(
        F.count(F.lit(1)).alias("queued"), F.count_if(blocked).alias("auto_block"),
        F.count_if(F.col("_decision") == "DISMISS").alias("dismiss"),
        F.count_if(blocked & F.col("is_fraud")).alias("_right"),
        F.count_if(blocked & ~F.col("is_fraud")).alias("_wrong"),
        F.count_if(F.col("is_fraud")).alias("_frauds")))

    def share(part, whole):
        return F.when(whole > 0, part / whole)

    right, wrong = F.col("_right"), F.col("_wrong")
    return (counts.withColumn("queue_reduction", share(F.col("auto_block") + F.col("dismiss"), F.col("queued")))
                  .withColumn("false_block_rate", share(wrong, right + wrong))
                  .withColumn("fraud_caught", share(right, F.col("_frauds")))
                  .withColumn("meets_goal", flag((F.col("queue_reduction") >= MIN_REDUCTION)
                                                 & (F.col("false_block_rate") < MAX_FALSE_BLOCKS)))
                  .drop("_right", "_wrong", "_frauds"))
