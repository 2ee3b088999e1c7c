"""Jobs of the triage flow: versions, enrichment, features, queue and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import devices
from ..operators import features as feat
from ..operators import queue as q
from ..operators import rules
from .common import Run


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version in force per transaction id."""
    return Run(spark, data_dir, "current_transactions").current_txns


def current_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded cardholder profile per customer."""
    return Run(spark, data_dir, "current_cardholders").cardholders


def current_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded merchant profile per merchant."""
    return Run(spark, data_dir, "current_merchants").merchants


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions joined to current profiles with three flags."""
    return Run(spark, data_dir, "enriched_transactions").enriched


def new_device_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each current transaction uses a device new to its customer."""
    run = Run(spark, data_dir, "new_device_flags")
    return devices.new_device_flags(run.current_txns, run.raw_txns)


def txn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 38-column feature table, written and read back."""
    return Run(spark, data_dir, "txn_features").features


def fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight named signals per feature row."""
    return feat.fraud_signals(Run(spark, data_dir, "fraud_signals").features)


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions needing review, written as the queue table."""
    return Run(spark, data_dir, "triage_queue").queue


def review_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every REVIEW transaction at any score."""
    return q.review_inspection(Run(spark, data_dir, "review_inspection").features)


def lookup_transactions(spark: SparkSession, data_dir: str, ids=(),
                        pattern: str | None = "TXN01%") -> DataFrame:
    """Authorization records by id list or LIKE pattern."""
    return q.lookup_transactions(Run(spark, data_dir, "lookup").raw_txns, ids, pattern)


def queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of queued transactions."""
    return q.queue_depth(Run(spark, data_dir, "queue_depth").queue)


def queue_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue with its oldest-first position."""
    return q.queue_by_time(Run(spark, data_dir, "queue_by_time").queue)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` enriched transactions, for a quick look (the limit is the feature)."""
    return Run(spark, data_dir, "preview_rows").enriched.limit(n)


def decide_queue(spark: SparkSession, data_dir: str, has_travel_history=False,
                 recent_travel=False) -> DataFrame:
    """The rule ladder over every queue row."""
    run = Run(spark, data_dir, "decide_queue")
    return rules.decide(run.queue, has_travel_history, recent_travel)


def decision_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decision as its five-field JSON document."""
    return rules.decision_documents(Run(spark, data_dir, "decision_documents").decisions)


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict, confidence, pattern and document per decided transaction, by id."""
    docs = rules.decision_documents(Run(spark, data_dir, "decision_report").decisions)
    return (docs.select("transaction_id", "decision", "confidence", "pattern_matched", "document")
                .orderBy("transaction_id"))


def rule_match_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule's condition on every queue row, with the ladder's first match."""
    return rules.rule_match_matrix(Run(spark, data_dir, "rule_match_matrix").queue)


def score_band_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of the upstream score per current transaction."""
    return q.score_band_routing(Run(spark, data_dir, "score_band_routing").current_txns)
