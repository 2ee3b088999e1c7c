"""Fraud investigation jobs: cloned cards, breached merchants, fraud cases, first-party fraud
and the search for better rule thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import investigation as inv
from ..operators.backtest import rule_backtest as backtest
from ..operators.queue import triage_queue
from ..operators.volume import device_first_seen
from .common import PlaybookRun, write_table


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-present charges in two countries within two hours, a sign of a cloned card."""
    run = PlaybookRun(spark, data_dir, "impossible_travel")
    return inv.impossible_travel(run.current_txns, run.merchants)


def breach_point_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants where many customers shopped shortly before their first fraud."""
    run = PlaybookRun(spark, data_dir, "breach_point_candidates")
    return inv.breach_point_candidates(run.current_txns, run.truth, run.tables.compromised_merchants)


def open_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed frauds grouped into cases, written as a case table."""
    run = PlaybookRun(spark, data_dir, "open_fraud_cases")
    return write_table(inv.open_fraud_cases(run.current_txns, run.truth), run.path("fraud_cases"))


def first_party_fraud_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged-back payments made on the cardholder's own long-used device."""
    run = PlaybookRun(spark, data_dir, "first_party_fraud_candidates")
    return inv.first_party_fraud_candidates(run.current_txns, run.truth, device_first_seen(run.raw_txns))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions and errors of the rule ladder under 27 settings of its thresholds."""
    run = PlaybookRun(spark, data_dir, "rule_backtest")
    queue = triage_queue(run.features, keep=("avg_monthly_spend_usd",))
    return backtest(queue, run.suppression, run.truth)
