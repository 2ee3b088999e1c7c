"""Monitoring, evaluation and operational report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.pii import mask_email, mask_phone, name_token
from ..operators import evaluation as ev
from ..operators import responses as resp
from ..operators import volume as vol
from ..operators.rules import decide
from .common import PlaybookRun, write_table


def decision_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate assistant responses; rejects are written to a reject log."""
    run = PlaybookRun(spark, data_dir, "decision_contract_check")
    checked = write_table(run.contract, run.path("contract_check"))
    write_table(checked.filter("NOT is_valid").select("response_id", "transaction_id", "reject_reason"),
                run.path("rejected_responses"))
    return checked.select("response_id", "transaction_id", "is_valid", "reject_reason", "decision",
                          "confidence")


def decision_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PlaybookRun(spark, data_dir, "decision_monitoring")
    return resp.decision_monitoring(run.tables.agent_responses, run.contract)


def sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PlaybookRun(spark, data_dir, "sla_alerts")
    return resp.sla_alerts(run.queue, run.current_txns, run.raw_txns, run.tables.agent_responses,
                           run.contract)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PlaybookRun(spark, data_dir, "model_comparison")
    return resp.model_comparison(run.tables.agent_responses, run.contract, decide(run.queue))


def label_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return PlaybookRun(spark, data_dir, "label_current").truth


def evaluate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PlaybookRun(spark, data_dir, "evaluate_decisions")
    return ev.evaluate_decisions(decide(run.queue), run.truth)


def daily_triage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_triage_metrics(PlaybookRun(spark, data_dir, "daily_triage_metrics").features)


def merchant_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PlaybookRun(spark, data_dir, "merchant_risk_summary")
    return ev.merchant_risk_summary(run.merchants, run.current_txns, run.features, run.truth)


def case_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PlaybookRun(spark, data_dir, "case_loss_summary")
    return ev.case_loss_summary(run.tables.fraud_cases, run.tables.cardholders)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.late_arrival_report(PlaybookRun(spark, data_dir, "late_arrival_report").raw_txns)


def customer_spend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PlaybookRun(spark, data_dir, "customer_spend_baseline")
    return ev.customer_spend_baseline(run.cardholders, run.current_txns)


def pii_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholder profiles with a name pseudonym and masked email and phone."""
    from pyspark.sql import functions as F
    ch = PlaybookRun(spark, data_dir, "pii_redaction").cardholders
    return ch.select("customer_id", name_token(F.col("full_name")).alias("name_token"),
                     mask_email(F.col("email")).alias("email_masked"),
                     mask_phone(F.col("phone")).alias("phone_masked"))


def merchant_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return vol.merchant_hourly_volume(PlaybookRun(spark, data_dir, "merchant_hourly_volume").current_txns)


def device_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return vol.device_first_seen(PlaybookRun(spark, data_dir, "device_first_seen").raw_txns)


def merchant_device_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PlaybookRun(spark, data_dir, "merchant_device_spread")
    return vol.merchant_device_spread(run.current_txns, run.raw_txns)


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return vol.approx_distinct_devices(PlaybookRun(spark, data_dir, "approx_distinct_devices").current_txns)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return vol.approx_amount_quantiles(PlaybookRun(spark, data_dir, "approx_amount_quantiles").current_txns)


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return vol.approx_heavy_merchants(PlaybookRun(spark, data_dir, "approx_heavy_merchants").current_txns)


def customer_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and day: counts, amounts, outcomes, channels, merchants and devices."""
    return vol.customer_daily_activity(PlaybookRun(spark, data_dir, "customer_daily_activity").current_txns)
