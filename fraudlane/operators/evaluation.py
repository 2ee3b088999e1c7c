"""Labels, evaluation of decisions and operational reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import norm_text
from ..functions.timecols import HOUR, MINUTE, instant_micros, micros, utc_date
from .queue import MIN_REVIEW_SCORE
from .rules import verdict_columns

LATE_AFTER = HOUR
DRIFT_HIGH, DRIFT_LOW = 2.0, 0.5


def label_current(labels: DataFrame) -> DataFrame:
    """The verdict in force per transaction and how many verdicts it has."""
    w = Window.partitionBy("transaction_id").orderBy(
        F.col("labeled_at").desc_nulls_last(), F.col("is_fraud").desc_nulls_last(),
        F.col("label_source").desc_nulls_last(), F.col("fraud_type").desc_nulls_last())
    n = F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))
    return (labels.select("*", F.row_number().over(w).alias("_rn"), n.alias("label_count"))
                  .filter(F.col("_rn") == 1)
                  .select("transaction_id", "is_fraud", "fraud_type", "label_source", "labeled_at",
                          "label_count"))


def evaluate_decisions(decided: DataFrame, truth: DataFrame) -> DataFrame:
    """Precision and recall of each decision class against the labels in force."""
    t = truth.select("transaction_id", F.col("is_fraud").alias("_fraud"))
    j = decided.select("transaction_id", "decision").join(t, "transaction_id", "left")
    agg = j.groupBy("decision").agg(
        F.count(F.lit(1)).alias("decided"),
        F.count("_fraud").alias("labelled"),
        F.count(F.when(F.col("_fraud"), 1)).alias("labelled_fraud"),
        F.count(F.when(~F.col("_fraud"), 1)).alias("_labelled_ok"))
    w = Window.partitionBy()
    # The per-class rows are at most a handful, so the global totals are a window over
    # the aggregated rows, not over transactions.
    agg = (agg.withColumn("_queue", F.sum("decided").over(w))
              .withColumn("_all_fraud", F.sum("labelled_fraud").over(w))
              .withColumn("_all_ok", F.sum("_labelled_ok").over(w)))
    dismiss = F.col("decision") == "DISMISS"
    hits = F.when(dismiss, F.col("_labelled_ok")).otherwise(F.col("labelled_fraud"))
    totals = F.when(dismiss, F.col("_all_ok")).otherwise(F.col("_all_fraud"))
    return agg.select(
        "decision", "decided", "labelled", "labelled_fraud",
        (F.col("decided") / F.col("_queue")).alias("share_of_queue"),
        F.when(F.col("labelled") > 0, hits / F.col("labelled")).alias("precision_rate"),
        F.when(totals > 0, hits / totals).alias("recall_rate"))


def queued_decision(features: DataFrame) -> DataFrame:
    """Feature rows with ``_queued`` and, for queued rows, the ladder's decision --
    computed in the same projection, so reports over features and decisions need no join."""
    queued = (F.col("risk_score") >= MIN_REVIEW_SCORE) & (F.col("initial_decision") == "REVIEW")
    v = verdict_columns()
    return features.withColumn("_queued", F.coalesce(queued, F.lit(False))) \
                   .withColumn("_decision", F.when(F.col("_queued"), v["decision"]))


def daily_triage_metrics(features: DataFrame) -> DataFrame:
    f = queued_decision(features).filter(F.col("transaction_ts").isNotNull())
    agg = f.groupBy(F.to_date("transaction_ts").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("_queued"), 1)).alias("queued"),
        F.count(F.when(F.col("_decision") == "AUTO_BLOCK", 1)).alias("auto_block"),
        F.count(F.when(F.col("_decision") == "ESCALATE", 1)).alias("escalate"),
        F.count(F.when(F.col("_decision") == "DISMISS", 1)).alias("dismiss"))
    return agg.withColumn("queue_reduction", F.when(
        F.col("queued") > 0, (F.col("auto_block") + F.col("dismiss")) / F.col("queued")))


def merchant_risk_summary(merchants: DataFrame, current: DataFrame, features: DataFrame,
                          truth: DataFrame) -> DataFrame:
    """Volume, queued and blocked charges and labelled fraud per merchant.

    Every aggregate is grouped by merchant with map-side partial aggregation, so the
    marketplace merchant holding a tenth of the rows adds one partial row per task,
    not a tenth of the data to one task."""
    t = truth.select("transaction_id", F.col("is_fraud").alias("_fraud"))
    vol = (current.filter(F.col("merchant_id").isNotNull())
                  .select("transaction_id", "merchant_id", "amount_usd")
                  .join(t, "transaction_id", "left")
                  .groupBy("merchant_id").agg(
                      F.count(F.lit(1)).alias("txn_count"), F.sum("amount_usd").alias("total_amount"),
                      F.count("_fraud").alias("labelled"),
                      F.count(F.when(F.col("_fraud"), 1)).alias("labelled_fraud")))
    q = (queued_decision(features).groupBy("merchant_id").agg(
            F.count(F.when(F.col("_queued"), 1)).alias("queued_count"),
            F.count(F.when(F.col("_decision") == "AUTO_BLOCK", 1)).alias("blocked_count")))
    j = (merchants.select("merchant_id", "chargeback_rate_pct").join(vol, "merchant_id")
                  .join(q, "merchant_id", "left"))
    return j.select(
        "merchant_id", "txn_count", "total_amount",
        F.coalesce("queued_count", F.lit(0)).cast("bigint").alias("queued_count"),
        F.coalesce("blocked_count", F.lit(0)).cast("bigint").alias("blocked_count"),
        "labelled", "labelled_fraud",
        F.when(F.col("labelled") > 0, F.col("labelled_fraud") / F.col("labelled")).alias("fraud_rate"),
        "chargeback_rate_pct")


def case_loss_summary(cases: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Per fraud type: counts, losses, median detection delay and data problems."""
    known = cardholders.select("customer_id").distinct().withColumn("_known", F.lit(True))
    c = cases.join(known, "customer_id", "left")
    delay = (micros("detected_at_ts") - micros("first_fraud_txn_ts")) / float(MINUTE)
    agg = c.groupBy(F.coalesce(norm_text(F.col("fraud_type")), F.lit("UNKNOWN")).alias("fraud_type")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("total_loss_usd").alias("total_loss"),
        F.avg("total_loss_usd").cast("decimal(18,6)").alias("mean_loss"),
        F.median(delay).alias("median_delay_minutes"),
        F.count(F.when(F.col("detected_at_ts") < F.col("first_fraud_txn_ts"), 1)).alias("negative_delay_cases"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("orphan_cases"))
    return agg


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per UTC load date: rows, late rows, worst lateness, rows without event time, files."""
    lag = instant_micros(F.col("loaded_at")) - micros("transaction_ts")
    return raw.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(lag > LATE_AFTER, 1)).alias("late_rows"),
        F.max(lag / float(HOUR)).alias("max_lateness_hours"),
        F.count(F.when(F.col("transaction_ts").isNull(), 1)).alias("null_ts_rows"),
        F.countDistinct("source_file").alias("files"))


def customer_spend_baseline(cardholders: DataFrame, current: DataFrame) -> DataFrame:
    """Observed monthly approved spend against the profile baseline."""
    t = current.filter(F.col("transaction_ts").isNotNull() & F.col("customer_id").isNotNull())
    spend = F.when((F.col("authorization_status") == "APPROVED") & (F.col("amount_usd") > 0),
                   F.col("amount_usd"))
    agg = t.groupBy("customer_id").agg(
        F.countDistinct(F.date_trunc("month", F.col("transaction_ts"))).alias("active_months"),
        F.coalesce(F.sum(spend), F.lit(0).cast("decimal(24,2)")).alias("_spent"))
    j = cardholders.select("customer_id", "avg_monthly_spend_usd").join(agg, "customer_id")
    observed = (F.col("_spent") / F.col("active_months")).cast("decimal(18,6)")
    j = j.withColumn("observed_monthly_spend", observed)
    base = F.col("avg_monthly_spend_usd")
    ratio = F.when(base.isNotNull() & (base != 0),
                   F.col("observed_monthly_spend").cast("double") / base.cast("double"))
    j = j.withColumn("ratio", ratio)
    drift = F.coalesce((F.col("ratio") > DRIFT_HIGH) | (F.col("ratio") < DRIFT_LOW), F.lit(False))
    return j.select("customer_id", "active_months", "observed_monthly_spend", "ratio",
                    drift.alias("drift"))
