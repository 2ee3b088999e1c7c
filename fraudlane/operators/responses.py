"""Assistant responses: contract validation, monitoring, SLA alerts and model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.contract import contract_verdict
from ..functions.timecols import SECOND, instant_micros

TRIAGE_SLA_SECONDS = 90
BACKLOG_SECONDS = 300
MEDIAN_BLOCK_CONFIDENCE_FLOOR = 92
SLOWEST_RUNS = 10


def decision_contract_check(responses: DataFrame) -> DataFrame:
    """One verdict per response; decision and confidence only when valid."""
    v = responses.withColumn("_v", contract_verdict(F.col("raw_response")))
    return v.select("response_id", "transaction_id",
                    F.col("_v.reject_reason").isNull().alias("is_valid"),
                    F.col("_v.reject_reason").alias("reject_reason"),
                    F.col("_v.decision").alias("decision"),
                    F.col("_v.confidence").alias("confidence"),
                    F.col("_v.tools").alias("tools_used"))


def latency_seconds():
    return (instant_micros(F.col("responded_at")) - instant_micros(F.col("requested_at"))) / float(SECOND)


def confidence_band(conf):
    lo = F.least(F.floor(conf / 10) * 10, F.lit(90)).cast("int")
    return F.when(lo == 90, F.lit("90-100")).otherwise(
        F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))


def decision_monitoring(responses: DataFrame, checked: DataFrame) -> DataFrame:
    """Long-form metrics: decision and confidence-band counts, tool usage, slowest runs."""
    valid = checked.filter("is_valid")
    dec = valid.groupBy(F.col("decision").alias("bucket")).agg(F.count(F.lit(1)).cast("double").alias("value")) \
               .withColumn("metric", F.lit("decision"))
    band = valid.groupBy(confidence_band(F.col("confidence")).alias("bucket")) \
                .agg(F.count(F.lit(1)).cast("double").alias("value")).withColumn("metric", F.lit("confidence_band"))
    tool = (valid.select("response_id", F.explode("tools_used").alias("bucket"))
                 .groupBy("bucket").agg(F.countDistinct("response_id").cast("double").alias("value"))
                 .withColumn("metric", F.lit("tool")))
    lat = responses.filter(F.col("responded_at").isNotNull()).select(
        "response_id", latency_seconds().alias("value"))
    slow = (lat.orderBy(F.col("value").desc(), F.col("response_id")).limit(SLOWEST_RUNS)
               .select(F.lit("slowest").alias("metric"), F.col("response_id").cast("string").alias("bucket"),
                       "value"))
    cols = ["metric", "bucket", "value"]
    return dec.select(*cols).unionByName(band.select(*cols)).unionByName(tool.select(*cols)).unionByName(slow)


def sla_alerts(queue: DataFrame, current: DataFrame, raw_txns: DataFrame, responses: DataFrame,
               checked: DataFrame) -> DataFrame:
    """Late triage, stale backlog and a low median block confidence."""
    landed = current.select("transaction_id", instant_micros(F.col("loaded_at")).alias("_landed"))
    triaged = responses.groupBy("transaction_id").agg(F.min(instant_micros(F.col("requested_at"))).alias("_triaged"))
    # The reference time is one scalar aggregate, passed back as a literal.
    now = raw_txns.agg(F.max(instant_micros(F.col("loaded_at")))).first()[0]
    j = (queue.select("transaction_id").join(landed, "transaction_id", "left")
              .join(triaged, "transaction_id", "left").withColumn("_now", F.lit(now)))
    late = j.filter((F.col("_triaged") - F.col("_landed")) > TRIAGE_SLA_SECONDS * SECOND).select(
        F.lit("TRIAGE_LATE").alias("alert_type"), "transaction_id",
        ((F.col("_triaged") - F.col("_landed")) / float(SECOND)).alias("value"))
    backlog = j.filter(F.col("_triaged").isNull()
                       & ((F.col("_now") - F.col("_landed")) > BACKLOG_SECONDS * SECOND)).select(
        F.lit("BACKLOG").alias("alert_type"), "transaction_id",
        ((F.col("_now") - F.col("_landed")) / float(SECOND)).alias("value"))
    med = (checked.filter(F.col("is_valid") & (F.col("decision") == "AUTO_BLOCK"))
                  .agg(F.median(F.col("confidence").cast("double")).alias("value"))
                  .filter(F.col("value") < MEDIAN_BLOCK_CONFIDENCE_FLOOR)
                  .select(F.lit("LOW_BLOCK_CONFIDENCE").alias("alert_type"),
                          F.lit(None).cast("string").alias("transaction_id"), "value"))
    return late.unionByName(backlog).unionByName(med)


def model_comparison(responses: DataFrame, checked: DataFrame, decided: DataFrame) -> DataFrame:
    """Validity, timeouts, latency and agreement with the ladder per assistant model."""
    r = responses.select("response_id", "transaction_id", "model_name", "status",
                         latency_seconds().alias("_lat"))
    c = checked.select("response_id", "is_valid", F.col("decision").alias("_resp_decision"))
    ladder = decided.select("transaction_id", F.col("decision").alias("_ladder"))
    j = (r.join(c, "response_id", "left")
          .join(ladder, "transaction_id", "left"))
    agree_base = F.col("is_valid") & F.col("_ladder").isNotNull()
    agg = j.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("is_valid"), 1)).alias("_valid"),
        F.count(F.when(F.col("status") == "TIMEOUT", 1)).alias("_timeout"),
        F.median("_lat").alias("median_latency_seconds"),
        F.count(F.when(agree_base, 1)).alias("_agree_n"),
        F.count(F.when(agree_base & (F.col("_resp_decision") == F.col("_ladder")), 1)).alias("_agree"))
    return agg.select(
        "model_name", "responses", (F.col("_valid") / F.col("responses")).alias("valid_share"),
        (F.col("_timeout") / F.col("responses")).alias("timeout_share"), "median_latency_seconds",
        F.when(F.col("_agree_n") > 0, F.col("_agree") / F.col("_agree_n")).alias("agreement"))
