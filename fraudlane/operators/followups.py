"""Follow-up steps of each matched decision, from the table of playbook steps.

A step says what it acts on.  For steps that act on particular charges this finds them: the
largest pending authorization around the alert, the approved test charges before it, or the
alerted charge itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import MINUTE, micros

BURST_SPAN = 30 * MINUTE
PENDING = "PENDING_REVIEW"
TEST_CHARGE_BELOW = 10


def charge_targets(alerts: DataFrame, current: DataFrame) -> DataFrame:
    """``transaction_id, pending, tests`` of each alert: the customer's largest pending charge
    within 30 minutes either side, and the approved charges under 10 in the 30 minutes up to it.

    Alerts and charges meet in half-hour slots, so no alert is held against a customer's whole
    history; only alerts get a list, which holds half an hour of charges at most."""
    slot = F.floor(F.col("_us") / BURST_SPAN)
    charges = (current.select("customer_id", micros("transaction_ts").alias("_us"), "amount_usd", "authorization_status",
                              F.col("transaction_id").alias("_charge"))
               .filter(F.col("customer_id").isNotNull() & F.col("_us").isNotNull()).withColumn("_slot", slot))
    times = (current.join(alerts.select("transaction_id").distinct(), "transaction_id", "left_semi")
             .select("transaction_id", "customer_id", micros("transaction_ts").alias("_us"))
             .withColumn("_slot", F.explode(F.array(slot - 1, slot, slot + 1))).withColumnRenamed("_us", "_at"))
    near = times.join(charges, ["customer_id", "_slot"]).filter(F.abs(F.col("_us") - F.col("_at")) <= BURST_SPAN)
    pending = F.when(F.col("authorization_status") == PENDING, F.struct("amount_usd", "_charge"))
    test = F.when((F.col("authorization_status") == "APPROVED") & (F.col("amount_usd") > 0)
                  & (F.col("amount_usd") < TEST_CHARGE_BELOW) & (F.col("_us") <= F.col("_at")), F.col("_charge"))
    return near.groupBy("transaction_id").agg(F.max(pending).getField("_charge").alias("pending"),
                                              F.array_sort(F.collect_list(test)).alias("tests"))


def playbook_actions(decided: DataFrame, current: DataFrame, playbooks: DataFrame, steps: DataFrame) -> DataFrame:
    """``transaction_id, pattern_matched, step_no, action, target_transaction_ids,
    playbook_ids`` for each step of each matched decision.  Steps on the account have no
    target charges."""
    matched = decided.filter(F.col("pattern_matched") != "NONE").select("transaction_id", "pattern_matched")
    books = (playbooks.filter(F.col("pattern_id").isNotNull()).groupBy(F.col("pattern_id").alias("pattern_matched"))
             .agg(F.array_sort(F.collect_list("doc_id")).alias("playbook_ids")))
    steps = steps.select(F.col("pattern_id").alias("pattern_matched"), "step_no", "acts_on", F.col("action_text").alias("action"))
    none = F.array().cast("array<string>")
    targets = (F.when((F.col("acts_on") == "LARGEST_PENDING") & F.col("pending").isNotNull(), F.array("pending"))
               .when(F.col("acts_on") == "TEST_CHARGES", F.coalesce("tests", none))
               .when(F.col("acts_on") == "ALERTED_CHARGE", F.array("transaction_id")).otherwise(none))
    return (matched.join(charge_targets(matched, current), "transaction_id", "left").join(steps, "pattern_matched")
            .join(books, "pattern_matched", "left")
            .select("transaction_id", "pattern_matched", "step_no", "action", targets.alias("target_transaction_ids"),
                    F.coalesce("playbook_ids", none).alias("playbook_ids")))
