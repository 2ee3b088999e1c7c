"""Proximity of transactions to account events (credential changes, inbound funds,
device enrolment), as range frames over the union of both feeds per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import flag
from ..functions.timecols import DAY, HOUR, micros

# Account-takeover and scam playbooks: event types that change credentials, and the
# look-backs for credential changes, inbound funds and confirmed device enrolment.
CREDENTIAL_EVENTS = ("PASSWORD_RESET", "EMAIL_CHANGE", "PHONE_CHANGE", "DEVICE_ENROLLED",
                     "SIM_SWAP_NOTICE")
INBOUND_EVENT = "INBOUND_TRANSFER"
ENROLMENT_EVENT = "DEVICE_ENROLLED"
CREDENTIAL_SPAN = 24 * HOUR
FUNDS_SPAN = 48 * HOUR
ENROLMENT_SPAN = 7 * DAY


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event id (the feed delivers some events twice, identically)."""
    return events.dropDuplicates(["event_id"])


def account_event_proximity(targets: DataFrame, events: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Flags for each target transaction (``transaction_id, customer_id, device_id,
    transaction_ts``) from the customer's events in the look-back, end inclusive.

    Customers in ``hot`` are computed per day for the customer-level look-backs, each
    day with the two preceding days as context."""
    ev = (unique_events(events)
          .filter(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
          .select("customer_id", "device_id", F.col("event_ts").alias("_ev_ts"),
                  F.col("event_type").isin(*CREDENTIAL_EVENTS).alias("_cred"),
                  (F.col("event_type") == INBOUND_EVENT).alias("_funds"),
                  ((F.col("event_type") == ENROLMENT_EVENT) & flag(F.col("confirmed"))).alias("_enrol"))
          .withColumn("_us", micros("_ev_ts")))
    t = targets.select("transaction_id", "customer_id", "device_id", micros("transaction_ts").alias("_us"))
    both = t.withColumn("_target", F.lit(True)).unionByName(
        ev.withColumn("_target", F.lit(False)), allowMissingColumns=True)
    if hot is None:
        parts = [both.withColumn("_part", F.lit(0)).withColumn("_ctx", F.lit(False))]
    else:
        from .hot_customers import with_previous_day
        timed_hot = both.join(hot, "customer_id", "left_semi")
        parts = [both.join(hot, "customer_id", "left_anti").withColumn("_part", F.lit(0))
                     .withColumn("_ctx", F.lit(False)),
                 with_previous_day(timed_hot.filter(F.col("_us").isNotNull()), max(CREDENTIAL_SPAN, FUNDS_SPAN)),
                 timed_hot.filter(F.col("_us").isNull()).withColumn("_part", F.lit(-1))
                          .withColumn("_ctx", F.lit(False))]
    # Each look-back asks for the latest event so far and whether it is recent enough: a
    # running maximum, which costs one pass however many rows the span holds.  The
    # enrolment look-back is keyed by device, which spreads a large customer; a max
    # ignores the copied context rows, so it runs on each part as it is.
    def latest(kind, window):
        return F.max(F.when(F.col(kind), F.col("_us"))).over(window.rangeBetween(Window.unboundedPreceding, 0))

    by_d = Window.partitionBy("customer_id", "device_id").orderBy("_us")
    by_c = Window.partitionBy("customer_id", "_part").orderBy("_us")
    last_cred, us = latest("_cred", by_c), F.col("_us")
    out = None
    for rows in parts:
        got = (rows.select("transaction_id", "_target", "_ctx", "_us", "device_id",
                           F.when(last_cred >= us - CREDENTIAL_SPAN, F.timestamp_micros(last_cred))
                            .alias("last_credential_change_ts"),
                           (latest("_funds", by_c) >= us - FUNDS_SPAN).cast("int").alias("_f"),
                           (latest("_enrol", by_d) >= us - ENROLMENT_SPAN).cast("int").alias("_e"))
                   .filter(F.col("_target") & ~F.col("_ctx")))
        out = got if out is None else out.unionByName(got)
    timed = F.col("_us").isNotNull()
    return out.select(
        "transaction_id",
        flag(timed & F.col("last_credential_change_ts").isNotNull()).alias("credential_change_24h"),
        flag(timed & (F.col("_f") == 1)).alias("inbound_funds_48h"),
        flag(timed & F.col("device_id").isNotNull() & (F.col("_e") == 1)).alias("enrolled_device_7d"),
        F.when(timed, F.col("last_credential_change_ts")).alias("last_credential_change_ts"))
