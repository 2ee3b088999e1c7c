"""Jobs that look back from confirmed or suspected fraud: cloned cards, breached
merchants, fraud cases and first-party fraud.

Look-backs over a customer's history are computed per customer and day, with what earlier
days contribute carried along, so that a customer with a large share of all rows is spread
over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import norm_text
from ..functions.timecols import DAY, HOUR, MINUTE, micros, utc_wall_clock
from .hot_customers import prior_by_day, session_starts_by_day, with_previous_day
from .playbook_signals import with_merchant_country
from .volume import RECURRING_DEVICE

TRAVEL_SPAN = 2 * HOUR
EXPOSURE_DAYS = 90
CASE_GAP_DAYS = 7
OWN_DEVICE_DAYS = 30


def _timed(current: DataFrame) -> DataFrame:
    return (current.filter(F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull())
                   .withColumn("_us", micros("transaction_ts")))


def _frauds(truth: DataFrame, *columns: str) -> DataFrame:
    return truth.filter("is_fraud").select("transaction_id", *columns)


def impossible_travel(current: DataFrame, merchants: DataFrame, span: int = TRAVEL_SPAN) -> DataFrame:
    """Card-present charges with another of the same customer in a different country at most
    ``span`` microseconds before, and the latest such charge.

    The latest earlier charge abroad is the one just before the run of charges in one country
    that the charge belongs to, so one pass in time order finds it."""
    rows = (with_merchant_country(_timed(current.filter("card_present")), merchants)
            .filter(F.col("merchant_country").isNotNull())
            .select("transaction_id", "customer_id", "_us", norm_text(F.col("merchant_country")).alias("country")))
    order = Window.partitionBy("customer_id", "_part").orderBy("_us", "transaction_id")
    before = F.lag(F.struct("transaction_id", "country", "_us")).over(order)
    runs = (with_previous_day(rows, span).withColumn("_before", before)
            .withColumn("_abroad", F.when(F.col("_before.country") != F.col("country"), F.col("_before"))))
    latest = F.last("_abroad", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (runs.withColumn("_other", latest).filter(~F.col("_ctx") & (F.col("_us") - F.col("_other._us") <= span))
                .select("transaction_id", "customer_id", "country",
                        F.col("_other.transaction_id").alias("other_transaction_id"),
                        F.col("_other.country").alias("other_country"),
                        ((F.col("_us") - F.col("_other._us")) / MINUTE).alias("minutes_apart")))


def breach_point_candidates(current: DataFrame, truth: DataFrame, listed: DataFrame,
                            days: int = EXPOSURE_DAYS) -> DataFrame:
    """Merchants where customers shopped in the ``days`` before their first fraud, with how much
    more often their customers became victims than customers do overall."""
    rows = _timed(current.filter(F.col("merchant_id").isNotNull())).select(
        "transaction_id", "customer_id", "merchant_id", "_us")
    onset = (rows.join(_frauds(truth), "transaction_id")
                 .groupBy("customer_id").agg(F.min("_us").alias("_onset")))
    exposed = (F.col("_us") >= F.col("_onset") - days * DAY) & (F.col("_us") < F.col("_onset"))
    visits = (rows.join(onset, "customer_id", "left")
                  .groupBy("merchant_id", "customer_id")
                  .agg(F.max(F.coalesce(exposed, F.lit(False)).cast("long")).alias("_exposed")))
    per_merchant = visits.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_exposed").alias("exposed_victims"))
    overall = (rows.select("customer_id").distinct().join(onset, "customer_id", "left")
                   .agg(F.count("_onset") / F.count(F.lit(1))).scalar())
    share = F.col("exposed_victims") / F.col("customers")
    on_list = listed.select("merchant_id").distinct().withColumn("_listed", F.lit(True))
    return (per_merchant.filter("exposed_victims > 0").join(on_list, "merchant_id", "left")
                        .select("merchant_id", "customers", "exposed_victims", share.alias("victim_share"),
                                (share / overall).alias("lift"),
                                F.coalesce("_listed", F.lit(False)).alias("already_listed")))


def open_fraud_cases(current: DataFrame, truth: DataFrame, gap_days: int = CASE_GAP_DAYS) -> DataFrame:
    """A customer's confirmed frauds grouped into cases: each belongs to the case of the one
    before it when at most ``gap_days`` later."""
    frauds = _timed(current).join(_frauds(truth, "fraud_type", "labeled_at"), "transaction_id")
    lost = (F.col("amount_usd") > 0) & ~F.col("authorization_status").eqNullSafe("DECLINED")
    cases = session_starts_by_day(frauds, gap_days * DAY + 1).withColumn("_detected", utc_wall_clock("labeled_at"))
    return (cases.groupBy("customer_id", F.col("session_start").alias("first_fraud_txn_ts"))
                 .agg(F.max("transaction_ts").alias("last_fraud_txn_ts"),
                      F.min("_detected").alias("detected_at_ts"),
                      F.mode("fraud_type", True).alias("fraud_type"),
                      F.coalesce(F.sum(F.when(lost, F.col("amount_usd"))), F.lit(0))
                       .cast("decimal(24,2)").alias("total_loss_usd"),
                      F.count(F.lit(1)).alias("num_fraudulent_txns")))


def first_party_fraud_candidates(current: DataFrame, truth: DataFrame, devices: DataFrame,
                                 min_days: int = OWN_DEVICE_DAYS) -> DataFrame:
    """Charged-back payments made on a device that the customer had used for ``min_days`` or
    more, with the customer's undisputed purchases at the same merchant before.  ``devices`` has
    the first use of each customer's devices."""
    charged_back = truth.filter(F.col("is_fraud") & (F.col("label_source") == "CHARGEBACK")).select("transaction_id")
    disputed = current.filter(F.col("customer_id").isNotNull()).join(charged_back, "transaction_id")
    disputes = disputed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_disputes"))
    columns = ["transaction_id", "customer_id", "merchant_id", "device_id", "amount_usd", "_us"]
    own = (_timed(disputed).filter(F.col("device_id") != RECURRING_DEVICE)
           .join(devices.select("customer_id", "device_id", micros("first_seen_ts").alias("_first")),
                 ["customer_id", "device_id"])
           .filter(F.col("_us") - F.col("_first") >= min_days * DAY)
           .select(*columns, F.floor((F.col("_us") - F.col("_first")) / DAY).alias("device_days")))
    good = (_timed(current.filter((F.col("authorization_status") == "APPROVED") & F.col("merchant_id").isNotNull()))
            .join(own.select("customer_id", "merchant_id").distinct(), ["customer_id", "merchant_id"], "left_semi")
            .join(_frauds(truth), "transaction_id", "left_anti")
            .select(*columns).withColumn("_good", F.lit(1).cast("long")))
    both = own.unionByName(good, allowMissingColumns=True)
    both = prior_by_day(both, "_good", "sum", ("customer_id", "merchant_id"), "prior_charges")
    both = prior_by_day(both, "_good", "sum", ("customer_id", "merchant_id", "device_id"), "prior_same_device")
    return (both.filter(F.col("_good").isNull()).join(disputes, "customer_id")
                .select("transaction_id", "customer_id", "merchant_id", "amount_usd", "device_days",
                        F.coalesce("prior_charges", F.lit(0)).alias("prior_charges"),
                        F.coalesce("prior_same_device", F.lit(0)).alias("prior_same_device"), "customer_disputes"))
