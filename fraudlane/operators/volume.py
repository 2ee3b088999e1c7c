"""Merchant and device volume series, exact and approximate.

All are grouped aggregations with map-side partial aggregation: the hot marketplace
merchant contributes one partial row per task and hour rather than its raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count sketch (DataSketches HLL, 2^12 buckets: about 1.6% error
# on large counts; small counts stay exact, since the sketch keeps a list of hashed
# values until it fills).  Sketches are mergeable, so days roll up to weeks.
HLL_LG_K = 12
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def merchant_hourly_volume(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("merchant_id").isNotNull() & F.col("transaction_ts").isNotNull())
    return rows.groupBy("merchant_id", F.date_trunc("hour", F.col("transaction_ts")).cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount_usd").alias("total_amount"),
        F.count(F.when(F.col("initial_decision") == "REVIEW", 1)).alias("review_count"),
        F.countDistinct("customer_id").alias("distinct_customers"))


def device_first_seen(raw: DataFrame) -> DataFrame:
    rows = raw.filter(F.col("customer_id").isNotNull() & F.col("device_id").isNotNull()
                      & F.col("transaction_ts").isNotNull())
    return rows.groupBy("customer_id", "device_id").agg(
        F.min("transaction_ts").alias("first_seen_ts"), F.max("transaction_ts").alias("last_seen_ts"),
        F.countDistinct("transaction_id").alias("uses"))


# Charges that merchants start themselves carry this in place of a device.
RECURRING_DEVICE = "SYSTEM"


def merchant_device_spread(current: DataFrame, raw: DataFrame, min_devices: int = 3) -> DataFrame:
    """Merchants and days on which at least ``min_devices`` devices were used for the first time
    by their customers, with the customers behind them and the merchant's volume that day.

    Each charge is marked by a join with the first uses, so the merchant's volume and its first
    uses come from one aggregation, and a busy merchant arrives partially summed."""
    first = (device_first_seen(raw).filter(F.col("device_id") != RECURRING_DEVICE)
             .select("customer_id", "device_id", F.col("first_seen_ts").alias("transaction_ts"), F.lit(True).alias("_first")))
    rows = current.filter(F.col("merchant_id").isNotNull() & F.col("transaction_ts").isNotNull())
    marked = (rows.select("merchant_id", "customer_id", "device_id", "transaction_ts")
              .join(first, ["customer_id", "device_id", "transaction_ts"], "left"))
    daily = marked.groupBy("merchant_id", F.to_date("transaction_ts").alias("txn_date")).agg(
        F.count_distinct(F.when(F.col("_first"), F.col("device_id"))).alias("new_devices"),
        F.count_distinct(F.when(F.col("_first"), F.col("customer_id"))).alias("new_device_customers"),
        F.count(F.lit(1)).alias("txn_count"), F.count("_first").alias("_uses"))
    return (daily.filter(F.col("new_devices") >= min_devices)
            .select("merchant_id", "txn_date", "new_devices", "new_device_customers", "txn_count",
                    (F.col("_uses") / F.col("txn_count")).alias("new_device_share")))


def approx_distinct_devices(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("merchant_id").isNotNull() & F.col("transaction_ts").isNotNull()
                          & F.col("device_id").isNotNull())
    return rows.groupBy("merchant_id", F.to_date("transaction_ts").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", HLL_LG_K)).cast("double").alias("approx_devices"))


def approx_amount_quantiles(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("mcc_code").isNotNull() & (F.col("amount_usd") > 0))
    q = F.percentile_approx(F.col("amount_usd"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("mcc_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("mcc_code", "n", *[F.col("_q")[i].cast("double").alias(n)
                                         for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_merchants(current: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Merchants with at least ``share`` of all authorizations.

    One aggregation pass gives per-merchant counts (partially aggregated per task, so
    the output is one row per merchant whatever the volume) and the total is the sum
    of those counts; no sketch is needed while merchants number in the millions."""
    counts = (current.filter(F.col("merchant_id").isNotNull())
                     .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_n")))
    counts = counts.checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return counts.limit(0).select("merchant_id", F.lit(0.0).alias("approx_share"))
    return (counts.withColumn("approx_share", F.col("_n") / F.lit(float(total)))
                  .filter(F.col("approx_share") >= share).select("merchant_id", "approx_share"))


def customer_daily_activity(current: DataFrame) -> DataFrame:
    """Per customer and day: authorizations, amounts, outcomes and channels, the series
    behind per-card velocity limits (grouped with partial aggregation, so a very large
    customer adds one partial row per task and day)."""
    rows = current.filter(F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull())
    status, channel = F.col("authorization_status"), F.col("channel")
    return rows.groupBy("customer_id", F.to_date("transaction_ts").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount_usd").alias("total_amount"),
        F.max("amount_usd").alias("max_amount"),
        F.count(F.when(status == "APPROVED", 1)).alias("approved"),
        F.count(F.when(status == "DECLINED", 1)).alias("declined"),
        F.count(F.when(status == "PENDING_REVIEW", 1)).alias("pending"),
        F.count(F.when(channel == "ONLINE", 1)).alias("online"),
        F.count(F.when(F.col("card_present"), 1)).alias("card_present"),
        F.countDistinct("merchant_id").alias("distinct_merchants"),
        F.countDistinct("device_id").alias("distinct_devices"))
