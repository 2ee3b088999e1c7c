"""Enrichment and the 38-column feature table of the triage flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import flags as fl
from ..schemas import AUTHORIZATION_NAMES
from .current import current_cardholders, current_merchants, current_transactions
from .devices import attach_new_device

CARDHOLDER_ENRICH = ["full_name", "home_country", "home_city", "customer_tier",
                     "avg_monthly_spend_usd", "account_open_date"]
MERCHANT_ENRICH = ["merchant_name", "merchant_category", "merchant_risk_rating",
                   "chargeback_rate_pct", "merchant_registered_date", "is_high_risk_category"]
ENRICHED_COLUMNS = (AUTHORIZATION_NAMES + CARDHOLDER_ENRICH + MERCHANT_ENRICH
                    + ["geo_mismatch", "is_new_merchant", "is_high_value_txn"])
FEATURE_COLUMNS = ENRICHED_COLUMNS + [
    "txn_count_15m", "avg_amt_1d", "geo_mismatch_flag", "is_new_device", "is_off_hours",
    "is_crypto_txn", "is_round_amount", "is_extreme_value",
]
# Row frames of the two rolling features: this row and the 10 (count) or 20 (mean)
# rows before it in the customer's time order.
COUNT_ROWS_BEFORE = 10
MEAN_ROWS_BEFORE = 20


def customer_time_order(partition: str = "customer_id") -> Window:
    """A customer's rows by time, unknown times last, ties by transaction id."""
    return (Window.partitionBy(partition)
                  .orderBy(F.col("transaction_ts").asc_nulls_last(), F.col("transaction_id")))


def join_profiles(txns: DataFrame, cardholders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Inner-join current transactions to current profiles (unmatched rows drop out).

    No broadcast hint: adaptive execution broadcasts a profile table only once its
    runtime size is under the threshold and otherwise sort-merge joins it, splitting the
    partition of a hot merchant.  Cardholders come last: the rows then lie by customer, as
    the feature windows need them.
    """
    c = cardholders.select("customer_id", *CARDHOLDER_ENRICH)
    m = merchants.select("merchant_id", *[F.col(x) for x in MERCHANT_ENRICH[:4]],
                         F.col("registered_date").alias("merchant_registered_date"),
                         "is_high_risk_category")
    return txns.join(m, "merchant_id").join(c, "customer_id")


def enriched_transactions(current: DataFrame, cardholders: DataFrame,
                          merchants: DataFrame) -> DataFrame:
    """Current transactions with profile columns and geo, new-merchant and value flags."""
    joined = join_profiles(current, cardholders, merchants)
    return joined.select(
        *AUTHORIZATION_NAMES, *CARDHOLDER_ENRICH, *MERCHANT_ENRICH,
        fl.geo_mismatch(F.col("ip_country"), F.col("home_country")).alias("geo_mismatch"),
        fl.is_new_merchant(F.col("merchant_registered_date"), F.col("transaction_ts")).alias("is_new_merchant"),
        fl.is_high_value_txn(F.col("amount_usd"), F.col("avg_monthly_spend_usd")).alias("is_high_value_txn"),
    )


def enriched_from_raw(raw_txns: DataFrame, raw_cardholders: DataFrame,
                      raw_merchants: DataFrame) -> DataFrame:
    return enriched_transactions(current_transactions(raw_txns),
                                 current_cardholders(raw_cardholders),
                                 current_merchants(raw_merchants))


def _feature_columns(df: DataFrame, count_col, mean_col) -> DataFrame:
    amount = F.col("amount_usd")
    return df.select(
        *ENRICHED_COLUMNS,
        count_col.alias("txn_count_15m"),
        mean_col.alias("avg_amt_1d"),
        F.col("geo_mismatch").alias("geo_mismatch_flag"),
        "is_new_device",
        fl.is_off_hours(F.col("transaction_ts")).alias("is_off_hours"),
        fl.is_crypto_mcc(F.col("mcc_code")).alias("is_crypto_txn"),
        fl.is_round_amount(amount).alias("is_round_amount"),
        fl.is_extreme_value(amount, F.col("avg_monthly_spend_usd")).alias("is_extreme_value"),
    )


def _mean_amount(frame):
    """Mean amount over ``frame``, summed in whole cents: a moving frame is summed anew for
    every row, which is slow in decimals."""
    cents = (F.col("amount_usd") * 100).cast("bigint")
    total, n = (x.over(frame).cast("decimal(20,0)") for x in (F.sum(cents), F.count(cents)))
    return (total / F.nullif(n * 100, F.lit(0))).cast("decimal(18,6)")


def features_from_enriched(enriched: DataFrame, raw_txns: DataFrame,
                           hot_rows: int | None = None) -> DataFrame:
    """Add the row-window velocity, rolling mean, new-device and rule flags.

    ``raw_txns`` is the full authorization history (repeats and rows without a
    profile included) that the new-device test looks back on.  One exchange on the
    customer serves the device windows and both row frames.  Customers with at least
    ``hot_rows`` records (default ``HOT_CUSTOMER_ROWS``) are computed per day instead,
    so that no single customer fills one task.
    """
    from . import hot_customers as hc
    hot = hc.hot_customer_list(raw_txns, hot_rows or hc.HOT_CUSTOMER_ROWS)
    normal = enriched if hot is None else enriched.join(hot, "customer_id", "left_anti")
    with_device = attach_new_device(normal, raw_txns)
    w = customer_time_order()
    out = _feature_columns(
        with_device,
        F.least(F.row_number().over(w), F.lit(COUNT_ROWS_BEFORE + 1)).cast("bigint"),
        _mean_amount(w.rowsBetween(-MEAN_ROWS_BEFORE, 0)))
    if hot is None:
        return out
    rows = hc.new_device_by_aggregates(enriched.join(hot, "customer_id", "left_semi"), raw_txns, hot)
    split = hc.row_windows_by_day(rows, COUNT_ROWS_BEFORE, MEAN_ROWS_BEFORE)
    return out.unionByName(_feature_columns(split, F.col("txn_count_15m"), F.col("avg_amt_1d")))


def txn_features(raw_txns: DataFrame, raw_cardholders: DataFrame,
                 raw_merchants: DataFrame) -> DataFrame:
    """The feature table over all landed rows."""
    enriched = enriched_from_raw(raw_txns, raw_cardholders, raw_merchants)
    return features_from_enriched(enriched, raw_txns)


def fraud_signals(features: DataFrame) -> DataFrame:
    """Eight named signals per transaction."""
    return features.select(
        "transaction_id",
        (F.col("txn_count_15m") >= 3).alias("s_burst"),
        (F.col("amount_usd") < 10).alias("s_small_amt"),
        F.col("geo_mismatch_flag").alias("s_geo"),
        F.col("is_new_device").alias("s_new_device"),
        F.col("is_off_hours").alias("s_off_hours"),
        F.col("is_crypto_txn").alias("s_crypto"),
        F.col("is_round_amount").alias("s_round_amt"),
        F.col("is_extreme_value").alias("s_high_value"),
    )
