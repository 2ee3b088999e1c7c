"""Declared schemas of the landed files and of the tables the jobs write."""

from pyspark.sql import types as T

AUTHORIZATION_COLUMNS = [
    ("transaction_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("merchant_id", T.StringType()),
    ("amount_usd", T.DecimalType(14, 2)),
    ("currency", T.StringType()),
    ("transaction_ts", T.TimestampNTZType()),
    ("channel", T.StringType()),
    ("card_present", T.BooleanType()),
    ("device_id", T.StringType()),
    ("ip_address", T.StringType()),
    ("ip_country", T.StringType()),
    ("mcc_code", T.StringType()),
    ("authorization_status", T.StringType()),
    ("risk_score", T.IntegerType()),
    ("initial_decision", T.StringType()),
]

CARDHOLDER_COLUMNS = [
    ("customer_id", T.StringType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("home_city", T.StringType()),
    ("home_country", T.StringType()),
    ("account_open_date", T.DateType()),
    ("avg_monthly_spend_usd", T.DecimalType(12, 2)),
    ("customer_tier", T.StringType()),
    ("kyc_status", T.StringType()),
    ("risk_tier", T.StringType()),
]

MERCHANT_COLUMNS = [
    ("merchant_id", T.StringType()),
    ("merchant_name", T.StringType()),
    ("merchant_category", T.StringType()),
    ("mcc_code", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("registered_date", T.DateType()),
    ("chargeback_rate_pct", T.DecimalType(5, 2)),
    ("merchant_risk_rating", T.StringType()),
    ("is_high_risk_category", T.BooleanType()),
]

FRAUD_CASE_COLUMNS = [
    ("case_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("fraud_type", T.StringType()),
    ("first_fraud_txn_ts", T.TimestampNTZType()),
    ("detected_at_ts", T.TimestampNTZType()),
    ("total_loss_usd", T.DecimalType(14, 2)),
    ("num_fraudulent_txns", T.LongType()),
    ("resolution", T.StringType()),
    ("root_cause_summary", T.StringType()),
]


def struct(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


AUTHORIZATION_SCHEMA = struct(AUTHORIZATION_COLUMNS)
CARDHOLDER_SCHEMA = struct(CARDHOLDER_COLUMNS)
MERCHANT_SCHEMA = struct(MERCHANT_COLUMNS)
FRAUD_CASE_SCHEMA = struct(FRAUD_CASE_COLUMNS)

# Landed-file schemas by entity, in file column order.
ENTITY_SCHEMAS = {
    "transactions": AUTHORIZATION_SCHEMA,
    "cardholders": CARDHOLDER_SCHEMA,
    "merchants": MERCHANT_SCHEMA,
    "fraud_cases": FRAUD_CASE_SCHEMA,
}

AUTHORIZATION_NAMES = [name for name, _ in AUTHORIZATION_COLUMNS]
# Stored transaction rows carry the landing file and its load time after the 15 columns.
TRANSACTION_TABLE_NAMES = AUTHORIZATION_NAMES + ["source_file", "loaded_at"]

QUEUE_COLUMNS = [
    "transaction_id", "customer_id", "merchant_id", "amount_usd", "transaction_ts",
    "risk_score", "initial_decision", "txn_count_15m", "avg_amt_1d", "geo_mismatch_flag",
    "is_new_device", "is_off_hours", "is_crypto_txn", "is_round_amount", "is_extreme_value",
]
