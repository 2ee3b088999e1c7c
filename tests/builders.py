"""Builders of small hand-made input tables (made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from fraudlane.schemas import CARDHOLDER_COLUMNS, MERCHANT_COLUMNS, TRANSACTION_TABLE_NAMES

TXN_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()), T.StructField("amount_usd", T.DecimalType(14, 2)),
    T.StructField("currency", T.StringType()), T.StructField("transaction_ts", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()), T.StructField("card_present", T.BooleanType()),
    T.StructField("device_id", T.StringType()), T.StructField("ip_address", T.StringType()),
    T.StructField("ip_country", T.StringType()), T.StructField("mcc_code", T.StringType()),
    T.StructField("authorization_status", T.StringType()), T.StructField("risk_score", T.IntegerType()),
    T.StructField("initial_decision", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
CARDHOLDER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CARDHOLDER_COLUMNS]
                                 + [T.StructField("loaded_at", T.TimestampType())])
MERCHANT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in MERCHANT_COLUMNS]
                               + [T.StructField("loaded_at", T.TimestampType())])

LOADED = dt.datetime(2026, 6, 1, 0, 0, 0)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


def txn(tid, customer="C1", merchant="M1", amount="100.00", when="2026-04-01 12:00:00", device="D1",
        ip_country="US", mcc="5411", status="APPROVED", score=10, decision="APPROVE",
        source="f1.csv", loaded=LOADED, ip="10.0.0.1", card_present=True, channel="ONLINE"):
    return (tid, customer, merchant, Decimal(amount) if amount is not None else None, "USD", ts(when),
            channel, card_present, device, ip, ip_country, mcc, status, score, decision, source, loaded)


def txns(spark, rows):
    return spark.createDataFrame(rows, TXN_SCHEMA)


def cardholder(cid="C1", spend="100.00", country="US", tier="GOLD", dob=dt.date(1980, 1, 1)):
    return (cid, "Name " + cid, cid.lower() + "@mail.example", "+15550000000", dob, "City", country,
            dt.date(2020, 1, 1), Decimal(spend) if spend is not None else None, tier, "VERIFIED", "LOW", LOADED)


def merchant(mid="M1", country="US", mcc="5411", registered=dt.date(2020, 1, 1), chargeback="0.50"):
    return (mid, "Shop " + mid, "Retail", mcc, "City", country, registered, Decimal(chargeback), "LOW",
            False, LOADED)


def cardholders(spark, rows):
    return spark.createDataFrame(rows, CARDHOLDER_SCHEMA)


def merchants(spark, rows):
    return spark.createDataFrame(rows, MERCHANT_SCHEMA)


assert [f.name for f in TXN_SCHEMA.fields] == TRANSACTION_TABLE_NAMES
