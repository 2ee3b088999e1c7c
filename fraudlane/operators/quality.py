"""Data-quality checks of the declared keys and lengths, as one violation list.

Keys are declared but never enforced on landing, so the report keeps every row and
lists what breaks the declarations: repeated keys, null and orphan references, and
values longer than their declared width."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared widths of the short code columns, by table.
DECLARED_LENGTHS = {
    "card_transactions": ("transaction_id", {"mcc_code": 4, "currency": 3, "ip_country": 2}),
    "cardholders": ("customer_id", {"home_country": 2}),
    "merchants": ("merchant_id", {"mcc_code": 4, "country": 2}),
}
REPORT_COLUMNS = ["table_name", "check_name", "key_value", "detail"]


def _rows(df, table, check, key, detail):
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                     key.cast("string").alias("key_value"), detail.cast("string").alias("detail"))


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return _rows(dup, table, "duplicate_key", F.col(key), F.col("_n"))


def null_refs(df: DataFrame, table: str, key: str, ref: str) -> DataFrame:
    return _rows(df.filter(F.col(ref).isNull()), table, "null_key", F.col(key), F.lit(ref))


def orphan_refs(df: DataFrame, table: str, key: str, ref: str, parent: DataFrame,
                parent_key: str) -> DataFrame:
    ids = parent.select(F.col(parent_key).alias(ref)).distinct()
    orphans = df.filter(F.col(ref).isNotNull()).join(ids, ref, "left_anti")
    return _rows(orphans, table, "orphan", F.col(key), F.col(ref))


def too_long(df: DataFrame, table: str, key: str, widths: dict) -> DataFrame:
    parts = [_rows(df.filter(F.length(F.col(c)) > n), table, "too_long", F.col(key), F.lit(c))
             for c, n in widths.items()]
    return reduce(DataFrame.unionByName, parts)


def integrity_report(txns: DataFrame, cardholders: DataFrame, merchants: DataFrame,
                     cases: DataFrame) -> DataFrame:
    parts = [
        duplicate_keys(txns, "card_transactions", "transaction_id"),
        duplicate_keys(cardholders, "cardholders", "customer_id"),
        duplicate_keys(merchants, "merchants", "merchant_id"),
        duplicate_keys(cases, "fraud_cases", "case_id"),
        null_refs(txns, "card_transactions", "transaction_id", "customer_id"),
        null_refs(txns, "card_transactions", "transaction_id", "merchant_id"),
        null_refs(cases, "fraud_cases", "case_id", "customer_id"),
        orphan_refs(txns, "card_transactions", "transaction_id", "customer_id", cardholders, "customer_id"),
        orphan_refs(txns, "card_transactions", "transaction_id", "merchant_id", merchants, "merchant_id"),
        orphan_refs(cases, "fraud_cases", "case_id", "customer_id", cardholders, "customer_id"),
    ]
    tables = {"card_transactions": txns, "cardholders": cardholders, "merchants": merchants}
    for table, (key, widths) in DECLARED_LENGTHS.items():
        parts.append(too_long(tables[table], table, key, widths))
    return reduce(DataFrame.unionByName, parts)


def load_history(raw: DataFrame, as_of=None) -> DataFrame:
    """Rows loaded per landing file in the hour up to ``as_of`` (default: last load)."""
    if as_of is None:
        as_of = raw.agg(F.max("loaded_at")).first()[0]
    if as_of is None:
        return raw.limit(0).select("source_file", F.lit(0).cast("bigint").alias("rows_loaded"),
                                   F.col("loaded_at").alias("first_loaded_at"),
                                   F.col("loaded_at").alias("last_loaded_at"))
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr("INTERVAL 1 HOUR")
    window = raw.filter((F.col("loaded_at") > start) & (F.col("loaded_at") <= end))
    return window.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
