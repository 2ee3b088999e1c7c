"""Resolve repeated deliveries into the version in force per key.

Profiles and authorizations are appended as files arrive and no key is enforced, so
every consumer first keeps one row per id.  The tie-break is total (every column takes
part), so the choice is deterministic whatever the input order.  One shuffle on the key;
ids are near-unique, so no partition is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CARDHOLDER_COLUMNS, MERCHANT_COLUMNS, TRANSACTION_TABLE_NAMES


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep per ``key`` the row greatest in ``order`` (descending, nulls lowest)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def transaction_version_order() -> list[str]:
    first = ["loaded_at", "source_file", "amount_usd", "risk_score"]
    rest = [c for c in TRANSACTION_TABLE_NAMES if c not in first and c != "transaction_id"]
    return first + rest


def current_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction id: the latest load, then the latest file, then the
    greatest amount and score, then the remaining columns greatest first."""
    return latest_per_key(raw.select(*TRANSACTION_TABLE_NAMES), "transaction_id",
                          transaction_version_order())


def current_cardholders(raw: DataFrame) -> DataFrame:
    """Latest loaded profile per customer id."""
    cols = [name for name, _ in CARDHOLDER_COLUMNS] + ["loaded_at"]
    order = ["loaded_at"] + [c for c in cols if c not in ("customer_id", "loaded_at")]
    return latest_per_key(raw.select(*cols), "customer_id", order)


def current_merchants(raw: DataFrame) -> DataFrame:
    """Latest loaded profile per merchant id."""
    cols = [name for name, _ in MERCHANT_COLUMNS] + ["loaded_at"]
    order = ["loaded_at"] + [c for c in cols if c not in ("merchant_id", "loaded_at")]
    return latest_per_key(raw.select(*cols), "merchant_id", order)
