"""Fraud flag expressions.

Every flag is a ``Column`` that is false, never null, when its test is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Merchant category codes of crypto exchanges and money transfer.
CRYPTO_MCCS = ("6051", "4829")
# High-value multiple of the monthly spend baseline.
HIGH_VALUE_MULTIPLE = 5
# Night window, hours 2 to 5 inclusive of the wall-clock event time.
OFF_HOURS_FIRST, OFF_HOURS_LAST = 2, 5
# A round amount is a whole multiple of this many dollars.
ROUND_AMOUNT_UNIT = 1000
# A merchant younger than this many calendar-month boundaries is new.
NEW_MERCHANT_MONTHS = 12


def flag(test: Column) -> Column:
    """A test whose unknown outcome counts as false."""
    return F.coalesce(test, F.lit(False))


def norm_text(col: Column) -> Column:
    """Trim and upper-case, for codes delivered in mixed case or with blanks."""
    return F.upper(F.trim(col))


def geo_mismatch(ip_country: Column, home_country: Column) -> Column:
    return flag(ip_country != home_country)


def month_boundaries(start_date: Column, ts: Column) -> Column:
    """Calendar month boundaries between two dates: 31 July to 1 July next year is 12."""
    return (F.year(ts) - F.year(start_date)) * 12 + F.month(ts) - F.month(start_date)


def is_new_merchant(registered_date: Column, ts: Column) -> Column:
    return flag(month_boundaries(registered_date, ts) < NEW_MERCHANT_MONTHS)


def is_high_value_txn(amount: Column, monthly_spend: Column) -> Column:
    """Amount above five times the monthly spend; an unknown baseline counts as 0."""
    return flag(amount > HIGH_VALUE_MULTIPLE * F.coalesce(monthly_spend, F.lit(0)))


def is_extreme_value(amount: Column, monthly_spend: Column, multiple=HIGH_VALUE_MULTIPLE) -> Column:
    """Amount above ``multiple`` times the monthly spend; an unknown baseline gives false."""
    return flag(amount > multiple * monthly_spend)


def is_off_hours(ts: Column) -> Column:
    return flag(F.hour(ts).between(OFF_HOURS_FIRST, OFF_HOURS_LAST))


def is_crypto_mcc(mcc: Column) -> Column:
    return flag(mcc.isin(*CRYPTO_MCCS))


def is_round_amount(amount: Column) -> Column:
    """Whole multiple of 1000 dollars, zero and refunds included."""
    return flag(amount % ROUND_AMOUNT_UNIT == 0)


def count_true(*flags: Column) -> Column:
    """Number of true flags, as INT."""
    total = F.lit(0)
    for f in flags:
        total = total + F.when(f, 1).otherwise(0)
    return total.cast("int")
