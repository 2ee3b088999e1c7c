"""Masking of cardholder personal data before profiles leave the audit boundary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_token(name: Column) -> Column:
    """Stable pseudonym: hex SHA-256 of the trimmed, lower-cased name (UTF-8)."""
    return F.sha2(F.lower(F.trim(name)), 256)


def mask_email(email: Column) -> Column:
    """First character of the part before the last ``@``, ``***``, then ``@`` and the
    lower-cased domain; an address without ``@`` becomes ``***``."""
    local_len = F.length(email) - F.length(F.substring_index(email, "@", -1)) - 1
    first = F.when(local_len > 0, F.substring(email, 1, 1)).otherwise(F.lit(""))
    masked = F.concat(first, F.lit("***@"), F.lower(F.substring_index(email, "@", -1)))
    return F.when(F.locate("@", email) > 0, masked).when(email.isNotNull(), F.lit("***"))


def mask_phone(phone: Column) -> Column:
    """Every digit but the last four replaced by X; other characters kept."""
    return F.regexp_replace(phone, r"[0-9](?=(?:[^0-9]*[0-9]){4})", "X")
