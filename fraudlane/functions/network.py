"""IPv4 parsing for watch-list range matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$"


def ipv4_to_long(text: Column) -> Column:
    """The trimmed text as a 32-bit address, or null unless it is four dot-separated
    integers from 0 to 255 (empty, IPv6, octets above 255 and junk give null)."""
    t = F.trim(text)
    octets = [F.regexp_extract(t, _IPV4, i).try_cast("bigint") for i in range(1, 5)]
    valid = t.rlike(_IPV4)
    for o in octets:
        valid = valid & (o <= 255)
    value = (octets[0] * 16777216) + (octets[1] * 65536) + (octets[2] * 256) + octets[3]
    return F.when(valid, value)
