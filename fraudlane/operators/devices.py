"""New-device detection against all earlier authorization records of a customer.

A device is new for transaction t when no strictly earlier record of the customer used
it.  Records with an unknown device make the answer unknown (false), except that a
customer's earliest record is always new.  Rather than a correlated anti-join, which is
quadratic in a customer's history, the raw records are pre-aggregated to one first-use
time per (customer, device) -- a map-side combined aggregate far smaller than the input
-- and those marker rows are unioned with the target rows so that a single exchange on
the customer serves every window, or none if the target rows already lie by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def device_first_use(raw: DataFrame) -> DataFrame:
    """First use time per (customer, device) over all records, null devices included."""
    return (raw.filter(F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull())
               .groupBy("customer_id", "device_id")
               .agg(F.min("transaction_ts").alias("_first_use")))


def attach_new_device(target: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``is_new_device`` to ``target`` rows (non-null ``customer_id`` required).

    The result is hash-partitioned by ``customer_id`` so later per-customer windows
    reuse the exchange.
    """
    markers = device_first_use(raw).withColumn("_is_marker", F.lit(True)).repartition("customer_id")
    rows = target.withColumn("_is_marker", F.lit(False))
    both = rows.unionByName(markers, allowMissingColumns=True)
    by_customer = Window.partitionBy("customer_id")
    by_device = Window.partitionBy("customer_id", "device_id")
    ts = F.col("transaction_ts")
    first_dev = F.min("_first_use").over(by_device)
    # Taken from the devices' first uses, so that one sort by customer and device serves all three.
    first_any = F.min("_first_dev").over(by_customer)
    first_null = F.min(F.when(F.col("device_id").isNull(), F.col("_first_dev"))).over(by_customer)
    flagged = (both.withColumn("_first_dev", first_dev)
                   .withColumn("_first_any", first_any)
                   .withColumn("_first_null", first_null)
                   .filter(~F.col("_is_marker")))
    is_new = (F.when(ts.isNull(), True)
               .when(F.col("_first_any").isNull() | (ts <= F.col("_first_any")), True)
               .when(F.col("device_id").isNull(), False)
               .when(F.coalesce(F.col("_first_null") < ts, F.lit(False)), False)
               .otherwise(F.coalesce(F.col("_first_dev") >= ts, F.lit(True))))
    return (flagged.withColumn("is_new_device", is_new)
                   .drop("_is_marker", "_first_use", "_first_any", "_first_null", "_first_dev"))


def new_device_flags(current: DataFrame, raw: DataFrame) -> DataFrame:
    """``transaction_id, customer_id, is_new_device`` for every current transaction.

    Rows without a customer have no history and are new; they skip the customer
    exchange so that null ids never pile into one partition.
    """
    slim = current.select("transaction_id", "customer_id", "device_id", "transaction_ts")
    known = attach_new_device(slim.filter(F.col("customer_id").isNotNull()), raw)
    unknown = (slim.filter(F.col("customer_id").isNull())
                   .withColumn("is_new_device", F.lit(True)))
    cols = ["transaction_id", "customer_id", "is_new_device"]
    return known.select(*cols).unionByName(unknown.select(*cols))
