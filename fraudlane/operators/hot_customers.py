"""Feature windows for customers too large for one task.

A corporate card or a test account can hold a large share of all rows, and a window
partitioned by customer puts all of them in one task.  Such customers are found with
one partially aggregated count over the raw rows and split by calendar day: each
(customer, day) partition is computed on its own, preceded by the customer's last
20 rows before that day as context, which is exactly what the 11- and 21-row frames
can reach.  Their new-device test joins per-customer and per-(customer, device)
aggregates instead of running customer-wide windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .devices import device_first_use

# Customers with at least this many authorization records take the split path.  There is at most
# one for that many rows, so the list that is broadcast stays some millionths of the data.
HOT_CUSTOMER_ROWS = 2_000_000
CONTEXT_ROWS = 20
NULL_TIME_BUCKET = 10 ** 8


def hot_customer_list(raw: DataFrame, min_rows: int = HOT_CUSTOMER_ROWS) -> DataFrame | None:
    """Broadcastable list of all customers with at least ``min_rows`` records, or None."""
    counts = (raw.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows))
    rows = counts.select("customer_id").collect()
    if not rows:
        return None
    spark = raw.sparkSession
    return F.broadcast(spark.createDataFrame([(r[0],) for r in rows], "customer_id string"))


def _bucket():
    return F.coalesce(F.unix_date(F.to_date("transaction_ts")), F.lit(NULL_TIME_BUCKET))


def new_device_by_aggregates(rows: DataFrame, raw: DataFrame, hot: DataFrame) -> DataFrame:
    """``is_new_device`` for rows of hot customers from joined first-use aggregates."""
    first = device_first_use(raw.join(hot, "customer_id", "left_semi"))
    per_customer = first.groupBy("customer_id").agg(
        F.min("_first_use").alias("_first_any"),
        F.min(F.when(F.col("device_id").isNull(), F.col("_first_use"))).alias("_first_null"))
    per_device = first.filter(F.col("device_id").isNotNull()).withColumnRenamed("_first_use", "_first_dev")
    j = (rows.join(F.broadcast(per_customer), "customer_id", "left")
             .join(per_device, ["customer_id", "device_id"], "left"))
    ts = F.col("transaction_ts")
    is_new = (F.when(ts.isNull(), True)
               .when(F.col("_first_any").isNull() | (ts <= F.col("_first_any")), True)
               .when(F.col("device_id").isNull(), False)
               .when(F.coalesce(F.col("_first_null") < ts, F.lit(False)), False)
               .otherwise(F.coalesce(F.col("_first_dev") >= ts, F.lit(True))))
    return j.withColumn("is_new_device", is_new).drop("_first_any", "_first_null", "_first_dev")


def row_windows_by_day(rows: DataFrame, count_before: int, mean_before: int) -> DataFrame:
    """Row-frame count and mean per (customer, day) with the preceding rows as context."""
    keyed = rows.withColumn("_bucket", _bucket())
    last_first = [F.col("transaction_ts").desc_nulls_first(), F.col("transaction_id").desc()]
    tails = (keyed.select("customer_id", "_bucket", "transaction_ts", "transaction_id", "amount_usd")
                  .withColumn("_r", F.row_number().over(Window.partitionBy("customer_id", "_bucket")
                                                                 .orderBy(*last_first)))
                  .filter(F.col("_r") <= CONTEXT_ROWS).drop("_r"))
    order = [F.col("_bucket"), F.col("transaction_ts").asc_nulls_last(), F.col("transaction_id")]
    indexed = tails.withColumn("_i", F.row_number().over(Window.partitionBy("customer_id").orderBy(*order)))
    starts = indexed.groupBy("customer_id", "_bucket").agg(F.min("_i").alias("_start"))
    offsets = F.explode(F.sequence(F.lit(1), F.lit(CONTEXT_ROWS))).alias("_k")
    wanted = (starts.select("customer_id", F.col("_bucket").alias("_for"), "_start", offsets)
                    .select("customer_id", "_for", (F.col("_start") - F.col("_k")).alias("_i"))
                    .filter(F.col("_i") >= 1))
    context = (wanted.join(indexed, ["customer_id", "_i"])
                     .select("customer_id", F.col("_for").alias("_bucket"), "transaction_ts",
                             "transaction_id", "amount_usd", F.lit(True).alias("_ctx")))
    both = keyed.withColumn("_ctx", F.lit(False)).unionByName(context, allowMissingColumns=True)
    w = (Window.partitionBy("customer_id", "_bucket")
               .orderBy(F.col("transaction_ts").asc_nulls_last(), F.col("transaction_id")))
    out = both.select("*", F.count(F.lit(1)).over(w.rowsBetween(-count_before, 0)).alias("txn_count_15m"),
                      F.avg("amount_usd").over(w.rowsBetween(-mean_before, 0)).cast("decimal(18,6)").alias("avg_amt_1d"))
    return out.filter(~F.col("_ctx")).drop("_ctx", "_bucket")


DAY_MICROS = 24 * 3600 * 1_000_000


def with_previous_day(rows: DataFrame, max_span: int) -> DataFrame:
    """Rows of hot customers keyed ``_part`` = (day), plus copies of the rows of the
    preceding days marked ``_ctx``, so that any range frame reaching back at most
    ``max_span`` microseconds on ``_us`` sees all of its rows inside its own
    (customer, day).  A frame of up to one day copies each row once; up to k days,
    k times."""
    reach = max(1, -(-max_span // DAY_MICROS))
    keyed = rows.withColumn("_part", F.floor(F.col("_us") / DAY_MICROS)).withColumn("_ctx", F.lit(False))
    shifts = F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("_shift")
    context = (keyed.select("*", shifts)
                    .withColumn("_part", F.col("_part") + F.col("_shift")).withColumn("_ctx", F.lit(True))
                    .filter(F.col("_us") >= F.col("_part") * DAY_MICROS - max_span)
                    .drop("_shift"))
    return keyed.unionByName(context)


def prior_by_day(rows: DataFrame, value: str, how: str = "max", keys=("customer_id",),
                 out: str = "_prior", inclusive: bool = False) -> DataFrame:
    """``rows`` with ``out``: the max or sum of ``value`` over the rows of the same
    ``keys`` with a strictly earlier ``_us`` (null when there are none), computed without
    a window over the whole key: per-day aggregates are accumulated over the key's
    earlier days (one row per day), and a window within the day adds the same day's
    earlier rows (with ``inclusive``, also the rows at the same time)."""
    keys = list(keys)
    agg = F.max if how == "max" else F.sum
    keyed = rows.withColumn("_pday", F.floor(F.col("_us") / DAY_MICROS))
    daily = keyed.groupBy(*keys, "_pday").agg(agg(value).alias("_d"))
    earlier_days = daily.select(
        *keys, "_pday",
        agg("_d").over(Window.partitionBy(*keys).orderBy("_pday")
                        .rowsBetween(Window.unboundedPreceding, -1)).alias("_before_day"))
    within = agg(value).over(Window.partitionBy(*keys, "_pday").orderBy("_us")
                               .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    j = keyed.withColumn("_within", within).join(earlier_days, [*keys, "_pday"], "left")
    if how == "max":
        prior = F.greatest(F.col("_before_day"), F.col("_within"))
    else:
        prior = F.when(F.col("_before_day").isNull() & F.col("_within").isNull(), None).otherwise(
            F.coalesce(F.col("_before_day"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0)))
    return j.withColumn(out, prior).drop("_pday", "_within", "_before_day")


def session_starts_by_day(rows: DataFrame, gap: int) -> DataFrame:
    """``session_start`` for timed rows of hot customers, per (customer, day): the row
    before a day's first row is the latest row of the customer's earlier days (one row
    per day), and the running session start accumulates per day."""
    keyed = rows.withColumn("_sday", F.floor(F.col("_us") / DAY_MICROS))
    order = Window.partitionBy("customer_id", "_sday").orderBy("_us", "transaction_id")
    last_of_day = keyed.groupBy("customer_id", "_sday").agg(F.max("_us").alias("_day_last"))
    before = last_of_day.select(
        "customer_id", "_sday",
        F.max("_day_last").over(Window.partitionBy("customer_id").orderBy("_sday")
                                  .rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_day_last"))
    prev = F.coalesce(F.lag("_us").over(order), F.col("_prev_day_last"))
    marked = (keyed.join(before, ["customer_id", "_sday"])
                   .withColumn("_prev", prev)
                   .withColumn("_starts", F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") >= gap))
                   .withColumn("_start_ts", F.when(F.col("_starts"), F.col("transaction_ts"))))
    out = prior_by_day(marked, "_start_ts", "max", out="session_start", inclusive=True)
    return out.drop("_sday", "_prev_day_last", "_prev", "_starts", "_start_ts")


def prior_moments_by_day(rows: DataFrame, value: str) -> DataFrame:
    """``rows`` with ``_n``, ``_mean`` and ``_sd`` (sample deviation) of ``value`` over
    the same customer's rows with a strictly earlier ``_us``, without a window over the
    whole customer.

    Count, sum and sum of squares merge across days, so per-day totals are accumulated
    over the customer's earlier days (one row per day) and a window within the day adds
    the same day's earlier rows.  Values are centred on the customer's mean first so the
    sum of squares does not cancel, and a prior range of one value gives a deviation of
    exactly zero."""
    x = F.col(value).cast("double")
    shift = rows.groupBy("customer_id").agg(F.avg(x).alias("_k"))
    keyed = (rows.join(shift, "customer_id")
                 .withColumn("_y", x - F.col("_k"))
                 .withColumn("_pday", F.floor(F.col("_us") / DAY_MICROS)))
    y = F.col("_y")
    daily = keyed.groupBy("customer_id", "_pday").agg(
        F.count(y).alias("_dn"), F.sum(y).alias("_ds1"), F.sum(y * y).alias("_ds2"),
        F.min(x).alias("_dlo"), F.max(x).alias("_dhi"))
    days = Window.partitionBy("customer_id").orderBy("_pday").rowsBetween(Window.unboundedPreceding, -1)
    earlier = daily.select(
        "customer_id", "_pday",
        F.sum("_dn").over(days).alias("_bn"), F.sum("_ds1").over(days).alias("_bs1"),
        F.sum("_ds2").over(days).alias("_bs2"), F.min("_dlo").over(days).alias("_blo"),
        F.max("_dhi").over(days).alias("_bhi"))
    within = (Window.partitionBy("customer_id", "_pday").orderBy("_us")
                    .rangeBetween(Window.unboundedPreceding, -1))
    j = (keyed.select("*", F.count(y).over(within).alias("_wn"), F.sum(y).over(within).alias("_ws1"),
                      F.sum(y * y).over(within).alias("_ws2"), F.min(x).over(within).alias("_wlo"),
                      F.max(x).over(within).alias("_whi"))
              .join(earlier, ["customer_id", "_pday"], "left"))
    n = F.coalesce(F.col("_bn"), F.lit(0)) + F.col("_wn")
    s1 = F.coalesce(F.col("_bs1"), F.lit(0.0)) + F.coalesce(F.col("_ws1"), F.lit(0.0))
    s2 = F.coalesce(F.col("_bs2"), F.lit(0.0)) + F.coalesce(F.col("_ws2"), F.lit(0.0))
    one_value = F.least("_blo", "_wlo") == F.greatest("_bhi", "_whi")
    var = F.when(one_value, F.lit(0.0)).otherwise(
        F.greatest((s2 - s1 * s1 / F.greatest(n, F.lit(1))) / F.greatest(n - 1, F.lit(1)), F.lit(0.0)))
    out = (j.withColumn("_n", n)
            .withColumn("_mean", F.when(n > 0, F.col("_k") + s1 / F.greatest(n, F.lit(1))))
            .withColumn("_sd", F.when(n >= 2, F.sqrt(var))))
    return out.drop("_k", "_y", "_pday", "_wn", "_ws1", "_ws2", "_wlo", "_whi",
                    "_bn", "_bs1", "_bs2", "_blo", "_bhi")
