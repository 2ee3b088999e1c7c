"""Signals the fraud playbooks describe beyond the rule ladder.

Card testing, geographic anomaly, account takeover, travel evidence, crypto scams and
frequent-traveler suppression.  Look-backs over a customer's history are range frames
on a customer-partitioned window; lookups keyed by a second column (merchant country,
device, amount) partition by (customer, key), which the same exchange on the customer
already satisfies.  Countries compare trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import CRYPTO_MCCS, count_true, flag, norm_text
from ..functions.timecols import DAY, HOUR, micros
from .rules import decide

# Card-testing playbook: merchant category codes of digital goods and the country
# codes of clustered card-testing merchants.
TESTING_MCCS = ("5815", "5816", "5967")
CLUSTERED_COUNTRIES = ("CY", "MT", "IM", "GI")
TESTING_CENTS = (99, 49)
RISKY_CHARGEBACK_PCT = 1.00
# Geographic-anomaly and takeover playbooks: categories fraudsters favour.
FAVOURED_MCCS = ("5944", "5732", "4829")
LONE_CHARGE_SPAN = 60 * 60 * 1_000_000
# Travel evidence: airline, hotel and ride-hailing codes and their look-backs.
AIRLINE_MCC_RANGE, AIRLINE_MCCS = (3000, 3299), (4511,)
HOTEL_MCC_RANGE, HOTEL_MCCS = (3501, 3999), (7011,)
RIDE_MCCS = (4121,)
STAY_SPAN = 14 * DAY
RIDE_SPAN = 72 * HOUR
# Crypto scam playbook.
TYPICAL_AGE = (25, 45)
SCAM_VICTIM_SCORE = 3
REPEAT_SPAN_DAYS = 7
DECLINE_SPAN = 48 * HOUR
FOLLOWUP_DAYS = 90
# Frequent-traveler suppression.
ESTABLISHED_TIERS = ("GOLD", "PLATINUM")
ESTABLISHED_FOREIGN_COUNT = 3
ESTABLISHED_SPAN = 365 * DAY
DEVICE_AGE = 30 * DAY
SCORE_REDUCTION = 30


def with_merchant_country(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchant_country`` (as stored) from the current merchant profiles."""
    m = merchants.select("merchant_id", F.col("country").alias("merchant_country"))
    return df.join(m, "merchant_id", "left")


def card_testing_signals(enriched: DataFrame) -> DataFrame:
    """Seven card-testing signals per enriched row (needs ``merchant_country``)."""
    amt = F.col("amount_usd")
    cents = (F.abs(amt) * 100) % 100
    mc, home = norm_text(F.col("merchant_country")), norm_text(F.col("home_country"))
    signals = {
        "micro_amount": flag((amt > 0) & (amt < 10)),
        "testing_cents": flag(cents.isin(*TESTING_CENTS)),
        "testing_mcc": flag(F.col("mcc_code").isin(*TESTING_MCCS)),
        "foreign_merchant": flag(mc != home),
        "clustered_country": flag(mc.isin(*CLUSTERED_COUNTRIES)),
        "card_not_present": flag(~F.col("card_present")),
        "young_risky_merchant": flag(F.col("is_new_merchant")
                                     & (F.col("chargeback_rate_pct") > RISKY_CHARGEBACK_PCT)),
    }
    return enriched.select("transaction_id", *[c.alias(n) for n, c in signals.items()],
                           count_true(*signals.values()).alias("signal_count"))


def _timed(df: DataFrame) -> DataFrame:
    return df.withColumn("_us", micros("transaction_ts"))


def nearby_other_count(current: DataFrame, span: int) -> DataFrame:
    """Per current transaction, how many other transactions of the customer lie
    within ``span`` either side (null time or customer: 0)."""
    rows = _timed(current.select("transaction_id", "customer_id", "transaction_ts"))
    timed = rows.filter(F.col("customer_id").isNotNull() & F.col("_us").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("_us").rangeBetween(-span, span)
    near = timed.select("transaction_id", (F.count(F.lit(1)).over(w) - 1).alias("nearby_others"))
    rest = (rows.filter(F.col("customer_id").isNull() | F.col("_us").isNull())
                .select("transaction_id", F.lit(0).cast("bigint").alias("nearby_others")))
    return near.unionByName(rest)


def geo_anomaly_signals(features: DataFrame, current: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Geographic-anomaly signals per feature row (needs ``merchant_country``).

    Customers in ``hot`` take the earlier-foreign-use look-back per day."""
    mc, home = norm_text(F.col("merchant_country")), norm_text(F.col("home_country"))
    ip = norm_text(F.col("ip_country"))
    foreign = flag(mc != home)
    base = _timed(features).withColumn("_foreign", foreign.cast("int"))
    # Unknown times sort last so that an unbounded frame never takes them in.
    w_prior = (Window.partitionBy("customer_id").orderBy(F.col("_us").asc_nulls_last())
                     .rangeBetween(Window.unboundedPreceding, -1))
    if hot is None:
        base = base.withColumn("_prior", F.max("_foreign").over(w_prior))
    else:
        from .hot_customers import prior_by_day
        normal = base.join(hot, "customer_id", "left_anti").withColumn("_prior", F.max("_foreign").over(w_prior))
        big = base.join(hot, "customer_id", "left_semi")
        base = normal.unionByName(prior_by_day(big.filter(F.col("_us").isNotNull()), "_foreign")) \
                     .unionByName(big.filter(F.col("_us").isNull()).withColumn("_prior", F.lit(None).cast("int")))
    base = base.withColumn(
        "no_prior_foreign",
        F.when(F.col("_us").isNull(), True).otherwise(F.coalesce(F.col("_prior"), F.lit(0)) == 0))
    near = nearby_other_count(current, LONE_CHARGE_SPAN)
    base = base.join(near, "transaction_id", "left")
    signals = {
        "foreign_merchant": foreign,
        "third_country_ip": flag((ip != home) & (ip != mc)),
        "favoured_mcc": flag(F.col("mcc_code").isin(*FAVOURED_MCCS)),
        "lone_large": flag(F.col("is_extreme_value") & (F.col("nearby_others") == 0)),
        "no_prior_foreign": flag(F.col("no_prior_foreign")),
    }
    return base.select("transaction_id", *[c.alias(n) for n, c in signals.items()],
                       count_true(*signals.values()).alias("signal_count"))


def takeover_signals(features: DataFrame) -> DataFrame:
    """First purchase at the merchant, favoured category and the takeover marker.

    Every current transaction sharing a feature row's customer and merchant also has
    both profiles, so the feature rows alone hold the merchant history."""
    w = Window.partitionBy("customer_id", "merchant_id")
    first_ts = F.min("transaction_ts").over(w)
    first = F.when(F.col("transaction_ts").isNull(), True).otherwise(
        F.coalesce(first_ts >= F.col("transaction_ts"), F.lit(True)))
    out = features.select("transaction_id", "is_new_device", "is_off_hours", "is_extreme_value",
                          first.alias("first_at_merchant"),
                          flag(F.col("mcc_code").isin(*FAVOURED_MCCS)).alias("favoured_mcc"))
    marker = flag(F.col("is_new_device") & F.col("is_off_hours") & F.col("is_extreme_value")
                  & F.col("first_at_merchant"))
    return out.select("transaction_id", "first_at_merchant", "favoured_mcc",
                      marker.alias("takeover_marker"))


def _mcc_number(col):
    return F.expr(f"try_cast({col} AS INT)")


def travel_evidence(features: DataFrame, current: DataFrame, bookings: DataFrame,
                    hot: DataFrame | None = None) -> DataFrame:
    """Airline, hotel and ride evidence of travel to the transaction's country.

    ``features`` and ``current`` need ``merchant_country``.  Evidence rows (approved
    current transactions, keyed by the country they show travel to) are unioned with
    the target rows and one window partitioned by (customer, country) finds the latest
    earlier evidence of each kind; a match needs it inside the look-back.
    """
    mcc = _mcc_number("mcc_code")
    airline = mcc.between(*AIRLINE_MCC_RANGE) | mcc.isin(*AIRLINE_MCCS)
    hotel = mcc.between(*HOTEL_MCC_RANGE) | mcc.isin(*HOTEL_MCCS)
    ride = mcc.isin(*RIDE_MCCS)
    approved = (current.filter((F.col("authorization_status") == "APPROVED")
                               & F.col("customer_id").isNotNull()
                               & F.col("transaction_ts").isNotNull())
                       .withColumn("_us", micros("transaction_ts")))
    stay = (approved.filter(hotel | ride)
                    .select("customer_id", norm_text(F.col("merchant_country")).alias("_country"),
                            "_us", hotel.alias("_hotel"), ride.alias("_ride"),
                            F.lit(False).alias("_airline")))
    dest = bookings.select("transaction_id",
                           norm_text(F.col("destination_country")).alias("_country"))
    flights = (approved.filter(airline).select("transaction_id", "customer_id", "_us")
                       .join(dest, "transaction_id")
                       .select("customer_id", "_country", "_us", F.lit(False).alias("_hotel"),
                               F.lit(False).alias("_ride"), F.lit(True).alias("_airline")))
    evidence = (stay.unionByName(flights).filter(F.col("_country").isNotNull())
                    .withColumn("_target", F.lit(False)))
    targets = (features.select("transaction_id", "customer_id",
                               norm_text(F.col("merchant_country")).alias("_country"),
                               micros("transaction_ts").alias("_us"))
                       .withColumn("_target", F.lit(True)))
    both = targets.unionByName(evidence, allowMissingColumns=True)
    kinds = ("airline", "hotel", "ride")
    w = (Window.partitionBy("customer_id", "_country").orderBy(F.col("_us").asc_nulls_last())
               .rangeBetween(Window.unboundedPreceding, -1))

    def by_window(rows):
        last = {k: F.max(F.when(F.col(f"_{k}"), F.col("_us"))).over(w) for k in kinds}
        return rows.select("transaction_id", "_target", "_us", "_country",
                           *[v.alias(f"_last_{k}") for k, v in last.items()])

    if hot is None:
        scored = by_window(both).filter("_target")
    else:
        from .hot_customers import prior_by_day
        big = both.join(hot, "customer_id", "left_semi")
        split = big.filter(F.col("_us").isNotNull())
        for k in kinds:
            split = prior_by_day(split.withColumn(f"_v_{k}", F.when(F.col(f"_{k}"), F.col("_us"))),
                                 f"_v_{k}", "max", ("customer_id", "_country"), f"_last_{k}")
        split = split.select("transaction_id", "_target", "_us", "_country", *[f"_last_{k}" for k in kinds])
        untimed = by_window(big.filter(F.col("_us").isNull()))
        scored = (by_window(both.join(hot, "customer_id", "left_anti"))
                  .unionByName(split).unionByName(untimed).filter("_target"))
    known = F.col("_us").isNotNull() & F.col("_country").isNotNull()

    def within(kind, span):
        return flag(known & (F.col(f"_last_{kind}") >= F.col("_us") - span))

    out = scored.select("transaction_id", within("airline", STAY_SPAN).alias("airline_match"),
                        within("hotel", STAY_SPAN).alias("hotel_match"),
                        within("ride", RIDE_SPAN).alias("ride_match"))
    return out.withColumn("has_travel_signal",
                          F.col("airline_match") | F.col("hotel_match") | F.col("ride_match"))


def age_years(birth, on_date):
    """Whole years from ``birth`` to ``on_date``."""
    before_birthday = ((F.month(on_date) < F.month(birth))
                       | ((F.month(on_date) == F.month(birth)) & (F.dayofmonth(on_date) < F.dayofmonth(birth))))
    return F.year(on_date) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def crypto_history(current: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Per current crypto transaction: first crypto, repeat days and an earlier decline.

    Repeat days are computed on one row per (customer, crypto day) and joined back;
    customers in ``hot`` count their earlier crypto use per day."""
    crypto = (current.filter(F.col("mcc_code").isin(*CRYPTO_MCCS))
                     .select("transaction_id", "customer_id", "transaction_ts", "amount_usd",
                             "authorization_status")
                     .withColumn("_us", micros("transaction_ts"))
                     .withColumn("_day", F.unix_date(F.to_date(F.col("transaction_ts")))))
    timed = crypto.filter(F.col("customer_id").isNotNull() & F.col("_us").isNotNull())
    # Distinct earlier dates in the 7 days before t: every crypto date from t-6 to t-1
    # qualifies; date t-7 qualifies when its latest crypto time is within 7 days of t.
    daily = timed.groupBy("customer_id", "_day").agg(F.max("_us").alias("_day_last"))
    w_days = Window.partitionBy("customer_id").orderBy("_day")
    day_stats = daily.select(
        "customer_id", "_day",
        F.count(F.lit(1)).over(w_days.rangeBetween(-(REPEAT_SPAN_DAYS - 1), -1)).alias("_recent_days"),
        F.max("_day_last").over(w_days.rangeBetween(-REPEAT_SPAN_DAYS, -REPEAT_SPAN_DAYS)).alias("_edge_last"))
    w_decline = (Window.partitionBy("customer_id", "amount_usd").orderBy("_us")
                       .rangeBetween(-DECLINE_SPAN, -1))
    declined = (F.col("authorization_status") == "DECLINED").cast("int")
    rows = timed.withColumn("_one", F.lit(1)).withColumn("_earlier_decline", F.max(declined).over(w_decline))
    w_before = (Window.partitionBy("customer_id").orderBy("_us")
                      .rangeBetween(Window.unboundedPreceding, -1))
    if hot is None:
        counted = rows.withColumn("_prior", F.sum("_one").over(w_before))
    else:
        from .hot_customers import prior_by_day
        counted = (rows.join(hot, "customer_id", "left_anti").withColumn("_prior", F.sum("_one").over(w_before))
                       .unionByName(prior_by_day(rows.join(hot, "customer_id", "left_semi"), "_one", "sum")))
    dated = counted.join(day_stats, ["customer_id", "_day"])
    edge = F.when(F.col("_edge_last") >= F.col("_us") - REPEAT_SPAN_DAYS * DAY, 1).otherwise(0)
    timed_out = dated.select(
        "transaction_id",
        (F.coalesce(F.col("_prior"), F.lit(0)) == 0).alias("first_crypto"),
        ((F.col("_recent_days") + edge) >= 2).alias("repeated_days"),
        flag((F.col("_earlier_decline") == 1) & F.col("amount_usd").isNotNull()).alias("prior_decline"))
    untimed = (crypto.filter(F.col("customer_id").isNull() | F.col("_us").isNull())
                     .select("transaction_id", F.lit(True).alias("first_crypto"),
                             F.lit(False).alias("repeated_days"), F.lit(False).alias("prior_decline")))
    return timed_out.unionByName(untimed)


def crypto_scam_score(features: DataFrame, current: DataFrame, cardholders: DataFrame,
                      proximity: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Scam-victim score of each crypto or money-transfer feature row."""
    rows = features.filter(F.col("is_crypto_txn")).select(
        "transaction_id", "customer_id", "transaction_ts", "is_round_amount")
    dob = cardholders.select("customer_id", "date_of_birth")
    age = age_years(F.col("date_of_birth"), F.to_date(F.col("transaction_ts")))
    j = (rows.join(dob, "customer_id", "left")
             .join(crypto_history(current, hot), "transaction_id", "left")
             .join(proximity.select("transaction_id", "inbound_funds_48h"), "transaction_id", "left"))
    signals = {
        "first_crypto": flag(F.col("first_crypto")),
        "round_amount": flag(F.col("is_round_amount")),
        "atypical_age": flag((age < TYPICAL_AGE[0]) | (age > TYPICAL_AGE[1])),
        "recent_funding": flag(F.col("inbound_funds_48h")),
    }
    score = count_true(*signals.values())
    return j.select("transaction_id", *[c.alias(n) for n, c in signals.items()],
                    score.alias("scam_score"), (score >= SCAM_VICTIM_SCORE).alias("probable_victim"),
                    flag(F.col("repeated_days")).alias("repeated_days"),
                    flag(F.col("prior_decline")).alias("prior_decline"))


def scam_flag_followups(decided: DataFrame, current: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Crypto transactions within 90 days after a P-004 flag of the same customer.

    Flags and crypto transactions are unioned; a running max of (flag time, flag id)
    over strictly earlier rows gives each transaction its latest earlier flag."""
    flags = (decided.filter(F.col("pattern_matched") == "P-004")
                    .select("customer_id", F.col("transaction_id").alias("_flag_id"),
                            F.col("transaction_ts").alias("_flag_ts"))
                    .filter(F.col("customer_id").isNotNull() & F.col("_flag_ts").isNotNull())
                    .withColumn("_us", micros("_flag_ts")))
    crypto = (current.filter(F.col("mcc_code").isin(*CRYPTO_MCCS)
                             & F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull())
                     .select("transaction_id", "customer_id", "transaction_ts")
                     .withColumn("_us", micros("transaction_ts")))
    both = crypto.unionByName(flags, allowMissingColumns=True).withColumn(
        "_v", F.when(F.col("_flag_id").isNotNull(),
                     F.struct(F.col("_us").alias("us"), F.col("_flag_id").alias("id"),
                              F.col("_flag_ts").alias("ts"))))
    w = (Window.partitionBy("customer_id").orderBy("_us")
               .rangeBetween(Window.unboundedPreceding, -1))
    cols = ["transaction_id", "customer_id", "transaction_ts", "_us", "_flag_id"]
    if hot is None:
        found = both.select(*cols, F.max("_v").over(w).alias("_flag"))
    else:
        from .hot_customers import prior_by_day
        found = (both.join(hot, "customer_id", "left_anti").select(*cols, F.max("_v").over(w).alias("_flag"))
                 .unionByName(prior_by_day(both.join(hot, "customer_id", "left_semi"), "_v", "max",
                                           out="_flag").select(*cols, "_flag")))
    found = found.filter(F.col("_flag_id").isNull() & F.col("transaction_id").isNotNull())
    hit = found.filter(F.col("_flag").isNotNull()
                       & (F.col("_us") <= F.col("_flag.us") + FOLLOWUP_DAYS * DAY))
    return hit.select("transaction_id", "customer_id",
                      F.col("_flag.id").alias("flag_transaction_id"),
                      F.datediff(F.to_date("transaction_ts"), F.to_date(F.col("_flag.ts")))
                       .cast("int").alias("days_since_flag"))


def established_counts(base: DataFrame, hot: DataFrame | None) -> DataFrame:
    """``_foreign_before``: foreign feature rows of the customer in the 365 days before.

    Each foreign row is an arrival (+1) and, 365 days later, an expiry (-1), so the running
    sum of strictly earlier events is the count inside the window, in one pass over the
    customer's history.  Customers in ``hot`` accumulate it per day.  Rows without a time
    count 0."""
    timed = base.filter(F.col("_us").isNotNull())
    events = (timed.withColumn("_ev", F.col("_foreign")).withColumn("_is_row", F.lit(True))
                   .unionByName(timed.filter(F.col("_foreign") == 1)
                                     .select("customer_id", (F.col("_us") + ESTABLISHED_SPAN).alias("_us"),
                                             F.lit(-1).alias("_ev"), F.lit(False).alias("_is_row")),
                                allowMissingColumns=True))
    before = Window.partitionBy("customer_id").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    if hot is None:
        counted = events.withColumn("_foreign_before", F.sum("_ev").over(before))
    else:
        from .hot_customers import prior_by_day
        counted = (events.join(hot, "customer_id", "left_anti").withColumn("_foreign_before", F.sum("_ev").over(before))
                   .unionByName(prior_by_day(events.join(hot, "customer_id", "left_semi"), "_ev", "sum",
                                             out="_foreign_before")))
    untimed = base.filter(F.col("_us").isNull()).withColumn("_foreign_before", F.lit(0))
    return (counted.filter("_is_row").drop("_ev", "_is_row").unionByName(untimed)
            .withColumn("_foreign_before", F.coalesce(F.col("_foreign_before"), F.lit(0))))


def traveler_suppression(features: DataFrame, current: DataFrame, travel: DataFrame,
                         watch: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """The four frequent-traveler criteria for each geographic alert.

    ``features`` needs ``merchant_country``.  Established travel counts earlier foreign
    feature rows in a 365-day range frame; device continuity takes the first use of the
    device among current transactions."""
    foreign = flag(norm_text(F.col("merchant_country")) != norm_text(F.col("home_country")))
    base = established_counts(_timed(features).withColumn("_foreign", foreign.cast("int")), hot)
    geo = base.filter(F.col("geo_mismatch_flag"))
    first_use = (current.filter(F.col("customer_id").isNotNull() & F.col("device_id").isNotNull())
                        .groupBy("customer_id", "device_id")
                        .agg(F.min(micros("transaction_ts")).alias("_first_device_us")))
    j = (geo.join(first_use, ["customer_id", "device_id"], "left")
            .join(travel.select("transaction_id", "has_travel_signal"), "transaction_id", "left")
            .join(watch.select("transaction_id", "proxy_ip"), "transaction_id", "left"))
    crit = {
        "established": flag(norm_text(F.col("customer_tier")).isin(*ESTABLISHED_TIERS)
                            & F.col("_us").isNotNull()
                            & (F.col("_foreign_before") >= ESTABLISHED_FOREIGN_COUNT)),
        "travel": flag(F.col("has_travel_signal")),
        "device_continuity": flag(F.col("device_id").isNotNull()
                                  & (F.col("_first_device_us") <= F.col("_us") - DEVICE_AGE)),
        "no_proxy": flag(~F.col("proxy_ip")),
    }
    met = count_true(*crit.values())
    outcome = F.when(met == 4, "SUPPRESS").when(met == 3, "REDUCE").otherwise("NONE")
    adjusted = F.when((met == 3) & F.col("risk_score").isNotNull(),
                      F.greatest(F.col("risk_score") - SCORE_REDUCTION, F.lit(0))) \
                .otherwise(F.col("risk_score"))
    return j.select("transaction_id", *[c.alias(n) for n, c in crit.items()],
                    met.alias("criteria_met"), outcome.alias("outcome"),
                    adjusted.cast("int").alias("adjusted_score"))


def triage_with_suppression(queue: DataFrame, suppression: DataFrame) -> DataFrame:
    """The ladder with P-005 fed by real travel evidence."""
    s = suppression.select("transaction_id", F.col("established").alias("_established"),
                           F.col("travel").alias("_travel"))
    j = queue.join(s, "transaction_id", "left")
    return decide(j, has_travel_history=flag(F.col("_established")),
                  recent_travel=flag(F.col("_travel")))
