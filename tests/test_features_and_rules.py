"""Edge cases of the flags, the row windows, the new-device test and the rule ladder,
on small hand-made rows."""

import datetime as dt
from fraudlane.operators import current as cur
from fraudlane.operators import devices
from fraudlane.operators import features as feat
from fraudlane.operators import queue as q
from fraudlane.operators import rules

from .builders import LOADED, cardholder, cardholders, merchant, merchants, txn, txns


def features_of(spark, rows, holders=None, shops=None):
    raw = txns(spark, rows)
    ch = cardholders(spark, holders or [cardholder()])
    m = merchants(spark, shops or [merchant()])
    return feat.txn_features(raw, ch, m)


def by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


def decide_rows(spark, rows, holders=None, shops=None, **params):
    f = features_of(spark, rows, holders, shops)
    return by_id(rules.decide(q.triage_queue(f), **params))


def review(tid, **kw):
    kw.setdefault("score", 80)
    kw.setdefault("decision", "REVIEW")
    return txn(tid, **kw)


def test_off_hours_boundaries(spark):
    rows = [txn("T1", when="2026-04-01 01:59:59"), txn("T2", when="2026-04-01 02:00:00"),
            txn("T3", when="2026-04-01 05:59:59"), txn("T4", when="2026-04-01 06:00:00")]
    f = by_id(features_of(spark, rows))
    assert [f[t]["is_off_hours"] for t in ("T1", "T2", "T3", "T4")] == [False, True, True, False]


def test_value_flags_at_and_without_baseline(spark):
    rows = [txn("T1", amount="500.00"), txn("T2", customer="C2", amount="10.00")]
    holders = [cardholder("C1", spend="100.00"), cardholder("C2", spend=None)]
    f = by_id(features_of(spark, rows, holders))
    assert not f["T1"]["is_high_value_txn"] and not f["T1"]["is_extreme_value"]
    assert f["T2"]["is_high_value_txn"] and not f["T2"]["is_extreme_value"]


def test_round_amounts(spark):
    rows = [txn("T1", amount="0.00"), txn("T2", amount="-2000.00"), txn("T3", amount="1000.01")]
    f = by_id(features_of(spark, rows))
    assert [f[t]["is_round_amount"] for t in ("T1", "T2", "T3")] == [True, True, False]


def test_new_merchant_counts_month_boundaries(spark):
    shops = [merchant("M1", registered=dt.date(2025, 7, 31))]
    rows = [txn("T1", when="2026-06-30 12:00:00"), txn("T2", when="2026-07-01 12:00:00")]
    f = by_id(features_of(spark, rows, shops=shops))
    assert f["T1"]["is_new_merchant"] and not f["T2"]["is_new_merchant"]


def test_null_ip_country_is_no_geo_mismatch(spark):
    f = by_id(features_of(spark, [txn("T1", ip_country=None)]))
    assert f["T1"]["geo_mismatch"] is False and f["T1"]["geo_mismatch_flag"] is False


def test_row_windows_cap_at_11_and_21(spark):
    rows = [txn(f"T{i:02d}", when=(dt.datetime(2024, 1, 1) + dt.timedelta(days=30 * i)).strftime("%Y-%m-%d %H:%M:%S"),
                amount=f"{i}.00") for i in range(25)]
    f = by_id(features_of(spark, rows))
    last = f["T24"]
    assert last["txn_count_15m"] == 11
    assert float(last["avg_amt_1d"]) == sum(range(4, 25)) / 21


def test_first_null_device_then_all_later_rows_not_new(spark):
    rows = [txn("T1", device=None, when="2026-04-01 10:00:00"), txn("T2", device="D9", when="2026-04-01 11:00:00"),
            txn("T3", device="D8", when="2026-04-02 11:00:00")]
    raw = txns(spark, rows)
    f = by_id(devices.new_device_flags(cur.current_transactions(raw), raw))
    assert f["T1"]["is_new_device"] and not f["T2"]["is_new_device"] and not f["T3"]["is_new_device"]


def test_two_first_uses_at_one_time_are_both_new(spark):
    rows = [txn("T1", device="D1", when="2026-04-01 10:00:00"), txn("T2", device="D1", when="2026-04-01 10:00:00"),
            txn("T3", device="D1", when="2026-04-01 11:00:00")]
    raw = txns(spark, rows)
    f = by_id(devices.new_device_flags(cur.current_transactions(raw), raw))
    assert f["T1"]["is_new_device"] and f["T2"]["is_new_device"] and not f["T3"]["is_new_device"]


def test_device_seen_at_unknown_merchant_counts_as_history(spark):
    rows = [txn("T1", merchant="M404", device="D1", when="2026-04-01 10:00:00"),
            txn("T2", device="D1", when="2026-04-01 11:00:00")]
    f = by_id(features_of(spark, rows))
    assert "T1" not in f
    assert f["T2"]["is_new_device"] is False


def test_queue_thresholds_and_exact_review(spark):
    rows = [txn("T1", score=69, decision="REVIEW"), txn("T2", score=70, decision="REVIEW"),
            txn("T3", score=95, decision="REVIEW"), txn("T4", score=99, decision="DECLINE"),
            txn("T5", score=80, decision=" REVIEW"), txn("T6", score=80, decision="review")]
    queued = {r["transaction_id"] for r in q.triage_queue(features_of(spark, rows)).collect()}
    assert queued == {"T2", "T3"}


def test_takeover_beats_geo_and_geo_beats_crypto(spark):
    holders = [cardholder("C1", spend="100.00"), cardholder("C2", spend="100.00"), cardholder("C3", spend="100.00")]
    rows = [review("T1", customer="C1", amount="2000.00", when="2026-04-01 03:00:00", ip_country="FR", device="N1"),
            review("T2", customer="C2", amount="2000.00", when="2026-04-01 12:00:00", ip_country="FR", device="N2"),
            review("T3", customer="C3", amount="2000.00", when="2026-04-01 12:00:00", ip_country="FR", device="N3",
                   mcc="6051")]
    d = decide_rows(spark, rows, holders)
    assert (d["T1"]["pattern_matched"], d["T1"]["confidence"]) == ("P-003", 95)
    assert (d["T2"]["pattern_matched"], d["T2"]["decision"], d["T2"]["confidence"]) == ("P-002", "AUTO_BLOCK", 90)
    assert d["T3"]["pattern_matched"] == "P-002"


def test_card_testing_rounds_to_whole_dollars(spark):
    base = [txn("A1", when="2026-04-01 10:00:00", device="K"), txn("A2", when="2026-04-01 10:01:00", device="K")]
    rows = base + [review("T1", amount="9.49", when="2026-04-01 10:02:00", device="NEW1")]
    rows2 = [txn("B1", customer="C2", when="2026-04-01 10:00:00", device="K"),
             txn("B2", customer="C2", when="2026-04-01 10:01:00", device="K"),
             review("T2", customer="C2", amount="9.50", when="2026-04-01 10:02:00", device="NEW2")]
    holders = [cardholder("C1"), cardholder("C2")]
    d = decide_rows(spark, rows + rows2, holders)
    assert d["T1"]["pattern_matched"] == "P-001" and d["T1"]["confidence"] == 92
    assert d["T2"]["pattern_matched"] == "NONE" and d["T2"]["confidence"] == 60
    signals = by_id(feat.fraud_signals(features_of(spark, rows + rows2, holders)))
    assert signals["T1"]["s_small_amt"] and signals["T2"]["s_small_amt"]


def test_latest_version_wins_and_resend_replaces(spark):
    rows = [txn("T1", amount="10.00", loaded=LOADED, source="a.csv"),
            txn("T1", amount="12.00", loaded=LOADED + dt.timedelta(days=1), source="b.csv"),
            txn("T2", amount="5.00"), txn("T2", amount="5.00")]
    current = by_id(cur.current_transactions(txns(spark, rows)))
    assert float(current["T1"]["amount_usd"]) == 12.0 and len(current) == 2
