"""Customers split by day for the feature windows give the same features as the
single-partition windows."""

import pytest

from fraudlane.operators import features as feat
from fraudlane.plans import oracle_triage as ot
from fraudlane.plans.common import Run
from fraudlane.testing import compare


@pytest.mark.parametrize("hot_rows", [1, 40])
def test_split_customers_match_reference_sql(spark, odd_dir, hot_rows):
    run = Run(spark, odd_dir, "hot_customers")
    df = feat.features_from_enriched(run.enriched, run.raw_txns, hot_rows=hot_rows)
    diffs = compare(df, odd_dir, ot.TXN_FEATURES_SQL)
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("hot_rows", [1, 40])
def test_split_account_event_proximity_matches_reference_sql(spark, odd_dir, hot_rows):
    from fraudlane.operators.account_events import account_event_proximity
    from fraudlane.operators.hot_customers import hot_customer_list
    from fraudlane.plans import oracle_playbooks as op
    run = Run(spark, odd_dir, "hot_events")
    hot = hot_customer_list(run.raw_txns, hot_rows)
    df = account_event_proximity(run.features, run.tables.account_events, hot)
    diffs = compare(df, odd_dir, op.ACCOUNT_EVENT_PROXIMITY_SQL)
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("hot_rows", [1, 40])
def test_split_first_foreign_use_matches_reference_sql(spark, odd_dir, hot_rows):
    from fraudlane.operators import playbook_signals as ps
    from fraudlane.operators.hot_customers import hot_customer_list
    from fraudlane.plans import oracle_playbooks as op
    from fraudlane.plans.common import PlaybookRun
    run = PlaybookRun(spark, odd_dir, "hot_geo")
    df = ps.geo_anomaly_signals(run.features_with_country, run.current_txns,
                                hot_customer_list(run.raw_txns, hot_rows))
    diffs = compare(df, odd_dir, op.GEO_ANOMALY_SIGNALS_SQL)
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("hot_rows", [1, 40])
def test_split_crypto_history_matches_reference_sql(spark, odd_dir, hot_rows):
    from fraudlane.operators import playbook_signals as ps
    from fraudlane.operators.hot_customers import hot_customer_list
    from fraudlane.plans import oracle_playbooks as op
    from fraudlane.plans.common import PlaybookRun
    run = PlaybookRun(spark, odd_dir, "hot_crypto")
    df = ps.crypto_scam_score(run.features, run.current_txns, run.cardholders, run.proximity,
                              hot_customer_list(run.raw_txns, hot_rows))
    diffs = compare(df, odd_dir, op.CRYPTO_SCAM_SCORE_SQL)
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("hot_rows", [1, 40])
def test_split_travel_evidence_matches_reference_sql(spark, odd_dir, hot_rows):
    from fraudlane.operators import playbook_signals as ps
    from fraudlane.operators.hot_customers import hot_customer_list
    from fraudlane.plans import oracle_playbooks as op
    from fraudlane.plans.common import PlaybookRun
    run = PlaybookRun(spark, odd_dir, "hot_travel")
    df = ps.travel_evidence(run.features_with_country, run.current_with_country, run.tables.flight_bookings,
                            hot_customer_list(run.raw_txns, hot_rows))
    diffs = compare(df, odd_dir, op.TRAVEL_EVIDENCE_SQL)
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("hot_rows", [1, 40])
def test_split_scam_followups_match_reference_sql(spark, small_dir, hot_rows):
    import os

    from fraudlane.operators import playbook_signals as ps
    from fraudlane.operators.hot_customers import hot_customer_list
    from fraudlane.plans import oracle_playbooks as op
    from fraudlane.plans.common import PlaybookRun
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    run = PlaybookRun(spark, folder, "hot_scam")
    df = ps.scam_flag_followups(run.decisions, run.current_txns, hot_customer_list(run.raw_txns, hot_rows))
    diffs = compare(df, folder, op.SCAM_FLAG_FOLLOWUPS_SQL)
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("hot_rows", [1, 40])
def test_split_established_travel_matches_reference_sql(spark, odd_dir, hot_rows):
    from fraudlane.operators import playbook_signals as ps
    from fraudlane.operators.hot_customers import hot_customer_list
    from fraudlane.plans import oracle_playbooks as op
    from fraudlane.plans.common import PlaybookRun
    run = PlaybookRun(spark, odd_dir, "hot_suppression")
    df = ps.traveler_suppression(run.features_with_country, run.current_txns, run.travel, run.watch,
                                 hot_customer_list(run.raw_txns, hot_rows))
    diffs = compare(df, odd_dir, op.TRAVELER_SUPPRESSION_SQL)
    assert not diffs, "\n".join(diffs)


def test_established_count_expires_after_365_days(spark):
    from pyspark.sql import functions as F

    from fraudlane.operators import playbook_signals as ps
    day = 24 * 3600 * 1_000_000
    rows = [("C1", f"T{i}", i * 40 * day, 1 if i % 3 else 0) for i in range(30)]
    rows += [("C1", "TT", 5 * 40 * day, 1)]
    base = spark.createDataFrame(rows, "customer_id string, transaction_id string, _us long, _foreign int")
    hot = F.broadcast(spark.createDataFrame([("C1",)], "customer_id string"))
    split = {r["transaction_id"]: r["_foreign_before"] for r in ps.established_counts(base, hot).collect()}
    frame = {r["transaction_id"]: r["_foreign_before"] for r in ps.established_counts(base, None).collect()}
    assert split == frame and max(frame.values()) < 12
