"""Jobs of the fraud-playbook signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as hist
from ..operators import playbook_signals as ps
from ..operators import velocity as vel
from ..operators import watchlist as wl
from ..operators import search
from .common import PlaybookRun


def velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 15-minute, hourly and daily counts per customer."""
    from ..operators.hot_customers import hot_customer_list
    run = PlaybookRun(spark, data_dir, "velocity_windows")
    return vel.velocity_windows(run.current_txns, hot_customer_list(run.raw_txns))


def bust_out_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large charges right after a burst of micro charges."""
    from ..operators.hot_customers import hot_customer_list
    run = PlaybookRun(spark, data_dir, "bust_out")
    return vel.bust_out_detection(run.current_txns, hot_customer_list(run.raw_txns))


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer sessions split by 30-minute gaps."""
    from ..operators.hot_customers import hot_customer_list
    run = PlaybookRun(spark, data_dir, "session_clusters")
    return vel.session_clusters(run.current_txns, hot=hot_customer_list(run.raw_txns))


def amount_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of each charge against the customer's earlier amounts."""
    from ..operators.hot_customers import hot_customer_list
    run = PlaybookRun(spark, data_dir, "amount_deviation")
    return vel.amount_deviation(run.current_txns, hot_customer_list(run.raw_txns))


def card_testing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-testing playbook signals per enriched transaction."""
    run = PlaybookRun(spark, data_dir, "card_testing_signals")
    return ps.card_testing_signals(ps.with_merchant_country(run.enriched, run.merchants))


def geo_anomaly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geographic-anomaly playbook signals per feature row."""
    from ..operators.hot_customers import hot_customer_list
    run = PlaybookRun(spark, data_dir, "geo_anomaly_signals")
    return ps.geo_anomaly_signals(run.features_with_country, run.current_txns,
                                  hot_customer_list(run.raw_txns))


def takeover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-takeover signals per feature row."""
    return ps.takeover_signals(PlaybookRun(spark, data_dir, "takeover_signals").features)


def travel_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corroborating airline, hotel and ride evidence per feature row."""
    return PlaybookRun(spark, data_dir, "travel_evidence").travel


def account_event_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential changes, inbound funds and device enrolment near each transaction."""
    return PlaybookRun(spark, data_dir, "account_event_proximity").proximity


def crypto_scam_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scam-victim score of crypto and money-transfer charges."""
    from ..operators.hot_customers import hot_customer_list
    run = PlaybookRun(spark, data_dir, "crypto_scam_score")
    return ps.crypto_scam_score(run.features, run.current_txns, run.cardholders, run.proximity,
                                hot_customer_list(run.raw_txns))


def scam_flag_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crypto transactions within 90 days after a scam flag."""
    from ..operators.hot_customers import hot_customer_list
    run = PlaybookRun(spark, data_dir, "scam_flag_followups")
    return ps.scam_flag_followups(run.decisions, run.current_txns, hot_customer_list(run.raw_txns))


def watchlist_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy-range and breached-merchant flags per current transaction."""
    return PlaybookRun(spark, data_dir, "watchlist_flags").watch


def traveler_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent-traveler criteria and outcome per geographic alert."""
    return PlaybookRun(spark, data_dir, "traveler_suppression").suppression


def triage_with_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ladder with P-005 fed by travel evidence."""
    run = PlaybookRun(spark, data_dir, "triage_with_suppression")
    return ps.triage_with_suppression(run.queue, run.suppression)


def identity_link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked by shared devices or addresses, as connected clusters."""
    run = PlaybookRun(spark, data_dir, "identity_link_clusters")
    return wl.identity_link_clusters(run.current_txns, run.tables.ip_ranges)


def customer_history_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each queued alert's previous 30 days of activity."""
    run = PlaybookRun(spark, data_dir, "customer_history_30d")
    return hist.customer_history_30d(run.queue, run.current_txns)


def merchant_review_candidates(spark: SparkSession, data_dir: str, seen=()) -> DataFrame:
    """Queued merchants needing a reputation check."""
    run = PlaybookRun(spark, data_dir, "merchant_review_candidates")
    return hist.merchant_review_candidates(run.queue, run.features, seen)


def similar_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest past cases of the matched pattern's type."""
    run = PlaybookRun(spark, data_dir, "similar_cases")
    return hist.similar_cases(run.decisions, run.tables.fraud_cases)


def alert_context_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision, profile, history, nearest case and playbooks per queued alert."""
    run = PlaybookRun(spark, data_dir, "alert_context_bundle")
    history = hist.customer_history_30d(run.queue, run.current_txns)
    similar = hist.similar_cases(run.decisions, run.tables.fraud_cases)
    return hist.alert_context_bundle(run.queue, run.decisions, run.cardholders, history,
                                     similar, run.tables.playbooks)


def playbook_search(spark: SparkSession, data_dir: str, queries: DataFrame | None = None) -> DataFrame:
    """TF-IDF ranking of playbooks for keyword queries (top three each)."""
    run = PlaybookRun(spark, data_dir, "playbook_search")
    q = queries if queries is not None else search.default_queries(spark)
    return search.playbook_search(run.tables.playbooks, q)


def _model_inputs(run: PlaybookRun):
    from ..operators import model
    velocity = vel.velocity_windows(run.current_txns)
    return model.model_inputs(run.features, velocity, run.watch, run.proximity)


def fraud_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on labelled rows before the cut date and save it; returns
    the training summary (rows, frauds, in-time and out-of-time AUC) and the feature
    importances."""
    from pyspark.sql import functions as F
    from ..operators import model
    run = PlaybookRun(spark, data_dir, "fraud_model_train")
    inputs = _model_inputs(run).checkpoint()
    train_rows, later = model.split_by_time(model.labelled(inputs, run.truth))
    fitted = model.train(train_rows)
    fitted.write().overwrite().save(run.path("fraud_model"))
    importances = fitted.stages[-1].featureImportances.toArray().tolist()
    stats = [("training_rows", float(train_rows.count())),
             ("training_frauds", float(train_rows.filter(F.col("label") == 1.0).count())),
             ("training_auc", model.auc(model.score(fitted, train_rows), run.truth) or float("nan")),
             ("holdout_auc", model.auc(model.score(fitted, later), run.truth) or float("nan"))]
    stats += [(f"importance:{c}", float(v)) for c, v in zip(model.MODEL_COLUMNS, importances)]
    return spark.createDataFrame(stats, "metric string, value double")


def fraud_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row on or after the cut date with a model trained only on
    labelled rows before it."""
    from ..operators import model
    run = PlaybookRun(spark, data_dir, "fraud_model_score")
    inputs = _model_inputs(run).checkpoint()
    train_rows, _ = model.split_by_time(model.labelled(inputs, run.truth))
    _, later = model.split_by_time(inputs)
    return model.score(model.train(train_rows), later)


def playbook_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up steps of each matched decision, naming the charges they act on."""
    from ..operators import followups
    run = PlaybookRun(spark, data_dir, "playbook_actions")
    return followups.playbook_actions(run.decisions, run.current_txns, run.tables.playbooks,
                                      run.tables.playbook_steps)
