"""The feature windows take the wide rows as the cardholder join leaves them."""

from fraudlane.operators import features as feat
from fraudlane.sources.tables import Tables


def test_windows_add_no_exchange_after_the_profile_joins(spark, small_dir):
    setting, t = "spark.sql.autoBroadcastJoinThreshold", Tables(spark, small_dir)
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)  # as for profile tables too large to broadcast
    try:
        plan = feat.txn_features(t.card_transactions, t.cardholders, t.merchants)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    windows, joins = plan.split("- Union", 1)
    assert "Exchange" not in windows and "Window" in windows and "SortMergeJoin" in joins
