"""Shared plumbing for the query jobs: table access, derived frames and stored tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import current as cur
from ..operators import features as feat
from ..operators import queue as q
from ..operators import rules
from ..session import new_workspace
from ..sources.tables import Tables


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which also cuts the lineage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class Run:
    """Derived frames of one job run over one data folder, each built at most once.

    The feature table is the costly step (two shuffles of the whole history), so jobs
    that need it write it once to the run's workspace and read it back.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.job = job

    @cached_property
    def workspace(self) -> str:
        return new_workspace(self.spark, self.job)

    def path(self, name: str) -> str:
        return f"{self.workspace}/{name}"

    @cached_property
    def raw_txns(self) -> DataFrame:
        return self.tables.card_transactions

    # Jobs that read the current transactions both directly and through the features
    # write them once, so the version-resolving shuffle runs once per job.
    materialize_current = False

    @cached_property
    def current_txns(self) -> DataFrame:
        df = cur.current_transactions(self.raw_txns)
        if self.materialize_current:
            df = write_table(df, self.path("current_transactions"))
        return df

    @cached_property
    def cardholders(self) -> DataFrame:
        return cur.current_cardholders(self.tables.cardholders)

    @cached_property
    def merchants(self) -> DataFrame:
        return cur.current_merchants(self.tables.merchants)

    @cached_property
    def enriched(self) -> DataFrame:
        return feat.enriched_transactions(self.current_txns, self.cardholders, self.merchants)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, written to the workspace and read back."""
        df = feat.features_from_enriched(self.enriched, self.raw_txns)
        return write_table(df, self.path("txn_features"))

    @cached_property
    def queue(self) -> DataFrame:
        return write_table(q.triage_queue(self.features), self.path("triage_queue"))

    @cached_property
    def decisions(self) -> DataFrame:
        """Ladder decisions with justification, amount and time of each queue row."""
        return rules.decide_with_justification(
            self.queue, keep=("amount_usd", "transaction_ts"))


class PlaybookRun(Run):
    """A run that also needs merchant countries, travel, watch-list and event signals."""

    materialize_current = True

    @cached_property
    def current_with_country(self) -> DataFrame:
        from ..operators.playbook_signals import with_merchant_country
        return with_merchant_country(self.current_txns, self.merchants)

    @cached_property
    def features_with_country(self) -> DataFrame:
        from ..operators.playbook_signals import with_merchant_country
        return with_merchant_country(self.features, self.merchants)

    @cached_property
    def travel(self) -> DataFrame:
        from ..operators.hot_customers import hot_customer_list
        from ..operators.playbook_signals import travel_evidence
        return travel_evidence(self.features_with_country, self.current_with_country,
                               self.tables.flight_bookings, hot_customer_list(self.raw_txns))

    @cached_property
    def watch(self) -> DataFrame:
        from ..operators.watchlist import watchlist_flags
        return watchlist_flags(self.current_txns, self.tables.ip_ranges,
                               self.tables.compromised_merchants)

    @cached_property
    def proximity(self) -> DataFrame:
        from ..operators.account_events import account_event_proximity
        from ..operators.hot_customers import hot_customer_list
        return account_event_proximity(self.features, self.tables.account_events,
                                       hot_customer_list(self.raw_txns))

    @cached_property
    def suppression(self) -> DataFrame:
        from ..operators.hot_customers import hot_customer_list
        from ..operators.playbook_signals import traveler_suppression
        return traveler_suppression(self.features_with_country, self.current_txns,
                                    self.travel, self.watch, hot_customer_list(self.raw_txns))

    @cached_property
    def contract(self) -> DataFrame:
        from ..operators.responses import decision_contract_check
        return decision_contract_check(self.tables.agent_responses)

    @cached_property
    def truth(self) -> DataFrame:
        from ..operators.evaluation import label_current
        return label_current(self.tables.fraud_labels)
