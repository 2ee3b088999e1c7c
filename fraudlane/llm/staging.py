"""Intermediate tables and join helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_workspace

# An id list of at most this many rows (8 bytes each) may be sent to every executor.
MAX_BROADCAST_IDS = 200_000


class Staging:
    """Writes intermediate tables as Parquet below the shared checkpoint folder, so later
    steps read them instead of repeating the work and a lost executor loses none."""

    def __init__(self, spark, job: str):
        self.root = new_workspace(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def skew_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join in which adaptive execution can split a hot key of the left side.

    Spark splits skewed partitions only when both sides were shuffled for the join, which
    is not so when one side was just aggregated by the same keys.  A second key derived
    from the first ones makes it shuffle both."""
    cell = F.pmod(F.hash(*keys), F.lit(64)).alias("_cell")
    return left.select("*", cell).join(right.select("*", cell), [*keys, "_cell"], how).drop("_cell")


def small_side(df: DataFrame, most: int = MAX_BROADCAST_IDS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``most`` rows, else as it is."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def without_ids(documents: DataFrame, ids: DataFrame, job: str) -> DataFrame:
    """``documents`` without the rows whose ``doc_id`` is in ``ids``; null ids are kept."""
    gone = Staging(documents.sparkSession, job).keep(ids.select("doc_id").distinct(), "dropped")
    return documents.join(small_side(gone), "doc_id", "left_anti").select(documents.columns)
