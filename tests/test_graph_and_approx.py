"""Connected clusters against union-find, nearest cases against brute force, and the
approximate queries against exact answers on the small data folder."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fraudlane.operators import volume, watchlist
from fraudlane.operators.components import connected_components
from fraudlane.operators.current import current_transactions
from fraudlane.sources.tables import Tables


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "e"), ("g", "h"), ("h", "a"), ("x", "y")]
    df = spark.createDataFrame(edges, "hub string, node string")
    got = {r["node"]: r["component"] for r in connected_components(df, "hub", "node").collect()}
    assert got == union_find(edges)


def test_long_chain_is_one_component(spark):
    order = [(37 * i) % 200 for i in range(200)]
    df = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = connected_components(df).collect()
    assert len(got) == 200 and {r["component"] for r in got} == {0}


def test_identity_clusters_skip_system_devices(spark):
    from .builders import txn, txns
    rows = [txn("T1", customer="C1", device="SYSTEM", ip="N/A"), txn("T2", customer="C2", device="SYSTEM", ip="N/A"),
            txn("T3", customer="C3", device="D7", ip="N/A"), txn("T4", customer="C4", device="D7", ip="N/A"),
            txn("T5", customer="C5", device="D8", ip="10.1.1.1"), txn("T6", customer="C6", device="D9", ip=" 10.1.1.1 ")]
    ranges = spark.createDataFrame([], "cidr string, first_ip string, last_ip string, range_kind string, "
                                       "provider string, listed_at timestamp, delisted_at timestamp")
    out = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in watchlist.identity_link_clusters(txns(spark, rows), ranges).collect()}
    assert out == {"C3": ("C3", 2), "C4": ("C3", 2), "C5": ("C5", 2), "C6": ("C5", 2)}


def test_approximate_queries_within_bounds(spark, small_dir):
    cur = current_transactions(Tables(spark, small_dir).card_transactions)
    exact = (cur.filter(F.col("merchant_id").isNotNull() & F.col("transaction_ts").isNotNull()
                        & F.col("device_id").isNotNull())
                .groupBy("merchant_id", F.to_date("transaction_ts").alias("txn_date"))
                .agg(F.countDistinct("device_id").alias("n")))
    approx = volume.approx_distinct_devices(cur).join(exact, ["merchant_id", "txn_date"])
    assert approx.filter(F.abs(F.col("approx_devices") - F.col("n")) > 0.1 * F.col("n")).count() == 0
    share = volume.approx_heavy_merchants(cur).collect()
    total = cur.filter(F.col("merchant_id").isNotNull()).count()
    counts = {r["merchant_id"]: r["count"] for r in
              cur.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id").count().collect()}
    reported = {r["merchant_id"] for r in share}
    assert reported == {m for m, c in counts.items() if c / total >= 0.01}
    rows = cur.filter(F.col("mcc_code").isNotNull() & (F.col("amount_usd") > 0)).select(
        "mcc_code", F.col("amount_usd").cast("double").alias("a")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["mcc_code"], []).append(r["a"])
    for r in volume.approx_amount_quantiles(cur).collect():
        vals = groups[r["mcc_code"]]
        n = len(vals)
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = sum(1 for v in vals if v <= r[col])
            assert abs(rank - qv * n) <= max(0.01 * n, 1) + 1e-9
