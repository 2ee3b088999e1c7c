"""Watch-list matching (proxy ranges, breached merchants) and identity-link clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import flag
from ..functions.network import ipv4_to_long
from ..functions.timecols import DAY, micros, utc_wall_clock
from .components import connected_components

# Ranges are matched through the /16 blocks they cover: each range is expanded to its
# blocks (a /8 gives 256 rows) and joined on the block of the address, then filtered
# by the exact bounds, so no transaction is compared with every range.
BLOCK_SHIFT = 65536
COMPROMISED_SPAN = 90 * DAY
# A fixed reference list is broadcast only when it is at most this many rows; a larger
# list falls back to a shuffled equi-join on the block.
MAX_BROADCAST_ROWS = 200_000
# Device ids that stand for a system, not a handset.
SYSTEM_DEVICES = ("SYSTEM",)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def range_blocks(ip_ranges: DataFrame) -> DataFrame:
    r = ip_ranges.select(
        "range_kind", ipv4_to_long(F.col("first_ip")).alias("_lo"),
        ipv4_to_long(F.col("last_ip")).alias("_hi"),
        utc_wall_clock("listed_at").alias("_listed"),
        utc_wall_clock("delisted_at").alias("_delisted"))
    r = r.filter(F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & (F.col("_lo") <= F.col("_hi")))
    blocks = F.sequence(F.floor(F.col("_lo") / BLOCK_SHIFT), F.floor(F.col("_hi") / BLOCK_SHIFT))
    return r.withColumn("_block", F.explode(blocks))


def proxy_matches(txns: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """``transaction_id, proxy_ip, proxy_kind`` from ranges listed at the time.

    ``txns`` should be partitioned by transaction id (the current-version resolution
    leaves it so); the broadcast join keeps that partitioning and the per-id
    aggregation then needs no further exchange."""
    t = txns.select("transaction_id", "transaction_ts",
                    ipv4_to_long(F.col("ip_address")).alias("_ip"))
    t = t.withColumn("_block", F.floor(F.col("_ip") / BLOCK_SHIFT))
    blocks = bounded_broadcast(range_blocks(ip_ranges))
    cond = ((t["_block"] == blocks["_block"]) & (t["_ip"] >= blocks["_lo"]) & (t["_ip"] <= blocks["_hi"])
            & (blocks["_listed"] <= t["transaction_ts"])
            & (blocks["_delisted"].isNull() | (blocks["_delisted"] > t["transaction_ts"])))
    j = t.join(blocks, cond, "left")
    return (j.groupBy("transaction_id")
             .agg(F.min("range_kind").alias("proxy_kind"))
             .withColumn("proxy_ip", F.col("proxy_kind").isNotNull())
             .select("transaction_id", "proxy_ip", "proxy_kind"))


def compromised_use(current: DataFrame, compromised: DataFrame) -> DataFrame:
    """Whether the customer used a breached merchant, during its window, in the 90 days
    up to and including each transaction."""
    c = bounded_broadcast(compromised.select("merchant_id", "compromised_from", "compromised_to"))
    t = current.select("transaction_id", "customer_id", "merchant_id", "transaction_ts")
    cond = ((t["merchant_id"] == c["merchant_id"]) & (c["compromised_from"] <= t["transaction_ts"])
            & (c["compromised_to"].isNull() | (c["compromised_to"] >= t["transaction_ts"])))
    hit = (t.join(c, cond, "left")
            .groupBy("transaction_id", "customer_id", "transaction_ts")
            .agg(F.max(F.col("compromised_from").isNotNull().cast("int")).alias("_hit")))
    timed = hit.filter(F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull())
    timed = timed.withColumn("_us", micros("transaction_ts"))
    # The latest use so far is a running maximum, which costs one pass over the history.
    so_far = Window.partitionBy("customer_id").orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.when(F.col("_hit") == 1, F.col("_us"))).over(so_far)
    used = timed.select("transaction_id", flag(latest >= F.col("_us") - COMPROMISED_SPAN).alias("compromised_use_90d"))
    rest = (hit.filter(F.col("customer_id").isNull() | F.col("transaction_ts").isNull())
               .select("transaction_id", F.lit(False).alias("compromised_use_90d")))
    return used.unionByName(rest)


def watchlist_flags(current: DataFrame, ip_ranges: DataFrame, compromised: DataFrame) -> DataFrame:
    proxy = proxy_matches(current, ip_ranges)
    comp = compromised_use(current, compromised)
    return (proxy.join(comp, "transaction_id")
                 .select("transaction_id", flag(F.col("proxy_ip")).alias("proxy_ip"),
                         "proxy_kind", "compromised_use_90d"))


def link_edges(current: DataFrame, proxy: DataFrame) -> DataFrame:
    """Star edges (hub, customer) linking customers that share a device or a valid,
    non-proxy IPv4 address; the hub of a key is its least customer id, so a key shared
    by n customers gives n edges, not n squared."""
    base = current.filter(F.col("customer_id").isNotNull()).select(
        "transaction_id", "customer_id", "device_id", "ip_address")
    dev = (base.filter(F.col("device_id").isNotNull() & ~F.col("device_id").isin(*SYSTEM_DEVICES))
               .select("customer_id", F.concat(F.lit("d:"), F.col("device_id")).alias("_key")))
    ip = (base.join(proxy.select("transaction_id", "proxy_ip"), "transaction_id", "left")
              .withColumn("_ip", ipv4_to_long(F.col("ip_address")))
              .filter(F.col("_ip").isNotNull() & ~flag(F.col("proxy_ip")))
              .select("customer_id", F.concat(F.lit("i:"), F.col("_ip").cast("string")).alias("_key")))
    members = dev.unionByName(ip).distinct()
    hubs = members.groupBy("_key").agg(F.min("customer_id").alias("hub"))
    return (members.join(hubs, "_key")
                   .select("hub", F.col("customer_id").alias("node"))
                   .filter(F.col("hub") != F.col("node"))
                   .distinct())


def identity_link_clusters(current: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    # The four columns the links need are materialised once: proxy matching and both
    # kinds of edges read them, and the loop below must not replay the version
    # resolution of the whole history at every round.
    slim = current.select("transaction_id", "customer_id", "device_id", "ip_address",
                          "transaction_ts").checkpoint()
    proxy = proxy_matches(slim, ip_ranges)
    comps = connected_components(link_edges(slim, proxy), "hub", "node")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    sized = comps.join(sizes, "component")
    return sized.filter(F.col("cluster_size") >= 2).select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))
