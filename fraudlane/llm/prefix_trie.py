"""Trie of the prefixes that conversations share, with what caching each prefix would save.

Every conversation is a row of turn keys.  Equal rows are merged first, then the distinct rows
are dealt to shards by range, so a common first turn is split by the turns after it.  A shard
pads its rows to a matrix and sorts it; where a column or one before it changes from row to row,
a node starts, and sums between the starts describe all nodes of a depth at once.  Only the
nodes above a shard's first and last row can reach into other shards.  They are few, twice the
depth for each shard, and are put together at the end.
"""

from __future__ import annotations

import hashlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import byte_hashing as bh
from .staging import Staging, small_side

# Turns that a shard holds at once, about.
SHARD_TURNS = 1_000_000
# Columns of a matrix; longer conversations continue in a further matrix of their own.
WIDTH = 64
# Conversation ids are joined to text in ranges of so many.
ID_RANGE = 8192
PAD = np.iinfo(np.int64).min
NOTHING = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
PART = f"{NODE}, key long, parent_key long, n_chars long"


def turn_keys(turns: DataFrame) -> DataFrame:
    """``conv_id, position, turn_key, n_chars``: turns as 64-bit hashes of role and text.  A null
    role or text counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "position", F.greatest(F.xxhash64(role, text), F.lit(int(PAD) + 1)).alias("turn_key"),
                        F.length(text).cast("long").alias("n_chars"))


def distinct_sequences(keys: DataFrame) -> DataFrame:
    """``keys, n_chars, n_convs, conv_id, ends_sha256`` of every distinct sequence of turns: how
    many conversations are equal to it, the smallest one and the hash of all of their ids.

    The ids of a common sequence are joined in short ranges first; the rows that meet in one
    task are these ranges, and the hash takes them one after the other."""
    turn = F.when(F.col("turn_key").isNotNull(), F.struct("position", "turn_key", "n_chars"))
    rows = keys.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    rows = (rows.select("conv_id", F.col("turns.turn_key").alias("keys"), F.col("turns.n_chars").alias("n_chars"),
                        F.floor(F.col("conv_id") / ID_RANGE).alias("id_range"))
            .groupBy("keys", "id_range").agg(F.first("n_chars").alias("n_chars"), F.count("conv_id").alias("n_convs"),
                                             F.min("conv_id").alias("conv_id"), ids.alias("ids")))

    def hashed(batches):
        row, digest = None, None
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if row and row["keys"] == r["keys"]:
                    row["n_convs"] += r["n_convs"]
                    digest.update(b"," + r["ids"].encode())
                    continue
                if row:
                    done.append(row | {"ends_sha256": digest.hexdigest()})
                row, digest = r, hashlib.sha256(r["ids"].encode())
            yield _batch(done)
        if row:
            yield _batch([row | {"ends_sha256": digest.hexdigest()}])

    return (rows.repartition("keys").sortWithinPartitions("keys", "id_range")
            .mapInArrow(hashed, "keys array<long>, n_chars array<long>, n_convs long, conv_id long, ends_sha256 string"))


def _batch(rows: list[dict]) -> pa.RecordBatch:
    many = pa.list_(pa.int64())
    return pa.RecordBatch.from_pylist(rows, pa.schema([("keys", many), ("n_chars", many), ("n_convs", pa.int64()),
                                                       ("conv_id", pa.int64()), ("ends_sha256", pa.string())]))


def _outermost(values: np.ndarray, offsets: np.ndarray, best) -> int:
    """The first (``best=np.min``) or last (``np.max``) row in the order of sequences."""
    live, depth = np.arange(len(offsets) - 1), 0
    while len(live) > 1:
        more = offsets[live] + depth < offsets[live + 1]
        turn = np.full(len(live), PAD)
        turn[more] = values[offsets[live[more]] + depth]
        if not more.any():
            break
        live, depth = live[turn == best(turn)], depth + 1
    return int(live[0])


def _path_keys(turns: np.ndarray) -> np.ndarray:
    """A key for every prefix, the empty one included; equal prefixes have equal keys."""
    keys = np.zeros(len(turns) + 1, dtype=np.uint64)
    for k, turn in enumerate(turns.astype(np.uint64)):
        keys[k + 1:k + 2] = bh.mixed(keys[k:k + 1] * np.uint64(bh.BASE) + turn + np.uint64(1))
    return keys.view(np.int64)


def levels(values: np.ndarray, offsets: np.ndarray, n_chars: np.ndarray, n_convs: np.ndarray, conv_id: np.ndarray) -> list[dict]:
    """The nodes of distinct sequences by depth, root first: ``n, low, parent, chars, end`` and
    ``outer``, the row at the edge of the shard that runs through a node, or -1.  ``parent`` counts
    within the depth above; ``end`` is the row that ends at a node, or -1."""
    length = np.diff(offsets)
    node = np.zeros(len(length), dtype=np.int64)
    edges = [_outermost(values, offsets, np.min), _outermost(values, offsets, np.max)]

    def level(rows, starts, parent, chars, depth):
        end, outer = np.full(len(starts), -1), np.full(len(starts), -1)
        stop = rows[length[rows] == depth]
        end[node[stop]] = stop
        for row in edges:
            if length[row] >= depth:
                outer[node[row]] = row
        return {"n": np.add.reduceat(n_convs[rows], starts), "low": np.minimum.reduceat(conv_id[rows], starts),
                "parent": parent, "chars": chars, "end": end, "outer": outer}

    found = [level(np.arange(len(length)), np.array([0]), np.array([-1]), np.array([0]), 0)]
    for depth in range(0, int(length.max()), WIDTH):
        live = np.flatnonzero(length > depth)
        width = np.minimum(length[live] - depth, WIDTH)
        matrix = np.full((len(live), int(width.max())), PAD)
        matrix[np.arange(matrix.shape[1]) < width[:, None]] = values[bh.ranges(offsets[live] + depth, width)]
        order = np.lexsort([*matrix.T[::-1], node[live]])
        live, matrix = live[order], matrix[order]
        new = np.append(True, node[live[1:]] != node[live[:-1]])
        for j, column in enumerate(matrix.T, depth):
            new[1:] |= column[1:] != column[:-1]
            here = length[live] > j
            rows, first = live[here], new[here]
            starts = np.flatnonzero(first)
            parent = node[rows[starts]]
            node[rows] = np.cumsum(first) - 1
            found.append(level(rows, starts, parent, n_chars[offsets[rows[starts]] + j], j + 1))
    return found


def _shard_nodes(batches):
    """The nodes of one shard; those at its edges, with a key, hold only this shard's part."""
    batches = list(batches)
    if not sum(map(len, batches)):
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    flat = lambda name: pa.compute.list_flatten(table[name]).combine_chunks().to_numpy(zero_copy_only=False).astype(np.int64)
    column = lambda name: table[name].to_numpy().astype(np.int64)
    values, length = flat("keys"), pa.compute.list_value_length(table["keys"]).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    found = levels(values, offsets, flat("n_chars"), column("n_convs"), column("conv_id"))
    hashes = pa.chunked_array([*table["ends_sha256"].chunks, pa.array([NOTHING])]).combine_chunks()
    paths = {int(row): _path_keys(values[offsets[row]:offsets[row + 1]]) for x in found[:1] + found for row in np.unique(x["outer"]) if row >= 0}
    below = None
    for depth in range(len(found) - 1, -1, -1):
        x = found[depth]
        inner, size = x["outer"] < 0, len(x["n"])
        own = np.where(inner, (x["n"] - 1) * x["chars"], 0)
        if below is None:
            kids, leaves, saved = np.zeros(size, np.int64), inner.astype(np.int64), own
        else:
            parent, closed, its_leaves, its_saved = below
            add = lambda v: _sums(parent, v, size)
            kids = add(closed.astype(np.int64))
            leaves = add(its_leaves) + (inner & (kids == 0))
            saved = add(its_saved) + own
        below = x["parent"], inner, leaves * inner, saved * inner  # edges pass theirs on when all parts are known
        key = lambda at, rows: pa.array([None if r < 0 or at < 0 else int(paths[int(r)][at]) for r in rows], pa.int64())
        above = found[depth - 1] if depth else None
        outer_above = above["outer"][x["parent"]] if depth else np.full(size, -1)
        low_above = pa.array(above["low"][x["parent"]], mask=outer_above >= 0) if depth else pa.nulls(size, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(x["low"]), pa.array(np.full(size, depth)), low_above, pa.array(x["n"]), pa.array(kids), pa.array(leaves), pa.array(saved),
             hashes.take(pa.array(np.where(x["end"] < 0, len(table), x["end"]))), key(depth, x["outer"]), key(depth - 1, outer_above),
             pa.array(x["chars"])], [c.split()[0] for c in PART.split(", ")])


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, dtype=np.int64)
    np.add.at(out, index, values)
    return out


def _joined_edges(batches):
    """The nodes at the edges of the shards, from the sums of their parts."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    if not rows:
        return
    nodes = {r["key"]: r for r in sorted(rows, key=lambda r: -r["depth"])}
    for r in nodes.values():
        r["n_leaves"] += r["n_children"] == 0
        r["saved_tokens"] += (r["n_convs"] - 1) * r["n_chars"]
        if r["depth"]:
            above = nodes[r["parent_key"]]
            r["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
        else:
            r["parent_conv_id"] = None
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [c.split() for c in f"{NODE}, key long".split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array([r[name] for r in nodes.values()], kinds[kind]) for name, kind in fields],
                                     [name for name, _ in fields])


def prefix_nodes(keys: DataFrame) -> DataFrame:
    """One row for every distinct prefix of the conversations in ``conv_id, position, turn_key,
    n_chars`` (see ``turn_keys``), the empty prefix included.

    ``conv_id`` is the smallest conversation that starts with the prefix, ``n_convs`` their number,
    ``parent_conv_id`` that of the prefix without its last turn, ``n_children`` the prefixes one
    turn longer, ``n_leaves`` the longest ones below, ``saved_tokens`` the characters that need not
    be read again when every prefix below and including this one is read once, and ``ends_sha256``
    the hash of the ids of conversations that end here, ascending and comma-joined.

    A row with a null ``turn_key`` adds no turn; a conversation of such rows only is empty and ends
    at the root.  Turns of equal position are ordered by key.  Without conversations there are no
    nodes.  Rows without a ``conv_id`` are left out, other columns ignored."""
    stage = Staging(keys.sparkSession, "prefix-trie")
    known = keys.filter(F.col("conv_id").isNotNull())
    rows = stage.keep(distinct_sequences(known), "sequences")
    turns = rows.agg(F.sum(F.size("keys") + 1)).first()[0] or 0
    shards = max(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(turns / SHARD_TURNS))
    parts = stage.keep(rows.repartitionByRange(shards, "keys").mapInArrow(_shard_nodes, PART), "parts")
    total = lambda name: F.sum(name).alias(name)
    edges = (parts.filter(F.col("key").isNotNull()).groupBy("key")
             .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
                  F.first("n_chars").alias("n_chars"), total("n_convs"), total("n_children"), total("n_leaves"), total("saved_tokens"),
                  F.coalesce(F.max(F.when(F.col("ends_sha256") != NOTHING, F.col("ends_sha256"))), F.lit(NOTHING)).alias("ends_sha256")))
    edges = stage.keep(edges.coalesce(1).mapInArrow(_joined_edges, f"{NODE}, key long"), "edges")
    columns = [c.split()[0] for c in NODE.split(", ")]
    inner = parts.filter(F.col("key").isNull())
    tops = small_side(edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above")))
    under_edge = (inner.filter(F.col("parent_key").isNotNull()).join(tops, "parent_key")
                  .withColumn("parent_conv_id", F.col("_above")))
    return (inner.filter(F.col("parent_key").isNull()).select(columns)
            .unionByName(under_edge.select(columns)).unionByName(edges.select(columns)))
