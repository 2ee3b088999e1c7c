"""Set-similarity join of documents on their word shingles, by vertical partitioning.

All shingles stand in one global order, the frequent ones last.  The order is cut into
fragments.  Every document's ordered set is cut at the same places, each fragment counts
the shingles that a pair shares in it, and the sum over the fragments is the size of the
pair's intersection.

The first fragment of a document is its prefix: two sets of the wanted similarity must
share a shingle there.  Only prefixes are shuffled by shingle, and the count of shared
prefix shingles bounds the whole intersection, which discards nearly all chance pairs
before the other fragments are read.

Groups of copies are never expanded into pairs.  Equal sets form one node.  Nodes whose least
prefix shingles agree under several hashes are probably similar: each is compared with one of
them, and with others again as long as that links many.  Nodes that turn out linked need no
comparison among themselves, so the comparisons grow with the size of a group of near copies,
not with its square.
Then all pairs that still lie in different components and pass the bounds are compared, so no
link between components is lost.  The second bound comes from sketches: bitmaps with the
parity of the shingles that fall on each bit.  Two sets differ in at least as many shingles
as their sketches differ in bits.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from . import byte_hashing as bh
from .staging import Staging, skew_join, small_side, without_ids

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
FRAGMENTS = 8
# Frequent shingles: seen in at least this many texts of one batch.  At most MAX_FREQUENT
# of them, the most frequent, are ordered last.  Their choice affects speed only.
BATCH_FREQUENT = 4
MAX_FREQUENT = 500_000
TOKEN_BITS = 62
# Nodes meet under this many pairs of hashes at once, until a round finds fewer than FEW_LINKS links.
MEETINGS = 4
FEW_LINKS = 100
# Sketches of 512 bits tell sets of up to about 750 shingles apart.
SKETCH_LONGS = 8


def ordered_sets(column: pa.Array, frequent: np.ndarray, words: int) -> Iterator[tuple]:
    """``first row, number of texts, token, text`` with each text's distinct shingles in the
    global order.  A token is the shingle's hash, or for a frequent shingle 2**62 plus its
    rank, so tokens compare as the order does."""
    by_hash = np.argsort(frequent)
    known = frequent[by_hash]
    for row, data, offsets in bh.text_chunks(column):
        n = len(offsets) - 1
        hashes, text = bh.word_hashes(bh.UPPER_TO_LOWER[data], offsets)
        tokens, text = bh.sequence_hashes(hashes, text, n, words)
        tokens = (tokens >> np.uint64(64 - TOKEN_BITS)).astype(np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
            tokens = np.where(known[at] == tokens, (1 << TOKEN_BITS) + by_hash[at], tokens)
        order = np.lexsort((tokens, text))
        tokens, text = tokens[order], text[order]
        new = np.ones(len(tokens), dtype=bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
        yield row, n, tokens[new], text[new]


def frequent_shingles(documents: DataFrame, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The most frequent shingles of the corpus, rarest first.  Each batch reports those that
    recur in it, and the reports are summed, so little is shuffled."""
    def count(batches):
        for batch in batches:
            found = [t for _, _, t, _ in ordered_sets(batch.column("text"), np.empty(0, np.int64), words)]
            tokens, n = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_counts=True)
            often = n >= BATCH_FREQUENT
            yield pa.RecordBatch.from_arrays([pa.array(tokens[often]), pa.array(n[often])], ["token", "n"])

    spark = documents.sparkSession
    counts = Staging(spark, "frequent-shingles").keep(
        documents.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")),
        "counts")
    # The least count that at most MAX_FREQUENT shingles reach, to a power of two.
    sizes = (counts.groupBy(F.floor(F.log2("n")).alias("power")).count()
             .orderBy(F.desc("power")).collect())
    least, total = 1 << 62, 0
    for power, n in sizes:
        total += n
        if total > MAX_FREQUENT:
            break
        least = 1 << power
    rows = counts.filter(F.col("n") >= least).toArrow()
    token, n = (rows.column(c).to_numpy() for c in ("token", "n"))
    return token[np.lexsort((token, n))]


def _prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    return np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)


def sketches(tokens: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The sketches of ``n`` texts, one after the other, SKETCH_LONGS numbers each."""
    bit = bh.mixed(tokens.astype(np.uint64)) % np.uint64(64 * SKETCH_LONGS)
    found = np.zeros(n * SKETCH_LONGS, dtype=np.uint64)
    np.bitwise_xor.at(found, text * SKETCH_LONGS + (bit >> np.uint64(6)).astype(np.int64),
                      np.uint64(1) << (bit & np.uint64(63)))
    return found.view(np.int64)


def prefix_table(documents: DataFrame, frequent: np.ndarray, words: int, percent: int) -> DataFrame:
    """``doc_id, size, sum_a, sum_b, sketch, prefix``: the size of each document's set, two hashes
    of it, its sketch and its prefix.  Of equal sets met in one task only the first with an id has
    a prefix."""
    def build(batches):
        seen: set[tuple[int, int, int]] = set()
        for batch in batches:
            ids = batch.column("doc_id")
            for row, n, tokens, text in ordered_sets(batch.column("text"), frequent, words):
                size = np.bincount(text, minlength=n)
                end = np.cumsum(size)
                sums = []
                for salt in (0, bh.BASE):
                    total = np.zeros(len(tokens) + 1, dtype=np.uint64)
                    np.cumsum(bh.mixed(tokens.astype(np.uint64) ^ np.uint64(salt)), out=total[1:])
                    sums.append((total[end] - total[end - size]).astype(np.int64))
                length = _prefix_lengths(size, percent)
                named = ids.slice(row, n).is_valid().to_pylist()
                for i, key in enumerate(zip(size.tolist(), sums[0].tolist(), sums[1].tolist())):
                    if key in seen or not named[i]:
                        length[i] = 0
                    else:
                        seen.add(key)
                rank = np.arange(len(tokens)) - np.repeat(end - size, size)
                prefix = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                    pa.array(tokens[rank < np.repeat(length, size)]))
                sketch = pa.ListArray.from_arrays(
                    pa.array(np.arange(n + 1) * SKETCH_LONGS, pa.int32()), pa.array(sketches(tokens, text, n)))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, n), pa.array(size), *map(pa.array, sums), sketch, prefix],
                    ["doc_id", "size", "sum_a", "sum_b", "sketch", "prefix"])

    return documents.select("doc_id", "text").mapInArrow(
        build, "doc_id long, size long, sum_a long, sum_b long, sketch array<long>, prefix array<long>")


def fragment_table(documents: DataFrame, ids: DataFrame, frequent: np.ndarray, words: int) -> DataFrame:
    """``node, fragment, tokens`` of the documents named in ``ids``: their ordered sets, cut
    at equal distances of the rare shingles, the frequent ones being the last fragment."""
    def cut(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, _, tokens, text in ordered_sets(batch.column("text"), frequent, words):
                if len(tokens) == 0:
                    continue
                part = np.minimum(tokens // ((1 << TOKEN_BITS) // (FRAGMENTS - 1) + 1), FRAGMENTS - 1)
                start = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (text[1:] != text[:-1])]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + text[start]]), pa.array(part[start]),
                     pa.ListArray.from_arrays(pa.array(np.append(start, len(tokens)), pa.int32()), pa.array(tokens))],
                    ["node", "fragment", "tokens"])

    wanted = documents.select("doc_id", "text").join(small_side(ids), "doc_id", "left_semi")
    return wanted.mapInArrow(cut, "node long, fragment long, tokens array<long>")


def similar_pairs(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b, size_a, size_b) whose intersection, summed over the fragments,
    has at least ``percent`` hundredths of the size of their union."""
    left = fragments.withColumnsRenamed({"node": "a", "tokens": "tokens_a"})
    right = fragments.withColumnsRenamed({"node": "b", "tokens": "tokens_b"})
    shared = (pairs.join(left, "a").join(right, ["b", "fragment"])
              .select("a", "b", "size_a", "size_b", "fragment",
                      F.size(F.array_intersect("tokens_a", "tokens_b")).alias("shared"))
              # A document that comes twice has each fragment twice.
              .groupBy("a", "b", "size_a", "size_b", "fragment").agg(F.max("shared").alias("shared"))
              .groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared")))
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return shared.filter(100 * F.col("shared") >= percent * union).select("a", "b")


def _possible(percent: int):
    """Whether ``shared`` common prefix shingles allow the wanted similarity: beyond the
    prefix that ends first, no more can be shared than lie beyond one of the two prefixes."""
    rest = F.greatest(*(F.ceil(F.lit(percent) * F.col(c) / 100) - 1 for c in ("size_a", "size_b")))
    size = F.col("size_a") + F.col("size_b")
    return (((100 + percent) * (F.col("shared") + rest) >= percent * size)
            & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))


def shingle_components(documents: DataFrame, words: int = SHINGLE_WORDS,
                       percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Words are runs of non-blank characters with A-Z lower-cased.  Two documents are linked
    when the intersection of their shingle sets has at least ``percent`` hundredths of the
    size of the union; ``component_id`` is the least document id reachable by links.
    A text with fewer than ``words`` words has one shingle; one without words, or null, has
    none and is linked with nothing.  Rows without an id get no component; rows that share
    an id share its component.  Other columns are ignored."""
    spark: SparkSession = documents.sparkSession
    stage = Staging(spark, "shingle-join")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = frequent_shingles(documents, words)
    sets = stage.keep(prefix_table(documents, frequent, words, percent), "sets")
    known = sets.filter((F.col("size") > 0) & F.col("doc_id").isNotNull())

    # Equal sets are one node, named by their least document.
    same = ["size", "sum_a", "sum_b"]
    nodes = known.groupBy(*same).agg(F.min("doc_id").alias("node"))
    member = stage.keep(skew_join(known.select("doc_id", *same), nodes, same)
                        .select("doc_id", "node", "size").distinct(), "members")

    tokens = known.select("doc_id", F.explode("prefix").alias("token"))
    repeated = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("token")
    shared = skew_join(tokens, repeated, ["token"])
    shared = stage.keep(shared.join(member, "doc_id").select("token", "node", "size").distinct(), "shared")

    # Near copies are linked through the nodes that they meet, not each with each.
    sketches_of = stage.keep(_node_sketches(known), "sketches")
    links = None
    for turn in itertools.count():
        met = _with_sketches(_met_pairs(shared, links, turn), sketches_of, "a", "b").filter(_sketches_agree("a", "b", percent))
        found = _compared(stage, f"near-{turn}", documents, met.select("a", "b", "size_a", "size_b"), frequent,
                          words, percent)
        links = found if links is None else links.union(found)
        if found.limit(FEW_LINKS).count() < FEW_LINKS:
            break

    # Pairs whose ends are still in different components.  Within a shingle's group, the
    # nodes outside its largest component are held against all the others.
    split = _split_groups(stage, "rest", shared, links).join(
        sketches_of.withColumnRenamed("sketch_of", "sketch"), "node")
    one, other = (split.select("token", *(F.col(c).alias(f"{c}_{end}")
                                          for c in ("node", "size", "label", "main", "sketch"))) for end in "xy")
    across = (one.filter("label_x != main_x").join(other, "token")
              .filter("label_x != label_y AND (label_y = main_y OR node_x < node_y)")
              .filter(100 * F.least("size_x", "size_y") >= percent * F.greatest("size_x", "size_y"))
              .filter(_sketches_agree("x", "y", percent))
              .select(*_pair("node_x", "size_x", "node_y", "size_y")))
    more = _compared(stage, "rest", documents, _counted(across, percent), frequent, words, percent)

    found = connected_components(links.union(more)).withColumnRenamed("node", "_node")
    placed = (member.join(found, F.col("node") == F.col("_node"), "left")
              .select("doc_id", F.coalesce("component", "node").alias("component_id"))
              .groupBy("doc_id").agg(F.min("component_id").alias("component_id")))
    return (sets.select("doc_id", F.col("size").alias("n_shingles")).join(placed, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _pair(node: str, size: str, other: str, other_size: str) -> list:
    """Columns of a pair, the lesser node first."""
    first = F.col(node) < F.col(other)
    return [F.least(node, other).alias("a"), F.greatest(node, other).alias("b"),
            F.when(first, F.col(size)).otherwise(F.col(other_size)).alias("size_a"),
            F.when(first, F.col(other_size)).otherwise(F.col(size)).alias("size_b")]


def _counted(pairs: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs``, given once for each shared prefix shingle, that can be similar."""
    return (pairs.groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
            .filter(_possible(percent)).drop("shared"))


def _split_groups(stage: Staging, name: str, shared: DataFrame, links: DataFrame) -> DataFrame:
    """``token, node, size, label, main`` of the shingles whose nodes lie in more than one
    component of ``links``; ``label`` is the node's component, ``main`` the largest one."""
    labelled = stage.keep(
        shared.join(connected_components(links), "node", "left")
        .select("token", "node", "size", F.coalesce("component", "node").alias("label")), f"{name}-labelled")
    parts = labelled.groupBy("token", "label").agg(F.count(F.lit(1)).alias("n"))
    mains = (parts.groupBy("token").agg(F.max_by("label", F.struct("n", "label")).alias("main"),
                                        F.count(F.lit(1)).alias("parts"))
             .filter("parts > 1").select("token", "main"))
    return stage.keep(skew_join(labelled, mains, ["token"]), f"{name}-split")


def _met_pairs(shared: DataFrame, links: DataFrame | None, turn: int) -> DataFrame:
    """``a, b, size_a, size_b``: each node with one other, drawn by hash, that has the same least prefix shingles
    under two hashes, for MEETINGS pairs of hashes that change with the ``turn``.  Nodes in the
    same component of ``links`` are left out."""
    first = 2 * MEETINGS * turn
    least = [F.min(F.xxhash64(F.lit(first + k), "token")) for k in range(2 * MEETINGS)]
    nodes = shared.groupBy("node", "size").agg(F.array(*(
        F.xxhash64(F.lit(k), *least[2 * k:2 * k + 2]) for k in range(MEETINGS))).alias("places"))
    label = F.col("node")
    if links is not None:
        nodes = nodes.join(connected_components(links), "node", "left")
        label = F.coalesce("component", "node")
    nodes = nodes.select("node", "size", label.alias("label"), F.explode("places").alias("place"))
    drawn = F.min(F.struct(F.xxhash64("place", "node").alias("rank"), "node", "size", "label"))
    hubs = nodes.groupBy("place").agg(drawn.alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return (skew_join(nodes, hubs, ["place"]).filter(F.col("label") != F.col("hub.label"))
            .select(*_pair("node", "size", "hub.node", "hub.size")).distinct())


def _node_sketches(sets: DataFrame) -> DataFrame:
    """``node, sketch_of``: the sketch of each document id; null if rows with different sets share it."""
    one_set = F.min("sum_a") == F.max("sum_a")
    return sets.groupBy(F.col("doc_id").alias("node")).agg(F.when(one_set, F.first("sketch")).alias("sketch_of"))


def _with_sketches(pairs: DataFrame, sketches_of: DataFrame, *ends: str) -> DataFrame:
    for end in ends:
        pairs = pairs.join(sketches_of.withColumnsRenamed({"node": end, "sketch_of": f"sketch_{end}"}), end)
    return pairs


def _sketches_agree(one: str, other: str, percent: int):
    """Whether the sketches of both ends of a pair, where known, leave room for the similarity."""
    apart = sum((F.bit_count(F.col(f"sketch_{one}")[i].bitwiseXOR(F.col(f"sketch_{other}")[i]))
                 for i in range(SKETCH_LONGS)), F.lit(0))
    size = F.col(f"size_{one}") + F.col(f"size_{other}")
    return F.coalesce((100 + percent) * (size - apart) >= 2 * percent * size, F.lit(True))


def _compared(stage: Staging, name: str, documents: DataFrame, pairs: DataFrame, frequent: np.ndarray,
              words: int, percent: int) -> DataFrame:
    pairs = stage.keep(pairs, f"{name}-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    fragments = stage.keep(fragment_table(documents, ids, frequent, words), f"{name}-fragments")
    return stage.keep(similar_pairs(pairs, fragments, percent), f"{name}-links")


def near_duplicates_removed(documents: DataFrame, words: int = SHINGLE_WORDS,
                            percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``documents`` with one document, the one of least id, of each group of linked ones.
    Documents without an id are kept."""
    return without_ids(documents, shingle_components(documents, words, percent).filter("doc_id != component_id"), "near-duplicates")
