"""Removal of byte strings that occur earlier in the corpus, found with suffix arrays.

Strings of MIN_BYTES can only be equal if the same short gram is the least one inside them.
Runs of neighbouring strings with the same least gram form a segment, and segments are shuffled
by that gram, so equal strings meet without the corpus being sorted as a whole.  Equal segments
are counted once.

Where a gram has different segments, their suffixes are sorted, and the lengths of the common
prefixes of neighbours span a tree of intervals.  A stack scan visits the intervals of at least
MIN_BYTES.  An interval whose suffixes are preceded by different bytes is a maximal repeat, and
holds all its occurrences.  All but the first occurrence are removed; together they cover exactly
the strings that occur earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import byte_hashing as bh
from .staging import Staging, skew_join, small_side

MIN_BYTES = 100
GRAM_BYTES = 32
GRAMS = MIN_BYTES - GRAM_BYTES + 1  # in a string of MIN_BYTES
DEPTH = MIN_BYTES + GRAMS - 1       # greatest length of a segment
SLAB_SUFFIXES = 200_000             # handled together, unless one gram has more
BLOCK_SUFFIXES = 10_000             # sorted together


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``gram, hash, text, start, strings, twice`` of each segment: its least gram, a hash of all
    its bytes, its place in its text, the strings in it, and whether it has the gram twice."""
    n = len(data) - MIN_BYTES + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    sums = bh.prefix_hashes(data)
    at = np.arange(len(data) - GRAM_BYTES + 1)
    grams = bh.range_hashes(sums, at, at + GRAM_BYTES)
    # The low bits hold the place, so the minimum also tells which of equal grams comes first.
    places = np.uint64((1 << len(data).bit_length()) - 1)
    least = (grams & ~places) | at.astype(np.uint64)
    reach = 1
    while 2 * reach <= GRAMS:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[GRAMS - reach:GRAMS - reach + n])
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = np.arange(n) + MIN_BYTES <= np.repeat(offsets[1:], np.diff(offsets))[:n]
    change = np.ones(n + 1, dtype=bool)
    change[1:-1] = (least[1:] ^ least[:-1]) > places
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | change))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | change))
    gram = grams[(least[start] & places).astype(np.int64)]
    twice = least[start] != least[end - 1]
    # A run longer than one gram can cause comes from text that repeats itself.  In pieces, the
    # same few segments stand for all of it.
    pieces = (end - start + GRAMS - 1) // GRAMS
    gram, twice, end = (np.repeat(x, pieces) for x in (gram, twice, end))
    start = np.repeat(start, pieces) + GRAMS * bh.ranges(np.zeros_like(pieces), pieces)
    end = np.minimum(end, start + GRAMS)
    text = np.searchsorted(offsets, start, "right") - 1
    whole = bh.range_hashes(sums, start, end + MIN_BYTES - 1)
    return gram.view(np.int64), whole.view(np.int64), text, start - offsets[text], end - start, twice


def segment_table(documents: DataFrame) -> DataFrame:
    """``gram, hash, doc_id, start, strings, twice`` of all segments of the corpus."""
    def cut(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in bh.text_chunks(batch.column("text")):
                gram, whole, text, start, strings, twice = _segments(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (gram, whole, ids[row + text], start, strings, twice.astype(bool))],
                    ["gram", "hash", "doc_id", "start", "strings", "twice"])

    return documents.select("doc_id", "text").mapInArrow(cut, "gram long, hash long, doc_id long, start long, strings long, twice boolean")


def maximal_repeats(data: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``length, places`` of every maximal repeat of at least MIN_BYTES in segments that stand
    one after the other; each place is a position in ``data``."""
    end = np.cumsum(size)
    count = np.maximum(size - MIN_BYTES + 1, 0)
    place = bh.ranges(end - size, count)
    left = np.repeat(end, count) - place  # bytes to the end of the segment
    # The byte before each suffix; segment starts differ from everything.
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[end - size] = True
    before = np.where(starts[place], -1 - np.arange(len(place)), data[place - 1])
    # Only suffixes that agree in MIN_BYTES share an interval, and where they all follow the same
    # byte, no repeat begins.
    key = bh.range_hashes(bh.prefix_hashes(data), place, place + MIN_BYTES)
    order = np.argsort(key)
    first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])) if len(order) else np.empty(0, int)
    if not len(first):
        return
    members = np.diff(np.append(first, len(order)))
    varied = np.minimum.reduceat(before[order], first) != np.maximum.reduceat(before[order], first)
    first, members = first[varied], members[varied]
    block = np.cumsum(members) // BLOCK_SUFFIXES
    data = np.append(data, np.zeros(DEPTH, np.uint8))
    for k in np.unique(block):
        rows = order[bh.ranges(first[block == k], members[block == k])]
        yield from _intervals(data, place[rows], left[rows], before[rows])


def _intervals(data: np.ndarray, place: np.ndarray, left: np.ndarray, before: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The maximal repeats among some suffixes: sort them, and scan the interval tree."""
    rows = np.lib.stride_tricks.sliding_window_view(data, DEPTH)[place]
    rows[np.arange(DEPTH) >= left[:, None]] = 0
    order = np.argsort(rows.view(f"V{DEPTH}").ravel(), kind="stable")
    rows, place, left, before = rows[order], place[order], left[order], before[order]
    differs = rows[1:] != rows[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), DEPTH)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    long = np.concatenate([[False], common >= MIN_BYTES, [False]])
    first, last = np.flatnonzero(~long[:-1] & long[1:]), np.flatnonzero(long[:-1] & ~long[1:])
    found = []
    for lo, hi in zip(first.tolist(), last.tolist()):
        stack = [(lo, 0)]
        for k in range(lo, hi + 1):
            depth = int(common[k]) if k < hi else 0
            begin = k
            while stack and stack[-1][1] > depth:
                begin, length = stack.pop()
                if (before[begin:k + 1] != before[begin]).any():
                    found.append((length, place[begin:k + 1]))
            if depth and (not stack or stack[-1][1] < depth):
                stack.append((begin, depth))
    return found


class _Slab:
    """Segments of neighbouring grams, with the place of each of their bytes in the corpus."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        self.ids, self.start = (table.column(c).to_numpy() for c in ("doc_id", "start"))
        texts = table.column("bytes").to_pylist()
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.size = np.array([len(t) for t in texts])
        self.base = np.cumsum(self.size) - self.size

    def places(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment = np.searchsorted(self.base, place, "right") - 1
        return self.ids[segment], self.start[segment] + place - self.base[segment]

    def first(self, place: np.ndarray) -> np.ndarray:
        """Which places are the earliest of the corpus among ``place``."""
        doc, start = self.places(place)
        mine = doc == doc.min()
        return mine & (start == start[mine].min())

    def occurrences(self) -> Iterator[pa.RecordBatch]:
        for k, (length, place) in enumerate(maximal_repeats(self.data, self.size)):
            doc, start = self.places(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(doc), k)), pa.array(np.full(len(doc), length)), pa.array(doc), pa.array(start), pa.array(self.first(place))],
                ["repeat", "length", "doc_id", "start", "first"])

    def later_ranges(self) -> Iterator[pa.RecordBatch]:
        change = np.zeros(len(self.data) + 1, dtype=np.int64)
        for length, place in maximal_repeats(self.data, self.size):
            later = place[~self.first(place)]
            change[later] += 1
            change[later + length] -= 1
        covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        edge = np.zeros(len(covered) - 1, dtype=bool)
        edge[self.base] = True
        begin = np.flatnonzero(covered[1:] & (~covered[:-1] | edge))
        end = np.flatnonzero(covered[:-1] & (~covered[1:] | edge))
        doc, start = self.places(begin)
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(start + end - begin)], ["doc_id", "start", "end"])


def _scan_slabs(segments: DataFrame, result, schema: str) -> DataFrame:
    """``result`` of every slab; all segments of a gram are in one slab."""
    def scan(batches):
        held, suffixes = [], 0
        for batch in batches:
            grams = batch.column("gram").to_numpy()
            if not len(grams):
                continue
            strings = np.cumsum(pa.compute.binary_length(batch.column("bytes")).to_numpy() - MIN_BYTES + 1)
            row = 0
            for cut in np.flatnonzero(np.append(held[-1].column("gram")[-1].as_py() if held else grams[0], grams[:-1]) != grams).tolist():
                if suffixes + strings[cut - 1] * (cut > 0) - strings[row - 1] * (row > 0) >= SLAB_SUFFIXES:
                    yield from result(_Slab([*held, batch.slice(row, cut - row)]))
                    held, suffixes, row = [], 0, cut
            held.append(batch.slice(row))
            suffixes += int(strings[-1] - (strings[row - 1] if row else 0))
        if held:
            yield from result(_Slab(held))

    return segments.repartition("gram").sortWithinPartitions("gram").mapInArrow(scan, schema)


def repeat_groups(segments: DataFrame) -> DataFrame:
    """``repeat, length, doc_id, start, first`` for each occurrence of the maximal repeats among
    ``segments`` (``gram, doc_id, start, bytes``); ``repeat`` numbers them within a slab."""
    return _scan_slabs(segments, _Slab.occurrences, "repeat long, length long, doc_id long, start long, first boolean")


def _segment_bytes(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``gram, doc_id, start, bytes`` of the ``wanted`` segments."""
    by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "strings")).alias("parts"))
    texts = documents.join(small_side(by_document.select("doc_id")), "doc_id", "left_semi")

    def cut(batches):
        for batch in batches:
            for text, doc, parts in zip(batch.column("text"), batch.column("doc_id").to_pylist(), batch.column("parts")):
                data = text.as_py().encode()
                parts = parts.values.flatten()
                start, strings = parts[1].to_numpy(), parts[2].to_numpy()
                pieces = [data[s:s + n + MIN_BYTES - 1] for s, n in zip(start.tolist(), strings.tolist())]
                yield pa.RecordBatch.from_arrays([parts[0], pa.array([doc] * len(pieces), pa.int64()), parts[1], pa.array(pieces, pa.binary())],
                                                 ["gram", "doc_id", "start", "bytes"])

    return texts.join(by_document, "doc_id").mapInArrow(cut, "gram long, doc_id long, start long, bytes binary")


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte ranges covered by strings of MIN_BYTES that occur earlier."""
    stage = Staging(documents.sparkSession, "repeats")
    segments = segment_table(documents)
    # A segment that has its gram twice may repeat itself.
    again = (F.col("n") > 1) | F.col("twice")
    grams = (segments.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"))
             .filter(again).select("gram"))
    shared = stage.keep(skew_join(segments, grams, ["gram"]), "shared")
    key = ["gram", "hash", "strings"]
    distinct = stage.keep(shared.groupBy(*key).agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                                   F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice")), "distinct")
    later = (skew_join(shared, distinct.filter("n > 1").select(*key, "first"), key)
             .filter(F.struct("doc_id", "start") > F.col("first"))
             .select("doc_id", "start", (F.col("start") + F.col("strings") + MIN_BYTES - 1).alias("end")))
    varied = distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice")).filter(again)
    wanted = stage.keep(skew_join(distinct, varied.select("gram"), ["gram"])
                        .select("gram", "first.doc_id", "first.start", "strings"), "varied")
    # Of each maximal repeat, all occurrences but the first.
    repeats = _scan_slabs(_segment_bytes(documents, wanted), _Slab.later_ranges, "doc_id long, start long, end long")
    return later.union(repeats)


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document: its size in UTF-8, the
    bytes taken out, the maximal runs they form, and the bytes that stay.

    Each byte is removed that lies in a string of MIN_BYTES which also starts earlier, in a
    document of lesser id or before it in the same one; strings never cross documents.  Null
    texts count as empty.  Documents without an id are left whole and not compared.  Rows that
    share an id must be equal.  Other columns are ignored."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = Staging(documents.sparkSession, "repeat-ranges").keep(
        repeated_ranges(documents.filter("doc_id IS NOT NULL"))
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "ranges")
    touched = small_side(ranges.select("doc_id"))

    def cut(batches):
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data = text.as_py().encode()
                gone = np.zeros(len(data) + 1, dtype=np.int64)
                if ranges.is_valid:
                    start, end = (c.to_numpy() for c in ranges.values.flatten())
                    np.add.at(gone, start, 1)
                    np.add.at(gone, end, -1)
                gone = np.concatenate([[False], np.cumsum(gone[:-1]) > 0])
                kept = np.frombuffer(data, np.uint8)[~gone[1:]].tobytes() if gone.any() else data
                rows.append((len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
            n_bytes, removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n_bytes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    none = F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges")
    whole = documents.join(touched, "doc_id", "left_anti").select("doc_id", "text", none)
    part = documents.join(touched, "doc_id", "left_semi").join(ranges, "doc_id").select("doc_id", "text", "ranges")
    return whole.union(part).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
