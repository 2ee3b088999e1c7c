"""Fingerprints of texts from their most improbable byte windows.

Every window of 64 bytes has an entropy.  How often each entropy occurs in the whole corpus gives
its rank, rarest first.  A window that has the best rank among its neighbours again and again is a
feature of its text.  Features go into a chain of Bloom filters of fixed size, each filled up in
text order, and two texts are as alike as their filters' bits overlap, beyond what chance gives.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import byte_hashing as bh

WINDOW = 64
# A window is a feature if it is the best one in so many of the runs of 64 windows around it.
WINS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
BLOCK_BYTES = 1 << 17
PIECE_BYTES = 1 << 20  # of long texts, looked at one piece after the other
SHORT = 256
SHORT_WINDOW = 8
# Entropies are told apart in steps of 1/16 bit.
LEVELS = 16 * 6 + 1
UNIT = 1 << 20

# c * log2(c) for the count c of one byte value in a window, in fixed-point numbers, so that a
# window's entropy does not depend on what was added up before it.
TERMS = np.round(UNIT * np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of the window at every byte, from 0 to LEVELS - 1.

    Comparing the bytes with themselves, shifted by 1 to 63 places, counts for each byte how
    often it stands in the window before and after it.  A window's sum changes by the terms of
    the byte that leaves and of the one that comes."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint8)
    before, after = np.zeros((2, len(data)), dtype=np.uint8)
    same = np.empty(len(data), dtype=bool)
    for lag in range(1, WINDOW):
        equal = np.equal(data[lag:], data[:-lag], out=same[lag:]).view(np.uint8)
        before[lag:] += equal
        after[:-lag] += equal
    step = np.diff(TERMS)
    sums = np.empty(n, dtype=np.int64)
    sums[0] = TERMS[np.bincount(data[:WINDOW])].sum()
    sums[1:] = step[before[WINDOW:]] - step[after[:n - 1]]
    bits = 6 * UNIT - np.cumsum(sums, out=sums) // WINDOW
    return (np.maximum(bits, 0) * (LEVELS - 1) // (6 * UNIT)).astype(np.uint8)


def _in_blocks(data: np.ndarray) -> np.ndarray:
    """``entropy_levels`` of long data, in pieces that fit the processor's cache."""
    n = len(data) - WINDOW + 1
    parts = [entropy_levels(data[k:k + BLOCK_BYTES + WINDOW - 1]) for k in range(0, n, BLOCK_BYTES)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint8)


def _whole(offsets: np.ndarray, size: int, length: int = WINDOW) -> np.ndarray:
    """Whether the ``length`` bytes from each of the first ``size`` bytes on lie in one text."""
    change = np.zeros(size + 1, dtype=np.int8)
    filled = np.diff(offsets) >= length
    np.add.at(change, offsets[:-1][filled], 1)
    np.add.at(change, offsets[1:][filled] - length + 1, -1)
    return np.cumsum(change[:size], dtype=np.int8).view(bool)


def entropy_ranks(documents: DataFrame, column: str = "text") -> tuple[int, ...]:
    """The rank of each entropy level, 0 for the one that the fewest windows of all texts have."""
    def count(batches):
        total = np.zeros(LEVELS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in bh.text_chunks(batch.column(0)):
                levels = _in_blocks(data)
                total += np.bincount(levels[_whole(offsets, len(levels))], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(total)], ["level", "n"])

    counts = {r["level"]: r["n"] for r in documents.select(column).mapInArrow(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()}
    order = sorted(range(LEVELS), key=lambda level: (counts.get(level, 0), level))
    return tuple(int(k) for k in np.argsort(order))


def _chosen(data: np.ndarray, offsets: np.ndarray, ranks: Sequence[int]) -> np.ndarray:
    """Where the windows start that are the best of WINS runs or more."""
    levels = _in_blocks(data)
    n = len(levels)
    # The rank stands above the place, so the smallest key is the leftmost window of the best rank.
    best = (np.asarray(ranks, dtype=np.int64)[levels] << 40) + np.arange(n)
    for shift in (1, 2, 4, 8, 16, 32):
        best = np.minimum(best[:-shift], best[shift:]) if n > WINDOW else best[:0]
    best = best[_whole(offsets, len(best), 2 * WINDOW - 1)] & ((1 << 40) - 1)
    return np.flatnonzero(np.bincount(best, minlength=n) >= WINS)


def features(data: np.ndarray, offsets: np.ndarray, ranks: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """``hash, text`` of the features of texts that stand one after the other, in their order.

    The first window of a text is always one.  Texts under SHORT bytes have too few windows to
    choose from: all of their runs of SHORT_WINDOW bytes are features, or the whole text if it is
    shorter still."""
    if len(offsets) == 2 and len(data) > 2 * PIECE_BYTES:
        start = []
        for at in range(0, len(data), PIECE_BYTES):
            low = max(0, at - WINDOW + 1)
            piece = data[low:at + PIECE_BYTES + 2 * WINDOW]
            found = _chosen(piece, np.array([0, len(piece)]), ranks) + low
            start.append(found[(found >= at) & (found < at + PIECE_BYTES)])
        start = np.unique(np.concatenate([[0], *start]))
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[start]
        hashes = bh.range_hashes(bh.prefix_hashes(windows.ravel()), np.arange(len(start)) * WINDOW, np.arange(1, len(start) + 1) * WINDOW)
        return hashes, np.zeros(len(start), dtype=np.int64)
    size = np.diff(offsets)
    long, short = np.flatnonzero(size >= SHORT), np.flatnonzero((size > 0) & (size < SHORT))
    start = _chosen(data, offsets, ranks)
    start = start[size[np.searchsorted(offsets, start, "right") - 1] >= SHORT]
    start = np.union1d(start, offsets[long])
    runs = np.maximum(size[short] - SHORT_WINDOW + 1, 1)
    length = np.concatenate([np.full(len(start), WINDOW), np.repeat(np.minimum(size[short], SHORT_WINDOW), runs)])
    start = np.concatenate([start, bh.ranges(offsets[short], runs)]).astype(np.int64)
    order = np.argsort(start, kind="stable")
    start, length = start[order], length[order]
    return bh.range_hashes(bh.prefix_hashes(data), start, start + length), np.searchsorted(offsets, start, "right") - 1


def filters(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> list[bytes]:
    """The chained Bloom filters of each text's features, a repeated feature counting once."""
    order = np.lexsort([hashes, text])
    new = np.append(True, (hashes[order[1:]] != hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])) if len(order) else order
    kept = np.sort(order[new.astype(bool)])
    hashes, text = hashes[kept], text[kept]
    counts = np.bincount(text, minlength=n_texts)
    chain = -(-counts // FILTER_FEATURES)
    first = np.cumsum(chain) - chain
    place = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    base = (first[text] + place // FILTER_FEATURES) * FILTER_BITS
    bits = np.zeros(int(chain.sum()) * FILTER_BITS, dtype=bool)
    for k in range(HASHES):
        bits[base + ((hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    packed, size = np.packbits(bits).tobytes(), FILTER_BITS // 8
    return [packed[a * size:(a + n) * size] for a, n in zip(first, chain)]


def fingerprint(ranks: Sequence[int]) -> Callable:
    """A column function: the fingerprint of a text column, as text.  Null and empty texts have an
    empty fingerprint; equal texts always have equal ones.  ``ranks`` is from ``entropy_ranks``."""
    def digests(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, offsets in bh.text_chunks(texts):
            found += map(base64.b64encode, filters(*features(data, offsets, ranks), len(offsets) - 1))
        return pa.array(found, pa.binary()).cast(pa.string())

    return F.arrow_udf(digests, "string")


def overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The likeness of every filter of ``a`` to every one of ``b``: 0 for as many common bits as
    chance gives, 1 where the emptier filter lies within the other one."""
    shared = np.stack([np.bitwise_count(row & b).sum(axis=1, dtype=np.int64) for row in a])
    in_a, in_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    chance = np.outer(in_a, in_b) / FILTER_BITS
    return np.clip((shared - chance) / np.maximum(np.minimum.outer(in_a, in_b) - chance, 1e-9), 0, 1)


def alike(a: str | None, b: str | None) -> float:
    """From 0 to 1.  Each filter of the shorter chain counts with the filter most like it."""
    if not a or not b:
        return float((a or "") == (b or ""))
    x, y = sorted((np.frombuffer(base64.b64decode(s), dtype=np.uint64).reshape(-1, FILTER_BITS // 64) for s in (a, b)), key=len)
    return 1.0 if a == b else float(overlap(x, y).max(axis=1).mean())


def likeness() -> Callable:
    """A column function: how alike the texts of two fingerprint columns are, from 0 to 1.  Two
    empty fingerprints are alike, an empty and a filled one are not."""
    return F.arrow_udf(lambda a, b: pa.array(map(alike, a.to_pylist(), b.to_pylist()), pa.float64()), "double")


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row, repeated and null ids included; other columns are left out."""
    return documents.select("doc_id", fingerprint(entropy_ranks(documents))("text").alias("fingerprint"))
