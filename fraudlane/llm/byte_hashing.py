"""Vectorised tokenising and hashing of the texts in an Arrow batch.

A run of texts is handled as one byte array.  Prefix sums of ``code[byte] * BASE**position``
modulo 2**64 give the hash of any byte range from two look-ups, so words, word sequences and
byte windows are hashed without a Python loop over texts or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)

UPPER_TO_LOWER = np.arange(256, dtype=np.uint8)
UPPER_TO_LOWER[65:91] += 32
# Words end at white space: blank and the control characters 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)  # one table for each base, so that a long text does not keep its own
def _powers_of(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 0 to n-1 (tables grow by doubling)."""
    size = max(2 * CHUNK_BYTES, 1 << int(n).bit_length())
    return _powers_of(BASE, size)[:n], _powers_of(INVERSE, size)[:n]


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, bytes, offsets`` of runs of texts of at most ``size`` bytes; a longer text
    stands alone and whole.  Null texts count as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums; ``range_hashes`` reads the hash of a byte range from them."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(len(data) + 1)[0][:-1], out=out[1:])
    return out


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start])


def word_ranges(data: np.ndarray, offsets: np.ndarray,
                is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, text`` of every maximal run of word bytes; runs end with their text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return start, end, np.searchsorted(offsets, start, "right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """``hash, text`` of every word."""
    start, end, text = word_ranges(data, offsets, is_word)
    return range_hashes(prefix_hashes(data), start, end), text


def sequence_hashes(words: np.ndarray, text: np.ndarray, n_texts: int,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """``hash, text`` of every run of ``length`` words of one text; a text with fewer
    words, but not none, counts as one run."""
    counts = np.bincount(text, minlength=n_texts)
    total = np.zeros(max(0, len(words) - length + 1), dtype=np.uint64)
    for k in range(length):
        total += words[k:k + len(total)] * np.uint64(pow(BASE, k + 1, 1 << 64))
    whole = text[:len(total)] == text[length - 1:] if len(total) else np.zeros(0, dtype=bool)
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < length))
    rest = np.zeros(len(short), dtype=np.uint64)
    for k in range(length - 1):
        more = counts[short] > k
        rest[more] += words[first[short[more]] + k] * np.uint64(pow(BASE, k + 1, 1 << 64))
    rest += counts[short].astype(np.uint64)
    return (mixed(np.concatenate([total[whole], rest])),
            np.concatenate([text[:len(total)][whole], short]))


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values that stand between each two offsets."""
    total = np.zeros(len(values) + 1, dtype=np.float64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
