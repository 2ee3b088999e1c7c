"""Ranked word search with K2-treaps.

The corpus is indexed in segments.  A segment is a grid with a row for each term and a column for
each document; a filled cell holds the impact of the term in the document.  The grid is stored as
a quadtree of filled quarters, level by level: a mask of four bits for each node and the highest
impact below it.  A quarter with one filled cell is not divided further.

A search follows the rows of all terms of an item at once.  A range of documents can score at most
the sum of the highest impacts that the rows have there, so the most promising ranges are halved
first, and the search ends when the best of what is left are single documents.  Documents stand in
the order of their ids, which settles equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from . import byte_hashing as bh
from .staging import Staging

# Terms consist of ASCII letters and digits and of everything beyond ASCII.
IN_TERM = np.zeros(256, dtype=bool)
IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Words of a segment, about.
SEGMENT_WORDS = 1 << 19
# Characters of items whose terms are held at once; more items take several passes over the index.
ITEM_CHARS = 1 << 24
# Items searched side by side in a segment, and ranges of each that are halved in one step.
SIDE_BY_SIDE = 64
WAVE = 64
SEGMENT = "doc_ids array<long>, terms binary, df binary, mask binary, top binary, term binary, document binary"


@dataclass(frozen=True)
class CorpusSize:
    """Documents that have terms, and the terms of all of them."""
    documents: int
    terms: int


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """``first row, hash, text, number of texts`` of the terms in runs of texts."""
    for row, data, offsets in bh.text_chunks(column):
        yield row, *bh.word_hashes(bh.UPPER_TO_LOWER[data], offsets, IN_TERM), len(offsets) - 1


def corpus_size(documents: DataFrame) -> CorpusSize:
    def count(batches):
        for batch in batches:
            held, total = 0, 0
            for _, data, offsets in bh.text_chunks(batch.column(0)):
                _, _, text = bh.word_ranges(data, offsets, IN_TERM)
                held, total = held + np.count_nonzero(np.bincount(text)), total + len(text)
            yield pa.RecordBatch.from_arrays([pa.array([held]), pa.array([total])], ["held", "total"])

    found = documents.select("text").mapInArrow(count, "held long, total long").agg(F.sum("held"), F.sum("total")).first()
    return CorpusSize(found[0] or 0, found[1] or 0)


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2**32, a free place before each."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def treap(row: np.ndarray, column: np.ndarray, impact: np.ndarray) -> dict[str, np.ndarray]:
    """The quadtree of distinct cells: ``mask`` and ``top`` of every node, level by level, and
    ``term`` and ``document`` of the nodes without children, each of which is one cell."""
    depth = int(max(row.max(), column.max())).bit_length()
    code = _spread(row) << np.uint64(1) | _spread(column)
    at = np.argsort(code)
    code = code[at]
    masks, tops, cells = [], [], []
    starts = np.array([0])
    for level in range(depth + 1):
        counts = np.diff(np.append(starts, len(at)))
        tops.append(np.maximum.reduceat(impact[at], starts))
        many = counts > 1
        cells.append(at[starts[~many]])
        mask = np.zeros(len(starts), dtype=np.uint8)
        masks.append(mask)
        if not many.any():
            break
        left = np.repeat(many, counts)
        at, code = at[left], code[left]
        quarter = code >> np.uint64(2 * (depth - 1 - level))
        starts = np.flatnonzero(np.append(True, quarter[1:] != quarter[:-1]))
        parent = np.repeat(np.arange(np.count_nonzero(many)), counts[many])[starts]
        mask[many] = np.bincount(parent, weights=1 << (quarter[starts] & np.uint64(3)).astype(np.int64))
    cells = np.concatenate(cells)
    return {"mask": np.concatenate(masks), "top": np.concatenate(tops).astype(np.uint32),
            "term": row[cells].astype(np.uint32), "document": column[cells].astype(np.uint32)}


def _packed(x: np.ndarray) -> bytes:
    return x.nbytes.to_bytes(8, "little") + pa.compress(x.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: pa.Buffer, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), codec="zstd"), dtype=kind)


def _segment(ids: list, words: np.ndarray, text: np.ndarray, size: CorpusSize) -> pa.RecordBatch:
    order = sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k] or 0))
    place = np.empty(len(ids), dtype=np.int64)
    place[order] = np.arange(len(ids))
    length = np.bincount(place[text], minlength=len(ids))
    terms, which = np.unique(words, return_inverse=True)
    pairs, often = np.unique(which * len(ids) + place[text], return_counts=True)
    row, column = np.divmod(pairs, len(ids))
    norm = 75 + 25 * length * size.documents // size.terms
    parts = treap(row, column, 1_000_000_000 * often // (1000 * often + 12 * norm[column]))
    parts = {"terms": terms, "df": np.bincount(row).astype(np.uint32)} | parts
    return pa.RecordBatch.from_arrays([pa.array([[ids[k] for k in order]], pa.list_(pa.int64())), *(pa.array([_packed(x)], pa.binary()) for x in parts.values())],
                                      ["doc_ids", *parts])


def index_documents(documents: DataFrame, size: CorpusSize) -> DataFrame:
    """One row for every segment of ``documents``, which need ``doc_id`` and ``text``.  Texts without
    terms can't be found and are left out of nothing else; other columns are ignored."""
    def build(batches):
        ids, words, text, held = [], [], [], 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for row, hashes, where, n in _terms(batch.column("text")):
                words.append(hashes)
                text.append(where + len(ids))
                ids += names[row:row + n]
                held += len(hashes)
                if held >= SEGMENT_WORDS:
                    yield _segment(ids, np.concatenate(words), np.concatenate(text), size)
                    ids, words, text, held = [], [], [], 0
        if held:
            yield _segment(ids, np.concatenate(words), np.concatenate(text), size)

    return documents.select("doc_id", "text").mapInArrow(build, SEGMENT)


@dataclass
class Rows:
    """The terms of items: ``item`` ascending, ``term`` a hash, ``weight`` with repeats."""
    item: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def best_documents(segment: dict[str, np.ndarray], rows: Rows, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``item, place of the document, score`` of each item's ``top`` best documents, in no order."""
    mask, high, terms = segment["mask"], segment["top"].astype(np.int64), segment["terms"]
    children = np.bitwise_count(mask).astype(np.int64)
    first = 1 + np.cumsum(children) - children
    cell = np.cumsum(mask == 0) - 1
    depth = int(max(segment["term"].max(), segment["document"].max())).bit_length()

    def cells_of(node, row):
        """Whether each node is one cell, and whether it has nothing of the row."""
        single = mask[node] == 0
        return single, single & (segment["term"][cell[node]] != row)

    def ranges_of(group, row, weight, node, item, level, start):
        """Ranges from the rows' nodes, sorted by ``group``; ranges of single cells become documents."""
        if not len(group):
            return None
        head = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        count = np.diff(np.append(head, len(group)))
        single = mask[node] == 0
        whole = np.repeat(np.logical_and.reduceat(single, head), count)
        if whole.any():
            place = segment["document"][cell[node[whole]]].astype(np.int64)
            order = np.lexsort([place, group[whole]])
            place, owner = place[order], group[whole][order]
            at = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1])))
            found.append((item[whole][order][at], place[at], np.add.reduceat((weight[whole] * high[node[whole]])[order], at)))
        rest = ~whole
        left = np.flatnonzero(rest[head])
        return {"item": item[head[left]], "level": level[head[left]], "start": start[head[left]], "count": count[left],
                "bound": np.add.reduceat(weight * high[node], head)[left],
                "row": row[rest], "weight": weight[rest], "node": node[rest]}

    at = np.searchsorted(terms, rows.term).clip(max=len(terms) - 1)
    known = (terms[at] == rows.term) & (rows.weight > 0)
    row, item = at[known], rows.item[known]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    node = np.zeros(len(row), dtype=np.int64)
    wrong = cells_of(node, row)[1]
    row, item, node, weight = row[~wrong], item[~wrong], node[~wrong], rows.weight[known][~wrong]
    live = ranges_of(item, row, weight, node, item, node, node)
    documents = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
    while True:
        documents = tuple(map(np.concatenate, zip(documents, *found)))
        found = []
        n = len(live["item"]) if live else 0
        item = np.concatenate([live["item"], documents[0]]) if n else documents[0]
        place = np.concatenate([live["start"], documents[1]]) if n else documents[1]
        bound = np.concatenate([live["bound"], documents[2]]) if n else documents[2]
        order = np.lexsort([place, -bound, item])
        head = np.searchsorted(item[order], item[order])
        is_document = order >= n
        before = np.cumsum(is_document) - is_document
        wanted = before - before[head] < top  # nothing after an item's last wanted document can be among its best
        order, head, is_document = order[wanted], head[wanted], is_document[wanted]
        documents = tuple(x[order[is_document] - n] for x in documents)
        ranked = order[~is_document]
        if not len(ranked):
            return documents
        order_in_item = np.flatnonzero(wanted)[~is_document] - head[~is_document]
        halve = np.zeros(n, dtype=bool)
        halve[ranked[order_in_item < WAVE]] = True
        keep = np.zeros(n, dtype=bool)
        keep[ranked] = True
        keep &= ~halve
        owner = np.repeat(np.arange(n), live["count"])
        chosen = halve[owner]
        owner, row, weight, node = owner[chosen], live["row"][chosen], live["weight"][chosen], live["node"][chosen]
        bit = depth - 1 - live["level"][owner]
        single = mask[node] == 0
        where = segment["document"][cell[node]].astype(np.int64) >> bit & 1
        halves = []
        for half in (0, 1):
            quarter = (row >> bit & 1) * 2 + half
            below = first[node] + np.bitwise_count(mask[node] & ((1 << quarter) - 1).astype(np.uint8))
            here = np.where(single, where == half, mask[node] >> quarter & 1).astype(bool)
            below = np.where(single, node, below)[here]
            right = ~cells_of(below, row[here])[1]
            halves.append((owner[here][right] * 2 + half, row[here][right], weight[here][right], below[right]))
        group, row, weight, node = map(np.concatenate, zip(*halves))
        order = np.argsort(group, kind="stable")
        group, row, weight, node = group[order], row[order], weight[order], node[order]
        owner = group >> 1
        level = live["level"][owner]
        new = ranges_of(group, row, weight, node, live["item"][owner], level + 1, live["start"][owner] + ((group & 1) << (depth - 1 - level)))
        stay = np.repeat(keep, live["count"])
        old = {k: v[stay if k in ("row", "weight", "node") else keep] for k, v in live.items()}
        live = {k: np.concatenate([old[k], new[k]]) for k in old} if new else old


def _arrays(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    kinds = {"terms": np.uint64, "df": np.uint32, "mask": np.uint8, "top": np.uint32, "term": np.uint32, "document": np.uint32}
    for k in range(len(batch)):
        yield {name: _unpacked(batch.column(name)[k].as_buffer(), kinds[name]) for name in batch.schema.names if name in kinds}


def _item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """``item_id, text`` of the items in tables of about ITEM_CHARS characters."""
    n = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    for k in range(n):
        yield items.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow()


def _weighted_terms(index: DataFrame, texts: pa.Array, size: CorpusSize) -> Rows:
    found = [(row + text, words) for row, words, text, _ in _terms(texts)]
    item, term = (np.concatenate([x[k] for x in found]) for k in (0, 1)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    known = np.unique(term)

    def count(batches):
        for batch in batches:
            for s in _arrays(batch):
                _, mine, its = np.intersect1d(known, s["terms"], assume_unique=True, return_indices=True)
                yield pa.RecordBatch.from_arrays([pa.array(mine), pa.array(s["df"][its].astype(np.int64))], ["term", "df"])

    df = np.zeros(len(known), dtype=np.int64)
    for r in index.select("terms", "df").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[r["term"]] = r["df"]
    weight = np.array([math.floor(1000 * math.log((2 * size.documents + 2) / (2 * int(n) + 1))) for n in df], dtype=np.int64)
    order = np.lexsort([term, item])
    item, term = item[order], term[order]
    head = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (term[1:] != term[:-1]))) if len(item) else np.zeros(0, np.int64)
    repeats = np.diff(np.append(head, len(item)))
    return Rows(item[head], term[head], weight[np.searchsorted(known, term[head])] * repeats)


def search(index: DataFrame, items: DataFrame, size: CorpusSize, top: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of an index for each of ``items``.

    The score sums the impacts of the item's terms, repeats included, times their weight, which
    falls with the documents that hold them.  Equal scores go by ascending ``doc_id``, a null one
    last.  Only documents with a score above 0 are returned, so an item without known terms has no
    rows.  Every row of ``items`` is searched for itself, also where ids repeat or are null."""
    kind = items.schema["item_id"]
    result = None
    for number, block in enumerate(_item_blocks(items)):
        ids = block["item_id"].combine_chunks()
        rows = _weighted_terms(index, block["text"].combine_chunks().cast(pa.string()), size)

        def find(batches, ids=ids, rows=rows, number=number):
            for batch in batches:
                for k, segment in enumerate(_arrays(batch)):
                    names = batch.column("doc_ids")[k].values
                    for low in range(0, len(ids), SIDE_BY_SIDE):
                        a, b = np.searchsorted(rows.item, [low, low + SIDE_BY_SIDE])
                        item, place, score = best_documents(segment, Rows(rows.item[a:b], rows.term[a:b], rows.weight[a:b]), top)
                        yield pa.RecordBatch.from_arrays([pa.array(item + (number << 32)), ids.take(pa.array(item)), names.take(pa.array(place)), pa.array(score)],
                                                         ["_item", "item_id", "doc_id", "score"])

        fields = [StructField("_item", LongType()), StructField("item_id", kind.dataType), StructField("doc_id", LongType()), StructField("score", LongType())]
        hits = index.select("doc_ids", "terms", "mask", "top", "term", "document").mapInArrow(find, StructType(fields)).filter("score > 0")
        result = result.unionByName(hits) if result else hits
    best = Window.partitionBy("_item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return (result.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("item_id", F.col("rank").cast(IntegerType()).alias("rank"), "doc_id", "score"))


def search_documents(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``search`` in an index of ``documents`` made for it."""
    size = corpus_size(documents)
    return search(Staging(documents.sparkSession, "term-index").keep(index_documents(documents, size), "segments"), items, size, top)
