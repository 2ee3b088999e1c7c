"""Removal of personal data and of the terms that would reveal it.

E-mail addresses, IP addresses, card and phone numbers are found by their form, and secrets by how
much information their characters carry.  Each distinct value is a protected entity.  A term that
keeps appearing beside one entity, and seldom without it, gives the entity away even where the value
itself is gone.  Its disclosure is the share of the corpus's distinct texts with the term that show
it beside that entity, the probability of the entity given the term.  Copies of a text count once on
both sides.  Terms above a first threshold are generalised, those above a second one removed.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Sequence
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import Staging, skew_join

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Number runs are taken whole, so that long ones cost no more than their length.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
NOT_DIGIT = re.compile(r"[^0-9]+")
# Keys and tokens: long runs of letters and digits whose characters carry so many bits each.
KEY = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{24,}+")
KEY_BITS = 3.0

# Terms are looked for within so many characters before and after an entity.
CONTEXT = 40
# A term must stand beside the same entity in so many different contexts to be judged at all.
MIN_CONTEXTS = 3
GENERALISE_FROM = 0.5
REMOVE_FROM = 0.9
# Bits of the table by which tasks know the terms to look for, whatever their number.  Terms that
# share a bit with one of them are looked for as well and drop out in the join with the terms.
TABLE_BITS = 1 << 26

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
PLACES = pa.list_(pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                found.append((start, done))
        at = text.find("@", max(at + 1, done))
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` in characters, by kind and place; matches of a kind never overlap."""
    spans = [("email", *x) for x in emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def secret_spans(text: str, known: Sequence[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Keys and tokens that touch none of the ``known`` spans."""
    found = []
    for m in KEY.finditer(text):
        counts = Counter(m[0])
        digits = sum(counts[d] for d in "0123456789")
        if 8 * digits >= len(m[0]) and 8 * digits <= 7 * len(m[0]):
            bits = log2(len(m[0])) - sum(c * log2(c) for c in counts.values()) / len(m[0])
            if bits >= KEY_BITS and not any(a < m.end() and m.start() < b for _, a, b in known):
                found.append(("secret", *m.span()))
    return found


def protected_spans(text: str) -> list[tuple[str, int, int]]:
    spans = entity_spans(text)
    return spans + secret_spans(text, spans)


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest()


def beside_entities(documents: DataFrame) -> DataFrame:
    """``term, entity, context, whole``: the terms around each entity.  Copies of a passage give
    the same context and copies of a text the same ``whole``, so they count once."""
    def scan(batches):
        for batch in batches:
            rows = set()
            for text in batch.column("text").to_pylist():
                spans = protected_spans(text or "")
                whole = _digest(text) if spans else b""
                for kind, start, end in spans:
                    around = text[max(0, start - CONTEXT):start] + " \n " + text[end:end + CONTEXT]
                    value, context = _digest(f"{kind}:{text[start:end].lower()}"), _digest(around)
                    rows.update((t.lower(), value, context, whole) for t in TERM.findall(around))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.binary() if k else pa.string()) for k in range(4)],
                                             ["term", "entity", "context", "whole"])

    return documents.select("text").mapInArrow(scan, "term string, entity binary, context binary, whole binary")


def candidate_terms(documents: DataFrame) -> DataFrame:
    """``term, n`` of the terms that may reveal an entity, and in how many texts they stand beside
    it.  A term beside many different entities can't reveal one of them, however often it occurs
    elsewhere, so common words drop out here."""
    beside = Staging(documents.sparkSession, "disclosure").keep(beside_entities(documents), "beside")
    one = (beside.groupBy("term", "entity").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("whole").alias("n"))
           .filter(F.col("contexts") >= MIN_CONTEXTS).groupBy("term").agg(F.max("n").alias("n")))
    every = beside.groupBy("term").agg(F.count_distinct("whole").alias("near"))
    return one.join(every, "term").filter(F.col("n") >= GENERALISE_FROM * F.col("near")).select("term", "n")


def _table(terms: DataFrame) -> bytes:
    """TABLE_BITS bits; those of the terms' CRC-32 are set."""
    words = (terms.select((F.crc32("term") % TABLE_BITS).alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow())
    table = np.zeros(TABLE_BITS // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.astype("<i8").tobytes()


def _scanned(documents: DataFrame, candidates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every row with the ``spans`` of its entities, the ``places`` of candidate terms
    outside of them, a digest of the text and a number for the row."""
    table = _table(candidates)

    def wanted(text: str) -> set[str]:
        found = set(TERM.findall(text.lower()))
        return {t for t in found if table[(h := crc32(t.encode("utf-8", "replace")) % TABLE_BITS) >> 3] >> (h & 7) & 1}

    def scan(batches):
        for batch in batches:
            spans, places, wholes = [], [], []
            for text in batch.column("text").to_pylist():
                found = protected_spans(text or "")
                terms = wanted(text) if text else ()
                hits = [(m[0].lower(), *m.span()) for m in TERM.finditer(text) if m[0].lower() in terms] if terms else []
                hits = [(t, a, b) for t, a, b in hits if not any(x < b and a < y for _, x, y in found)]
                spans.append([dict(zip(("kind", "start", "end"), x)) for x in found])
                places.append([dict(zip(("term", "start", "end"), x)) for x in hits])
                wholes.append((_digest(text), sorted(terms)) if terms else (None, []))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), *(batch.column(c) for c in columns), pa.array(spans, SPANS), pa.array(places, PLACES),
                 pa.array([w for w, _ in wholes], pa.binary()), pa.array([t for _, t in wholes], pa.list_(pa.string()))],
                ["_row", *columns, "spans", "places", "whole", "terms"])

    kept = documents.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    out = (f"_row long, {schema}, spans array<struct<kind:string,start:int,end:int>>, "
           "places array<struct<term:string,start:int,end:int>>, whole binary, terms array<string>")
    rows = documents.select(F.monotonically_increasing_id().alias("_row"), *dict.fromkeys([*columns, "text"])).mapInArrow(scan, out)
    return Staging(documents.sparkSession, "disclosure").keep(rows, "scanned")


def _revealing(scanned: DataFrame, candidates: DataFrame) -> DataFrame:
    texts = scanned.filter(F.col("whole").isNotNull()).select("whole", "terms").dropDuplicates(["whole"])
    totals = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("total"))
    share = F.least(F.col("n") / F.col("total"), F.lit(1.0)).alias("disclosure")
    return totals.join(candidates, "term").select("term", share).filter(F.col("disclosure") >= GENERALISE_FROM)


def _kept_candidates(documents: DataFrame) -> DataFrame:
    return Staging(documents.sparkSession, "disclosure").keep(candidate_terms(documents), "candidates")


def revealing_terms(documents: DataFrame) -> DataFrame:
    """``term, disclosure`` of the terms that reveal an entity."""
    candidates = _kept_candidates(documents)
    return _revealing(_scanned(documents, candidates, ["doc_id"]), candidates)


def find_spans(documents: DataFrame, columns: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """``columns`` of every document and its ``spans``, an array of ``kind, start, end`` in
    characters, sorted by kind and then by place.

    Entities come first, in the order of KINDS, then secrets.  Revealing terms follow as
    ``removed_term``, if they are to go without a trace, or ``term``; they never touch an entity.
    Null texts have no spans.  Rows are handled one by one, so repeated and null ids are carried
    through."""
    candidates = _kept_candidates(documents)
    scanned = _scanned(documents, candidates, columns)
    kind = F.when(F.col("disclosure") >= REMOVE_FROM, "removed_term").otherwise("term").alias("kind")
    places = scanned.filter(F.size("places") > 0).select("_row", F.inline("places"))
    terms = (skew_join(places, _revealing(scanned, candidates), ["term"]).select("_row", F.struct(kind, "start", "end").alias("span"))
             .groupBy("_row").agg(F.array_sort(F.collect_list("span")).alias("found")))
    return (scanned.join(terms, "_row", "left")
            .select(*columns, F.when(F.col("found").isNull(), F.col("spans")).otherwise(F.concat("spans", "found")).alias("spans")))


def redact(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with each span replaced by its kind in brackets, removed terms by nothing.
    Of spans that overlap, the one that starts first is replaced and the others are cut."""
    if text is None:
        return None
    parts, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["end"] <= done:
            continue
        parts.append(text[done:s["start"]] if s["start"] > done else "")
        parts.append("" if s["kind"] == "removed_term" else f"[{s['kind'].upper()}]")
        done = s["end"]
    return "".join(parts) + text[done:]


def sanitised(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` with the spans of every document redacted."""
    def replace(batches):
        for batch in batches:
            texts = [redact(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return find_spans(documents).mapInArrow(replace, "doc_id long, text string")
