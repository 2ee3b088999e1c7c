"""Fingerprints of improbable byte windows; the texts are made up for the tests."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fraudlane.llm import byte_hashing as bh
from fraudlane.llm import rare_features as rf

from .test_operators import passage

RANKS = tuple(range(rf.LEVELS))


def test_entropy_levels_equal_the_formula():
    data = np.frombuffer((passage(1, 200) + "a" * 200 + passage(2, 50)).encode(), dtype=np.uint8)
    for k, level in enumerate(rf._in_blocks(data)):
        shares = [c / rf.WINDOW for c in Counter(data[k:k + rf.WINDOW].tolist()).values()]
        assert level == pytest.approx(-16 * sum(p * math.log2(p) for p in shares), abs=1.01)


def brute_features(data, ranks):
    levels = rf.entropy_levels(data)
    wins = Counter(min(range(k, k + rf.WINDOW), key=lambda j: (ranks[levels[j]], j)) for k in range(len(levels) - rf.WINDOW + 1))
    return [k for k in range(len(levels)) if wins[k] >= rf.WINS or k == 0]


def test_features_depend_on_the_text_alone():
    texts = [passage(k, n) for k, n in enumerate((80, 3, 200, 60))]
    _, data, offsets = next(bh.text_chunks(pa.array(texts)))
    hashes, text = rf.features(data, offsets, RANKS)
    for k, t in enumerate(texts):
        own = np.frombuffer(t.encode(), dtype=np.uint8)
        alone, _ = rf.features(own, np.array([0, len(own)]), RANKS)
        assert hashes[text == k].tolist() == alone.tolist()
        if len(own) >= rf.SHORT:
            assert len(alone) == len(brute_features(own, RANKS))


def test_long_texts_in_pieces(monkeypatch):
    data = np.frombuffer(passage(3, 2000).encode(), dtype=np.uint8)
    whole = rf.features(data, np.array([0, len(data)]), RANKS)[0]
    monkeypatch.setattr(rf, "PIECE_BYTES", 1000)
    assert rf.features(data, np.array([0, len(data)]), RANKS)[0].tolist() == whole.tolist()


def test_likeness(spark):
    long = passage(4, 2000)
    near, other = long[:-len(long) // 4] + passage(5, 500), passage(6, 2000)
    rows = [(1, long), (2, long), (3, near), (4, other), (5, None), (6, ""), (None, "ab"), (7, "ab"), (7, "ab"), (8, "a b " * 500)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    marks = rf.fingerprints(documents).collect()
    assert len(marks) == len(rows)
    by_id = {r["doc_id"]: r["fingerprint"] for r in marks}
    assert by_id[1] == by_id[2] and by_id[None] == by_id[7] and by_id[5] == by_id[6] == ""
    assert rf.alike(by_id[1], by_id[2]) == rf.alike("", None) == 1 and rf.alike(by_id[1], "") == 0
    assert rf.alike(by_id[1], by_id[3]) > 0.6 and rf.alike(by_id[1], by_id[4]) < 0.1
    pairs = spark.createDataFrame([(by_id[1], by_id[3])], "a string, b string")
    assert pairs.select(rf.likeness()("a", "b").alias("x")).first()["x"] == rf.alike(by_id[3], by_id[1])
    assert rf.fingerprints(documents.filter(F.lit(False))).count() == 0
