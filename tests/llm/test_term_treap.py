"""Ranked word search against scores of all documents; the texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fraudlane.llm import term_treap

from .test_operators import passage

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ROWS = "doc_id long, text string, rank int, score long"


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, top):
    counts = [(i, Counter(words(t))) for i, t in documents]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            score = 0
            for term in words(text):
                if c[term]:
                    m = 75 + 25 * sum(c.values()) * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 12 * m))
            if score:
                scores.append((-score, i is None, i or 0))
        found += [(item, k + 1, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(scores)[:top])]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def corpus():
    texts = [(i, passage(i % 40, 30 + 3 * i)) for i in range(90, 0, -1)]
    same = [(i, "Équal terms river1 river1") for i in (300, 200, 250, 240)]
    return texts + same + [(400, None), (401, ""), (402, " .,! "), (None, "river1 stone2"), (7, "river1"), (403, passage(3, 30_000))]


@pytest.mark.parametrize("segments", [1, 5])
def test_best_documents(spark, corpus, segments):
    documents = spark.createDataFrame([(*r, 0, 0) for r in corpus], ROWS).repartition(segments)
    items = [("a", passage(3, 12)), ("b", "river1 river1 stone2 nowhere"), ("b", "équal Équal"), (None, "river1"), ("c", None), ("d", "nowhere"), ("e", passage(5, 400))]
    got = term_treap.search_documents(documents, spark.createDataFrame([(*r, 0) for r in items], "item_id string, text string, doc_id int"), top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(corpus, items, 7)


def test_treap_holds_every_cell():
    rng = np.random.default_rng(2)
    cells = np.unique(rng.integers(0, 3000, 4000))
    row, column, impact = cells // 50, cells % 50, rng.integers(1, 999, len(cells))
    tree = term_treap.treap(row, column, impact)
    single = tree["mask"] == 0
    assert sorted(zip(tree["term"], tree["document"], tree["top"][single])) == sorted(zip(row, column, impact))
    assert np.bitwise_count(tree["mask"]).sum() == len(tree["mask"]) - 1 and tree["top"][0] == impact.max()


def test_empty_tables(spark, corpus):
    documents = spark.createDataFrame([(*r, 0, 0) for r in corpus[:5]], ROWS)
    items = spark.createDataFrame([("a", "river1")], "item_id string, text string")
    assert term_treap.search_documents(documents.limit(0), items).count() == 0
    assert term_treap.search_documents(documents, items.limit(0)).count() == 0
