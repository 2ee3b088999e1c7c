"""The trie of shared conversation prefixes against plain Python; the turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from fraudlane.llm import prefix_trie

TURNS = "conv_id long, position long, role string, text string, keys int"


def expected(talks):
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    ends = lambda path: ",".join(str(c) for c in sorted(members[path]) if talks[c] == path)
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(ends(p).encode()).hexdigest()) for p, m in members.items()}


def rows_of(talks):
    rows = [(c, k, role, text, 0) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    return rows + [(c, None, None, None, 0) for c, turns in talks.items() if not turns]


def nodes(spark, talks):
    keys = prefix_trie.turn_keys(spark.createDataFrame(rows_of(talks), TURNS))
    empty = [c for c, turns in talks.items() if not turns]
    keys = keys.selectExpr("conv_id", "position", "if(position is null, null, turn_key) turn_key", "n_chars")
    assert empty == [] or keys.filter("turn_key is null").count() == len(empty)
    return {tuple(r) for r in prefix_trie.prefix_nodes(keys).collect()}


def test_every_prefix_once(spark):
    rng = random.Random(5)
    opening = (("system", "Be brief."), ("user", "Hello"))
    talks = {c: (opening if c % 3 else ()) + tuple((rng.choice(["user", "assistant"]), rng.choice("abc") * 2) for _ in range(rng.randint(0, 4)))
             for c in range(9000, 9200)}
    talks |= {1: (), 20_000: (), 2: talks[9001], 3: (("", ""),)}
    assert nodes(spark, talks) == expected(talks)


def test_conversations_longer_than_a_matrix(spark):
    long = tuple(("user", str(k)) for k in range(2 * prefix_trie.WIDTH + 20))
    talks = {1: long, 2: long, 3: long[:prefix_trie.WIDTH], 4: long[:100] + (("user", "other"),), 5: long[:prefix_trie.WIDTH + 1]}
    assert nodes(spark, talks) == expected(talks)


def test_nulls_and_an_empty_table(spark):
    rows = [(1, 0, None, None, 0), (2, 0, "", "", 0), (None, 0, "user", "a", 0)]
    keys = prefix_trie.turn_keys(spark.createDataFrame(rows, TURNS))
    assert {(r["depth"], r["n_convs"]) for r in prefix_trie.prefix_nodes(keys).collect()} == {(0, 2), (1, 2)}
    assert prefix_trie.prefix_nodes(keys.limit(0)).count() == 0
