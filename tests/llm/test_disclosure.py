"""Personal data against plain patterns, and the order of spans.  People, numbers and keys are made up for the tests."""

import random
import re

import pytest

from fraudlane.llm import disclosure

from .test_operators import passage

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return ([("email", *m.span()) for m in EMAIL.finditer(text)]
            + [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
            + [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15])


def test_entities_equal_the_plain_patterns():
    rng = random.Random(8)
    parts = ["@", ".", "a", "b1", "-", " ", "+", "4111111111111111", "10.0.0.1", "255", "256.", "(", ")", "x@y.zz", "+1 555 010 9999", "%", "é", "\n", "007"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert disclosure.entity_spans(text) == plain_spans(text), text


def test_a_number_of_many_digits():
    text = "0" * 5000 + "1.2.3.4 and " + "9" * 5000 + ".2.3.4"
    assert disclosure.entity_spans(text) == [("ip", 0, 5007)]


def test_secrets():
    key = "1eb9c654e721b4f812088970e66a6345cee33dd6"
    text = f'token = "{key}" {"a1" * 20} {"word" * 9} {"7" * 40} me{key}@mail.example'
    assert [text[a:b] for _, a, b in disclosure.secret_spans(text, disclosure.entity_spans(text))] == [key]


def test_spans_are_sorted_by_kind_and_place(spark):
    texts = [f"Walden {passage(k, 9)} Zebulon zeb@mail.example Walden 10.0.0.1 {passage(k + 50, 9)} Zebulon" for k in range(6)]
    texts += [f"Walden {passage(k + 90, 9)}" for k in range(2)]
    rows = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)], "doc_id long, text string, spans string, places int")
    order = ["email", "ip", "card", "phone", "secret", "removed_term", "term"]
    for r in disclosure.find_spans(rows).collect():
        got = [(order.index(s["kind"]), s["start"]) for s in r["spans"]]
        assert got == sorted(got)
        if r["doc_id"] < 6:
            assert {s["kind"] for s in r["spans"]} >= {"email", "ip", "removed_term", "term"}
            words = {r["text"][s["start"]:s["end"]]: s["kind"] for s in r["spans"]}
            assert words["Zebulon"] == "removed_term" and words["Walden"] == "term"


@pytest.mark.parametrize("kept", [["doc_id"], ["doc_id", "text"]])
def test_columns_and_empty_tables(spark, kept):
    rows = spark.createDataFrame([(1, None), (1, ""), (None, "a@b.cc")], "doc_id long, text string")
    found = disclosure.find_spans(rows, kept)
    assert found.columns == [*kept, "spans"] and sorted(len(r["spans"]) for r in found.collect()) == [0, 0, 1]
    assert disclosure.find_spans(rows.limit(0), kept).count() == 0
