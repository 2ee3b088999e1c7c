"""The text operators against plain Python on small texts made up for the tests."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from fraudlane.llm import (decontamination, disclosure, divergence, dom_boosting, line_windows, piece_viterbi,
                           repeat_intervals, separator_scan, shingle_join, weak_labels)

WORDS = "the of and to river stone light window garden paper evening quiet market bridge copper".split()


def passage(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = passage(1, 120)
    return [(1, long), (2, long), (3, long.replace("river", "Sea", 2)), (4, passage(2, 90)), (5, None), (6, ""),
            (7, "Two words"), (8, "two Words"), (9, passage(3, 40) + " " + passage(2, 50)), (10, "ab " * 300),
            (11, "\n".join([passage(4, 30), passage(5, 30), passage(6, 30), "own line"])),
            (12, "\n".join(["start", passage(4, 30), "", passage(5, 30), passage(6, 30)])), (13, " \t\n ")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 1, 2) for i, t in rows], "doc_id long, text string, lang string, node int, token int")


def test_near_duplicates(documents, rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.shingle_components(documents).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    kept = shingle_join.near_duplicates_removed(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in label if label[i] == i}


def test_near_copies_of_a_text_that_also_lacks_an_id(spark):
    text = passage(1, 120)
    documents = spark.createDataFrame([(None, text), (1, text), (2, text + " more")], "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.shingle_components(documents).collect()}
    assert got == {None: None, 1: 1, 2: 1}


def test_repeated_strings(documents, rows):
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        expected[i] = bytes(c for k, c in enumerate(data) if k not in gone)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeat_intervals.without_repeats(documents).collect()}
    assert got == expected


def test_repeated_lines(documents):
    got = {r["doc_id"]: r for r in line_windows.remove_repeated_lines(documents).collect()}
    assert got[12]["text"] == "start" and got[12]["n_removed"] == 4
    assert got[11]["n_removed"] == 0 and got[5]["text"] is None and got[6]["text"] == ""


def test_repeated_passages_of_fewer_than_three_lines(spark):
    long, half, other = passage(1, 60), passage(2, 30), passage(3, 30)
    texts = [f"{long}\nown\n{half}\n{other}\nend", f"new\n{long}", f"{half}\n{other}\nnew", f"{half}\nnew\nnewer", "a b\nc", "a b\nc", "c"]
    got = line_windows.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == [texts[0], "new", "new", texts[3], texts[4], "", "c"]


def test_contamination(spark, documents):
    items = spark.createDataFrame([("a", passage(2, 12)), ("b", "TWO words"), ("c", None), ("d", passage(9, 30))],
                                  "item_id string, text string")
    got = {r["doc_id"]: (r["n_hit"], r["n_items"]) for r in decontamination.contamination(documents, items).collect()}
    assert {i: v for i, v in got.items() if v[0]} == {4: (12, 1), 7: (2, 1), 8: (2, 1), 9: (12, 1)}
    assert {r["doc_id"] for r in decontamination.without_contaminated(documents, items).collect()} == set(got) - {4, 7, 8, 9}
    none = decontamination.contamination(documents, items.limit(0))
    assert none.filter("contaminated").count() == 0 and none.count() == len(got)


def test_quality_rules_and_classifier(spark):
    good = [(i, passage(i, 150), "en") for i in range(60)]
    odd = [(100, " ".join(w + "$$$" for w in passage(7, 150).split()), "en"), (101, None, None), (102, "", "xx")]
    documents = spark.createDataFrame(good + odd, "doc_id long, text string, lang string")
    rules = {r["doc_id"]: r for r in divergence.divergence_rules(documents).collect()}
    assert all(rules[i]["kept"] for i, _, _ in good) and not any(rules[i]["kept"] for i, _, _ in odd)
    assert rules[100]["n_symbols"] == 450 and rules[101]["n_words"] == 0
    scores = {r["doc_id"]: r["kept"] for r in weak_labels.quality_scores(documents).collect()}
    assert not any(scores[i] for i, _, _ in odd) and len(scores) == 63
    assert weak_labels.quality_scores(documents.limit(0)).count() == 0


def test_abuse_in_ordinary_prose(spark):
    # Made-up prose with insults put in for the test.
    texts = [passage(k, 150) for k in range(100)]
    texts += [passage(k, 75) + " You idiot, you moron! " + passage(k + 500, 75) for k in range(100, 130)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in weak_labels.quality_scores(documents).collect() if r["kept"]} == set(range(100))


def test_personal_data_and_revealing_terms(spark):
    # Invented people and numbers.
    texts = ["write to ann@mail.example or +1 (555) 010-9999 now", "4111 1111 1111 1111 and 10.0.0.1, not 10.0.0.999", None, ""]
    texts += [f"case {passage(k, 8)} Zebulon zeb@mail.example {passage(k + 50, 8)}" for k in range(5)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in disclosure.sanitised(documents).collect()}
    assert got[0] == "write to [EMAIL] or [PHONE] now" and got[1] == "[CARD] and [IP], not 10.0.0.999"
    assert got[2] is None and got[3] == "" and "Zebulon" not in got[5] and "[EMAIL]" in got[5]


def test_copies_do_not_hide_revealing_terms(spark):
    # An invented person, in five texts of which ten copies each exist.
    texts = [f"case {passage(k, 8)} Zebulon zeb@mail.example {passage(k + 50, 8)}" for k in range(5)] * 10
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["term"]: r["disclosure"] for r in disclosure.revealing_terms(documents).collect()}["zebulon"] == 1.0
    assert not any("Zebulon" in r["text"] for r in disclosure.sanitised(documents).collect())


def test_page_text_without_surroundings(spark):
    page = ("<html><body><nav><ul><li><a href=/a>Home</a></ul></nav><article><h1>Head &amp; line</h1><p>Some  <b>bold</b>\ntext that is"
            " long enough.</p><div class='comments'><p>First!</p></div></article><footer>About</footer><script>x()</script></body></html>")
    rows = [(i, "u", page) for i in range(20)] + [(20, None, None), (21, "u", ""), (22, "u", "<p")]
    got = {r["page_id"]: r["text"] for r in dom_boosting.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Head & line\nSome bold text that is long enough." and got[20] == got[21] == ""


def test_page_words_on_wrappers(spark):
    inner = (f"<nav><ul><li><a href=/a>Home</a></ul></nav>%s<h1>Head</h1><p>{passage(1, 60)}</p><p>{passage(2, 60)}</p>"
             "<div class='comments'><p>First!</p></div>%s<footer>About</footer>")
    plain = "<html><body>" + inner % ("<article>", "</article>") + "</body></html>"
    wrapped = ["<body class='has-sidebar'>" + inner % ("<article>", "</article>"),
               "<body><form>" + inner % ("<article>", "</article>") + "</form>",
               "<body>" + inner % ("<div class='content-with-sidebar'><article>", "</article></div>"),
               "<body>" + inner % ("<main><div class='content-with-sidebar'>", "</div></main>"),
               "<body class='has-sidebar'>" + inner % ("<div>", "</div>")]
    rows = [(i, "u", page) for i, page in enumerate(wrapped + [plain] * 40)]
    got = {r["page_id"]: r["text"] for r in dom_boosting.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == [f"Head\n{passage(1, 60)}\n{passage(2, 60)}"] * 6


def test_page_whose_head_is_not_closed():
    for body in ("<body><p>Seen</p>", "<p>Seen", "<span>Seen</span>", "Seen"):
        _, blocks, _ = dom_boosting.page_elements(f"<html><head><title>No</title><template><p>No</p></template><meta name=a>{body}")
        assert [b for b in blocks if b] == ["Seen"]


def test_separators_across_blocks(spark, tmp_path):
    tokens = np.array([5, 6, 0, 0, 7, 8, 9, 10, 11, 0, 12, 13], dtype=np.uint16)
    (tmp_path / "a.bin").write_bytes(tokens.tobytes())
    files = spark.createDataFrame([(str(tmp_path / "a.bin"), 24), (None, 8), (str(tmp_path / "empty"), 0)], "path string, n_bytes long")
    for block in (2, 6, 10, 1000):
        got = separator_scan.document_lengths(files, 0, block_bytes=block).orderBy("document").collect()
        assert [(r["document"], r["n_tokens"], r["ended"]) for r in got] == [(0, 2, True), (1, 0, True), (2, 5, True), (3, 2, False)]


def test_automaton_finds_the_best_pieces():
    codec = piece_viterbi.PieceCodec.__new__(piece_viterbi.PieceCodec)
    pieces = [" ", "a", "b", "ab", "ba", "aba", " a", " ab", "bab"]
    codec.vocabulary = tuple((p.encode(), 300 + i, -float(i * i % 7) - 1) for i, p in enumerate(pieces))
    codec.byte_ids, codec.byte_score, codec.n_ids = np.arange(256), -50.0, 400
    texts = ["abab", "", " bab a", "a▁b", "é\n", "b" * 40]
    for _, data, offsets in piece_viterbi.bh.text_chunks(pa.array(texts)):
        ids, counts = codec.encode(data, offsets)
        back, places = codec.decode(ids, counts)
        assert (back == data).all() and (places == offsets).all()
    score = {i: s for _, i, s in codec.vocabulary}
    best = [0.0]
    for end in range(1, 6):
        best.append(max([best[end - 1] - 50] + [best[end - len(p)] + s for p, _, s in codec.vocabulary if b" abab"[:end].endswith(p)]))
    assert sum(score[i] for i in ids[:counts[0]].tolist()) == best[-1]


def test_class_names_of_headings_and_paragraphs(spark):
    # Made-up pages: classes of text blocks name looks and subjects, those of wrappers their purpose.
    names = ["section-header", "share-price", "search-term", "menu-item-title", "social-history"]
    inner = "".join(f"<h2 class='{n}'>Part {k}</h2><p class='{n}'>{passage(k, 40)}</p>" for k, n in enumerate(names))
    extra = ("<div class='ad-slot'><p>Buy now</p></div><section id='comments'><h3>Replies</h3><div><p>" + passage(90, 60)
             + "</p></div></section><p class='advert'>Sponsored</p>")
    odd = f"<html><body><nav>Home</nav><article><h1>Head</h1>{inner}{extra}</article><footer>About</footer></body></html>"
    plain = (f"<html><body><nav>Home</nav><article><h1>Head</h1><p>{passage(1, 60)}</p><p>{passage(2, 60)}</p></article>"
             "<div class='comments'><p>First!</p></div><footer>About</footer></body></html>")
    rows = [(i, "u", page) for i, page in enumerate([odd] + [plain] * 40)]
    got = {r["page_id"]: r["text"] for r in dom_boosting.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Head\n" + "\n".join(f"Part {k}\n{passage(k, 40)}" for k in range(len(names)))
    assert got[1] == f"Head\n{passage(1, 60)}\n{passage(2, 60)}"


def test_stray_tags_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        page, blocks, _ = dom_boosting.page_elements("<p>x" + "<b>" * n + "</i>" * n + "</p><p>y")
        assert blocks == ["x", "y"]
        return time.process_time() - start
    seconds(1_000)
    assert seconds(80_000) < 40 * max(seconds(8_000), 0.005)


def test_comparisons_do_not_grow_with_the_square_of_near_copies(spark, monkeypatch):
    # Made-up texts: copies of one text, each with another word replaced at one place, so that only
    # copies changed at nearby places are similar.
    rng = np.random.default_rng(1)
    texts = []
    for i in range(600):
        words = [f"w{k}" for k in range(60)]
        words[rng.integers(60)] = f"x{i}"
        texts.append((i, " ".join(words)))
    compared, similar_pairs = [], shingle_join.similar_pairs
    monkeypatch.setattr(shingle_join, "similar_pairs", lambda pairs, *rest: (
        compared.append(pairs.count()), similar_pairs(pairs, *rest))[1])
    found = shingle_join.shingle_components(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}
    assert sum(compared) < 10 * len(texts), compared


def test_a_document_that_comes_twice_shares_no_more_with_others(spark):
    words = [f"w{k}" for k in range(104)]  # 100 shingles, of which the other text keeps 83: 83 of 117
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join(words[:87] + [f"x{k}" for k in range(17)]))]
    found = shingle_join.shingle_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["component_id"]) for r in found.collect()) == [(1, 1), (1, 1), (2, 2)]
