"""Quality classifier trained without labels.

Overlapping heuristics each vote a text good or bad, or abstain.  Expectation-maximisation
estimates from the votes of the whole corpus how accurate each heuristic is, and with that how
probably good a text with given votes is.  These probabilities train a linear scorer on hashed
features of form and wording, which judges every text, also those on which most heuristics
abstain.  Abuse in ordinary prose shows in the words alone: one heuristic knows plain insults,
and the scorer learns the words that go with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import byte_hashing as bh
from .staging import without_ids

ABSTAIN, BAD, GOOD = 0, 1, 2
# The scorer is fitted on about this many documents, picked by a hash of their id.
TRAINING_DOCUMENTS = 8_000
FEATURE_BITS = 12
REPEAT_WORDS = 8
MIN_WORDS = 10
# Frequent function words of the corpus's languages.
FUNCTION_WORDS = ("the of and to in a is that for it der die und den von zu das mit de la le les des en un que est "
                  "el y los se del las por con")
# Insults that have no other common meaning.
ABUSIVE_WORDS = (
    "idiot idiots idiotic moron morons moronic imbecile imbeciles stupid dumbass scum scumbag scumbags loser losers retard retards "
    "bastard bastards bitch bitches asshole assholes arsehole fuck fucks fucker fuckers fucking motherfucker shithead bullshit "
    "cunt cunts whore whores slut sluts wanker wankers twat dickhead jackass "
    "idioten vollidiot dummkopf trottel arschloch arschlöcher schlampe hurensohn wichser depp deppen missgeburt abschaum fotze "
    "connard connards connasse salope salopes pute putes enculé enculés crétin crétins abruti abrutis bâtard bâtards "
    "idiota idiotas imbécil imbéciles estúpido estúpida estúpidos gilipollas cabrón cabrones puta putas pendejo pendejos hijoputa")
# Votes: measure, bad from, good up to (or, if the first is less, bad up to and good from).
RULES = (
    ("symbols", 0.04, 0.005),         # share of bytes that are symbols such as # * $ % & | < >
    ("capitals", 0.30, 0.10),         # share of bytes that are capitals
    ("repeats", 0.30, 0.05),          # share of word runs that occurred before in the text
    ("same_words", 0.70, 0.55),       # share of words that occurred before in the text
    ("marked_words", 0.20, 0.08),     # share of words that end with a symbol or exclamation mark
    ("function_words", 0.02, 0.10),   # share of words that are function words
    ("word_bytes", 11.0, 8.0),        # mean length of the words
    ("abusive_words", 0.004, 0.001),  # share of words that are insults
)
# Abuse comes with good form as often as with bad, so its votes stay out of the estimate for the
# rules of form.  A text with a bad vote on abuse is so probably fit to keep.
FORM_RULES = len(RULES) - 1
FIT_IF_ABUSIVE = 0.05
# Kinds of fault that form can have, by the rules that mostly show them.  A bad text mostly has one
# kind only, so the rules of the other kinds rightly call it good.
FAULT_KINDS = (("symbols", "capitals", "marked_words", "function_words", "word_bytes"), ("repeats", "same_words"))
# What the estimate starts from: how often a rule votes bad on texts with a fault of its kind, with
# one of another kind, and on good texts.  It counts as much as the votes on PRIOR_TEXTS texts of each
# class, so that it decides in a handful of texts and the votes do in a corpus.
EXPECTED_BAD = (0.6, 0.1, 0.02)
PRIOR_TEXTS = 100
# Classes of bytes whose runs of three are the scorer's features, with the measures by size.
BYTE_CLASS = np.full(256, 1, dtype=np.int64)
for _k, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f",
                             b"\n", b".", b",", b"!?", b"|", b"#*$%&<>", b"'\"()-:;", b"@/_=+~^`\\[]{}"), start=2):
    BYTE_CLASS[list(_bytes)] = _k
STEPS = 8
# The scorer's words are runs of letters without regard to A-Z's case.  Their shares of a text are
# small and count WORD_SCALE times.  Only words are used that stand in WORD_TEXTS texts of the sample
# or more, and in bad ones by WORD_EXCESS standard deviations more often than by chance; with all
# words the scorer would learn the sample by heart.
WORD_BITS = 18
WORD_SCALE = 30.0
WORD_TEXTS = 10
WORD_EXCESS = 5.0
LETTER = np.arange(256) >= 128
LETTER[[*range(65, 91), *range(97, 123)]] = True


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text, one column for each rule; nan where a text has too few words to
    judge its form."""
    n = len(offsets) - 1
    start, end, text = bh.word_ranges(data, offsets)
    words = bh.range_hashes(bh.prefix_hashes(data), start, end)
    n_words = np.bincount(text, minlength=n)
    n_bytes = np.diff(offsets)
    share = lambda flags, of: np.bincount(text, weights=flags, minlength=n) / np.maximum(of, 1)
    known = bh.word_hashes(*_joined(FUNCTION_WORDS.split()))[0]
    plain, plain_text = _plain_words(data, offsets)
    abusive = np.isin(plain, bh.word_hashes(*_joined(ABUSIVE_WORDS.split()))[0])
    kind = BYTE_CLASS[data]
    columns = {
        "symbols": bh.sums_by_text((kind == 10) | (kind == 11), offsets) / np.maximum(n_bytes, 1),
        "capitals": bh.sums_by_text(kind == 3, offsets) / np.maximum(n_bytes, 1),
        "repeats": _seen_before(*bh.sequence_hashes(words, text, n, REPEAT_WORDS), n),
        "same_words": np.where(n_words <= 400, _seen_before(words, text, n), np.nan),
        "marked_words": share(np.isin(kind[end - 1], (9, 10, 11)), n_words),
        "function_words": share(np.isin(words, known), n_words),
        "word_bytes": share(end - start, n_words),
        "abusive_words": np.bincount(plain_text, weights=abusive, minlength=n) / np.maximum(n_words, 1),
    }
    out = np.stack([columns[name] for name, _, _ in RULES], axis=1)
    out[n_words < MIN_WORDS, :FORM_RULES] = np.nan
    return out


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bh.word_hashes(bh.UPPER_TO_LOWER[data], offsets, LETTER)


def _seen_before(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Each text's share of hashes that repeat an earlier one."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    return np.bincount(text[1:][again], minlength=n) / np.maximum(np.bincount(text, minlength=n), 1)


def _joined(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = [w.encode() for w in words]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


def votes(values: np.ndarray) -> np.ndarray:
    bad, good = (np.array([r[k] for r in RULES]) for k in (1, 2))
    high = bad > good
    values = np.where(high, values, -values)
    bad, good = np.where(high, bad, -bad), np.where(high, good, -good)
    return np.where(values >= bad, BAD, np.where(values <= good, GOOD, ABSTAIN))


def patterns(documents: DataFrame) -> DataFrame:
    """``pattern, n``: how many documents got each combination of votes (at most 3 to the
    power of the number of rules)."""
    def count(batches):
        for batch in batches:
            for _, data, offsets in bh.text_chunks(batch.column("text")):
                code = votes(measures(data, offsets)) @ 3 ** np.arange(len(RULES))
                found, n = np.unique(code, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pattern", "n"])

    return (documents.select("text").mapInArrow(count, "pattern long, n long")
            .groupBy("pattern").agg(F.sum("n").alias("n")))


def vote_model(cast: np.ndarray, n: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.  ``cast`` has one row for each pattern and one
    column for each rule of form, ``n`` the texts with that pattern.

    Every text is good or has one kind of fault, and given that the rules err independently.
    Returns how probably a text of each pattern is good, and how often each rule votes bad, with a
    row for each kind of fault and a last one for good texts.  Abstaining tells nothing."""
    names = [name for name, _, _ in RULES[:FORM_RULES]]
    own, other, sound = EXPECTED_BAD
    expected = np.array([[own if name in kind else other for name in names] for kind in FAULT_KINDS]
                        + [[sound] * FORM_RULES])
    says_bad, says_good = (cast == BAD).astype(float), (cast == GOOD).astype(float)
    rates, share = expected, np.array([0.1] * len(FAULT_KINDS) + [1 - 0.1 * len(FAULT_KINDS)])
    for _ in range(rounds):
        score = np.log(share) + says_bad @ np.log(rates).T + says_good @ np.log(1 - rates).T
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weight = chance * n[:, None]
        share = (weight.sum(axis=0) + 1) / (n.sum() + len(share))
        rates = (weight.T @ says_bad + PRIOR_TEXTS * expected) / (weight.T @ (says_bad + says_good) + PRIOR_TEXTS)
    return chance[:, -1], rates


def good_probability(pattern: np.ndarray, n: np.ndarray) -> dict[int, float]:
    """How probably a text with each pattern of votes is good in form and not abusive."""
    cast = pattern[:, None] // 3 ** np.arange(len(RULES)) % 3
    good = vote_model(cast[:, :FORM_RULES], n)[0] * np.where(cast[:, FORM_RULES] == BAD, FIT_IF_ABUSIVE, 1.0)
    return dict(zip(pattern.tolist(), good.tolist()))


def _features(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed class triples at each byte, one hashed feature for each step of the measures
    ``values``, and the hashed words with their texts."""
    kind = BYTE_CLASS[data]
    triple = kind.copy()
    triple[1:] += 16 * kind[:-1]
    triple[2:] += 256 * kind[:-2]
    limits = np.array([[bad, good] for _, bad, good in RULES])
    step = np.nan_to_num((values - limits.min(axis=1)) / np.ptp(limits, axis=1) * (STEPS - 2) + 1)
    step = np.clip(step, 0, STEPS - 1).astype(np.int64) + STEPS * np.arange(len(RULES)) + (1 << 20)
    hashed = lambda x: (bh.mixed(x.astype(np.uint64)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    word, text = _plain_words(data, offsets)
    return hashed(triple), hashed(step), (word >> np.uint64(64 - WORD_BITS)).astype(np.int64) + (1 << FEATURE_BITS), text


def train_scorer(documents: DataFrame, good: dict[int, float], size: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the hashed features, the bias last, by logistic regression on the
    probabilities of a sample."""
    def sparse(batches):
        for batch in batches:
            for _, data, offsets in bh.text_chunks(batch.column("text")):
                values = measures(data, offsets)
                triple, step, word, text = _features(data, offsets, values)
                code = votes(values) @ 3 ** np.arange(len(RULES))
                first = np.searchsorted(text, np.arange(len(code) + 1))
                for i in range(len(code)):
                    at, n = np.unique(triple[offsets[i]:offsets[i + 1]], return_counts=True)
                    words, n_words = np.unique(word[first[i]:first[i + 1]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([good[int(code[i])]]), pa.array([np.concatenate([at, step[i], words])], pa.list_(pa.int64())),
                         pa.array([np.concatenate([n / max(1, n.sum()), np.full(len(RULES), 1 / len(RULES)),
                                                   WORD_SCALE * n_words / max(1, n_words.sum())])], pa.list_(pa.float64()))],
                        ["good", "at", "value"])

    n_weights = (1 << FEATURE_BITS) + (1 << WORD_BITS)
    cells = max(1, documents.count() // size)
    sample = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(cells)) == 0) if cells > 1 else documents
    rows = sample.select("text").mapInArrow(sparse, "good double, at array<long>, value array<double>").toArrow()
    if not len(rows):
        return np.zeros(n_weights + 1)
    target = rows.column("good").to_numpy()
    lists = rows.column("at").combine_chunks()
    row = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    at, value = lists.flatten().to_numpy(), rows.column("value").combine_chunks().flatten().to_numpy()
    texts, bad = np.bincount(at, minlength=n_weights), np.bincount(at, 1 - target[row], n_weights)
    share = 1 - target.mean()
    telling = (texts >= WORD_TEXTS) & (bad - share * texts > WORD_EXCESS * np.sqrt(share * (1 - share) * texts))
    known = (at < 1 << FEATURE_BITS) | telling[at]
    row, at, value = row[known], at[known], value[known]
    weights, squares, bias = np.zeros(n_weights), np.full(n_weights, 1e-8), 0.0
    for _ in range(150):
        score = np.bincount(row, weights=weights[at] * value, minlength=len(rows)) + bias
        error = 1 / (1 + np.exp(-score)) - target
        slope = np.bincount(at, weights=error[row] * value, minlength=len(weights)) / len(rows)
        squares += slope ** 2
        weights -= slope / np.sqrt(squares)
        bias -= error.mean()
    return np.append(weights, bias)


def quality_scores(documents: DataFrame) -> DataFrame:
    """``doc_id, label, score, kept``: the probability of being good by the votes and by the
    scorer, and whether the scorer's is at least a half.  Null and empty texts are scored by
    the bias and the abstaining votes alone, and never kept.  Rows are judged one by one, so
    repeated and null ids are carried through."""
    documents = documents.select("doc_id", "text")
    found = patterns(documents).toArrow()
    good = good_probability(found.column("pattern").to_numpy(), found.column("n").to_numpy())
    weights = train_scorer(documents, good)

    def score(batches):
        for batch in batches:
            for row, data, offsets in bh.text_chunks(batch.column("text")):
                values = measures(data, offsets)
                triple, step, word, text = _features(data, offsets, values)
                n_words = np.bincount(text, minlength=len(values))
                linear = (bh.sums_by_text(weights[triple], offsets) / np.maximum(np.diff(offsets), 1)
                          + weights[step].mean(axis=1) + weights[-1]
                          + WORD_SCALE * np.bincount(text, weights[word], len(values)) / np.maximum(n_words, 1))
                chance = 1 / (1 + np.exp(-linear))
                label = [good[int(k)] for k in votes(values) @ 3 ** np.arange(len(RULES))]
                kept = (chance >= 0.5) & (bh.sums_by_text(bh.NOT_SPACE[data], offsets) > 0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(chance)), pa.array(label, pa.float64()),
                                                  pa.array(chance), pa.array(kept)], ["doc_id", "label", "score", "kept"])

    return documents.mapInArrow(score, "doc_id long, label double, score double, kept boolean")


def good_documents(documents: DataFrame) -> DataFrame:
    """``documents`` without those that the classifier rejects.  Rows that share an id are kept
    or dropped together; documents without an id are kept."""
    return without_ids(documents, quality_scores(documents).filter("NOT kept"), "quality")
