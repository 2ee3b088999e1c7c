"""Quality rules: how far a document's letters and common words are from its language's.

Two histograms describe a document: its characters by class, and its words by the language's
most common ones.  The references are the same histograms summed over the language's documents
that pass plain rules on length, repetition and symbols.  A document is rejected when the
Jensen-Shannon distance to a reference is too large and it is long enough to judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import Staging

SPACE = r"[\x20\x09-\x0D]+"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# The most frequent words of running text in each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he his but",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
}
# Histograms are compared only for documents of at least so many characters or words.
MIN_CHARACTERS = 100
MIN_COMMON_FROM_WORDS = 80
# Documents with a larger share of symbols don't enter the references.
REFERENCE_SYMBOL_PERCENT = 1
# Greatest distances (0 to 1) of documents that are kept.  Short texts stray further by
# chance: SAMPLING_ERROR divided by the square root of the number of words is allowed for.
MAX_CHARACTER_DISTANCE = 0.15
MAX_WORD_DISTANCE = 0.2
SAMPLING_ERROR = 0.7


def _repeat_words(windows: str) -> tuple[Column, Column, Column]:
    """Steps that count the words inside windows that occur twice: the windows by hash and
    start, the starts of repeated ones in order, and the words that these cover."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    same = lambda x, i: F.coalesce(F.get("_ordered", i)["hash"] == x["hash"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter("_ordered", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))
    steps = F.transform("_starts", lambda at, i: F.least(F.coalesce(F.get("_starts", i + 1) - at, F.lit(REPEAT_WORDS)),
                                                          F.lit(REPEAT_WORDS)))
    return ordered, starts, F.aggregate(steps, F.lit(0).cast("long"), lambda n, x: n + x)


def document_measures(documents: DataFrame) -> DataFrame:
    """``doc_id, lang``, the plain counts of each text and its two histograms."""
    lang = F.lower(F.trim("lang"))
    common = F.coalesce(*(F.when(lang == k, F.array(*map(F.lit, v.split()))) for k, v in COMMON_WORDS.items()),
                        F.array().cast("array<string>"))
    d = documents.select("doc_id", lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text"), common.alias("common"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    d = (d.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
         .withColumn("lines", lines)
         .withColumn("rest", F.regexp_replace("text", r"[\p{Ll}\p{Lo}\p{M}]+", ""))
         .withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)))
         .withColumn("known", F.filter(F.transform("words", lambda w: F.lower(w)), lambda w: F.array_contains("common", w))))
    none = F.array().cast("array<bigint>")
    windows = F.transform(F.sequence(F.lit(0), F.size("codes") - REPEAT_WORDS),
                          lambda i: F.xxhash64(*(F.get("codes", i + k) for k in range(REPEAT_WORDS))))
    d = d.withColumn("_windows", F.when(F.size("codes") >= REPEAT_WORDS, windows).otherwise(none))
    d = d.withColumn("_windows", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.col("_windows")).otherwise(none))
    ordered, starts, covered = _repeat_words("_windows")
    d = d.withColumn("_ordered", ordered).withColumn("_starts", starts)
    without = lambda kind: F.length("rest") - F.length(F.regexp_replace("rest", kind, ""))
    counts = {"upper": r"\p{Lu}+", "digit": r"\p{Nd}+", "space": r"\s+", "symbol": r"[#*$%&|<>]+"}
    d = d.select("doc_id", "lang", "known", "common", "words", "lines", "rest", covered.alias("n_repeat_words"),
                 F.length("text").alias("n_characters"), *(without(v).alias(k) for k, v in counts.items()))
    other = F.length("rest") - sum(F.col(k) for k in counts)
    return d.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.col("symbol").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.array(F.col("n_characters") - F.length("rest"), *counts, other).cast("array<double>").alias("characters"),
        F.concat(F.transform("common", lambda c: F.size(F.filter("known", lambda w: w == c))),
                 F.array(F.size("words") - F.size("known"))).cast("array<double>").alias("word_use"))


def jensen_shannon(p: str, q: str) -> Column:
    """The distance (0 to 1) of two histograms of the same bins; null if one is empty."""
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda n, x: n + x)
    share = lambda c: F.when(total(c) > 0, F.transform(c, lambda x: x / total(c)))
    term = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    parts = F.zip_with(share(F.col(p)), share(F.col(q)), lambda x, y: term(x, (x + y) / 2) + term(y, (x + y) / 2))
    return F.sqrt(F.greatest(total(parts) / 2, F.lit(0.0)))


def divergence_rules(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, character_distance, word_distance`` for every document.

    Null texts count as empty and fail for their length.  A null or unlisted ``lang`` forms a
    group of its own: its characters are compared, its common words are not."""
    d = Staging(documents.sparkSession, "divergence").keep(document_measures(documents), "measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    d = d.withColumn("base_failed", failed)
    summed = lambda c, n: F.array(*(F.sum(F.coalesce(F.get(c, F.lit(i)), F.lit(0.0))) for i in range(n)))
    bins = 1 + max(len(v.split()) for v in COMMON_WORDS.values())
    reference = (d.filter(~F.col("base_failed") & (100 * F.col("n_symbols") <= REFERENCE_SYMBOL_PERCENT * F.col("word_chars")))
                 .groupBy("lang")
                 .agg(summed("characters", 6).alias("all_characters"), summed("word_use", bins).alias("all_word_use"))
                 .withColumnRenamed("lang", "_lang"))
    d = d.join(reference, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    d = (d.withColumn("character_distance", F.when(F.aggregate("characters", F.lit(0.0), lambda n, x: n + x) >= MIN_CHARACTERS,
                                                   jensen_shannon("characters", "all_characters")))
         .withColumn("word_distance", F.when((F.col("n_words") >= MIN_COMMON_FROM_WORDS) & (F.size("word_use") == bins),
                                             jensen_shannon("word_use", "all_word_use"))))
    chance = SAMPLING_ERROR / F.sqrt(F.greatest("n_words", F.lit(1)))
    near = ((F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE + chance)
            & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE + chance))
    return d.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & near).alias("kept"), "character_distance", "word_distance")
