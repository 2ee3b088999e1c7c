"""Finds benchmark passages in documents with a prefix-filtered set join.

Every benchmark item is cut into windows of ten words, a shorter item being one window.  The
members of a window's set are its word shingles with their places.  A document contains the
window only if it has all of them, so one shingle, the window's rarest in the corpus, is its
whole necessary prefix.  Documents are joined on that shingle alone.  The place of the shingle
fixes where the window would start, and the shingles around it decide whether it is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import Staging, skew_join, small_side, without_ids

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def item_words(text: str) -> Column:
    """Words: runs of digits, letters a to z and characters beyond ASCII, after A-Z are
    lower-cased.  Null gives none."""
    plain = F.octet_length(text) == F.length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingles(words: str, size: int) -> Column:
    """The hash of every run of ``size`` words, by its start."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                       lambda i: F.xxhash64(F.lit(size), *(F.get(words, i + k) for k in range(size))))
    return F.when(F.size(words) >= size, runs).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (``window_id, size, n_words, shingles``) and the items of each
    (``window_id, item_id``)."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), item_words("text").alias("words"))
             .filter((F.size("words") > 0) & F.col("item_id").isNotNull()).distinct()
             .withColumn("n_words", F.least(F.size("words"), F.lit(window)))
             .withColumn("size", F.least("n_words", F.lit(SHINGLE_WORDS))))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("n_words") + 1)
    cut = items.select("item_id", "n_words", "size", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, F.col("n_words")))).alias("words"))
    of_size = [F.when(F.col("size") == k, _shingles("words", k)) for k in range(1, SHINGLE_WORDS + 1)]
    cut = (cut.withColumn("shingles", F.coalesce(*of_size))
           .withColumn("window_id", F.sha2(F.array_join("words", " "), 256)))
    windows = cut.select("window_id", "size", "n_words", "shingles").distinct()
    return windows, cut.select("window_id", "item_id").distinct()


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, window_id, start, n_words, item_id`` for every place of a document, in words
    from 0, where a window of a benchmark item occurs word for word."""
    stage = Staging(documents.sparkSession, "decontamination")
    windows, items = benchmark_windows(benchmark, window)
    windows, items = stage.keep(windows, "windows"), stage.keep(items, "items")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    vocabulary = windows.select(F.explode("shingles").alias("shingle")).distinct()

    # Of all shingles of the corpus, only those that some window has go further.
    words = documents.filter("doc_id IS NOT NULL").select("doc_id", item_words("text").alias("words"))
    found = None
    for size in sizes:
        part = (words.select("doc_id", F.posexplode(_shingles("words", size)).alias("at", "shingle"))
                .join(small_side(vocabulary), "shingle", "left_semi"))
        found = part if found is None else found.union(part)
    if found is None:
        found = words.select("doc_id", F.lit(0).alias("at"), F.lit(0).cast("long").alias("shingle")).limit(0)
    found = stage.keep(found.distinct(), "found")

    # The rarest shingle of each window; a shingle that no document has rules the window out.
    rarity = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    placed = windows.select("window_id", "n_words", "size", "shingles", F.posexplode("shingles").alias("offset", "shingle"))
    prefix = (placed.join(rarity, "shingle", "left").groupBy("window_id", "n_words", "shingles")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
              .filter("rarest.n > 0")
              .select("window_id", "n_words", "shingles", "rarest.shingle", "rarest.offset"))

    # Each found shingle with its neighbours in the document, as many as a window can have.
    reach = window - 1
    near = Window.partitionBy("doc_id").orderBy("at", "shingle").rowsBetween(-reach * len(sizes or [1]), reach * len(sizes or [1]))
    around = found.withColumn("around", F.collect_list(F.struct("at", "shingle")).over(near))
    start = F.col("at") - F.col("offset")
    wanted = F.transform("shingles", lambda s, i: F.struct((start + i).alias("at"), s.alias("shingle")))
    hits = (skew_join(around, small_side(prefix), ["shingle"])
            .filter(start >= 0).filter(F.size(F.array_except(wanted, "around")) == 0)
            .select("doc_id", "window_id", start.alias("start"), "n_words"))
    return hits.join(small_side(items), "window_id")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every document.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark window,
    ``n_items`` the items with such windows; ``items_sha256`` is the hash of their ids, sorted
    as text and joined by commas.  Null and empty texts have no words.  Documents without an
    id are not searched.  Rows that share an id count as one document."""
    hits = benchmark_hits(documents, benchmark, window)
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    places = (hits.select("doc_id", "start", (F.col("start") + F.col("n_words")).alias("end")).distinct()
              .withColumn("done", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))))
    covered = places.groupBy("doc_id").agg(
        F.sum(F.greatest(F.col("end") - F.greatest("start", F.coalesce("done", F.lit(0))), F.lit(0))).alias("n_hit"))
    items = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    found = covered.join(items, "doc_id")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    names = F.coalesce("items", F.array().cast("array<string>"))
    return (documents.select("doc_id", F.size(item_words("text")).cast("long").alias("n_words"))
            .join(found, "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
                    F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those in which a benchmark window occurs."""
    return without_ids(documents, benchmark_hits(documents, benchmark, window), "contaminated")
