"""Removal of passages that repeat across the corpus, found as windows of three lines, or of
fewer where these are long or the whole document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import skew_join

WINDOW_LINES = 3
# Fewer lines are a window of their own if they hold more words than this.
MANY_WORDS = 50


def _line_windows(documents: DataFrame, lines: int) -> DataFrame:
    """``doc_id, first, last, hash_a, hash_b`` for every run of ``lines`` consecutive lines
    that are not blank, and for shorter runs that just exceed MANY_WORDS or are all the document
    has.  Blank lines between them belong to the run."""
    filled = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        F.trim(x).alias("words"), i.alias("at"), F.size(F.split(F.trim(x), r"\s+")).alias("n"))), lambda x: x["words"] != "")
    rows = documents.select("doc_id", filled.alias("filled")).filter(F.size("filled") > 0)

    def window(i: Column, length: int) -> Column:
        inside = [F.get("filled", i + k) for k in range(length)]
        total = lambda some: sum((x["n"] for x in some), F.lit(0))
        if length < lines:
            wanted = (((total(inside) > MANY_WORDS) & (total(inside[:-1]) <= MANY_WORDS))
                      | ((i == 0) & (F.size("filled") == length)))
        else:  # lines that are windows of their own need no common one
            wanted = (i + length <= F.size("filled")) & (F.least(*(x["n"] for x in inside), F.lit(MANY_WORDS + 1)) <= MANY_WORDS
                                                         if lines > 1 else F.lit(True))
        words = [x["words"] for x in inside]
        return F.when(wanted, F.struct(inside[0]["at"].alias("first"), inside[-1]["at"].alias("last"),
                                       F.xxhash64(*words).alias("hash_a"), F.xxhash64(F.lit(1), *words).alias("hash_b")))

    starts = F.sequence(F.lit(0), F.size("filled") - 1)
    found = F.flatten(F.transform(starts, lambda i: F.array(*(window(i, k) for k in range(1, lines + 1)))))
    return (rows.select("doc_id", F.explode(F.filter(found, lambda w: w.isNotNull())).alias("w"))
            .select("doc_id", "w.*"))


def repeated_line_runs(documents: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """``doc_id, first, last``: the maximal runs of lines, numbered from 0, that are covered
    by windows which occur earlier in the corpus (in a document of lesser id, or earlier in
    the same document)."""
    windows = _line_windows(documents.filter("doc_id IS NOT NULL"), lines)
    key = ["hash_a", "hash_b"]
    origin = (windows.groupBy(*key).agg(F.min(F.struct("doc_id", "first")).alias("origin"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select(*key, "origin"))
    later = (skew_join(windows, origin, key).filter(F.struct("doc_id", "first") > F.col("origin"))
             .select("doc_id", "first", "last"))
    order = Window.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new_run = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    runs = later.withColumn("_new", new_run).withColumn("_run", F.sum("_new").over(order))
    return (runs.groupBy("doc_id", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("_run"))


def remove_repeated_lines(documents: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """``documents`` with the repeated line runs taken out of ``text``, and with
    ``n_lines`` and ``n_removed``, the lines before and those taken out.

    Lines are compared without the blanks around them.  The first occurrence of a window
    stays.  Null texts (no lines), blank ones and documents without an id stay as they are.  Rows that share an id count as
    one document.  Columns already named n_lines or n_removed are replaced."""
    runs = (repeated_line_runs(documents.select("doc_id", "text"), lines)
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_runs")))
    split = F.split("text", "\n")
    joined = documents.drop("n_lines", "n_removed").join(runs, "doc_id", "left")

    def between(i: Column) -> Column:
        start = F.coalesce(F.get("_runs", i - 1)["last"] + 1, F.lit(0))
        stop = F.coalesce(F.get("_runs", i)["first"], F.size(split))
        return F.slice(split, start + 1, F.greatest(stop - start, F.lit(0)))

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("_runs")), between)), "\n")
    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    columns = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    return joined.select(
        *(F.when(F.col("_runs").isNull(), F.col(c)).otherwise(kept).alias(c) if c == "text" else c for c in columns),
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"))
