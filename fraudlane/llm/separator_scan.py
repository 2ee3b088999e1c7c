"""Document lengths of flat token files that have no index.

A flat token file is nothing but token ids, each document ended by a separator id.  Files are
cut into blocks that are searched for separators independently.  Documents run across block
borders, so a running maximum over a file's blocks carries the place of the last separator
forward, and each length is the distance between two separators.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20


def separator_places(files: DataFrame, separator: int, dtype: str = "uint16", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, first, n_tokens, ends`` of every block of the files (``path, n_bytes``): its
    first token's place in the file, its size, and the places of separators inside it."""
    width = np.dtype(dtype).itemsize
    step = max(width, block_bytes - block_bytes % width)
    blocks = (files.filter(F.col("n_bytes") >= width)
              .select("path", "n_bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - width, F.lit(step).cast("long"))).alias("start"))
              .repartition("path", "start"))

    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    data = file.read_at(min(step, row["n_bytes"] - row["start"]), row["start"])
                tokens = np.frombuffer(data, dtype=dtype, count=len(data) // width)
                ends = np.flatnonzero(tokens == separator)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["start"] // width]), pa.array([len(tokens)]), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "first", "n_tokens", "ends"])

    return blocks.mapInArrow(scan, "path string, first long, n_tokens long, ends array<long>")


def document_lengths(files: DataFrame, separator: int, dtype: str = "uint16", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, document, n_tokens, ended`` for every document of the files, numbered from 0 in
    each; the separator is not counted.

    ``files`` has ``path`` (a URI or absolute path) and ``n_bytes``; repeated files are read
    once, null paths and empty files give nothing.  Two separators in a row enclose a document
    without tokens.  Tokens after the last separator are a document with ``ended`` false.  A
    last incomplete token is ignored."""
    files = files.filter("path IS NOT NULL").select("path", "n_bytes").distinct()
    blocks = separator_places(files, separator, dtype, block_bytes)
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.col("first") + F.element_at("ends", -1))
    final = F.lead("first").over(Window.partitionBy("path").orderBy("first")).isNull()
    placed = (blocks.withColumn("_last", last)
              .withColumn("open", F.coalesce(F.max("_last").over(before) + 1, F.lit(0)))
              .withColumn("done", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
              .withColumn("final", final))
    own = placed.select("path", "done", F.posexplode(F.transform("ends", lambda end, i: F.struct(
        (F.col("first") + end - F.when(i > 0, F.col("first") + F.get("ends", i - 1) + 1).otherwise(F.col("open"))).alias("n_tokens"))))
        .alias("at", "x")).select("path", (F.col("done") + F.col("at")).alias("document"), "x.n_tokens", F.lit(True).alias("ended"))
    rest = (placed.filter("final").select(
        "path", (F.col("done") + F.size("ends")).alias("document"),
        (F.col("first") + F.col("n_tokens") - F.coalesce(F.col("_last") + 1, "open")).alias("n_tokens"), F.lit(False).alias("ended"))
        .filter("n_tokens > 0"))
    return own.union(rest)
