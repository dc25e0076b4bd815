"""Document lengths in flat token files that have no index.

A file is token ids back to back, each document closed by an end-of-document id.  Files are read
in blocks by many tasks; each finds its separators with one vectorised comparison.  A prefix scan
over the blocks' counts and last separators then gives every document its number in the file and
stitches those that cross blocks.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.llm.storage import stored

BLOCK_TOKENS = 4_000_000


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def document_lengths(
    spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """``path``, ``document`` (from 0 in its file) and ``n_tokens``, the separator not counted.

    Tokens after a file's last separator are a document too.  Two separators in a row enclose an
    empty document; an empty file has none.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).select("path", F.expr(f"length div {width}").alias("tokens"))
    blocks = files.filter("tokens > 0").select("path", "tokens", F.explode(F.expr(f"sequence(0L, tokens - 1, {block_tokens}L)")).alias("start"))

    def separators(paths: pa.Array, starts: pa.Array, totals: pa.Array) -> pa.Array:
        out = []
        for name, start, total in zip(paths.to_pylist(), starts.to_pylist(), totals.to_pylist()):
            system, local = open_path(name)
            with system.open_input_file(local) as f:
                data = f.read_at(min(block_tokens, total - start) * width, start * width)
            ids = np.frombuffer(data, dtype)
            ends = np.flatnonzero(ids == end_id) + start
            if start + len(ids) == total and ids[-1] != end_id:
                ends = np.append(ends, total)
            out.append(ends)
        return pa.array(out, pa.list_(pa.int64()))

    ends = F.arrow_udf(separators, "array<bigint>")("path", "start", "tokens").alias("ends")
    found = stored(blocks.repartition("path", "start").select("path", "start", ends), "separators")
    # One small row a block: even a file of terabytes has only some hundred thousand.
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "start", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last")).select(
        "path",
        "start",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("before"),
    )
    lengths = F.transform("ends", lambda x, i: x - F.when(i == 0, F.col("before")).otherwise(F.get("ends", i - 1)) - 1)
    rows = found.join(carried, ["path", "start"]).select("path", "documents", F.posexplode(lengths).alias("i", "n_tokens"))
    return rows.select("path", (F.col("documents") + F.col("i")).alias("document"), "n_tokens")
