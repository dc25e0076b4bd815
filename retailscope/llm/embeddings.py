"""Near-duplicate vectors by random-hyperplane signs and exact cosines.

In each of several tables a vector's key is the sign pattern of its products with random
hyperplanes.  Vectors that share a key are compared exactly, in blocks of bounded size, so a key
with very many vectors is spread over many tasks.  The number of bits grows with the logarithm of
the row count, which keeps buckets small, and the number of tables follows from the wanted
recall at the threshold, which therefore is the same at every size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.components import connected_components
from retailscope.llm.storage import stored

BUCKET_ROWS = 64  # expected in a bucket if vectors lie evenly
BLOCK_ROWS = 1024  # of a bucket that are compared with as many others in one task
SEED = 20_071


def plan_tables(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits a key and tables, so that a pair at the threshold meets with probability ``recall``."""
    bits = min(62, max(4, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS + 1))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def sign_keys(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One key for each vector and table."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], bits * tables))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (np.int64(1) << np.arange(bits, dtype=np.int64))


def _pairs(part: pd.DataFrame, cosine: float) -> Iterator[pd.DataFrame]:
    """Links between the vectors of side 0 and side 1 that no earlier table has found."""
    a, b = part[part["side"] == 0], part[part["side"] == 1]
    same = b.empty
    b = a if same else b
    x, y = (np.stack(p["v"].to_numpy()).astype(np.float64) for p in (a, b))
    close = (x @ y.T) / np.outer(np.sqrt((x * x).sum(1)), np.sqrt((y * y).sum(1))) >= cosine
    i, j = np.nonzero(np.triu(close, 1) if same else close)
    if table := int(part["t"].iloc[0]):
        k, m = (np.stack(p["keys"].to_numpy())[:, :table] for p in (a, b))
        new = np.concatenate([(k[i[s : s + 65536]] != m[j[s : s + 65536]]).all(1) for s in range(0, len(i), 65536)] or [i == j])
        i, j = i[new], j[new]
    yield pd.DataFrame({"a": a["c"].to_numpy()[i], "b": b["c"].to_numpy()[j]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.995) -> DataFrame:
    """One row per row of ``vec_id``, ``embedding`` with its links and its group.

    Columns: ``vec_id``; ``n_links``, other vectors at ``cosine`` or above; ``component_id``, the
    smallest id that links reach; ``kept``, whether that is the own one.  Equal vectors are
    compared once and counted as often as they occur, repeated rows included.  Vectors that are
    null, empty or zero, or hold null or non-finite numbers, link with nothing, nor do vectors of
    different length.  Other columns are not read.
    """
    v = F.col("embedding")
    usable = (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, v.cast("array<double>")).alias("v"))
    classes = stored(
        rows.filter("v is not null").groupBy("v").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
        .withColumn("c", F.xxhash64("v", F.lit(SEED))),
        "vectors",
    )
    bits, tables = plan_tables(classes.count(), cosine, recall)

    @F.pandas_udf("array<bigint>")
    def keys(v: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(v), index=v.index, dtype=object)
        for _, same in v.groupby(v.map(len)):
            for i, k in zip(same.index, sign_keys(np.stack(same.to_numpy()), bits, tables)):
                out[i] = k
        return out

    marked = stored(classes.select("c", "v", keys("v").alias("keys")), "vector-keys")
    places = marked.select("c", F.size("v").alias("size"), F.posexplode("keys").alias("t", "key"))
    sizes = places.groupBy("t", "size", "key").agg(F.count("*").alias("members")).filter("members > 1")
    full = places.join(sizes, ["t", "size", "key"]).withColumn("blocks", F.ceil(F.col("members") / BLOCK_ROWS))
    # Block x of a bucket meets blocks x, x + 1, ...: a member goes to one task for each of them.
    full = full.withColumn("x", F.pmod(F.xxhash64("c"), "blocks")).withColumn("y", F.explode(F.expr("sequence(0L, blocks - 1)")))
    task = full.select(
        "c", "t", "size", "key", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), (F.col("x") > F.col("y")).cast("int").alias("side")
    )
    members = task.join(marked, "c").select("t", "size", F.col("key"), "x", "y", "side", "c", "v", "keys")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        if part["x"].iloc[0] != part["y"].iloc[0] and part["side"].nunique() < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        return next(_pairs(part, cosine))

    links = stored(members.groupBy("t", "size", "key", "x", "y").applyInPandas(compare, "a bigint, b bigint"), "links")
    both = links.union(links.select("b", "a")).toDF("c", "other")
    counts = both.join(classes.select(F.col("c").alias("other"), "n"), "other").groupBy("c").agg(F.sum("n").alias("others"))
    roots = connected_components(links).withColumnRenamed("node", "c")
    grouped = classes.join(counts, "c", "left").join(roots, "c", "left").withColumn("root", F.coalesce("root", "c"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    found = grouped.join(least, "root").select("v", "component_id", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    return (
        rows.join(found, "v", "left")
        .withColumn("component_id", F.when(F.col("v").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_duplicate_embeddings(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole table ``embeddings`` at cosine 0.95."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
