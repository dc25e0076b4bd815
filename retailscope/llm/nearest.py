"""Nearest neighbours by inner product, found through short binary codes.

Every vector gets a code of up to 64 bits: the signs after a rotation that is learned so that the
vectors lie as close as possible to the corners of a cube.  Codes are cut into substrings, each with an
index of its own.  If two codes differ in at most ``r`` bits, one of their substrings differs in at most
``r // SUBSTRINGS``.  So a query visits those places of each index that can hold such a substring, checks the
whole code of what lies there, and computes the inner product only of what is within the radius.

Queries first search a small share of the vectors, then ever larger ones.  What they found bounds what can
still be among their nearest, so that the tasks hand on a few vectors for each query, however many there are.

The radius is learned too: it is the one within which the true neighbours of sampled vectors lie.
Queries that have found too little repeat their search with a larger one, in the end with all bits.

Longer vectors have larger inner products at the same angle.  One more coordinate therefore gives all
indexed vectors the same length, after which the smallest angle belongs to the largest product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.storage import stored

SUBSTRINGS = 4
MOST_BITS = 64
SAMPLE = 4000  # vectors from which rotation and radius are learned, fewer if they are very long
SAMPLE_NUMBERS = 4_000_000
FOUND = 0.95  # share of the sample's neighbours within the radius
ROWS = 8192  # expected in a place of an index, and compared in one task
QUERIES = 16384  # that meet them there
GROWTH = 16  # by which the share of the vectors grows from search to search
SEED = 41_077


def learn_rotation(sample: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the sample, and a rotation of its main directions towards the corners of a cube."""
    mean = sample.mean(axis=0)
    bits = min(MOST_BITS, *sample.shape)
    main = np.linalg.svd(sample - mean, full_matrices=False)[2][:bits].T
    flat = (sample - mean) @ main
    turn = np.linalg.qr(np.random.default_rng(SEED).standard_normal((main.shape[1], main.shape[1])))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
        turn = u @ v
    return mean, main @ turn


def codes_of(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    bits = ((vectors - mean) @ rotation > 0).astype(np.uint64)
    return bits @ (np.uint64(1) << np.arange(bits.shape[1], dtype=np.uint64))


def stretched(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more coordinate that makes them all ``longest``; queries have zero there."""
    rest = np.sqrt(np.maximum(0, longest**2 - (vectors * vectors).sum(axis=1)))
    return np.column_stack([vectors, rest])


def learn_radius(sample: np.ndarray, longest: float, mean: np.ndarray, rotation: np.ndarray, k: int) -> int:
    """Bits by which codes of queries and of their ``k`` nearest sampled vectors differ at most, but for a few."""
    queries = sample[:500]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    codes = codes_of(stretched(sample, longest), mean, rotation)
    asked = codes_of(np.column_stack([queries, np.zeros(len(queries))]), mean, rotation)
    return int(np.quantile(np.bitwise_count(asked[:, None] ^ codes[near]), FOUND, method="higher")) if near.size else 0


def _best(rows: pd.DataFrame, queries: pd.DataFrame, width: int, radius: int, k: int) -> pd.DataFrame:
    """The ``k`` best of these vectors within the radius of each query's code, unless an earlier index finds them."""
    rows = rows.sort_values("id")
    x, ids, codes = np.stack(rows["v"].to_numpy()).astype(np.float64), rows["id"].to_numpy(), rows["code"].to_numpy().view(np.uint64)
    substring, mask = int(rows["substring"].iloc[0]), np.uint64((1 << width) - 1)
    out = []
    for s in range(0, len(queries), 256):
        some = queries.iloc[s : s + 256]
        q = np.stack(some["v"].to_numpy()).astype(np.float64)
        differ = some["code"].to_numpy().view(np.uint64)[:, None] ^ codes
        near = (np.bitwise_count(differ) <= radius) & (some["id"].to_numpy()[:, None] != ids)
        for i in range(substring + 1):
            part = np.bitwise_count((differ >> np.uint64(width * i)) & mask) <= radius // SUBSTRINGS
            near &= part if i == substring else ~part
        products = q @ x.T
        near &= products >= (some["least"] - 1e-9 * some["least"].abs()).to_numpy()[:, None]
        products[~near] = -np.inf
        for asking, v, product, n in zip(some["id"], q, products, near.sum(axis=1)):
            if n:
                least = np.partition(product, -min(n, k))[-min(n, k)]
                at = np.flatnonzero(product >= least - 1e-9 * max(1.0, abs(least)))
                # Equal vectors must get equal products to the last bit, which those of whole matrices need not be.
                score = (x[at] * v).sum(axis=1)
                order = np.lexsort((ids[at], -score))[:k]
                out.append(pd.DataFrame({"query_id": asking, "vec_id": ids[at][order], "score": score[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _places(coded: DataFrame, width: int, bits: int, reach: int) -> DataFrame:
    """Each row once for every ``substring`` and every ``place``, by its last bits, at most ``reach`` of them away."""
    last = lambda i: F.shiftrightunsigned("code", width * i).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
    parts = F.explode(F.array(*[F.struct(F.lit(i).alias("substring"), last(i).alias("own")) for i in range(SUBSTRINGS)]))
    away = F.expr(f"filter(sequence(0L, {(1 << bits) - 1}L), x -> bit_count(x) <= {reach})")
    rows = coded.withColumn("part", parts).withColumn("substring", F.col("part.substring")).withColumn("place", F.explode(F.transform(away, lambda x: x.bitwiseXOR(F.col("part.own")))))
    return rows.drop("part")


def _search(index: DataFrame, queries: DataFrame, n: int, width: int, radius: int, k: int) -> DataFrame:
    """The ``k`` best of ``n`` vectors within the radius of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Products below a query's ``least`` are left out.
    """
    bits = min(width, (n // ROWS).bit_length())
    key = ["substring", "place"]
    members, asking = _places(index, width, bits, 0), _places(queries, width, bits, radius // SUBSTRINGS)
    count = lambda rows, most, name: rows.groupBy(key).agg(F.ceil(F.count("*") / most).alias(name))
    # At most SUBSTRINGS * 2 ** (MOST_BITS / SUBSTRINGS) rows.
    blocks = F.broadcast(count(members, ROWS, "xs").join(count(asking, QUERIES, "ys"), key))
    own, every = lambda n: F.pmod(F.xxhash64("id"), F.col(n)), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    # A full place is split: each block of its vectors meets each block of the queries there.
    members = members.join(blocks, key).select("*", own("xs").alias("x"), every("ys").alias("y"))
    asking = asking.join(blocks, key).select("*", own("ys").alias("y"), every("xs").alias("x"))

    def compare(rows: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or some.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(rows, some, width, radius, k)

    task = [*key, "x", "y"]
    pairs = members.select(*task, "id", "v", "code").groupBy(task).cogroup(asking.select(*task, "id", "v", "code", "least").groupBy(task))
    found = pairs.applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _narrowing_search(index: DataFrame, queries: DataFrame, n: int, width: int, radius: int, k: int) -> DataFrame:
    """The same from all vectors, after searches of smaller shares that find a ``least`` product for each query."""
    share, least = 1, F.lit(float("-inf")).alias("least")
    while n > share * ROWS:
        share *= GROWTH
    asking = queries.select("*", least)
    while True:
        some = index.filter(F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(share)) == 0)
        found = stored(_search(some, asking, n // share, width, radius, k), "neighbours")
        if share == 1:
            return found
        known = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("known"))
        asking = queries.join(known, "id", "left").select(*queries.columns, F.coalesce("known", F.lit(float("-inf"))).alias("least"))
        share //= GROWTH


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, nearest first.

    Both tables have ``vec_id`` and ``embedding``.  Columns: ``query_id``; ``rank`` from 1; ``vec_id``; ``score``,
    the inner product in double precision.  Equal scores are ordered by id.  A query does not find its own
    id, and finds all vectors if there are no more than ``k``.

    Vectors that are null, empty or zero, or hold null or non-finite numbers, take no part, nor do rows without
    id and vectors of another length than most.  Of rows with one id the least vector counts.  Other columns are
    not read.  Empty tables give no rows.
    """
    v = F.col("embedding")
    usable = F.exists(v, lambda x: x != 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))

    def usable_rows(table: DataFrame) -> DataFrame:
        return table.filter(F.col("vec_id").isNotNull() & usable).groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min("embedding").alias("v"))

    rows = stored(usable_rows(vectors), "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    common = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("longest")).orderBy(F.desc("n"), "size").first()
    if common is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    size, n, longest = common
    rows = rows.filter(F.size("v") == size)
    few = rows.orderBy(F.xxhash64("id", F.lit(SEED)), "id").limit(max(100, min(SAMPLE, SAMPLE_NUMBERS // size)))
    sample = np.array([r["v"] for r in few.select("v").toLocalIterator()], np.float64)
    mean, rotation = learn_rotation(stretched(sample, longest))
    radius = learn_radius(sample, longest, mean, rotation, k)
    length = rotation.shape[1]
    width = -(-length // SUBSTRINGS)

    def coded(table: DataFrame, name: str, stretch: float) -> DataFrame:
        @F.pandas_udf("long")
        def code(v: pd.Series) -> pd.Series:
            x = np.stack(v.to_numpy()).astype(np.float64)
            x = stretched(x, longest) if stretch else np.column_stack([x, np.zeros(len(x))])
            return pd.Series(codes_of(x, mean, rotation).view(np.int64))

        return stored(table.select("id", "v", code("v").alias("code")), name)

    index = coded(rows, "vector-codes", True)
    waiting = coded(usable_rows(queries).filter(F.size("v") == size), "query-codes", False)
    done = None
    while True:
        found = _narrowing_search(index, waiting, n, width, radius, k)
        full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
        last = radius >= length
        ready = found if last else found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
        done = ready if done is None else done.union(ready)
        waiting = waiting.join(full, "id", "left_anti")
        if last or waiting.isEmpty():
            return done
        radius = min(length, 2 * radius + SUBSTRINGS)


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every vector whose id is divisible by 20."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(table, table.filter(F.col("vec_id") % 20 == 0))
