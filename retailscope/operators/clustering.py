"""K-means segmentation of customers on standardised recency, frequency and spend.

* Features are z-scores with the population standard deviation (a constant
  column scores 0), computed from one aggregate; no log transform.
* Fitting runs several k-means restarts side by side (k-means++ seeding, then
  Lloyd iterations to convergence), one aggregate per step for all restarts;
  the run with the lowest within-cluster sum of squares is kept, so every
  customer ends in the cluster of the nearest mean.  Clusters are numbered by
  ascending mean spend.
* Silhouette uses plain Euclidean distance.  For the exact one customers are
  dealt into blocks, and every pair of blocks is compared in a task of its own;
  for a sample, the sampled customers are broadcast and compared with everyone.
  Either way a task's memory does not depend on the table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.functions.numeric import pct, round_half_even
from retailscope.session import checkpoint

FEATURES = ("recency", "frequency", "monetary")
Z_COLS = tuple(f"z_{c}" for c in FEATURES)

# Business names of clusters, first matching rule on the rounded profile means.
ULTRA_HIGH_VALUE = "👑 Ultra High Value (Mega Whales)"
HIGH_VALUE_ACTIVE = "🏆 High Value Active (Whales)"
MID_VALUE_ENGAGED = "✅ Mid Value Engaged"
LOST_INACTIVE = "💤 Lost / Inactive"


def standardise(cust: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """customer_id plus z-scores (population std; 0 for a constant column)."""
    stats = cust.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    out = [F.col("customer_id")]
    for c in cols:
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or std is None or std == 0 or np.isnan(std):
            out.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(std)).alias(f"z_{c}"))
    return cust.select(*out)


def _nearest(centers: np.ndarray) -> Column:
    """struct(d = squared distance, j = index) of the nearest center (ties to the lower index)."""
    dists = []
    for j, c in enumerate(centers):
        d2 = None
        for i, z in enumerate(Z_COLS):
            term = (F.col(z) - F.lit(float(c[i]))) ** 2
            d2 = term if d2 is None else d2 + term
        dists.append(F.struct(d2.alias("d"), F.lit(j).alias("j")))
    return F.array_min(F.array(*dists))


def _unit_hash(ids: pd.Series, seed: int) -> np.ndarray:
    """A uniform number in (0, 1) per customer id and seed (stable across runs)."""
    h = pd.util.hash_pandas_object(ids.astype(str), index=False, hash_key=f"{seed:016d}"[:16]).to_numpy()
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


_PICK_SCHEMA = "r int, key double, p0 double, p1 double, p2 double"
_SUMS_SCHEMA = "r int, j int, n long, sse double, s0 double, s1 double, s2 double"


def _sq_dist(pts: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def _seed_centers(feats: DataFrame, k: int, seeds: Sequence[int]) -> list[np.ndarray]:
    """k-means++ seeding for every restart at once: one pass per center.

    The first center of each restart is a uniformly chosen customer; each next
    one is drawn with probability proportional to the squared distance to the
    centers chosen so far (weighted sampling: the largest log(u) / d2 wins).
    Every partition proposes its best candidate per restart; the overall best
    is kept.
    """
    spark = feats.sparkSession
    chosen: list[list[list[float]]] = [[] for _ in seeds]
    for step in range(k):
        bc = spark.sparkContext.broadcast([np.array(c, dtype=np.float64) for c in chosen])

        def propose(batches, step=step, bc=bc):
            best: dict[int, tuple[float, np.ndarray]] = {}
            cur = bc.value
            for pdf in batches:
                if pdf.empty:
                    continue
                pts = pdf[list(Z_COLS)].to_numpy(dtype=np.float64)
                for r, s in enumerate(seeds):
                    u = _unit_hash(pdf["customer_id"], s * 7919 + step)
                    if step == 0:
                        key = u
                    else:
                        d2 = _sq_dist(pts, cur[r]).min(axis=1)
                        with np.errstate(divide="ignore"):
                            key = np.where(d2 > 0, np.log(u) / d2, -np.inf)
                    i = int(np.argmax(key))
                    if np.isfinite(key[i]) and (r not in best or key[i] > best[r][0]):
                        best[r] = (float(key[i]), pts[i])
            for r, (key, p) in best.items():
                yield pd.DataFrame({"r": [r], "key": [key], "p0": [p[0]], "p1": [p[1]], "p2": [p[2]]})

        picks = (
            feats.select("customer_id", *Z_COLS)
            .mapInPandas(propose, _PICK_SCHEMA)
            .groupBy("r")
            .agg(F.max_by(F.array("p0", "p1", "p2"), "key").alias("p"))
            .collect()
        )
        got = {row["r"]: list(row["p"]) for row in picks}
        for r in range(len(seeds)):
            # Fewer distinct points than k: repeat the last center.
            chosen[r].append(got.get(r, chosen[r][-1] if chosen[r] else [0.0, 0.0, 0.0]))
        bc.unpersist()
    return [np.array(c, dtype=np.float64) for c in chosen]


def _farthest(feats: DataFrame, centers: np.ndarray, n: int) -> list[np.ndarray]:
    """Up to ``n`` different points, farthest from their nearest center first; none that lie on one."""
    far = feats.select(*Z_COLS, _nearest(centers)["d"].alias("d")).filter("d > 0").distinct()
    return [np.array(row[:-1], dtype=np.float64) for row in far.orderBy(F.desc("d"), *Z_COLS).limit(n).collect()]


def _lloyd_all(
    feats: DataFrame, centers: list[np.ndarray], tol: float = 1e-9
) -> tuple[list[np.ndarray], list[float], list[np.ndarray]]:
    """Lloyd iterations for all restarts together, which may differ in their number of centers: one pass per iteration.

    Each partition assigns its customers to the nearest center of every
    active restart (vectorised) and emits per (restart, cluster) counts, sums
    and squared errors; those few rows are summed by Spark.  Restarts whose
    means stop moving are done.  Returns centers, inertia and sizes.
    """
    spark = feats.sparkSession
    active = list(range(len(centers)))
    inertia = [float("inf")] * len(centers)
    sizes = [np.zeros(len(c), dtype=np.int64) for c in centers]
    while active:
        bc = spark.sparkContext.broadcast({r: centers[r] for r in active})

        def partial(batches, bc=bc):
            cur = bc.value
            acc = {r: (np.zeros(len(c), np.int64), np.zeros(len(c)), np.zeros((len(c), 3))) for r, c in cur.items()}
            for pdf in batches:
                if pdf.empty:
                    continue
                pts = pdf[list(Z_COLS)].to_numpy(dtype=np.float64)
                for r, c in cur.items():
                    d2 = _sq_dist(pts, c)
                    j = d2.argmin(axis=1)
                    n, sse, sums = acc[r]
                    n += np.bincount(j, minlength=len(c))
                    sse += np.bincount(j, weights=d2[np.arange(len(j)), j], minlength=len(c))
                    for dim in range(3):
                        sums[:, dim] += np.bincount(j, weights=pts[:, dim], minlength=len(c))
            for r, (n, sse, sums) in acc.items():
                yield pd.DataFrame(
                    {"r": r, "j": np.arange(len(n)), "n": n, "sse": sse, "s0": sums[:, 0], "s1": sums[:, 1], "s2": sums[:, 2]}
                )

        rows = (
            feats.select(*Z_COLS)
            .mapInPandas(partial, _SUMS_SCHEMA)
            .groupBy("r", "j")
            .agg(*[F.sum(c).alias(c) for c in ("n", "sse", "s0", "s1", "s2")])
            .collect()
        )
        bc.unpersist()
        new = {r: centers[r].copy() for r in active}
        sse = {r: 0.0 for r in active}
        cnt = {r: np.zeros(len(centers[r]), dtype=np.int64) for r in active}
        for row in rows:
            r, j, n = row["r"], row["j"], row["n"]
            sse[r] += row["sse"]
            cnt[r][j] = n
            if n > 0:
                new[r][j] = [row["s0"] / n, row["s1"] / n, row["s2"] / n]
        still = []
        for r in active:
            inertia[r] = sse[r]  # cost of the assignment to the current centers
            sizes[r] = cnt[r]
            empty = np.flatnonzero(cnt[r] == 0)
            if len(empty):
                for j, point in zip(empty, _farthest(feats, new[r], len(empty))):
                    new[r][j] = point
            moved = float(np.max(np.abs(new[r] - centers[r])))
            centers[r] = new[r]
            # Means recomputed from an unchanged assignment differ only by
            # floating-point summation order.
            if moved > tol:
                still.append(r)
        active = still
    return centers, inertia, sizes


def kmeans(
    features: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42
) -> tuple[DataFrame, float]:
    """Best of ``restarts`` k-means runs (k-means++ seeding, Lloyd iterations to convergence).

    All restarts advance together, one aggregate per iteration.  The run with
    the lowest within-cluster sum of squares is kept; when it has converged
    every customer is in the cluster of the nearest mean, and no cluster is empty
    if there are ``k`` different customers.  Clusters are
    numbered 0..k-1 by ascending mean z_monetary, ties by size.  Returns
    (customer_id, cluster) and the within-cluster sum of squares.
    """
    return kmeans_sweep(features, [k], restarts, seed)[0]


def kmeans_sweep(
    features: DataFrame, ks: Sequence[int], restarts: int = 10, seed: int = 42
) -> list[tuple[DataFrame, float]]:
    """What ``kmeans`` returns, for each number of clusters; all of them advance together."""
    feats = checkpoint(features.select("customer_id", *Z_COLS))
    # Centers are chosen one after the other, so those for fewer clusters are the first ones.
    start = _seed_centers(feats, max(ks), [seed + r for r in range(restarts)])
    centers, inertia, sizes = _lloyd_all(feats, [c[:k] for k in ks for c in start])
    out = []
    for i, k in enumerate(ks):
        best = i * restarts + int(np.argmin(inertia[i * restarts : (i + 1) * restarts]))
        c, n = centers[best], sizes[best]
        order = sorted(range(k), key=lambda j: (c[j][2], n[j], j))
        labelled = feats.select("customer_id", _nearest(c[order])["j"].cast("int").alias("cluster"))
        out.append((labelled, float(inertia[best])))
    return out


def cluster_profile(cust: DataFrame, labels: DataFrame) -> DataFrame:
    joined = cust.join(labels, "customer_id")
    grouped = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(c).alias(f"avg_{c}") for c in ("recency", "frequency", "monetary", "clv")],
    )
    return grouped.select(
        F.col("cluster").cast("int").alias("cluster"),
        "customers",
        *[round_half_even(f"avg_{c}", 2).alias(f"avg_{c}") for c in ("recency", "frequency", "monetary", "clv")],
        round_half_even(pct(F.col("customers"), F.sum("customers").over(Window.partitionBy())), 1).alias(
            "customer_pct"
        ),
    ).orderBy("cluster")


def cluster_name_expr() -> Column:
    r, f, m = F.col("avg_recency"), F.col("avg_frequency"), F.col("avg_monetary")
    return (
        F.when((f > 150) & (m > 200000), ULTRA_HIGH_VALUE)
        .when((r < 50) & (f > 50) & (m > 50000), HIGH_VALUE_ACTIVE)
        .when((r < 150) & (f > 3), MID_VALUE_ENGAGED)
        .otherwise(LOST_INACTIVE)
    )


def name_clusters(profile: DataFrame) -> DataFrame:
    return profile.select("cluster", cluster_name_expr().alias("cluster_label"))


def label_customers(cust: DataFrame, labels: DataFrame, names: DataFrame) -> DataFrame:
    # ``names`` has one row per cluster (k rows).
    return (
        cust.join(labels, "customer_id")
        .join(F.broadcast(names), "cluster")
        .select("customer_id", "cluster", "cluster_label", "recency", "frequency", "segment")
    )


def segment_cluster_crosstab(labelled: DataFrame) -> DataFrame:
    counts = labelled.groupBy("segment", "cluster_label").agg(F.count(F.lit(1)).alias("n"))
    # Every pair of a segment present and a cluster name present: both lists are
    # short (at most nine segments and k names), built from one aggregate row.
    dims = labelled.agg(
        F.collect_set("segment").alias("segs"), F.collect_set("cluster_label").alias("names")
    )
    grid = dims.select(F.explode("segs").alias("segment"), "names").select(
        "segment", F.explode("names").alias("cluster_label")
    )
    return grid.join(counts, ["segment", "cluster_label"], "left").select(
        "segment", "cluster_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("customers")
    )


# ------------------------------------------------------------------ silhouette

_PARTIAL_SCHEMA = "ref long, cluster int, dsum double"


def _distance_sums(points: DataFrame, ref: np.ndarray, spark: SparkSession, block: int = 128) -> DataFrame:
    """Per reference point and cluster: the sum of Euclidean distances to all points.

    Points are taken ``block`` at a time, so a task holds at most
    len(ref) x block x 3 doubles (about 30 MB for 10,000 reference points).
    """
    bc = spark.sparkContext.broadcast(ref)

    def partial(batches):
        r = bc.value
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            pts = pdf[list(Z_COLS)].to_numpy(dtype=np.float64)
            lab = pdf["cluster"].to_numpy()
            for start in range(0, len(pts), block):
                p = pts[start : start + block]
                lb = lab[start : start + block]
                d = np.sqrt(((r[:, None, :] - p[None, :, :]) ** 2).sum(axis=2))
                for c in np.unique(lb):
                    acc = sums.setdefault(int(c), np.zeros(len(r)))
                    acc += d[:, lb == c].sum(axis=1)
        for c, acc in sums.items():
            yield pd.DataFrame({"ref": np.arange(len(r), dtype=np.int64), "cluster": c, "dsum": acc})

    out = points.select(*Z_COLS, "cluster").mapInPandas(partial, _PARTIAL_SCHEMA)
    return out.groupBy("ref", "cluster").agg(F.sum("dsum").alias("dsum"))


def _silhouette_of(sums: DataFrame, sizes: DataFrame) -> DataFrame:
    """s per reference point from its distance sums (ref, own, cluster, dsum)."""
    j = sums.join(F.broadcast(sizes), "cluster")
    own = F.col("cluster") == F.col("own")
    per = j.groupBy("ref").agg(
        F.max(F.when(own, F.col("dsum"))).alias("own_sum"),
        F.max(F.when(own, F.col("size"))).alias("own_size"),
        F.min(F.when(~own & (F.col("size") > 0), F.col("dsum") / F.col("size"))).alias("b"),
    )
    a = F.col("own_sum") / (F.col("own_size") - 1)
    s = (
        F.when(F.col("own_size") <= 1, F.lit(0.0))
        .when(F.col("b").isNull(), F.lit(0.0))
        .when(F.greatest(a, F.col("b")) == 0, F.lit(0.0))
        .otherwise((F.col("b") - a) / F.greatest(a, F.col("b")))
    )
    return per.select("ref", s.alias("s"))


def _tiles(labels: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """(cluster, start, stop) of runs of at most ``size`` points of one cluster; the labels are sorted."""
    starts = np.unique(labels, return_index=True)[1]
    ends = [*starts[1:], len(labels)]
    return [(c, i, min(i + size, end)) for c, (start, end) in enumerate(zip(starts, ends)) for i in range(start, end, size)]


def _block_sums(a: pd.DataFrame, b: pd.DataFrame, both: bool) -> pd.DataFrame:
    """Per point of ``a``, and of ``b`` if ``both``: the sums of distances to the other side's clusters.

    A pair's distance is computed once and counts for both points.
    """
    a, b = a.sort_values("cluster"), b.sort_values("cluster")
    za, zb = (np.ascontiguousarray(x[list(Z_COLS)].to_numpy(dtype=np.float64).T) for x in (a, b))
    tiles_a, tiles_b = _tiles(a["cluster"].to_numpy(), 128), _tiles(b["cluster"].to_numpy(), 1024)
    sums_a, sums_b = np.zeros((tiles_b[-1][0] + 1, len(a))), np.zeros((tiles_a[-1][0] + 1, len(b)))
    room = np.empty((2, 128 * 1024))
    for cluster_a, i, i_end in tiles_a:
        for cluster_b, j, j_end in tiles_b:
            shape = (i_end - i, j_end - j)
            d, step = (x[: shape[0] * shape[1]].reshape(shape) for x in room)
            np.square(np.subtract(za[0, i:i_end, None], zb[0, j:j_end], out=d), out=d)
            for p, q in zip(za[1:], zb[1:]):
                np.square(np.subtract(p[i:i_end, None], q[j:j_end], out=step), out=step)
                np.add(d, step, out=d)
            np.sqrt(d, out=d)
            sums_a[cluster_b, i:i_end] += d.sum(axis=1)
            if both:
                sums_b[cluster_a, j:j_end] += d.sum(axis=0)
    sides = [(a, b, sums_a), (b, a, sums_b)] if both else [(a, b, sums_a)]
    return pd.concat(
        pd.DataFrame({"point": x["point"].to_numpy(), "own": x["cluster"].to_numpy(), "clusters": [np.unique(y["cluster"])] * len(x), "dsums": list(sums.T)})
        for x, y, sums in sides
    )


def _all_distance_sums(points: DataFrame, n: int, block: int) -> DataFrame:
    """ref, own, cluster, dsum: for every point and cluster, the sum of distances to all its members.

    Each point goes to every pair of blocks that its own block is part of.  Blocks hold about ``block`` points, or
    fewer if that leaves executors without work.
    """
    blocks = max(-(-n // block), math.ceil(6 * math.sqrt(points.sparkSession.sparkContext.defaultParallelism)))
    mine = F.pmod(F.xxhash64("point"), F.lit(blocks)).cast("int")
    dealt = points.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))

    def compare(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        a, b = pdf[pdf["mine"] == low], pdf[pdf["mine"] == high]
        if a.empty or b.empty:
            return pd.DataFrame({"point": [], "own": [], "clusters": [], "dsums": []})
        return _block_sums(a, b, both=low != high)

    # The number of partitions is given because small rows that take long would otherwise be put together in few tasks.
    pairs = dealt.select("low", "high", "mine", "point", "cluster", *Z_COLS).repartition(blocks * (blocks + 1) // 2, "low", "high")
    sums = pairs.groupBy("low", "high").applyInPandas(compare, "point long, own int, clusters array<int>, dsums array<double>")
    each = sums.select(F.col("point").alias("ref"), "own", F.explode(F.arrays_zip("clusters", "dsums")).alias("x"))
    return each.groupBy("ref", "own", F.col("x.clusters").alias("cluster")).agg(F.sum("x.dsums").alias("dsum"))


def squared_silhouette(feats: DataFrame, labels: DataFrame) -> float | None:
    """Mean silhouette of all customers with squared distances, in time linear in their number.

    Null with fewer than two clusters.
    """
    if labels.select("cluster").distinct().count() < 2:
        return None
    points = VectorAssembler(inputCols=list(Z_COLS), outputCol="z").transform(feats.join(labels, "customer_id"))
    return ClusteringEvaluator(featuresCol="z", predictionCol="cluster").evaluate(points)


def silhouette(
    features: DataFrame, labels: DataFrame, sample: int | None = None, chunk: int = 200_000, seed: int = 7
) -> DataFrame:
    """Mean silhouette with Euclidean distance.

    ``sample=None`` scores every customer (exact; blocks of about ``chunk``
    customers are compared pair by pair, so the work is quadratic but memory is
    bounded).  With ``sample=m`` a uniform random sample of m customers (hash
    order, seeded) is scored against everyone.  Returns one row: silhouette,
    scored, clusters.
    """
    spark = features.sparkSession
    pts = features.select("customer_id", *Z_COLS).join(labels, "customer_id")
    pts = checkpoint(pts.withColumn("point", F.monotonically_increasing_id()))
    sizes = pts.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    n_clusters = sizes.count()
    if sample is None:
        sums = _all_distance_sums(pts, pts.count(), chunk)
    else:
        key = F.xxhash64(F.col("customer_id"), F.lit(seed))
        local = pts.orderBy(key, "customer_id").limit(sample).select(*Z_COLS, "cluster").collect()
        ref = np.array([[r[z] for z in Z_COLS] for r in local], dtype=np.float64).reshape(-1, len(Z_COLS))
        refs = spark.createDataFrame([(i, int(r["cluster"])) for i, r in enumerate(local)], "ref long, own int")
        sums = _distance_sums(pts, ref, spark).join(F.broadcast(refs), "ref")
    total, scored = _silhouette_of(sums, sizes).agg(F.sum("s"), F.count(F.lit(1))).first()
    value = (total / scored) if (scored and n_clusters >= 2) else None
    return spark.createDataFrame(
        [(value, scored, int(n_clusters))], "silhouette double, scored long, clusters int"
    )
