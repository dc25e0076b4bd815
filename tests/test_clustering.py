"""K-means, silhouette and cluster naming (planted points are made up for the test)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailscope.operators import clustering as K
from retailscope.plans import clusters as CP


def planted(spark, per=40, spread=0.3, seed=1):
    rng = np.random.default_rng(seed)
    centers = np.array([[0, 0, 0], [10, 0, 0], [0, 10, 0], [0, 0, 10]], dtype=float)
    pts = np.vstack([c + rng.normal(0, spread, (per, 3)) for c in centers])
    rows = [(f"p{i:04d}", *map(float, p), i // per) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double, truth int"), pts


def test_planted_clusters_are_recovered(spark):
    df, _ = planted(spark)
    labels, wcss = K.kmeans(df.drop("truth"), 4, 4, 42)
    pairs = labels.join(df, "customer_id").groupBy("truth").agg(F.countDistinct("cluster").alias("c")).collect()
    assert all(r["c"] == 1 for r in pairs)
    assert labels.select("cluster").distinct().count() == 4
    # Numbered by ascending mean z_monetary: the group planted at z_monetary = 10 is last.
    top = labels.join(df, "customer_id").filter("truth = 3").select("cluster").distinct().first()[0]
    assert top == 3


def test_emptied_clusters_are_filled_again(spark):
    """Two of the first centers lie far from all points, so nobody chooses them at first."""
    df, _ = planted(spark)
    start = np.array([[0, 0, 0], [10, 0, 0], [500, 500, 500], [-500, 0, 0]], dtype=float)
    centers, inertia, sizes = K._lloyd_all(df, [start])
    assert sizes[0].tolist() == [40] * 4 and inertia[0] < 160 * 3 * 0.3**2 * 1.3
    same = df.limit(0).union(df.limit(1)).union(df.limit(1))
    assert sorted(K._lloyd_all(same, [start])[2][0].tolist()) == [0, 0, 0, 2]


def test_every_customer_is_nearest_to_its_own_mean(spark, data_root):
    feats = CP.standardise_features(spark, f"{data_root}/sf0.001")
    labels, _ = K.kmeans(feats, 4, 3, 42)
    pdf = feats.join(labels, "customer_id").toPandas()
    z = pdf[list(K.Z_COLS)].to_numpy()
    means = np.array([z[pdf.cluster == j].mean(axis=0) for j in range(4)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), pdf.cluster.to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert (pdf.cluster.value_counts() > 0).sum() == 4


def brute_silhouette(pts, lab):
    n = len(pts)
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(n)
    for i in range(n):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return s.mean()


@pytest.mark.parametrize("chunk", [1000, 37])
def test_silhouette_matches_brute_force(spark, chunk):
    df, pts = planted(spark, per=15, spread=3.0)
    labels = df.select("customer_id", (F.col("customer_id").substr(2, 4).cast("int") % 3).alias("cluster"))
    lab = labels.orderBy("customer_id").toPandas().cluster.to_numpy()
    got = K.silhouette(df.drop("truth"), labels, chunk=chunk).first()
    assert got["silhouette"] == pytest.approx(brute_silhouette(pts, lab), rel=1e-9)
    assert got["scored"] == len(pts) and got["clusters"] == 3


def test_exact_silhouette_keeps_customers_off_the_driver(spark, monkeypatch):
    """However many blocks there are, only totals are collected."""
    df, pts = planted(spark, per=15, spread=3.0)
    labels = df.select("customer_id", F.col("truth").alias("cluster"))

    collect, most = type(df).collect, []

    def counted(self):
        rows = collect(self)
        most.append(len(rows))
        return rows

    monkeypatch.setattr(type(df), "collect", counted)
    assert K.silhouette(df.drop("truth"), labels, chunk=20).first()["scored"] == len(pts)
    assert max(most) == 1


def test_sampled_silhouette_uses_the_sample_size(spark):
    df, _ = planted(spark, per=30)
    labels = df.select("customer_id", F.col("truth").alias("cluster"))
    got = K.silhouette(df.drop("truth"), labels, sample=50).first()
    assert got["scored"] == 50 and 0.8 < got["silhouette"] <= 1.0


def test_cluster_names_follow_thresholds(spark):
    prof = spark.createDataFrame(
        [(0, 10.0, 200.0, 300000.0), (1, 20.0, 60.0, 60000.0), (2, 100.0, 4.0, 10.0), (3, 300.0, 1.0, 5.0)],
        "cluster int, avg_recency double, avg_frequency double, avg_monetary double",
    )
    names = {r["cluster"]: r["cluster_label"] for r in K.name_clusters(prof).collect()}
    assert names == {0: K.ULTRA_HIGH_VALUE, 1: K.HIGH_VALUE_ACTIVE, 2: K.MID_VALUE_ENGAGED, 3: K.LOST_INACTIVE}


def test_numbers_of_clusters_advance_together(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(f"c{i}", *map(float, rng.normal(size=3) + 4 * (i % 3))) for i in range(90)]
    feats = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double")
    alone = [K.kmeans(feats, k, 3, 42) for k in (2, 3, 5)]
    passes, lloyd = [], K._lloyd_all
    monkeypatch.setattr(K, "_lloyd_all", lambda *args: passes.append(1) or lloyd(*args))
    together = K.kmeans_sweep(feats, [2, 3, 5], 3, 42)
    assert len(passes) == 1
    for (a, cost_a), (b, cost_b) in zip(alone, together):
        assert abs(cost_a - cost_b) < 1e-9 and sorted(a.collect()) == sorted(b.collect())
