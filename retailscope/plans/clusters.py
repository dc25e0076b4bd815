"""Jobs of the clustering page: features, k-means, silhouette, profiles and names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import clustering as K
from retailscope.plans.inputs import customers
from retailscope.session import checkpoint, scratch_path


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of recency, frequency and spend with the population std."""
    return K.standardise(customers(spark, data_dir))


def _clustered(spark: SparkSession, data_dir: str, k: int = 4, restarts: int = 10, seed: int = 42):
    cust = customers(spark, data_dir)
    feats = K.standardise(cust)
    labels, wcss = K.kmeans(feats, k, restarts, seed)
    return cust, feats, checkpoint(labels), wcss


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 4, restarts: int = 10, seed: int = 42) -> DataFrame:
    """K-means cluster of every customer (best of several restarts)."""
    _, _, labels, _ = _clustered(spark, data_dir, k, restarts, seed)
    return labels


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the clustering with Euclidean distance."""
    _, feats, labels, _ = _clustered(spark, data_dir)
    out = K.silhouette(feats, labels)
    return out.select("silhouette", F.col("scored").alias("customers"), "clusters")


def approx_silhouette(spark: SparkSession, data_dir: str, sample: int = 10_000) -> DataFrame:
    """Mean silhouette of a random sample of customers scored against everyone."""
    _, feats, labels, _ = _clustered(spark, data_dir)
    out = K.silhouette(feats, labels, sample=sample)
    return out.select("silhouette", F.col("scored").alias("sampled"), "clusters")


def k_sweep(spark: SparkSession, data_dir: str, ks=range(2, 11), restarts: int = 10, seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares and silhouette of squared distances, over all customers, per k."""
    feats = checkpoint(K.standardise(customers(spark, data_dir)))
    runs = K.kmeans_sweep(feats, list(ks), restarts, seed)
    rows = [(int(k), wcss, K.squared_silhouette(feats, labels)) for k, (labels, wcss) in zip(ks, runs)]
    # The first k with the highest silhouette is flagged; the report still shows every k.
    scores = [r[2] for r in rows if r[2] is not None]
    best = next((r[0] for r in rows if scores and r[2] == max(scores)), None)
    rows = [(*r, r[0] == best) for r in rows]
    return spark.createDataFrame(rows, "k int, inertia double, squared_silhouette double, best boolean")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: size, mean recency, frequency, spend and CLV, share of customers."""
    cust, _, labels, _ = _clustered(spark, data_dir)
    return K.cluster_profile(cust, labels)


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business name of every cluster from its profile."""
    cust, _, labels, _ = _clustered(spark, data_dir)
    return K.name_clusters(K.cluster_profile(cust, labels))


def label_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and cluster name of every customer, with recency, frequency and segment."""
    cust, _, labels, _ = _clustered(spark, data_dir)
    return K.label_customers(cust, labels, K.name_clusters(K.cluster_profile(cust, labels)))


def segment_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (segment, cluster name), zero-filled."""
    return K.segment_cluster_crosstab(label_customers(spark, data_dir))


def build_customer_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled customers and the cluster profile; return the labels."""
    out = out_dir or scratch_path(spark, "clusters")
    cust, _, labels, _ = _clustered(spark, data_dir)
    profile = K.cluster_profile(cust, labels)
    profile.write.mode("overwrite").parquet(os.path.join(out, "cluster_profile"))
    stored_profile = spark.read.parquet(os.path.join(out, "cluster_profile"))
    names = K.name_clusters(stored_profile)
    labelled = labels.join(F.broadcast(names), "cluster").select("customer_id", "cluster", "cluster_label")
    labelled.write.mode("overwrite").parquet(os.path.join(out, "customer_clusters"))
    return spark.read.parquet(os.path.join(out, "customer_clusters"))
