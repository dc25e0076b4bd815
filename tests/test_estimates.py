"""Sketch-based reports against exact answers over the same folder."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailscope.operators import clustering as K
from retailscope.plans import clusters as CP
from retailscope.plans import markets as MK
from retailscope.plans.inputs import clean, customers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monetary_quantiles_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = MK.approx_monetary_quantiles(spark, d).collect()
    cust = customers(spark, d).select("monetary", "clv").toPandas()
    n = len(cust)
    for r in est:
        vals = np.sort(cust[r["metric"]].to_numpy())
        lo = np.searchsorted(vals, r["value"], side="left")
        hi = np.searchsorted(vals, r["value"], side="right")
        target = r["prob"] * n
        # Some rank held by the value lies within 0.001 n of prob x n.
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
    for metric in ("monetary", "clv"):
        values = [r["value"] for r in sorted(est, key=lambda r: r["prob"]) if r["metric"] == metric]
        assert values == sorted(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_country_customers_estimate(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = {r["country"]: (r["customers"], r["lines"]) for r in MK.approx_country_customers(spark, d).collect()}
    exact = {
        r["country"]: (r["c"], r["l"])
        for r in clean(spark, d)
        .filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.countDistinct("customer_id").alias("c"), F.count(F.lit(1)).alias("l"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for country, (c, lines) in exact.items():
        assert est[country][1] == lines
        if c < 1000:
            assert est[country][0] == c
        else:
            assert abs(est[country][0] - c) <= 0.05 * c


def test_k_sweep_reports_every_k(spark, data_root):
    out = CP.k_sweep(spark, f"{data_root}/sf0.001", ks=range(2, 5), restarts=2).orderBy("k").collect()
    assert [r["k"] for r in out] == [2, 3, 4]
    assert all(r["inertia"] >= 0 for r in out)
    assert [r["inertia"] for r in out] == sorted([r["inertia"] for r in out], reverse=True)
    assert sum(r["best"] for r in out) == 1


def test_squared_silhouette(spark):
    points = [(1, 0.0), (2, 1.0), (3, 10.0), (4, 12.0)]
    feats = spark.createDataFrame([(i, x, 0.0, 0.0) for i, x in points], "customer_id long, z_recency double, z_frequency double, z_monetary double")
    labels = spark.createDataFrame([(i, int(x > 5)) for i, x in points], "customer_id long, cluster int")

    def one(x, own, other):
        a, b = (x - own) ** 2, sum((x - y) ** 2 for y in other) / 2
        return (b - a) / max(a, b)

    want = (one(0, 1, (10, 12)) + one(1, 0, (10, 12)) + one(10, 12, (0, 1)) + one(12, 10, (0, 1))) / 4
    assert abs(K.squared_silhouette(feats, labels) - want) < 1e-9
    assert K.squared_silhouette(feats, labels.withColumn("cluster", F.lit(0))) is None
