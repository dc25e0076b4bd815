"""The full market report as one long document table.

Sections: data audit, segment summary, the market against all customers,
lifetime-value tiers, top customers, clusters, significance tests, cohort
retention, recommended actions and campaign sizing.  Every figure is computed by the
report jobs from one customer table built once; the document is a long table
(section, item, metric, value, text) that a renderer can lay out.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import clustering as K
from retailscope.operators import cohorts as H
from retailscope.operators import markets as M
from retailscope.operators import reports as Rp
from retailscope.operators import stats as S
from retailscope.operators.cleaning import cleaning_funnel
from retailscope.operators.rfm import build_customer_table
from retailscope.plans.inputs import DEFAULT_MARKET, clean, raw_lines

DOC_COLUMNS = ("section", "position", "item", "metric", "value", "text")


def _long(df: DataFrame, section: str, item_col: str | None, metrics: list[str], texts: list[str] = ()) -> DataFrame:
    """Unpivot numeric ``metrics`` and text ``texts`` of each row into document rows."""
    item = F.col(item_col).cast("string") if item_col else F.lit(section)
    cells = [
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
        for m in metrics
    ] + [
        F.struct(F.lit(t).alias("metric"), F.lit(None).cast("double").alias("value"), F.col(t).cast("string").alias("text"))
        for t in texts
    ]
    return df.select(item.alias("item"), F.posexplode(F.array(*cells)).alias("position", "c")).select(
        F.lit(section).alias("section"), "position", "item", "c.metric", "c.value", "c.text"
    )


def notebook_market_report(
    spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET, k: int = 4, restarts: int = 10
) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    lines = clean(spark, data_dir, dedupe=False)
    cust = build_customer_table(lines).persist(StorageLevel.MEMORY_AND_DISK)
    flagged = M.flag_members(cust, M.member_ids(lines, market)).persist(StorageLevel.MEMORY_AND_DISK)
    members = flagged.filter(F.col("in_market"))

    parts = [
        _long(cleaning_funnel(raw), "audit", "rule", ["rows_in", "removed", "rows_out"]),
        _long(M.dataset_summary(clean(spark, data_dir, dedupe=True)), "audit", None,
              ["lines", "revenue", "customers", "invoices", "countries"], ["first_ts", "last_ts"]),
        _long(Rp.segment_summary(cust), "segments", "segment",
              ["customers", "avg_recency", "avg_frequency", "avg_monetary", "revenue", "customer_pct"]),
        _long(M.market_comparison(flagged), "market_comparison", "metric",
              ["global_value", "market_value", "difference", "ratio"], ["direction"]),
        _long(M.segment_mix_wide(flagged), "market_segments", "segment", ["market_count", "market_pct", "global_pct"]),
        _long(Rp.clv_tier_summary(cust), "clv_tiers", "clv_tier",
              ["customers", "avg_clv", "avg_monetary", "avg_frequency", "revenue", "revenue_pct"]),
        _long(Rp.top_customers(members, 10), "top_market_customers", "rank", ["clv", "monetary", "frequency", "recency"],
              ["customer_id", "segment", "clv_tier"]),
    ]
    feats = K.standardise(cust)
    labels, _ = K.kmeans(feats, k, restarts)
    profile = K.cluster_profile(cust, labels)
    named = profile.join(K.name_clusters(profile), "cluster")
    parts.append(_long(named, "clusters", "cluster",
                       ["customers", "avg_recency", "avg_frequency", "avg_monetary", "avg_clv", "customer_pct"],
                       ["cluster_label"]))
    report = S.significance_report(S.metric_rows(flagged))
    parts.append(_long(report, "significance", "metric",
                       ["n1", "n2", "mean1", "mean2", "difference", "t", "t_p", "u1", "u_p", "d"],
                       ["effect", "significant", "direction"]))
    counts = H.cohort_counts(H.cohort_index(H.active_months(lines)))
    curve = H.retention_curve(H.cohort_retention(counts))
    parts.append(_long(H.retention_kpis(curve, counts), "retention", None, ["cohorts", "m1", "m3", "m6", "m12"]))
    parts.append(_long(H.retention_signals(curve), "retention", None, ["m1", "m12"], ["m1_signal", "annual_spike"]))
    actions = Rp.segment_actions(members).groupBy("segment", "action").agg(F.count(F.lit(1)).alias("customers"))
    parts.append(_long(actions, "actions", "segment", ["customers"], ["action"]))
    parts.append(_long(Rp.campaign_sizing(members), "campaigns", None,
                       ["champions", "at_risk", "new_customers", "protected_revenue", "winback_customers",
                        "winback_revenue", "converted_customers"]))
    doc = parts[0]
    for p in parts[1:]:
        doc = doc.unionByName(p)
    return doc.select(*DOC_COLUMNS)
