"""Reports over the customer table: segment mix, value tiers, headline figures.

All reports aggregate one row per customer down to a handful of rows (nine
segments, four tiers, thirteen score totals), so windows over the *grouped*
result are single-task by design and cheap; nothing windows over customers
without a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.numeric import pct, round_half_even
from retailscope.operators.ranking import exact_quantiles, ordinal_rank
from retailscope.operators.rfm import CLV_TIERS, SEGMENT_NAMES, action_expr

LISTING_COLUMNS = (
    "customer_id",
    "country",
    "recency",
    "frequency",
    "monetary",
    "rfm_score",
    "segment",
    "clv_tier",
)


def _whole() -> Window:
    """A window over all rows of a small, already aggregated frame."""
    return Window.partitionBy()


def filter_customers(
    cust: DataFrame, segments: Sequence[str] | None = None, min_monetary: float = 0.0
) -> DataFrame:
    """Customers whose segment is in ``segments`` (exact text) and spend >= ``min_monetary``.

    ``None`` selects all nine segments; an empty list selects nobody.
    """
    chosen = list(SEGMENT_NAMES) if segments is None else list(dict.fromkeys(segments))
    if not chosen:
        return cust.filter(F.lit(False))
    return cust.filter(F.col("segment").isin(chosen) & (F.col("monetary") >= F.lit(float(min_monetary))))


def filter_domain(cust: DataFrame) -> DataFrame:
    """Sorted distinct segment names and the 95% quantile of spend, truncated."""
    p95 = exact_quantiles(cust, "monetary", [0.95], tie_breaker="customer_id")
    names = cust.select(F.col("segment").alias("s"), F.lit(None).cast("double").alias("v"))
    quantile = p95.select(F.lit(None).cast("string").alias("s"), F.col("value").alias("v"))
    return names.unionByName(quantile).agg(
        F.array_sort(F.collect_set("s")).alias("segments"),
        F.max("v").cast("bigint").alias("monetary_p95"),
    )


def segment_counts(sel: DataFrame) -> DataFrame:
    grouped = sel.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    share = round_half_even(pct(F.col("customers"), F.sum("customers").over(_whole())), 1)
    return (
        grouped.withColumn("pct", share)
        .withColumn(
            "label",
            F.concat(
                F.col("customers").cast("string"), F.lit(" ("), F.col("pct").cast("string"), F.lit("%)")
            ),
        )
        .orderBy(F.desc("customers"), "segment")
    )


# Sort key (column, descending) of each segment summary order; ties by segment name.
SUMMARY_ORDERS = {
    "customers": ("customers", True),
    "avg_monetary": ("avg_monetary", True),
    "avg_recency": ("avg_recency", False),
}


def segment_summary(cust: DataFrame, order: str = "customers") -> DataFrame:
    """Per segment: size, mean recency, frequency and spend, revenue and share.

    ``order`` is ``customers`` (largest first), ``avg_monetary`` (biggest
    spenders first) or ``avg_recency`` (most recent first).
    """
    grouped = cust.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
        F.sum("monetary").alias("revenue"),
    )
    return grouped.select(
        "segment",
        "customers",
        *[round_half_even(c, 2).alias(c) for c in ("avg_recency", "avg_frequency", "avg_monetary", "revenue")],
        round_half_even(pct(F.col("customers"), F.sum("customers").over(_whole())), 1).alias("customer_pct"),
    ).orderBy(F.col(SUMMARY_ORDERS[order][0]).desc() if SUMMARY_ORDERS[order][1] else F.col(SUMMARY_ORDERS[order][0]), "segment")


def segment_revenue(sel: DataFrame) -> DataFrame:
    grouped = sel.groupBy("segment").agg(
        F.sum("monetary").alias("revenue_raw"),
        F.avg("monetary").alias("avg_raw"),
        F.count(F.lit(1)).alias("customers"),
    )
    return grouped.select(
        "segment",
        round_half_even("revenue_raw", 2).alias("revenue"),
        round_half_even("avg_raw", 2).alias("avg_revenue"),
        "customers",
        pct(F.col("revenue_raw"), F.sum("revenue_raw").over(_whole())).alias("revenue_pct"),
    ).orderBy(F.desc("revenue"), "segment")


def overview_kpis(sel: DataFrame) -> DataFrame:
    agg = sel.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("revenue"),
        F.avg("monetary").alias("mean_spend"),
        F.count_if(F.col("segment") == "Champions").alias("champions"),
        F.count_if(F.col("segment") == "At Risk").alias("at_risk"),
    )
    return agg.select(
        "customers",
        "revenue",
        "mean_spend",
        "champions",
        pct(F.col("champions"), F.col("customers")).alias("champions_pct"),
        "at_risk",
        pct(F.col("at_risk"), F.col("customers")).alias("at_risk_pct"),
    )


def segment_concentration(sel: DataFrame, segment: str = "Champions") -> DataFrame:
    in_seg = F.col("segment") == F.lit(segment)
    agg = sel.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(in_seg).alias("n_seg"),
        F.coalesce(F.sum(F.when(in_seg, F.col("monetary"))), F.lit(0.0)).alias("segment_revenue"),
        F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("revenue"),
    )
    return agg.select(
        F.lit(segment).alias("segment"),
        pct(F.col("n_seg"), F.col("n")).alias("customer_pct"),
        "segment_revenue",
        pct(F.col("segment_revenue"), F.col("revenue")).alias("revenue_pct"),
    )


def score_histogram(sel: DataFrame) -> DataFrame:
    return sel.groupBy("rfm_total").agg(F.count(F.lit(1)).alias("customers")).orderBy("rfm_total")


def score_extremes(cust: DataFrame) -> DataFrame:
    return cust.agg(
        F.min("rfm_total").alias("min_total"),
        F.max("rfm_total").alias("max_total"),
        F.count_if(F.col("rfm_score") == "555").alias("perfect"),
        F.count_if(F.col("rfm_score") == "111").alias("worst"),
    )


def rf_matrix(cust: DataFrame) -> DataFrame:
    wide = cust.groupBy("r_score").pivot("f_score", [1, 2, 3, 4, 5]).agg(F.avg("monetary"))
    return wide.select(
        F.col("r_score").cast("int").alias("r_score"),
        *[round_half_even(F.col(str(f)), 0).alias(f"f{f}") for f in range(1, 6)],
    ).orderBy("r_score")


def _tier_order() -> Column:
    lookup = F.create_map(*[x for i, t in enumerate(CLV_TIERS, 1) for x in (F.lit(t), F.lit(i))])
    return F.element_at(lookup, F.col("clv_tier"))


def clv_tier_summary(cust: DataFrame) -> DataFrame:
    grouped = cust.groupBy("clv_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("clv").alias("avg_clv"),
        F.avg("monetary").alias("avg_monetary"),
        F.avg("frequency").alias("avg_frequency"),
        F.sum("monetary").alias("revenue"),
    )
    rounded = grouped.select(
        "clv_tier",
        "customers",
        *[round_half_even(c, 2).alias(c) for c in ("avg_clv", "avg_monetary", "avg_frequency", "revenue")],
    )
    return (
        rounded.withColumn(
            "revenue_pct", round_half_even(pct(F.col("revenue"), F.sum("revenue").over(_whole())), 1)
        )
        .withColumn("__o", _tier_order())
        .orderBy("__o")
        .drop("__o")
    )


def tier_frame(spark) -> DataFrame:
    return spark.createDataFrame(
        [(t, i) for i, t in enumerate(CLV_TIERS, 1)], "clv_tier string, tier_order int"
    )


def clv_tier_counts(flagged: DataFrame) -> DataFrame:
    counts = flagged.groupBy("clv_tier").agg(
        F.count(F.lit(1)).alias("global_customers"),
        F.count_if(F.col("in_market")).alias("market_customers"),
    )
    tiers = tier_frame(flagged.sparkSession)
    return (
        tiers.join(F.broadcast(counts), "clv_tier", "left")
        .select(
            "clv_tier",
            "tier_order",
            F.coalesce("global_customers", F.lit(0)).cast("bigint").alias("global_customers"),
            F.coalesce("market_customers", F.lit(0)).cast("bigint").alias("market_customers"),
        )
        .orderBy("tier_order")
    )


def clv_kpis(flagged: DataFrame) -> DataFrame:
    return flagged.agg(
        F.avg("clv").alias("global_avg_clv"),
        F.avg(F.when(F.col("in_market"), F.col("clv"))).alias("market_avg_clv"),
        F.count_if(F.col("clv_tier") == "Platinum").alias("platinum"),
        F.max("clv").alias("max_clv"),
    )


# Campaign assumptions: share of Champion revenue protected by a loyalty
# programme, share of At Risk customers and revenue won back, share of New
# Customers converted to repeat buyers.
PROTECT_RATE = 0.10
WINBACK_RATE = 0.25
CONVERT_RATE = 0.30


def campaign_sizing(
    members: DataFrame,
    protect_rate: float = PROTECT_RATE,
    winback_rate: float = WINBACK_RATE,
    convert_rate: float = CONVERT_RATE,
) -> DataFrame:
    seg = F.col("segment")

    def rev(name: str) -> Column:
        return F.coalesce(F.sum(F.when(seg == name, F.col("monetary"))), F.lit(0.0))

    agg = members.agg(
        F.count_if(seg == "Champions").alias("champions"),
        F.count_if(seg == "At Risk").alias("at_risk"),
        F.count_if(seg == "Can't Lose Them").alias("cant_lose"),
        F.count_if(seg == "New Customers").alias("new_customers"),
        F.count_if(seg == "Hibernating").alias("hibernating"),
        F.count_if(F.col("clv_tier") == "Platinum").alias("platinum"),
        rev("Champions").alias("champions_revenue"),
        rev("At Risk").alias("at_risk_revenue"),
        rev("Can't Lose Them").alias("cant_lose_revenue"),
        F.avg("monetary").alias("mean_spend"),
    )
    return agg.select(
        "*",
        (F.lit(protect_rate) * F.col("champions_revenue")).alias("protected_revenue"),
        F.rint(F.lit(winback_rate) * F.col("at_risk")).cast("bigint").alias("winback_customers"),
        (F.lit(winback_rate) * F.col("at_risk_revenue")).alias("winback_revenue"),
        F.rint(F.lit(convert_rate) * F.col("new_customers")).cast("bigint").alias("converted_customers"),
    )


def top_customers(cust: DataFrame, n: int = 20) -> DataFrame:
    """The n highest lifetime values, ties to the smaller customer id (as text)."""
    top = cust.orderBy(F.desc("clv"), F.asc("customer_id")).limit(n)
    w = Window.orderBy(F.desc("clv"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "country",
        "recency",
        "frequency",
        "monetary",
        "clv",
        "clv_tier",
        "segment",
    )


def best_customer(members: DataFrame) -> DataFrame:
    best = members.agg(F.min(F.struct((-F.col("clv")).alias("neg"), F.col("customer_id"))).alias("b"))
    return best.select(F.col("b.customer_id").alias("customer_id"), (-F.col("b.neg")).alias("max_clv"))


def customer_listing(sel: DataFrame) -> DataFrame:
    """Eight columns of the selected customers, numbered by spend descending."""
    ranked = ordinal_rank(
        sel.select(*LISTING_COLUMNS), [F.desc("monetary"), F.asc("customer_id")], rank_col="position"
    )
    return ranked.select(*LISTING_COLUMNS, "position")


def segment_actions(cust: DataFrame) -> DataFrame:
    return cust.select("customer_id", "segment", action_expr().alias("action"))


def describe(cust: DataFrame, metrics: Sequence[str] = ("recency", "frequency", "monetary", "clv")) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per metric, at 2 dp.

    Metrics are unpivoted into (metric, value) rows so one distributed rank
    serves all quartiles of all metrics.
    """
    spark = cust.sparkSession
    long = cust.select(
        "customer_id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("kv"),
    ).select("customer_id", "kv.metric", "kv.value")
    basic = long.groupBy("metric").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(
        long, "value", [0.25, 0.5, 0.75], ["metric"], tie_breaker="customer_id", max_groups=len(metrics)
    )
    qwide = qs.groupBy("metric").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(name) for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    names = spark.createDataFrame([(m, i) for i, m in enumerate(metrics)], "metric string, __o int")
    out = names.join(F.broadcast(basic), "metric", "left").join(F.broadcast(qwide), "metric", "left")
    return out.select(
        "metric",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        *[round_half_even(c, 2).alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
        "__o",
    ).orderBy("__o").drop("__o")


def segment_recommendations(
    members: DataFrame,
    protect_rate: float = PROTECT_RATE,
    winback_rate: float = WINBACK_RATE,
    convert_rate: float = CONVERT_RATE,
) -> DataFrame:
    """Size, spend, action and campaign goals of each segment among a market's members."""
    seg, customers, revenue = F.col("segment"), F.col("customers"), F.col("revenue")
    sizes = members.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("monetary").alias("avg_monetary"), F.sum("monetary").alias("revenue")
    )
    won = F.when(seg == "At Risk", F.lit(winback_rate)).when(seg == "New Customers", F.lit(convert_rate))
    kept = F.when(seg == "Champions", F.lit(protect_rate)).when(seg == "At Risk", F.lit(winback_rate))
    return sizes.select(
        "segment",
        "customers",
        round_half_even(pct(customers, F.sum("customers").over(_whole())), 1).alias("customer_pct"),
        "avg_monetary",
        "revenue",
        action_expr("segment").alias("action"),
        F.rint(won * customers).cast("bigint").alias("target_customers"),
        (kept * revenue).alias("target_revenue"),
    )
