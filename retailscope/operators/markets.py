"""Markets (countries) at line level and at member level.

"Market" has two meanings in the reports.  Line-level figures count only the
lines delivered to the market.  Member-level figures use the *members*: the
customers with at least one clean line in the market, carrying their whole
customer-table row (all spend, scores ranked among all customers).  Home
country plays no part in membership.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.numeric import pct, round_half_even, safe_ratio
from retailscope.operators.ranking import exact_quantiles
from retailscope.operators.sizing import broadcast_if_small


def _whole() -> Window:
    """A window over all rows of a small, already aggregated frame."""
    return Window.partitionBy()


# ---------------------------------------------------------------- membership


def member_ids(lines: DataFrame, market: str) -> DataFrame:
    """Distinct customers with any clean line whose country equals ``market`` exactly."""
    return lines.filter(F.col("country") == F.lit(market)).select("customer_id").distinct()


def country_members(lines: DataFrame) -> DataFrame:
    """Distinct (country, customer_id) pairs: every market each customer belongs to."""
    return (
        lines.filter(F.col("country").isNotNull())
        .select(F.col("country").alias("market"), "customer_id")
        .distinct()
    )


def flag_members(cust: DataFrame, ids: DataFrame) -> DataFrame:
    """Customer table plus ``in_market`` (left join on the member ids)."""
    marked = ids.select("customer_id", F.lit(True).alias("__m"))
    return cust.join(marked, "customer_id", "left").select(
        *[F.col(c) for c in cust.columns], F.coalesce(F.col("__m"), F.lit(False)).alias("in_market")
    )


def market_customers(cust: DataFrame, ids: DataFrame) -> DataFrame:
    return cust.join(ids, "customer_id", "left_semi")


def other_customers(cust: DataFrame, ids: DataFrame) -> DataFrame:
    return cust.join(ids, "customer_id", "left_anti")


# ---------------------------------------------------------------- line level


def market_spotlight(lines: DataFrame, market: str) -> DataFrame:
    """Clean lines, buyers and exact revenue of the lines in the market, and its share."""
    in_m = F.col("country") == F.lit(market)
    agg = lines.agg(
        F.count_if(in_m).alias("lines"),
        F.count_distinct(F.when(in_m, F.col("customer_id"))).alias("customers"),
        F.sum(F.when(in_m, F.col("amount"))).alias("m_rev"),
        F.sum("amount").alias("all_rev"),
    )
    rev = F.coalesce(F.col("m_rev").cast("double"), F.lit(0.0))
    return agg.select(
        F.lit(market).alias("market"),
        "lines",
        "customers",
        rev.alias("revenue"),
        F.coalesce(pct(F.col("m_rev"), F.col("all_rev")), F.lit(0.0)).alias("revenue_pct"),
    )


def country_value(lines: DataFrame) -> DataFrame:
    """Per country: buyers, revenue, invoices, revenue per customer, average order value."""
    agg = (
        lines.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("exact"),
            F.count_distinct("invoice").alias("invoices"),
        )
    )
    revenue = round_half_even(F.col("exact").cast("double"), 2)
    return agg.select(
        "country",
        "customers",
        revenue.alias("revenue"),
        F.col("invoices").cast("bigint").alias("invoices"),
        round_half_even(safe_ratio(revenue, F.col("customers")), 2).alias("revenue_per_customer"),
        round_half_even(safe_ratio(revenue, F.col("invoices")), 2).alias("avg_order_value"),
    )


def country_revenue(lines: DataFrame) -> DataFrame:
    """Per non-null country: clean line count and exact revenue."""
    return (
        lines.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("exact"))
    )


def top_countries(lines: DataFrame, n: int = 10) -> DataFrame:
    per = country_revenue(lines).select("country", F.col("exact").cast("double").alias("revenue"))
    top = per.orderBy(F.desc("revenue"), F.asc("country")).limit(n)
    w = Window.orderBy(F.desc("revenue"), F.asc("country"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "country",
        "revenue",
        F.concat(F.lit("£"), F.rint(F.col("revenue") / 1000).cast("bigint").cast("string"), F.lit("K")).alias(
            "label"
        ),
    )


def country_leaders(lines: DataFrame, n: int = 15) -> DataFrame:
    """Top n by line count outer-aligned with top n by revenue; absent entries are 0."""
    per = country_revenue(lines).cache()
    by_lines = per.orderBy(F.desc("lines"), F.asc("country")).limit(n).select("country", "lines")
    by_rev = (
        per.orderBy(F.desc("exact"), F.asc("country"))
        .limit(n)
        .select("country", round_half_even(F.col("exact").cast("double"), 2).alias("revenue"))
    )
    return by_lines.join(by_rev, "country", "full").select(
        "country",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def country_value_rank(
    values: DataFrame, market: str, baseline: str, n: int = 10
) -> DataFrame:
    """Countries by revenue per customer: the top n plus the market and baseline rows."""
    w = Window.orderBy(F.desc("revenue_per_customer"), F.asc("country"))
    # One row per country: a few hundred rows at most, so one task is enough.
    ranked = values.withColumn("rank", F.row_number().over(w).cast("int"))
    base = F.max(F.when(F.col("country") == F.lit(baseline), F.col("revenue_per_customer"))).over(_whole())
    return (
        ranked.withColumn("__base", base)
        .filter((F.col("rank") <= n) | F.col("country").isin(market, baseline))
        .select(
            "country",
            "rank",
            "customers",
            "revenue",
            "revenue_per_customer",
            "avg_order_value",
            (F.col("country") == F.lit(market)).alias("is_market"),
            (F.col("country") == F.lit(baseline)).alias("is_baseline"),
            safe_ratio(F.col("revenue_per_customer"), F.col("__base")).alias("ratio_to_baseline"),
        )
        .orderBy("rank")
    )


def approx_country_customers(lines: DataFrame, rsd: float = 0.02, exact_below: int = 1000) -> DataFrame:
    """Buyers per country by HyperLogLog++ sketch, exact for small countries; exact line counts.

    The sketch (relative standard error ``rsd``) needs no shuffle of customer
    ids.  Countries whose estimate could be under ``exact_below`` are counted
    exactly in a second pass restricted to those countries (a short list).
    """
    per = (
        lines.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx"), F.count(F.lit(1)).alias("lines"))
    ).cache()
    small = per.filter(F.col("approx") < F.lit(int(exact_below * (1 + 6 * rsd)) + 1)).select("country")
    exact = (
        lines.join(broadcast_if_small(small), "country", "left_semi")
        .groupBy("country")
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    return per.join(exact, "country", "left").select(
        "country", F.coalesce("exact", "approx").cast("bigint").alias("customers"), "lines"
    )


def dataset_summary(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("country").alias("countries"),
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
    )


def monthly_orders(lines: DataFrame) -> DataFrame:
    """Distinct invoices per calendar month (copies cannot change a distinct count).

    A month whose lines all lack an invoice has 0 orders.
    """
    return (
        lines.select(F.trunc("invoice_date", "month").alias("month"), "invoice")
        .groupBy("month")
        .agg(F.count_distinct("invoice").alias("orders"))
        .orderBy("month")
    )


# -------------------------------------------------------------- member level


def market_kpis(flagged: DataFrame, market: str) -> DataFrame:
    in_m = F.col("in_market")
    agg = flagged.agg(
        F.count_if(in_m).alias("customers"),
        F.coalesce(F.sum(F.when(in_m, F.col("monetary"))), F.lit(0.0)).alias("revenue"),
        F.avg(F.when(in_m, F.col("monetary"))).alias("mean_spend"),
        F.avg("monetary").alias("__global"),
        F.count_if(in_m & (F.col("segment") == "Champions")).alias("champions"),
    )
    med = exact_quantiles(
        flagged.filter(in_m), "clv", [0.5], tie_breaker="customer_id"
    ).select(F.lit(None).cast("double").alias("__x"), F.col("value").alias("median_clv"))
    stats = agg.select(
        F.lit(market).alias("market"),
        "customers",
        "revenue",
        "mean_spend",
        (F.col("mean_spend") - F.col("__global")).alias("spend_gap"),
        "champions",
        pct(F.col("champions"), F.col("customers")).alias("champions_pct"),
    )
    return _attach_scalar(stats, med, "median_clv")


def _attach_scalar(one_row: DataFrame, maybe_row: DataFrame, col: str) -> DataFrame:
    """Attach a column from a frame of zero or one rows to a one-row frame."""
    left = one_row.withColumn("__k", F.lit(1))
    right = maybe_row.select(F.lit(1).alias("__k"), F.col(col))
    return left.join(F.broadcast(right), "__k", "left").drop("__k")


COMPARISON_METRICS = (
    "avg_recency",
    "avg_frequency",
    "avg_monetary",
    "median_monetary",
    "avg_clv",
    "median_clv",
    "champions_pct",
)


def market_comparison(flagged: DataFrame) -> DataFrame:
    """Market members against all customers (members included), per metric."""
    spark = flagged.sparkSession
    in_m = F.col("in_market")
    champ = F.when(F.col("segment") == "Champions", 100.0).otherwise(0.0)
    means = flagged.agg(
        *[F.avg(c).alias(f"g_avg_{c}") for c in ("recency", "frequency", "monetary", "clv")],
        F.avg(champ).alias("g_champions_pct"),
        *[F.avg(F.when(in_m, F.col(c))).alias(f"m_avg_{c}") for c in ("recency", "frequency", "monetary", "clv")],
        F.avg(F.when(in_m, champ)).alias("m_champions_pct"),
    )
    # Medians: one distributed rank over (scope, metric) groups.
    long = flagged.select(
        "customer_id",
        "in_market",
        F.explode(
            F.array(
                F.struct(F.lit("monetary").alias("metric"), F.col("monetary").alias("value")),
                F.struct(F.lit("clv").alias("metric"), F.col("clv").alias("value")),
            )
        ).alias("kv"),
    )
    scoped = long.select(
        "customer_id", F.col("kv.metric").alias("metric"), F.col("kv.value").alias("value"),
        F.explode(F.when(in_m, F.array(F.lit("g"), F.lit("m"))).otherwise(F.array(F.lit("g")))).alias("scope"),
    )
    med = exact_quantiles(scoped, "value", [0.5], ["scope", "metric"], tie_breaker="customer_id", max_groups=4)
    med_row = med.agg(
        *[
            F.max(F.when((F.col("scope") == s) & (F.col("metric") == m), F.col("value"))).alias(f"{s}_median_{m}")
            for s in ("g", "m")
            for m in ("monetary", "clv")
        ]
    )
    row = means.withColumn("__k", F.lit(1)).join(F.broadcast(med_row.withColumn("__k", F.lit(1))), "__k").drop("__k")
    pairs = []
    for metric in COMPARISON_METRICS:
        pairs.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.col(f"g_{metric}").cast("double").alias("global_value"),
                F.col(f"m_{metric}").cast("double").alias("market_value"),
            )
        )
    long_out = row.select(F.posexplode(F.array(*pairs)).alias("__o", "r")).select("__o", "r.*")
    diff = F.col("market_value") - F.col("global_value")
    return long_out.select(
        "metric",
        "global_value",
        "market_value",
        diff.alias("difference"),
        F.try_divide(F.col("market_value"), F.col("global_value")).alias("ratio"),
        F.when(diff > 0, "higher").when(diff < 0, "lower").when(diff == 0, "equal").alias("direction"),
    )


def segment_mix_wide(flagged: DataFrame) -> DataFrame:
    counts = flagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("in_market")).alias("m")
    )
    m_total = F.sum("m").over(_whole())
    g_total = F.sum("n").over(_whole())
    return counts.select(
        "segment",
        F.when(F.col("m") > 0, F.col("m")).alias("market_count"),
        F.when(F.col("m") > 0, round_half_even(pct(F.col("m"), m_total), 1)).alias("market_pct"),
        round_half_even(pct(F.col("n"), g_total), 1).alias("global_pct"),
    ).orderBy("segment")


def segment_mix_long(flagged: DataFrame, market: str) -> DataFrame:
    glob = flagged.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).withColumn("scope", F.lit("Global"))
    mkt = (
        flagged.filter(F.col("in_market"))
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("scope", F.lit(market))
    )
    both = glob.unionByName(mkt)
    total = F.sum("n").over(Window.partitionBy("scope"))
    return both.select("scope", "segment", round_half_even(pct(F.col("n"), total), 1).alias("pct"))


def country_market_kpis(cust: DataFrame, members: DataFrame) -> DataFrame:
    """market_kpis for every country at once (a customer may belong to several)."""
    joined = members.join(cust.select("customer_id", "monetary", "segment", "clv"), "customer_id")
    global_mean = cust.agg(F.avg("monetary").alias("__g"))
    agg = joined.groupBy("market").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("revenue"),
        F.avg("monetary").alias("mean_spend"),
        F.count_if(F.col("segment") == "Champions").alias("champions"),
    )
    med = exact_quantiles(joined, "clv", [0.5], ["market"], tie_breaker="customer_id").select(
        "market", F.col("value").alias("median_clv")
    )
    out = agg.join(med, "market", "left")
    out = out.withColumn("__k", F.lit(1)).join(
        F.broadcast(global_mean.withColumn("__k", F.lit(1))), "__k"
    )
    return out.select(
        "market",
        "customers",
        "revenue",
        "mean_spend",
        (F.col("mean_spend") - F.col("__g")).alias("spend_gap"),
        "champions",
        pct(F.col("champions"), F.col("customers")).alias("champions_pct"),
        "median_clv",
    )


def segment_mix_by_country(cust: DataFrame, members: DataFrame) -> DataFrame:
    seg = cust.select("customer_id", "segment")
    per = members.join(seg, "customer_id").groupBy("market", "segment").agg(F.count(F.lit(1)).alias("n"))
    glob = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("g"))
    glob = glob.select("segment", round_half_even(pct(F.col("g"), F.sum("g").over(_whole())), 1).alias("global_pct"))
    total = F.sum("n").over(Window.partitionBy("market"))
    return per.join(F.broadcast(glob), "segment").select(
        "market",
        "segment",
        F.col("n").alias("market_count"),
        round_half_even(pct(F.col("n"), total), 1).alias("market_pct"),
        "global_pct",
    )
