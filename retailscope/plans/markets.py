"""Jobs comparing markets (countries): members, line-level size, value, batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.operators import markets as M
from retailscope.operators.requests import market_page_batch as _market_page_batch
from retailscope.operators.requests import overview_batch
from retailscope.plans.inputs import (
    DEFAULT_BASELINE,
    DEFAULT_MARKET,
    clean,
    customers_and_lines,
    flagged_customers,
)
from retailscope.sources.lines import read_focus_markets, read_view_requests


def market_customer_ids(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Customers with at least one clean line in the market."""
    return M.member_ids(clean(spark, data_dir, dedupe=False), market)


def market_customers(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Customer-table rows of a market's members (scores ranked among all customers)."""
    cust, lines = customers_and_lines(spark, data_dir)
    return M.market_customers(cust, M.member_ids(lines, market))


def other_customers(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Customer-table rows of everyone who never bought in the market."""
    cust, lines = customers_and_lines(spark, data_dir)
    return M.other_customers(cust, M.member_ids(lines, market))


def market_spotlight(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Clean lines, buyers, revenue and revenue share of the lines delivered to a market."""
    return M.market_spotlight(clean(spark, data_dir, dedupe=True), market)


def market_kpis(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """A market's members: count, all their spend, mean and gap to everyone, Champions, median CLV."""
    return M.market_kpis(flagged_customers(spark, data_dir, market), market)


def market_comparison(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Market members against all customers on means, medians and Champion share."""
    return M.market_comparison(flagged_customers(spark, data_dir, market))


def segment_mix_wide(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Per segment: members in the market, their share and the global share."""
    return M.segment_mix_wide(flagged_customers(spark, data_dir, market))


def segment_mix_long(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Segment shares of all customers and of the market, stacked."""
    return M.segment_mix_long(flagged_customers(spark, data_dir, market), market)


def country_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: buyers, revenue, invoices, revenue per customer and average order value."""
    return M.country_value(clean(spark, data_dir, dedupe=True))


def country_leaders(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Top countries by line count aligned with top countries by revenue."""
    return M.country_leaders(clean(spark, data_dir, dedupe=True), n)


def top_countries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Countries with the highest clean revenue, with a label in thousands."""
    return M.top_countries(clean(spark, data_dir, dedupe=True), n)


def country_value_rank(
    spark: SparkSession,
    data_dir: str,
    market: str = DEFAULT_MARKET,
    baseline: str = DEFAULT_BASELINE,
    n: int = 10,
) -> DataFrame:
    """Countries by revenue per customer: top n, the market's and the baseline's rows."""
    return M.country_value_rank(country_value(spark, data_dir), market, baseline, n)


def approx_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per country from a distinct-count sketch (exact for small countries)."""
    return M.approx_country_customers(clean(spark, data_dir, dedupe=True))


def country_market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market headline figures for every country at once."""
    cust, lines = customers_and_lines(spark, data_dir)
    return M.country_market_kpis(cust, M.country_members(lines))


def segment_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment shares within every country's members, next to the global share."""
    cust, lines = customers_and_lines(spark, data_dir)
    return M.segment_mix_by_country(cust, M.country_members(lines))


def approx_monetary_quantiles(
    spark: SparkSession,
    data_dir: str,
    probs: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Greenwald-Khanna sketches of spend and lifetime value (rank error <= n / accuracy)."""
    cust, _ = customers_and_lines(spark, data_dir)
    arr = F.array(*[F.lit(float(p)) for p in probs])
    sk = cust.agg(
        F.percentile_approx("monetary", arr, accuracy).alias("monetary"),
        F.percentile_approx("clv", arr, accuracy).alias("clv"),
    )
    rows = []
    for metric in ("monetary", "clv"):
        for i, p in enumerate(probs):
            rows.append(
                F.struct(
                    F.lit(metric).alias("metric"),
                    F.lit(float(p)).alias("prob"),
                    F.element_at(F.col(metric), i + 1).cast("double").alias("value"),
                )
            )
    return sk.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def dashboard_view_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview figures for every logged dashboard filter state."""
    cust, _ = customers_and_lines(spark, data_dir)
    return overview_batch(read_view_requests(spark, data_dir), cust)


def market_page_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market headline figures for every logged market-page request."""
    return _market_page_batch(read_view_requests(spark, data_dir), country_market_kpis(spark, data_dir))


def focus_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures, revenue-per-customer rank and baseline ratio per focus market."""
    cust, lines = customers_and_lines(spark, data_dir)
    kpis = M.country_market_kpis(cust, M.country_members(lines))
    values = M.country_value(clean(spark, data_dir, dedupe=True))
    # One row per country: ranking them needs no partition key.
    rpc = values.select(
        "country",
        F.col("revenue_per_customer").alias("rpc"),
        F.row_number()
        .over(Window.orderBy(F.desc("revenue_per_customer"), F.asc("country")))
        .cast("int")
        .alias("rpc_rank"),
    )
    focus = read_focus_markets(spark, data_dir)
    base = rpc.select(F.col("country").alias("baseline"), F.col("rpc").alias("base_rpc"))
    return (
        focus.join(kpis, "market", "left")
        .join(rpc.withColumnRenamed("country", "market"), "market", "left")
        .join(base, "baseline", "left")
        .select(
            "market",
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            "mean_spend",
            "median_clv",
            "rpc",
            "rpc_rank",
            F.try_divide(F.col("rpc"), F.col("base_rpc")).alias("baseline_ratio"),
        )
    )
