"""Jobs behind the dashboard pages: filters, overview figures, tiers, top lists, exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import reports as Rp
from retailscope.operators.markets import market_customers as _members
from retailscope.operators.markets import member_ids
from retailscope.operators.rfm import CUSTOMER_COLUMNS
from retailscope.plans.inputs import DEFAULT_MARKET, customers, customers_and_lines, flagged_customers
from retailscope.session import scratch_path


def filter_customers(
    spark: SparkSession, data_dir: str, segments: Sequence[str] | None = None, min_monetary: float = 0.0
) -> DataFrame:
    """Customers whose segment is in a list and whose spend reaches a minimum."""
    return Rp.filter_customers(customers(spark, data_dir), segments, min_monetary)


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values for the dashboard filter: sorted segment names and the 95th percentile of spend."""
    return Rp.filter_domain(customers(spark, data_dir))


def segment_counts(spark, data_dir, segments=None, min_monetary=0.0) -> DataFrame:
    """Selected customers per segment with share and display label, largest first."""
    return Rp.segment_counts(filter_customers(spark, data_dir, segments, min_monetary))


def segment_summary(spark: SparkSession, data_dir: str, order: str = "customers") -> DataFrame:
    """Per segment: customers, mean recency, frequency and spend, revenue and customer share."""
    return Rp.segment_summary(customers(spark, data_dir), order)


def segment_revenue(spark, data_dir, segments=None, min_monetary=0.0) -> DataFrame:
    """Per segment of the selection: total and mean spend, customers and revenue share."""
    return Rp.segment_revenue(filter_customers(spark, data_dir, segments, min_monetary))


def overview_kpis(spark, data_dir, segments=None, min_monetary=0.0) -> DataFrame:
    """Headline figures of a selection: customers, revenue, mean spend, Champions and At Risk."""
    return Rp.overview_kpis(filter_customers(spark, data_dir, segments, min_monetary))


def segment_concentration(spark, data_dir, segment="Champions", segments=None, min_monetary=0.0) -> DataFrame:
    """One segment's share of the selected customers against its share of their revenue."""
    return Rp.segment_concentration(filter_customers(spark, data_dir, segments, min_monetary), segment)


def score_histogram(spark, data_dir, segments=None, min_monetary=0.0) -> DataFrame:
    """Selected customers per RFM total."""
    return Rp.score_histogram(filter_customers(spark, data_dir, segments, min_monetary))


def score_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest RFM total and the counts of codes 555 and 111."""
    return Rp.score_extremes(customers(spark, data_dir))


def rf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend per recency score (rows) and frequency score (columns f1..f5)."""
    return Rp.rf_matrix(customers(spark, data_dir))


def clv_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lifetime-value tier: customers, mean CLV, spend and frequency, revenue and its share."""
    return Rp.clv_tier_summary(customers(spark, data_dir))


def clv_tier_counts(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Customers per tier for everyone and for one market's members (all four tiers)."""
    return Rp.clv_tier_counts(flagged_customers(spark, data_dir, market))


def clv_kpis(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Global and market mean CLV, Platinum count and the highest CLV."""
    return Rp.clv_kpis(flagged_customers(spark, data_dir, market))


def campaign_sizing(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """A market's campaign sizes from its segments, with protect, win-back and conversion rates."""
    return Rp.campaign_sizing(flagged_customers(spark, data_dir, market).filter(F.col("in_market")))


def segment_recommendations(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Action table of a market: customers, revenue, recommended action and campaign goals per segment."""
    return Rp.segment_recommendations(flagged_customers(spark, data_dir, market).filter(F.col("in_market")))


def top_customers(spark: SparkSession, data_dir: str, n: int | None = None, market: str | None = None) -> DataFrame:
    """Highest lifetime values overall or within a market, ties to the smaller customer id."""
    cust, lines = customers_and_lines(spark, data_dir)
    if market is not None:
        cust = _members(cust, member_ids(lines, market))
    return Rp.top_customers(cust, n if n is not None else (20 if market is None else 15))


def best_customer(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """The highest lifetime value among a market's members and its holder."""
    return Rp.best_customer(flagged_customers(spark, data_dir, market).filter(F.col("in_market")))


def customer_listing(spark, data_dir, segments=None, min_monetary=0.0) -> DataFrame:
    """The dashboard's eight-column customer list of a selection, biggest spenders first."""
    return Rp.customer_listing(filter_customers(spark, data_dir, segments, min_monetary))


def write_csv(df: DataFrame, path: str) -> str:
    """Write one CSV dataset: each part file starts with the header row.

    Parts are written in parallel (no funnel into one task); an empty selection
    still produces a file holding just the header.
    """
    # Country text is exported as stored: the writer would else trim its spaces.
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(header=True, **spaces).csv(path)
    return path


def export_filtered_customers(
    spark, data_dir, segments=None, min_monetary=0.0, out_dir: str | None = None
) -> DataFrame:
    """CSV download of the filtered customers: eight columns, header, no index."""
    out = out_dir or scratch_path(spark, "filtered-customers-csv")
    sel = filter_customers(spark, data_dir, segments, min_monetary).select(*Rp.LISTING_COLUMNS)
    write_csv(sel, out)
    schema = "customer_id string, country string, recency bigint, frequency bigint, monetary double, rfm_score string, segment string, clv_tier string"
    return spark.read.option("header", True).schema(schema).csv(out)


def export_market_customers(spark, data_dir, market: str = DEFAULT_MARKET, out_dir: str | None = None) -> DataFrame:
    """CSV download of every customer-table column for a market's members."""
    out = out_dir or scratch_path(spark, "market-customers-csv")
    cust, lines = customers_and_lines(spark, data_dir)
    write_csv(_members(cust, member_ids(lines, market)).select(*CUSTOMER_COLUMNS), out)
    schema = (
        "customer_id string, recency bigint, frequency bigint, monetary double, r_score int, f_score int, "
        "m_score int, rfm_score string, rfm_total int, segment string, clv double, clv_tier string, country string"
    )
    return spark.read.option("header", True).schema(schema).csv(out)


def rfm_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend of every customer with its segment, for the scatter view."""
    return customers(spark, data_dir).select("customer_id", "recency", "frequency", "monetary", "segment")
