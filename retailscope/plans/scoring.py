"""Jobs of the scoring run: clean lines to the scored customer table and its parts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import rfm as R
from retailscope.operators.reports import segment_actions
from retailscope.plans.inputs import clean, customers
from retailscope.session import scratch_path


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_rfm(clean(spark, data_dir, dedupe=False))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest clean invoice time and the reference time one day later."""
    return R.reference_date(clean(spark, data_dir, dedupe=False))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: whole days since the last purchase, distinct invoices, rounded spend."""
    return _rfm(spark, data_dir).select("customer_id", "recency", "frequency", "monetary")


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency score 1-5 from interpolated quintile edges of recency (low recency scores high)."""
    rfm = _rfm(spark, data_dir)
    edges = R.recency_edges(rfm)
    return rfm.select("customer_id", "recency", R.value_quantile_score("recency", edges).alias("r_score"))


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency score 1-5 from quintiles of the ordinal rank of frequency."""
    rfm = _rfm(spark, data_dir).select("customer_id", "frequency")
    return R.add_rank_score(rfm, "frequency", "f_score", 5, rank_col="f_rank").select(
        "customer_id", "frequency", "f_rank", "f_score"
    )


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend score 1-5 from quintiles of the ordinal rank of rounded spend."""
    rfm = _rfm(spark, data_dir).select("customer_id", "monetary")
    return R.add_rank_score(rfm, "monetary", "m_score", 5, rank_col="m_rank").select(
        "customer_id", "monetary", "m_rank", "m_score"
    )


def rfm_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-digit RFM code and the total of the three scores."""
    return customers(spark, data_dir).select("customer_id", "rfm_score", "rfm_total")


def assign_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every customer by the nine ordered score rules."""
    return customers(spark, data_dir).select("customer_id", "segment")


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple lifetime value: frequency x spend / recency, rounded to cents."""
    return _rfm(spark, data_dir).select("customer_id", R.clv_expr().alias("clv"))


def clv_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime-value quartile tier by ordinal rank: Bronze, Silver, Gold, Platinum."""
    base = _rfm(spark, data_dir).select("customer_id", R.clv_expr().alias("clv"))
    tiered = R.add_rank_score(base, "clv", "tier_order", 4)
    tiers = F.array(*[F.lit(t) for t in R.CLV_TIERS])
    return tiered.select("customer_id", "clv", F.element_at(tiers, F.col("tier_order")).alias("clv_tier"), "tier_order")


def home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of each customer's first clean line in file order."""
    return _rfm(spark, data_dir).select("customer_id", "country")


def segment_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended action for each customer's segment."""
    return segment_actions(customers(spark, data_dir))


def build_customer_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole scoring run: write the clean lines and the customer table, return the latter.

    The clean lines are written once (each line_no once, partitioned by invoice
    month) so later reports can reuse them without re-cleaning.  The customer
    table is the application's shared build of the same lines.
    """
    out = out_dir or scratch_path(spark, "customer-table")
    lines_path = os.path.join(out, "clean_lines")
    write_by_month(clean(spark, data_dir, dedupe=False), lines_path)
    table_path = os.path.join(out, "customers")
    customers(spark, data_dir).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path).select(*R.CUSTOMER_COLUMNS)


def write_by_month(lines: DataFrame, path: str) -> None:
    """Write lines once per line_no into folders by invoice month.

    Lines are range-partitioned on (invoice month, line_no): copies of a line
    share both, so they meet in one task and collapse there without another
    shuffle, and each task writes files for only one or two months.
    """
    month = F.date_format("invoice_date", "yyyy-MM")
    staged = lines.withColumn("invoice_month", month).repartitionByRange("invoice_month", "line_no")
    staged.dropDuplicates(["invoice_month", "line_no"]).write.mode("overwrite").partitionBy("invoice_month").parquet(path)
