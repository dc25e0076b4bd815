"""Jobs that land, audit and clean the raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import cleaning as C
from retailscope.operators import profiling as P
from retailscope.operators.markets import dataset_summary as _dataset_summary
from retailscope.operators.markets import flag_members, member_ids, monthly_orders as _monthly_orders
from retailscope.operators.reports import describe
from retailscope.plans.inputs import DEFAULT_MARKET, clean, customers_and_lines, raw_lines
from retailscope.session import scratch_path
from retailscope.sources.lines import RETAIL_LINES_SCHEMA


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the raw lines: per column its position, type and non-null count, with the row count."""
    return P.table_profile(raw_lines(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (and NaN) count and share per raw column, most missing first."""
    return P.missing_values(raw_lines(spark, data_dir))


def bad_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping counts of distinct lines with bad quantity, bad price or a cancellation invoice."""
    return C.bad_row_audit(raw_lines(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed by each cleaning rule in order, with lines in and out of every step."""
    return C.cleaning_funnel(raw_lines(spark, data_dir))


def cleaning_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning funnel per invoice month, to see when dirty lines arrive."""
    return C.cleaning_funnel_by_month(raw_lines(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the clean data: lines, exact revenue, customers, invoices, countries and time range."""
    return _dataset_summary(clean(spark, data_dir, dedupe=True))


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices per calendar month of the clean lines."""
    return _monthly_orders(clean(spark, data_dir, dedupe=False))


def describe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of recency, frequency, spend and CLV."""
    cust, _ = customers_and_lines(spark, data_dir)
    return describe(cust)


def describe_market_customers(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """The same summary statistics over one market's members."""
    cust, lines = customers_and_lines(spark, data_dir)
    members = flag_members(cust, member_ids(lines, market)).filter(F.col("in_market"))
    return describe(members)


def write_lines_table(lines: DataFrame, path: str) -> None:
    """Write each line_no once, partitioned by invoice month (pruning for monthly reports).

    Range partitioning on (invoice month, line_no) brings copies of a line
    together (they share both) for the de-duplication and keeps the number of
    files per task small.
    """
    month = F.date_format("invoice_date", "yyyy-MM")
    staged = lines.withColumn("invoice_month", month).repartitionByRange("invoice_month", "line_no")
    staged.dropDuplicates(["invoice_month", "line_no"]).write.mode("overwrite").partitionBy("invoice_month").parquet(path)


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*[f.name for f in RETAIL_LINES_SCHEMA.fields])


def ingest_retail_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land raw lines with the declared types, each line_no once, partitioned by month."""
    out = out_dir or scratch_path(spark, "lines")
    write_lines_table(raw_lines(spark, data_dir), out)
    return read_lines_table(spark, out)


CLEAN_COLUMNS = (
    "line_no",
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)


def clean_retail_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean lines table (line totals exact, then shown as double)."""
    out = out_dir or scratch_path(spark, "clean-lines")
    lines = clean(spark, data_dir, dedupe=False).select(
        *CLEAN_COLUMNS, F.col("amount").cast("double").alias("line_total")
    )
    write_lines_table(lines, out)
    return spark.read.schema(lines.schema).parquet(out).select(*CLEAN_COLUMNS, "line_total")


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every removed line once with the first rule it fails."""
    out = out_dir or scratch_path(spark, "quarantine")
    bad = C.quarantine_lines(raw_lines(spark, data_dir))
    bad.write.mode("overwrite").partitionBy("reason").parquet(out)
    # With its schema given, a table without bad lines reads as empty.
    return spark.read.schema(bad.schema).parquet(out).select(
        "line_no", "reason", "invoice", "quantity", "price", "customer_id", "country"
    )
