"""Readers for the invoice-line extract and the dashboard's side tables.

Every reader checks the stored schema against the declared one before any data
is read, so a type drift in the landing area fails fast instead of silently
casting.  Readers only declare scans; filters and projections applied later are
pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RETAIL_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

VIEW_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("page", T.StringType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("min_monetary", T.DoubleType()),
        T.StructField("market", T.StringType()),
        T.StructField("top_n", T.IntegerType()),
    ]
)

FOCUS_MARKETS_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("baseline", T.StringType()),
        T.StructField("top_n", T.IntegerType()),
    ]
)


class SchemaMismatch(ValueError):
    """The stored table does not have the declared column names and types."""


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet, rejecting any column whose stored type differs from ``schema``."""
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines exactly as delivered (redelivered copies included)."""
    return read_typed(spark, table_path(data_dir, "retail_lines"), RETAIL_LINES_SCHEMA)


def read_view_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged dashboard filter states (some logged twice)."""
    return read_typed(spark, table_path(data_dir, "view_requests"), VIEW_REQUESTS_SCHEMA)


def read_focus_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small list of markets the analysts report on."""
    return read_typed(spark, table_path(data_dir, "focus_markets"), FOCUS_MARKETS_SCHEMA)


# Column names of the shop system's CSV export and the names used here.
CSV_COLUMNS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}


def read_transactions_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    timestamp_format: str | None = None,
) -> DataFrame:
    """Read the shop's Latin-1 CSV export into the lines layout.

    The file has no line number, so ``line_no`` is a position that increases in
    file order (split by split), which is all the home-country rule needs.
    ``loaded_at`` is unknown for a file export and is left null.
    """
    csv_schema = T.StructType(
        [
            T.StructField("Invoice", T.StringType()),
            T.StructField("StockCode", T.StringType()),
            T.StructField("Description", T.StringType()),
            T.StructField("Quantity", T.LongType()),
            T.StructField("InvoiceDate", T.StringType()),
            T.StructField("Price", T.DoubleType()),
            T.StructField("Customer ID", T.DoubleType()),
            T.StructField("Country", T.StringType()),
        ]
    )
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .schema(csv_schema)
        .csv(path)
    )
    ts = (
        F.to_timestamp_ntz(F.col("InvoiceDate"), F.lit(timestamp_format))
        if timestamp_format
        else F.to_timestamp_ntz(F.col("InvoiceDate"))
    )
    return raw.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("Invoice").alias("invoice"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        F.col("Quantity").alias("quantity"),
        ts.alias("invoice_date"),
        F.col("Price").alias("price"),
        F.col("Customer ID").alias("customer_id"),
        F.col("Country").alias("country"),
        F.lit(None).cast(T.TimestampNTZType()).alias("loaded_at"),
    )
