"""Structured Streaming jobs over invoice lines as they land.

Lines are read from a landing folder of Parquet files (``readStream`` with the
declared schema) in arrival order.  Every job keeps its progress in a
streaming checkpoint and writes each micro-batch as a new version of its
result tables (see ``versioned``), so a restart resumes after the last
committed micro-batch and a replayed micro-batch overwrites its own version:
nothing is lost or counted twice.

Redelivered lines are recognised by the line numbers of earlier micro-batches,
which are kept as files by invoice month and not in memory.  No watermark closes
a month: late lines may arrive weeks after their invoice date and still update
their own month.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators.cleaning import (
    RULES,
    customer_text,
    first_failing_rule,
    funnel_from_counts,
    passes_all_rules,
)
from retailscope.operators.cohorts import cohort_index
from retailscope.sources.lines import RETAIL_LINES_SCHEMA
from retailscope.streaming import versioned as V
from retailscope.streaming.customer_state import CustomerTableState


def read_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RETAIL_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _add_unseen(batch: DataFrame, table: str, version: int, done: list[int]) -> DataFrame:
    """Write the lines of a micro-batch that no ``done`` version of ``table`` holds, each once, and return them.

    Copies share their invoice date, so only the batch's own invoice months are read.
    """
    spark = batch.sparkSession
    month = F.coalesce(F.date_format("invoice_date", "yyyy-MM"), F.lit("unknown")).alias("invoice_month")
    new = batch.select("*", month).dropDuplicates(["line_no"])
    seen = V.read_partitions(spark, table, done, new)
    if seen is not None:
        months = [r[0] for r in batch.select(month).distinct().collect()]
        seen = seen.filter(F.col("invoice_month").isin(months)).select(F.col("line_no").alias("seen_no"))
        new = new.join(seen, F.col("line_no").eqNullSafe(F.col("seen_no")), "left_anti")
    # A few files a month, however many tasks there are.
    V.append_partition(new.hint("rebalance", "invoice_month"), table, version, ("invoice_month",))
    return V.read_version_rows(spark, table, version, new)


def _run(stream_writer, checkpoint_dir: str, available_now: bool = True):
    q = stream_writer.option("checkpointLocation", checkpoint_dir)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 second")
    return q.start()


# ---------------------------------------------------------------- monthly orders


def stream_monthly_orders(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int | None = None
):
    """Start the orders-per-month job; results are versions of ``state_dir/orders``."""
    lines = read_line_stream(spark, landing_dir, max_files_per_trigger)
    pairs = (
        lines.filter(passes_all_rules())
        .select(F.trunc("invoice_date", "month").alias("month"), "invoice")
        .dropDuplicates(["month", "invoice"])
    )
    counts = pairs.groupBy("month").agg(F.count("invoice").alias("orders"))
    table = os.path.join(state_dir, "orders")

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        base = V.latest_before(spark, table, version)
        updated = batch.select("month", F.col("orders").cast("bigint").alias("orders"))
        if base is not None:
            old = V.read_snapshot(spark, table, base).join(updated.select("month"), "month", "left_anti")
            updated = old.unionByName(updated)
        V.write_snapshot(updated, table, version)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge)
    return _run(writer, os.path.join(state_dir, "_checkpoint"))


def monthly_orders_result(spark: SparkSession, state_dir: str) -> DataFrame:
    table = os.path.join(state_dir, "orders")
    return V.read_snapshot(spark, table, V.latest(spark, table)).orderBy("month")


# --------------------------------------------------------------- cleaning funnel


def stream_cleaning_funnel(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int | None = None
):
    """Start the running funnel; removed lines go to ``state_dir/quarantine``."""
    lines = read_line_stream(spark, landing_dir, max_files_per_trigger)
    counts_table = os.path.join(state_dir, "counts")
    quarantine = os.path.join(state_dir, "quarantine")
    seen = os.path.join(state_dir, "seen")

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        done = [v for v in V.committed_versions(spark, counts_table) if v < version]
        removed = ["line_no", "reason", "invoice", "quantity", "price", "customer_id", "country"]
        # Lines that pass every rule leave only their number behind.
        reason = first_failing_rule()
        kept = [F.when(reason.isNotNull(), F.col(c)).alias(c) for c in removed[2:]]
        tagged = _add_unseen(batch.select("line_no", "invoice_date", reason.alias("reason"), *kept), seen, version, done)
        V.append_partition(tagged.filter(F.col("reason").isNotNull()).select(removed), quarantine, version)
        delta = tagged.agg(
            F.count(F.lit(1)).alias("total"),
            *[F.count_if(F.col("reason") == r).alias(f"removed_{r}") for r in RULES],
        )
        if done:
            old = V.read_snapshot(spark, counts_table, done[-1])
            delta = old.unionByName(delta).agg(*[F.sum(c).alias(c) for c in delta.columns])
        V.write_snapshot(delta, counts_table, version)

    writer = lines.writeStream.outputMode("append").foreachBatch(merge)
    return _run(writer, os.path.join(state_dir, "_checkpoint"))


def cleaning_funnel_result(spark: SparkSession, state_dir: str) -> DataFrame:
    table = os.path.join(state_dir, "counts")
    return funnel_from_counts(V.read_snapshot(spark, table, V.latest(spark, table)))


def quarantine_result(spark: SparkSession, state_dir: str) -> DataFrame:
    table = os.path.join(state_dir, "quarantine")
    counts = os.path.join(state_dir, "counts")
    return V.read_partitions(spark, table, V.committed_versions(spark, counts))


# ---------------------------------------------------------------- cohort counts


def stream_cohort_counts(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int | None = None
):
    """Start the cohort-cell job.  Each micro-batch adds new (customer, month)
    pairs; only the customers it touches are re-indexed, and their old cells
    are subtracted before their new cells are added (a late first purchase
    moves the customer's whole row of cells to the earlier cohort)."""
    lines = read_line_stream(spark, landing_dir, max_files_per_trigger)
    pairs = (
        lines.filter(passes_all_rules())
        .select(customer_text().alias("customer_id"), F.trunc("invoice_date", "month").alias("active_month"))
        .dropDuplicates(["customer_id", "active_month"])
    )
    pairs_table = os.path.join(state_dir, "pairs")
    counts_table = os.path.join(state_dir, "counts")

    def cells(p: DataFrame) -> DataFrame:
        return cohort_index(p).groupBy("cohort_month", "cohort_index").agg(F.count(F.lit(1)).alias("customers"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        done = [v for v in V.committed_versions(spark, counts_table) if v < version]
        new = batch.select("customer_id", "active_month")
        V.append_partition(new, pairs_table, version)
        new = V.read_version_rows(spark, pairs_table, version, new)
        touched = new.select("customer_id").distinct()
        old_pairs = V.read_partitions(spark, pairs_table, done, new)
        if old_pairs is None:
            result = cells(new)
        else:
            old_pairs = old_pairs.select("customer_id", "active_month")
            before = old_pairs.join(touched, "customer_id", "left_semi")
            after = before.unionByName(new)
            delta = cells(after).unionByName(cells(before).withColumn("customers", -F.col("customers")))
            old_counts = V.read_snapshot(spark, counts_table, done[-1])
            result = (
                old_counts.unionByName(delta)
                .groupBy("cohort_month", "cohort_index")
                .agg(F.sum("customers").alias("customers"))
                .filter(F.col("customers") != 0)
            )
        V.write_snapshot(result.select("cohort_month", "cohort_index", F.col("customers").cast("bigint")), counts_table, version)

    writer = pairs.writeStream.outputMode("append").foreachBatch(merge)
    return _run(writer, os.path.join(state_dir, "_checkpoint"))


def cohort_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    table = os.path.join(state_dir, "counts")
    return V.read_snapshot(spark, table, V.latest(spark, table))


# --------------------------------------------------------------- customer table


def stream_customer_table(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int | None = None
):
    """Start the customer-table job: each micro-batch is merged and every
    customer rescored; the refreshed table is that micro-batch's version."""
    lines = read_line_stream(spark, landing_dir, max_files_per_trigger)
    state = CustomerTableState(spark, os.path.join(state_dir, "customer_state"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id + 1)

    writer = lines.writeStream.outputMode("append").foreachBatch(merge)
    return _run(writer, os.path.join(state_dir, "_checkpoint"))


def customer_table_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return CustomerTableState(spark, os.path.join(state_dir, "customer_state")).current()


# ------------------------------------------------------------ restartable ingest


def start_line_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Land lines into a table partitioned by invoice month, each line_no once.

    A micro-batch counts once its number of lines is written, and one that was
    interrupted is written anew, so the job can be stopped at any point and
    started again with the same result as one run.
    """
    lines = read_line_stream(spark, landing_dir, max_files_per_trigger)
    table, counts = _ingest_tables(table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        done = [v for v in V.committed_versions(spark, counts) if v < version]
        added = _add_unseen(batch, table, version, done)
        V.write_snapshot(added.agg(F.count(F.lit(1)).alias("lines")), counts, version)

    return _run(lines.writeStream.outputMode("append").foreachBatch(merge), checkpoint_dir, available_now)


def _ingest_tables(table_dir: str) -> tuple[str, str]:
    return os.path.join(table_dir, "lines"), os.path.join(table_dir, "counts")


def ingested_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines of all finished micro-batches."""
    table, counts = _ingest_tables(table_dir)
    like = spark.createDataFrame([], RETAIL_LINES_SCHEMA).withColumn("invoice_month", F.lit(""))
    found = V.read_partitions(spark, table, V.committed_versions(spark, counts), like)
    return (like if found is None else found).select(*RETAIL_LINES_SCHEMA.names)
