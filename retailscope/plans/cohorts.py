"""Jobs of the cohort retention page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators import cohorts as H
from retailscope.plans.inputs import clean
from retailscope.session import scratch_path


def _indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct (customer, month) pairs are insensitive to redelivered copies.
    return H.cohort_index(H.active_months(clean(spark, data_dir, dedupe=False)))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.cohort_retention(H.cohort_counts(_indexed(spark, data_dir)))


def first_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's cohort: the month of the first clean purchase."""
    return H.first_purchase_month(clean(spark, data_dir, dedupe=False))


def cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active (customer, month) with its cohort and months since the cohort month."""
    return _indexed(spark, data_dir)


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per cohort month and age."""
    return H.cohort_counts(_indexed(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention percentage of each existing cohort cell relative to its first month."""
    return _cells(spark, data_dir)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort-by-age grid of retention (null where no cell exists)."""
    return H.retention_matrix(_cells(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retention per age over the cohorts that have that cell."""
    return H.retention_curve(_cells(spark, data_dir))


def retention_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average retention at the milestone ages, one row each, for the milestone chart."""
    return H.retention_milestones(H.retention_curve(_cells(spark, data_dir)))


def retention_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cohorts and mean retention at milestone ages."""
    counts = H.cohort_counts(_indexed(spark, data_dir))
    return H.retention_kpis(H.retention_curve(H.cohort_retention(counts)), counts)


def retention_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the curve: month-1 strength and an age-12 spike."""
    return H.retention_signals(H.retention_curve(_cells(spark, data_dir)))


def build_cohort_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the long cohort cell table and the retention curve; return the cells."""
    out = out_dir or scratch_path(spark, "cohorts")
    cells_path = os.path.join(out, "cohort_cells")
    curve_path = os.path.join(out, "retention_curve")
    _cells(spark, data_dir).select(
        "cohort_month", "cohort_index", "customers", "retention_pct"
    ).write.mode("overwrite").parquet(cells_path)
    cells = spark.read.parquet(cells_path)
    H.retention_curve(cells).write.mode("overwrite").parquet(curve_path)
    return cells


def cohort_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month range the cohort grid covers and its largest age."""
    return H.cohort_span(_indexed(spark, data_dir))
