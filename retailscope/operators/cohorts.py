"""Monthly cohort retention.

A customer's cohort is the calendar month of their first clean purchase.  The
line table is reduced to distinct (customer, month) pairs first - at most one
row per customer per month, with a map-side partial aggregate so the largest
customer never lands in one task - and only those pairs are windowed per
customer.  Cohort cells are tiny (months x ages), so the per-cohort window over
them is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.numeric import round_half_even


def active_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, active_month) pairs of clean lines."""
    return lines.select("customer_id", F.trunc("invoice_date", "month").alias("active_month")).distinct()


def month_gap(later: str, earlier: str):
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def cohort_index(pairs: DataFrame) -> DataFrame:
    """Each active (customer, month) with its cohort month and whole months since."""
    w = Window.partitionBy("customer_id")
    return pairs.withColumn("cohort_month", F.min("active_month").over(w)).select(
        "customer_id",
        "active_month",
        "cohort_month",
        month_gap("active_month", "cohort_month").alias("cohort_index"),
    )


def first_purchase_month(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(F.trunc(F.min("invoice_date"), "month").alias("cohort_month"))


def cohort_counts(indexed: DataFrame) -> DataFrame:
    """Customers per (cohort month, age).

    ``indexed`` has one row per customer and active month, so a plain count
    is the distinct-customer count; it aggregates map-side with no distinct
    step, even for the largest cohort.
    """
    return indexed.groupBy("cohort_month", "cohort_index").agg(F.count(F.lit(1)).alias("customers"))


def cohort_retention(counts: DataFrame) -> DataFrame:
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "cohort_index",
        "customers",
        "cohort_size",
        (F.lit(100.0) * F.col("customers") / F.col("cohort_size")).alias("retention_pct"),
    )


def retention_matrix(cells: DataFrame) -> DataFrame:
    """One row per cohort: its size and an array of retention by age, null where absent."""
    max_age = cells.agg(F.max("cohort_index").alias("a"))
    per = cells.groupBy("cohort_month").agg(
        F.max("cohort_size").alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("cohort_index", "retention_pct"))).alias("m"),
    )
    # One-row frame of the largest age; the cells table is months x ages.
    per = per.withColumn("__k", F.lit(1)).join(F.broadcast(max_age.withColumn("__k", F.lit(1))), "__k")
    return per.select(
        "cohort_month",
        "cohort_size",
        F.transform(F.sequence(F.lit(0), F.col("a")), lambda i: F.element_at(F.col("m"), i)).alias("retention"),
    ).orderBy("cohort_month")


def retention_curve(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy("cohort_index")
        .agg(F.avg("retention_pct").alias("avg_retention"), F.count(F.lit(1)).alias("cohorts"))
        .orderBy("cohort_index")
    )


def retention_kpis(curve: DataFrame, counts: DataFrame) -> DataFrame:
    def at(age: int):
        return F.max(F.when(F.col("cohort_index") == age, F.col("avg_retention")))

    row = curve.agg(
        F.coalesce(at(1), F.lit(0.0)).alias("m1"),
        at(2).alias("m2"),
        at(3).alias("m3"),
        at(6).alias("m6"),
        F.coalesce(at(12), F.lit(0.0)).alias("m12"),
        at(18).alias("m18"),
        at(24).alias("m24"),
    )
    n = counts.agg(F.count_distinct("cohort_month").alias("cohorts"))
    joined = n.withColumn("__k", F.lit(1)).join(row.withColumn("__k", F.lit(1)), "__k")
    return joined.select("cohorts", "m1", "m2", "m3", "m6", "m12", "m18", "m24")


def retention_signals(curve: DataFrame) -> DataFrame:
    def at(age: int):
        return F.coalesce(
            F.max(F.when(F.col("cohort_index") == age, round_half_even(F.col("avg_retention"), 1))), F.lit(0.0)
        )

    row = curve.agg(at(1).alias("m1"), at(11).alias("m11"), at(12).alias("m12"), at(13).alias("m13"))
    return row.select(
        "m1",
        "m11",
        "m12",
        "m13",
        F.when(F.col("m1") > 25, "STRONG").when(F.col("m1") > 15, "MODERATE").otherwise("WEAK").alias("m1_signal"),
        ((F.col("m12") > F.col("m11")) & (F.col("m12") > F.col("m13"))).alias("annual_spike"),
    )


def cohort_span(indexed: DataFrame) -> DataFrame:
    """First and last active month, number of cohorts and the largest age seen."""
    return indexed.agg(
        F.min("active_month").alias("first_month"),
        F.max("active_month").alias("last_month"),
        F.count_distinct("cohort_month").alias("cohorts"),
        F.max("cohort_index").alias("max_index"),
    )


# Ages that the milestone chart shows, in months.
MILESTONES = (0, 1, 2, 3, 6, 12, 18, 24)


def retention_milestones(curve: DataFrame) -> DataFrame:
    """Average retention at those milestone ages that some cohort has reached."""
    return curve.filter(F.col("cohort_index").isin(*MILESTONES)).select("cohort_index", "avg_retention")
