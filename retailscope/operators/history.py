"""The scored customer table as it stood at the end of every month, and movements between segments.

Lines are read once.  They are reduced to one row per customer and month in which the customer bought,
and running totals over these few rows give the customer's state at each month's end.  Scores are
ranks among the customers of the same month, so all months are ranked in one distributed sort.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.operators.rfm import RANK_SCORES, add_rank_scores, clv_expr, customer_columns, lines_by_invoice, rfm_from_totals
from retailscope.session import checkpoint


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Per customer and month with purchases: spend, invoices not seen before, last purchase, first home line.

    ``lines`` are clean lines that may hold redelivered copies.
    """
    by_month = lines_by_invoice(lines).groupBy("customer_id", "invoice", F.trunc("last_ts", "month").alias("month")).agg(
        F.sum("amount").alias("spend"), F.max("last_ts").alias("last_ts"), F.min("home").alias("home")
    )
    first = F.min("month").over(Window.partitionBy("customer_id", "invoice"))
    return (
        by_month.withColumn("new", F.col("invoice").isNotNull() & (F.col("month") == first))
        .groupBy("customer_id", "month")
        .agg(F.sum("spend").alias("spend"), F.count_if("new").alias("frequency"), F.max("last_ts").alias("last_ts"), F.min("home").alias("home"))
    )


def customer_history(lines: DataFrame) -> DataFrame:
    """One customer table for each month with clean lines, from the lines up to that month's end.

    ``snapshot_month`` is the month's first day; the other columns are those of the customer table.
    """
    months = checkpoint(monthly_totals(lines))
    # One row per calendar month, however many lines there are.
    ends = months.groupBy("month").agg(F.max("last_ts").alias("last_ts")).orderBy("month").collect()
    # A customer is in every snapshot from the first purchase on.
    joined = months.groupBy("customer_id").agg(F.min("month").alias("month")).groupBy("month").count().collect()
    rows = sum(new["count"] * sum(r["month"] >= new["month"] for r in ends) for new in joined)
    latest = accumulate((r["last_ts"] for r in ends), max)
    snapshots = [F.struct(F.lit(r["month"]).alias("month"), F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz").alias("last_ts")) for r, ts in zip(ends, latest)]
    snapshots = F.array(*snapshots) if snapshots else F.array().cast("array<struct<month:date,last_ts:timestamp_ntz>>")

    customer = Window.partitionBy("customer_id").orderBy("month")
    so_far = customer.rowsBetween(Window.unboundedPreceding, 0)
    state = months.select(
        "customer_id",
        "month",
        F.lead("month").over(customer).alias("next"),
        *[F.sum(c).over(so_far).alias(c) for c in ("spend", "frequency")],
        F.max("last_ts").over(so_far).alias("last_ts"),
        F.min("home").over(so_far).alias("home"),
    )
    # A state holds until the month before the customer's next one.
    holds = F.filter(snapshots, lambda s: (s["month"] >= F.col("month")) & (F.col("next").isNull() | (s["month"] < F.col("next"))))
    state = state.withColumn("at", F.explode(holds))
    rfm = rfm_from_totals(state, F.col("at.last_ts") + F.expr("INTERVAL 1 DAY"), F.col("at.month").alias("snapshot_month"))
    edges = rfm.groupBy("snapshot_month").agg(F.percentile("recency", F.array(*[F.lit(i / 5) for i in range(1, 5)])).alias("edges"))
    r_score = (5 - F.size(F.filter("edges", lambda e: F.col("recency") > e))).cast("int")
    scored = rfm.join(F.broadcast(edges), "snapshot_month").withColumn("r_score", r_score).withColumn("clv", clv_expr())
    scored = add_rank_scores(scored, RANK_SCORES, rows, within=["snapshot_month"], max_within=len(ends))
    return scored.select("snapshot_month", *customer_columns())


def segment_migration(history: DataFrame) -> DataFrame:
    """Customers and their spend by segment in one snapshot and in the one before."""
    # A customer is in every snapshot after the first purchase, so the row before is the snapshot before.
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("snapshot_month"))
    moves = history.select("snapshot_month", before.alias("from_segment"), F.col("segment").alias("to_segment"), "monetary")
    return (
        moves.filter("from_segment is not null")
        .groupBy("snapshot_month", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"), F.sum("monetary").alias("revenue"))
    )


def score_backtest(history: DataFrame, lines: DataFrame) -> DataFrame:
    """What the customers of each segment and tier spent in the twelve months after a snapshot.

    ``lines`` are clean lines, each once.  Only years that ended before the last month with lines count.
    """
    months = checkpoint(lines.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month")).agg(F.sum("amount").alias("spent")))
    last = months.agg(F.max("month")).first()[0]
    past = history.select("customer_id", F.col("snapshot_month").alias("month"), "snapshot_month", "segment", "clv_tier", "monetary")
    both = past.unionByName(months, allowMissingColumns=True).groupBy("customer_id", "month").agg(
        *[F.max(c).alias(c) for c in ("snapshot_month", "segment", "clv_tier", "monetary", "spent")]
    )
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("customer_id").orderBy(number).rangeBetween(1, 12)
    seen = both.withColumn("next", F.sum("spent").over(year)).filter(F.col("snapshot_month").isNotNull() & (F.add_months("month", 13) <= F.lit(last)))
    return seen.groupBy("snapshot_month", "segment", "clv_tier").agg(
        F.count("*").alias("customers"),
        F.count("next").alias("returned"),
        F.sum("monetary").alias("past_revenue"),
        F.coalesce(F.sum("next").cast("double"), F.lit(0.0)).alias("next_revenue"),
    )
