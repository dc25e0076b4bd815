"""Recency, frequency and monetary scoring of customers, segments and lifetime value.

The customer table is built from clean lines in one line-level shuffle:

* lines are hash-partitioned on (customer_id, invoice) - an invoice belongs to
  one customer, so even the largest wholesale customer is spread over many
  tasks by its invoices;
* redelivered copies collapse per (customer_id, invoice, line_no), invoices per
  (customer_id, invoice), both on that same partitioning (no new exchange);
* the per-invoice rows, far fewer than lines, are combined per customer with a
  map-side partial aggregate.

Ranks over all customers use the distributed rank in ``ranking``; recency bands
use exact quantiles of a small-domain value (whole days), which Spark's exact
``percentile`` aggregates with partial maps bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.functions.numeric import exact_line_total, round_half_even
from retailscope.operators.ranking import ordinal_rank, partitions_for, rank_bin
from retailscope.session import checkpoint

# The nine segments in rule order, first match wins.  Each rule is a tuple of
# (segment name, recommended action, condition on scores r, f, m).
SEGMENT_NAMES = (
    "Champions",
    "Loyal Customers",
    "New Customers",
    "Potential Loyalists",
    "Can't Lose Them",
    "At Risk",
    "About To Sleep",
    "Hibernating",
    "Needs Attention",
)

# Recommended action per segment; anything else gets DEFAULT_ACTION.
SEGMENT_ACTIONS = {
    "Champions": "Protect",
    "Loyal Customers": "Retain",
    "New Customers": "Onboard",
    "Potential Loyalists": "Nurture",
    "Can't Lose Them": "CRITICAL",
    "At Risk": "URGENT",
    "About To Sleep": "Activate",
    "Hibernating": "Re-engage",
    "Needs Attention": "Monitor",
}
DEFAULT_ACTION = "Standard"

LINES_PER_PARTITION = 500_000

# Lifetime-value tiers, lowest quartile first.
CLV_TIERS = ("Bronze", "Silver", "Gold", "Platinum")

# Values that are scored by rank, with their score's column and number of bins.
RANK_SCORES = {"frequency": ("f_score", 5), "monetary": ("m_score", 5), "clv": ("tier_order", 4)}

CUSTOMER_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "rfm_total",
    "segment",
    "clv",
    "clv_tier",
    "country",
)


def segment_rules(r: Column, f: Column, m: Column) -> list[tuple[str, Column]]:
    """The ordered segment rules on recency, frequency and monetary scores."""
    return [
        ("Champions", (r >= 4) & (f >= 4) & (m >= 4)),
        ("Loyal Customers", (r >= 3) & (f >= 3) & (m >= 3)),
        ("New Customers", (r >= 4) & (f <= 2)),
        ("Potential Loyalists", (r >= 3) & (f >= 2) & (m >= 2)),
        ("Can't Lose Them", (r <= 2) & (f >= 4) & (m >= 4)),
        ("At Risk", (r <= 2) & (f >= 2) & (m >= 2)),
        ("About To Sleep", (r == 2) & (f <= 2)),
        ("Hibernating", (r <= 2) & (f <= 2) & (m <= 2)),
    ]


def segment_expr(r="r_score", f="f_score", m="m_score") -> Column:
    rc, fc, mc = F.col(r), F.col(f), F.col(m)
    expr = None
    for name, cond in segment_rules(rc, fc, mc):
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Needs Attention"))


def action_expr(segment: str = "segment") -> Column:
    pairs = []
    for name, action in SEGMENT_ACTIONS.items():
        pairs += [F.lit(name), F.lit(action)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, F.col(segment)), F.lit(DEFAULT_ACTION))


def reference_date(lines: DataFrame) -> DataFrame:
    """One row: the latest clean invoice time and that time plus 24 hours."""
    return lines.agg(F.max("invoice_date").alias("last_ts")).select(
        "last_ts", (F.col("last_ts") + F.expr("INTERVAL 1 DAY")).alias("reference_ts")
    )


def reference_literal(lines: DataFrame) -> Column:
    """The reference time as a literal (a single scalar fetched to the driver)."""
    row = reference_date(lines).first()
    ts = row["reference_ts"]
    if ts is None:
        return F.lit(None).cast(T.TimestampNTZType())
    return F.lit(ts.isoformat(sep=" ")).cast(T.TimestampNTZType())


def lines_by_invoice(lines: DataFrame) -> DataFrame:
    """Each line once with its exact ``amount``, ``last_ts`` and ``home``, partitioned by customer and invoice.

    More lines make more partitions, not larger ones, since each task sorts its lines in memory.
    """
    home = F.when(F.col("country").isNotNull(), F.struct("line_no", "country"))
    parts = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_PARTITION))
    return (
        lines.select("customer_id", "invoice", "line_no", "quantity", "price", "invoice_date", "country")
        .repartition(parts, "customer_id", "invoice")
        .withColumn("amount", exact_line_total("quantity", "price"))
        .groupBy("customer_id", "invoice", "line_no")
        .agg(
            F.any_value("amount").alias("amount"),
            F.max("invoice_date").alias("last_ts"),
            F.min(home).alias("home"),
        )
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer: exact spend, distinct invoices, last purchase and home country.

    ``lines`` are clean lines that may still hold redelivered copies; they are
    collapsed here on the same partitioning as the invoice aggregate.  The
    shuffle carries quantity and price as stored; the exact decimal line
    total is computed after it, in the parallel aggregation tasks.
    """
    per_invoice = lines_by_invoice(lines).groupBy("customer_id", "invoice").agg(
        F.sum("amount").alias("amount"),
        F.max("last_ts").alias("last_ts"),
        F.min("home").alias("home"),
    )
    return per_invoice.groupBy("customer_id").agg(
        F.sum("amount").alias("spend"),
        F.count("invoice").alias("frequency"),
        F.max("last_ts").alias("last_ts"),
        F.min("home").alias("home"),
    )


def rfm_from_totals(totals: DataFrame, reference_ts: Column, *further: Column) -> DataFrame:
    """Recency (whole days to the reference time), frequency, rounded monetary, and any ``further`` columns."""
    return totals.select(
        *further,
        "customer_id",
        # Whole 24-hour periods between wall-clock times, whatever the session's time zone.
        F.extract(F.lit("DAY"), reference_ts.cast("timestamp_ntz") - F.col("last_ts").cast("timestamp_ntz"))
        .cast("bigint")
        .alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        round_half_even(F.col("spend").cast("double"), 2).alias("monetary"),
        F.col("home.country").alias("country"),
    )


def recency_edges(rfm: DataFrame, k: int = 5) -> list[float]:
    """Interior quantile edges of recency (20, 40, 60, 80% for k = 5)."""
    return recency_edges_and_count(rfm, k)[0]


def recency_edges_and_count(rfm: DataFrame, k: int = 5) -> tuple[list[float], int]:
    """Recency edges and the number of customers, from one aggregate."""
    probs = [i / k for i in range(1, k)]
    row = rfm.agg(
        F.percentile(F.col("recency"), F.array(*[F.lit(p) for p in probs])).alias("q"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return list(row["q"] or []), int(row["n"])


def value_quantile_score(col: str, edges: Sequence[float], k: int = 5) -> Column:
    """k minus the number of edges strictly below the value (low values score high)."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(F.col(col) > F.lit(float(e)), 1).otherwise(0)
    return (F.lit(k) - total).cast("int")


def add_rank_score(
    df: DataFrame, value: str, score_col: str, k: int, rank_col: str | None = None
) -> DataFrame:
    """Ordinal rank by (value, customer_id as text), cut into k rank quantiles."""
    tmp_rank = rank_col or f"__{score_col}_rank"
    ranked = ordinal_rank(df, [F.col(value), F.col("customer_id")], rank_col=tmp_rank, size_col="__n")
    out = ranked.withColumn(score_col, rank_bin(tmp_rank, "__n", k)).drop("__n")
    if rank_col is None:
        out = out.drop(tmp_rank)
    return out


def clv_expr() -> Column:
    return round_half_even(
        F.col("frequency").cast("double") * F.col("monetary") / F.col("recency").cast("double"), 2
    )


def add_rank_scores(
    df: DataFrame,
    specs: dict[str, tuple[str, int]],
    rows: int | None = None,
    within: Sequence[str] = (),
    max_within: int = 1,
) -> DataFrame:
    """Several rank-quantile scores from one distributed sort.

    ``specs`` maps a value column to (score column, k).  Values are unpivoted
    to (metric, value, customer_id) rows and ranked within each metric in a
    single range-partitioned pass; the scores are pivoted back per customer.
    With columns ``within``, which take at most ``max_within`` values, customers
    are ranked separately for each of these values.
    """
    keys = [*within, "customer_id"]
    metrics = list(specs)
    arr = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )
    long = df.select(*keys, F.explode(arr).alias("kv")).select(*keys, "kv.metric", "kv.value")
    ranked = ordinal_rank(
        long,
        [F.col("value"), F.col("customer_id")],
        [*within, "metric"],
        "__r",
        size_col="__n",
        num_partitions=partitions_for(df.sparkSession, rows * len(metrics) if rows else None),
        max_groups=len(metrics) * max_within,
    )
    score = None
    for m, (_, k) in specs.items():
        b = rank_bin("__r", "__n", k)
        score = F.when(F.col("metric") == m, b) if score is None else score.when(F.col("metric") == m, b)
    wide = ranked.withColumn("__s", score).groupBy(*keys).agg(
        *[F.max(F.when(F.col("metric") == m, F.col("__s"))).alias(col) for m, (col, _) in specs.items()]
    )
    return df.join(wide, keys)


def score_customers(rfm: DataFrame) -> DataFrame:
    """Scores, code, segment, lifetime value and tier for every customer."""
    edges, n = recency_edges_and_count(rfm)
    scored = rfm.withColumn("r_score", value_quantile_score("recency", edges)).withColumn("clv", clv_expr())
    scored = add_rank_scores(scored, RANK_SCORES, rows=n)
    return scored.select(*customer_columns())


def customer_columns() -> list[Column | str]:
    """The customer table's columns from the four scores and the values behind them."""
    tiers = F.array(*[F.lit(t) for t in CLV_TIERS])
    return [
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm_score"),
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total"),
        segment_expr().alias("segment"),
        "clv",
        F.element_at(tiers, F.col("tier_order")).alias("clv_tier"),
        "country",
    ]


def reference_from_totals(totals: DataFrame) -> Column:
    """Reference time from per-customer last purchases (same maximum as over lines)."""
    return reference_literal(totals.select(F.col("last_ts").alias("invoice_date")))


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Per customer recency, frequency, rounded monetary and home country.

    The per-customer totals are materialised once; the reference time and the
    recency edges are then read from them instead of rescanning the lines.
    """
    totals = checkpoint(customer_totals(lines))
    return rfm_from_totals(totals, reference_from_totals(totals))


def build_customer_table(lines: DataFrame) -> DataFrame:
    """Clean lines (copies allowed) to one scored, segmented, valued row per customer."""
    return score_customers(customer_rfm(lines))
