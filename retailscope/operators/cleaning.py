"""Cleaning rules for raw invoice lines.

Four rules decide whether a line is analysable, tested in this order:

1. ``no_customer``  - no customer number (guest checkout)
2. ``cancelled``    - the invoice starts with an upper-case ``C`` (a null invoice passes;
   a lower-case ``c`` is not a cancellation)
3. ``bad_quantity`` - quantity is not positive
4. ``bad_price``    - unit price is not positive

A redelivered line (same ``line_no``) counts once.  Filters are applied before
the de-duplication so that they reach the Parquet scan; copies are identical,
so filtering first cannot change which lines survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.functions.numeric import exact_line_total

RULES = ("no_customer", "cancelled", "bad_quantity", "bad_price")


def fails_no_customer() -> Column:
    cid = F.col("customer_id")
    return cid.isNull() | F.isnan(cid)


def fails_cancelled(prefix: str = "C") -> Column:
    return F.coalesce(F.col("invoice").startswith(prefix), F.lit(False))


def fails_bad_quantity() -> Column:
    return ~F.coalesce(F.col("quantity") > 0, F.lit(False))


def fails_bad_price() -> Column:
    price = F.col("price")
    return ~F.coalesce((price > 0) & ~F.isnan(price), F.lit(False))


def rule_checks() -> list[tuple[str, Column]]:
    return [
        ("no_customer", fails_no_customer()),
        ("cancelled", fails_cancelled()),
        ("bad_quantity", fails_bad_quantity()),
        ("bad_price", fails_bad_price()),
    ]


def first_failing_rule() -> Column:
    """Name of the first rule a line fails, or null for a clean line."""
    expr = None
    for name, failed in rule_checks():
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def passes_all_rules() -> Column:
    ok = None
    for _, failed in rule_checks():
        ok = ~failed if ok is None else ok & ~failed
    return ok


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """Keep each ``line_no`` once (redelivered copies are identical rows)."""
    return raw.dropDuplicates(["line_no"])


def customer_text(col: str = "customer_id") -> Column:
    """Customer number as whole-number text: 5000123.0 -> '5000123'."""
    return F.col(col).cast("bigint").cast("string")


def clean_lines(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Clean invoice lines with text customer ids and an exact ``amount`` (decimal).

    ``dedupe=False`` skips the line_no shuffle for callers whose aggregates are
    insensitive to copies (distinct counts, minima and maxima).
    """
    kept = raw.filter(passes_all_rules())
    if dedupe:
        kept = dedupe_lines(kept)
    return kept.select(
        "line_no",
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "price",
        customer_text().alias("customer_id"),
        "country",
        "loaded_at",
        exact_line_total("quantity", "price").alias("amount"),
    )


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Every removed line once, with the first rule it fails and its raw values."""
    bad = raw.filter(~passes_all_rules())
    return dedupe_lines(bad).select(
        "line_no",
        first_failing_rule().alias("reason"),
        "invoice",
        "quantity",
        "price",
        "customer_id",
        "country",
    )


def funnel_from_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Turn each row of ``total`` and per-rule ``removed_<rule>`` counts into a funnel.

    The cumulative ``rows_in`` is a running total over four rows, computed
    from one input row without any window over data.  ``keys`` stay as they are.
    """
    rows = []
    removed_before = F.lit(0).cast("bigint")
    for step, rule in enumerate(RULES, start=1):
        removed = F.col(f"removed_{rule}")
        rows_in = F.col("total") - removed_before
        rows.append(
            F.struct(
                F.lit(step).alias("step"),
                F.lit(rule).alias("rule"),
                rows_in.alias("rows_in"),
                removed.alias("removed"),
                (rows_in - removed).alias("rows_out"),
            )
        )
        removed_before = removed_before + removed
    return counts.select(*keys, F.explode(F.array(*rows)).alias("r")).select(*keys, "r.*")


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Lines removed by each rule applied in order, with lines in and out of each step."""
    lines = dedupe_lines(raw.select("line_no", "customer_id", "invoice", "quantity", "price"))
    reason = first_failing_rule()
    counts = lines.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(reason == F.lit(rule)).alias(f"removed_{rule}") for rule in RULES],
    )
    return funnel_from_counts(counts)


def bad_row_audit(raw: DataFrame) -> DataFrame:
    """Independent, overlapping counts of bad quantity, bad price and cancellations."""
    lines = dedupe_lines(raw.select("line_no", "invoice", "quantity", "price"))
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("quantity") <= 0).alias("bad_quantity"),
        F.count_if(F.col("price") <= 0).alias("bad_price"),
        F.count_if(fails_cancelled()).alias("cancelled"),
    )


def cleaning_funnel_by_month(raw: DataFrame) -> DataFrame:
    """The cleaning funnel of each invoice month: four rows for every month with lines."""
    lines = dedupe_lines(raw.select("line_no", "customer_id", "invoice", "quantity", "price", "invoice_date"))
    reason = first_failing_rule()
    counts = lines.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(reason == F.lit(rule)).alias(f"removed_{rule}") for rule in RULES],
    )
    return funnel_from_counts(counts, "month")
