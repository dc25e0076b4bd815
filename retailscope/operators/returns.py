"""Cancelled units set against the sales that they reverse.

A return takes back the latest units sold before it that nobody has returned yet.  If sales pile units
up and returns take them off the top, then the height of the pile tells everything: a sale's units are
still there if the pile never falls below them again, and a return that finds too few leaves units open.
So running sums and minima over a customer's lines of one product replace matching unit by unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.numeric import exact_line_total
from retailscope.operators.cleaning import customer_text, dedupe_lines, fails_cancelled, fails_no_customer, passes_all_rules


def matched_returns(raw: DataFrame) -> DataFrame:
    """Every sale and return once, with its ``quantity`` and the ``matched`` part of it; returns are negative.

    Sales are clean lines.  Returns are cancelled lines of known customers with a quantity below 0.
    """
    returned = ~fails_no_customer() & fails_cancelled() & (F.col("quantity") < 0)
    lines = dedupe_lines(raw.filter(passes_all_rules() | returned)).select(
        "line_no", customer_text().alias("customer_id"), "stock_code", "quantity", "price", "invoice_date", (F.col("quantity") < 0).alias("is_return")
    )
    place = ["invoice_date", "is_return", "line_no"]
    product = Window.partitionBy("customer_id", "stock_code")
    so_far = product.orderBy(*place).rowsBetween(Window.unboundedPreceding, 0)
    later = product.orderBy(*[F.desc(c) for c in place]).rowsBetween(Window.unboundedPreceding, -1)
    # Units open so far are those by which returns have exceeded the sales before them at the worst time.
    sums = lines.withColumn("sum", F.sum("quantity").over(so_far)).withColumn("open", F.greatest(F.lit(0), -F.min("sum").over(so_far)))
    piles = sums.withColumn("pile", F.col("sum") + F.col("open"))
    lowest = F.least("pile", F.coalesce(F.min("pile").over(later), F.col("pile")))
    before = F.lag("open", 1, 0).over(product.orderBy(*place))
    matched = F.when(F.col("is_return"), -F.col("quantity") - (F.col("open") - before)).otherwise(
        F.least(F.col("quantity"), F.col("pile") - lowest)
    )
    return piles.select("line_no", "customer_id", "stock_code", "quantity", "price", "is_return", matched.alias("matched"))


def net_sales(matched: DataFrame) -> DataFrame:
    """Each sale with its returned units and what the rest is worth."""
    left = exact_line_total(F.col("quantity") - F.col("matched"), "price")
    return matched.filter(~F.col("is_return")).select(
        "line_no", "customer_id", "stock_code", "quantity", F.col("matched").alias("returned_quantity"), left.cast("double").alias("net_total")
    )


def open_returns(matched: DataFrame) -> DataFrame:
    """Returns that found fewer units sold before them than they take back."""
    units = -F.col("quantity") - F.col("matched")
    return matched.filter("is_return").select("line_no", "customer_id", "stock_code", "quantity", units.alias("open_quantity")).filter("open_quantity > 0")
