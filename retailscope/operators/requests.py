"""Answering logged dashboard requests in bulk.

Each overview request selects the customers whose segment is in its list and
whose spend reaches its minimum.  Instead of pairing every request with every
customer, each (segment, minimum) threshold is placed in the customer order by
spend (highest first) and picks up the running count and spend of the
customers ahead of it; a request then adds up the thresholds of its segments.
The work is one distributed sort of customers plus thresholds, whatever the
number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.functions.numeric import pct
from retailscope.operators.ranking import running_totals
from retailscope.operators.rfm import SEGMENT_NAMES

# Spend is held at two decimals; summing it as a decimal keeps the totals
# independent of the order of addition.
_MONEY = "decimal(38,2)"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (a request logged twice is an exact copy)."""
    return requests.dropDuplicates(["request_id"])


def threshold_totals(cust: DataFrame, thresholds: DataFrame) -> DataFrame:
    """For each (segment, min_monetary): customers of the segment with monetary >= min, and their spend."""
    people = cust.select(
        "segment",
        F.col("monetary").alias("m"),
        F.lit(0).alias("kind"),
        F.col("customer_id").alias("tie"),
        F.lit(1).cast("bigint").alias("w"),
        F.col("monetary").cast(_MONEY).alias("amt"),
        F.lit(None).cast("double").alias("min_monetary"),
    )
    marks = thresholds.select(
        "segment",
        F.col("min_monetary").alias("m"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("tie"),
        F.lit(0).cast("bigint").alias("w"),
        F.lit(0).cast(_MONEY).alias("amt"),
        "min_monetary",
    )
    ordered = running_totals(
        people.unionByName(marks),
        [F.desc("m"), F.asc("kind"), F.asc("tie")],
        ["w", "amt"],
        group_by=["segment"],
        max_groups=len(SEGMENT_NAMES),
    )
    return ordered.filter(F.col("kind") == 1).select(
        "segment", "min_monetary", F.col("cum_w").alias("n"), F.col("cum_amt").alias("amt")
    )


def overview_batch(requests: DataFrame, cust: DataFrame) -> DataFrame:
    """Overview figures for every distinct request (every page), from its filter state."""
    reqs = distinct_requests(requests).select("request_id", "segments", "min_monetary")
    wanted = reqs.select(
        "request_id", "min_monetary", F.explode(F.array_distinct("segments")).alias("segment")
    )
    # Only names of real segments can select anyone; other text selects nobody.
    thresholds = wanted.filter(F.col("segment").isin(list(SEGMENT_NAMES))).select("segment", "min_monetary").distinct()
    totals = threshold_totals(cust, thresholds)
    per = wanted.join(totals, ["segment", "min_monetary"], "left")
    agg = per.groupBy("request_id").agg(
        F.sum(F.coalesce("n", F.lit(0))).alias("customers"),
        F.sum(F.coalesce("amt", F.lit(0).cast(_MONEY))).alias("amt"),
        F.sum(F.when(F.col("segment") == "Champions", F.coalesce("n", F.lit(0)))).alias("champions"),
        F.sum(F.when(F.col("segment") == "At Risk", F.coalesce("n", F.lit(0)))).alias("at_risk"),
    )
    out = reqs.select("request_id").join(agg, "request_id", "left")
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("amt").cast("double"), F.lit(0.0))
    champions = F.coalesce(F.col("champions"), F.lit(0)).cast("bigint")
    at_risk = F.coalesce(F.col("at_risk"), F.lit(0)).cast("bigint")
    return out.select(
        "request_id",
        customers.alias("customers"),
        revenue.alias("revenue"),
        F.try_divide(revenue, customers.cast("double")).alias("mean_spend"),
        champions.alias("champions"),
        pct(champions, customers).alias("champions_pct"),
        at_risk.alias("at_risk"),
        pct(at_risk, customers).alias("at_risk_pct"),
    )


def market_page_batch(requests: DataFrame, market_kpis: DataFrame) -> DataFrame:
    """Headline figures for every distinct market-page request, by exact market text."""
    reqs = distinct_requests(requests).filter((F.col("page") == "market") & F.col("market").isNotNull())
    joined = reqs.select("request_id", "market").join(market_kpis, "market", "left")
    return joined.select(
        "request_id",
        "market",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "mean_spend",
        "spend_gap",
        F.coalesce("champions", F.lit(0)).cast("bigint").alias("champions"),
        "champions_pct",
        "median_clv",
    )
