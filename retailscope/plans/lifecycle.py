"""Jobs on customers over time: history, silences, second purchases, campaigns and offers."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import history as H
from retailscope.operators import offers, prediction, purchases, returns
from retailscope.plans.inputs import clean, customers, raw_lines
from retailscope.session import checkpoint, scratch_path


def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, by: str | None = None) -> DataFrame:
    """Write a job's table and return it as read back."""
    path = os.path.join(out_dir or scratch_path(spark, name), name)
    # Rebalancing writes a few files of even size, also where one value of ``by`` holds most rows.
    writer = (df.hint("rebalance", by) if by else df).write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def build_customer_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored customer table as it stood at the end of every month, to see customers slide before they are lost."""
    history = H.customer_history(clean(spark, data_dir, dedupe=False))
    return _written(spark, history, "customer_history", out_dir, by="snapshot_month")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and spend that moved from each segment to each other one, month by month."""
    return H.segment_migration(build_customer_history(spark, data_dir))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the customers of each segment and value tier went on to spend in the next year."""
    return H.score_backtest(build_customer_history(spark, data_dir), clean(spark, data_dir))


def inactivity_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every time a customer passed 90 or 120 days without buying, and when they came back."""
    return _written(spark, purchases.inactivity_alerts(clean(spark, data_dir, dedupe=False)), "inactivity_alerts", out_dir)


def second_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's first-time buyers who bought again within 45 days, against the 30% target."""
    return purchases.second_purchase_conversion(clean(spark, data_dir, dedupe=False))


def reactivation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a customer still is to return after each further 30 days without buying."""
    return purchases.reactivation_curve(clean(spark, data_dir, dedupe=False))


def campaign_contacts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated list of the messages that the campaigns send each customer."""
    return _written(spark, purchases.campaign_contacts(clean(spark, data_dir, dedupe=False)), "campaign_contacts", out_dir)


def product_offers(spark: SparkSession, data_dir: str, segment: str = "New Customers", n: int = 10, out_dir: str | None = None) -> DataFrame:
    """For each customer of a segment, the products most often bought together with theirs."""
    chosen = customers(spark, data_dir).filter(F.col("segment") == segment)
    return _written(spark, offers.product_offers(clean(spark, data_dir, dedupe=False), chosen, n), "product_offers", out_dir)


def predict_next_purchase(spark: SparkSession, data_dir: str, cutoff: datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Each customer's chance of buying again within 90 days, to choose whom to win back."""
    chances = prediction.next_purchase_chance(clean(spark, data_dir, dedupe=False), cutoff)
    return _written(spark, chances, "next_purchase", out_dir)


def net_returned_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sale lines net of the units that were returned later; returns without a sale go to a table of their own."""
    out = out_dir or scratch_path(spark, "returns")
    matched = checkpoint(returns.matched_returns(raw_lines(spark, data_dir)))
    _written(spark, returns.open_returns(matched), "open_returns", out)
    return _written(spark, returns.net_sales(matched), "net_sales", out)
