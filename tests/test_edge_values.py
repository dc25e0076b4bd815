"""Rounding halves, spaces in exports, time zones, months without invoices, empty results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailscope.functions.numeric import exact_line_total, pct
from retailscope.operators.markets import monthly_orders
from retailscope.operators.rfm import rfm_from_totals
from retailscope.plans.dashboard import write_csv


def test_percentages_keep_exact_halves(spark):
    row = spark.range(1).select(F.bround(pct(F.lit(23), F.lit(80)), 1).alias("p")).first()
    assert row["p"] == 28.8


def test_csv_export_keeps_spaces(spark, tmp_path):
    write_csv(spark.createDataFrame([(1, "Germany ")], "id int, country string"), str(tmp_path / "out"))
    assert spark.read.csv(str(tmp_path / "out"), header=True).first()["country"] == "Germany "


def test_recency_does_not_depend_on_the_session_zone(spark):
    row = (1, dt.datetime(2024, 3, 25, 0, 30), 1.0, 1, {"country": "France"})
    schema = "customer_id int, last_ts timestamp_ntz, spend double, frequency long, home struct<country:string>"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/London"):
            spark.conf.set("spark.sql.session.timeZone", name)
            # The clocks go forward in between.
            until = F.lit("2024-04-04 00:30:00").cast("timestamp_ntz")
            assert rfm_from_totals(spark.createDataFrame([row], schema), until).first()["recency"] == 10
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_month_without_invoices_has_no_orders(spark):
    rows = [(None, dt.datetime(2024, 3, 1)), ("5", dt.datetime(2024, 4, 1)), ("5", dt.datetime(2024, 4, 2))]
    found = monthly_orders(spark.createDataFrame(rows, "invoice string, invoice_date timestamp_ntz")).collect()
    assert [r["orders"] for r in found] == [0, 1]


def test_price_beyond_the_type_is_an_error(spark):
    lines = spark.createDataFrame([(1, 1e12)], "quantity long, price double")
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        lines.select(exact_line_total("quantity", "price")).collect()
