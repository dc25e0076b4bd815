"""Customers over time, against plain re-computation and on small made-up lines."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from retailscope.operators import history, offers, purchases, returns, rfm
from retailscope.operators.cleaning import clean_lines
from retailscope.operators.rfm import build_customer_table
from retailscope.plans import lifecycle
from retailscope.plans.inputs import clean, raw_lines
from retailscope.sources.lines import RETAIL_LINES_SCHEMA
from tests.helpers import assert_frames_match

T0 = datetime(2024, 1, 10, 12)


def made_up_lines(spark, rows):
    """Lines from (customer, invoice, product, quantity, days after the first day, country)."""
    full = [
        (i, invoice, product, None, quantity, T0 + timedelta(days=day), 2.5, float(customer), country, T0)
        for i, (customer, invoice, product, quantity, day, country) in enumerate(rows)
    ]
    return spark.createDataFrame(full, RETAIL_LINES_SCHEMA)


@pytest.fixture(scope="module")
def snapshots(spark, data_root):
    return lifecycle.build_customer_history(spark, f"{data_root}/odd").cache()


def test_snapshots_equal_tables_built_at_the_time(spark, data_root, snapshots):
    lines = clean(spark, f"{data_root}/odd", dedupe=False)
    months = [r[0] for r in snapshots.select("snapshot_month").distinct().orderBy("snapshot_month").collect()]
    assert months == [r[0] for r in lines.select(F.trunc("invoice_date", "month")).distinct().orderBy(1).collect()]
    for month in (months[0], months[len(months) // 2], months[-1]):
        want = build_customer_table(lines.filter(F.trunc("invoice_date", "month") <= F.lit(month)))
        got = snapshots.filter(F.col("snapshot_month") == F.lit(month)).drop("snapshot_month")
        assert_frames_match(got.toPandas(), want.toPandas())


def test_history_of_late_countries_and_shared_invoices(spark):
    """The home country is that of the earliest line in the file, once it was bought; an invoice counts in its first month."""
    rows = [(1, "a", "1", 1, 60, "France"), (1, "b", "1", 1, 0, None), (1, "c", "1", 1, 30, "Spain"), (1, "b", "1", 1, 30, None), (2, None, "1", 1, 60, None)]
    found = history.customer_history(clean_lines(made_up_lines(spark, rows))).orderBy("customer_id", "snapshot_month").collect()
    assert [(str(r["snapshot_month"]), r["frequency"], r["country"]) for r in found] == [
        ("2024-01-01", 1, None), ("2024-02-01", 2, "Spain"), ("2024-03-01", 3, "France"), ("2024-03-01", 0, None)
    ]
    assert history.customer_history(clean_lines(made_up_lines(spark, []))).count() == 0


def test_more_lines_make_more_partitions(spark, monkeypatch):
    lines = clean_lines(made_up_lines(spark, [(i, str(i), "1", 1, i, None) for i in range(100)]))
    monkeypatch.setattr(rfm, "LINES_PER_PARTITION", 5)
    assert rfm.lines_by_invoice(lines).rdd.getNumPartitions() == 20


def test_migration_and_backtest_add_up(spark, data_root, snapshots):
    table = snapshots.toPandas()
    sizes = table.groupby("snapshot_month").size()
    moves = history.segment_migration(snapshots).toPandas().groupby("snapshot_month")["customers"].sum()
    assert moves.tolist() == sizes.tolist()[:-1] and moves.index.tolist() == sizes.index.tolist()[1:]
    lines = clean(spark, f"{data_root}/odd").toPandas()
    tests = history.score_backtest(snapshots, clean(spark, f"{data_root}/odd")).toPandas()
    month = tests["snapshot_month"].max()
    number = lines["invoice_date"].dt.year * 12 + lines["invoice_date"].dt.month - month.year * 12 - month.month
    assert number.max() == 13 and (tests.groupby("snapshot_month")["customers"].sum() == sizes[tests["snapshot_month"].unique()].sort_index()).all()
    then = table[table["snapshot_month"] == month]
    spent = lines[number.between(1, 12) & lines["customer_id"].isin(then["customer_id"])]
    last = tests[tests["snapshot_month"] == month]
    assert last["returned"].sum() == spent["customer_id"].nunique()
    assert last["next_revenue"].sum() == pytest.approx(float(spent["amount"].sum()))


def test_silences_and_second_purchases_at_the_limit(spark):
    """Exactly 45 and 90 days; another line at the first time; a customer who can still come back."""
    rows = [(1, "a", "1", 1, 0, None), (1, "b", "1", 1, 0, None), (1, "c", "1", 1, 45, None), (2, "d", "1", 1, 0, None), (2, "e", "1", 1, 90, None)]
    rows += [(3, "f", "1", 1, 120, None), (4, "g", "1", 1, 0, None), (4, "h", "1", 1, 0, None)]
    lines = clean_lines(made_up_lines(spark, rows))
    found = purchases.second_purchase_conversion(lines).collect()
    assert [(r["customers"], r["converted"], r["target_met"]) for r in found] == [(3, 1, True)]
    alerts = {(r["customer_id"], r["days_inactive"], (r["last_purchase"] - T0).days) for r in purchases.inactivity_alerts(lines).collect()}
    assert alerts == {("4", 90, 0), ("4", 120, 0)}


def test_alerts_agree_with_recency(spark, data_root, snapshots):
    alerts = lifecycle.inactivity_alerts(spark, f"{data_root}/odd").toPandas()
    silent = set(alerts[(alerts["days_inactive"] == 90) & alerts["returned_ts"].isna()]["customer_id"])
    last = snapshots.filter(F.col("snapshot_month") == F.lit(snapshots.agg(F.max("snapshot_month")).first()[0]))
    assert silent == {r[0] for r in last.filter("recency >= 90").select("customer_id").collect()}


def test_offers_with_small_blocks(spark, monkeypatch):
    """A large invoice is cut into runs, and products into blocks, without changing any score."""
    rows = [(9, "big", str(p), 1, 0, None) for p in range(40)] + [(8, f"i{i}", str(p), 1, 0, None) for i in range(6) for p in range(i, 40, 3)]
    rows += [(1, "x", "3", 1, 1, None), (1, "x", "3", 1, 1, None), (1, None, "7", 1, 1, None), (1, "x", "POST", 1, 1, None), (2, "y", "99", 1, 1, None)]
    lines = clean_lines(made_up_lines(spark, rows))
    baskets = defaultdict(set)
    for _, invoice, product, *_ in rows:
        if invoice and product != "POST":
            baskets[invoice].add(product)
    score = {q: sum(q in b and p in b for b in baskets.values() for p in ("3", "7")) for q in map(str, range(40)) if q not in ("3", "7")}
    want = sorted(((-n, q) for q, n in score.items() if n))[:10]
    buyers = spark.createDataFrame([("1",), ("2",)], "customer_id string")
    for run, cells in ((256, 1 << 22), (7, 500)):
        monkeypatch.setattr(offers, "RUN", run)
        monkeypatch.setattr(offers, "CELLS", cells)
        found = offers.product_offers(lines, buyers).orderBy("customer_id", "rank").collect()
        assert [(r["customer_id"], -r["score"], r["stock_code"]) for r in found] == [("1", n, q) for n, q in want]


def test_returns_take_back_the_latest_units(spark, data_root):
    """Unit by unit on the dirty copy: a stack of sales for each customer and product."""
    raw = raw_lines(spark, f"{data_root}/odd")
    matched = returns.matched_returns(raw).cache()
    rows = raw.dropDuplicates(["line_no"]).filter("customer_id is not null").toPandas()
    cancelled = rows["invoice"].str.startswith("C", na=False)
    rows = rows[(cancelled & (rows["quantity"] < 0)) | (~cancelled & (rows["quantity"] > 0) & (rows["price"] > 0))]
    rows["is_return"] = rows["quantity"] < 0
    stacks, taken, unmatched = defaultdict(list), defaultdict(int), {}
    for r in rows.sort_values(["invoice_date", "is_return", "line_no"]).itertuples():
        stack, left = stacks[r.customer_id, r.stock_code], -r.quantity
        if not r.is_return:
            stack.append([r.line_no, r.quantity])
            continue
        while left and stack:
            n = min(left, stack[-1][1])
            taken[stack[-1][0]] += n
            stack[-1][1] -= n
            left -= n
            if not stack[-1][1]:
                stack.pop()
        if left:
            unmatched[r.line_no] = left
    sales = returns.net_sales(matched).toPandas()
    assert len(sales) == (~rows["is_return"]).sum() and sum(taken.values()) > 0 and unmatched
    assert {r.line_no: r.returned_quantity for r in sales.itertuples() if r.returned_quantity} == dict(taken)
    assert {r["line_no"]: r["open_quantity"] for r in returns.open_returns(matched).collect()} == unmatched
