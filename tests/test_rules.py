"""Hand-made inputs for the cleaning, scoring and report rules (all rows made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailscope.functions.numeric import round_half_even
from retailscope.operators import cleaning as C
from retailscope.operators import cohorts as H
from retailscope.operators import markets as M
from retailscope.operators import reports as Rp
from retailscope.operators import rfm as R
from retailscope.operators import stats as S
from retailscope.operators.ranking import exact_quantiles, ordinal_rank, rank_bin
from retailscope.sources.lines import RETAIL_LINES_SCHEMA

T0 = dt.datetime(2024, 1, 5, 10, 0)


def lines(spark, rows):
    """Rows of (line_no, invoice, quantity, invoice_date, price, customer_id, country)."""
    full = [
        (ln, inv, "S1", "ITEM", q, ts, p, cid, ctry, ts + dt.timedelta(hours=1))
        for ln, inv, q, ts, p, cid, ctry in rows
    ]
    return spark.createDataFrame(full, RETAIL_LINES_SCHEMA)


def test_funnel_and_audit(spark):
    raw = lines(
        spark,
        [
            (1, "100", 1, T0, 1.0, 1.0, "A"),  # valid
            (2, "C101", 1, T0, 1.0, None, "A"),  # no id and cancelled
            (3, "C102", -1, T0, 1.0, 2.0, "A"),  # cancelled, bad quantity
            (4, "103", 0, T0, 1.0, 3.0, "A"),  # quantity 0
            (5, "104", 1, T0, 0.0, 4.0, "A"),  # price 0
            (5, "104", 1, T0, 0.0, 4.0, "A"),  # redelivered copy
        ],
    )
    funnel = {r["rule"]: (r["rows_in"], r["removed"], r["rows_out"]) for r in C.cleaning_funnel(raw).collect()}
    assert funnel == {
        "no_customer": (5, 1, 4),
        "cancelled": (4, 1, 3),
        "bad_quantity": (3, 1, 2),
        "bad_price": (2, 1, 1),
    }
    audit = C.bad_row_audit(raw).first().asDict()
    assert audit == {"lines": 5, "bad_quantity": 2, "bad_price": 1, "cancelled": 2}
    reasons = {r["line_no"]: r["reason"] for r in C.quarantine_lines(raw).collect()}
    assert reasons == {2: "no_customer", 3: "cancelled", 4: "bad_quantity", 5: "bad_price"}


def test_nulls_duplicates_and_lowercase_cancel(spark):
    raw = lines(
        spark,
        [
            (1, "200", 2, T0, 1.5, 7.0, "A"),
            (2, "200", 2, T0, 1.5, 7.0, "A"),  # same line recorded twice: both count
            (3, None, 1, T0, 4.0, 7.0, "A"),  # null invoice is kept, adds no invoice
            (3, None, 1, T0, 4.0, 7.0, "A"),  # redelivered copy of line 3: counts once
            (4, "c201", 1, T0, 1.0, 7.0, "A"),  # lower-case c is not a cancellation
        ],
    )
    cust = R.build_customer_table(C.clean_lines(raw, dedupe=False)).first()
    assert cust["monetary"] == 11.0
    assert cust["frequency"] == 2
    assert cust["customer_id"] == "7"


def test_recency_whole_days(spark):
    raw = lines(
        spark,
        [
            (1, "1", 1, dt.datetime(2011, 12, 9, 12, 50), 1.0, 1.0, "A"),
            (2, "2", 1, dt.datetime(2011, 12, 8, 18, 0), 1.0, 2.0, "A"),
        ],
    )
    rfm = R.customer_rfm(C.clean_lines(raw, dedupe=False))
    assert {r["customer_id"]: r["recency"] for r in rfm.collect()} == {"1": 1, "2": 1}


def test_rank_bins_match_published_sizes(spark):
    df = spark.range(1, 5879).withColumnRenamed("id", "r")
    for k, sizes in ((4, [1470, 1469, 1469, 1470]), (5, [1176, 1175, 1176, 1175, 1176])):
        got = df.select(rank_bin("r", F.lit(5878), k).alias("b")).groupBy("b").count().orderBy("b").collect()
        assert [r["count"] for r in got] == sizes


def test_rank_ties_follow_text_order(spark):
    df = spark.createDataFrame([("9", 1), ("10", 1), ("100", 1)], "customer_id string, frequency long")
    ranked = ordinal_rank(df, [F.col("frequency"), F.col("customer_id")], rank_col="r")
    assert [r["customer_id"] for r in ranked.orderBy("r").collect()] == ["10", "100", "9"]


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_rank_does_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 500).select(
        (F.col("id") % 7).alias("v"), F.format_string("%05d", "id").alias("customer_id"), (F.col("id") % 3).alias("g")
    )
    ranked = ordinal_rank(df, [F.col("v"), F.col("customer_id")], ["g"], "r", size_col="n", num_partitions=parts)
    rows = ranked.collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r["g"], []).append(r)
    for g, rs in by_group.items():
        rs.sort(key=lambda r: (r["v"], r["customer_id"]))
        assert [r["r"] for r in rs] == list(range(1, len(rs) + 1))
        assert all(r["n"] == len(rs) for r in rs)


def test_value_bins_keep_edge_values_high(spark):
    df = spark.createDataFrame([(str(i), i) for i in range(1, 7)], "customer_id string, recency long")
    edges = R.recency_edges(df)
    got = df.select("recency", R.value_quantile_score("recency", edges).alias("s")).orderBy("recency").collect()
    assert [r["s"] for r in got] == [5, 5, 4, 3, 2, 1]


def test_rounding_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (1.015,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 1.0, 1.01, 2.68]


def test_segments_over_all_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int")
    counts = {r["segment"]: r["count"] for r in df.select(R.segment_expr().alias("segment")).groupBy("segment").count().collect()}
    assert [counts[s] for s in R.SEGMENT_NAMES] == [8, 19, 20, 13, 8, 24, 6, 3, 24]


def test_clv_example(spark):
    df = spark.createDataFrame([(4, 250.0, 8)], "frequency long, monetary double, recency long")
    assert df.select(R.clv_expr()).first()[0] == 125.0


def test_two_countries(spark):
    raw = lines(
        spark,
        [
            (1, "1", 1, T0, 10.0, 1.0, "A"),
            (2, "2", 1, T0 + dt.timedelta(days=1), 30.0, 1.0, "B"),
        ],
    )
    clean = C.clean_lines(raw, dedupe=False)
    cust = R.build_customer_table(clean)
    assert cust.first()["country"] == "A"
    flagged = M.flag_members(cust, M.member_ids(clean, "B"))
    assert flagged.first()["in_market"] is True
    assert M.market_spotlight(C.clean_lines(raw), "B").first()["revenue"] == 30.0
    assert M.market_kpis(flagged, "B").first()["revenue"] == 40.0


def test_cohort_gap_cells_are_skipped(spark):
    jan, feb, mar = dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 3), dt.datetime(2024, 3, 3)
    raw = lines(
        spark,
        [
            (1, "1", 1, jan, 1.0, 1.0, "A"),
            (2, "2", 1, mar, 1.0, 1.0, "A"),
            (3, "3", 1, jan, 1.0, 2.0, "A"),
            (4, "4", 1, feb, 1.0, 3.0, "A"),
            (5, "5", 1, mar, 1.0, 3.0, "A"),
        ],
    )
    cells = H.cohort_retention(H.cohort_counts(H.cohort_index(H.active_months(C.clean_lines(raw)))))
    got = {(r["cohort_month"].month, r["cohort_index"]): r["retention_pct"] for r in cells.collect()}
    assert got == {(1, 0): 100.0, (1, 2): 50.0, (2, 0): 100.0, (2, 1): 100.0}
    curve = {r["cohort_index"]: r["avg_retention"] for r in H.retention_curve(cells).collect()}
    assert curve[1] == 100.0
    matrix = {r["cohort_month"].month: r["retention"] for r in H.retention_matrix(cells).collect()}
    assert matrix[1] == [100.0, None, 50.0]


def test_two_sample_statistics(spark):
    rows = [(f"a{i}", True, float(v)) for i, v in enumerate([1, 2, 2, 4])]
    rows += [(f"b{i}", False, float(v)) for i, v in enumerate([2, 5, 6, 7])]
    df = spark.createDataFrame(rows, "customer_id string, in_market boolean, monetary double")
    df = df.withColumn("frequency", F.col("monetary")).withColumn("recency", F.col("monetary"))
    rep = S.significance_report(S.metric_rows(df)).filter("metric = 'monetary'").first()
    assert rep["u1"] == 2.0
    assert rep["u_p"] == pytest.approx(0.1038, abs=1e-4)
    assert rep["t"] == pytest.approx(-2.2, abs=1e-4)
    assert rep["d"] == pytest.approx(-1.7963, abs=1e-4)
    assert rep["effect"] == "Large"
    w = S.welch_t(S.metric_rows(df)).filter("metric = 'monetary'").first()
    assert w["df"] == pytest.approx(4.826, abs=1e-3)
    # Pooled many-market version agrees with the single-market report.
    members = spark.createDataFrame([("M", f"a{i}") for i in range(4)], "market string, customer_id string")
    markets = spark.createDataFrame([("M",), ("none",)], "market string")
    pooled = {(r["market"], r["metric"]): r for r in S.pooled_market_tests(df, members, markets).collect()}
    assert pooled[("M", "monetary")]["u_p"] == pytest.approx(rep["u_p"], rel=1e-9)
    assert pooled[("M", "monetary")]["d"] == pytest.approx(rep["d"], rel=1e-9)
    assert pooled[("none", "monetary")]["n1"] == 0
    assert pooled[("none", "monetary")]["significant"] is False


def test_empty_selection_is_not_an_error(spark):
    cust = spark.createDataFrame(
        [("1", 10.0, "Champions")], "customer_id string, monetary double, segment string"
    )
    sel = Rp.filter_customers(cust, [], 0.0)
    k = Rp.overview_kpis(sel).first()
    assert k["customers"] == 0 and k["revenue"] == 0.0 and k["champions_pct"] is None


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 3, 4, 10])], "customer_id string, x double")
    got = {r["prob"]: r["value"] for r in exact_quantiles(df, "x", [0.25, 0.5, 0.9], tie_breaker="customer_id").collect()}
    assert got == {0.25: 2.0, 0.5: 3.0, 0.9: pytest.approx(7.6)}


def test_latin1_csv_export_reads(spark, tmp_path):
    # A made-up two-line export in the shop's Latin-1 layout.
    text = (
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
        '489434,85048,"15CM CHRISTMAS GLASS BALL, 20 LIGHTS",12,12/1/2009 7:45,6.95,13085.0,Caf\xe9 Land\n'
        "C489449,22087,PAPER BUNTING,-12,12/1/2009 10:33,2.95,,United Kingdom\n"
    )
    path = tmp_path / "export.csv"
    path.write_bytes(text.encode("latin-1"))
    from retailscope.sources.lines import read_transactions_csv

    df = read_transactions_csv(spark, str(path), timestamp_format="M/d/yyyy H:mm")
    rows = df.orderBy("line_no").collect()
    assert rows[0]["country"] == "Café Land"
    assert rows[0]["description"] == "15CM CHRISTMAS GLASS BALL, 20 LIGHTS"
    assert rows[0]["invoice_date"] == dt.datetime(2009, 12, 1, 7, 45)
    clean = C.clean_lines(df).collect()
    assert [r["customer_id"] for r in clean] == ["13085"]
