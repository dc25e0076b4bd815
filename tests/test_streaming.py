"""Streaming and incremental jobs end where the batch jobs end (lines made up for the test)."""

import datetime as dt
import os

import numpy as np
import pandas as pd

from retailscope.operators import cleaning as C
from retailscope.operators import cohorts as H
from retailscope.operators import markets as M
from retailscope.operators import rfm as R
from retailscope.sources.lines import RETAIL_LINES_SCHEMA
from retailscope.streaming import jobs
from retailscope.streaming.customer_state import CustomerTableState

D = dt.datetime


def wave_rows():
    first = [
        (1, "10", "S", "A", 2, D(2024, 1, 3, 9), 1.5, 1.0, "X", D(2024, 1, 3, 10)),
        (2, "10", "S", "A", 1, D(2024, 1, 3, 9), 2.675, 1.0, "X", D(2024, 1, 3, 10)),
        (3, "11", "S", "A", 1, D(2024, 2, 9, 9), 4.0, 2.0, "Y", D(2024, 2, 9, 10)),
        (4, "C12", "S", "A", -1, D(2024, 2, 10, 9), 4.0, 2.0, "Y", D(2024, 2, 10, 10)),
    ]
    second = [
        (2, "10", "S", "A", 1, D(2024, 1, 3, 9), 2.675, 1.0, "X", D(2024, 1, 3, 10)),  # redelivered copy
        (5, "13", "S", "A", 3, D(2023, 12, 30, 9), 1.0, 2.0, "Y", D(2024, 3, 1, 10)),  # late, earlier month
        (6, "14", "S", "A", 1, D(2024, 3, 2, 9), 0.0, 3.0, "Z", D(2024, 3, 2, 10)),  # price 0
        (7, None, "S", "A", 1, D(2024, 3, 5, 9), 9.0, 3.0, "Z", D(2024, 3, 5, 10)),  # null invoice kept
    ]
    return first, second


def frames_equal(a, b, keys):
    a = a.toPandas().sort_values(keys).reset_index(drop=True)
    b = b.toPandas()[list(a.columns)].sort_values(keys).reset_index(drop=True)
    assert len(a) == len(b)
    for c in a.columns:
        if a[c].dtype.kind == "f":
            assert np.allclose(a[c].fillna(-1), b[c].fillna(-1)), c
        else:
            assert (a[c].astype(str) == b[c].astype(str)).all(), c


def run_two_waves(spark, tmp_path, start, name):
    landing, state = str(tmp_path / f"{name}-landing"), str(tmp_path / f"{name}-state")
    os.makedirs(landing)
    for i, rows in enumerate(wave_rows()):
        spark.createDataFrame(rows, RETAIL_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"wave{i}"))
        q = start(spark, os.path.join(landing, "wave*", "*.parquet"), state, 1)
        q.awaitTermination()
        assert q.exception() is None
    return state


def all_lines(spark):
    first, second = wave_rows()
    return spark.createDataFrame(first + second, RETAIL_LINES_SCHEMA)


def test_stream_monthly_orders(spark, tmp_path):
    state = run_two_waves(spark, tmp_path, jobs.stream_monthly_orders, "orders")
    frames_equal(jobs.monthly_orders_result(spark, state), M.monthly_orders(C.clean_lines(all_lines(spark))), ["month"])


def test_stream_cleaning_funnel(spark, tmp_path):
    state = run_two_waves(spark, tmp_path, jobs.stream_cleaning_funnel, "funnel")
    frames_equal(jobs.cleaning_funnel_result(spark, state), C.cleaning_funnel(all_lines(spark)), ["step"])
    reasons = {r["line_no"]: r["reason"] for r in jobs.quarantine_result(spark, state).collect()}
    assert reasons == {4: "cancelled", 6: "bad_price"}


def test_stream_cohort_counts_moves_late_first_purchase(spark, tmp_path):
    state = run_two_waves(spark, tmp_path, jobs.stream_cohort_counts, "cohorts")
    want = H.cohort_counts(H.cohort_index(H.active_months(C.clean_lines(all_lines(spark)))))
    frames_equal(jobs.cohort_counts_result(spark, state), want, ["cohort_month", "cohort_index"])


def test_stream_customer_table(spark, tmp_path):
    state = run_two_waves(spark, tmp_path, jobs.stream_customer_table, "customers")
    want = R.build_customer_table(C.clean_lines(all_lines(spark), dedupe=False))
    frames_equal(jobs.customer_table_result(spark, state), want, ["customer_id"])


def test_reapplied_batch_changes_nothing(spark, tmp_path):
    first, second = wave_rows()
    state = CustomerTableState(spark, str(tmp_path / "upsert"))
    b1 = spark.createDataFrame(first, RETAIL_LINES_SCHEMA)
    b2 = spark.createDataFrame(second, RETAIL_LINES_SCHEMA)
    state.apply(b1, 1)
    state.apply(b2, 2)
    state.apply(b2, 2)
    want = R.build_customer_table(C.clean_lines(all_lines(spark), dedupe=False))
    frames_equal(state.current(), want, ["customer_id"])
    # The same lines sent again as a new batch count nothing twice either.
    state.apply(b2, 3)
    frames_equal(state.current(), want, ["customer_id"])


def test_restartable_ingest(spark, tmp_path):
    landing = str(tmp_path / "ingest-landing")
    table, ckpt = str(tmp_path / "ingest-table"), str(tmp_path / "ingest-ckpt")
    for i, rows in enumerate(wave_rows()):
        spark.createDataFrame(rows, RETAIL_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"wave{i}"))
        q = jobs.start_line_ingest(spark, os.path.join(landing, "wave*", "*.parquet"), table, ckpt, 1)
        q.awaitTermination()
    got = jobs.ingested_lines(spark, table)
    frames_equal(got, C.dedupe_lines(all_lines(spark)), ["line_no"])


def test_first_batches_without_clean_lines(spark, tmp_path):
    """A state that has seen no clean line yet takes the next batch like any other."""
    first, second = wave_rows()
    state = CustomerTableState(spark, str(tmp_path / "state"))
    dirty = [r for r in first if str(r[1]).startswith("C")]
    assert state.apply(spark.createDataFrame(dirty, RETAIL_LINES_SCHEMA), 1).count() == 0
    assert state.apply(spark.createDataFrame(dirty, RETAIL_LINES_SCHEMA), 2).count() == 0
    merged = state.apply(spark.createDataFrame(first + second, RETAIL_LINES_SCHEMA), 3)
    whole = R.build_customer_table(C.clean_lines(spark.createDataFrame(first + second, RETAIL_LINES_SCHEMA)))
    frames_equal(merged, whole, ["customer_id"])


def test_line_numbers_are_not_kept_in_memory(spark, tmp_path):
    """Copies are recognised after a restart, also in a batch of their own, without streaming state."""
    landing, rows = str(tmp_path / "landing"), wave_rows()[0]
    starts = {
        "funnel": lambda: jobs.stream_cleaning_funnel(spark, landing + "/*/*.parquet", str(tmp_path / "funnel")),
        "ingest": lambda: jobs.start_line_ingest(spark, landing + "/*/*.parquet", str(tmp_path / "lines"), str(tmp_path / "progress")),
    }
    for wave in ("first", "again"):
        spark.createDataFrame(rows, RETAIL_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, wave))
        for start in starts.values():
            q = start()
            q.awaitTermination()
            assert q.lastProgress["numInputRows"] and not q.lastProgress["stateOperators"]
    assert jobs.cleaning_funnel_result(spark, str(tmp_path / "funnel")).orderBy("step").first()["rows_in"] == len(rows)
    assert sorted(r["line_no"] for r in jobs.ingested_lines(spark, str(tmp_path / "lines")).collect()) == [1, 2, 3, 4]
