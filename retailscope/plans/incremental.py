"""Daily merge of newly landed lines into the customer table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.plans.inputs import raw_lines
from retailscope.session import scratch_path
from retailscope.streaming.customer_state import CustomerTableState


def day_version(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def load_days(lines: DataFrame) -> list[dt.date]:
    """Calendar days of ``loaded_at`` (the span of a load log, not the data size)."""
    rows = lines.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def upsert_day(state: CustomerTableState, lines: DataFrame, day: dt.date) -> DataFrame:
    """Merge the lines loaded on ``day``; applying the same day again changes nothing."""
    batch = lines.filter(F.to_date("loaded_at") == F.lit(day))
    return state.apply(batch, day_version(day))


def catch_up(state: CustomerTableState, lines: DataFrame, through: dt.date) -> DataFrame:
    """Merge every day after the last applied one up to ``through`` as one batch.

    Merges are sums, maxima, minima and set unions, so applying several
    pending days at once gives the same table as applying them one by one.
    """
    done = state.committed()
    after = None
    if done:
        v = done[-1]
        after = dt.date(v // 10000, v // 100 % 100, v % 100)
    day = F.to_date("loaded_at")
    batch = lines.filter(day <= F.lit(through))
    if after is not None:
        batch = batch.filter(day > F.lit(after))
    return state.apply(batch, day_version(through))


def upsert_customer_table(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Replay the load log as the daily job would run after an outage.

    The first load day is merged alone; the backlog up to the middle day is
    merged in one catch-up; that middle day is then applied again (a retry
    after a failure, which must change nothing); finally the rest is merged.
    The result equals the customer table built from all lines at once.
    """
    root = state_dir or scratch_path(spark, "customer-upsert")
    lines = raw_lines(spark, data_dir)
    days = load_days(lines)
    state = CustomerTableState(spark, root)
    if not days:
        return state.apply(lines.limit(0), 0)
    upsert_day(state, lines, days[0])
    middle = days[len(days) // 2]
    catch_up(state, lines, middle)
    upsert_day(state, lines, middle)
    return catch_up(state, lines, days[-1])
