"""Chances of a next purchase, against what customers did and against the plain rate of their silence."""

from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from retailscope.operators.prediction import next_purchase_chance
from retailscope.plans.inputs import clean
from tests.test_lifecycle import T0, made_up_lines

PERIOD = timedelta(days=90)


def test_errors_are_no_larger_than_those_of_the_plain_rate(spark, data_root):
    lines = clean(spark, f"{data_root}/sf0.1", dedupe=False).select("customer_id", "invoice_date").cache()
    times = defaultdict(list)
    for customer, ts in lines.distinct().collect():
        times[customer].append(ts)
    cutoff = max(map(max, times.values())) - PERIOD

    def states(at):
        for customer, all_times in times.items():
            if before := [t for t in all_times if t <= at]:
                yield customer, (at - max(before)).days // 30, any(at < t <= at + PERIOD for t in all_times)

    earlier = defaultdict(list)
    for _, silence, returned in states(cutoff - PERIOD):
        earlier[silence].append(returned)
    everybody = [x for group in earlier.values() for x in group]
    rate = lambda silence: sum(earlier.get(silence, everybody)) / len(earlier.get(silence, everybody))
    chances = {r["customer_id"]: r["probability"] for r in next_purchase_chance(lines).collect()}
    now = list(states(cutoff))
    assert chances.keys() == {customer for customer, _, _ in now} and all(0 <= p <= 1 for p in chances.values())
    ours = sum((chances[c] - returned) ** 2 for c, _, returned in now) / len(now)
    plain = sum((rate(silence) - returned) ** 2 for _, silence, returned in now) / len(now)
    print(f"mean squared error {ours:.5f}, plain rate {plain:.5f}, {len(now)} customers")
    assert ours <= plain


def test_later_lines_change_nothing(spark):
    rows = [(1, "1", "a", 1, 0, "X"), (1, "2", "a", 1, 100, "X"), (2, "3", "a", 1, 5, "X"), (3, "4", "a", 1, 150, "X")]
    later = [(2, "5", "a", 1, 170, "X"), (4, "6", "a", 1, 180, "X")]
    cutoff = T0 + timedelta(days=160)
    clean_columns = lambda lines: lines.withColumn("customer_id", F.col("customer_id").cast("string"))
    found = [
        {tuple(r) for r in next_purchase_chance(clean_columns(made_up_lines(spark, x)), cutoff).collect()} for x in (rows, rows + later)
    ]
    assert found[0] == found[1] and len(found[0]) == 3
    nobody = clean_columns(made_up_lines(spark, rows[:1]))
    assert [r["probability"] for r in next_purchase_chance(nobody, T0).collect()] == [0.5]
    assert next_purchase_chance(nobody.limit(0)).count() == 0
