"""When customers buy again: silences, second purchases and the messages that follow from them.

A purchase is a time at which a customer has clean lines, however many.  Only long gaps matter here,
so a customer's purchases are first reduced to the earliest and the latest in each stretch of days that
is shorter than any gap of interest.  What remains of even the largest customer is a few rows a year,
and the reduction happens before the lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.operators.rfm import reference_date

ALERT_DAYS = (90, 120)
# Days after the first purchase at which each onboarding message is due.
ONBOARDING = {"survey": 3, "offer": 7, "discount": 21}
SECOND_PURCHASE_DAYS = 45
SECOND_PURCHASE_TARGET = 30.0


def days(n: int | Column) -> Column:
    """``n`` times 24 hours, to be added to wall-clock times."""
    return F.make_dt_interval(n if isinstance(n, Column) else F.lit(n))


def scalar(df: DataFrame, column: str) -> Column:
    """The only value of a one-row table as a literal time."""
    value = df.first()[column]
    return F.lit(value.isoformat(sep=" ") if value else None).cast("timestamp_ntz")


def long_gaps(lines: DataFrame, least_days: int) -> DataFrame:
    """Purchases that may be followed by ``least_days`` without another: ``last_purchase`` and ``next_purchase``."""
    stretch = F.floor(F.datediff("invoice_date", F.lit("1970-01-01")) / least_days)
    ends = lines.groupBy("customer_id", stretch.alias("stretch")).agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last_purchase"))
    after = F.lead("first").over(Window.partitionBy("customer_id").orderBy("stretch"))
    return ends.select("customer_id", "last_purchase", after.alias("next_purchase"))


def inactivity_alerts(lines: DataFrame, limits: Sequence[int] = ALERT_DAYS) -> DataFrame:
    """Every time a customer had not bought for so many days, and when they came back."""
    now = scalar(reference_date(lines), "reference_ts")
    gaps = long_gaps(lines, min(limits)).withColumn("days_inactive", F.explode(F.array(*[F.lit(n) for n in limits])))
    gaps = gaps.withColumn("alert_ts", F.col("last_purchase") + days(F.col("days_inactive")))
    silent = F.col("next_purchase").isNull() | (F.col("next_purchase") > F.col("alert_ts"))
    return gaps.filter((F.col("alert_ts") <= now) & silent).select(
        "customer_id", "last_purchase", "days_inactive", "alert_ts", F.col("next_purchase").alias("returned_ts")
    )


def first_and_second(lines: DataFrame) -> DataFrame:
    """Time of each customer's first purchase, and of the next later one if there is any."""
    order = Window.partitionBy("customer_id").orderBy("invoice_date")
    times = lines.select("customer_id", "invoice_date").distinct().withColumn("n", F.row_number().over(order)).filter("n <= 2")
    return times.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first"), F.max(F.when(F.col("n") == 2, F.col("invoice_date"))).alias("second")
    )


def second_purchase_conversion(lines: DataFrame, within: int = SECOND_PURCHASE_DAYS, target: float = SECOND_PURCHASE_TARGET) -> DataFrame:
    """Share of each month's new customers who bought again in time; those who still can are left out."""
    last = scalar(reference_date(lines), "last_ts")
    buyers = first_and_second(lines).withColumn("until", F.col("first") + days(within)).filter(F.col("until") <= last)
    counts = buyers.groupBy(F.trunc("first", "month").alias("cohort_month")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("second") <= F.col("until")).alias("converted")
    )
    rate = F.lit(100.0) * F.col("converted") / F.col("customers")
    return counts.select("*", rate.alias("conversion_pct"), (rate >= target).alias("target_met"))


def campaign_contacts(lines: DataFrame) -> DataFrame:
    """Every message a customer was due: onboarding, win-back, inactivity and Christmas."""
    now = scalar(reference_date(lines), "reference_ts")
    buyers = first_and_second(lines)
    due = [F.struct(F.lit(name).alias("message"), (F.col("first") + days(n)).alias("due_ts")) for name, n in ONBOARDING.items()]
    late = F.col("first") + days(SECOND_PURCHASE_DAYS)
    due.append(F.when(F.col("second").isNull() | (F.col("second") > late), F.struct(F.lit("win_back").alias("message"), late.alias("due_ts"))))
    # October lies ten months after December and eleven after November.
    october = F.make_date(F.year("first") + 1, F.lit(10), F.lit(1)).cast("timestamp_ntz")
    due.append(F.when(F.month("first").isin(11, 12), F.struct(F.lit("christmas").alias("message"), october.alias("due_ts"))))
    planned = buyers.select("customer_id", F.inline(F.array_compact(F.array(*due)))).filter(F.col("due_ts") <= now)
    silent = inactivity_alerts(lines).select("customer_id", F.concat(F.lit("inactive_"), "days_inactive").alias("message"), F.col("alert_ts").alias("due_ts"))
    return planned.union(silent)


def reactivation_curve(lines: DataFrame, step: int = 30) -> DataFrame:
    """Of the purchases not followed by another within so many days, the share followed by one in the next ``step``."""
    last = scalar(reference_date(lines), "last_ts")
    after = F.lead("invoice_date").over(Window.partitionBy("customer_id").orderBy("invoice_date"))
    times = lines.select("customer_id", "invoice_date").distinct().select(F.col("invoice_date").alias("ts"), after.alias("next"))
    whole = lambda gap: F.extract(F.lit("DAY"), gap).cast("long")
    gap = F.col("next") - F.col("ts")
    # Whole steps that are known after a purchase, and steps that had passed when the next one came, which
    # after exactly one step is still within it.
    back = F.floor((whole(gap) - F.when(gap == days(whole(gap).cast("int")), 1).otherwise(0)) / step)
    counts = times.select(F.floor(whole(last - F.col("ts")) / step).alias("known"), back.alias("back")).groupBy("known", "back").count()
    reach = F.least(F.col("known") - 1, F.coalesce("back", F.col("known") - 1))
    steps = counts.filter("known > 0").withColumn("d", F.explode(F.sequence(F.lit(0).cast("long"), reach)))
    out = steps.groupBy("d").agg(F.sum("count").alias("lapsed"), F.coalesce(F.sum(F.when(F.col("back") == F.col("d"), F.col("count"))), F.lit(0)).alias("returned"))
    return out.select(
        (F.col("d") * step).cast("int").alias("days_inactive"), "lapsed", "returned", (F.lit(100.0) * F.col("returned") / F.col("lapsed")).alias("return_pct")
    )
