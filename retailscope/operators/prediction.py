"""Each customer's chance of buying again soon, learnt from what customers like them did before.

Customers are alike if as many whole months have passed since their last purchase and they bought on
about as many days (1, 2-3, 4-7, ...).  The rates come from the state one period before the cutoff and the
purchases up to it.  A small group's rate leans on that of all customers with the same silence, and that
one on the rate of everybody, so no customer is left without a chance.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.operators.purchases import days, scalar
from retailscope.operators.rfm import reference_date
from retailscope.session import checkpoint

PERIOD_DAYS = 90
SPELL_DAYS = 30
#: Customers that the wider group's rate counts for.
PRIOR = 20


def _state(last: Column, buying_days: Column, at: Column) -> tuple[Column, Column]:
    """Whole spells since the last purchase, and the class of the number of days with purchases."""
    spells = F.floor(F.extract(F.lit("DAY"), at - last) / SPELL_DAYS)
    return spells, F.length(F.bin(buying_days))


def next_purchase_chance(lines: DataFrame, cutoff: datetime | None = None, within: int = PERIOD_DAYS) -> DataFrame:
    """``customer_id`` and ``probability`` of a purchase within so many days after ``cutoff``.

    ``lines`` are clean lines; those after the cutoff are not read, except to find the default one,
    which lies as many days before the last line.
    """
    end = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz") if cutoff else scalar(reference_date(lines), "last_ts") - days(within)
    start = end - days(within)
    ts = F.col("invoice_date")
    # Buying days first: even the largest customer is then a few hundred rows.
    by_day = lines.filter(ts <= end).groupBy("customer_id", F.to_date(ts)).agg(
        F.max(ts).alias("last"), F.max(F.when(ts <= start, ts)).alias("last_before")
    )
    totals = by_day.groupBy("customer_id").agg(
        F.max("last").alias("last"), F.count("*").alias("n"), F.max("last_before").alias("last_before"), F.count("last_before").alias("n_before")
    )
    spells, size = _state(F.col("last"), F.col("n"), end)
    spells_before, size_before = _state(F.col("last_before"), F.col("n_before"), start)
    customers = checkpoint(
        totals.select(
            "customer_id", spells.alias("spells"), size.alias("size"), F.when(F.col("last_before").isNotNull(), F.col("last") > start).alias("returned"),
            spells_before.alias("spells_before"), size_before.alias("size_before"),
        )
    )
    known = customers.filter("returned is not null").select(F.col("spells_before").alias("spells"), F.col("size_before").alias("size"), "returned")
    groups = known.groupBy("spells", "size").agg(F.count("*").alias("n"), F.count_if("returned").alias("r"))
    everybody = known.agg(F.count("*").alias("n"), F.count_if("returned").alias("r")).first()
    overall = F.lit((everybody["r"] + 1) / (everybody["n"] + 2))

    def leaning(r: str, n: str, wider: Column) -> Column:
        return (F.coalesce(r, F.lit(0)) + PRIOR * wider) / (F.coalesce(n, F.lit(0)) + PRIOR)

    silences = groups.groupBy("spells").agg(F.sum("n").alias("n_spells"), F.sum("r").alias("r_spells"))
    chance = leaning("r", "n", leaning("r_spells", "n_spells", overall))
    return customers.join(silences, "spells", "left").join(groups, ["spells", "size"], "left").select("customer_id", chance.alias("probability"))
