"""Distributed ordinal ranks, rank-quantile bins and exact interpolated quantiles.

A window ordered over a whole table without a partition key sends every row to
one task.  Customer tables grow with the data, so global ranks are computed in
three scalable steps instead:

1. Range-partition on the full sort key (value plus a unique tie-breaker, so a
   heavily tied value is split across tasks), sort within each partition and
   number rows with ``monotonically_increasing_id`` (its high bits carry the
   partition index, its low bits the position inside the partition).
2. Checkpoint that result: the range boundaries are sampled, so the counting
   pass and the numbering pass must read the same materialised partitions.
3. Count rows per (partition, group), prefix-sum that small table and add the
   offset back.  The offset table has at most one row per partition and group
   boundary; it is broadcast only after its size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.session import checkpoint, shuffle_partitions

_POS = "__pos"
_PID = "__pid"
_CNT = "__cnt"
_FIRST = "__first"
_OFF = "__off"
_SIZE = "__size"
_LOW_BITS = (1 << 33) - 1

# Largest offset table that is broadcast; beyond this the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000

# Target rows per range partition when the caller knows the row count.
ROWS_PER_RANGE_PARTITION = 2_000_000


def partitions_for(spark, rows: int | None) -> int:
    """Range partitions for ``rows`` rows: the shuffle setting, or more for large inputs."""
    base = shuffle_partitions(spark)
    if not rows:
        return base
    return max(base, -(-int(rows) // ROWS_PER_RANGE_PARTITION))


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordinal_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    rank_col: str = "rank",
    size_col: str | None = None,
    num_partitions: int | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Add a 1-based row number in the total order ``order_by`` within each group.

    ``order_by`` must make the order total (end it with a unique key) so that
    the result does not depend on partitioning.  ``size_col``, if given, gets
    the number of rows in the row's group.  ``max_groups`` is a known upper
    bound on the number of groups (for example the number of metrics); the
    offset table then has at most partitions + max_groups rows and is
    broadcast without being counted first.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    groups = list(group_by)
    keys = [F.col(g) for g in groups] + [_as_col(c) for c in order_by]
    staged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    staged = checkpoint(staged)
    staged = staged.withColumn(_PID, F.shiftright(F.col(_POS), 33))
    local = F.col(_POS).bitwiseAND(F.lit(_LOW_BITS))

    stats = staged.groupBy(_PID, *groups).agg(
        F.count(F.lit(1)).alias(_CNT), F.min(local).alias(_FIRST)
    )
    if groups:
        before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1
        )
        whole = Window.partitionBy(*groups)
    else:
        # At most one row per partition: a single-task window is fine here.
        before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy()
    stats = stats.withColumn(_OFF, F.coalesce(F.sum(_CNT).over(before), F.lit(0)))
    if size_col:
        stats = stats.withColumn(_SIZE, F.sum(_CNT).over(whole))
    stats = stats.drop(_CNT)

    if not groups:
        small = True  # bounded by the number of range partitions
    elif max_groups is not None and n + max_groups <= BROADCAST_ROW_LIMIT:
        small = True  # groups are contiguous in range order: <= n + groups rows
    else:
        small = stats.count() <= BROADCAST_ROW_LIMIT
    right = F.broadcast(stats) if small else stats
    s = staged.alias("l")
    r = right.alias("r")
    cond = F.col(f"l.{_PID}") == F.col(f"r.{_PID}")
    for g in groups:
        cond = cond & F.col(f"l.{g}").eqNullSafe(F.col(f"r.{g}"))
    out_cols = [F.col(f"l.{c}") for c in df.columns]
    rank = (F.col(f"r.{_OFF}") + (F.col(f"l.{_POS}").bitwiseAND(F.lit(_LOW_BITS)) - F.col(f"r.{_FIRST}")) + 1)
    extra = [rank.cast("bigint").alias(rank_col)]
    if size_col:
        extra.append(F.col(f"r.{_SIZE}").cast("bigint").alias(size_col))
    return s.join(r, cond, "inner").select(*out_cols, *extra)


def rank_bin(rank: Column | str, size: Column | str, k: int) -> Column:
    """Quantile bin 1..k of a 1-based rank among ``size`` rows.

    bin = max(1, ceil((rank - 1) * k / (size - 1))), in integer arithmetic; a
    single row is bin 1.  Bin sizes differ by at most one from size / k, and
    the cut points match cutting the ranks at interpolated quantiles.
    """
    r = _as_col(rank).cast("bigint")
    n = _as_col(size).cast("bigint")
    # Both operands stay below 2**53, so the double quotient is exact enough
    # for ceil to be the integer ceiling.
    quotient = ((r - 1) * k).cast("double") / (n - 1).cast("double")
    return (
        F.when(n <= 1, F.lit(1))
        .otherwise(F.greatest(F.lit(1), F.ceil(quotient)))
        .cast("int")
    )


def lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation written as numpy does it (exact at both ends)."""
    diff = hi - lo
    return F.when(t >= 0.5, hi - diff * (F.lit(1.0) - t)).otherwise(lo + diff * t)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_by: Sequence[str] = (),
    tie_breaker: str | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation at position p x (n - 1).

    Works for any number of distinct values (memory does not grow with the
    data): the two order statistics around each position are picked with a
    distributed rank.  Returns ``group_by..., prob, value, n``; null values are
    ignored.
    """
    groups = list(group_by)
    base = df.filter(F.col(value_col).isNotNull())
    order = [F.col(value_col)]
    if tie_breaker:
        order.append(F.col(tie_breaker))
    else:
        base = base.withColumn("__tie", F.monotonically_increasing_id())
        base = checkpoint(base)
        order.append(F.col("__tie"))
    ranked = ordinal_rank(
        base.select(*groups, value_col, *([tie_breaker] if tie_breaker else ["__tie"])),
        order,
        groups,
        rank_col="__rk",
        size_col="__n",
        max_groups=max_groups,
    )
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    pos = F.col("prob") * (F.col("__n") - 1)
    cand = (
        ranked.withColumn("prob", F.explode(prob_arr))
        .withColumn("__lo", F.floor(pos).cast("bigint") + 1)
        .withColumn("__hi", F.ceil(pos).cast("bigint") + 1)
        .filter((F.col("__rk") == F.col("__lo")) | (F.col("__rk") == F.col("__hi")))
    )
    agg = cand.groupBy(*groups, "prob").agg(
        F.max(F.when(F.col("__rk") == F.col("__lo"), F.col(value_col))).cast("double").alias("__vlo"),
        F.max(F.when(F.col("__rk") == F.col("__hi"), F.col(value_col))).cast("double").alias("__vhi"),
        F.first("__n").alias("n"),
    )
    t = F.col("prob") * (F.col("n") - 1) - F.floor(F.col("prob") * (F.col("n") - 1))
    return agg.select(
        *groups,
        "prob",
        lerp(F.col("__vlo"), F.col("__vhi"), t).alias("value"),
        "n",
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    group_by: Sequence[str] = (),
    prefix: str = "cum_",
    num_partitions: int | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in the total order ``order_by`` within groups.

    Same scheme as :func:`ordinal_rank`: range partitions pinned by a
    checkpoint, running sums inside each (partition, group), then a prefix sum
    of the per-partition totals added back.  A group larger than a task is
    simply spread over several range partitions.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    groups = list(group_by)
    keys = [F.col(g) for g in groups] + [_as_col(c) for c in order_by]
    staged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    staged = checkpoint(staged).withColumn(_PID, F.shiftright(F.col(_POS), 33))
    w_local = Window.partitionBy(_PID, *groups).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(
        "*", *[F.sum(F.col(c)).over(w_local).alias(f"__loc_{c}") for c in sum_cols]
    )
    totals = staged.groupBy(_PID, *groups).agg(*[F.sum(F.col(c)).alias(f"__tot_{c}") for c in sum_cols])
    if groups:
        before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    else:
        before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        *groups,
        *[F.sum(F.col(f"__tot_{c}")).over(before).alias(f"__off_{c}") for c in sum_cols],
    )
    if not groups:
        small = True
    elif max_groups is not None and n + max_groups <= BROADCAST_ROW_LIMIT:
        small = True
    else:
        small = offsets.count() <= BROADCAST_ROW_LIMIT
    right = (F.broadcast(offsets) if small else offsets).alias("r")
    left = local.alias("l")
    cond = F.col(f"l.{_PID}") == F.col(f"r.{_PID}")
    for g in groups:
        cond = cond & F.col(f"l.{g}").eqNullSafe(F.col(f"r.{g}"))
    outs = [
        (F.coalesce(F.col(f"r.__off_{c}"), F.lit(0)) + F.col(f"l.__loc_{c}")).alias(f"{prefix}{c}")
        for c in sum_cols
    ]
    return left.join(right, cond, "inner").select(*[F.col(f"l.{c}") for c in df.columns], *outs)
