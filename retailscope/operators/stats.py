"""Two-sample comparisons of a market's customers against everyone else.

Group 1 is the market's members, group 2 every other customer, compared on
monetary, frequency and recency.  Moments come from one grouped aggregate;
the Mann-Whitney rank sums come from a distributed rank of the pooled values
(mid-ranks per tie group), so no group of customers is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.functions.distributions import normal_pvalue, t_test_pvalue
from retailscope.operators.ranking import exact_quantiles, ordinal_rank

TEST_METRICS = ("monetary", "frequency", "recency")


def metric_rows(flagged: DataFrame, metrics: Sequence[str] = TEST_METRICS, extra: Sequence[str] = ()) -> DataFrame:
    """(metric, in_market, value, customer_id) rows, metric order in ``__o``."""
    arr = F.array(
        *[
            F.struct(F.lit(i).alias("o"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for i, m in enumerate(metrics)
        ]
    )
    return flagged.select("customer_id", "in_market", *extra, F.explode(arr).alias("kv")).select(
        "customer_id", "in_market", *extra, F.col("kv.o").alias("__o"), "kv.metric", "kv.value"
    )


def moments(long: DataFrame, keys: Sequence[str] = ("metric",)) -> DataFrame:
    g1 = F.col("in_market")
    g2 = ~F.col("in_market")
    v = F.col("value")
    return long.groupBy(*keys).agg(
        F.count_if(g1).alias("n1"),
        F.count_if(g2).alias("n2"),
        F.avg(F.when(g1, v)).alias("mean1"),
        F.avg(F.when(g2, v)).alias("mean2"),
        F.var_samp(F.when(g1, v)).alias("s1"),
        F.var_samp(F.when(g2, v)).alias("s2"),
        F.var_pop(F.when(g1, v)).alias("v1"),
        F.var_pop(F.when(g2, v)).alias("v2"),
    )


def welch_columns() -> list[Column]:
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    a = F.col("s1") / n1
    b = F.col("s2") / n2
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col("mean1") - F.col("mean2")) / F.sqrt(a + b))
    df = F.when(ok, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    return [t.alias("t"), df.alias("df")]


def welch_t(long: DataFrame, keys: Sequence[str] = ("metric",)) -> DataFrame:
    m = moments(long, keys).select(*keys, "n1", "n2", "mean1", "mean2", *welch_columns())
    return m.withColumn("p", t_test_pvalue(F.col("t"), F.col("df")))


def mann_whitney(long: DataFrame, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """U statistic of group 1 from pooled mid-ranks; normal approximation with tie
    and continuity corrections."""
    keys = list(keys)
    ranked = ordinal_rank(
        long.select(*keys, "customer_id", "in_market", "value"),
        [F.col("value"), F.col("customer_id")],
        keys,
        rank_col="__r",
        max_groups=len(TEST_METRICS) if keys == ["metric"] else None,
    )
    ties = ranked.groupBy(*keys, "value").agg(
        F.min("__r").alias("lo"),
        F.max("__r").alias("hi"),
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("in_market")).alias("c1"),
    )
    per = ties.groupBy(*keys).agg(
        F.sum(F.col("c1").cast("double") * (F.col("lo") + F.col("hi")) / 2.0).alias("r1"),
        F.sum(F.col("c").cast("double") ** 3 - F.col("c").cast("double")).alias("tie"),
        F.sum("c1").alias("n1"),
        (F.sum("c") - F.sum("c1")).alias("n2"),
    )
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    u1 = F.col("r1") - n1 * (n1 + 1) / 2.0
    sigma = F.sqrt(n1 * n2 / 12.0 * (n + 1 - F.col("tie") / (n * (n - 1))))
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (sigma > 0)
    z = F.when(ok, (F.abs(u1 - n1 * n2 / 2.0) - 0.5) / sigma)
    out = per.select(
        *keys,
        F.col("n1").cast("bigint").alias("n1"),
        F.col("n2").cast("bigint").alias("n2"),
        u1.alias("u1"),
        z.alias("z"),
    )
    return out.withColumn("p", normal_pvalue(F.col("z")))


def effect_label(d: Column) -> Column:
    a = F.abs(d)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(a < 0.2, "Negligible")
        .when(a < 0.5, "Small")
        .when(a < 0.8, "Medium")
        .otherwise("Large")
    )


def cohens_d_columns() -> Column:
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & ((F.col("v1") + F.col("v2")) > 0)
    return F.when(ok, (F.col("mean1") - F.col("mean2")) / F.sqrt((F.col("v1") + F.col("v2")) / 2.0))


def cohens_d(long: DataFrame, keys: Sequence[str] = ("metric",)) -> DataFrame:
    m = moments(long, keys).withColumn("d", cohens_d_columns())
    return m.select(*keys, "d", effect_label(F.col("d")).alias("effect"))


def significance_report(long: DataFrame, alpha: float = 0.05, keys: Sequence[str] = ("metric",)) -> DataFrame:
    keys = list(keys)
    mom = moments(long, keys)
    mom = mom.select(
        *keys, "n1", "n2", "mean1", "mean2", *welch_columns(), cohens_d_columns().alias("d")
    ).withColumn("t_p", t_test_pvalue(F.col("t"), F.col("df")))
    mw = mann_whitney(long, keys).select(*keys, "u1", F.col("p").alias("u_p"))
    joined = mom.join(mw, keys, "left")
    diff = F.col("mean1") - F.col("mean2")
    return joined.select(
        *keys,
        "n1",
        "n2",
        "mean1",
        "mean2",
        diff.alias("difference"),
        "t",
        "t_p",
        "u1",
        "u_p",
        "d",
        effect_label(F.col("d")).alias("effect"),
        F.coalesce(F.col("u_p") < F.lit(alpha), F.lit(False)).alias("significant"),
        F.when(F.col("mean1") > F.col("mean2"), "higher")
        .when(F.col("mean1") < F.col("mean2"), "lower")
        .when(F.col("mean1") == F.col("mean2"), "equal")
        .alias("direction"),
    )


def box_stats(long: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers, outlier count and mean per group and metric."""
    grp = F.when(F.col("in_market"), "market").otherwise("rest")
    rows = long.select(grp.alias("grp"), "metric", "value", "customer_id")
    qs = exact_quantiles(
        rows, "value", [0.25, 0.5, 0.75], ["grp", "metric"], tie_breaker="customer_id", max_groups=2 * len(TEST_METRICS)
    )
    q = qs.groupBy("grp", "metric").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q3"),
    )
    # One row per (group, metric): six rows, broadcast by construction.
    with_f = rows.join(F.broadcast(q), ["grp", "metric"])
    iqr = F.col("q3") - F.col("q1")
    lo_f = F.col("q1") - 1.5 * iqr
    hi_f = F.col("q3") + 1.5 * iqr
    v = F.col("value")
    agg = with_f.groupBy("grp", "metric").agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo_f, v)).alias("low_whisker"),
        F.max(F.when(v <= hi_f, v)).alias("high_whisker"),
        F.count_if((v < lo_f) | (v > hi_f)).alias("outliers"),
        F.avg(v).alias("mean"),
    )
    return agg


def pooled_market_tests(
    cust: DataFrame, members: DataFrame, markets: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Significance figures for many markets at once, without copying customers per market.

    For every market the two groups together are *all* customers, so the pooled
    mid-ranks, the tie correction and the global sums are the same for every
    market and are computed once.  Each market then only aggregates over its
    own members (``members``: market, customer_id pairs); the rest group is the
    global total minus the members.
    """
    long = metric_rows(cust.withColumn("in_market", F.lit(False)))
    ranked = ordinal_rank(
        long.select("metric", "customer_id", "value"),
        [F.col("value"), F.col("customer_id")],
        ["metric"],
        "__r",
        max_groups=len(TEST_METRICS),
    )
    ties = ranked.groupBy("metric", "value").agg(
        F.min("__r").alias("lo"), F.max("__r").alias("hi"), F.count(F.lit(1)).alias("c")
    )
    mid = ranked.join(ties, ["metric", "value"]).select(
        "metric", "customer_id", "value", ((F.col("lo") + F.col("hi")) / 2.0).alias("mid")
    )
    v = F.col("value")
    glob = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("N"), F.sum(v).alias("S1"), F.sum(v * v).alias("S2")
    ).join(
        ties.groupBy("metric").agg(F.sum(F.col("c").cast("double") ** 3 - F.col("c").cast("double")).alias("tie")),
        "metric",
    )
    mem = members.select("market", "customer_id").join(mid, "customer_id").groupBy("market", "metric").agg(
        F.count(F.lit(1)).alias("n1"),
        F.sum(v).alias("a1"),
        F.sum(v * v).alias("q1"),
        F.sum("mid").alias("r1"),
    )
    metric_list = F.array(*[F.struct(F.lit(i).alias("__o"), F.lit(m).alias("metric")) for i, m in enumerate(TEST_METRICS)])
    grid = markets.select("market", F.explode(metric_list).alias("mm")).select("market", "mm.__o", "mm.metric")
    # glob has one row per metric (three rows).
    t = grid.join(F.broadcast(glob), "metric").join(mem, ["market", "metric"], "left")
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("double")
    a1 = F.coalesce(F.col("a1"), F.lit(0.0))
    q1 = F.coalesce(F.col("q1"), F.lit(0.0))
    n2 = F.col("N").cast("double") - n1
    a2 = F.col("S1") - a1
    q2 = F.col("S2") - q1
    mean1 = F.when(n1 > 0, a1 / n1)
    mean2 = F.when(n2 > 0, a2 / n2)

    def ssd(q, a, n):  # sum of squared deviations, clipped at 0 against rounding
        return F.greatest(q - a * a / n, F.lit(0.0))

    t = t.select(
        "market",
        "metric",
        "__o",
        n1.cast("bigint").alias("n1"),
        n2.cast("bigint").alias("n2"),
        mean1.alias("mean1"),
        mean2.alias("mean2"),
        F.when(n1 >= 2, ssd(q1, a1, n1) / (n1 - 1)).alias("s1"),
        F.when(n2 >= 2, ssd(q2, a2, n2) / (n2 - 1)).alias("s2"),
        F.when(n1 > 0, ssd(q1, a1, n1) / n1).alias("v1"),
        F.when(n2 > 0, ssd(q2, a2, n2) / n2).alias("v2"),
        F.coalesce(F.col("r1"), F.lit(0.0)).alias("r1"),
        "tie",
    )
    nn1, nn2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = nn1 + nn2
    u1 = F.col("r1") - nn1 * (nn1 + 1) / 2.0
    sigma = F.sqrt(nn1 * nn2 / 12.0 * (n + 1 - F.col("tie") / (n * (n - 1))))
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (sigma > 0)
    t = t.select(
        "*",
        *welch_columns(),
        cohens_d_columns().alias("d"),
        u1.alias("u1"),
        F.when(ok, (F.abs(u1 - nn1 * nn2 / 2.0) - 0.5) / sigma).alias("z"),
    )
    t = t.withColumn("t_p", t_test_pvalue(F.col("t"), F.col("df"))).withColumn("u_p", normal_pvalue(F.col("z")))
    return t.select(
        "market",
        "metric",
        "n1",
        "n2",
        "mean1",
        "mean2",
        "t",
        "t_p",
        "u1",
        "u_p",
        "d",
        effect_label(F.col("d")).alias("effect"),
        F.coalesce(F.col("u_p") < F.lit(alpha), F.lit(False)).alias("significant"),
        "__o",
    )
