"""Jobs testing whether a market's customers differ from everyone else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import stats as S
from retailscope.operators.markets import country_members
from retailscope.plans.inputs import DEFAULT_MARKET, customers_and_lines, flagged_customers
from retailscope.sources.lines import read_focus_markets


def _long(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    return S.metric_rows(flagged_customers(spark, data_dir, market))


def welch_t_test(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Welch's t-test of market members against everyone else, per metric."""
    return S.welch_t(_long(spark, data_dir, market))


def mann_whitney_test(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Mann-Whitney U test (normal approximation) of members against everyone else."""
    return S.mann_whitney(_long(spark, data_dir, market))


def cohens_d(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Effect size of the members-against-rest difference with its size label."""
    return S.cohens_d(_long(spark, data_dir, market))


def significance_report(
    spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET, alpha: float = 0.05
) -> DataFrame:
    """Sizes, means, Welch t, Mann-Whitney and effect size with a verdict per metric."""
    return S.significance_report(_long(spark, data_dir, market), alpha)


def box_stats(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Quartiles, whiskers, outliers and mean per group (market, rest) and metric."""
    return S.box_stats(_long(spark, data_dir, market))


def significance_by_market(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """The significance report for every focus market against its own rest group."""
    cust, lines = customers_and_lines(spark, data_dir)
    focus = read_focus_markets(spark, data_dir).select("market").distinct()
    members = country_members(lines).join(F.broadcast(focus), "market", "left_semi")
    report = S.pooled_market_tests(cust, members, focus, alpha)
    return report.orderBy("market", "__o").select(
        "market", "metric", "n1", "n2", "mean1", "mean2", "t_p", "u_p", "d", "effect", "significant"
    )
