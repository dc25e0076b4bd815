"""Tail probabilities for the two-sample tests.

Spark SQL has no error function or incomplete beta, so the final step of each
test - turning one statistic per metric into a p-value - runs in a small
vectorised pandas UDF.  It is evaluated on a handful of rows (one per metric),
after all heavy lifting has been aggregated on the JVM.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


def normal_two_sided(z: float) -> float:
    """min(1, erfc(z / sqrt 2)): two-sided normal tail of a non-negative z."""
    if z is None or math.isnan(z):
        return float("nan")
    return min(1.0, math.erfc(z / math.sqrt(2.0)))


@pandas_udf(DoubleType())
def _t_pvalue(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [student_t_two_sided(a, b) if pd.notna(a) and pd.notna(b) else None for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _z_pvalue(z: pd.Series) -> pd.Series:
    out = [normal_two_sided(a) if pd.notna(a) else None for a in z]
    return pd.Series(out, dtype="float64")


def t_test_pvalue(t: Column, df: Column) -> Column:
    return _t_pvalue(t, df)


def normal_pvalue(z: Column) -> Column:
    return _z_pvalue(z)
