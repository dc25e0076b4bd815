"""Column expressions for the rounding and money rules used throughout the reports.

All of these stay inside Catalyst (no Python UDFs), so they compile into the
surrounding whole-stage-codegen span.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact money arithmetic: quantity x unit price with up to nine decimals, summed
# without loss.  decimal(18,0) x decimal(19,9) is decimal(38,9), the widest type
# Spark keeps without dropping scale.
QUANTITY_DECIMAL = T.DecimalType(18, 0)
PRICE_DECIMAL = T.DecimalType(19, 9)


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals as rint(x * 10^d) / 10^d.

    This is the rounding the analysts' reports use: half to even on the binary
    value after scaling, so 0.125 -> 0.12 and 2.675 -> 2.68 (2.675 * 100 is
    267.50000000000003).  Spark's ``round`` and ``bround`` work on the decimal
    text and differ on such values.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def shortest_decimal(col: Column | str, max_digits: int = 9) -> Column:
    """The shortest decimal (at most ``max_digits`` places) that reads back as the double.

    A price stored as the double nearest to 2.675 becomes exactly 2.675, which
    is the value the shop typed.  For k = 0, 1, ... the candidate is
    m / 10^k with m = rint(price * 10^k); the first k whose candidate converts
    back to the same double wins.  The search runs on doubles (typical prices
    stop at k = 2) and only the winning branch builds a decimal.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for k in range(max_digits + 1):
        scale = float(10**k)
        m = F.rint(c * F.lit(scale))
        found = (m / F.lit(scale)) == c
        value = (m.cast(T.DecimalType(18, 0)) * F.lit(Decimal(1).scaleb(-k))).cast(PRICE_DECIMAL)
        expr = F.when(found, value) if expr is None else expr.when(found, value)
    # A price too large for the type is an error, not a line that silently leaves all sums.
    return F.when(~F.isnan(c), expr.otherwise(c.cast(PRICE_DECIMAL)))


def exact_line_total(quantity: Column | str, price: Column | str) -> Column:
    """quantity x price as an exact decimal(38,9)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q.cast(QUANTITY_DECIMAL) * shortest_decimal(price)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """100 x num / den, null when den is 0."""
    # Multiplied first: halves such as 23 of 80 (28.75) then stay exact for rounding.
    return safe_ratio(F.lit(100.0) * num.cast("double"), den)
