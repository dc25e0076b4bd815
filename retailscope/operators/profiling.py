"""Shape and completeness of a raw table, from one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.functions.numeric import round_half_even


def _missing(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.count_if(c.isNull() | F.isnan(c))
    return F.count_if(c.isNull())


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, declared type, non-null count and total rows."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col("__rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def missing_values(df: DataFrame) -> DataFrame:
    """Nulls (and NaN) per column with their share, most missing first."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[_missing(f).alias(f"__m{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("missing"))
        for i, f in enumerate(fields)
    ]
    out = agg.select("__rows", F.explode(F.array(*rows)).alias("r")).select("__rows", "r.*")
    share = F.try_divide(F.lit(100.0) * F.col("missing"), F.col("__rows").cast("double"))
    return out.select(
        "column_name", "missing", round_half_even(share, 2).alias("missing_pct")
    ).orderBy(F.desc("missing"), "column_name")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A few rows for display (not part of any report's result)."""
    return df.limit(n)
