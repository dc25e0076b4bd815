"""Size-checked broadcast hints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table sent to every task.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; otherwise leave the join to Spark.

    Use for lookup tables whose size depends on the data (for example the
    countries that appear in it), where a fixed bound cannot be proven.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
