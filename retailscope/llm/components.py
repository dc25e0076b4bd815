"""Connected components of a distributed edge table.

Alternating large-star and small-star steps: every node hands its larger (then its smaller)
neighbours to the smallest neighbour it knows, until the edges form one star per component.
Each step is a grouped minimum, which combines before the shuffle, and a plain join, which
adaptive execution splits when one node has very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.storage import StoredTable


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    rest = edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of the undirected edges (first two columns).

    ``root`` is the smallest node of the component.  Self-loops and repeated edges change
    nothing; edges with a null end are ignored; nodes without edges do not appear.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    start = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("x"))
    table = StoredTable(start.filter("x").select("a", "b").distinct(), "edges")
    before = None
    while True:
        now = table.df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before or not now[0]:
            return table.df.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                table.df.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before, old = now, table
        table = StoredTable(_small_star(_large_star(old.df)), "edges")
        old.drop()
