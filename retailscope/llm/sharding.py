"""Shards of near-equal size by a k-d tree over document metadata.

The table is halved again and again, each part along the metadata dimension in which it is widest
and at the weighted median of its bytes, until a part is one shard.  Medians come from histograms
that Spark sums over all rows and that zoom in on the cut; the driver sees bounded counts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.storage import stored
from retailscope.operators.ranking import ordinal_rank

DIMENSIONS = ("length", "language", "origin", "age")
SCALE = 20  # bits of a scaled dimension; 40 more, from the text's hash, order equal values
STEP = 12  # bits that a histogram resolves
EXACT = 0.0005  # of a shard: a cut this close to the median needs no closer look
ROW_BYTES = 8  # besides the text


def _place(tree: dict, node: int) -> Column:
    """Number of the tree's part that holds a row."""
    if node not in tree:
        return F.lit(node)
    dimension, cut = tree[node]
    return F.when(F.col(dimension) < cut, _place(tree, 2 * node)).otherwise(_place(tree, 2 * node + 1))


def _choose(columns: dict[int, str]) -> Column:
    """For each part, the value of its own column; null for other parts."""
    out = F.lit(None).cast("long")
    for node, name in columns.items():
        out = F.when(F.col("node") == node, F.col(name)).otherwise(out)
    return out


def _medians(parts: DataFrame, wide: dict[int, str], aims: dict[int, float], tolerance: float) -> dict[int, int]:
    """Where to cut each part so that ``aims`` bytes lie below, as nearly as its groups allow."""
    start = dict.fromkeys(wide, 0)
    below = dict.fromkeys(wide, 0)
    cuts: dict[int, tuple[float, int]] = {}
    keyed = parts.select("node", "weight", _choose(wide).alias("k")).filter("k is not null")
    for shift in range(SCALE + 40 - STEP, -1, -STEP):
        low = F.lit(None).cast("long")
        for node, at in start.items():
            low = F.when(F.col("node") == node, F.lit(at)).otherwise(low)
        near = keyed.withColumn("bin", F.shiftright(F.col("k") - low, shift)).filter(F.col("bin").between(0, (1 << STEP) - 1))
        rows = near.groupBy("node", "bin").agg(F.sum("weight").alias("w")).collect()  # parts x 2^STEP at most
        for node in list(start):
            total = below[node]
            for r in sorted((r for r in rows if r["node"] == node), key=lambda r: r["bin"]):
                edge = start[node] + (r["bin"] << shift)
                cuts[node] = min(cuts.get(node, (float("inf"), 0)), (abs(total - aims[node]), edge))
                if total + r["w"] > aims[node]:
                    after = (abs(total + r["w"] - aims[node]), edge + (1 << shift))
                    cuts[node] = min(cuts[node], after)
                    below[node], start[node] = total, edge
                    break
                total += r["w"]
            if cuts[node][0] <= tolerance:
                del start[node]
        if not start:
            break
    return {node: cut for node, (_, cut) in cuts.items()}


def shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Every row of ``docs`` with its size, its shard and its place there.

    Columns: ``doc_id``; ``size``, UTF-8 bytes of the text and eight more; ``text_crc32``;
    ``shard``; ``slot``, from 0 without gaps.  Equal texts share a shard, unless they alone are
    larger than one: then they are dealt out by id.  Null texts count as empty.  ``lang`` and
    ``source`` may be missing or null.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    text = F.coalesce(F.col("text"), F.lit(""))
    optional = [(F.col(c) if c in docs.columns else F.lit(None)).cast("string").alias(c) for c in ("lang", "source")]
    rows = stored(
        docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), *optional),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    target = total / shards
    # Fewer than ``shards`` texts can be larger than a shard.
    heavy = rows.groupBy("text_hash").agg(F.sum("size").alias("s")).filter(F.col("s") > target).select("text_hash", F.lit(1).alias("heavy"))
    rows = rows.join(F.broadcast(heavy), "text_hash", "left").withColumn(
        "piece", F.when(F.col("heavy") == 1, F.pmod(F.xxhash64("doc_id"), F.lit(64 * shards))).otherwise(0)
    )
    groups = rows.groupBy("text_hash", "piece").agg(
        F.sum("size").alias("weight"),
        F.log2(F.max("size")).alias("length"),
        (F.crc32(F.coalesce(F.min("lang"), F.lit("")).cast("binary"))).cast("double").alias("language"),
        (F.crc32(F.coalesce(F.min("source"), F.lit("")).cast("binary"))).cast("double").alias("origin"),
        F.coalesce(F.min("doc_id"), F.lit(0)).cast("double").alias("age"),
    )
    groups = stored(groups, "texts")
    ends = groups.agg(*[f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max)]).first()
    tie = F.shiftrightunsigned(F.xxhash64("text_hash", "piece"), 24)

    def scaled(d: str) -> Column:
        low, high = ends[f"min_{d}"], ends[f"max_{d}"]
        part = (F.col(d) - low) / ((high - low) or 1.0) * ((1 << SCALE) - 1)
        return (F.shiftleft(part.cast("long"), 40) + tie).alias(d)

    groups = stored(groups.select("text_hash", "piece", "weight", *[scaled(d) for d in DIMENSIONS]), "points")
    tree: dict[int, tuple[str, int]] = {}
    leaves = {1: (0, shards)}  # part: its first shard and how many it has
    while open_ := [n for n, (_, k) in leaves.items() if k > 1]:
        parts = groups.withColumn("node", _place(tree, 1))
        spread = [(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]
        known = {r["node"]: r for r in parts.groupBy("node").agg(F.sum("weight").alias("w"), *spread).collect()}
        wide = {n: max(DIMENSIONS, key=lambda d, n=n: known[n][d]) for n in open_ if n in known}
        aims = {n: known[n]["w"] * (leaves[n][1] // 2) / leaves[n][1] for n in wide}
        cuts = _medians(parts, wide, aims, EXACT * target)
        for n in open_:
            first, k = leaves.pop(n)
            tree[n] = (wide.get(n, DIMENSIONS[0]), cuts.get(n, 0))
            leaves[2 * n], leaves[2 * n + 1] = (first, k // 2), (first + k // 2, k - k // 2)
    number = F.create_map(*[F.lit(x) for n, (first, _) in leaves.items() for x in (n, first)])
    placed = groups.select("text_hash", "piece", number[_place(tree, 1)].alias("shard"))
    found = rows.join(placed, ["text_hash", "piece"]).select("doc_id", "size", "text_crc32", "shard", "text_hash")
    ranked = ordinal_rank(found, ["doc_id", "text_hash"], ["shard"], rank_col="slot", max_groups=shards)
    return ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def sharded_documents(spark, data_dir: str) -> DataFrame:
    """All ``documents`` in 24 shards of near-equal bytes."""
    found = shard(spark.read.parquet(f"{data_dir}/documents.parquet"), 24)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
