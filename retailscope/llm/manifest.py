"""Merkle manifest of a table: one digest for all rows, and a proof for each of them.

The rows of a group are the leaves of a tree whose nodes are digests of up to three nodes below;
the groups' roots are the leaves of a last tree.  Trees are built in aligned blocks, a few levels
at a time: the roots of one table of blocks are the nodes of the next, so no task holds more
than a block, however many rows a group has.

A changed row does not rebuild anything.  Its version of the tree copies the nodes on the path from
its leaf to the root and shares all others: first within the leaf's block, then on through the upper
blocks, whose digests beside that path are handed down to the leaf's task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.storage import stored
from retailscope.operators.ranking import ordinal_rank

ARITY = 3
HEIGHT = 7  # levels of a full block
SPAN = ARITY**HEIGHT  # its leaves


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*columns: Column | str) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and the value; null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def block_levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a block and the levels above them; ``size`` counts the nodes of the whole tree."""
    levels = [nodes]
    while size > 1 and len(levels) <= HEIGHT:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
        size = -(-size // ARITY)
    return levels


def beside(levels: list[list[str]], i: int) -> list[str]:
    """What lies left and right of the path from node ``i`` to the block's root, level by level."""
    out = []
    for level in levels[:-1]:
        start = i - i % ARITY
        out += ["".join(level[start:i]), "".join(level[i + 1 : start + ARITY])]
        i //= ARITY
    return out


def copied_path(node: str, siblings: list[str]) -> Iterator[str]:
    """The nodes that a version with this leaf has of its own: the leaf and its ancestors."""
    yield node
    for left, right in zip(siblings[::2], siblings[1::2]):
        node = digest(left + node + right)
        yield node


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """``tree``, ``pos``, ``size``, ``node`` of the leaves, of their blocks' roots, and so on up to one root a tree."""

    def root(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        first = block.iloc[0]
        top = block_levels(block["node"].tolist(), int(first["size"]))[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "pos": [first["pos"] // SPAN], "size": [-(-first["size"] // SPAN)], "node": [top]})

    tables = [nodes]
    while len(tables) == 1 or (tables[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = tables[-1].select("tree", "pos", "size", "node").groupBy("tree", F.floor(F.col("pos") / SPAN))
        tables.append(stored(blocks.applyInPandas(root, "tree string, pos bigint, size bigint, node string"), "tree-nodes"))
    return tables


def _below(table: DataFrame, upper: DataFrame, visit, schema: str) -> DataFrame:
    """Visit each block of ``table`` together with the row of its root in ``upper``."""
    return table.groupBy("tree", F.floor(F.col("pos") / SPAN)).cogroup(upper.groupBy("tree", "pos")).applyInPandas(visit, schema)


def _siblings(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree``, ``pos``, ``subroot``, ``siblings`` up to the last root, for the roots of the lowest blocks."""

    def visit(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        levels = block_levels(block["node"].tolist(), int(block["size"].iloc[0]))
        paths = [beside(levels, i) + list(above["siblings"].iloc[0]) for i in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "pos": block["pos"], "subroot": above["subroot"].iloc[0], "siblings": paths})

    schema = "tree string, pos bigint, subroot string, siblings array<string>"
    known = tops
    for table in tables[-2:0:-1]:
        known = stored(_below(table, known, visit, schema), "tree-siblings")
    return known


def merkle_manifest(rows: DataFrame) -> DataFrame:
    """Root, proof and check of each row of ``id``, ``group``, ``leaf`` and ``found``.

    ``leaf`` is the digest of the row as recorded and ``found`` that of the row as it is now, or null
    if nobody changed it.  Leaves lie in the order of their ids within a group, groups in the order of
    their names, null first.  Columns: ``id``, ``leaf``; ``subroot`` of the group and ``root``;
    ``proof``, the digest of all nodes beside the leaf's path, from left to right and bottom to top;
    ``folded_root``, which the leaf found now leads to; ``verified``, whether that is the root;
    ``version``, the nodes that the changed row's tree does not share, from leaf to root (else null).

    Null ids come first; repeated rows are leaves of their own; an empty table has no rows and no
    root.  Texts are only seen as digests, so their length does not matter.  Other columns are not read.
    """
    kind = rows.schema["id"].dataType
    # A letter before the name keeps the groups' order and sets the null group apart from the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    leaves = ordinal_rank(
        rows.select("id", tree.alias("tree"), F.col("leaf").alias("node"), "found"), ["id", "node"], ["tree"], rank_col="rank", size_col="size"
    )
    leaves = leaves.select("tree", (F.col("rank") - 1).alias("pos"), "size", "node", "found", F.col("id").cast("string").alias("id"))
    tables = _grow(leaves)
    groups = ordinal_rank(tables[-1].select(F.col("tree").alias("name"), "node"), ["name"], rank_col="rank", size_col="size")
    groups = groups.select(F.lit("").alias("tree"), (F.col("rank") - 1).alias("pos"), "size", "node", "name")
    group_tables = _grow(groups)
    last = group_tables[-1].first()
    root = last["node"] if last else ""
    top = group_tables[-1].select("tree", "pos", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("siblings"))

    def of_group(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        levels = block_levels(block["node"].tolist(), int(block["size"].iloc[0]))
        paths = [beside(levels, i) + list(above["siblings"].iloc[0]) for i in range(len(block))]
        return pd.DataFrame({"tree": block["name"], "pos": 0, "subroot": block["node"], "siblings": paths})

    known = _below(groups, _siblings(group_tables, top), of_group, "tree string, pos bigint, subroot string, siblings array<string>")

    def of_row(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        levels = block_levels(block["node"].tolist(), int(block["size"].iloc[0]))
        upper, out = list(above["siblings"].iloc[0]), []
        for i, (leaf, found) in enumerate(zip(block["node"], block["found"])):
            siblings = beside(levels, i) + upper
            path = list(copied_path(found or leaf, siblings))
            out.append((digest("".join(siblings)), path[-1], path if found and found != leaf else None))
        made = pd.DataFrame(out, columns=["proof", "folded_root", "version"], index=block.index)
        return pd.concat([block[["id", "node"]], made], axis=1).assign(subroot=above["subroot"].iloc[0])

    schema = "id string, node string, subroot string, proof string, folded_root string, version array<string>"
    found = _below(leaves, _siblings(tables, stored(known, "group-siblings")), of_row, schema)
    return found.select(
        F.col("id").cast(kind).alias("id"),
        F.col("node").alias("leaf"),
        "subroot",
        F.lit(root).alias("root"),
        "proof",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
        "version",
    )


def document_manifest(spark, data_dir: str) -> DataFrame:
    """Manifest of the whole table ``documents``, checked against copies half of which lost their line feeds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    values = ["doc_id", "source", "lang", "n_chars"]
    changed = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    now = F.when(changed, leaf_digest(*values, F.replace("text", F.lit("\n"), F.lit(""))))
    rows = docs.select(F.col("doc_id").alias("id"), F.col("source").alias("group"), leaf_digest(*values, "text").alias("leaf"), now.alias("found"))
    return merkle_manifest(rows).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified"
    )
