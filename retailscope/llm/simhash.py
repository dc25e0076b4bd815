"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; two documents are linked when at most ``max_bits`` of them differ.
To find links without comparing everything, a fingerprint is cut into segments.  If two
fingerprints differ in at most ``max_bits`` bits, one of their segments differs in at most
``max_bits // segments`` bits: the probes are all values in that small Hamming ball around each
segment, the table holds the segments themselves, and each match is checked on all 64 bits.
Documents with equal fingerprints are one entry, so copies never meet each other in the join.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.components import connected_components
from retailscope.llm.storage import stored

HASH_SEED = 42
BLOCK = 1 << 16  # shingles counted at once


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if it is set in over half the shingle hashes.

    A-Z is lower-cased, words are separated by ASCII white space, and repeated shingles count
    each time.  A text shorter than a shingle is one shingle; without words the result is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a string column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _ball(segment: int, part: Column, width: int, radius: int) -> Column:
    """Array of (segment, value) for every value at most ``radius`` bits from ``part``."""
    flips = [sum(1 << x for x in c) for r in range(radius + 1) for c in combinations(range(width), r)]
    return F.transform(
        F.array(*[F.lit(_signed(x)).cast("long") for x in flips]),
        lambda x: F.struct(F.lit(segment).alias("segment"), part.bitwiseXOR(x).alias("value")),
    )


def close_fingerprints(fingerprints: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """Pairs ``a < b`` of a table of distinct numbers ``f`` that differ in at most ``max_bits`` bits."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    keys, balls = [], []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = F.shiftrightunsigned("f", low).bitwiseAND(F.lit(_signed((1 << high - low) - 1)))
        keys.append(F.struct(F.lit(i).alias("segment"), part.alias("value")))
        balls.append(_ball(i, part, high - low, max_bits // segments))
    table = fingerprints.select(F.col("f").alias("b"), F.explode(F.array(*keys)).alias("k"))
    probes = fingerprints.select(F.col("f").alias("a"), F.explode(F.concat(*balls)).alias("k"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (
        probes.select("a", "k.*")
        .join(table.select("b", "k.*"), ["segment", "value"])
        .filter((F.col("a") < F.col("b")) & close)
        .select("a", "b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document with its fingerprint and its group of near-duplicates.

    Columns: ``doc_id``; ``text_hash``, which with the id names a row; ``fingerprint`` (16 hex
    digits); ``component_id``, the smallest id that links reach, the own one included; ``kept``,
    true for one document of each group (the smallest id, of equal ids the smallest text hash).

    Null and empty texts have fingerprint zero and are linked like others.  Repeated rows stay
    and get equal results.  Other columns of the input are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marks = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("f")),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    classes = marks.groupBy("f").agg(first)
    roots = connected_components(close_fingerprints(classes.select("f"), max_bits))
    grouped = classes.join(roots.withColumnRenamed("node", "f"), "f", "left").select(
        "f", "first", F.coalesce("root", "f").alias("root")
    )
    groups = grouped.groupBy("root").agg(F.min("first").alias("first"))
    found = grouped.select("f", "root").join(groups, "root").select("f", "first.*")
    found = found.select("f", F.col("doc_id").alias("component_id"), F.col("text_hash").alias("kept_hash"))
    return marks.join(found, "f").select(
        "doc_id",
        "text_hash",
        F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"),
        "component_id",
        (F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("kept_hash"))).alias("kept"),
    )


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole table ``documents``: 3-word shingles, 3 bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, max_bits=3)
