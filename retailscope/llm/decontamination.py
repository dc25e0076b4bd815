"""Benchmark passages inside training documents, found by winnowed word fingerprints.

A window is 13 consecutive words of a benchmark item.  Both tables keep, for every 13 words, the
5-word hash that is smallest there, so a shared window always shares a kept hash.  Equal hashes
are joined and each hit is extended word by word in both directions; hits of a whole window count.
Items shorter than a window are one window of their own length, all of whose occurrences are kept.

Before the join, documents drop hashes that no item has, by a bit table of fixed size.  It only
saves work: a larger benchmark lets more hashes through, and the join decides.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.storage import stored

WINDOW = 13
GRAM = 5
FILTER_BITS = 24
# A-Z in lower case, every other ASCII character but letters and digits as a space.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
FINGERPRINT = "array<struct<hash:bigint,place:int,before:int,words:string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words, given one code a word."""
    size = max(0, len(codes) - n + 1)
    out = np.full(size, n, np.uint64)
    for i in range(n):
        out = (out ^ codes[i : i + size]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = best(values[:-step], values[step:]), done + step
    return values


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of hashes that are smallest among some ``width`` neighbours; ties all stay."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    least = np.pad(_sliding(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(_sliding(least, width, np.maximum) == hashes)


def _fingerprints(words: list[bytes], short: list[int], item: bool, bits: np.ndarray | None) -> Iterator[dict]:
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    if item and len(words) < WINDOW:
        kinds = [(len(words), len(words), 1)] if words else []
    else:
        kinds = [(WINDOW, GRAM, WINDOW - GRAM + 1)] + [(n, n, 1) for n in short if not item]
    for window, gram, width in kinds:
        hashes = gram_hashes(codes, gram)
        # The window is part of the hash, so a short item meets only occurrences of its length.
        places, hashes = winnow(hashes, width), hashes * np.uint64(2 * window + 1)
        if bits is not None and len(places):
            at = hashes[places] >> np.uint64(64 - FILTER_BITS)
            places = places[(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        for p in places.tolist():
            start = max(0, p - (window - gram))
            around = b" ".join(words[start : p + window])
            yield {"hash": int(hashes[p].view(np.int64)), "place": p, "before": p - start, "words": around.decode("utf-8", "replace")}


def fingerprints(rows: DataFrame, short: list[int] = (), item: bool = False, bits: bytes | None = None) -> DataFrame:
    """``key``, ``n_words`` and the kept hashes, with the words around them, of ``key`` and ``text``."""
    shared = rows.sparkSession.sparkContext.broadcast(bits)  # 2 MB at most

    def of(texts: pa.Array) -> pa.Array:
        table = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        out = []
        for text in texts.to_pylist():
            words = words_of(text)
            out.append({"n_words": len(words), "found": list(_fingerprints(words, short, item, table))})
        return pa.array(out, kind)

    found = pa.struct([("hash", pa.int64()), ("place", pa.int32()), ("before", pa.int32()), ("words", pa.string())])
    kind = pa.struct([("n_words", pa.int64()), ("found", pa.list_(found))])
    mark = F.arrow_udf(of, f"n_words bigint, found {FINGERPRINT}")
    return rows.select("key", mark(F.col("text").cast("binary")).alias("f")).select("key", "f.*")


def hash_filter(items: DataFrame) -> bytes:
    """A table of 2^24 bits, those of the items' hashes set."""
    top = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bytes_set = items.groupBy(F.shiftright(top, 3).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 7 as int))")).alias("bits")
    )
    table = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    rows = bytes_set.toPandas()
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return table.tobytes()


def _extended(hits: DataFrame) -> DataFrame:
    """Document words ``first`` to ``last`` (exclusive) that agree around a shared hash."""

    def of(doc: pa.Array, at: pa.Array, item: pa.Array, item_at: pa.Array) -> pa.Array:
        out = []
        for d, i, e, j in zip(*(x.to_pylist() for x in (doc, at, item, item_at))):
            d, e = d.split(" "), e.split(" ")
            left = right = 0
            while left < min(i, j) and d[i - left - 1] == e[j - left - 1]:
                left += 1
            while right < min(len(d) - i, len(e) - j) and d[i + right] == e[j + right]:
                right += 1
            out.append({"left": left, "right": right})
        return pa.array(out, pa.struct([("left", pa.int32()), ("right", pa.int32())]))

    run = F.arrow_udf(of, "left int, right int")("words", "before", "item_words", "item_before")
    return hits.withColumn("run", run).filter(F.col("run.left") + F.col("run.right") >= F.col("window"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document of ``doc_id``, ``text`` with what it shares with ``item_id``, ``text``.

    Columns: ``doc_id``; ``text_hash``, which with the id names a row; ``n_words``; ``n_hit``, its
    words inside any occurrence of an item's window; ``item_ids``, the items found, sorted as
    strings.  Null and empty texts have no words.  Repeated documents get equal rows, repeated
    items count once.  Other columns are not read.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text")
    marks = fingerprints(items.select(F.col("item_id").cast("string").alias("key"), "text"), item=True)
    marks = stored(marks, "item-fingerprints")
    short = [r[0] for r in marks.filter(F.col("n_words").between(1, WINDOW - 1)).select("n_words").distinct().collect()]
    item_marks = marks.select(
        F.col("key").alias("item"), F.least("n_words", F.lit(WINDOW)).alias("window"), F.inline("found")
    ).select("hash", "item", "window", F.col("words").alias("item_words"), F.col("before").alias("item_before")).distinct()
    found = stored(fingerprints(keyed, short, bits=hash_filter(item_marks)), "document-fingerprints")
    hits = found.select("key", F.inline("found")).distinct().join(item_marks, "hash")
    spans = _extended(hits).select(
        "key", "item", (F.col("place") - F.col("run.left")).alias("a"), (F.col("place") + F.col("run.right")).alias("b")
    )
    empty = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("a", "b"))),
        empty,
        lambda s, x: F.struct(
            F.greatest(s["end"], x["b"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["end"], x["a"]))).alias("n"),
        ),
    )
    by_doc = spans.groupBy("key").agg(covered["n"].alias("n_hit"), F.array_sort(F.collect_set("item")).alias("item_ids"))
    by_doc = by_doc.select(F.col("key").alias("k"), "n_hit", "item_ids")
    return found.join(by_doc, found["key"].eqNullSafe(by_doc["k"]), "left").select(
        "key.*",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def is_contaminated(n_hit, n_words):
    """A twentieth or more of the words lie in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark, data_dir: str) -> DataFrame:
    """Which ``documents`` hold passages of which ``benchmark`` items, and how much of them."""
    found = contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
