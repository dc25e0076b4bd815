"""Removal of every byte inside a 200-byte string that also starts somewhere else.

Bucket refinement as in suffix sorting: places are put into buckets by the 64 bytes that start
there, and buckets are refined by the identifiers of the buckets at later offsets, which names
twice as long a string each time.  Only marked places are kept: the smallest 64-byte identifier in
every 200 bytes, so equal strings have equal marks at equal offsets.

A mark's context holds all 200-byte strings around it.  If the whole context occurs twice, all of
it goes.  Else, as at the edges of a repeated passage, its strings are named one by one and compared
with those of the other contexts in the bucket.  Buckets with very many different contexts are
counted by Spark string by string, the others in tasks that take many whole buckets at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.decontamination import winnow
from retailscope.llm.storage import stored

LENGTH = 200
GRAM = 64
REACH = LENGTH - GRAM  # bytes before a marked place at which a string that contains its gram may start
HOT_CONTEXTS = 50_000  # different ones in a bucket, beyond which one task is too small
CONTEXTS = 8_000  # of small buckets that one call compares
CODES = np.random.default_rng(20_503).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def gram_names(data: np.ndarray) -> np.ndarray:
    """A number for the 64 bytes at each place, made from the numbers of its halves."""
    names, size = CODES[data], 1
    while size < GRAM and len(names) > size:
        names = (names[:-size] * np.uint64(0x9E3779B97F4A7C15)) ^ names[size:]
        names ^= names >> np.uint64(31)
        size *= 2
    return names if size == GRAM else names[:0]


def string_names(names: np.ndarray, start: np.ndarray, end: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """A number for each string from ``start`` to ``end``, made from those of grams that cover it."""
    out = (end - start + (np.int64(salt) << 32)).astype(np.uint64)
    for i in range(0, int((end - start).max(initial=0)), GRAM):
        out = (out ^ names[np.minimum(start + i, end - GRAM)]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def window_names(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each 200-byte string of the contexts, its context and its offset there."""
    size = np.array([len(c) for c in contexts], np.int64)
    count = np.maximum(0, size - LENGTH + 1)
    owner = np.repeat(np.arange(len(contexts)), count)
    offset = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
    start = offset + (np.cumsum(size) - size)[owner]
    names = gram_names(np.frombuffer(b"".join(contexts), np.uint8)) if len(owner) else np.empty(0, np.uint64)
    return string_names(names, start, start + LENGTH).view(np.int64), owner, offset


def _marks(text: bytes | None) -> pa.Array:
    names = gram_names(np.frombuffer(text or b"", np.uint8)) if len(text or b"") >= LENGTH else np.empty(0, np.uint64)
    at = winnow(names, REACH + 1)
    start, end = np.maximum(0, at - REACH), np.minimum(len(text or b""), at + LENGTH)
    # The mark's offset is part of the name: two marks in one place's context are no repetition.
    context = string_names(names, start, end, at - start)
    fields = {"start": start.astype("i4"), "end": end.astype("i4"), "gram": names[at].view("i8"), "context": context.view("i8")}
    return pa.StructArray.from_arrays([pa.array(x) for x in fields.values()], list(fields))


MARKS = "array<struct<start:int,end:int,gram:bigint,context:bigint>>"


def marks_of(texts: pa.Array) -> pa.Array:
    found = [_marks(t) for t in texts.to_pylist()]
    ends = pa.array(np.cumsum([0, *map(len, found)], dtype=np.int32))
    return pa.ListArray.from_arrays(ends, pa.concat_arrays([*found, _marks(None)]))


def cut_out(texts: pa.Array, places: pa.Array) -> pa.Array:
    cut = [[t[p["start"] : p["end"]] for p in ps] for t, ps in zip(texts.to_pylist(), places.to_pylist())]
    return pa.array(cut, pa.list_(pa.binary()))


def names_of(contexts: pa.Array) -> pa.Array:
    return pa.array([window_names([c])[0] for c in contexts.to_pylist()], pa.list_(pa.int64()))


def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        text = text or b""
        steps = np.zeros(len(text) + 1, np.int64)
        if found:
            np.add.at(steps, [s["a"] for s in found], 1)
            np.add.at(steps, [s["b"] for s in found], -1)
        gone = np.cumsum(steps)[:-1] > 0
        runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
        out.append({"n_removed": int(gone.sum()), "n_spans": int(runs), "kept": np.frombuffer(text, np.uint8)[~gone].tobytes()})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def _edges(buckets: pd.DataFrame) -> pd.DataFrame:
    """Repeated strings of contexts that occur once, from all contexts of some buckets."""
    flat, owner, offset = window_names(buckets["data"].tolist())
    if not len(owner):
        return pd.DataFrame({"doc": [], "a": [], "b": []}).astype({"doc": "int64", "a": "int32", "b": "int32"})
    start, doc, n = (buckets[c].to_numpy()[owner] for c in ("start", "doc", "n"))
    start = start + offset
    order = np.lexsort((start, doc, flat))
    f, d, s = flat[order], doc[order], start[order]
    new = np.r_[True, f[1:] != f[:-1]]
    # One place may lie in several contexts, but counts once.
    other = np.r_[True, (f[1:] != f[:-1]) | (d[1:] != d[:-1]) | (s[1:] != s[:-1])]
    times = np.add.reduceat(other + (n[order] > 1), np.flatnonzero(new))
    hit = (times[np.cumsum(new) - 1] > 1) & (n[order] == 1)
    d, s, o = d[hit], s[hit], owner[order][hit]
    order = np.lexsort((s, o))
    d, s, o = d[order], s[order], o[order]
    begin = np.flatnonzero(np.r_[True, (o[1:] != o[:-1]) | (s[1:] != s[:-1] + 1)]) if len(s) else np.empty(0, np.int64)
    last = np.append(begin[1:], len(s)) - 1 if len(s) else begin
    return pd.DataFrame({"doc": d[begin], "a": s[begin].astype("int32"), "b": (s[last] + LENGTH).astype("int32")})


def repeated_substrings(docs: DataFrame, hot_contexts: int = HOT_CONTEXTS) -> DataFrame:
    """Each document of ``doc_id``, ``text`` without its bytes in repeated 200-byte strings.

    Columns: ``doc_id``; ``n_bytes``; ``n_removed``; ``n_spans``, the maximal removed runs; ``kept``,
    the remaining bytes.  Strings are judged on the texts as given, do not cross documents and may
    overlap.  Null texts are empty.  Repeated rows repeat each other; other columns are not read.
    """
    marked = F.arrow_udf(marks_of, MARKS)
    pieces = F.arrow_udf(cut_out, "array<binary>")
    named = F.arrow_udf(names_of, "array<bigint>")
    rest = F.arrow_udf(without, "n_removed bigint, n_spans bigint, kept binary")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("doc_id", "text", F.md5(F.coalesce("text", F.lit("").cast("binary")))))
    marks = stored(texts.select("doc", marked("text").alias("marks")), "marks").select("doc", F.inline("marks"))
    again = marks.groupBy("gram").agg(F.count("*").alias("times")).filter("times > 1").select("gram")
    found = stored(marks.join(again, "gram"), "repeated-marks")
    contexts = stored(
        found.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start", "end")).alias("at")), "contexts"
    )
    whole = found.join(contexts.filter("n > 1").select("gram", "context"), ["gram", "context"]).filter(f"end - start >= {LENGTH}")
    mixed = contexts.groupBy("gram").agg(F.count("*").alias("different"), F.min("n").alias("least")).filter("different > 1 and least = 1")
    wanted = contexts.join(mixed, "gram").filter(f"at.end - at.start >= {LENGTH}").select("at.*", "gram", "n", "different")
    places = wanted.groupBy("doc").agg(F.collect_list(F.struct("start", "end", "gram", "n", "different")).alias("places"))
    cut = texts.select("doc", "text").dropDuplicates(["doc"]).join(places, "doc")
    edges = stored(
        cut.select("doc", F.explode(F.arrays_zip("places", pieces("text", "places").alias("data"))).alias("x")).select(
            "doc", "x.places.*", F.col("x.data").alias("data")
        ),
        "edges",
    )
    # Whole buckets are put together: many are tiny, and equal strings are repeated wherever they lie.
    heap = F.pmod("gram", F.lit(max(1, edges.count() // CONTEXTS)))
    few = edges.filter(F.col("different") <= hot_contexts).groupBy(heap).applyInPandas(_edges, "doc bigint, a int, b int")
    many = edges.filter(F.col("different") > hot_contexts).select("doc", "start", "n", F.posexplode(named("data")).alias("i", "name"))
    many = many.select("doc", (F.col("start") + F.col("i")).alias("a"), "n", "name")
    place = F.struct("doc", "a")
    twice = many.groupBy("name").agg(F.max("n").alias("most"), F.min(place).alias("x"), F.max(place).alias("y")).filter("most > 1 or x <> y")
    many = many.filter("n = 1").join(twice.select("name"), "name").select("doc", "a", (F.col("a") + LENGTH).alias("b"))
    spans = whole.select("doc", F.col("start").alias("a"), F.col("end").alias("b")).union(few).union(many)
    by_doc = spans.groupBy("doc").agg(F.collect_set(F.struct("a", "b")).alias("spans"))
    out = texts.join(by_doc, "doc", "left").select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_bytes"), rest("text", "spans").alias("r"))
    return out.select("doc_id", "n_bytes", "r.*")


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """Repeated 200-byte strings of the whole table ``documents``: what is removed and what stays."""
    found = repeated_substrings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
