"""Personal data in texts: fixed patterns, and contexts learnt from what they find.

E-mail addresses, IP addresses, card and phone numbers have a form of their own and are the
seeds.  The two words before a seed are a lexical pattern.  Patterns and the identifier-like tokens
that follow them form a graph: a pattern scores by the share of its tokens that are known, a token
by its best pattern, round after round.  Tokens behind patterns of high confidence that no
fixed form covers are reported as well.  All of it is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.storage import stored

# The forms as Java patterns that never go back over what they have passed, so that long runs of
# letters or digits take linear time.  \G: a match may follow the last one without a gap.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTES = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
CONTEXT = r"(\S+\s+\S+)\s+$"
CONTEXT_CHARS = 60
ROUNDS = 3
CONFIDENCE = 0.8
LEAST_SEEDS = 3  # different ones behind a pattern


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(x: Column) -> Column:
    return F.translate(x, " ().+-", "")


def _luhn(number: Column) -> Column:
    """Whether the digits pass the check sum: every second one from the right counts double."""
    digits = F.split(F.reverse(_digits(number)), "")
    doubled = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


VALID = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: x.rlike(BYTES),
    "card": lambda x: F.length(_digits(x)).between(13, 19) & _luhn(x),
    "phone": lambda x: F.length(_digits(x)).between(9, 15),
    "token": lambda x: (F.length(F.regexp_replace(x, "[^0-9@]", "")) >= 5) | x.contains("@"),
}


def _matches(text: Column, kind: str, form: str) -> Column:
    """Array of the valid matches: kind, start and end in characters, value, words before."""

    def located(s: Column) -> Column:
        length = lambda array, n: F.aggregate(F.slice(array, 1, n), F.lit(0), lambda t, x: t + F.length(x))
        good = F.filter(F.transform(s["m"], lambda x, i: F.when(VALID[kind](x), i)), lambda i: i.isNotNull())

        def one(i: Column) -> Column:
            start = length(s["gaps"], i + 1) + length(s["m"], i)
            before = F.regexp_extract(F.substring(F.get(s["gaps"], i), -CONTEXT_CHARS, CONTEXT_CHARS), CONTEXT, 1)
            return F.struct(
                F.lit(kind).alias("kind"),
                start.alias("start"),
                (start + F.length(F.get(s["m"], i))).alias("end"),
                F.get(s["m"], i).alias("value"),
                F.lower(before).alias("before"),
            )

        return F.transform(good, one)

    found = F.struct(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("m"), F.split(text, form, -1).alias("gaps"))
    return _let(found, located)


def private_data(docs: DataFrame) -> DataFrame:
    """Personal data of each document of ``doc_id``, ``text``.

    Columns: ``doc_id``; ``text_hash``, which with the id names a row; ``base``, the spans that
    have one of the fixed forms; ``learnt``, spans found by their context.  A span has ``kind``,
    ``start`` and ``end`` (exclusive, in characters).  Null and empty texts have none.  Repeated
    rows get equal results; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hits = [_matches(F.col("text"), kind, form).alias(kind) for kind, form in {**FORMS, "token": TOKEN}.items()]
    found = stored(
        docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), text.alias("text")).select("key", *hits),
        "private-data",
    )
    base = F.concat(*FORMS)
    inside = lambda t: F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    free = F.filter("token", lambda t: ~inside(t))
    seeds = found.select("key", F.inline(base)).withColumn("seed", F.lit(1.0))
    others = found.select("key", F.inline(free)).withColumn("seed", F.lit(0.0))
    graph = stored(seeds.union(others).filter("before != ''"), "contexts")
    edges = graph.groupBy("before", "value").agg(F.max("seed").alias("seed"), F.max(F.when(F.col("seed") == 1, F.col("kind"))).alias("kind"))
    known = edges.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = known.groupBy("before").agg(
            F.avg("score").alias("confidence"), F.sum("seed").alias("seeds"), F.max("kind").alias("pattern_kind")
        ).filter((F.col("seeds") >= LEAST_SEEDS) & (F.col("confidence") >= CONFIDENCE))
        best = edges.join(patterns, "before").groupBy("value").agg(F.max("confidence").alias("found"))
        known = stored(
            edges.join(best, "value", "left").withColumn("score", F.greatest("seed", F.coalesce("found", F.lit(0.0)))).drop("found"),
            "scores",
        )
    learnt = (
        graph.filter("seed = 0")
        .join(patterns, "before")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct(F.col("pattern_kind").alias("kind"), "start", "end"))).alias("learnt"))
        .withColumnRenamed("key", "k")
    )
    spans = F.transform(base, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    joined = found.join(learnt, found["key"].eqNullSafe(learnt["k"]), "left")
    return joined.select("key.*", spans.alias("base"), F.coalesce("learnt", none).alias("learnt"))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by kind as in ``FORMS``, then by start."""
    def of(kind: str) -> Column:
        places = F.transform(F.filter(spans, _of_kind(kind)), lambda x: F.struct(x["start"].alias("a"), x["end"].alias("b")))
        return F.transform(F.array_sort(places), lambda x: F.concat_ws(":", F.lit(kind), x["a"], x["b"]))

    return F.array_join(F.concat(*[of(k) for k in FORMS]), ",")


def private_spans(spark, data_dir: str) -> DataFrame:
    """Personal data in the whole table ``documents``."""
    found = private_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.size(F.filter("base", _of_kind(k))).cast("long").alias(f"n_{k}") for k in FORMS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "learnt")).alias("spans")
    )


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda x: x["kind"] == kind
