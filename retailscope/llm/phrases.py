"""Frequent phrases whose words occur together more often than apart.

Phrases are counted in weighted automata: from the start state, each word leads to a next state, and
a state's weight is how often the phrase spelled on the way to it occurs.  Every shard of texts adds its
sorted phrases to such an automaton one by one, and equal endings become one state.  The automata
are cut by the first three words of the phrases, so those of one range can be united, their
weights summed, without the rest.  To score a phrase, its parts are looked up in the ranges they belong to.

A phrase cannot be more frequent than any two neighbouring words in it.  A first pass therefore
counts words and pairs by their hashes and leaves a table of bits of fixed size, in which every
frequent one is marked.  Rare ones may be marked by chance: they cost work, not correctness, because
the automata count the words themselves.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.storage import rows_per_batch, stored
from retailscope.session import shuffle_partitions

MOST_WORDS = 4
RANGE_WORDS = 3
SHARD_BYTES = 4 << 20  # of text whose phrases make up one automaton
SLICE_BYTES = 1 << 19  # of text that is cut into words at once
RANGE_BYTES = 16 << 20  # of text for each range of phrases, so that its automaton fits in a task
FAN_IN = 256  # automata united in one task, more than two
FILTER_BITS = 1 << 26
TEXTS = 1000  # handed to Python at once

# What the bytes of a text are: parts of a word (0), blanks between words (1), ends of pieces (2).
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
CODES = np.random.default_rng(90_121).integers(1, 1 << 63, 256, np.uint64)
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``STEP`` and of its inverse."""
    out = np.ones((2, size), np.uint64)
    out[0, 1:], out[1, 1:] = STEP, BACK
    return tuple(np.cumprod(out, axis=1, dtype=np.uint64))


class Shard:
    """The words of some texts: where they are, a number for each, and the piece they lie in."""

    def __init__(self, texts: list[bytes]):
        parts, slices, piece, at, batch, size = [], [], 0, 0, [], 0
        for i, text in enumerate(texts, 1):
            batch.append(text)
            size += len(text) + 1
            if size >= SLICE_BYTES or i == len(texts):
                data = b"\n".join(batch).lower()
                start, end, name, pieces = self._words(np.frombuffer(data, np.uint8))
                parts.append((start + at, end + at, name, pieces + piece))
                piece += int(pieces[-1]) + 1 if len(pieces) else 0
                at, batch, size = at + len(data), [], 0
                slices.append(data)
        self.data = b"".join(slices)
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
        self.start, self.end, self.name, self.piece = (np.concatenate(x) for x in zip(*(parts or [empty])))

    @staticmethod
    def _words(data: np.ndarray) -> tuple[np.ndarray, ...]:
        kind = KIND[data]
        edges = np.flatnonzero(np.diff((kind == 0).view(np.int8), prepend=0, append=0))
        start, end = edges[::2], edges[1::2]
        # Differences of running sums are sums over a word; the factor makes them independent of its place.
        power, back = _powers(1 << len(data).bit_length())
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[data] * power[: len(data)])])
        name = mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))
        return start.astype(np.int32), end.astype(np.int32), name, np.cumsum(kind == 2, dtype=np.int32)[start]

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """A number for the ``n`` words from each place on, and whether they lie in one piece."""
        last = max(0, len(self.name) - n + 1)
        key = self.name[:last]
        for i in range(1, n):
            key = mix(key * np.uint64(STEP) + self.name[i : last + i])
        return key, self.piece[:last] == self.piece[n - 1 : last + n - 1]

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """The different words, and for each word of the texts its place among them."""
        _, first, ids = np.unique(self.name, return_index=True, return_inverse=True)
        return [self.data[a:b] for a, b in zip(self.start[first].tolist(), self.end[first].tolist())], ids


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    """Shards of one language each from batches of ``lang`` and ``text``."""
    waiting: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            # No phrase crosses a line end, so a very long text may be taken line by line.
            waiting.setdefault(lang, []).extend(text.split(b"\n") if len(text) > SLICE_BYTES else [text])
            size[lang] = size.get(lang, 0) + len(text)
            if size[lang] >= SHARD_BYTES:
                size[lang] = 0
                yield lang, Shard(waiting.pop(lang))
    for lang in list(waiting):
        yield lang, Shard(waiting.pop(lang))


def _salted(key: np.ndarray, lang: str) -> np.ndarray:
    return mix(key + np.uint64(int.from_bytes(lang.encode()[-7:].ljust(8, b"\1"), "little")))


def build(phrases: Iterable[tuple[tuple[bytes, ...], int]]) -> list[tuple]:
    """Automaton of phrases with their counts: states of weight and arcs, the start state last.

    Phrases with a common beginning must follow each other, the shorter before the longer.
    """
    states: list[tuple] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[0, []]]
    words: tuple[bytes, ...] = ()

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            weight, arcs = path.pop()
            state = (weight, tuple(arcs))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1].append((words[len(path) - 1], known[state]))

    for phrase, count in phrases:
        shared = 0
        while shared < min(len(words), len(phrase)) and words[shared] == phrase[shared]:
            shared += 1
        close(shared)
        words = phrase
        path += [[0, []] for _ in phrase[shared:]]
        path[-1][0] += count
    close(0)
    states.append((0, tuple(path[0][1])))
    return states


def united(automata: list[list[tuple]], words: tuple[bytes, ...] = (), at: list[tuple[int, int]] | None = None) -> Iterator[tuple]:
    """The phrases of all automata in order, each with the sum of its weights."""
    at = [(i, len(a) - 1) for i, a in enumerate(automata)] if at is None else at
    if count := sum(automata[i][state][0] for i, state in at):
        yield words, count
    arcs: dict[bytes, list[tuple[int, int]]] = {}
    for i, state in at:
        for word, target in automata[i][state][1]:
            arcs.setdefault(word, []).append((i, target))
    for word in sorted(arcs):
        yield from united(automata, (*words, word), arcs[word])


def weight(automaton: list[tuple], phrase: Iterable[bytes]) -> int:
    """How often a phrase occurs: the weight of the state it leads to, zero if it leads nowhere."""
    state = len(automaton) - 1
    for word in phrase:
        state = dict(automaton[state][1]).get(word)
        if state is None:
            return 0
    return automaton[state][0]


def _frequent_bits(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for every word and pair of words that occurs ``least`` times, by its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in _shards(batches):
            pairs, inside = shard.phrases(2)
            for keys in (shard.name, pairs[inside]):
                keys, counts = np.unique(_salted(keys, lang), return_counts=True)
                yield pa.record_batch({"key": keys.view(np.int64), "n": counts.astype(np.int64)})

    counts = texts.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    slot = F.pmod("key", F.lit(FILTER_BITS))
    # At most FILTER_BITS / 64 rows, whatever the size of the texts.
    rows = counts.groupBy(F.shiftright(slot, 6).alias("i")).agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(key, {FILTER_BITS}) & 63 as int)))").alias("bits"))
    with rows_per_batch(texts.sparkSession, TEXTS):
        found = rows.toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["i"].to_numpy()] = found["bits"].to_numpy()
    return bits


def range_count(texts: DataFrame) -> int:
    """Ranges into which the phrases of these texts are cut: more for more text."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_partitions(texts.sparkSession), -(-size // RANGE_BYTES))


def phrase_automata(texts: DataFrame, least: int, ranges: int) -> tuple[DataFrame, DataFrame]:
    """Automata of all phrases of ``lang``, ``text`` that occur ``least`` times, and the number of words per language.

    The first table has ``lang``, ``range`` and ``automaton``, one row a range.
    """
    spark = texts.sparkSession
    bits = spark.sparkContext.broadcast(_frequent_bits(texts, least))

    def frequent(keys: np.ndarray, lang: str) -> np.ndarray:
        slots = _salted(keys, lang).view(np.int64) % FILTER_BITS
        return (bits.value[slots >> 6] >> (slots & 63)) & 1 > 0

    def automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in _shards(batches):
            pairs, inside = shard.phrases(2)
            pairs = frequent(pairs, lang) & inside
            words, ids = shard.vocabulary()
            found = []
            for n in range(1, MOST_WORDS + 1):
                keys, _ = shard.phrases(n)
                # All neighbours in the phrase must be frequent pairs, which also lie in one piece.
                good = frequent(keys, lang) if n == 1 else np.logical_and.reduce([pairs[i : len(keys) + i] for i in range(n - 1)])
                at = np.flatnonzero(good)
                _, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                table = np.full((MOST_WORDS + 2, len(at)), -1)
                table[0], table[-1] = shard.phrases(min(n, RANGE_WORDS))[0][at] % np.uint64(ranges), counts
                for i in range(n):
                    table[i + 1] = ids[at + i]
                found.append(table)
            table = np.concatenate(found, axis=1)
            table = table[:, np.lexsort(table[-2::-1])]
            rows = []
            for a, b in pairwise(np.flatnonzero(np.diff(table[0], prepend=-1, append=-1)).tolist()):
                listed = table[1:, a:b].T.tolist()
                phrases = ((tuple([words[i] for i in row[:-1] if i >= 0]), row[-1]) for row in listed)
                rows.append((int(table[0, a]), pickle.dumps(build(phrases))))
            rows.append((-1, None))
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * len(rows)),
                    "range": pa.array([r for r, _ in rows], pa.int32()),
                    "words": pa.array([0] * (len(rows) - 1) + [len(shard.name)], pa.int64()),
                    "automaton": pa.array([a for _, a in rows], pa.binary()),
                }
            )

    with rows_per_batch(spark, TEXTS):
        table = stored(texts.mapInArrow(automata, "lang string, range int, words bigint, automaton binary"), "shard-automata")
    totals = table.filter("range < 0").groupBy("lang").agg(F.sum("words").alias("n"))

    def unite(floor: int):
        def of(group: pd.DataFrame) -> pd.DataFrame:
            every = united([pickle.loads(a) for a in group["automaton"]])
            return group[["lang", "range"]].head(1).assign(automaton=pickle.dumps(build(x for x in every if x[1] >= floor)))

        return of

    schema, table = "lang string, range int, automaton binary", table.filter("range >= 0").select("lang", "range", "automaton")
    while (most := table.groupBy("lang", "range").count().agg(F.max("count")).first()[0] or 0) > FAN_IN:
        heap = F.pmod(F.xxhash64("automaton"), F.lit(-(-2 * most // FAN_IN)))
        table = stored(table.groupBy("lang", "range", heap).applyInPandas(unite(1), schema), "united-automata")
    return stored(table.groupBy("lang", "range").applyInPandas(unite(least), schema), "phrase-automata"), totals


def collocations(docs: DataFrame, least: int = 30, within: float = 0.8) -> DataFrame:
    """Phrases of 2 to 4 words in ``lang``, ``text`` that occur ``least`` times, with their scores.

    Columns: ``lang``; ``phrase``, its words joined by spaces; ``a``, how often it occurs; ``n``, the words
    of the language.  The phrase is cut in two where the parts ``l`` and ``r`` make the ``score``
    2,000,000 a / (l + r), rounded down, smallest; of equal cuts the first counts.  Phrases are left out if a
    longer one holds them and has at least the share ``within`` of their occurrences.

    A-Z is lower-cased.  Words end at spaces and tabs, phrases also at ``.,;:!?`` and line ends.  Rows
    without language count as ``und``; null and empty texts have no words; repeated rows count each time;
    other columns are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    ranges = range_count(texts)
    automata, totals = phrase_automata(texts, least, ranges)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, automaton in zip(batch["lang"], batch["automaton"]):
                rows = [(lang, b" ".join(p), len(p), c) for p, c in united([pickle.loads(automaton)]) if len(p) > 1]
                yield pd.DataFrame(rows, columns=["lang", "phrase", "size", "a"])

    found = automata.select("lang", "automaton").mapInPandas(listed, "lang string, phrase binary, size int, a bigint")
    found = stored(found.withColumn("phrase", F.col("phrase").cast("string")), "phrases")
    words = F.split("phrase", " ")
    first, rest = F.array_join(F.slice(words, F.lit(1), F.col("k")), " "), F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select("lang", "phrase", "a", "k", first.alias("first"), rest.alias("rest"))
    parts = cuts.select("lang", F.explode(F.array("first", "rest")).alias("part")).distinct()

    @F.pandas_udf("int")
    def range_of(parts: pd.Series) -> pd.Series:
        shard = Shard(list(parts))
        first = np.flatnonzero(np.diff(shard.piece, prepend=-1))
        size = np.minimum(np.diff(first, append=len(shard.piece)), RANGE_WORDS)
        keys = np.zeros(len(first), np.uint64)
        for n in range(1, RANGE_WORDS + 1):
            keys[size == n] = shard.phrases(n)[0][first[size == n]]
        return pd.Series((keys % np.uint64(ranges)).astype("int32"))

    def look_up(parts: pd.DataFrame, automata: pd.DataFrame) -> pd.DataFrame:
        automaton = pickle.loads(automata["automaton"].iloc[0]) if len(automata) else [(0, ())]
        return parts[["lang", "part"]].assign(n=[weight(automaton, p.split(b" ")) for p in parts["part"]])

    parts = parts.select("lang", range_of(F.col("part").cast("binary")).alias("range"), F.col("part").cast("binary").alias("part"))
    counts = parts.groupBy("lang", "range").cogroup(automata.groupBy("lang", "range")).applyInPandas(look_up, "lang string, part binary, n bigint")
    counts = stored(counts.withColumn("part", F.col("part").cast("string")), "part-counts")
    cuts = cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)").alias("score")
    best = cuts.select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut")).groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
    inner = F.explode(F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"))
    holders = found.filter("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(holders, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < round(100 * within) * F.col("a"), F.lit(True)))
    return kept.join(F.broadcast(totals) if totals.count() <= 1000 else totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark, data_dir: str, top: int = 2000) -> DataFrame:
    """The best phrases of each language in the whole table ``documents``."""
    found = collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
