"""Toxic spans and document scores from a linear-chain conditional random field.

Documents carry labels, words do not.  Training therefore first labels words: a word of a toxic
document is toxic if it, or the stem it starts with, occurs almost only in toxic documents.  How
strong that evidence is puts every word into one of a few levels, the inputs of the chain.  The
chain learns how levels and neighbouring labels go together; its forward-backward marginals give
each word's probability, and a logistic curve turns their sum and maximum into a document score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(4, 10)  # lengths of word starts that are looked at besides the word
EVIDENCE = (1.5, 2.5, 3.5, 4.5)  # log odds at which levels 1, 2, ... start; level 0 is neutral
LEAST_DOCUMENTS = 5  # toxic training documents in which a stem must occur,
LEAST_SHARE = 0.01  # and the least share of them
SEQUENCES = 4_000  # for training the chain
WINDOW = 32  # words of a training sequence
FAR = 64  # neutral words in a row after which the chain has forgotten what came before


def stems(word: str) -> Iterable[str]:
    """The word itself, marked as complete, and its starts."""
    yield word + "."
    for n in STEMS:
        if len(word) < n:
            return
        yield word[:n]


@dataclass
class ToxicityModel:
    levels: dict[str, int]  # of stems that speak for toxicity
    emission: np.ndarray  # (level, label) weights
    transition: np.ndarray  # (label, next label) weights
    curve: np.ndarray = field(default_factory=lambda: np.zeros(4))  # bias and slopes of the score

    @cached_property
    def roots(self) -> set[str]:
        """First letters of the stems; a word that starts otherwise is neutral."""
        return {s.removesuffix(".")[: STEMS[0]] for s in self.levels}

    def suspicious(self, words: list[str]) -> dict[str, int]:
        """Levels of those lower-case words that are not neutral."""
        roots, n = self.roots, STEMS[0]
        found = {w: max(self.levels.get(s, 0) for s in stems(w)) for w in set(words) if w[:n] in roots}
        return {w: x for w, x in found.items() if x}

    @cached_property
    def neutral(self) -> np.ndarray:
        """Scaled products of 0, 1, 2, ... steps over neutral words."""
        step = np.exp(self.transition + self.emission[0])
        out = [np.eye(2)]
        for _ in range(FAR):
            out.append(out[-1] @ step)
            out[-1] /= out[-1].max()
        return np.array(out)

    def marginals(self, places: list[int], levels: list[int], length: int) -> np.ndarray:
        """Probability that the words at ``places`` are toxic; all others are neutral.

        Exact forward-backward over the whole text: runs of neutral words are one product.
        """
        step, emit, run = np.exp(self.transition), np.exp(self.emission), self.neutral
        forward, before, ahead = [], np.ones(2), -1
        for at, level in zip(places, levels):
            before = before @ run[min(at - ahead - 1, FAR)] @ step * emit[level]
            before /= before.sum()
            forward.append(before)
            ahead = at
        backward, after, behind = [], np.ones(2), length
        for at, level in zip(reversed(places), reversed(levels)):
            after = run[min(behind - at - 1, FAR)] @ after
            after /= after.sum()
            backward.append(after)
            after = step @ (emit[level] * after)
            behind = at
        both = np.array(forward) * np.array(backward[::-1])
        return both[:, 1] / both.sum(axis=1)

    def tag(self, text: str | None) -> tuple[np.ndarray, list[tuple[int, int, float]]]:
        """What the score is made of, and (start, end, probability) of the suspicious words."""
        words = WORD.findall((text or "").lower())
        levels = self.suspicious(words)
        if not levels:
            return np.array([1.0, 0, 0, 0]), []
        if len(lower := text.lower()) != len(text):  # a few capitals have two small letters
            words = [w.lower() for w in WORD.findall(text)]
        else:
            text = lower
        places = [i for i, w in enumerate(words) if w in levels]
        if not places:
            return np.array([1.0, 0, 0, 0]), []
        p = self.marginals(places, [levels[words[i]] for i in places], len(words))
        spans, wanted = [], dict(zip(places, p.tolist()))
        for i, m in enumerate(WORD.finditer(text)):
            if i in wanted:
                spans.append((m.start(), m.end(), wanted[i]))
        return np.array([1.0, p.max(), math.log1p(p.sum()), p.sum() / math.sqrt(len(words))]), spans

    def score(self, inputs: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(inputs @ self.curve, -30, 30))))


def word_levels(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """Levels of stems by how much more often they occur in toxic than in other documents."""
    seen, clean = Counter(), Counter()
    for text, y in zip(texts, toxic):
        words = set(WORD.findall(text.lower()))
        if y:
            seen.update({s for w in words for s in stems(w)})
        else:
            clean.update(words)
    often = {s for s, k in seen.items() if k >= max(LEAST_DOCUMENTS, LEAST_SHARE * toxic.sum())}
    other = Counter()
    for w, k in clean.items():
        for s in stems(w):
            if s in often:
                other[s] += k
    n = np.bincount(toxic, minlength=2) + 1.0
    out = {}
    for s in often:
        odds = math.log((seen[s] + 0.1) / n[1]) - math.log((other[s] + 0.5) / n[0])
        if level := sum(odds >= e for e in EVIDENCE):
            out[s] = level
    return out


def fit_chain(levels: np.ndarray, labels: np.ndarray, turns: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Emission and transition weights by gradient ascent on the likelihood of whole sequences."""
    emission, transition = np.zeros((len(EVIDENCE) + 1, 2)), np.zeros((2, 2))
    n, width = levels.shape
    kinds = np.eye(len(emission))[levels]
    truth = np.eye(2)[labels]
    want_e = np.einsum("ntk,nty->ky", kinds, truth)
    want_t = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    moment, square = np.zeros(14), np.zeros(14)
    for turn in range(1, turns + 1):
        emit, step = np.exp(emission)[levels], np.exp(transition)
        forward, backward = np.empty((n, width, 2)), np.ones((n, width, 2))
        forward[:, 0] = emit[:, 0]
        for t in range(width):
            if t:
                forward[:, t] = forward[:, t - 1] @ step * emit[:, t]
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        for t in range(width - 2, -1, -1):
            backward[:, t] = (emit[:, t + 1] * backward[:, t + 1]) @ step.T
            backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
        node = forward * backward
        node /= node.sum(axis=2, keepdims=True)
        edge = forward[:, :-1, :, None] * step * (emit * backward)[:, 1:, None, :]
        edge /= edge.sum(axis=(2, 3), keepdims=True)
        gain = np.r_[(want_e - np.einsum("ntk,nty->ky", kinds, node)).ravel(), (want_t - edge.sum(axis=(0, 1))).ravel()] / n
        gain -= 0.001 * np.r_[emission.ravel(), transition.ravel()]
        moment, square = 0.9 * moment + 0.1 * gain, 0.99 * square + 0.01 * gain**2
        move = 0.1 * (moment / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        emission, transition = emission + move[:10].reshape(5, 2), transition + move[10:].reshape(2, 2)
    return emission, transition


def fit(texts: list[str | None], toxic: Iterable[int]) -> ToxicityModel:
    """Train on documents and their labels (1: toxic).

    Half of the documents give the words' levels, the other half the score's curve, so that the
    curve sees evidence as weak as it is on new documents.  Without both labels every score is
    the share of toxic ones, and close to 0 without any labels.
    """
    texts, toxic = [t or "" for t in texts], np.array(list(toxic), np.int64)
    half = np.empty(len(toxic), np.int64)  # of each label's documents
    for y in (0, 1):
        half[toxic == y] = np.arange((toxic == y).sum()) % 2
    one, two = ([t for t, h in zip(texts, half) if h == x] for x in (0, 1))
    model = ToxicityModel(word_levels(one, toxic[half == 0]), np.zeros((5, 2)), np.zeros((2, 2)))
    rows, labels = [], []
    for text, y in zip(texts, toxic):
        words = WORD.findall(text.lower())
        known = model.suspicious(words)
        levels = [known.get(w, 0) for w in words]
        for i in range(0, len(levels) - WINDOW + 1, WINDOW):
            # Sequences without any evidence all look alike: a few of them are enough.
            if any(part := levels[i : i + WINDOW]) or i == 0:
                rows.append(part)
                labels.append([int(y and x >= 3) for x in part])
    if rows:
        model.emission, model.transition = fit_chain(np.array(rows[:SEQUENCES]), np.array(labels[:SEQUENCES]))
    x = np.array([model.tag(t)[0] for t in two]).reshape(-1, 4)
    y = toxic[half == 1]
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.01
    model.curve[0] = math.log(rate / (1 - rate))
    for _ in range(50 if len(set(y.tolist())) == 2 else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ model.curve, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * model.curve
        move = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(4), slope)
        # Labels that the inputs separate fully would else make a step overshoot.
        model.curve = model.curve + move / max(1.0, np.abs(move).max())
    # The words' levels for use come from all documents.
    return ToxicityModel(word_levels(texts, toxic), model.emission, model.transition, model.curve)


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 8_000, most_chars: int = 20_000) -> ToxicityModel:
    """Fit on at most ``most_documents`` labelled documents of at most ``most_chars`` characters.

    Which ones is decided by a hash of the id.  ``docs`` has ``doc_id`` and ``text``, ``labels``
    has ``doc_id`` and ``toxic``; rows without an id, a text or a label are not learnt from.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    rows = (
        docs.select("doc_id", "text")
        .filter(F.length("text") <= most_chars)
        .join(F.broadcast(chosen), "doc_id")  # at most most_documents rows
        .select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id", "text").alias("order"))
        .orderBy("order")
        .limit(most_documents)
        .toPandas()
    )
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``spans`` (start, end, probability) of a string column.

    Null, empty and other texts without suspicious words have the score of harmless documents.
    """
    parts = (model.levels, model.emission, model.transition, model.curve)
    shared = spark.sparkContext.broadcast(parts)

    @F.pandas_udf("score double, spans array<struct<start:int,end:int,probability:double>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        model = ToxicityModel(*shared.value)
        found = [model.tag(t) for t in texts]
        spans = [[{"start": a, "end": b, "probability": p} for a, b, p in s] for _, s in found]
        return pd.DataFrame({"score": [model.score(x) for x, _ in found], "spans": spans})

    return of(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of ids that is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model from the tables ``documents`` and ``labels``, without the held-out quarter."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return train(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score, decision and offending words of all ``documents``."""
    model = train_on_tables(spark, data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", toxicity(spark, F.col("text"), model).alias("t"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "t.score",
        (F.col("t.score") >= threshold).cast("int").alias("predicted"),
        "t.spans",
    )
