"""Byte-pair encoding of whole documents by guessing first and merging only where needed.

For each distinct word the longest vocabulary entries from left to right are the guess.  A
guess is right exactly if every two neighbouring tokens in it would stay apart, which numpy
checks for all pairs of all new words at once by undoing merges on both sides of the boundary.
Only words that fail are merged step by step.  The vocabulary is a ``tokenizers`` file with
lower-casing, split words, byte-level symbols and an end-of-word suffix, and no decoder.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 400_000
LASTING_WORDS = 150_000  # the first seen, which hold nearly all frequent ones
CHARS_AT_ONCE = 1 << 21  # of texts split before their new words are encoded
SHORT = 64  # symbols of a word that is merged together with others
NEVER = np.int64(1) << 31
# ASCII and Latin letters whose lower case and normal form are single, settled characters.
PLAIN = regex.compile(r"[\t\n\r -~¡-į]*")


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes text with the vocabulary and merges of one tokenizer file."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        self.library = Tokenizer.from_str(spec)
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.tokens = np.array([self.library.id_to_token(i) for i in range(self.library.get_vocab_size())], object)
        self.words = regex.compile(json.loads(spec)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.symbols = _byte_symbols()
        self.vocab = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        n = len(self.tokens)
        left, right = (np.array([self.vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        made = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        self.merges = {(a, b): (r, t) for r, (a, b, t) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        self.rank = np.full(n, -1, np.int64)
        self.first, self.last = np.arange(n), np.arange(n)
        self.rank[made], self.first[made], self.last[made] = np.arange(len(pairs)), left, right
        self.made = made
        order = np.argsort(left * n + right)
        self.pair_keys, self.pair_ranks = (left * n + right)[order], order
        # Entries that merging never produces, not even from their own text, are no guesses.
        apart = self.stay_apart(left, right, 2 * np.arange(len(pairs), dtype=np.int64))
        reachable = np.ones(n, bool)
        for a, b, t, ok in zip(left.tolist(), right.tolist(), made.tolist(), apart.tolist()):
            reachable[t] = ok and reachable[a] and reachable[b]
        self.guesses = {t: i for t, i in self.vocab.items() if reachable[i]}
        self.longest: dict[str, int] = {}  # guess that starts with these four characters
        for g in self.guesses:
            self.longest[g[:4]] = max(len(g), self.longest.get(g[:4], 0))
        self.cache = {s: np.array([i], "<i4").tobytes() for s, i in self.special.items()}

    def stay_apart(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves a boundary between each pair of tokens.

        The tokens at the boundary are taken apart again, the one merged last first.  A merge
        across the boundary happens if it ranks before the merge that next used up either side;
        of equal merges the leftmost goes first, hence the odd limits on the right.
        """
        left, right = left.copy(), right.copy()
        limit = np.full(len(left), NEVER) if limit is None else limit.copy()
        ok, open_ = np.ones(len(left), bool), np.arange(len(left))
        while len(open_):
            a, b = left[open_], right[open_]
            key = a * len(self.tokens) + b
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[at] == key) & (2 * self.pair_ranks[at] < limit[open_])
            ok[open_[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            by_left = ra > rb
            limit[open_] = np.where(by_left, 2 * ra, 2 * rb + 1)
            left[open_], right[open_] = np.where(by_left, self.last[a], a), np.where(by_left, b, self.first[b])
            open_ = open_[~crossed & (np.maximum(ra, rb) >= 0)]
        return ok

    def guess(self, words: list[str]) -> tuple[list[int], list[int]]:
        """The longest known pieces of each word from left to right, and how many it has.

        A word with an unknown symbol has none.
        """
        out: list[int] = []
        sizes: list[int] = []
        known, longest, suffix = self.guesses.get, self.longest.get, self.suffix
        for word in words:
            start, i, last = len(out), 0, len(word) - 1
            word += suffix
            n = len(word)
            while i < n:
                j = i + longest(word[i : i + 4], 3)
                if j > n:
                    j = n
                # The last symbol and the suffix are one: no piece ends between them.
                while (t := known(word[i:j])) is None or last < j < n:
                    j -= 1
                    if j <= i:
                        break
                if t is None or j <= i:
                    del out[start:]
                    break
                out.append(t)
                i = j
            sizes.append(len(out) - start)
        return out, sizes

    def letters(self, word: str) -> list[int]:
        ids = [self.vocab.get(c) for c in word[:-1]] + [self.vocab.get(word[-1] + self.suffix)]
        return [i for i in ids if i is not None]

    def merge_short(self, words: list[list[int]]) -> list[np.ndarray]:
        """:meth:`merge` for many words: each turn merges the best pair of every word."""
        ids = np.array([i for w in words for i in w], np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        while len(ids):
            key = np.append(ids[:-1] * len(self.tokens) + ids[1:], -1)
            key[:-1][owner[1:] != owner[:-1]] = -1
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            place = np.where(self.pair_keys[at] == key, self.pair_ranks[at] * len(ids) + np.arange(len(ids)), NEVER * NEVER)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(place, starts)
            ended = best == NEVER * NEVER
            ends = np.append(starts[1:], len(ids))
            for w, a, b in zip(owner[starts[ended]].tolist(), starts[ended].tolist(), ends[ended].tolist()):
                done[w] = ids[a:b]
            best = best[~ended]
            ids = ids.copy()
            ids[best % len(ids)] = self.made[best // len(ids)]
            keep = np.repeat(~ended, ends - starts)
            keep[best % len(ids) + 1] = False
            ids, owner = ids[keep], owner[keep]
        return done

    def merge(self, ids: list[int]) -> list[int]:
        """Exact encoding: the lowest-ranked pair merges first, of equal ones the leftmost."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*self.merges[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heap = [(r, i, t, p) for r, t, i, p in heap]
        heapq.heapify(heap)
        while heap:
            _, i, t, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = t, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] < len(ids) and (p := (ids[x], ids[after[x]])) in self.merges:
                    heapq.heappush(heap, (self.merges[p][0], x, self.merges[p][1], p))
        return [i for i in ids if i >= 0]

    def learn(self, words: list[str]) -> list[bytes]:
        """Token ids of new words, given as byte symbols."""
        guesses, counts = self.guess(words)
        flat, sizes = np.array(guesses, np.int64), np.array(counts, np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = sizes == 0
        failed[owner[inner[~self.stay_apart(flat[inner], flat[inner + 1])]]] = True
        wrong = np.flatnonzero(failed).tolist()
        letters = {i: self.letters(words[i]) for i in wrong}
        short = [i for i in wrong if len(letters[i]) <= SHORT]
        exact = dict(zip(short, self.merge_short([letters[i] for i in short])))
        ends = np.cumsum(4 * sizes).tolist()
        data = flat.astype("<i4").tobytes()
        out = [data[a:b] for a, b in zip([0, *ends], ends)]
        for i in wrong:
            out[i] = np.array(exact[i] if i in exact else self.merge(letters[i]), "<i4").tobytes()
        return out

    def split(self, text: str) -> list[str]:
        """Words of a text without special tokens; other than plain ones as byte symbols."""
        if PLAIN.fullmatch(text):
            return self.words.findall(text.lower())
        text = self.library.normalizer.normalize_str(text)
        return ["\0" + w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def as_symbols(self, word: str) -> str:
        if word[0] == "\0":
            return word[1:]
        return word if word.isascii() else "".join([self.symbols[b] for b in word.encode()])

    def pieces(self, text: str | None) -> list[str]:
        """Words and special tokens of a text."""
        if not self.specials or "<" not in (text or ""):
            return self.split(text or "")
        parts = self.specials.split(text)
        return [w for p in parts for w in ([p] if p in self.special else self.split(p))]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null or empty text has none."""
        out: list[np.ndarray] = []
        while len(out) < len(texts):
            split, size = [], 0
            for text in texts[len(out) :]:
                split.append(self.pieces(text))
                size += len(text or "")
                if size > CHARS_AT_ONCE:
                    break
            if len(self.cache) > CACHED_WORDS:
                self.cache = dict(islice(self.cache.items(), LASTING_WORDS))
            known = self.cache
            if new := list({w for words in split for w in words if w not in known}):
                known.update(zip(new, self.learn([self.as_symbols(w) for w in new])))
            out += [np.frombuffer(b"".join([known[w] for w in words]), "<i4") for words in split]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Vocabulary entries joined by spaces: the file names no decoder."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def tokenizer_spec(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the 49k word vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode(spark: SparkSession, text: Column, spec: str) -> Column:
    """Array of token ids of a string column, as the tokenizer without added special tokens."""
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        ids = encoder(shared.value).encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, "<i4")]).astype("<i4")))

    return of(text)


def decode(spark: SparkSession, ids: Column, spec: str) -> Column:
    """Text of a column of token id arrays; special tokens stay."""
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("string")
    def of(arrays: pa.Array) -> pa.Array:
        model, flat = encoder(shared.value), arrays.values.to_numpy()
        ends = arrays.offsets.to_numpy()
        return pa.array([model.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return of(ids)


def encode_documents(
    docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row; nulls and empty texts give no ids and "".

    Repeated rows are encoded like others; other columns are not read.
    """
    spark = docs.sparkSession
    ids = docs.select(F.col(id_col).alias("doc_id"), encode(spark, F.col(text_col), spec).alias("ids"))
    return ids.withColumn("decoded", decode(spark, F.col("ids"), spec))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Length and digests of the token ids and of the decoded text of all ``documents``."""
    found = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_spec(tokenizer))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
