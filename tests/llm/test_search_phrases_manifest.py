"""Nearest vectors, phrases and manifests against brute force on small tables with odd rows (all text is made up)."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from retailscope.llm import manifest, nearest, phrases

VECTORS = "vec_id long, embedding array<float>, score string"


def neighbours(vectors, k):
    """Ids and products of the ``k`` best for every query id, smaller ids first among equals."""
    ids, x = np.array(list(vectors)), np.array(list(vectors.values()), np.float32).astype(float)
    out = {}
    for q, v in zip(ids.tolist(), x):
        score = np.where(ids == q, -np.inf, (x * v).sum(axis=1))
        out[q] = [(int(ids[i]), score[i]) for i in np.lexsort((ids, -score))[: min(k, len(ids) - 1)]]
    return out


@pytest.mark.parametrize("rows", [8192, 100])
def test_nearest_vectors(spark, monkeypatch, rows):
    """Vectors of very different lengths; a hundred equal ones; small blocks must give the same."""
    monkeypatch.setattr(nearest, "ROWS", rows)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 24))
    x = centres[rng.integers(0, 20, 1500)] + 0.4 * rng.standard_normal((1500, 24))
    x *= rng.uniform(0.2, 3, (1500, 1))
    x[100:200] = x[99]
    good = {i: v.tolist() for i, v in enumerate(x.astype(np.float32))}
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, []), (9005, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*good.items(), *odd, (7, good[7])]], VECTORS)
    found = nearest.nearest_vectors(table, table.filter("vec_id % 10 = 0 or vec_id > 8999"), 15).orderBy("query_id", "rank").collect()
    want, got = neighbours(good, 15), {}
    for r in found:
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1500, 10)) and all(len(v) == 15 for v in got.values())
    hits = sum(len({i for i, _ in v} & {i for i, _ in want[q]}) for q, v in got.items())
    assert hits >= 0.9 * 15 * len(got)
    # Of equal vectors the smallest ids come first.
    assert [i for i, _ in got[150] if 99 <= i < 200] == [i for i, _ in want[150] if 99 <= i < 200]


def test_few_vectors_find_all(spark):
    table = spark.createDataFrame([(i, [float(i - 3), 1.0], "") for i in range(6)], VECTORS)
    found = nearest.nearest_vectors(table, table, 20).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(q, i) for q, v in neighbours({i: [i - 3, 1] for i in range(6)}, 20).items() for i, _ in v]
    assert nearest.nearest_vectors(table.limit(0), table).count() == 0


def brute_collocations(rows, least):
    counts, total = {}, Counter()
    for lang, text in rows:
        c = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(w)
            c.update(tuple(w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    out = set()
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        for p, a in frequent.items():
            if not longer[p] or 100 * longer[p] < 80 * a:
                score, k = min((2000000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, c[p[:k]], c[p[k:]], total[lang], score))
    return out


def made_up_texts():
    rng = random.Random(4)
    words = ["Red", "deer", "park", "in", "the", "É", "你好", "\x1cx", "a b", "deer's"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".\r"]) for _ in range(60))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("fr", " \t"), ("en", "the red deer " * 3000), rows[0], rows[0]]


@pytest.mark.parametrize("fan_in, shard", [(256, 32 << 20), (8, 2000)])
def test_collocations(spark, monkeypatch, fan_in, shard):
    monkeypatch.setattr(phrases, "FAN_IN", fan_in)
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    rows = made_up_texts()
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    assert {tuple(r) for r in phrases.collocations(table, 12).collect()} == brute_collocations(rows, 12)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_more_text_is_cut_into_more_ranges(spark, monkeypatch):
    rows = made_up_texts()
    table = spark.createDataFrame(rows, "lang string, text string")
    usual = phrases.range_count(table)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 300)
    assert phrases.range_count(table) == -(-sum(len((t or "").encode()) for _, t in rows) // 300) > usual
    assert {tuple(r) for r in phrases.collocations(table, 12).collect()} == brute_collocations(rows, 12)


def test_automata_share_endings():
    counts = {(b"a",): 2, (b"a", b"c", b"d"): 1, (b"b", b"c", b"d"): 1, (b"b", b"c", b"e"): 4}
    automaton = phrases.build(sorted(counts.items()))
    assert dict(phrases.united([automaton])) == counts and len(automaton) == 7  # one less than without sharing
    assert dict(phrases.united([automaton, automaton])) == {p: 2 * n for p, n in counts.items()}
    assert [phrases.weight(automaton, p) for p in [*counts, (b"a", b"c"), (b"x",)]] == [2, 1, 1, 4, 0, 0]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def folded(leaves, i, leaf):
    """Root of the tree of ``leaves`` with another leaf at ``i``, and what lies beside the path to it."""
    nodes, beside = [*leaves[:i], leaf, *leaves[i + 1 :]], ""
    while len(nodes) > 1:
        start = i - i % 3
        beside += "".join(x for j, x in enumerate(nodes[start : start + 3]) if start + j != i)
        nodes, i = [h(*nodes[j : j + 3]) for j in range(0, len(nodes), 3)], i // 3
    return nodes[0], beside


def test_manifest(spark):
    """Groups of one leaf, of a full block and of many blocks; a third of the rows is changed."""
    sizes = {None: 1, "": 4, "é": 9, "b": 2187, "c": 7000}
    rows = [(i, name, h(f"{name}{i}"), h("changed", str(i)) if i % 3 == 0 else None) for name, n in sizes.items() for i in range(n)]
    random.Random(2).shuffle(rows)
    found = manifest.merkle_manifest(spark.createDataFrame(rows, "id long, group string, leaf string, found string")).collect()
    names = [None, "", "b", "c", "é"]
    leaves = {name: [h(f"{name}{i}") for i in range(sizes[name])] for name in names}
    roots = [folded(leaves[name], 0, leaves[name][0])[0] for name in names]
    root = folded(roots, 0, roots[0])[0]
    assert len(found) == len(rows) and {r["root"] for r in found} == {root}
    got = {r["leaf"]: r for r in found}
    for name, i in [(None, 0), ("", 3), ("é", 6), ("b", 2186), ("b", 3), ("c", 6999), ("c", 2187), ("c", 1)]:
        r = got[leaves[name][i]]
        now = h("changed", str(i)) if i % 3 == 0 else r["leaf"]
        subroot, low = folded(leaves[name], i, now)
        top, high = folded(roots, names.index(name), subroot)
        assert (r["id"], r["subroot"], r["proof"], r["folded_root"]) == (i, roots[names.index(name)], h(low + high), top)
        assert r["verified"] == (i % 3 != 0) and (r["version"][-1] == top if i % 3 == 0 else r["version"] is None)


def test_manifest_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, "a", "é\n")], "id long, group string, text string")
    marked = rows.withColumn("leaf", manifest.leaf_digest("id", "text"))
    assert {r["leaf"] for r in marked.collect()} == {h("1:1-"), h("-3:é\n")}
    found = manifest.merkle_manifest(marked.selectExpr("id", "group", "leaf", "string(null) as found", "1 as proof"))
    assert sorted((r["id"] or 0, r["verified"]) for r in found.collect()) == [(0, True), (1, True), (1, True)]
    assert manifest.merkle_manifest(marked.selectExpr("id", "group", "leaf", "leaf as found").limit(0)).count() == 0
