"""Training-data operators against brute force on small tables with odd rows (all text is made up)."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from retailscope.llm import bpe, decontamination, embeddings, private_data, sharding, simhash, substrings, toxicity
from retailscope.llm.components import connected_components
from retailscope.llm.token_files import document_lengths

ODD = [(1, None), (2, ""), (3, " \n"), (None, "one two"), (4, "a"), (4, "b"), (5, "same row"), (5, "same row"), (6, "x" * 3000)]
SCHEMA = "doc_id long, text string"


def words(n, seed, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, copies, near copies and a shared passage, with a further column."""
    long = words(400, 1)
    rows = ODD + [(10, long), (11, long), (12, long + " end"), (13, words(60, 2) + " " + words(50, 3)), (14, words(50, 3) + "\n" + words(60, 4))]
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", fingerprint string").repartition(3)


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (9, 8), (5, 5), (7, None)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)}
    assert connected_components(edges.limit(0)).count() == 0


def test_near_duplicates(docs):
    found = simhash.near_duplicates(docs).toPandas()
    prints = np.array([int(x, 16) for x in found["fingerprint"]], np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    label = found["doc_id"].fillna(10**9).to_numpy()
    for _ in range(len(label)):
        label = np.where(close, label[None], 10**9).min(axis=1)
    assert (label == found["component_id"].fillna(10**9)).all()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("hot", [2, 50_000])
def test_repeated_substrings(spark, docs, hot):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()] + [(20, "ab" * 150), (21, "é" * 150)]
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[i : i + 200] for _, b in data for i in range(len(b) - 199))
    want = []
    for i, b in data:
        gone = {k for s in range(len(b) - 199) if seen[b[s : s + 200]] > 1 for k in range(s, s + 200)}
        want.append((i, bytes(x for k, x in enumerate(b) if k not in gone)))
    found = substrings.repeated_substrings(spark.createDataFrame(rows, SCHEMA), hot)
    assert sorted(((r["doc_id"], bytes(r["kept"])) for r in found.collect()), key=str) == sorted(want, key=str)


def test_contamination(spark, docs):
    items = spark.createDataFrame([(1, words(50, 3)), (2, "one two"), (3, None), (4, words(20, 99)), (1, words(50, 3))], "item_id long, text string")
    found = {(r["doc_id"], r["n_words"]): (r["n_hit"], r["item_ids"]) for r in decontamination.contamination(docs, items).collect()}
    assert found[13, 110] == (50, ["1"]) and found[14, 110] == (50, ["1"])
    assert found[None, 2] == (2, ["2"]) and found[10, 400] == (0, [])


def test_toxicity_ranks_held_out_texts():
    rng = random.Random(5)
    make = lambda y: words(30, rng.random()) + (" grubbleworm nastyfoo" if y else "") + " " + words(30, rng.random())
    labels = [int(i % 4 == 0) for i in range(400)]
    model = toxicity.fit([make(y) for y in labels], labels)
    score = lambda t: model.score(model.tag(t)[0])
    assert min(score(make(1)) for _ in range(20)) > 0.3 > max(score(make(0)) for _ in range(20))
    assert 0 <= score(None) < 0.3 and 0 <= score("") < 0.3
    start, end, _ = model.tag("fine Grubbleworm fine")[1][0]
    assert "fine Grubbleworm fine"[start:end] == "Grubbleworm"


def test_shards(spark):
    rows = [(i, str(i) + "y" * (i % 90)) for i in range(3000)] + ODD
    found = sharding.shard(spark.createDataFrame(rows, SCHEMA), 6).toPandas()
    parts = found.groupby("shard")
    sizes = parts["size"].sum()
    assert len(found) == len(rows) and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(p["slot"]) == list(range(len(p))) for _, p in parts)
    assert sharding.shard(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 16))
    vectors = np.concatenate([base, base[:40] + 0.1 * rng.standard_normal((40, 16)), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).toPandas()
    found = found.set_index("vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert found.loc[range(len(rows)), "n_links"].sum() >= 0.95 * want.sum()
    assert (found.loc[[900, 901, 902, 903, 904], "n_links"] == 0).all()


def test_private_data(spark):
    text = "é mail a.b@c.org, call +1 (980) 555-6268 or 4111 1111 1111 1111 at 10.0.0.255 not 10.0.0.256"
    found = private_data.private_data(spark.createDataFrame([(7, text), *ODD], SCHEMA)).collect()
    spans = {s["kind"]: text[s["start"] : s["end"]] for r in found if r["doc_id"] == 7 for s in r["base"]}
    assert spans == {"email": "a.b@c.org", "phone": "+1 (980) 555-6268", "card": "4111 1111 1111 1111", "ip": "10.0.0.255"}
    assert all(not r["base"] and not r["learnt"] for r in found if r["doc_id"] != 7)


def test_context_finds_unknown_identifiers(spark):
    rows = [(i, f"please write to: user{i}@example.org now") for i in range(20)] + [(50, "please write to: @handle77 now")]
    found = {r["doc_id"]: r["learnt"] for r in private_data.private_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[50]] == [("email", 17, 26)]


def test_bpe_equals_the_library():
    encoder = bpe.encoder(bpe.tokenizer_spec())
    rng = random.Random(1)
    texts = [None, "", "<|endoftext|>x", "a" * 500]
    texts += ["".join(rng.choice("abcdethinger' \n0!?.éÉßİΣ你́😀") for _ in range(60)) for _ in range(2000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        want = encoder.library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == want
        assert encoder.decode(ids) == encoder.library.decode(want, skip_special_tokens=False)


def test_token_files(spark, tmp_path):
    np.array([1, 2, 9, 9, 3, 4, 5, 6, 7, 8, 9, 1], "<u2").tofile(tmp_path / "a.bin")
    (tmp_path / "b.bin").touch()
    found = document_lengths(spark, str(tmp_path), 9, block_tokens=3).orderBy("document").collect()
    assert [r["n_tokens"] for r in found] == [2, 0, 6, 1]
    assert not re.search("b.bin", str(found))
