"""Near duplicates, top-k search, components and sharding against brute force."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from pyspark.sql import functions as F

from nimbus.llm import near_duplicates, top_k, virtual_slots
from nimbus.llm.components import components
from nimbus.llm.storage import new_folder


def shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {text}


def roots(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def made_up_corpus(seed=0):
    """Texts with exact copies, a large group of near copies, chains, and a passage shared by many."""
    rng = np.random.default_rng(seed)

    def words(n):
        return [f"w{i}" for i in rng.integers(0, 5000, n)]

    texts = [" ".join(words(int(rng.integers(1, 200)))) for _ in range(150)]
    texts += texts[:20] + ["", "", "...", "one two", "one two", "One, two!"]
    base, shared = words(120), words(60)
    for _ in range(150):
        copy = list(base)
        for i in rng.integers(0, 120, int(rng.integers(0, 8))):
            copy[i] = "new" + str(rng.integers(0, 10 ** 6))
        texts.append(" ".join(copy))
    texts += [" ".join(shared + words(40)) for _ in range(80)]
    chain = words(200)
    for i in range(12):
        chain = chain[8:] + words(8)
        texts.append(" ".join(chain))
    return texts


def test_classes_equal_brute_force(spark):
    texts = made_up_corpus()
    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want = roots(pairs, range(len(texts)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == want
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    test_classes_equal_brute_force(spark)


def test_a_passage_repeated_often_hides_no_link(spark):
    """Made-up pairs: a text, and its copy with one more line that stands there 300 times."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(0, 60, 2):
        words = [f"w{n}" for n in rng.integers(0, 10 ** 6, 225)]
        rows += [(i, " ".join(words[:200])), (i + 1, " ".join(words[:200] + words[200:] * 300))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(60)}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1, 1), (2, 1, 1), (None, 4, 4), (4, 4, 4), (4, 4, 4), (None, None, None)], key=str)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates.one_of_each(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, rows without an id, and an id that a unique text shares with a copy."""
    rows = [(1, None), (2, ""), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "alone here"), (4, "another text"),
            (None, "alone here")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text or "" for r in kept) == ["", "a b c d e f", "alone here", "another text"]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 1 << 43, 300).astype(np.uint64)
    x, y = np.zeros(300), np.zeros(300)
    x[:220], y[60:] = rng.integers(1, 5, 220), rng.integers(1, 5, 240)
    both = (x > 0) & (y > 0)
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(both))
    found = near_duplicates.signatures(np.concatenate([ids[x > 0], ids[y > 0]]), np.concatenate([x[x > 0], y[y > 0]]),
                                       np.repeat([0, 1], [220, 240]), 2, 2000)
    assert abs((found[0] == found[1]).mean() - exact) < 0.05


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long").where("a <> b")).collect()}
    assert got == roots(edges, {n for e in edges for n in e})


@pytest.mark.parametrize("blocks", [(16_384, 8_192), (40, 3)])
def test_top_k_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(top_k, "CANDIDATES_A_BLOCK", blocks[0])
    monkeypatch.setattr(top_k, "QUERIES_A_BLOCK", blocks[1])
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=48).round(1 if i % 2 else 3).tolist() for i in range(300)}
    vectors |= {301: vectors[3], 302: vectors[3]}  # equal vectors: ties
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 48), (403, [float("inf")] + [0.0] * 47),
           (None, [1.0] * 48), (3, vectors[3])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    scaled = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = set()
    for q in (i for i in scaled if i % 20 == 0):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:20]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = top_k.top_k(top_k.scaled_vectors(df), F.col("vec_id") % 20 == 0, 20).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert top_k.top_k(top_k.scaled_vectors(df.limit(0)), F.col("vec_id") % 20 == 0, 20).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "é" * int(n)) for i, n in enumerate(np.random.default_rng(0).integers(0, 400, 20_000))]
    rows += [(None, None), (5, "again"), (5, "again")]
    folder = new_folder(spark, "slot-map")
    got = virtual_slots.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8, folder).toPandas()
    assert len(got) == len(rows)
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.sum() == sum(2 * len(t or "") + 1 if not t or t[0] == "é" else len(t) + 1 for _, t in rows)
    assert sizes.max() - sizes.min() < 0.001 * sizes.mean()
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert virtual_slots.load_map(spark, folder, 1) == virtual_slots.even_map(8)
    mapping = virtual_slots.load_map(spark, folder, 2)
    assert dict(zip(got["virtual_slot"], got["shard"])) == mapping


def test_a_grown_table_edits_the_stored_map(spark):
    folder = new_folder(spark, "slot-map")

    def shards(n, count):
        docs = spark.range(n).selectExpr("id as doc_id", "repeat('x', cast(id % 97 as int)) as text")
        found = virtual_slots.shard_documents(docs, count, folder)
        assert found.where("text_crc32 <> crc32(encode(repeat('x', cast(doc_id % 97 as int)), 'UTF-8'))").count() == 0
        return found.toPandas().set_index("doc_id")

    before, after, more = shards(20_000, 8), shards(22_000, 8), shards(22_000, 9)
    assert virtual_slots.newest_version(spark, folder) == 4
    assert (before["shard"] != after["shard"].loc[before.index]).mean() < 0.05
    assert (after["shard"] != more["shard"]).mean() < 0.15
    for found in (after, more):
        sizes = found.groupby("shard")["size"].sum()
        assert sizes.max() - sizes.min() < 0.001 * sizes.mean()


def test_rebalancing_moves_few_slots():
    rng = np.random.default_rng(0)
    sizes = {i: int(n) for i, n in enumerate(rng.integers(1, 1000, 4096))}
    before = virtual_slots.rebalance_slots(virtual_slots.even_map(8), sizes, 8)
    after = virtual_slots.rebalance_slots(before, sizes, 9)
    loads = defaultdict(int)
    for slot, shard in after.items():
        loads[shard] += sizes[slot]
    assert len(loads) == 9 and max(loads.values()) - min(loads.values()) < 0.01 * sum(sizes.values()) / 9
    moved = sum(before[s] != after[s] for s in sizes)
    assert moved < 1.3 * len(sizes) / 9
