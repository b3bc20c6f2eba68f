"""The language model and the toxicity grades: exact parts, held-out quality, odd rows."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nimbus.llm import lattice_lm, toxicity

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_segmentations(lattice, word):
    """Probability of a word by trying every way to cut it."""

    def rest(text):
        if not text:
            return 1.0
        total = sum(math.exp(lattice.rest[text[:i]]) * rest(text[i:]) for i in range(1, len(text) + 1)
                    if text[:i] in lattice.rest)
        if text[0] not in lattice.rest:
            total += math.exp(sum(lattice.bytes[b] for b in text[0].encode())) * rest(text[1:])
        return total

    text = "▁" + word
    starts = sum(math.exp(lattice.first[text[:i]]) * rest(text[i:]) for i in range(1, len(text) + 1)
                 if text[:i] in lattice.first)
    return math.log(starts) + lattice.stop


@pytest.fixture(scope="module")
def lattice():
    rng = np.random.default_rng(0)
    with open(PIECES, "rb") as file:
        return lattice_lm.PieceLattice(file.read(), *rng.integers(0, 99, (2, 32_000)).astype(float), 5000)


def test_lattice_adds_up_all_segmentations(lattice):
    for word in ["a", "the", "then", "thenation", "thenatural", "x☃y", "日本", "a▁b", "zzzz"]:
        assert lattice.log_probability(word) == pytest.approx(all_segmentations(lattice, word))


def test_base_scores_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT", 5)  # most words take the way through the join
    texts = ["the cat The dog", None, "", "a\tb\nc", "new word ÀB àb", "the " * 3000, "y" * 200, "the cat The dog"]
    rows = [(i, texts[i % len(texts)], 0.0) for i in range(40)] + [(None, "the end", 0.0), (7, "the again", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    split = [(i, [*(t or "").encode().lower().split(), None], i is not None and zlib.crc32(str(i).encode()) % 7 == 2)
             for i, t, _ in rows]
    counts = Counter(w for _, words, held in split if not held for w in words)
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(i), held, len(words), sum(counts[w] > 0 for w in words), n,
                   round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), 5)) for i, words, held in split)
    got = lattice_lm.score_documents(docs, PIECES).collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:5], round(r.base_score, 5)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert lattice_lm.score_documents(docs.limit(0), PIECES).count() == 0


def test_shuffled_letters_are_less_likely(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    odd = docs.where(lattice_lm.held_out(F.col("doc_id"))).select(
        (F.col("doc_id")).alias("doc_id"), F.reverse("text").alias("text"))
    both = docs.withColumn("backwards", F.lit(False)).unionByName(odd.withColumn("backwards", F.lit(True)))
    scored = lattice_lm.score_documents(both.drop("backwards"), PIECES).where("held_out and n_tokens > 20")
    pairs = scored.groupBy("doc_id").agg(F.min("score").alias("low"), F.max("score").alias("high")).where("low < high")
    assert pairs.count() > 100


def test_toxicity_on_held_out_labels(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    seen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    model = toxicity.train_severity(docs, labels.where(seen))
    graded = toxicity.grade_documents(docs, model).join(labels.where(~seen).withColumnRenamed("toxic", "label"), "doc_id")
    rows = graded.where("quality = 1").select("toxic", "label", "severity").toPandas()
    clean, bad = rows[rows.label == 0], rows[rows.label == 1]
    assert not clean.toxic.any()
    # Half of these few labels leave some words of the rarest kind unseen.
    assert bad.toxic.mean() > 0.7 and bad.severity.mean() > clean.severity.mean() + 1


def test_toxicity_of_odd_rows(spark):
    # Made-up labelled texts; "zzbad" stands for an insult.
    rows = [(i, f"word{i % 9} and more" + (f" zzbad a{i} yybad b{i}" if i % 5 == 0 else ""), "x") for i in range(200)]
    docs = spark.createDataFrame([*rows, (None, "ZZBAD, yybad!", "x"), (500, None, "x"), (500, None, "x"),
                                  (501, "word " * 50_000, "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, float(i % 5 == 0)) for i in range(200)] + [(3, None), (None, 1.0), (0, 1.0)],
                                   "doc_id long, toxic double")
    model = toxicity.train_severity(docs, labels)
    graded = toxicity.grade_documents(docs, model)
    assert {(r.doc_id, r.toxic) for r in graded.where("doc_id is null or doc_id >= 500").collect()} == {
        (None, True), (500, False), (501, False)}
    assert graded.count() == docs.count()
    civil = toxicity.civil_documents(docs, model)
    assert civil.columns == docs.columns and civil.count() == 163
    assert toxicity.grade_documents(docs.limit(0), model).count() == 0
    untrained = toxicity.train_severity(docs, labels.limit(0))
    assert toxicity.grade_documents(docs, untrained).where("toxic").count() == 0


def test_thresholds_ascend_and_fit():
    rng = np.random.default_rng(0)
    x = (rng.random((4000, 3)) < 0.5).astype(float)
    noise = rng.logistic(size=4000)
    grades = ((x @ [2.0, 1.0, 0.0] + noise)[:, None] > np.array([0.5, 1.5, 3.0])[None, :]).sum(axis=1)
    weights, thresholds = toxicity.fit_ordinal(x, grades, 3)
    assert np.allclose(weights, [2.0, 1.0, 0.0], atol=0.25)
    assert np.allclose(thresholds, [0.5, 1.5, 3.0], atol=0.25)
