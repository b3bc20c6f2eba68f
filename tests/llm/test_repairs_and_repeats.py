"""Conversation repair, periodic runs and the quality classifier against brute-force versions and held-out labels."""

from __future__ import annotations

import heapq
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nimbus.llm import conversation_repair, periodic_runs, quality_classifier
from nimbus.llm.conversation_repair import cheapest_edits, repair_conversations
from nimbus.llm.periodic_runs import WORDS, collapse_runs, run_digests, runs_of
from nimbus.llm.text_hashes import token_hashes

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits_tried(rows):
    """The cheapest repair, then the smallest word, by trying every edit everywhere."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit
        if not re.match("s?(ua)*u?$", roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, roles + role))


def test_repairs_are_the_cheapest_of_all():
    rnd = random.Random(2)
    for _ in range(300):
        rows = tuple((rnd.choice("suuaa "), rnd.choice(["", "", "", "truncated", "blank"])) for _ in range(rnd.randrange(6)))
        assert cheapest_edits(rows) == all_edits_tried(rows), rows
    assert cheapest_edits((("u", ""), ("a", "")) * 50_000) == (0, "K" * 100_000)


def test_conversation_faults_and_repairs(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there"), (1, 1, "user", "Hello there"), (1, 4, "assistant", "Hi!"),
        (2, None, "user", "  "), (2, 3, "user", "Why?"), (2, 7, None, "Because."),
        (3, 0, "user", None), (None, 0, "user", "A."), (None, 1, "assistant", "B."),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("cost", F.lit("x"))
    ids = spark.createDataFrame([(1,), (1,), (4,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_conversations(df, ids).collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 7, "KKDK", "system:Be kind.\nuser:Hello there\nassistant:Hi!"),
        2: (3, 1, 0, 0, 2, 7, "DKR", "user:Why?\nassistant:Because."),
        3: (0, 1, 0, 0, 0, 4, "D", ""), 4: (0, 0, 0, 0, 0, 0, "", ""),
        None: (0, 0, 0, 0, 0, 0, "KK", "user:A.\nassistant:B."),
    }
    assert repair_conversations(df.limit(0)).count() == 0


def all_periods_tried(words):
    """Every run, found by comparing the words at every distance."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and (start, length) not in found:
                found[start, length] = period
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_those_of_all_periods():
    rnd, total = random.Random(3), 0
    for _ in range(800):
        texts = []
        for _ in range(rnd.randrange(1, 4)):
            n, letters = rnd.randrange(60), "abcde"[:rnd.choice([1, 2, 3, 5])]
            words = [rnd.choice(letters) for _ in range(n)]
            start, period = rnd.randrange(n + 1), rnd.randrange(1, 8)
            texts.append([words[start + (i - start) % period] if i > start + period else w for i, w in enumerate(words)])
        words, _, firsts = token_hashes(pa.array([" ".join(t) for t in texts]), WORDS)
        owners, got = np.repeat(np.arange(len(texts)), np.diff(firsts)), [[] for _ in texts]
        for start, length, period in runs_of(words, owners):
            got[owners[start]].append((start - firsts[owners[start]], length, period))
        assert got == [all_periods_tried(t) for t in texts]
        total += sum(map(len, got))
    assert total > 500


def test_long_repeating_texts():
    for text, run in [("a " * 100_000, (0, 100_000, 1)), ("a b c " * 40_000, (0, 120_000, 3))]:
        words, _, _ = token_hashes(pa.array([text]), WORDS)
        assert runs_of(words, np.zeros(len(words), int)) == [run]


def test_runs_are_collapsed_to_one_period(spark):
    """A no-break space is part of a word."""
    texts = [(1, "so a b a b\ta b a b. End"), (1, "no no no no no no"), (None, None), (4, " "), (5, "x\u00a0y x\u00a0y x\u00a0y x\u00a0y x\u00a0y x\u00a0y z")]
    df = spark.createDataFrame(texts, "doc_id long, text string").withColumn("runs", F.lit(0))
    got = collapse_runs(df)
    assert [(r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()] == [
        (10, [], "so a b a b a b a b. End"), (6, [(0, 6, 1)], "no"), (0, [], ""), (0, [], ""), (7, [(0, 6, 1)], "x\u00a0y z")]
    digests = run_digests(got).collect()
    assert [(r.n_runs, r.length, r.exponent_milli) for r in digests] == [
        (0, None, None), (1, 6, 6000), (0, None, None), (0, None, None), (1, 6, 6000)]
    assert collapse_runs(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def scored(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.train_quality(docs, labels, ~held_out)
    return model, quality_classifier.score_quality(docs.where(held_out), model).join(labels, "doc_id").toPandas()


def test_quality_of_held_out_texts(scored):
    rows = scored[1]
    good, bad = rows[rows.quality == 1].score, rows[rows.quality == 0].score
    assert len(bad) > 80 and np.mean(good.to_numpy()[:, None] > bad.to_numpy()[None, :]) > 0.99
    assert (good >= 0.3).mean() > 0.99 and (bad < 0.3).mean() > 0.9


def test_quality_scores_of_odd_rows(spark, scored):
    texts = spark.createDataFrame([(1, None), (1, ""), (None, "### " * 50_000)], "doc_id long, text string").withColumn("score", F.lit("x"))
    rows = quality_classifier.score_quality(texts, scored[0]).collect()
    assert [r.doc_id for r in rows] == [1, 1, None] and all(0 <= r.score <= 1 for r in rows)
    assert rows[0].score == rows[1].score and rows[2].predicted == 0
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    untaught = quality_classifier.train_quality(texts, labels)
    assert [r.score for r in quality_classifier.score_quality(texts, untaught).collect()] == [0.5] * 3
