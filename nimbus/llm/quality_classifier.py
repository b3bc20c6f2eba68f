"""Text quality by logistic regression on hashed word n-grams.

Words and runs of other signs are hashed, alone and with the one before, into a
fixed number of buckets; each bucket has a weight. Follow-the-regularised-leader
updates learn the weights from labelled texts one at a time and keep most of them
at zero. A text's score is the logistic function of a sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.text_hashes import mixed, portions, token_hashes

#: Labelled documents that the model is fitted on, at most. Memory on the driver depends on it.
SAMPLE = 6_000
BUCKETS = 1 << 18
#: Learning rate, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
ROUNDS = 4
#: Score from which on a text counts as good.
GOOD_FROM = 0.3

#: Kind of every byte: 0 white space, 1 letters, digits and all of UTF-8's longer characters, 2 other signs.
KINDS = np.array([0 if b in b" \t\n\v\f\r" else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
#: What a word equal to one of the two tokens before it is written as, so that all stuttering looks alike.
DITTO = np.uint64(1)


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each token alone (first row) and with the one before (second), and each text's first place."""
    words, kinds, firsts = token_hashes(texts, KINDS)
    place = np.arange(len(words)) - np.repeat(firsts[:-1], np.diff(firsts))
    back = [np.where(place >= k, np.roll(words, k), np.uint64(0)) for k in (1, 2)]
    words = np.where((kinds == 1) & ((words == back[0]) | (words == back[1])), DITTO, words)
    before = np.where(place >= 1, np.roll(words, 1), np.uint64(0))
    found = np.stack([mixed(words, 2), mixed(words + np.uint64(3) * before, 3)])
    return (found % np.uint64(BUCKETS)).astype(np.int32), firsts


@dataclass
class QualityModel:
    weights: np.ndarray
    level: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        found, firsts = buckets(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[found].sum(axis=0, dtype=np.float64))])
        sizes = np.maximum(1, np.diff(firsts))
        return 1 / (1 + np.exp(-np.clip(self.level + (sums[firsts[1:]] - sums[firsts[:-1]]) / np.sqrt(sizes), -60, 60)))


def fit(found: np.ndarray, firsts: np.ndarray, good: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Learn from texts given by their buckets, in their order, ``rounds`` times over.

    A bucket's value in a text is its count divided by the root of the text's words.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last one is the level

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == BUCKETS, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    texts = []
    for k, label in enumerate(good):
        at, counts = np.unique(found[:, firsts[k]: firsts[k + 1]], return_counts=True)
        texts.append((np.append(at, BUCKETS), np.append(counts / np.sqrt(max(1, firsts[k + 1] - firsts[k])), 1.0), label))
    for _ in range(rounds):
        for at, values, label in texts:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -60, 60))) - label) * values
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    learned = weights(np.arange(BUCKETS + 1))
    return QualityModel(learned[:-1].astype(np.float32), float(learned[-1]))


def train_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, chosen and ordered by a hash of their id.

    ``learn_from`` is a condition on ``doc_id`` for labels that may be used. Labels
    without ``quality`` or ``doc_id`` are left out; of repeated ones the lower counts.
    Without labels every text gets the score 0.5.
    """
    usable = labels.where("doc_id is not null and quality is not null and not isnan(quality)")
    usable = usable.where(learn_from) if learn_from is not None else usable
    chosen = (usable.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(F.col("quality") > 0).alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def hashed(batches):
        for batch in batches:
            for at, texts in portions(batch.column("text")):
                found, firsts = buckets(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, len(texts)) for c in ("doc_id", "good")),
                     *(pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(row)) for row in found)],
                    names=["doc_id", "good", "alone", "pairs"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    table = texts.select("doc_id", "good", "text").mapInArrow(
        hashed, "doc_id long, good boolean, alone array<int>, pairs array<int>").orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    found = [table[c].combine_chunks() for c in ("alone", "pairs")]
    sizes = np.zeros(0, int) if not len(table) else found[0].value_lengths().to_numpy(zero_copy_only=False)
    firsts = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
    return fit(np.stack([x.flatten().to_numpy(zero_copy_only=False) for x in found]), firsts,
               table["good"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 for good) for every whole text.

    A missing text counts as empty. Each row is judged on its own, so repeats,
    missing ids and extra columns change nothing; an empty table gives no rows.
    """
    models = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(models.value.scores(portion) for _, portion in portions(texts))]))

    return docs.select("doc_id", score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))
