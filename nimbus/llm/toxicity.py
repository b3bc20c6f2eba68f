"""Toxicity as a severity grade, by cumulative-link ordinal regression.

The model has one weight per word and one threshold per grade: the chance that a
text is above a grade is the logistic function of the weights of its words minus
that grade's threshold. The weights are the same for all thresholds. The sum of
the chances is the expected severity.

Labels say only whether a text is toxic. How severe it is follows from how much
of the vocabulary that sets toxic texts apart it uses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.text_hashes import portions, word_hashes

#: Labelled documents that the model is fitted on, at most. Memory on the driver depends on it.
SAMPLE = 6_000
GRADES = 3


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words of each text, of the words after them, and the text they are from."""
    words, firsts = word_hashes(texts)
    after = np.append(words, np.uint64(0))[1:]
    after[firsts[1:][firsts[1:] > 0] - 1] = 0
    owners = np.repeat(np.arange(len(texts)), np.diff(firsts))
    order = np.lexsort((words, owners))
    words, after, owners = words[order], after[order], owners[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (owners[1:] != owners[:-1])
    return words[new], after[new], owners[new]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def chances(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each text, the chance to be above each grade."""
    return sigmoid(score[:, None] - thresholds[None, :])


def fit_ordinal(features: np.ndarray, grades: np.ndarray, n_grades: int,
                ridge: float = 0.01, rounds: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the likelihood of ``grades`` (0 to n_grades).

    Gradient ascent with a step size for each parameter. Thresholds are kept in
    order by fitting the distances between them.
    """
    n, width = features.shape
    state = np.zeros(width + n_grades)
    state[width] = 2.0
    slope, power = np.zeros_like(state), np.zeros_like(state)
    rows = np.arange(n)
    for step in range(1, rounds + 1):
        weights, free = state[:width], state[width:]
        thresholds = free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])
        above = np.hstack([np.ones((n, 1)), chances(features @ weights, thresholds), np.zeros((n, 1))])
        upper, lower = above[rows, grades], above[rows, grades + 1]
        share = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = upper * (1 - upper) / share, lower * (1 - lower) / share
        to_weights = features.T @ (by_upper - by_lower) / n - ridge * weights / max(n, 1) * 10
        to_thresholds = (np.bincount(grades, by_lower, n_grades + 1)[:n_grades]
                         - np.bincount(grades, by_upper, n_grades + 1)[1:]) / n
        later = np.cumsum(to_thresholds[::-1])[::-1]
        gradient = np.concatenate([to_weights, [later[0]], later[1:] * np.exp(free[1:])])
        slope = 0.9 * slope + 0.1 * gradient
        power = 0.999 * power + 0.001 * gradient ** 2
        state = state + 0.05 * (slope / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.999 ** step)) + 1e-8)
        state[width + 1:] = np.clip(state[width + 1:], -5, 5)
    free = state[width:]
    return state[:width], free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])


@dataclass
class SeverityModel:
    """Sorted hashes of the words that count, their weights, the thresholds, and the score of toxic texts."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    toxic_from: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The sum of the weights of each text's distinct words."""
        words, firsts = word_hashes(texts)
        if not len(self.words):
            return np.zeros(len(texts))
        # Almost no word is a feature: a small table of hash ends rules out most of them.
        ends = np.zeros(1 << 16, bool)
        ends[(self.words & np.uint64(0xFFFF)).astype(np.int64)] = True
        likely = np.flatnonzero(ends[(words & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.words, words[likely]), len(self.words) - 1)
        hit = self.words[at] == words[likely]
        owners = np.searchsorted(firsts, likely[hit], "right") - 1
        pairs = np.unique(owners * len(self.words) + at[hit])
        return np.bincount(pairs // len(self.words), self.weights[pairs % len(self.words)], len(texts))


def telling_words(words: np.ndarray, after: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that are more or less common in toxic texts than chance explains, sorted; True if more.

    ``toxic`` says for each word whether its text is. A word counts once with the
    same word ``after`` it, as copies of one text are no further evidence. The
    measure is the likelihood-ratio statistic. Its limit grows with the number of
    words looked at, so that chance gives about one word in all.
    """
    order = np.lexsort((after, words))
    words, after, toxic = words[order], after[order], toxic[order]
    new = np.append(True, (words[1:] != words[:-1]) | (after[1:] != after[:-1]))
    found, at = np.unique(words[new], return_inverse=True)
    in_toxic = np.bincount(at, toxic[new], len(found))
    in_all = np.bincount(at, minlength=len(found)).astype(float)
    share = toxic[new].mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        more = np.nan_to_num(in_toxic * np.log(in_toxic / (in_all * share)))
        less = np.nan_to_num((in_all - in_toxic) * np.log((in_all - in_toxic) / (in_all * (1 - share))))
    tested = in_all >= 3
    kept = tested & (more + less >= np.log(max(2, tested.sum())))
    return found[kept], in_toxic[kept] > in_all[kept] * share


def fit_severity(words: np.ndarray, after: np.ndarray, owners: np.ndarray, toxic: np.ndarray) -> SeverityModel:
    """Fit the model on distinct ``words`` of texts (``owners``) that are ``toxic`` or not."""
    share = toxic.mean() if len(toxic) else 0.0
    chosen, worse = telling_words(words, after, toxic[owners]) if 0 < share < 1 else (words[:0], np.zeros(0, bool))
    if not worse.any():
        share = min(max(share, 1e-6), 1 - 1e-6)
        return SeverityModel(chosen[:0], np.zeros(0), np.full(GRADES, -np.log(share / (1 - share))), np.inf)
    at = np.minimum(np.searchsorted(chosen, words), len(chosen) - 1)
    hit = chosen[at] == words
    features = np.zeros((len(toxic), len(chosen)))
    features[owners[hit], at[hit]] = 1
    used = features[:, worse].sum(axis=1)
    steps = np.quantile(used[toxic], [i / GRADES for i in range(1, GRADES)])
    grades = np.where(toxic, 1 + (used[:, None] > steps[None, :]).sum(axis=1), 0)
    weights, thresholds = fit_ordinal(features, grades, GRADES)
    # The score from which on a text counts as toxic: the one with the fewest errors on these texts.
    scores = features @ weights
    steps = np.unique(scores)
    cuts = (steps[1:] + steps[:-1]) / 2
    errors = [int(((scores >= cut) != toxic).sum()) for cut in cuts]
    return SeverityModel(chosen, weights, thresholds, float(cuts[int(np.argmin(errors))]))


def train_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    Labels without ``toxic`` or ``doc_id`` are left out; the first of repeated
    labels, not toxic before toxic, counts.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null and not isnan(toxic)")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(F.col("toxic") > 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def words(batches):
        for batch in batches:
            for at, texts in portions(batch.column(1)):
                found, after, owners = distinct_words(texts)
                ends = np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)),
                     *(pa.ListArray.from_arrays(pa.array(ends), pa.array(x.view(np.int64))) for x in (found, after))],
                    names=["toxic", "words", "after"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    table = texts.select("toxic", "text").mapInArrow(words, "toxic boolean, words array<long>, after array<long>").toArrow()
    rows = table.combine_chunks().to_batches()
    if not rows:
        return fit_severity(*[np.zeros(0, np.uint64)] * 2, np.zeros(0, int), np.zeros(0, bool))
    lists = rows[0].column("words")
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    found, after = (rows[0].column(c).flatten().to_numpy().view(np.uint64) for c in ("words", "after"))
    return fit_severity(found, after, np.repeat(np.arange(len(sizes)), sizes),
                        rows[0].column("toxic").to_numpy(zero_copy_only=False))


def severity_of(text: Column, model: SeverityModel, spark: SparkSession) -> Column:
    """``severity`` (expected grade, 0 to 3), ``toxic_chance`` (of any grade above 0) and ``toxic``."""
    models = spark.sparkContext.broadcast(model)

    @F.arrow_udf("severity double, toxic_chance double, toxic boolean")
    def grade(texts: pa.Array) -> pa.Array:
        model = models.value
        scores = np.concatenate([np.zeros(0), *(model.scores(portion) for _, portion in portions(texts))])
        above = chances(scores, model.thresholds)
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(scores >= model.toxic_from)],
            names=["severity", "toxic_chance", "toxic"])

    return grade(text)


def grade_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The severity of every whole text: ``doc_id, severity, toxic_chance, toxic``.

    A missing text counts as empty. Each row is judged on its own, so repeats,
    missing ids and extra columns change nothing; an empty table gives no rows.
    """
    return docs.select("doc_id", severity_of(F.col("text"), model, docs.sparkSession).alias("grade")).select(
        "doc_id", "grade.*")


def civil_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` that are not toxic, unchanged."""
    return docs.where(~severity_of(F.col("text"), model, docs.sparkSession)["toxic"])
