"""Language-model scores from a lattice of subwords.

The model spells words with the pieces of an existing unigram vocabulary. Every
way to cut a word into pieces counts: a forward recursion in log space adds up
the probabilities of all segmentations. The piece probabilities come from how
the distinct words of the training documents are cut. A word seen in training is
also an arc of its own through the lattice, with its share of all tokens. The
log probability of a text is the sum over its words and its end.

Each distinct word is scored once, by itself; texts only look up the results.
The most frequent words are sent to every task, as their number is fixed, and
the rest are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat
from math import exp, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.storage import written

#: Frequent words that every task holds, and the longest of them in bytes.
FREQUENT, LONGEST = 100_000, 64
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 400_000
LN10 = math.log(10)


def held_out(doc_id: Column) -> Column:
    """One document in seven, by its id, is not learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 7 == 2, F.lit(False))


class PieceLattice:
    """The pieces' log probabilities at the start of a word and within it."""

    def __init__(self, model: bytes, first: np.ndarray, rest: np.ndarray, words: int):
        self.state = (model, first, rest, words)
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(len(first))]
        starts = np.array([name.startswith("▁") for name in names])
        at_start = np.log((first + 1) / (first[starts] + 1).sum())
        within = np.log((rest + 1) / ((rest + 1).sum() + words + 1))
        self.stop = math.log((words + 1) / ((rest + 1).sum() + words + 1))
        self.first = {n: float(p) for n, p, s in zip(names, at_start, starts) if s}
        self.rest = {n: float(p) for n, p, s in zip(names, within, starts) if not s and not n.startswith("<")}
        self.bytes = [float(within[pieces.piece_to_id(f"<0x{b:02X}>")]) for b in range(256)]
        self.longest = max(map(len, [*self.first, *self.rest]))
        self.text, self.total = "", [-math.inf]

    def __reduce__(self):
        return PieceLattice, self.state

    def log_probability(self, word: str) -> float:
        """Of the word, over all its segmentations, as a natural logarithm.

        What holds for the letters that the word shares with the start of the one
        before it is taken over, so sorted words need less work.
        """
        text, rest, longest = "▁" + word, self.rest, self.longest
        known = 0
        for here, there in zip(text, self.text):
            if here != there:
                break
            known += 1
        total = self.total[: known + 1]
        for end in range(known + 1, len(text) + 1):
            whole = self.first.get(text[:end]) if end <= longest else None
            arcs = [] if whole is None else [whole]
            for begin in range(max(1, end - longest), end):
                arc = rest.get(text[begin:end])
                if arc is not None:
                    arcs.append(total[begin] + arc)
            if end > 1 and text[end - 1] not in rest:  # a character without a piece is spelled in bytes
                arcs.append(total[end - 1] + sum([self.bytes[b] for b in text[end - 1].encode()]))
            if len(arcs) == 1:
                total.append(arcs[0])
            else:
                most = max(arcs)
                total.append(most + log(sum([exp(a - most) for a in arcs])))
        self.text, self.total = text, total
        return total[-1] + self.stop


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (bytes, A-Z in lower case) and ``n``, its count in training documents.

    Words of other documents are listed too, with 0.
    """

    def count(batches):
        counts: Counter = Counter()

        def passed_on():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                               pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text, held in zip(batch.column(0), batch.column(1).to_pylist()):
                words = (text.as_py() or b"").lower().split()
                if held:
                    for word in words:
                        counts.setdefault(word, 0)
                else:
                    counts.update(words)
                if len(counts) > COUNTED:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    texts = docs.select(F.encode("text", "UTF-8").alias("text"), held_out(F.col("doc_id")).alias("held"))
    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_counts(words: DataFrame, model: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """How often each piece starts or continues a distinct training word, and the number of words."""
    size = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    models = words.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=models.value)
        first, rest = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            cut = pieces.encode([w.decode() for w in batch.column(0).to_pylist()], num_threads=1)
            first += np.bincount([c[0] for c in cut if c], minlength=size)
            rest += np.bincount([i for c in cut for i in c[1:]], minlength=size)
        used = np.flatnonzero(first + rest)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(first[used]), pa.array(rest[used])],
                                         names=["piece", "first", "rest"])

    found = words.where("n > 0").select("word").mapInArrow(count, "piece long, first long, rest long")
    first, rest = np.zeros(size), np.zeros(size)
    for row in found.groupBy("piece").agg(F.sum("first").alias("first"), F.sum("rest").alias("rest")).collect():
        first[row.piece], rest[row.piece] = row["first"], row["rest"]  # one row per piece of the vocabulary
    return first, rest, int(first.sum())


def scored_words(words: DataFrame, lattice: PieceLattice, tokens: int, novel: float) -> DataFrame:
    """Add ``score``, the log10 probability of each distinct word."""
    lattices = words.sparkSession.sparkContext.broadcast(lattice)

    def score(batches):
        spelled, known = math.log(novel), math.log1p(-novel) - math.log(max(tokens, 1))
        for batch in batches:
            of = lattices.value.log_probability
            new = np.array([of(w.decode()) for w in batch.column(0).to_pylist()], float) + spelled
            n = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            seen = np.log(np.maximum(n, 1)) + known
            total = np.where(n > 0, np.logaddexp(new, seen), new) / LN10
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)], names=["word", "n", "score"])

    return words.select("word", "n").sortWithinPartitions("word").mapInArrow(score, "word binary, n long, score double")


def score_documents(docs: DataFrame, pieces_path: str) -> DataFrame:
    """Train on six of seven documents and score all of them, whole.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Words are separated by ASCII white space; the end of a text is a token.
    ``base_score`` is the add-one unigram score. A missing text is empty and has
    its end only. Each row is scored on its own, and learned from as often as it
    repeats; a row without ``doc_id`` is learned from. Other columns are ignored;
    an empty table gives no rows.
    """
    with open(pieces_path, "rb") as file:
        model = file.read()
    words = written(word_counts(docs), "words")
    totals = words.agg(F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("known"),
                       F.count(F.when(F.col("n") == 1, 1)).alias("once")).first()
    texts = docs.where(~held_out(F.col("doc_id"))).count()
    tokens = (totals["n"] or 0) + texts
    smoothed = math.log10(tokens + totals["known"] + (texts > 0) + 1)
    # The chance that the next word is new is the share of words seen once.
    novel = min(max(totals["once"] / max(tokens, 1), 1e-6), 0.5)
    scored = written(scored_words(words, PieceLattice(model, *piece_counts(words, model)), tokens, novel), "scored-words")

    top = scored.where(F.octet_length("word") <= LONGEST).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast(
        (top["word"].to_pylist(), top["n"].to_numpy(), top["score"].to_numpy()))
    end = (math.log10(texts + 1) - smoothed, math.log10((1 - novel) * max(texts, 0.5) / max(tokens, 1)), int(texts > 0))
    lookup: dict = {}

    def score(batches):
        if not lookup:
            lookup.update(zip(frequent.value[0], range(len(frequent.value[0]))))
        _, counts, scores = frequent.value
        base = np.log10(counts + 1.0) - smoothed
        for batch in batches:
            rows, others = [], []
            for text in batch.column("text"):
                split = (text.as_py() or b"").lower().split()
                at = np.fromiter(map(lookup.get, split, repeat(-1)), np.int64, len(split))
                found = at[at >= 0]
                rows.append((len(split) + 1, int((counts[found] > 0).sum()) + end[2],
                             float(base[found].sum()) + end[0], float(scores[found].sum()) + end[1]))
                others.append([split[i] for i in np.flatnonzero(at < 0)])
            columns = zip(*rows) if rows else ((), (), (), ())
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "held_out")),
                 *(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(others, pa.list_(pa.binary()))],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    first = written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        F.encode("text", "UTF-8").alias("text")).mapInArrow(
        score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, "
               "score double, others array<binary>"), "frequent-words")
    rest = first.select("row", F.explode("others").alias("word")).join(scored, "word").groupBy("row").agg(
        F.count(F.when(F.col("n") > 0, 1)).alias("more_known"),
        F.sum(F.log10(F.col("n") + 1.0) - smoothed).alias("more_base"), F.sum("score").alias("more_score"))
    return first.drop("others").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
