"""Stretches of text that repeat the same words again and again.

A run is a longest stretch of words with a period: words that far apart are equal.
Places in a text from which the same words follow form a class; classes unite in
the order of how many words their members share, longest first. When two places
become neighbours in a class, and what follows them is equal for longer than they
are apart, a run begins there.

Places that share fewer words with any other place than the shortest run needs
take no part, so ordinary text costs one sort of its word sequences.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.text_hashes import BASE, mixed, portions, token_hashes

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that two places one period apart share at least.
SHARED = LEAST_WORDS - 1

#: White space divides words; every other byte belongs to one.
WORDS = np.array([b not in b" \t\n\v\f\r" for b in range(256)], np.uint8)

FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def repeated_places(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """True for places whose next ``SHARED`` words stand in the same text once more."""
    repeated = np.zeros(len(words), bool)
    places = np.flatnonzero(owners[SHARED - 1:] == owners[:len(owners) - SHARED + 1]) if len(words) >= SHARED else []
    if len(places):
        sequence = owners[places].astype(np.uint64)
        for k in range(SHARED):
            sequence = mixed(sequence * np.uint64(BASE) + words[places + k])
        order = np.argsort(sequence, kind="stable")
        equal = sequence[order][1:] == sequence[order][:-1]
        repeated[places[order[1:][equal]]] = repeated[places[order[:-1][equal]]] = True
    return repeated


def sorted_suffixes(words: np.ndarray, owners: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of the words that follow them, and how many of these each shares with the next.

    Sequences of 1, 2, 4, ... words are ranked, each length from the one before.
    Those of different texts are never equal.
    """
    _, rank = np.unique(mixed(words + owners.astype(np.uint64) * np.uint64(BASE)), return_inverse=True)
    levels, width = [rank], 1
    while rank.max() + 1 < len(rank):
        after = np.zeros(len(rank), np.int64)
        after[:-width] = np.where(owners[width:] == owners[:-width], rank[width:] + 1, 0)
        _, rank = np.unique(rank * np.int64(len(rank) + 1) + after, return_inverse=True)
        levels, width = [*levels, rank], width * 2
    places = places[np.argsort(rank[places])]
    shared = np.zeros(max(0, len(places) - 1), np.int64)
    for k, level in reversed([*enumerate(levels)]):
        level = np.append(level, -1)
        a, b = (np.minimum(x + shared, len(words)) for x in (places[:-1], places[1:]))
        shared += (level[a] == level[b]) * (1 << k)
    return places, shared


def runs_of(words: np.ndarray, owners: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run; ``owners`` says which text each word is from."""
    repeated = repeated_places(words, owners)
    texts = np.zeros(int(owners[-1]) + 1 if len(owners) else 0, bool)
    texts[owners[repeated]] = True
    concerned = np.flatnonzero(texts[owners]) if len(owners) else np.zeros(0, int)
    if not len(concerned):
        return []
    words, owners = words[concerned], owners[concerned]
    places, shared = sorted_suffixes(words, owners, np.flatnonzero(repeated[concerned]))
    links = np.flatnonzero(shared >= SHARED)
    links = links[np.argsort(-shared[links], kind="stable")]
    classes, members, found = list(range(len(places))), [[p] for p in places.tolist()], []

    def class_of(x: int) -> int:
        while classes[x] != x:
            classes[x] = x = classes[classes[x]]
        return x

    def neighbours(a: int, b: int, common: int) -> None:
        """``common`` words after ``a`` and after ``b`` are equal, and no place of their class lies between."""
        period = b - a
        if common + period >= max(LEAST_WORDS, LEAST_PERIODS * period) and not (
                a and owners[a - 1] == owners[a] and words[a - 1] == words[b - 1]):
            found.append((int(concerned[a]), common + period, period))

    for link, common in zip(links.tolist(), shared[links].tolist()):
        large, small = class_of(link), class_of(link + 1)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        classes[small] = large
        others, added, members[small] = members[large], members[small], []
        at = 0
        for k, p in enumerate(added):
            at = bisect_left(others, p, at)
            if at and (not k or added[k - 1] < others[at - 1]):
                neighbours(others[at - 1], p, common)
            if at < len(others) and (k + 1 == len(added) or added[k + 1] > others[at]):
                neighbours(p, others[at], common)
        if len(added) == 1:
            others.insert(at, added[0])
        else:
            others += added
            others.sort()
    return sorted(found)


def without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period: start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def find_runs(text: Column) -> Column:
    """``n_words``, ``runs`` by start and period, and the ``collapsed`` text, in which each run has one period only."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        sizes, runs, collapsed = [], [], []
        for _, portion in portions(texts):
            words, _, firsts = token_hashes(portion, WORDS)
            of_text: list[list] = [[] for _ in range(len(portion))]
            owners = np.repeat(np.arange(len(portion)), np.diff(firsts))
            for start, length, period in runs_of(words, owners):
                of_text[owners[start]].append((start - int(firsts[owners[start]]), length, period))
            sizes += np.diff(firsts).tolist()
            runs += [[dict(zip(("start", "length", "period"), run)) for run in found] for found in of_text]
            collapsed += [without_repeats(t.as_buffer().to_pybytes(), found).decode() for t, found in zip(portion, of_text)]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(collapsed, pa.string())],
                                          names=["n_words", "runs", "collapsed"])

    return find(text)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text and the text without them: ``doc_id, n_words, runs, collapsed``.

    A missing text has no words and no runs. Each row is read on its own, so
    repeats, missing ids and extra columns change nothing; an empty table gives no rows.
    """
    return docs.select("doc_id", find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per document of :func:`collapse_runs`: its longest run, and digests of all runs and of the text.

    Among runs of equal length the first counts, then the one with the smaller period.
    """
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    rows = found.withColumn("longest", longest)
    length, period = -F.col("longest.less"), F.col("longest.period")
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
