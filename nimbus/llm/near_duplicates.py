"""Near-duplicate texts by ProbMinHash, banding and verification.

A text is the weighted set of its five-word shingles; a shingle that occurs more
often weighs more, by the logarithm. Every shingle stands for a Poisson process
whose rate is its weight. Each arrival falls into one of the signature's
registers, and a register keeps the shingle that arrives first. Two texts agree
in a register with the probability Jaccard similarity of their weighted sets. A
shingle is dropped once it arrives later than everything a register still
waits for, so most are looked at once or twice.

Texts whose signatures agree in a whole band share a bucket. Links count each
shingle once, so a text that repeats shingles also has a signature with equal
weights: a passage repeated many times does not hide what else two texts share.
Everything that
shares a bucket with the same smallest text forms a group, and links within a
group are verified on the shingles themselves. A text is compared with the whole
group at once, and only until the rest of the group is known to be one class, so
a group of thousands of copies needs few comparisons. Classes are the connected
components of the links.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.components import components
from nimbus.llm.storage import written
from nimbus.llm.text_hashes import mixed, portions, shingle_hashes, word_hashes

WORDS, SIMILARITY = 5, 0.8
#: At similarity 0.8, a pair shares no band with a probability of 0.00003.
BANDS, ROWS = 26, 5
#: A larger group is dealt into blocks of about so many texts, and every two blocks meet in a task.
BLOCK = 1024
#: Bits in the bitmap of documents that share a bucket (8 MB).
MARKS = 1 << 26


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text, how often each occurs, and the text it is from.

    They are ordered by text, then by shingle. A shingle is a 44-bit hash.
    """
    shingles, owners = shingle_hashes(*word_hashes(texts), WORDS)
    keys = np.sort((owners.astype(np.uint64) << np.uint64(44)) | (shingles >> np.uint64(20)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(keys)))
    return keys[new] & np.uint64((1 << 44) - 1), counts, (keys[new] >> np.uint64(44)).astype(np.int64)


def signatures(shingles: np.ndarray, weights: np.ndarray, owners: np.ndarray, n: int, size: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` weighted sets, ``size`` registers each."""
    first = np.full(n * size, np.inf)
    kept = np.zeros(n * size, np.uint64)
    limit = np.full(n, np.inf)
    time, step = np.zeros(len(shingles)), 0
    while len(shingles):
        drawn = mixed(shingles, step)
        time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / weights
        on = time < limit[owners]
        shingles, weights, owners, time, drawn = shingles[on], weights[on], owners[on], time[on], drawn[on]
        register = owners * size + (((drawn & np.uint64(2047)) * np.uint64(size)) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        kept[register[won]] = shingles[won]
        alive = owners[np.flatnonzero(np.diff(owners, prepend=-1))]
        limit[alive] = first.reshape(n, size)[alive].max(axis=1)
        step += 1
    return kept.reshape(n, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = mixed(signature).reshape(len(signature), BANDS, ROWS)
    factors = np.array([2 * i + 3 for i in range(ROWS)], np.uint64)
    return mixed((parts * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the text, and its band keys (none for a text without words).

    A text that repeats shingles has the keys of two signatures.
    """

    def sketch(batches):
        for batch in batches:
            for at, texts in portions(batch.column(1)):
                shingles, counts, owners = weighted_shingles(texts)
                keys = band_keys(signatures(shingles, 1 + np.log(counts), owners, len(texts), BANDS * ROWS))
                repeating = np.unique(owners[counts > 1])
                again = np.isin(owners, repeating)
                plain = band_keys(signatures(shingles[again], np.ones(again.sum()), np.searchsorted(repeating, owners[again]),
                                             len(repeating), BANDS * ROWS))
                of = np.concatenate([np.arange(len(texts)), repeating])
                keys = np.concatenate([keys, plain])[np.argsort(of, kind="stable")]
                ends = np.cumsum(np.bincount(of, minlength=len(texts))) * BANDS
                has_words = np.bincount(owners, minlength=len(texts)) > 0
                digests = [hashlib.md5(t.as_buffer(), usedforsecurity=False).digest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                              pa.array(keys.ravel()), mask=pa.array(~has_words))],
                    names=["doc_id", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, digest binary, bands array<long>")


def marks(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bit of every id in column ``node`` set."""
    placed = ids.select(place_of(F.col("node")).alias("place")).selectExpr(
        "place div 64 as word", "shiftleft(1L, cast(place % 64 as int)) as bit")
    words = placed.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(MARKS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def place_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` (the document's id) and the sorted shingles of its text, packed.

    All ids in ``wanted`` are there, and a few others: the bitmap that selects them
    spares a join that would move every text.
    """
    bitmaps = docs.sparkSession.sparkContext.broadcast(marks(wanted))

    def sets(batches):
        for batch in batches:
            at = batch.column(2).to_numpy(zero_copy_only=False)
            hit = (bitmaps.value[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            chosen = batch.filter(pa.array(hit))
            for start, texts in portions(chosen.column(1)):
                shingles, _, owners = weighted_shingles(texts)
                ends = np.searchsorted(owners, np.arange(len(texts) + 1))
                packed = [shingles[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [chosen.column(0).slice(start, len(texts)), pa.array(packed, pa.binary())], names=["node", "shingles"])

    doc_id = F.col("doc_id").cast("long")
    return docs.where("doc_id is not null").select(doc_id.alias("node"), "text", place_of(doc_id)).mapInArrow(
        sets, "node long, shingles binary")


def links_within(nodes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all texts of a group that are connected by similar pairs.

    Each text outside the largest class is compared with all others. So no two
    texts that stay apart are similar, and texts of one class need no comparison.
    """
    sizes = np.array([len(s) for s in sets])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    there = np.zeros(places.max() + 1, bool)
    classes, asked, links = np.arange(len(nodes)), np.zeros(len(nodes), bool), []
    while True:
        open_ = np.flatnonzero(~asked & (classes != np.bincount(classes).argmax()))
        if not len(open_):
            return links
        x = open_[0]
        own = places[starts[x]: starts[x] + sizes[x]]
        there[own] = True
        common = np.add.reduceat(there[places], starts, dtype=np.int64)
        there[own] = False
        asked[x] = True
        similar = np.flatnonzero((common >= SIMILARITY * (sizes + sizes[x] - common)) & (classes != classes[x]))
        joined, first = np.unique(classes[similar], return_index=True)
        links += [(int(nodes[x]), int(nodes[y])) for y in similar[first]]
        classes[np.isin(classes, joined)] = classes[x]


def verified_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b``: links between similar texts; ``groups`` has ``hub`` and ``node``."""
    sizes = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != block) | (F.col("blocks") == 1))
    dealt = groups.join(sizes, "hub").select("hub", "node", block.alias("block"), F.explode(others).alias("other"))

    def link(table: pa.Table) -> pa.Table:
        packed = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        found = links_within(table["node"].to_numpy(), packed)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.hint("merge").join(sets, "node").select(
        "hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "shingles"
    ).groupBy("hub", "low", "high").applyInArrow(link, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal or nearly so.

    Returns ``doc_id, class_id, text_id``: the smallest ``doc_id`` of the
    document's class, and the smallest with exactly its text. A document without
    duplicates is a class of its own. Texts without words, and missing ones as
    empty, group with equal texts only. Rows that repeat are returned each; a row
    without ``doc_id`` gets the class of its text; different texts under one
    ``doc_id`` count as one document. Other columns are ignored; an
    empty table gives no rows.
    """
    sketches = written(sketched(docs), "sketches")
    texts = written(sketches.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.first("bands").alias("bands")), "texts")
    banded = texts.where("text_id is not null").select(F.explode(F.array_distinct("bands")).alias("bucket"), F.col("text_id").alias("node"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    groups = written(banded.join(shared, "bucket").select("hub", "node").distinct(), "groups")
    classes = components(written(verified_links(groups, shingle_sets(docs, groups)), "links"))
    named = texts.select("digest", "text_id").join(
        classes.select(F.col("node").alias("text_id"), "component"), "text_id", "left")
    return sketches.select("doc_id", "digest").join(named, "digest").select(
        "doc_id", F.coalesce("component", "text_id").alias("class_id"), "text_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of every group of equal or nearly equal texts: the first as the rows are stored.

    Rows are told apart by a number of their own, so repeated rows, rows without
    ``doc_id`` and different texts under one ``doc_id`` are each treated by their text.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    extra = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("doc_id <> class_id")
    return rows.join(extra.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*[f"`{c}`" for c in docs.columns])
