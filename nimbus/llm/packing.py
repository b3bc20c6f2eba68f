"""Packing documents into training sequences of fixed capacity.

Only the counts of the lengths matter for a packing, and there are no more
lengths than the capacity. So the plan is made from those counts on the driver:
open a sequence with the longest piece left, look up one, two or three lengths
that fill the gap exactly, and take the combination as often as the counts
allow. Where nothing fits exactly, the longest piece that fits goes in and the
search is repeated. Spark then hands every piece its place in the plan.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.storage import written
from nimbus.llm.word_tokens import shared_encoder

CAPACITY = 4096
#: Pieces of one length are numbered in so many groups, as one length may hold a large share of all.
GROUPS = 256


class LengthCounts:
    """How many pieces of each length are left, with an index of the sums of two lengths."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self.changes = 0
        self._index()

    def _index(self) -> None:
        there = (self.left > 0).astype(float)
        size = 2 * len(there)
        sums = np.fft.irfft(np.fft.rfft(there, size) ** 2, size)
        self.pair_sums = sums[: len(there)] > 0.5
        self.changes = 0

    def take(self, lengths: list[int], times: int) -> None:
        for x in lengths:
            self.left[x] -= times
            self.changes += self.left[x] == 0
        if self.changes >= 64:
            self._index()

    def pair(self, gap: int, left: np.ndarray) -> list[int] | None:
        """Two lengths that add up to ``gap``, the longer one as long as can be."""
        if gap < 2:
            return None
        long = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = (left[long] > 0) & (left[gap - long] > (long == gap - long))
        at = int(fits.argmax())
        return [int(long[at]), gap - int(long[at])] if fits[at] else None

    def filling(self, gap: int, left: np.ndarray) -> list[int] | None:
        """One, two or three lengths that add up to ``gap``; ``left`` is what may be used."""
        if left[gap] > 0:
            return [gap]
        if self.pair_sums[gap] and (found := self.pair(gap, left)):
            return found
        if gap < 3:
            return None
        longest = np.arange(gap - 2, (gap - 1) // 3, -1)
        # The index may still know lengths that have run out since; each hit is looked up again.
        for x in longest[(left[longest] > 0) & self.pair_sums[gap - longest]]:
            left[x] -= 1
            found = self.pair(gap - int(x), left)
            left[x] += 1
            if found:
                return [int(x), *found]
        return None


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Combinations of lengths with the number of sequences that each fills.

    ``counts[x]`` is the number of pieces of length x, for x from 0 (unused) to
    ``capacity``.
    """
    stock = LengthCounts(counts)
    plan = []
    for longest in range(capacity, 0, -1):
        while stock.left[longest] > 0:
            chosen, gap, left = [longest], capacity - longest, stock.left.copy()
            left[longest] -= 1
            while gap:
                more = stock.filling(gap, left)
                if more is None:
                    below = np.flatnonzero(left[: gap + 1] > 0)
                    if not len(below):
                        break
                    more = [int(below[-1])]
                for x in more:
                    left[x] -= 1
                chosen += more
                gap -= sum(more)
            lengths, uses = np.unique(chosen, return_counts=True)
            times = int((stock.left[lengths] // uses).min())
            stock.take(chosen, times)
            plan.append((chosen, times))
    return plan


def places_of(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """The plan by piece: pieces of a length, numbered from 0, take its places in turn."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for x in lengths:
            rows.append((x, used.get(x, 0), sequence, offset))
            used[x] = used.get(x, 0) + times
            offset += x
        sequence += times
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 48) + table[:, 1], "first": table[:, 1],
            "sequence": table[:, 2], "offset": table[:, 3]}


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Encode whole texts, add the end id, and cut what is longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``.
    """
    end = np.array([end_id], "<u4").tobytes()
    encoders = shared_encoder(docs.sparkSession, tokenizer)

    def cut(batches):
        encoder = encoders.value
        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    for column, value in zip(rows, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], batch.schema.field(0).type), pa.array(rows[1], pa.int32()),
                 *(pa.array(x, pa.int64()) for x in rows[2:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. A missing or empty text is a piece of one token, the
    end id. Repeated rows are packed each on its own; a missing ``doc_id`` stays
    missing; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer, end_id, capacity), "pieces").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)).cast("int"))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length at most
        counts[row.length] = row.n
    places = spark.sparkContext.broadcast(places_of(plan_sequences(counts, capacity)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    starts = sizes.select("length", "part", before.alias("before"))
    number = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = pieces.join(starts, ["length", "part"]).withColumn("number", F.col("before") + number - 1)

    def placed(batches):
        plan = places.value
        for batch in batches:
            length, number = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "number"))
            at = np.searchsorted(plan["key"], (length.astype(np.int64) << 48) + number, "right") - 1
            kept = [batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(plan["sequence"][at] + number - plan["first"][at]), pa.array(plan["offset"][at])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        placed, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                "sequence_id long, offset long")
