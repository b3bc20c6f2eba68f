"""Exact top-k search by inner product, branch and bound over columns.

Vectors lie in vertical layout: block after block of dimensions. For a query,
partial scores are accumulated block by block. What the remaining dimensions can
still add is at most the product of the remaining lengths (their mass) of the
two vectors. Candidates whose best possible score is below the k-th best
guaranteed score are dropped, and the survivors are compacted before the next
block. The result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS_A_BLOCK = 16
#: Vectors that one task compares at once: its memory is bounded by these, whatever the table's size.
CANDIDATES_A_BLOCK, QUERIES_A_BLOCK = 16_384, 8_192


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class VerticalBlocks:
    """Candidates cut into blocks of dimensions, those with the most mass first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        mass = (vectors.astype(float) ** 2).sum(axis=0)
        by_mass = np.argsort(-mass, kind="stable")
        self.dimensions = [by_mass[i: i + DIMENSIONS_A_BLOCK] for i in range(0, len(by_mass), DIMENSIONS_A_BLOCK)]
        self.blocks = [np.ascontiguousarray(vectors[:, d], dtype=float) for d in self.dimensions]
        self.rest = self.remaining([(b ** 2).sum(axis=1) for b in self.blocks])

    @staticmethod
    def remaining(masses: list[np.ndarray]) -> list[np.ndarray]:
        """For each block, the length of what comes after it."""
        after, out = np.zeros_like(masses[0]) if masses else 0.0, []
        for mass in reversed(masses):
            out.append(np.sqrt(after))
            after = after + mass
        return out[::-1]

    def best(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than ``own_id``; ties to smaller ids."""
        parts = [query[d].astype(float) for d in self.dimensions]
        rest = self.remaining([np.sum(p ** 2) for p in parts])
        alive = np.flatnonzero(self.ids != own_id)
        partial = np.zeros(len(alive))
        for block, part, left, theirs in zip(self.blocks, parts, rest, self.rest):
            whole = len(alive) > len(self.ids) // 2
            partial = partial + ((block @ part)[alive] if whole else block[alive] @ part)
            if len(alive) <= k:
                continue
            # A little more than the bound, for rounding.
            room = left * theirs[alive] * (1 + 1e-9) + 1e-9 * np.abs(partial)
            sure = np.partition(partial - room, len(alive) - k)[len(alive) - k]
            stays = partial + room >= sure
            alive, partial = alive[stays], partial[stays]
        scores = self.vectors[alive] @ query
        order = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive][order], scores[order]


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers. Returns
    ``query_id, rank, vec_id, score``. Queries and candidates meet block by
    block; each pair of blocks gives at most ``k`` rows a query.
    """
    count = vectors.agg(F.count("*").alias("all"), F.count(F.when(is_query, 1)).alias("queries")).first()
    n_candidates = -(-count["all"] // CANDIDATES_A_BLOCK) or 1
    n_queries = -(-count["queries"] // QUERIES_A_BLOCK) or 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    candidates = dealt(vectors, "c", n_candidates, "q", n_queries)
    queries = dealt(vectors.where(is_query), "q", n_queries, "c", n_candidates)

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if len(asked) and len(there):
            theirs, own = matrix(there["vector"]), matrix(asked["vector"])
            width = max(theirs.shape[1], own.shape[1])
            theirs, own = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (theirs, own))
            blocks = VerticalBlocks(there["vec_id"].to_numpy(), theirs)
            for query_id, query in zip(asked["vec_id"].to_pylist(), own):
                ids, scores = blocks.best(query_id, query, k)
                for column, values in zip(found, (np.full(len(ids), query_id), ids, scores)):
                    column.append(values)
        return pa.table({name: np.concatenate(x) if x else np.zeros(0, np.int64)
                         for name, x in zip(("query_id", "vec_id", "score"), found)})

    met = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id, vector`` with each component x turned into floor(scale * x).

    Left out: missing ids, missing vectors, and vectors with a missing or
    non-finite component. Rows that share a ``vec_id`` count as one vector, the
    smallest in array order. Other columns are ignored.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    vector = F.transform(x, lambda v: F.floor(v * scale))
    return (embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))
