"""Pairwise Pearson correlation between entities over shared observation keys.

The classic self-join on the shared key (a day) emits every pair of entities
of every day. Instead, rows are hash-partitioned by the shared key and each
task turns its share of days into a days x entities matrix; with the value
matrix X (0 where missing) and the presence mask M, the pairwise-complete
sufficient statistics are Gram products:

    n   = M'M      sum_a = X'M      sum_aa = (X*X)'M      sum_ab = X'X

Each task emits one row per entity pair it saw, and a final aggregation by
pair adds the partial sums. Work per task grows with its days; the pair count
is bounded by the number of entities squared, independent of data volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL_SCHEMA = ("a long, b long, n long, sa double, sb double, saa double, sbb double, "
                   "sab double")


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    part = pd.concat(frames, ignore_index=True)
    wide = part.pivot_table(index="key", columns="item", values="value", aggfunc="first")
    items = wide.columns.to_numpy().astype("int64")
    x = wide.to_numpy(dtype="float64")
    m = ~np.isnan(x)
    x = np.where(m, x, 0.0)
    mf = m.astype("float64")
    n = mf.T @ mf
    s = x.T @ mf             # s[a, b] = sum of a's values on days b is present
    ss = (x * x).T @ mf
    sab = x.T @ x
    ia, ib = np.triu_indices(len(items), k=1)
    keep = n[ia, ib] > 0
    ia, ib = ia[keep], ib[keep]
    yield pd.DataFrame({
        "a": items[ia], "b": items[ib], "n": n[ia, ib].astype("int64"),
        "sa": s[ia, ib], "sb": s[ib, ia], "saa": ss[ia, ib], "sbb": ss[ib, ia],
        "sab": sab[ia, ib],
    })


def pairwise_pearson(df: DataFrame, key: str, item: str, value: str,
                     partitions: int | None = None) -> DataFrame:
    """Per pair of items a < b: shared keys and the Pearson correlation of ``value``.

    ``df`` holds at most one row per (key, item); NULL values are ignored.
    The correlation is NULL when either side is constant over the shared keys.
    """
    rows = (df.where(F.col(value).isNotNull())
              .select(F.col(key).alias("key"), F.col(item).cast("long").alias("item"),
                      F.col(value).cast("double").alias("value")))
    rows = rows.repartition(partitions, "key") if partitions else rows.repartition("key")
    partial = rows.mapInPandas(_partial_sums, _PARTIAL_SCHEMA)
    sums = partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in
                                           ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    tol_a = F.lit(1e-12) * n * F.col("saa")
    tol_b = F.lit(1e-12) * n * F.col("sbb")
    r = cov / F.sqrt(va * vb)
    # Rounding can push |r| a hair above 1; greatest/least skip NULLs, so clip only real values.
    clipped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))
    pearson = F.when((va > tol_a) & (vb > tol_b), clipped)
    return sums.select(F.col("a").alias("item_a"), F.col("b").alias("item_b"),
                       F.col("n").alias("shared"), pearson.alias("pearson"))
