"""Nearest earlier neighbours within each entity's own history.

For every row of an entity (a location's day), find the k rows of the same
entity with an earlier date and the smallest Euclidean distance in a
standardised feature space. The work is grouped by entity with
``applyInPandas``: one group is one entity's days, bounded by the calendar,
and each day's distances to its earlier days are one vectorised numpy pass,
so memory stays linear in the days. No pair of rows is ever materialised as a
Spark row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Decimal places at which two distances count as equal.
TIE_DECIMALS = 9


def _standardise(x: np.ndarray) -> np.ndarray:
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    z = np.zeros_like(x)
    ok = sd > 0
    z[:, ok] = (x[:, ok] - mean[ok]) / sd[ok]
    return z


def earlier_neighbours(pdf: pd.DataFrame, entity: str, order: str, features: list[str],
                       k: int) -> pd.DataFrame:
    """k nearest earlier rows per row of one entity; ties go to the later row."""
    pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
    z = _standardise(pdf[features].to_numpy(dtype="float64"))
    keys = pdf[order].to_numpy()
    ent = pdf[entity].iloc[0] if len(pdf) else None
    out_key, out_rank, out_other, out_dist = [], [], [], []
    for i in range(1, len(pdf)):
        dist = np.sqrt(((z[:i] - z[i]) ** 2).sum(axis=1))
        # Distances are compared at 1e-9 so that rounding noise does not break a true tie.
        ranked = np.round(dist, TIE_DECIMALS)
        idx = np.arange(i)
        if i > k:
            cut = np.partition(ranked, k - 1)[k - 1]
            idx = np.nonzero(ranked <= cut)[0]
        # Nearest first; among equal distances the later day first.
        best = idx[np.lexsort((-idx, ranked[idx]))][:k]
        out_key.extend([keys[i]] * len(best))
        out_rank.extend(range(1, len(best) + 1))
        out_other.extend(keys[best])
        out_dist.extend(dist[best])
    return pd.DataFrame({entity: [ent] * len(out_key), order: out_key, "rank": out_rank,
                         "other": out_other, "distance": out_dist})


def nearest_earlier(df: DataFrame, entity: str, order: str, features: list[str], k: int,
                    schema: str) -> DataFrame:
    """Apply :func:`earlier_neighbours` per entity. ``schema`` gives the five output
    columns in the order entity, order key, rank, neighbour's order key, distance."""
    names = [part.strip().split()[0] for part in schema.split(",")]

    def per_entity(pdf: pd.DataFrame) -> pd.DataFrame:
        out = earlier_neighbours(pdf, entity, order, features, k)
        out.columns = names
        return out

    cols = [entity, order, *features]
    return df.select(*cols).groupBy(entity).applyInPandas(per_entity, schema)
