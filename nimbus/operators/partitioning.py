"""Spreading small inputs over the cluster's task slots."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the task slots when it arrives as fewer splits.

    A small file written as one row group reads as a single task; when the
    work per row is heavy (text parsing) that serialises it on one core. A
    large input already has more splits than slots and is returned unchanged,
    so no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
