"""Keep the current version of each record.

A corrected report repeats its id with a later load time; an exact repeat has
the same id and load time. ``row_number() = 1`` over the id lets Spark plan a
partial window-group limit before the shuffle, so every input partition sends at
most one row per id: a hot id made of millions of copies costs one row per map
task, not one task holding all copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | list[str] = "obs_id", version: str = "ingested_at") -> DataFrame:
    """One row per ``key``: a row with the greatest ``version`` (its copies are equal)."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))
