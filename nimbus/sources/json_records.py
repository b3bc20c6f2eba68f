"""Rows as JSON records: one JSON object per row, NULL fields kept as ``null``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_record(columns: list[str]) -> Column:
    """The named columns of a row as one JSON object; NULL values are written as null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
