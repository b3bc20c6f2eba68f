"""Measures of the daily summary, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def midpoint(a: Column | str, b: Column | str) -> Column:
    """Mean of two columns; NULL when either is NULL."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return (a + b) / 2


def rain_score(label: Column | str) -> Column:
    """1.0 for ``Yes``, 0.0 for ``No``, 0.5 for anything else, NULL included."""
    c = F.col(label) if isinstance(label, str) else label
    return (F.when(c == "Yes", F.lit(1.0))
             .when(c == "No", F.lit(0.0))
             .otherwise(F.lit(0.5)))


def summary_measures() -> list[Column]:
    """The measures of one daily-summary group, in published column order."""
    return [
        F.avg(midpoint("min_temp", "max_temp")).alias("avg_temp"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        F.avg(midpoint("humidity9am", "humidity3pm")).alias("avg_humidity"),
        F.sum("rainfall").alias("total_rainfall"),
    ]
