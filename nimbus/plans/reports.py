"""Reports over the daily summary: the newest rows, a preview, a location's
history and trend, and each location's latest figures.

Top-n queries use ``orderBy(...).limit(n)``, which Spark plans as a per-partition
top-n followed by a merge of n rows per partition (``TakeOrderedAndProject``),
never a global sort. The latest row per location uses ``row_number() = 1``,
which Spark limits per group before and after the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.plans.summary import SUMMARY_COLUMNS
from nimbus.sources.json_records import json_record

# Rows served by the newest-rows report and by the preview.
RECENT_ROWS = 10
PREVIEW_ROWS = 20


def _tie_break() -> list:
    """Order among rows of one day: location, then gust direction, NULLs last."""
    return [F.col("location_key").asc_nulls_last(), F.col("dominant_wind_dir").asc_nulls_last()]


def recent_summaries(summary: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` rows with the greatest ``date_key`` (rows, not days), newest first."""
    return summary.orderBy(F.col("date_key").desc(), *_tie_break()).limit(n)


def recent_summaries_json(summary: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The newest rows, each with its nine fields as one JSON object (NULL as null)."""
    record = json_record(SUMMARY_COLUMNS)
    return (recent_summaries(summary, n)
            .select("location_key", "date_key", "dominant_wind_dir", record.alias("record")))


def summary_preview(summary: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` rows of the summary: a plain limit, no ordering and no sort."""
    return summary.limit(n)


def location_list(summary: DataFrame) -> DataFrame:
    """Distinct non-NULL location keys, ascending."""
    return (summary.select("location_key").where(F.col("location_key").isNotNull())
                   .distinct().orderBy("location_key"))


def first_location(conformed: DataFrame) -> DataFrame:
    """The conformed rows of the smallest location key, the report's first choice.

    The key is found on that column alone and joined back as one row, before
    anything is grouped.
    """
    chosen = F.broadcast(conformed.agg(F.min("location_key").alias("chosen_key")))
    return conformed.join(chosen, F.col("location_key") == F.col("chosen_key")).drop("chosen_key")


def location_history(summary: DataFrame, location_key: int | None = None) -> DataFrame:
    """The summary rows of one location (or all of ``summary``), oldest first.

    On a stored summary the filter reaches the Parquet scan.
    """
    rows = summary if location_key is None else summary.where(F.col("location_key") == F.lit(location_key))
    return rows.orderBy("date_key", F.col("dominant_wind_dir").asc_nulls_last())


def temperature_trend(summary: DataFrame, location_key: int | None = None) -> DataFrame:
    """One location's minimum, mean and maximum temperature by date, oldest first."""
    return location_history(summary, location_key).select(
        "date_key", "dominant_wind_dir", "min_temp", "avg_temp", "max_temp")


def latest_per_location(summary: DataFrame) -> DataFrame:
    """For every non-NULL location, one of its rows with the newest date, whole."""
    w = Window.partitionBy("location_key").orderBy(
        F.col("date_key").desc(), F.col("dominant_wind_dir").asc_nulls_last())
    return (summary.where(F.col("location_key").isNotNull())
                   .withColumn("_rank", F.row_number().over(w))
                   .where(F.col("_rank") == 1)
                   .select(*SUMMARY_COLUMNS))


def _display(value, decimals: int, unit: str):
    """Value rounded half-to-even to ``decimals`` places, then the unit; NULL shows as 'nan'.

    ``format_number`` rounds the exact binary value half to even, as Python's
    ``'%.1f'`` does; its grouping commas are removed.
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    text = F.call_function("format_number", value, F.lit(pattern))
    return F.concat(F.coalesce(F.regexp_replace(text, ",", ""), F.lit("nan")), F.lit(unit))


def latest_kpis(summary: DataFrame) -> DataFrame:
    """Headline figures of each location's newest row as display text."""
    latest = latest_per_location(summary)
    return latest.select(
        "location_key", "date_key",
        _display(F.col("avg_temp"), 1, " °C").alias("avg_temp_text"),
        _display(F.col("max_temp"), 1, " °C").alias("max_temp_text"),
        _display(F.col("total_rainfall"), 1, " mm").alias("rainfall_text"),
        _display(F.col("rain_probability") * 100, 0, " %").alias("rain_chance_text"),
    )


def named_summary(summary: DataFrame, dim_location: DataFrame, keys: list[int] | None = None,
                  first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Summary rows with their location's name and region.

    ``keys`` and the two dates (inclusive) are optional. On a stored summary the
    filters reach the scan: months outside the dates are not read.
    """
    rows = summary
    if keys is not None:
        rows = rows.where(F.col("location_key").isin(keys))
    for day, compare in ((first, "__ge__"), (last, "__le__")):
        if day is not None:
            month = F.col("year") * 100 + F.col("month")
            rows = rows.where(getattr(month, compare)(day.year * 100 + day.month)
                              & getattr(F.col("date_key"), compare)(day.year * 10000 + day.month * 100 + day.day))
    names = dim_location.select("location_key", "location", "region")
    rest = [c for c in SUMMARY_COLUMNS if c != "location_key"]
    return rows.join(names, "location_key", "left").select("location_key", "location", "region", *rest)
