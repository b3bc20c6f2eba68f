"""Every published version of the daily summary, with the days on which it was valid.

A report counts from the day it was loaded until a newer version of it is loaded.
Reports of one summary row that count over the same days are aggregated first;
the row's versions are then put together from these parts at each day on which one
of them begins or ends. So the work grows with the changes, not with the load days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.measures import midpoint, rain_score
from nimbus.operators.versions import latest_versions
from nimbus.plans.analytics import value_changed
from nimbus.plans.observations import attach_location_key, conform_rows
from nimbus.plans.summary import SUMMARY_COLUMNS, SUMMARY_KEY

MEASURES = [c for c in SUMMARY_COLUMNS if c not in SUMMARY_KEY]



def _means() -> dict[str, Column]:
    """What the means of a summary row are taken over."""
    return {"avg_temp": midpoint("min_temp", "max_temp"), "avg_humidity": midpoint("humidity9am", "humidity3pm"),
            "rain_probability": rain_score("rain_tomorrow")}


def reports_over_time(obs: DataFrame, locations: DataFrame) -> DataFrame:
    """Conformed versions of all reports with the days ``loaded`` and ``replaced`` (NULL: still current).

    Of several versions loaded on one day the last counts.
    """
    daily = latest_versions(obs.withColumn("loaded", F.to_date("ingested_at")), ["obs_id", "loaded"], "ingested_at")
    later = F.lead("loaded").over(Window.partitionBy("obs_id").orderBy("loaded"))
    return conform_rows(attach_location_key(daily.withColumn("replaced", later), locations, spellings_from=obs),
                        keep=("loaded", "replaced"))


def summary_revision_history(obs: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per summary row and unbroken series of load days with the same measures.

    ``valid_from`` is the first load day of a series and ``valid_to`` the first one
    after it, NULL for what is published now. The summary as of a day is the rows
    with ``valid_from`` up to that day and ``valid_to`` NULL or later.
    """
    means = _means()
    parts = (reports_over_time(obs, locations).withColumnRenamed("wind_gust_dir", "dominant_wind_dir")
             .groupBy(*SUMMARY_KEY, "loaded", "replaced")
             .agg(F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
                  F.sum("rainfall").alias("total_rainfall"),
                  *[F.sum(value).alias(f"{name}_sum") for name, value in means.items()],
                  *[F.count(value).alias(f"{name}_count") for name, value in means.items()]))

    row = Window.partitionBy(*SUMMARY_KEY)
    days = F.array_sort(F.array_union(F.collect_set("loaded").over(row), F.collect_set("replaced").over(row)))
    spans = F.transform("days", lambda day, i: F.struct(day.alias("day"), F.get("days", i + 1).alias("until")))
    counted = F.filter(spans, lambda span: (span["day"] >= F.col("loaded")) & (
        F.col("replaced").isNull() | (span["day"] < F.col("replaced"))))
    published = (parts.withColumn("days", days).withColumn("span", F.explode(counted))
                 .groupBy(*SUMMARY_KEY, "span")
                 .agg(F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
                      F.sum("total_rainfall").alias("total_rainfall"),
                      *[(F.sum(f"{name}_sum") / F.nullif(F.sum(f"{name}_count"), F.lit(0))).alias(name) for name in means])
                 .select(*SUMMARY_KEY, "span.day", "span.until", F.struct(*MEASURES).alias("now")))

    in_order = row.orderBy("day")
    before = published.withColumn("before", F.lag(F.struct("until", "now")).over(in_order))
    changed = reduce(Column.__or__, [value_changed(F.col(f"before.now.{m}"), F.col(f"now.{m}")) for m in MEASURES])
    begins = F.col("before").isNull() | ~F.col("before.until").eqNullSafe(F.col("day")) | changed
    series = before.withColumn("series", F.sum(begins.cast("int")).over(in_order))
    # The measures of a series are equal but for rounding, so any of them will do.
    return (series.groupBy(*SUMMARY_KEY, "series")
            .agg(*[F.min(f"now.{m}").alias(m) for m in MEASURES], F.min("day").alias("valid_from"),
                 F.when(F.bool_and(F.col("until").isNotNull()), F.max("until")).alias("valid_to"))
            .select(*SUMMARY_COLUMNS, "valid_from", "valid_to"))
