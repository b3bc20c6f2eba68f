"""The daily weather summary: one row per location, date and gust direction.

The gust direction is a grouping key, reported as ``dominant_wind_dir``; a day
with several directions gives several rows. A NULL location key is a group of
its own. The aggregation is partial on the map side and final after one shuffle
on the three keys; because a key includes the day, even the busiest location is
spread over many small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.measures import rain_score, summary_measures

SUMMARY_COLUMNS = [
    "location_key", "date_key", "avg_temp", "max_temp", "min_temp",
    "avg_humidity", "total_rainfall", "dominant_wind_dir", "rain_probability",
]

SUMMARY_SCHEMA = ("location_key bigint, date_key int, avg_temp double, max_temp double, min_temp double, "
                  "avg_humidity double, total_rainfall double, dominant_wind_dir string, rain_probability double")

SUMMARY_KEY = ["location_key", "date_key", "dominant_wind_dir"]


def daily_summary(conformed: DataFrame) -> DataFrame:
    """Daily summary straight from conformed observations.

    Equal to the star-schema query because every fact matches exactly one
    condition row and one date row; skipping the joins saves two broadcasts.
    """
    return (conformed
            .groupBy("location_key", "date_key", F.col("wind_gust_dir").alias("dominant_wind_dir"))
            .agg(*summary_measures(), F.avg(rain_score("rain_tomorrow")).alias("rain_probability"))
            .select(*SUMMARY_COLUMNS))


def star_summary(fact: DataFrame, dim_condition: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily summary over the star schema: facts join the condition and date
    dimensions (inner: facts without a match drop out), then group.

    The condition dimension has at most one row per gust direction and rain
    label; the date dimension one row per day. Both are small enough for Spark to
    broadcast, so the fact table is not shuffled for the joins.
    """
    cond = dim_condition.select("condition_key", "wind_gust_dir", "rain_tomorrow")
    dates = dim_date.select("date_key")
    joined = (fact.join(cond, "condition_key", "inner")
                  .join(dates, "date_key", "inner"))
    return (joined
            .groupBy("location_key", "date_key", F.col("wind_gust_dir").alias("dominant_wind_dir"))
            .agg(*summary_measures(), F.avg(rain_score("rain_tomorrow")).alias("rain_probability"))
            .select(*SUMMARY_COLUMNS))


def summary_lineage(conformed: DataFrame) -> DataFrame:
    """The files that each row of the daily summary was computed from.

    ``conformed`` has ``source_file``, too. A file whose reports were all replaced by
    newer versions does not appear.
    """
    return (conformed.groupBy("location_key", "date_key", F.col("wind_gust_dir").alias("dominant_wind_dir"), "source_file")
            .agg(F.count("*").alias("reports"), F.sum("rainfall").alias("rainfall"),
                 F.max("ingested_at").alias("last_ingested_at")))


def with_conformed_sql(conformed_sql: str, query: str) -> str:
    """Put the conformed-observations SQL in front of a query over ``conformed``."""
    query = query.strip()
    if query.upper().startswith("WITH "):
        return f"WITH conformed AS ({conformed_sql}),\n{query[5:]}"
    return f"WITH conformed AS ({conformed_sql})\n{query}"


# The daily summary in DuckDB SQL over conformed observations.
DAILY_SUMMARY_SQL = """
SELECT location_key, date_key,
       avg((min_temp + max_temp) / 2) AS avg_temp,
       max(max_temp) AS max_temp,
       min(min_temp) AS min_temp,
       avg((humidity9am + humidity3pm) / 2) AS avg_humidity,
       sum(rainfall) AS total_rainfall,
       wind_gust_dir AS dominant_wind_dir,
       avg(CASE rain_tomorrow WHEN 'Yes' THEN 1.0::DOUBLE WHEN 'No' THEN 0.0::DOUBLE ELSE 0.5::DOUBLE END)
           AS rain_probability
FROM conformed
GROUP BY location_key, date_key, wind_gust_dir
"""

# Over ``conformed`` and ``weather_obs``, whose copies of a report are equal.
SUMMARY_LINEAGE_SQL = """
SELECT location_key, date_key, wind_gust_dir AS dominant_wind_dir, source_file, count(*) AS reports,
       sum(rainfall) AS rainfall, max(ingested_at) AS last_ingested_at
FROM conformed JOIN (SELECT DISTINCT obs_id, ingested_at, source_file FROM weather_obs) USING (obs_id, ingested_at)
GROUP BY ALL
"""
