"""Conformed observations: the current, typed and cleaned version of every usable report.

This is the base of the star schema and of every climate query. The pipeline is

1. keep the latest version of each ``obs_id`` (corrections win, copies collapse);
2. parse the observation day and drop reports without a real calendar date;
3. match the location text against the reference list of locations;
4. conform compass codes and rain labels, and turn NaN measures into NULL.

Location matching works on the distinct spellings of the column: normalising a
few hundred distinct names in Python and joining the result back keeps the
per-row work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions import conform as C
from nimbus.operators.versions import latest_versions

CONFORMED_COLUMNS = [
    "obs_id", "station_id", "location_key", "obs_date", "date_key",
    "min_temp", "max_temp", "rainfall", "evaporation", "sunshine",
    "wind_gust_dir", "wind_gust_speed", "wind_dir9am", "wind_dir3pm",
    "wind_speed9am", "wind_speed3pm", "humidity9am", "humidity3pm",
    "pressure9am", "pressure3pm", "cloud9am", "cloud3pm", "temp9am", "temp3pm",
    "rain_today", "rain_tomorrow", "ingested_at",
]


def canonical_location_keys(locations: DataFrame) -> DataFrame:
    """``match_key -> location_key, canonical`` for the reference list of locations.

    Should two reference names share a match key, the smaller key wins so a
    spelling never matches twice.
    """
    keyed = locations.select(
        C.location_match_key(F.col("location")).alias("match_key"),
        "location_key", F.col("location").alias("canonical"))
    return (keyed.where(F.col("match_key").isNotNull())
                 .groupBy("match_key")
                 .agg(F.min_by(F.struct("location_key", "canonical"), "location_key").alias("m"))
                 .select("match_key", "m.location_key", "m.canonical"))


def location_spelling_map(spellings: DataFrame, locations: DataFrame) -> DataFrame:
    """For each distinct raw spelling (column ``location``): its location_key and
    canonical name, both NULL when it matches no reference location."""
    keyed = spellings.withColumn("match_key", C.location_match_key(F.col("location")))
    return keyed.join(canonical_location_keys(locations), "match_key", "left").select("location", "location_key", "canonical")


def attach_location_key(obs: DataFrame, locations: DataFrame, spellings_from: DataFrame | None = None) -> DataFrame:
    """Add ``location_key`` to rows with a raw ``location`` column.

    The distinct spellings (from ``spellings_from``, default ``obs``) are
    normalised once and joined back; Spark broadcasts them when they are few.
    """
    source = spellings_from if spellings_from is not None else obs
    spellings = source.select("location").where(F.col("location").isNotNull()).distinct()
    mapping = location_spelling_map(spellings, locations).select("location", "location_key")
    return obs.join(mapping, "location", "left")


def conform_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type and clean rows that already carry ``location_key``; drop rows without a
    usable date. Columns in ``keep`` are taken along. No version rule is applied here."""
    obs_date = C.parse_obs_date(F.col("obs_date"))
    out = rows.select(
        "obs_id", "station_id", "location_key",
        obs_date.alias("obs_date"),
        *[C.nan_to_null(F.col(m)).alias(m) for m in ("min_temp", "max_temp", "rainfall",
                                                      "evaporation", "sunshine")],
        C.compass_code("wind_gust_dir").alias("wind_gust_dir"),
        C.nan_to_null(F.col("wind_gust_speed")).alias("wind_gust_speed"),
        C.compass_code("wind_dir9am").alias("wind_dir9am"),
        C.compass_code("wind_dir3pm").alias("wind_dir3pm"),
        *[C.nan_to_null(F.col(m)).alias(m) for m in ("wind_speed9am", "wind_speed3pm",
                                                      "humidity9am", "humidity3pm",
                                                      "pressure9am", "pressure3pm",
                                                      "cloud9am", "cloud3pm", "temp9am", "temp3pm")],
        C.rain_label("rain_today").alias("rain_today"),
        C.rain_label("rain_tomorrow").alias("rain_tomorrow"),
        "ingested_at", *keep,
    ).where(F.col("obs_date").isNotNull())
    return out.withColumn("date_key", C.date_key("obs_date")).select(*CONFORMED_COLUMNS, *keep)


def conformed_observations(obs: DataFrame, locations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current, typed and conformed version of every usable observation report."""
    current = latest_versions(obs, "obs_id", "ingested_at")
    return conform_rows(attach_location_key(current, locations, spellings_from=obs), keep)


def location_name_resolution(obs: DataFrame, locations: DataFrame) -> DataFrame:
    """Every raw location spelling (NULL being one value) with its row count,
    matched location key and canonical name."""
    counts = obs.groupBy(F.col("location").alias("raw_location")).agg(F.count(F.lit(1)).alias("rows"))
    mapping = (location_spelling_map(counts.select(F.col("raw_location").alias("location")), locations)
               .withColumnRenamed("location", "spelling"))
    return (counts.join(mapping, counts["raw_location"].eqNullSafe(mapping["spelling"]), "left")
                  .select("raw_location", "rows", "location_key", "canonical"))


# Conformed observations in DuckDB SQL over the delivered tables, used by the
# tests as an independent statement of the cleaning rules.
CONFORMED_OBSERVATIONS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) AS rn
    FROM weather_obs
), cur AS (
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
), canon AS (
    SELECT lower(nfc_normalize(trim(regexp_replace(nfc_normalize(location), '\\s+', ' ', 'g')))) AS k,
           min(location_key) AS location_key
    FROM weather_locations GROUP BY 1
), prepared AS (
    SELECT cur.*,
           trim(obs_date) AS d_txt,
           lower(nfc_normalize(trim(regexp_replace(nfc_normalize(location), '\\s+', ' ', 'g')))) AS lk
    FROM cur
), typed AS (
    SELECT p.*,
           CASE WHEN regexp_full_match(d_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(d_txt, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(d_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN CAST(try_strptime(d_txt, '%d/%m/%Y') AS DATE) END AS d
    FROM prepared p
)
SELECT obs_id, station_id,
       CASE WHEN lk IN ('', 'na') THEN NULL ELSE canon.location_key END AS location_key,
       d AS obs_date,
       CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       CASE WHEN isnan(min_temp) THEN NULL ELSE min_temp END AS min_temp,
       CASE WHEN isnan(max_temp) THEN NULL ELSE max_temp END AS max_temp,
       CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS rainfall,
       CASE WHEN isnan(evaporation) THEN NULL ELSE evaporation END AS evaporation,
       CASE WHEN isnan(sunshine) THEN NULL ELSE sunshine END AS sunshine,
       CASE WHEN upper(trim(wind_gust_dir)) IN ('N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW')
            THEN upper(trim(wind_gust_dir)) ELSE 'Unknown' END AS wind_gust_dir,
       CASE WHEN isnan(wind_gust_speed) THEN NULL ELSE wind_gust_speed END AS wind_gust_speed,
       CASE WHEN upper(trim(wind_dir9am)) IN ('N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW')
            THEN upper(trim(wind_dir9am)) ELSE 'Unknown' END AS wind_dir9am,
       CASE WHEN upper(trim(wind_dir3pm)) IN ('N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW')
            THEN upper(trim(wind_dir3pm)) ELSE 'Unknown' END AS wind_dir3pm,
       CASE WHEN isnan(wind_speed9am) THEN NULL ELSE wind_speed9am END AS wind_speed9am,
       CASE WHEN isnan(wind_speed3pm) THEN NULL ELSE wind_speed3pm END AS wind_speed3pm,
       CASE WHEN isnan(humidity9am) THEN NULL ELSE humidity9am END AS humidity9am,
       CASE WHEN isnan(humidity3pm) THEN NULL ELSE humidity3pm END AS humidity3pm,
       CASE WHEN isnan(pressure9am) THEN NULL ELSE pressure9am END AS pressure9am,
       CASE WHEN isnan(pressure3pm) THEN NULL ELSE pressure3pm END AS pressure3pm,
       CASE WHEN isnan(cloud9am) THEN NULL ELSE cloud9am END AS cloud9am,
       CASE WHEN isnan(cloud3pm) THEN NULL ELSE cloud3pm END AS cloud3pm,
       CASE WHEN isnan(temp9am) THEN NULL ELSE temp9am END AS temp9am,
       CASE WHEN isnan(temp3pm) THEN NULL ELSE temp3pm END AS temp3pm,
       CASE lower(trim(rain_today)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' ELSE 'Unknown' END AS rain_today,
       CASE lower(trim(rain_tomorrow)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' ELSE 'Unknown' END AS rain_tomorrow,
       ingested_at
FROM typed LEFT JOIN canon ON typed.lk = canon.k
WHERE d IS NOT NULL
"""
