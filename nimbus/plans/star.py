"""The star schema: one fact table and three dimensions.

Surrogate keys are computed from the natural keys by formula, so building the
fact table needs no join and no global numbering window:

* ``date_key`` is the date as the integer yyyymmdd;
* ``condition_key`` encodes the gust direction (1..16 for the compass codes,
  17 for ``Unknown``) times 10 plus the rain label (1 ``Yes``, 2 ``No``,
  3 ``Unknown``). Both parts come from closed lists, so the key is stable
  across loads and can be decoded again;
* ``location_key`` is the key of the reference list of locations.

The dimensions are derived from the fact rows with map-side partial
aggregation (they hold at most one row per day and 51 condition rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.conform import COMPASS_CODES, RAIN_LABELS, UNKNOWN, date_from_key

FACT_COLUMNS = ["obs_id", "location_key", "date_key", "condition_key",
                "min_temp", "max_temp", "humidity9am", "humidity3pm", "rainfall"]

DIM_LOCATION_COLUMNS = ["location_key", "location", "region", "latitude", "longitude", "elevation_m"]

_DIRECTIONS = COMPASS_CODES + [UNKNOWN]


def condition_key(wind_gust_dir: Column | str, rain_tomorrow: Column | str) -> Column:
    """Surrogate key of a (gust direction, rain label) pair, both conformed."""
    d = F.col(wind_gust_dir) if isinstance(wind_gust_dir, str) else wind_gust_dir
    r = F.col(rain_tomorrow) if isinstance(rain_tomorrow, str) else rain_tomorrow
    dir_pos = F.array_position(F.array(*[F.lit(x) for x in _DIRECTIONS]), d)
    label_pos = F.array_position(F.array(*[F.lit(x) for x in RAIN_LABELS]), r)
    return (dir_pos * 10 + label_pos).cast("bigint")


def fact_weather(conformed: DataFrame) -> DataFrame:
    """One fact per conformed observation with its three keys and five measures."""
    return conformed.select(
        "obs_id", "location_key", "date_key",
        condition_key("wind_gust_dir", "rain_tomorrow").alias("condition_key"),
        "min_temp", "max_temp", "humidity9am", "humidity3pm", "rainfall")


def dim_date(facts_or_conformed: DataFrame) -> DataFrame:
    """One row per observed date: ``date_key`` (yyyymmdd) and the date."""
    keys = facts_or_conformed.select("date_key").distinct()
    return keys.select("date_key", date_from_key("date_key").alias("obs_date"))


def with_condition(facts: DataFrame) -> DataFrame:
    """Add the gust direction and the rain label that ``condition_key`` stands for."""
    dirs = F.array(*[F.lit(x) for x in _DIRECTIONS])
    labels = F.array(*[F.lit(x) for x in RAIN_LABELS])
    k = F.col("condition_key")
    return (facts.withColumn("wind_gust_dir", F.element_at(dirs, F.floor(k / 10).cast("int")))
                 .withColumn("rain_tomorrow", F.element_at(labels, (k % 10).cast("int"))))


def dim_weather_condition(facts: DataFrame) -> DataFrame:
    """One row per observed (gust direction, rain label) pair, decoded from the key."""
    return with_condition(facts.select("condition_key").distinct())


def dim_weather_condition_from_conformed(conformed: DataFrame) -> DataFrame:
    """Same rows as :func:`dim_weather_condition`, from conformed observations."""
    pairs = conformed.select("wind_gust_dir", "rain_tomorrow").distinct()
    return pairs.select(condition_key("wind_gust_dir", "rain_tomorrow").alias("condition_key"),
                        "wind_gust_dir", "rain_tomorrow")


def dim_location(locations: DataFrame) -> DataFrame:
    """The reference list of locations, unchanged."""
    return locations.select(*DIM_LOCATION_COLUMNS)
