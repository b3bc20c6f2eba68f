"""Rain systems: rain that moves from place to place, put together into single events.

A day with enough rain at a location belongs to the same system as rain at most
300 km away on the same day, the day before or the day after. Consecutive rain
days of one location are joined into spells first; the graph that links spells is
much smaller than one of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.conform import date_key
from nimbus.operators.components import components
from nimbus.operators.near_points import near_points
from nimbus.operators.runs import day_runs
from nimbus.session import checkpoint_dir

# Rain from which on a day counts, mm, and how far the rain of one system may be apart.
RAIN_DAY_MM = 5.0
REACH_KM = 300.0
# Mean rainfall this close below the threshold reaches it: it differs by rounding only.
ROUNDING = 1e-9


def rain_systems(daily: DataFrame, locations: DataFrame, least_mm: float = RAIN_DAY_MM,
                 max_km: float = REACH_KM) -> DataFrame:
    """One row per rain system: first and last day, extent and rainfall.

    ``daily`` has one row per location and day. ``start_location_key`` is the least
    location with rain on the first day. Rain without any link is a system of its own.
    """
    checkpoint_dir(daily.sparkSession)
    rain = daily.select("location_key", "obs_date", "rainfall")
    spells = day_runs(rain, ["location_key"], "obs_date", F.col("rainfall") >= least_mm - ROUNDING,
                      [F.sum("rainfall").alias("rainfall"), F.max("rainfall").alias("peak")])
    spells = spells.withColumn("spell", F.struct("start_date", "location_key")).checkpoint()  # read four times below

    near = near_points(locations, locations, "location_key", max_km).where("a < b").select(F.col("a").alias("location_key"), "b")
    reached = spells.select("location_key", F.col("spell").alias("a"), F.explode(
        F.sequence(F.date_sub("start_date", 1), F.date_add("end_date", 1))).alias("day")).join(near, "location_key")
    wet = spells.select(F.col("location_key").alias("b"), F.col("spell").alias("other"),
                        F.explode(F.sequence("start_date", "end_date")).alias("day"))
    links = reached.join(wet, ["b", "day"]).select("a", F.col("other").alias("b")).distinct()

    system = components(links).withColumnRenamed("node", "spell")
    by_location = (spells.join(system, "spell", "left")
                   .groupBy(F.coalesce("component", "spell").alias("system"), "location_key")
                   .agg(F.min("spell").alias("first"), F.max("end_date").alias("end_date"), F.sum("days").alias("days"),
                        F.sum("rainfall").alias("rainfall"), F.max("peak").alias("peak")))
    return (by_location.groupBy("system")
            .agg(F.min("first").alias("first"), F.max("end_date").alias("end_date"), F.count("*").alias("locations"),
                 F.sum("days").alias("location_days"), F.sum("rainfall").alias("total_rainfall"),
                 F.max("peak").alias("peak_rainfall"))
            .select(date_key("first.start_date").alias("start_date_key"), F.col("first.location_key").alias("start_location_key"),
                    date_key("end_date").alias("end_date_key"), "locations", "location_days", "total_rainfall", "peak_rainfall"))
