"""Estimates from nearby locations: gap-free daily series and monthly rainfall maps.

An estimate is the mean of the values at most 300 km away, each weighted by
1 / distance squared. Candidates come from the pairs of points that are near each
other; values are then looked up by location and date (or month), so the work
grows with the estimates needed and the neighbours of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.conform import date_key
from nimbus.operators.near_points import near_points

# Locations farther away than this say nothing about a place.
REACH_KM = 300.0

# Degrees between the points of the rainfall map.
GRID_STEP = 0.5

SERIES_MEASURES = ["min_temp", "max_temp", "rainfall"]


def _weighted_mean(value: Column) -> Column:
    """Mean of the non-NULL values weighted by 1 / distance squared; below 1 km counts as 1 km."""
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(1.0)), 2)
    return F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))


def complete_daily_series(daily: DataFrame, locations: DataFrame, max_km: float = REACH_KM) -> DataFrame:
    """Every location's days from its first to its last, missing values estimated from nearby locations.

    Only values reported for the same day are used, never other estimates.
    ``estimated`` names the estimated values of a row.
    """
    own = daily.select("location_key", "obs_date", *SERIES_MEASURES)
    spans = own.groupBy("location_key").agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    days = spans.select("location_key", F.explode(F.sequence("first", "last")).alias("obs_date"))
    series = days.join(own, ["location_key", "obs_date"], "left")
    missing = F.lit(False)
    for measure in SERIES_MEASURES:
        missing = missing | F.col(measure).isNull()
    near = near_points(locations, locations, "location_key", max_km).where(F.col("a") != F.col("b"))
    asked = series.where(missing).select(F.col("location_key").alias("a"), "obs_date").join(near, "a")
    others = own.withColumnRenamed("location_key", "b")
    estimates = (asked.join(others, ["b", "obs_date"]).groupBy(F.col("a").alias("location_key"), "obs_date")
                 .agg(*[_weighted_mean(F.col(m)).alias(f"near_{m}") for m in SERIES_MEASURES]))
    estimated = F.array_compact(F.array(*[
        F.when(F.col(m).isNull() & F.col(f"near_{m}").isNotNull(), F.lit(m)) for m in SERIES_MEASURES]))
    return series.join(estimates, ["location_key", "obs_date"], "left").select(
        "location_key", date_key("obs_date").alias("date_key"),
        *[F.coalesce(m, f"near_{m}").alias(m) for m in SERIES_MEASURES], estimated.alias("estimated"))


def monthly_rainfall_grid(daily: DataFrame, locations: DataFrame, step: float = GRID_STEP,
                          max_km: float = REACH_KM) -> DataFrame:
    """Mean daily rainfall by month on a regular grid over all locations.

    Grid points are multiples of ``step`` degrees; those without a location within
    reach that has rainfall for the month give no row.
    """
    def lines(name: str) -> Column:
        """The multiples of the step from the least to the greatest value."""
        first, last = F.ceil(F.min(name) / step), F.floor(F.max(name) / step)
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))

    grid = (locations.agg(lines("latitude").alias("rows"), lines("longitude").alias("columns"))
            .select(F.explode("rows").alias("row"), "columns").select("row", F.explode("columns").alias("column"))
            .select(F.struct("row", "column").alias("point"),
                    (F.col("row") * step).alias("latitude"), (F.col("column") * step).alias("longitude")))
    near = near_points(grid, locations.withColumnRenamed("location_key", "point"), "point", max_km)
    monthly = (daily.where(F.col("rainfall").isNotNull())
               .groupBy(F.col("location_key").alias("b"), F.trunc("obs_date", "month").alias("month"))
               .agg(F.avg("rainfall").alias("rainfall")))
    return (near.join(monthly, "b").groupBy("month", "a")
            .agg(_weighted_mean(F.col("rainfall")).alias("rainfall"), F.count("*").alias("locations"))
            .select("month", (F.col("a.row") * step).alias("latitude"), (F.col("a.column") * step).alias("longitude"),
                    "rainfall", "locations"))


# --- the same in DuckDB SQL over ``daily`` and ``weather_locations``, for tests ------------------

DISTANCE_SQL = """2 * 6371.0 * asin(sqrt(least(1.0, power(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
    + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * power(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""

_ESTIMATE = "sum(o.{m} * w) / sum(w) FILTER (WHERE o.{m} IS NOT NULL) AS {m}"

COMPLETE_DAILY_SERIES_SQL = f"""
WITH near AS (
    SELECT a.location_key AS a, b.location_key AS b, {DISTANCE_SQL.format(a='a', b='b')} AS km
    FROM weather_locations a, weather_locations b WHERE a.location_key <> b.location_key),
days AS (
    SELECT location_key, CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date
    FROM daily GROUP BY 1),
e AS (
    SELECT d.location_key, d.obs_date, {', '.join(_ESTIMATE.format(m=m) for m in SERIES_MEASURES)}
    FROM days d JOIN (SELECT *, 1 / power(greatest(km, 1.0), 2) AS w FROM near WHERE km <= 300.0) n ON n.a = d.location_key
    JOIN daily o ON o.location_key = n.b AND o.obs_date = d.obs_date GROUP BY 1, 2)
SELECT d.location_key, CAST(strftime(d.obs_date, '%Y%m%d') AS INTEGER) AS date_key,
       {', '.join(f'coalesce(o.{m}, e.{m}) AS {m}' for m in SERIES_MEASURES)},
       list_filter([{', '.join(f"CASE WHEN o.{m} IS NULL AND e.{m} IS NOT NULL THEN '{m}' END" for m in SERIES_MEASURES)}],
                   lambda x: x IS NOT NULL) AS estimated
FROM days d LEFT JOIN daily o USING (location_key, obs_date) LEFT JOIN e USING (location_key, obs_date)
"""

MONTHLY_RAINFALL_GRID_SQL = f"""
WITH edges AS (
    SELECT CAST(ceil(min(latitude) * 2) AS BIGINT) AS s, CAST(floor(max(latitude) * 2) AS BIGINT) AS n,
           CAST(ceil(min(longitude) * 2) AS BIGINT) AS w, CAST(floor(max(longitude) * 2) AS BIGINT) AS e
    FROM weather_locations),
grid AS (
    SELECT latitude / 2.0::DOUBLE AS latitude, longitude / 2.0::DOUBLE AS longitude
    FROM (SELECT unnest(range(s, n + 1)) AS latitude FROM edges), (SELECT unnest(range(w, e + 1)) AS longitude FROM edges)),
near AS (
    SELECT g.latitude, g.longitude, l.location_key, {DISTANCE_SQL.format(a='g', b='l')} AS km FROM grid g, weather_locations l),
monthly AS (
    SELECT location_key, CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(rainfall) AS rainfall
    FROM daily WHERE rainfall IS NOT NULL GROUP BY 1, 2)
SELECT month, latitude, longitude, sum(rainfall / power(greatest(km, 1.0), 2)) / sum(1 / power(greatest(km, 1.0), 2)) AS rainfall,
       count(*) AS locations
FROM near JOIN monthly USING (location_key) WHERE km <= 300.0 GROUP BY 1, 2, 3
"""
