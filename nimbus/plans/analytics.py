"""Analyses over conformed observations: distributions, wind, outliers, sampling,
interpolation and change between loads.

All of them are aggregations and windows over built-in expressions.
Medians use Spark's exact ``percentile``; its partial buffer is a map from
distinct value to count, so a group's shuffle cost is bounded by its distinct
values, not by its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions import conform as C
from nimbus.operators.near_points import near_points
from nimbus.plans.summary import SUMMARY_KEY

# Gust speed bands in km/h, lower bound inclusive.
SPEED_BANDS = [(0.0, "<20"), (20.0, "20-39"), (40.0, "40-59"), (60.0, "60+")]

# Pressure change (3pm minus 9am, hPa) bands.
TENDENCY_FALLING_FAST = -4.0
TENDENCY_FALLING = -1.0
TENDENCY_RISING = 1.0


def approx_temperature_quantiles(conformed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of max_temp per location and year.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most n / accuracy.
    """
    rows = conformed.where(F.col("location_key").isNotNull() & F.col("max_temp").isNotNull())
    q = F.percentile_approx("max_temp", [0.1, 0.5, 0.9], accuracy)
    agg = (rows.groupBy("location_key", F.year("obs_date").alias("year"))
               .agg(F.count(F.lit(1)).alias("reports"), q.alias("_q")))
    return agg.select("location_key", "year", "reports",
                      F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


def approx_distinct_stations(conformed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per location and year."""
    rows = conformed.where(F.col("location_key").isNotNull() & F.col("station_id").isNotNull())
    return (rows.groupBy("location_key", F.year("obs_date").alias("year"))
                .agg(F.approx_count_distinct("station_id", rsd).alias("stations_estimate")))


def sampled_observations(conformed: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Independent Bernoulli sample of rows, reproducible whatever the partitioning.

    A row is kept when a hash of its report id and the seed, mapped to [0, 1),
    falls below ``fraction``: the decision depends on the row alone.
    """
    u = F.pmod(F.xxhash64(F.col("obs_id"), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (conformed.where(u < fraction)
                     .select("obs_id", "location_key", "date_key", "max_temp", "rainfall",
                             "rain_tomorrow"))


def station_outlier_flags(conformed: DataFrame, min_reports: int = 5,
                          threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each report's max_temp against the other reports of its
    location and day (median and median absolute deviation).

    Both medians are taken over the same window, so the reports are shuffled once.
    """
    rows = conformed.where(F.col("location_key").isNotNull() & F.col("max_temp").isNotNull()) \
                    .select("obs_id", "location_key", "date_key", "max_temp")
    there = Window.partitionBy("location_key", "date_key")
    scored = (rows.withColumn("n", F.count(F.lit(1)).over(there)).where(F.col("n") >= min_reports)
                  .withColumn("m", F.median("max_temp").over(there))
                  .withColumn("mad", F.median(F.abs(F.col("max_temp") - F.col("m"))).over(there)))
    z = F.when(F.col("mad") != 0, (F.col("max_temp") - F.col("m")) / (1.4826 * F.col("mad")))
    return scored.select("obs_id", "location_key", "date_key", "max_temp",
                         z.alias("robust_z"),
                         F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("outlier"))


def _speed_band(speed):
    band = F.lit(SPEED_BANDS[0][1])
    for lower, name in SPEED_BANDS[1:]:
        band = F.when(speed >= lower, F.lit(name)).otherwise(band)
    return band


def wind_rose(conformed: DataFrame) -> DataFrame:
    """Share of each location's gusts by compass direction and speed band."""
    rows = conformed.where(F.col("location_key").isNotNull()
                           & (F.col("wind_gust_dir") != C.UNKNOWN)
                           & F.col("wind_gust_speed").isNotNull())
    counts = (rows.groupBy("location_key", "wind_gust_dir",
                           _speed_band(F.col("wind_gust_speed")).alias("speed_band"))
                  .agg(F.count(F.lit(1)).alias("reports")))
    total = F.sum("reports").over(Window.partitionBy("location_key"))
    return counts.withColumn("share", F.col("reports") / total)


def wind_shift_matrix(conformed: DataFrame) -> DataFrame:
    """Morning-to-afternoon wind direction transitions per location."""
    rows = conformed.where(F.col("location_key").isNotNull()
                           & (F.col("wind_dir9am") != C.UNKNOWN)
                           & (F.col("wind_dir3pm") != C.UNKNOWN))
    counts = (rows.groupBy("location_key", F.col("wind_dir9am").alias("dir_9am"),
                           F.col("wind_dir3pm").alias("dir_3pm"))
                  .agg(F.count(F.lit(1)).alias("reports")))
    total = F.sum("reports").over(Window.partitionBy("location_key", "dir_9am"))
    return counts.withColumn("share_of_9am", F.col("reports") / total)


def pressure_tendency_rain_rate(conformed: DataFrame) -> DataFrame:
    """Next-day rain rate by the 9am-to-3pm pressure change."""
    rows = conformed.where(F.col("pressure9am").isNotNull() & F.col("pressure3pm").isNotNull()
                           & F.col("rain_tomorrow").isin("Yes", "No"))
    change = F.col("pressure3pm") - F.col("pressure9am")
    tendency = (F.when(change < TENDENCY_FALLING_FAST, F.lit("falling_fast"))
                 .when(change < TENDENCY_FALLING, F.lit("falling"))
                 .when(change <= TENDENCY_RISING, F.lit("steady"))
                 .otherwise(F.lit("rising")))
    return (rows.groupBy(tendency.alias("tendency"))
                .agg(F.count(F.lit(1)).alias("reports"),
                     F.avg((F.col("rain_tomorrow") == "Yes").cast("double")).alias("rain_rate")))


def diurnal_temperature_range(conformed: DataFrame) -> DataFrame:
    """Mean, greatest and inverted daily temperature ranges per location and month."""
    rows = conformed.where(F.col("location_key").isNotNull() & F.col("min_temp").isNotNull()
                           & F.col("max_temp").isNotNull())
    rng = F.col("max_temp") - F.col("min_temp")
    return (rows.groupBy("location_key", F.trunc("obs_date", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("reports"),
                     F.avg(rng).alias("mean_range"),
                     F.max(rng).alias("max_range"),
                     F.count_if(rng < 0).alias("inverted")))


def missing_temperature_fill(conformed: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Fill a station's missing max_temp by straight-line interpolation between its
    nearest earlier and later reported days (each at most ``max_gap_days`` away).

    Days with values and rows to fill are put in one frame per station; a range
    window over epoch days finds the neighbours without any join.
    """
    rows = conformed.where(F.col("station_id").isNotNull()).select(
        "obs_id", "station_id", "date_key", "max_temp", F.unix_date("obs_date").alias("day"))
    known = (rows.where(F.col("max_temp").isNotNull())
                 .groupBy("station_id", "day").agg(F.avg("max_temp").alias("value")))
    targets = rows.where(F.col("max_temp").isNull())
    frame = (known.select("station_id", "day", F.lit(None).cast("bigint").alias("obs_id"),
                          F.lit(None).cast("int").alias("date_key"), "value")
             .unionByName(targets.select("station_id", "day", "obs_id", "date_key",
                                         F.lit(None).cast("double").alias("value"))))
    point = F.when(F.col("value").isNotNull(), F.struct(F.col("day").alias("d"), F.col("value").alias("v")))
    w = Window.partitionBy("station_id").orderBy("day")
    before = F.last(point, ignorenulls=True).over(w.rangeBetween(-max_gap_days, -1))
    after = F.first(point, ignorenulls=True).over(w.rangeBetween(1, max_gap_days))
    located = frame.select("obs_id", "station_id", "date_key", "day", "value",
                           before.alias("b"), after.alias("a")).where(F.col("obs_id").isNotNull())
    t = (F.col("day") - F.col("b.d")) / (F.col("a.d") - F.col("b.d"))
    interp = F.col("b.v") + (F.col("a.v") - F.col("b.v")) * t
    both = F.col("b").isNotNull() & F.col("a").isNotNull()
    filled = located.select("obs_id", "station_id", "date_key",
                            F.when(both, interp).alias("filled_max_temp"),
                            both.alias("filled"))
    given = rows.where(F.col("max_temp").isNotNull()).select(
        "obs_id", "station_id", "date_key", F.col("max_temp").alias("filled_max_temp"),
        F.lit(False).alias("filled"))
    return given.unionByName(filled)


def value_changed(old: Column, new: Column) -> Column:
    """Whether a measure differs by more than rounding; NULL equals NULL only."""
    differs_null = old.isNull() != new.isNull()
    scale = F.greatest(F.abs(old), F.abs(new))
    differs_value = F.abs(old - new) > F.lit(1e-9) * scale
    return differs_null | F.coalesce(differs_value, F.lit(False))


def summary_load_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups added, removed and changed between two versions of the daily summary.

    A full outer join on the summary key with NULL-safe equality; NULL location
    keys match each other.
    """
    measures = ["avg_temp", "max_temp", "min_temp", "avg_humidity", "total_rainfall",
                "rain_probability"]
    o = old.select(*[F.col(k).alias(f"o_{k}") for k in SUMMARY_KEY],
                   *[F.col(m).alias(f"o_{m}") for m in measures], F.lit(True).alias("o_present"))
    n = new.select(*[F.col(k).alias(f"n_{k}") for k in SUMMARY_KEY],
                   *[F.col(m).alias(f"n_{m}") for m in measures], F.lit(True).alias("n_present"))
    cond = None
    for k in SUMMARY_KEY:
        c = o[f"o_{k}"].eqNullSafe(n[f"n_{k}"])
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "full_outer")
    any_change = F.lit(False)
    for m in measures:
        any_change = any_change | value_changed(F.col(f"o_{m}"), F.col(f"n_{m}"))
    change = (F.when(F.col("o_present").isNull(), F.lit("added"))
               .when(F.col("n_present").isNull(), F.lit("removed"))
               .when(any_change, F.lit("changed")))
    out = joined.select(
        *[F.coalesce(F.col(f"n_{k}"), F.col(f"o_{k}")).alias(k) for k in SUMMARY_KEY],
        change.alias("change"),
        F.col("o_total_rainfall").alias("old_total_rainfall"),
        F.col("n_total_rainfall").alias("new_total_rainfall"),
        F.col("o_avg_temp").alias("old_avg_temp"),
        F.col("n_avg_temp").alias("new_avg_temp"))
    return out.where(F.col("change").isNotNull())


def neighbouring_locations(locations: DataFrame, max_km: float = 150.0) -> DataFrame:
    """Pairs of locations within ``max_km`` of each other (great-circle distance)."""
    near = near_points(locations, locations, "location_key", max_km)
    return near.where(F.col("a") < F.col("b")).select(
        F.col("a").alias("location_a"), F.col("b").alias("location_b"), "distance_km")


# --- the same queries in DuckDB SQL over ``conformed``, for tests ---------------------------

WIND_ROSE_SQL = """
SELECT location_key, wind_gust_dir, speed_band, count(*) AS reports,
       count(*) / sum(count(*)) OVER (PARTITION BY location_key) AS share
FROM (SELECT *, CASE WHEN wind_gust_speed >= 60 THEN '60+' WHEN wind_gust_speed >= 40 THEN '40-59'
                     WHEN wind_gust_speed >= 20 THEN '20-39' ELSE '<20' END AS speed_band
      FROM conformed
      WHERE location_key IS NOT NULL AND wind_gust_dir <> 'Unknown' AND wind_gust_speed IS NOT NULL)
GROUP BY 1, 2, 3
"""

WIND_SHIFT_MATRIX_SQL = """
SELECT location_key, wind_dir9am AS dir_9am, wind_dir3pm AS dir_3pm, count(*) AS reports,
       count(*) / sum(count(*)) OVER (PARTITION BY location_key, wind_dir9am) AS share_of_9am
FROM conformed
WHERE location_key IS NOT NULL AND wind_dir9am <> 'Unknown' AND wind_dir3pm <> 'Unknown'
GROUP BY 1, 2, 3
"""

PRESSURE_TENDENCY_RAIN_RATE_SQL = """
SELECT CASE WHEN c < -4 THEN 'falling_fast' WHEN c < -1 THEN 'falling' WHEN c <= 1 THEN 'steady'
            ELSE 'rising' END AS tendency,
       count(*) AS reports, avg(CASE WHEN rain_tomorrow = 'Yes' THEN 1.0 ELSE 0.0 END) AS rain_rate
FROM (SELECT pressure3pm - pressure9am AS c, rain_tomorrow FROM conformed
      WHERE pressure9am IS NOT NULL AND pressure3pm IS NOT NULL AND rain_tomorrow IN ('Yes', 'No'))
GROUP BY 1
"""

DIURNAL_TEMPERATURE_RANGE_SQL = """
SELECT location_key, CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) AS reports,
       avg(max_temp - min_temp) AS mean_range, max(max_temp - min_temp) AS max_range,
       count_if(max_temp - min_temp < 0) AS inverted
FROM conformed
WHERE location_key IS NOT NULL AND min_temp IS NOT NULL AND max_temp IS NOT NULL
GROUP BY 1, 2
"""

STATION_OUTLIER_FLAGS_SQL = """
WITH rows AS (SELECT obs_id, location_key, date_key, max_temp FROM conformed
              WHERE location_key IS NOT NULL AND max_temp IS NOT NULL),
groups AS (SELECT location_key, date_key, median(max_temp) AS m FROM rows
           GROUP BY 1, 2 HAVING count(*) >= 5),
spread AS (SELECT r.location_key, r.date_key, median(abs(r.max_temp - g.m)) AS mad
           FROM rows r JOIN groups g USING (location_key, date_key) GROUP BY 1, 2)
SELECT r.obs_id, r.location_key, r.date_key, r.max_temp,
       CASE WHEN s.mad = 0 THEN NULL ELSE (r.max_temp - g.m) / (1.4826 * s.mad) END AS robust_z,
       coalesce(abs(CASE WHEN s.mad = 0 THEN NULL ELSE (r.max_temp - g.m) / (1.4826 * s.mad) END) > 3.5,
                false) AS outlier
FROM rows r JOIN groups g USING (location_key, date_key) JOIN spread s USING (location_key, date_key)
"""

MISSING_TEMPERATURE_FILL_SQL = """
WITH rows AS (SELECT obs_id, station_id, date_key, obs_date, max_temp FROM conformed
              WHERE station_id IS NOT NULL),
days AS (SELECT station_id, obs_date, avg(max_temp) AS v FROM rows WHERE max_temp IS NOT NULL
         GROUP BY 1, 2),
gaps AS (
    SELECT r.obs_id, r.station_id, r.date_key, r.obs_date,
           (SELECT arg_max(struct_pack(d := d.obs_date, v := d.v), d.obs_date) FROM days d
             WHERE d.station_id = r.station_id AND d.obs_date < r.obs_date
               AND d.obs_date >= r.obs_date - 7) AS b,
           (SELECT arg_min(struct_pack(d := d.obs_date, v := d.v), d.obs_date) FROM days d
             WHERE d.station_id = r.station_id AND d.obs_date > r.obs_date
               AND d.obs_date <= r.obs_date + 7) AS a
    FROM rows r WHERE r.max_temp IS NULL)
SELECT obs_id, station_id, date_key,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL
            THEN b.v + (a.v - b.v) * (obs_date - b.d) / (a.d - b.d) END AS filled_max_temp,
       a IS NOT NULL AND b IS NOT NULL AS filled
FROM gaps
UNION ALL
SELECT obs_id, station_id, date_key, max_temp, false FROM rows WHERE max_temp IS NOT NULL
"""

NEIGHBOURING_LOCATIONS_SQL = """
SELECT * FROM (
    SELECT a.location_key AS location_a, b.location_key AS location_b,
           2 * 6371.0 * asin(sqrt(least(1.0,
               power(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * power(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM weather_locations a JOIN weather_locations b ON a.location_key < b.location_key)
WHERE distance_km <= 150.0
"""

# Load comparison in DuckDB SQL; ``{old}`` and ``{new}`` are daily-summary statements.
SUMMARY_LOAD_DIFF_SQL = """
WITH o AS ({old}), n AS ({new}),
j AS (
    SELECT coalesce(n.location_key, o.location_key) AS location_key,
           coalesce(n.date_key, o.date_key) AS date_key,
           coalesce(n.dominant_wind_dir, o.dominant_wind_dir) AS dominant_wind_dir,
           o.date_key IS NOT NULL AS in_old, n.date_key IS NOT NULL AS in_new,
           o.total_rainfall AS old_total_rainfall, n.total_rainfall AS new_total_rainfall,
           o.avg_temp AS old_avg_temp, n.avg_temp AS new_avg_temp,
           {differs} AS differs
    FROM o FULL OUTER JOIN n
      ON o.location_key IS NOT DISTINCT FROM n.location_key AND o.date_key = n.date_key
     AND o.dominant_wind_dir IS NOT DISTINCT FROM n.dominant_wind_dir)
SELECT location_key, date_key, dominant_wind_dir,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       old_total_rainfall, new_total_rainfall, old_avg_temp, new_avg_temp
FROM j WHERE NOT in_old OR NOT in_new OR differs
"""

SUMMARY_DIFF_MEASURES = ["avg_temp", "max_temp", "min_temp", "avg_humidity", "total_rainfall",
                         "rain_probability"]


def summary_load_diff_sql(old_summary_sql: str, new_summary_sql: str) -> str:
    """The load comparison over two daily-summary statements."""
    terms = [f"((o.{m} IS NULL) <> (n.{m} IS NULL) OR coalesce(abs(o.{m} - n.{m}) > "
             f"1e-9 * greatest(abs(o.{m}), abs(n.{m})), false))" for m in SUMMARY_DIFF_MEASURES]
    return SUMMARY_LOAD_DIFF_SQL.format(old=old_summary_sql, new=new_summary_sql,
                                        differs=" OR ".join(terms))
