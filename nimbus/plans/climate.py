"""Climate analyses built on one value per location and day.

``location_daily_means`` averages every station reporting at a location on a
day; it has at most one row per location and calendar day, so everything
downstream (monthly statistics, running totals, spells, anomalies) works on a
table whose size is bounded by locations x days, not by the number of reports.
Windows here are partitioned by location (or location and month), each holding
one location's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.operators.runs import day_runs

MONTH_NAMES = ["jan", "feb", "mar", "apr", "may", "jun",
               "jul", "aug", "sep", "oct", "nov", "dec"]

# Rain above this many millimetres makes a wet day.
WET_DAY_MM = 1.0


def location_daily_means(conformed: DataFrame) -> DataFrame:
    """One row per location and day: mean of each main measure over all reports.

    Negative rainfall and humidity outside [0, 100] are impossible and count as
    missing. ``wet`` is mean rainfall above 1 mm.
    """
    rain = F.when(F.col("rainfall") >= 0, F.col("rainfall"))
    hum = F.when((F.col("humidity3pm") >= 0) & (F.col("humidity3pm") <= 100), F.col("humidity3pm"))
    daily = (conformed.where(F.col("location_key").isNotNull())
             .groupBy("location_key", "date_key")
             .agg(F.first("obs_date").alias("obs_date"),
                  F.count(F.lit(1)).alias("reports"),
                  F.avg("min_temp").alias("min_temp"),
                  F.avg("max_temp").alias("max_temp"),
                  F.avg(rain).alias("rainfall"),
                  F.avg(hum).alias("humidity3pm"),
                  F.avg("pressure3pm").alias("pressure3pm")))
    return daily.select("location_key", "date_key", "obs_date", "reports", "min_temp", "max_temp",
                        "rainfall", "humidity3pm", "pressure3pm",
                        (F.col("rainfall") > WET_DAY_MM).alias("wet"))


def _month(col: str = "obs_date"):
    return F.trunc(F.col(col), "month")


def monthly_climate_summary(daily: DataFrame) -> DataFrame:
    """Per location and month: mean daily extremes, absolute extremes, rain and wet days.

    Every aggregate over no values is NULL, wet days included: a month whose
    days all lack a wet flag has no wet-day count.
    """
    return (daily.groupBy("location_key", _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("max_temp").alias("mean_max_temp"),
                 F.avg("min_temp").alias("mean_min_temp"),
                 F.max("max_temp").alias("highest_max_temp"),
                 F.min("min_temp").alias("lowest_min_temp"),
                 F.sum("rainfall").alias("total_rainfall"),
                 F.when(F.count("wet") > 0, F.count_if(F.col("wet"))).alias("wet_days")))


def rolling_7day_rainfall(daily: DataFrame) -> DataFrame:
    """Rain over the calendar days obs_date-6 .. obs_date of the same location."""
    w = (Window.partitionBy("location_key").orderBy(F.unix_date("obs_date"))
               .rangeBetween(-6, 0))
    return daily.select("location_key", "date_key",
                        F.sum("rainfall").over(w).alias("rain_7d"),
                        F.count("rainfall").over(w).alias("days_7d"))


def temperature_anomaly(daily: DataFrame) -> DataFrame:
    """Maximum temperature against the location's calendar-month normal (all years)."""
    w = Window.partitionBy("location_key", F.month("obs_date"))
    normal = F.avg("max_temp").over(w)
    sd = F.stddev_samp("max_temp").over(w)
    rows = daily.where(F.col("max_temp").isNotNull()).select(
        "location_key", "date_key", "max_temp",
        normal.alias("normal_max_temp"), sd.alias("_sd"))
    anomaly = F.col("max_temp") - F.col("normal_max_temp")
    return rows.select(
        "location_key", "date_key", "max_temp", "normal_max_temp",
        anomaly.alias("anomaly"),
        F.when(F.col("_sd").isNotNull() & (F.col("_sd") != 0) & ~F.isnan("_sd"),
               anomaly / F.col("_sd")).alias("z_score"))


def longest_dry_spell(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive dry days per location; the earliest wins ties."""
    runs = day_runs(daily, ["location_key"], "obs_date", F.col("wet") == F.lit(False))
    w = Window.partitionBy("location_key").orderBy(F.col("days").desc(), F.col("start_date"))
    return (runs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
                .select("location_key", F.col("days").alias("spell_days"), "start_date", "end_date"))


def heatwave_events(daily: DataFrame, threshold: float = 35.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with max_temp >= ``threshold``."""
    runs = day_runs(daily, ["location_key"], "obs_date", F.col("max_temp") >= F.lit(threshold),
                    [F.max("max_temp").alias("peak_max_temp")])
    return (runs.where(F.col("days") >= min_days)
                .select("location_key", "start_date", "end_date", "days", "peak_max_temp"))


def record_temperatures(conformed: DataFrame) -> DataFrame:
    """All-time record high and low per location, each with the earliest day it was set.

    Reports are reduced to the extremes of each day first. ``min_by`` over a
    (value, date) ordering, which has to sort its input, then sees the days only.
    """
    days = (conformed.where(F.col("location_key").isNotNull()).groupBy("location_key", "obs_date")
            .agg(F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp")))
    hi = F.when(F.col("max_temp").isNotNull(), F.struct(-F.col("max_temp"), F.col("obs_date")))
    lo = F.when(F.col("min_temp").isNotNull(), F.struct(F.col("min_temp"), F.col("obs_date")))
    return (days.groupBy("location_key")
            .agg(F.max("max_temp").alias("record_high"),
                 F.min_by("obs_date", hi).alias("record_high_date"),
                 F.min("min_temp").alias("record_low"),
                 F.min_by("obs_date", lo).alias("record_low_date")))


def wettest_locations_by_month(monthly: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` wettest locations of every month; ties at the cut are all kept."""
    w = Window.partitionBy("month").orderBy(F.col("total_rainfall").desc())
    return (monthly.where(F.col("total_rainfall").isNotNull())
                   .withColumn("rank", F.rank().over(w))
                   .where(F.col("rank") <= top)
                   .select("month", "location_key", "total_rainfall", "rank"))


def region_daily_rollup(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Per region and day, and per day over all regions (a grouping-set rollup)."""
    regions = locations.select("location_key", "region")
    rows = daily.join(regions, "location_key", "inner")
    agg = (rows.rollup("date_key", "region")
               .agg(F.grouping_id().alias("_gid"),
                    F.count(F.lit(1)).alias("locations"),
                    F.avg("max_temp").alias("mean_max_temp"),
                    F.sum("rainfall").alias("total_rainfall")))
    return (agg.where(F.col("_gid") < 3)
               .select(F.when(F.col("_gid") == 0, F.lit("region")).otherwise(F.lit("all")).alias("level"),
                       "region", "date_key", "locations", "mean_max_temp", "total_rainfall"))


def growing_degree_days(daily: DataFrame, base: float = 10.0) -> DataFrame:
    """Daily growing degree days and their running total from 1 January."""
    mean = (F.col("min_temp") + F.col("max_temp")) / 2
    gdd = F.coalesce(F.greatest(F.lit(0.0), mean - F.lit(base)), F.lit(0.0))
    w = (Window.partitionBy("location_key", F.year("obs_date")).orderBy("obs_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = daily.select("location_key", "date_key", "obs_date", gdd.alias("gdd"))
    return rows.select("location_key", "date_key", "gdd", F.sum("gdd").over(w).alias("gdd_to_date"))


def monthly_rainfall_pivot(monthly: DataFrame) -> DataFrame:
    """One row per location and year, one column per month, plus the annual total.

    Conditional aggregation in one grouping: no separate pivot pass.
    """
    m = F.month("month")
    cols = [F.max(F.when(m == i + 1, F.col("total_rainfall"))).alias(name)
            for i, name in enumerate(MONTH_NAMES)]
    return (monthly.groupBy("location_key", F.year("month").alias("year"))
                   .agg(*cols, F.sum("total_rainfall").alias("annual")))


def temperature_trend_slope(monthly: DataFrame, min_months: int = 24) -> DataFrame:
    """Least-squares slope of monthly mean maximum temperature per year, per location."""
    rows = monthly.where(F.col("mean_max_temp").isNotNull()).select(
        "location_key",
        (F.year("month") + (F.month("month") - 1) / 12.0).alias("x"),
        F.col("mean_max_temp").alias("y"))
    agg = rows.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope("y", "x").alias("slope_per_year"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.max("y").alias("_ymax"), F.min("y").alias("_ymin"))
    return (agg.where(F.col("months") >= min_months)
               .select("location_key", "months", "slope_per_year", "intercept",
                       F.when(F.col("_ymax") != F.col("_ymin"), F.col("_r2")).alias("r2")))


def year_over_year_temperature(monthly: DataFrame) -> DataFrame:
    """Monthly mean maximum temperature against the same month a year earlier."""
    w = Window.partitionBy("location_key", F.month("month")).orderBy("month")
    prior_month = F.lag("month").over(w)
    prior_value = F.lag("mean_max_temp").over(w)
    rows = monthly.select("location_key", "month", "mean_max_temp",
                          prior_month.alias("_pm"), prior_value.alias("_pv"))
    prior = F.when(F.col("_pm") == F.add_months(F.col("month"), -12), F.col("_pv"))
    return rows.select("location_key", "month", "mean_max_temp",
                       prior.alias("prior_mean_max_temp"),
                       (F.col("mean_max_temp") - prior).alias("change"))


def rain_persistence(daily: DataFrame) -> DataFrame:
    """Two-state model: chance of a wet day after a wet day and after a dry day."""
    w = Window.partitionBy("location_key").orderBy("obs_date")
    rows = daily.where(F.col("wet").isNotNull()).select(
        "location_key", "obs_date", "wet",
        F.lead("obs_date").over(w).alias("_next_date"),
        F.lead("wet").over(w).alias("_next_wet"))
    pairs = rows.where(F.col("_next_date") == F.date_add("obs_date", 1))
    agg = pairs.groupBy("location_key").agg(
        F.count_if(F.col("wet")).alias("after_wet"),
        F.count_if(~F.col("wet")).alias("after_dry"),
        F.count_if(F.col("wet") & F.col("_next_wet")).alias("_ww"),
        F.count_if(~F.col("wet") & F.col("_next_wet")).alias("_dw"))
    return agg.select(
        "location_key", "after_wet", "after_dry",
        F.when(F.col("after_wet") > 0, F.col("_ww") / F.col("after_wet")).alias("p_wet_after_wet"),
        F.when(F.col("after_dry") > 0, F.col("_dw") / F.col("after_dry")).alias("p_wet_after_dry"))


def rain_probability_calibration(summary: DataFrame, daily: DataFrame) -> DataFrame:
    """Summary rain probability against whether the next day was wet, in bands of 0.1."""
    s = summary.where(F.col("location_key").isNotNull()).select(
        "location_key", "rain_probability",
        F.date_add(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), 1).alias("next_date"))
    d = daily.where(F.col("wet").isNotNull()).select(
        "location_key", F.col("obs_date").alias("next_date"), "wet")
    pairs = s.join(d, ["location_key", "next_date"], "inner")
    band = F.least(F.floor(F.col("rain_probability") * 10) / 10, F.lit(0.9))
    return (pairs.groupBy(band.alias("band"))
                 .agg(F.count(F.lit(1)).alias("pairs"),
                      F.avg("rain_probability").alias("mean_probability"),
                      F.avg(F.col("wet").cast("double")).alias("observed_rate")))


def location_freshness(conformed: DataFrame, locations: DataFrame) -> DataFrame:
    """Newest observation day and load per reference location, and days behind the newest day.

    The per-location aggregate has one row per reference location, so the
    overall newest day is a window over that small frame.
    """
    latest = (conformed.where(F.col("location_key").isNotNull())
              .groupBy("location_key")
              .agg(F.max("obs_date").alias("latest_obs_date"),
                   F.max("ingested_at").alias("latest_ingested_at")))
    rows = locations.select("location_key").join(latest, "location_key", "left")
    overall = F.max("latest_obs_date").over(Window.partitionBy(F.lit(0)))
    return rows.select("location_key", "latest_obs_date", "latest_ingested_at",
                       F.datediff(overall, F.col("latest_obs_date")).alias("days_behind"))


# --- the same queries in DuckDB SQL, for tests -------------------------------------------
# Each runs over a CTE named ``conformed`` (conformed observations); the ones
# over daily means or monthly statistics define those CTEs from it first.

LOCATION_DAILY_MEANS_SQL = """
SELECT location_key, date_key, any_value(obs_date) AS obs_date, count(*) AS reports,
       avg(min_temp) AS min_temp, avg(max_temp) AS max_temp,
       avg(CASE WHEN rainfall >= 0 THEN rainfall END) AS rainfall,
       avg(CASE WHEN humidity3pm BETWEEN 0 AND 100 THEN humidity3pm END) AS humidity3pm,
       avg(pressure3pm) AS pressure3pm,
       avg(CASE WHEN rainfall >= 0 THEN rainfall END) > 1.0 AS wet
FROM conformed WHERE location_key IS NOT NULL
GROUP BY location_key, date_key
"""

MONTHLY_CLIMATE_SUMMARY_SQL = """
SELECT location_key, CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) AS days,
       avg(max_temp) AS mean_max_temp, avg(min_temp) AS mean_min_temp,
       max(max_temp) AS highest_max_temp, min(min_temp) AS lowest_min_temp,
       sum(rainfall) AS total_rainfall,
       CASE WHEN count(wet) > 0 THEN count(*) FILTER (WHERE wet) END AS wet_days
FROM daily GROUP BY 1, 2
"""


def _with(ctes: str, sql: str) -> str:
    """Put ``ctes`` (``name AS (...)`` items) in front of ``sql``, merging its own WITH."""
    sql = sql.strip()
    if sql.upper().startswith("WITH "):
        return f"WITH {ctes},\n{sql[5:]}"
    return f"WITH {ctes}\n{sql}"


def over_daily(sql: str) -> str:
    """A query over ``daily`` (location daily means), given ``conformed``."""
    return _with(f"daily AS ({LOCATION_DAILY_MEANS_SQL})", sql)


def over_monthly(sql: str) -> str:
    """A query over ``monthly`` (monthly climate summary), given ``conformed``."""
    return _with(f"daily AS ({LOCATION_DAILY_MEANS_SQL}),\nmonthly AS ({MONTHLY_CLIMATE_SUMMARY_SQL})", sql)


ROLLING_7DAY_RAINFALL_SQL = over_daily("""
SELECT location_key, date_key,
       sum(rainfall) OVER w AS rain_7d, count(rainfall) OVER w AS days_7d
FROM daily
WINDOW w AS (PARTITION BY location_key ORDER BY obs_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
""")

TEMPERATURE_ANOMALY_SQL = over_daily("""
SELECT location_key, date_key, max_temp, normal_max_temp, max_temp - normal_max_temp AS anomaly,
       CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (max_temp - normal_max_temp) / sd END AS z_score
FROM (SELECT *, avg(max_temp) OVER (PARTITION BY location_key, month(obs_date)) AS normal_max_temp,
             stddev_samp(max_temp) OVER (PARTITION BY location_key, month(obs_date)) AS sd
      FROM daily WHERE max_temp IS NOT NULL)
""")

LONGEST_DRY_SPELL_SQL = over_daily("""
SELECT location_key, spell_days, start_date, end_date FROM (
    SELECT location_key, count(*) AS spell_days, min(obs_date) AS start_date, max(obs_date) AS end_date,
           row_number() OVER (PARTITION BY location_key ORDER BY count(*) DESC, min(obs_date)) AS rn
    FROM (SELECT location_key, obs_date,
                 obs_date - CAST(row_number() OVER (PARTITION BY location_key ORDER BY obs_date) AS INTEGER) AS grp
          FROM daily WHERE wet = false)
    GROUP BY location_key, grp)
WHERE rn = 1
""")

HEATWAVE_EVENTS_SQL = over_daily("""
SELECT location_key, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS days,
       max(max_temp) AS peak_max_temp
FROM (SELECT location_key, obs_date, max_temp,
             obs_date - CAST(row_number() OVER (PARTITION BY location_key ORDER BY obs_date) AS INTEGER) AS grp
      FROM daily WHERE max_temp >= 35.0)
GROUP BY location_key, grp HAVING count(*) >= 3
""")

RECORD_TEMPERATURES_SQL = """
SELECT location_key,
       max(max_temp) AS record_high,
       arg_min(obs_date, (-max_temp, obs_date)) FILTER (WHERE max_temp IS NOT NULL) AS record_high_date,
       min(min_temp) AS record_low,
       arg_min(obs_date, (min_temp, obs_date)) FILTER (WHERE min_temp IS NOT NULL) AS record_low_date
FROM conformed WHERE location_key IS NOT NULL GROUP BY location_key
"""

WETTEST_LOCATIONS_BY_MONTH_SQL = over_monthly("""
SELECT month, location_key, total_rainfall, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY total_rainfall DESC) AS rank
    FROM monthly WHERE total_rainfall IS NOT NULL)
WHERE rank <= 5
""")

REGION_DAILY_ROLLUP_SQL = over_daily("""
SELECT 'region' AS level, l.region, d.date_key, count(*) AS locations,
       avg(d.max_temp) AS mean_max_temp, sum(d.rainfall) AS total_rainfall
FROM daily d JOIN weather_locations l USING (location_key) GROUP BY l.region, d.date_key
UNION ALL
SELECT 'all', NULL, d.date_key, count(*), avg(d.max_temp), sum(d.rainfall)
FROM daily d JOIN weather_locations l USING (location_key) GROUP BY d.date_key
""")

GROWING_DEGREE_DAYS_SQL = over_daily("""
SELECT location_key, date_key, gdd,
       sum(gdd) OVER (PARTITION BY location_key, year(obs_date) ORDER BY obs_date) AS gdd_to_date
FROM (SELECT *, coalesce(greatest(0.0, (min_temp + max_temp) / 2 - 10.0), 0.0) AS gdd FROM daily)
""")

MONTHLY_RAINFALL_PIVOT_SQL = over_monthly("""
SELECT location_key, CAST(year(month) AS INTEGER) AS year,
       max(total_rainfall) FILTER (WHERE month(month) = 1) AS jan,
       max(total_rainfall) FILTER (WHERE month(month) = 2) AS feb,
       max(total_rainfall) FILTER (WHERE month(month) = 3) AS mar,
       max(total_rainfall) FILTER (WHERE month(month) = 4) AS apr,
       max(total_rainfall) FILTER (WHERE month(month) = 5) AS may,
       max(total_rainfall) FILTER (WHERE month(month) = 6) AS jun,
       max(total_rainfall) FILTER (WHERE month(month) = 7) AS jul,
       max(total_rainfall) FILTER (WHERE month(month) = 8) AS aug,
       max(total_rainfall) FILTER (WHERE month(month) = 9) AS sep,
       max(total_rainfall) FILTER (WHERE month(month) = 10) AS oct,
       max(total_rainfall) FILTER (WHERE month(month) = 11) AS nov,
       max(total_rainfall) FILTER (WHERE month(month) = 12) AS dec,
       sum(total_rainfall) AS annual
FROM monthly GROUP BY 1, 2
""")

TEMPERATURE_TREND_SLOPE_SQL = over_monthly("""
SELECT location_key, count(*) AS months, regr_slope(y, x) AS slope_per_year,
       regr_intercept(y, x) AS intercept,
       CASE WHEN max(y) = min(y) THEN NULL ELSE power(corr(y, x), 2) END AS r2
FROM (SELECT location_key, year(month) + (month(month) - 1) / 12.0 AS x, mean_max_temp AS y
      FROM monthly WHERE mean_max_temp IS NOT NULL)
GROUP BY location_key HAVING count(*) >= 24
""")

YEAR_OVER_YEAR_TEMPERATURE_SQL = over_monthly("""
SELECT m.location_key, m.month, m.mean_max_temp, p.mean_max_temp AS prior_mean_max_temp,
       m.mean_max_temp - p.mean_max_temp AS change
FROM monthly m LEFT JOIN monthly p
  ON p.location_key = m.location_key AND p.month = m.month - INTERVAL 1 YEAR
""")

RAIN_PERSISTENCE_SQL = over_daily("""
SELECT a.location_key,
       count_if(a.wet) AS after_wet, count_if(NOT a.wet) AS after_dry,
       CASE WHEN count_if(a.wet) > 0 THEN count_if(a.wet AND b.wet) / count_if(a.wet) END AS p_wet_after_wet,
       CASE WHEN count_if(NOT a.wet) > 0 THEN count_if(NOT a.wet AND b.wet) / count_if(NOT a.wet) END
           AS p_wet_after_dry
FROM daily a JOIN daily b ON a.location_key = b.location_key AND b.obs_date = a.obs_date + 1
WHERE a.wet IS NOT NULL AND b.wet IS NOT NULL
GROUP BY a.location_key
""")

LOCATION_FRESHNESS_SQL = """
WITH latest AS (
    SELECT location_key, max(obs_date) AS latest_obs_date, max(ingested_at) AS latest_ingested_at
    FROM conformed WHERE location_key IS NOT NULL GROUP BY 1)
SELECT l.location_key, latest_obs_date, latest_ingested_at,
       CAST((SELECT max(latest_obs_date) FROM latest) - latest_obs_date AS INTEGER) AS days_behind
FROM weather_locations l LEFT JOIN latest USING (location_key)
"""

RAIN_PROBABILITY_CALIBRATION_SQL = """
WITH s AS ({summary}),
daily AS ({daily})
SELECT least(floor(s.rain_probability * 10) / 10, 0.9) AS band, count(*) AS pairs,
       avg(s.rain_probability) AS mean_probability, avg(CASE WHEN d.wet THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM s JOIN daily d
  ON d.location_key = s.location_key
 AND d.obs_date = CAST(strptime(CAST(s.date_key AS VARCHAR), '%Y%m%d') AS DATE) + 1
WHERE s.location_key IS NOT NULL AND d.wet IS NOT NULL
GROUP BY 1
"""

LOCATION_RAIN_CORRELATION_SQL = over_daily("""
SELECT a.location_key AS location_a, b.location_key AS location_b, count(*) AS shared_days,
       CASE WHEN stddev_pop(a.rainfall) = 0 OR stddev_pop(b.rainfall) = 0 THEN NULL
            ELSE corr(a.rainfall, b.rainfall) END AS pearson
FROM daily a JOIN daily b ON a.date_key = b.date_key AND a.location_key < b.location_key
WHERE a.rainfall IS NOT NULL AND b.rainfall IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 30
""")
