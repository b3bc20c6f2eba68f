"""Entry points: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the delivered tables as ``<name>.parquet``:
``weather_obs``, ``weather_locations``, ``obs_csv_lines`` and ``etl_log_writes``.
Jobs with side effects (staging, star schema, publishing, run log) write under
the session's warehouse root; see :mod:`nimbus.session`.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.plans import analytics, climate, csv_audit, csv_loads, forecast, publish, quality
from nimbus.plans import observations as obs_plans
from nimbus.plans import pipeline, rain_systems as rain_plans
from nimbus.plans import reports, revisions
from nimbus.plans import runlog as runlog_plans
from nimbus.plans import spatial, star, station_breaks
from nimbus.plans import summary as summary_plans
from nimbus.sources.csv_files import read_csv_lines
from nimbus.sources.tables import SourceTables
from nimbus.sources.warehouse import EXPORTS, PRESENTATION, STAGING, WAREHOUSE, Warehouse
from nimbus.streaming import rainfall_stream, runlog_stream, summary_stream

# Trained models and their test scores live in their own layer.
MODELS = "models"

# Load time that separates "old" from "new" rows in load comparisons.
DEFAULT_LOAD_CUTOFF = "2024-07-01 00:00:00"

# Date range a backfill recomputes by default (inclusive).
DEFAULT_BACKFILL_FIRST = "2022-01-01"
DEFAULT_BACKFILL_LAST = "2022-03-31"


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


# --- conformed observations and the summary ---------------------------------

def conformed_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current, typed and cleaned version of every usable observation report."""
    t = _tables(spark, source_dir)
    return obs_plans.conformed_observations(t.weather_obs(), t.weather_locations())


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summary per location, day and gust direction, from conformed reports."""
    return summary_plans.daily_summary(conformed_observations(spark, source_dir))


def location_name_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw location spelling with its row count and matched reference location."""
    t = _tables(spark, source_dir)
    return obs_plans.location_name_resolution(t.weather_obs(), t.weather_locations())


# --- the load pipeline -------------------------------------------------------

def extract_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the delivered CSV text into the staging table (replaced whole)."""
    return pipeline.extract(Warehouse(spark), _tables(spark, source_dir).obs_csv_lines())


def transform_to_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema from the delivered observation reports; return the facts."""
    t = _tables(spark, source_dir)
    return pipeline.transform_observations(Warehouse(spark, source=source_dir), t.weather_obs(), t.weather_locations())


def aggregate_presentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema from the given tables, then publish the daily summary."""
    return _publish(Warehouse(spark, source=source_dir), source_dir)


def _publish(wh: Warehouse, source_dir: str) -> DataFrame:
    t = _tables(wh.spark, source_dir)
    wh.loaded_to = publish.newest_load(t.weather_obs())
    pipeline.transform_observations(wh, t.weather_obs(), t.weather_locations())
    return pipeline.aggregate_presentation(wh)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered CSV files to the published summary, logging every stage."""
    t = _tables(spark, source_dir)
    return pipeline.full_refresh(Warehouse(spark), t.obs_csv_lines(), t.weather_locations())


def corrected_csv_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered CSV files to the published summary, with only the newest version of each report."""
    t = _tables(spark, source_dir)
    return pipeline.corrected_refresh(Warehouse(spark), t.report_csv_lines(), t.weather_locations())


def interrupted_refresh_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close runs a stopped refresh left open and redo the refresh; return the run log."""
    t = _tables(spark, source_dir)
    return pipeline.interrupted_refresh_recovery(Warehouse(spark), t.obs_csv_lines(),
                                                 t.weather_locations())


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the date dimension: one row per observed day."""
    wh = Warehouse(spark)
    conformed = conformed_observations(spark, source_dir)
    wh.replace(star.dim_date(conformed), WAREHOUSE, "dim_date")
    return wh.read(WAREHOUSE, "dim_date")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the location dimension: the reference list of locations."""
    wh = Warehouse(spark)
    wh.replace(star.dim_location(_tables(spark, source_dir).weather_locations()),
               WAREHOUSE, "dim_location")
    return wh.read(WAREHOUSE, "dim_location")


def dim_weather_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the condition dimension: observed (gust direction, rain label) pairs."""
    wh = Warehouse(spark)
    conformed = conformed_observations(spark, source_dir)
    wh.replace(star.dim_weather_condition_from_conformed(conformed), WAREHOUSE,
               "dim_weather_condition")
    return wh.read(WAREHOUSE, "dim_weather_condition")


# --- reports over the summary ---------------------------------------------------

def recent_summaries_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten newest summary rows as JSON records, stored for the reporting service."""
    wh = Warehouse(spark)
    wh.replace(reports.recent_summaries_json(daily_summary(spark, source_dir)).coalesce(1), EXPORTS,
               "recent_summaries_json")
    return wh.read(EXPORTS, "recent_summaries_json")


def summary_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any twenty summary rows, for a quick look."""
    return reports.summary_preview(daily_summary(spark, source_dir))


def location_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location keys present in the summary, ascending."""
    return reports.location_list(daily_summary(spark, source_dir))


def location_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first location's summary rows, oldest first."""
    first = reports.first_location(conformed_observations(spark, source_dir))
    return reports.location_history(summary_plans.daily_summary(first))


def temperature_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first location's minimum, mean and maximum temperature by day."""
    first = reports.first_location(conformed_observations(spark, source_dir))
    return reports.temperature_trend(summary_plans.daily_summary(first))


def latest_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each location's summary row with its newest day."""
    return reports.latest_per_location(daily_summary(spark, source_dir))


def latest_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each location's newest figures as display text."""
    return reports.latest_kpis(daily_summary(spark, source_dir))


# The published summary by location name and year.
YEARLY_CLIMATE_SQL = """
SELECT s.location_key, l.location, CAST(s.date_key DIV 10000 AS INT) AS year, count(*) AS summary_rows,
       max(s.max_temp) AS highest_max_temp, min(s.min_temp) AS lowest_min_temp,
       sum(s.total_rainfall) AS total_rainfall
FROM presentation_layer.weather_summary_daily s
JOIN warehouse_layer.dim_location l ON s.location_key = l.location_key
GROUP BY s.location_key, l.location, s.date_key DIV 10000
"""


def _published(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse with the layers of the given tables, published first if they are not there."""
    wh = Warehouse(spark, source=source_dir)
    layers = [(WAREHOUSE, "fact_weather"), (WAREHOUSE, "dim_date"), (WAREHOUSE, "dim_weather_condition"),
              (WAREHOUSE, "dim_location"), (PRESENTATION, pipeline.SUMMARY_TABLE)]
    if any(wh.pin(*table)["source"] != source_dir for table in layers):
        _publish(wh, source_dir)
    return wh


def _published_summary(wh: Warehouse) -> DataFrame:
    """The published summary with its partitions; without rows if none was ever published."""
    if wh.exists(PRESENTATION, pipeline.SUMMARY_TABLE):
        return wh.read(PRESENTATION, pipeline.SUMMARY_TABLE)
    return pipeline.with_summary_partitions(wh.spark.createDataFrame([], summary_plans.SUMMARY_SCHEMA))


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account for every delivered report in the stored fact table and summary, by date."""
    wh = _published(spark, source_dir)
    return quality.layer_reconciliation(_tables(spark, source_dir).weather_obs(), wh.read(WAREHOUSE, "fact_weather"),
                                        _published_summary(wh))


def layer_sql_query(spark: SparkSession, source_dir: str, query: str = YEARLY_CLIMATE_SQL) -> DataFrame:
    """Run a SQL query over the warehouse layers of the given tables."""
    staged = {f"{STAGING}.{pipeline.STAGING_TABLE}": _tables(spark, source_dir).weather_obs()}
    return _published(spark, source_dir).sql(query, staged)


def named_summary_report(spark: SparkSession, source_dir: str, keys: list[int] | None = None,
                         first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The published summary with location names and regions, for chosen locations and dates."""
    wh = _published(spark, source_dir)
    return reports.named_summary(_published_summary(wh),
                                 wh.read(WAREHOUSE, "dim_location"), keys, first, last)


def summary_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery files behind every row of the daily summary."""
    t = _tables(spark, source_dir)
    return summary_plans.summary_lineage(obs_plans.conformed_observations(
        t.weather_obs(), t.weather_locations(), keep=("source_file",)))


# --- the run log -------------------------------------------------------------------

def run_log_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every stage run, from the log writes."""
    return runlog_plans.run_log_current(_tables(spark, source_dir).etl_log_writes())


def run_log_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage runs never closed, closed twice or closed without opening."""
    return runlog_plans.run_log_anomalies(_tables(spark, source_dir).etl_log_writes())


def stage_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly runs, failures, rows loaded and durations per stage."""
    return runlog_plans.stage_duration_stats(run_log_current(spark, source_dir))


def stage_failure_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken series of failed runs per stage."""
    return runlog_plans.stage_failure_streaks(run_log_current(spark, source_dir))


def refresh_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage runs put together into whole refreshes, with how each ended."""
    return runlog_plans.refresh_history(run_log_current(spark, source_dir))


# --- climate analyses ---------------------------------------------------------------

def location_daily_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """One value per location and day for each main measure."""
    return climate.location_daily_means(conformed_observations(spark, source_dir))


def monthly_climate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly climate statistics per location."""
    return climate.monthly_climate_summary(location_daily_means(spark, source_dir))


def rolling_7day_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day running rainfall per location."""
    return climate.rolling_7day_rainfall(location_daily_means(spark, source_dir))


def temperature_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily maximum temperature against the calendar-month normal."""
    return climate.temperature_anomaly(location_daily_means(spark, source_dir))


def longest_dry_spell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest run of dry days per location."""
    return climate.longest_dry_spell(location_daily_means(spark, source_dir))


def heatwave_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of three or more days at or above 35 degrees."""
    return climate.heatwave_events(location_daily_means(spark, source_dir))


def record_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time record high and low per location, with the day set."""
    return climate.record_temperatures(conformed_observations(spark, source_dir))


def wettest_locations_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five wettest locations of every month, ties kept."""
    return climate.wettest_locations_by_month(monthly_climate_summary(spark, source_dir))


def region_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather per region and over all regions."""
    return climate.region_daily_rollup(location_daily_means(spark, source_dir),
                                       _tables(spark, source_dir).weather_locations())


def growing_degree_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and year-to-date growing degree days per location."""
    return climate.growing_degree_days(location_daily_means(spark, source_dir))


def monthly_rainfall_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rainfall by location and year with one column per month."""
    return climate.monthly_rainfall_pivot(monthly_climate_summary(spark, source_dir))


def temperature_trend_slope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares warming or cooling trend per location."""
    return climate.temperature_trend_slope(monthly_climate_summary(spark, source_dir))


def year_over_year_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean maximum temperature against a year earlier."""
    return climate.year_over_year_temperature(monthly_climate_summary(spark, source_dir))


def rain_persistence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a wet day after a wet day and after a dry day."""
    return climate.rain_persistence(location_daily_means(spark, source_dir))


def rain_probability_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary rain probability against the next day's rain."""
    conformed = conformed_observations(spark, source_dir)
    return climate.rain_probability_calibration(summary_plans.daily_summary(conformed),
                                                climate.location_daily_means(conformed))


def location_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest observation day and load per location."""
    return climate.location_freshness(conformed_observations(spark, source_dir),
                                      _tables(spark, source_dir).weather_locations())


# --- distributions, wind, outliers and sampling ------------------------------------------

def approx_temperature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of max_temp per location and year."""
    return analytics.approx_temperature_quantiles(conformed_observations(spark, source_dir))


def approx_distinct_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct stations per location and year."""
    return analytics.approx_distinct_stations(conformed_observations(spark, source_dir))


def sampled_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible one-percent sample of conformed reports."""
    return analytics.sampled_observations(conformed_observations(spark, source_dir))


def station_outlier_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust z-score of each report against its location and day."""
    return analytics.station_outlier_flags(conformed_observations(spark, source_dir))


def station_break_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most likely sudden shift in each station's temperatures against the other stations there."""
    return station_breaks.station_break_test(conformed_observations(spark, source_dir))


def wind_rose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gust direction and speed-band shares per location."""
    return analytics.wind_rose(conformed_observations(spark, source_dir))


def wind_shift_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Morning-to-afternoon wind direction transitions per location."""
    return analytics.wind_shift_matrix(conformed_observations(spark, source_dir))


def pressure_tendency_rain_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-day rain rate by the day's pressure change."""
    return analytics.pressure_tendency_rain_rate(conformed_observations(spark, source_dir))


def diurnal_temperature_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily temperature range statistics per location and month."""
    return analytics.diurnal_temperature_range(conformed_observations(spark, source_dir))


def missing_temperature_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing max_temp filled by interpolation between a station's neighbouring days."""
    return analytics.missing_temperature_fill(conformed_observations(spark, source_dir))


def neighbouring_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of locations within 150 km."""
    return analytics.neighbouring_locations(_tables(spark, source_dir).weather_locations())


def summary_load_diff(spark: SparkSession, source_dir: str,
                      cutoff: str = DEFAULT_LOAD_CUTOFF) -> DataFrame:
    """What loading the rows from ``cutoff`` on changed in the daily summary."""
    t = _tables(spark, source_dir)
    obs, locations = t.weather_obs(), t.weather_locations()
    before = obs.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))
    old = summary_plans.daily_summary(obs_plans.conformed_observations(before, locations))
    new = summary_plans.daily_summary(obs_plans.conformed_observations(obs, locations))
    return analytics.summary_load_diff(old, new)


def summary_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published version of each daily-summary row with its validity dates."""
    t = _tables(spark, source_dir)
    return revisions.summary_revision_history(t.weather_obs(), t.weather_locations())


# --- forecasting views and groupings ---------------------------------------------------------

def rain_tomorrow_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, save the model, record test AUC and accuracy, return the scored test rows."""
    wh = Warehouse(spark)
    scored, metrics = forecast.rain_tomorrow_classifier(
        conformed_observations(spark, source_dir), wh.path(MODELS, "rain_tomorrow_classifier"))
    report = spark.createDataFrame([(metrics["auc"], metrics["accuracy"])],
                                   "test_auc double, test_accuracy double")
    wh.replace(report, MODELS, "rain_tomorrow_classifier_metrics")
    return scored


def week_ahead_temperature_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, save the model, record its mean absolute error, return the forecasts of the test year."""
    wh = Warehouse(spark)
    forecasts, error = forecast.week_ahead_temperature_forecast(
        location_daily_means(spark, source_dir), _tables(spark, source_dir).weather_locations(),
        wh.path(MODELS, "week_ahead_temperature_forecast"))
    wh.replace(spark.createDataFrame([(error,)], "mean_absolute_error double"), MODELS,
               "week_ahead_temperature_forecast_metrics")
    return forecasts


def analog_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each day at a location, its five most similar earlier days."""
    return forecast.analog_days(location_daily_means(spark, source_dir))


def location_climate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six climate types of locations by k-means."""
    return forecast.location_climate_clusters(location_daily_means(spark, source_dir))


def location_rain_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of daily rainfall between pairs of locations."""
    return forecast.location_rain_correlation(location_daily_means(spark, source_dir))


# --- estimates from nearby locations --------------------------------------------------------

def complete_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free daily series per location, missing values estimated from nearby locations."""
    return spatial.complete_daily_series(location_daily_means(spark, source_dir),
                                         _tables(spark, source_dir).weather_locations())


def monthly_rainfall_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly maps of mean daily rainfall on a half-degree grid."""
    return spatial.monthly_rainfall_grid(location_daily_means(spark, source_dir),
                                         _tables(spark, source_dir).weather_locations())


def rain_systems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rain at nearby locations on the same or following days, joined into single events."""
    return rain_plans.rain_systems(location_daily_means(spark, source_dir),
                                   _tables(spark, source_dir).weather_locations())


# --- data quality ---------------------------------------------------------------------

def exact_duplicate_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report contents delivered more than once."""
    return quality.exact_duplicate_reports(_tables(spark, source_dir).weather_obs())


def correction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports corrected after first delivery, with how they changed."""
    return quality.correction_history(_tables(spark, source_dir).weather_obs())


def ingestion_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded per day, with repeats, corrections and late rows."""
    return quality.ingestion_volume_by_day(_tables(spark, source_dir).weather_obs())


def observation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the delivered reports and write the quarantined ones with their reasons."""
    t = _tables(spark, source_dir)
    wh = Warehouse(spark)
    wh.replace(quality.observation_quarantine(t.weather_obs(), t.weather_locations()),
               STAGING, "observation_quarantine")
    return wh.read(STAGING, "observation_quarantine")


def station_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days reported against days active, per station."""
    return quality.station_coverage(conformed_observations(spark, source_dir))


def station_location_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations naming several locations or unmatched names."""
    return quality.station_location_mismatch(conformed_observations(spark, source_dir))


def station_day_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of missing days in each station's reporting."""
    return quality.station_day_gaps(conformed_observations(spark, source_dir))


def conflicting_station_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days reported under several report ids."""
    return quality.conflicting_station_reports(conformed_observations(spark, source_dir))


def rain_label_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rain-tomorrow labels against the next day's rain-today labels."""
    return quality.rain_label_consistency(conformed_observations(spark, source_dir))


def rain_today_rule_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rain-today labels against the more-than-1-mm rule."""
    return quality.rain_today_rule_check(conformed_observations(spark, source_dir))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late reports arrive, per location and month."""
    return quality.late_arrival_profile(conformed_observations(spark, source_dir))


def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, NaN, NA-like, distinct and range figures per column."""
    return quality.column_quality_profile(_tables(spark, source_dir).weather_obs())


# --- delivered CSV files -------------------------------------------------------------------

def csv_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: lines, blank, short and long lines, rejection and rows staged."""
    return csv_audit.csv_load_report(_tables(spark, source_dir).obs_csv_lines())


def csv_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header layouts of the delivered files against the standard one."""
    return csv_audit.csv_header_drift(_tables(spark, source_dir).obs_csv_lines())


def csv_file_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered files whose data lines repeat another file's."""
    return csv_audit.csv_file_duplicates(_tables(spark, source_dir).obs_csv_lines())


def csv_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred type of every CSV column name across accepted files."""
    return csv_audit.csv_type_inference(_tables(spark, source_dir).obs_csv_lines())


def csv_files_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV files in a folder into the staging table (replaced whole)."""
    return pipeline.extract(Warehouse(spark), lambda: read_csv_lines(spark, folder))


def incremental_csv_refresh(spark: SparkSession, folder: str, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the CSV files in a folder that no earlier run loaded; return the published summary.

    ``root`` names the warehouse; the default is the session's.
    """
    return csv_loads.load_new_files(Warehouse(spark, root), folder, _tables(spark, source_dir).weather_locations())


# --- maintaining and exporting the published summary ------------------------------------

def incremental_summary_merge(spark: SparkSession, source_dir: str,
                              cutoff: str = DEFAULT_LOAD_CUTOFF) -> DataFrame:
    """Merge newly loaded rows into the published summary.

    Without a summary of these tables, that of the rows loaded before ``cutoff`` is made first.
    """
    t = _tables(spark, source_dir)
    return publish.incremental_merge(Warehouse(spark, source=source_dir), t.weather_obs(), t.weather_locations(),
                                     dt.datetime.fromisoformat(cutoff))


def summary_backfill_range(spark: SparkSession, source_dir: str,
                           first: str = DEFAULT_BACKFILL_FIRST,
                           last: str = DEFAULT_BACKFILL_LAST) -> DataFrame:
    """Recompute and replace one date range of the published summary."""
    t = _tables(spark, source_dir)
    return publish.backfill_range(Warehouse(spark, source=source_dir), t.weather_obs(), t.weather_locations(),
                                  dt.date.fromisoformat(first), dt.date.fromisoformat(last))


def delivery_withdrawal(spark: SparkSession, source_dir: str, folder: str = "landing/corrections/") -> DataFrame:
    """Take the reports of one delivery folder back out of the published summary."""
    t = _tables(spark, source_dir)
    return publish.withdraw_delivery(Warehouse(spark, source=source_dir), t.weather_obs(), t.weather_locations(), folder)


def parallel_feed_merge(spark: SparkSession, source_dir: str,
                        feeds: tuple[str, ...] = ("landing/backfill/", "landing/corrections/")) -> DataFrame:
    """Load the reports of each folder in ``feeds``, and all others, into a new summary at the same time."""
    t = _tables(spark, source_dir)
    rest, by_feed = F.lit(True), {}
    for folder in feeds:
        by_feed[folder.strip("/").replace("/", "-")] = t.weather_obs().where(F.col("source_file").startswith(folder))
        rest = rest & ~F.col("source_file").startswith(folder)
    by_feed["others"] = t.weather_obs().where(rest)
    return publish.load_feeds(_new_warehouse(spark, "feeds"), by_feed, t.weather_locations())


def _new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """An empty warehouse below the session's own."""
    return Warehouse(spark, f"{Warehouse(spark).root}/{name}/{uuid.uuid4().hex}")


def summary_folder_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the daily summary as a folder partitioned by year and month."""
    return publish.export_folder(Warehouse(spark), daily_summary(spark, source_dir))


def summary_json_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the daily summary as JSON lines in one folder per month."""
    return publish.export_json(Warehouse(spark), daily_summary(spark, source_dir))


def summary_jdbc_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the daily summary to the relational table named by the session settings
    ``spark.nimbus.jdbc.url``, ``.table``, ``.user`` and ``.password``, and read it back."""
    url = spark.conf.get("spark.nimbus.jdbc.url", None)
    if not url:
        raise ValueError("set spark.nimbus.jdbc.url to the database that receives the summary")
    props = {"user": spark.conf.get("spark.nimbus.jdbc.user", ""),
             "password": spark.conf.get("spark.nimbus.jdbc.password", "")}
    driver = spark.conf.get("spark.nimbus.jdbc.driver", None)
    if driver:
        props["driver"] = driver
    table = spark.conf.get("spark.nimbus.jdbc.table", "weather_summary_daily")
    return publish.export_jdbc(daily_summary(spark, source_dir), url, table, props)


# --- streaming ---------------------------------------------------------------------------

def _stream_state(spark: SparkSession, source_dir: str, name: str) -> str:
    """State folder of one streaming job for one source, under the warehouse root."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{Warehouse(spark).root}/streams/{name}/{tag}"


def streaming_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep a live daily summary from the stream of reports; return it after catching up."""
    wh = Warehouse(spark)
    t = _tables(spark, source_dir)
    state = _stream_state(spark, source_dir, "daily_summary")
    return summary_stream.run_summary_stream(spark, wh, source_dir, t.weather_locations(), state,
                                             table=f"weather_summary_daily_live_{state.rsplit('/', 1)[-1]}")


def streaming_on_time_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rainfall from reports arriving within 72 hours of the day's end."""
    t = _tables(spark, source_dir)
    return rainfall_stream.run_on_time_rainfall(spark, source_dir, t.weather_locations(),
                                                _stream_state(spark, source_dir, "on_time_rainfall"))


def run_log_streaming_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current run-log state from the stream of log writes, with runs stuck open flagged."""
    return runlog_stream.run_log_stream(spark, source_dir,
                                        _stream_state(spark, source_dir, "run_log"))
