"""DuckDB statements of what the queries return, keyed by query name.

Each statement runs over the delivered tables registered as views under their
own names (``weather_obs``, ``weather_locations``, ``obs_csv_lines``,
``etl_log_writes``). They are written independently of the Spark plans and
serve as tests: the Spark result must equal the statement's result as a
multiset of rows. Queries whose result is open (ties, samples, estimates,
learned models) have no statement here.
"""

from __future__ import annotations

from nimbus.plans import analytics, climate, csv_audit, runlog, spatial, station_breaks
from nimbus.plans.observations import CONFORMED_OBSERVATIONS_SQL
from nimbus.plans.summary import DAILY_SUMMARY_SQL, SUMMARY_LINEAGE_SQL, with_conformed_sql


def _conformed(query: str) -> str:
    return with_conformed_sql(CONFORMED_OBSERVATIONS_SQL, query)


SUMMARY_SQL = _conformed(DAILY_SUMMARY_SQL)

LOCATION_LIST_SQL = _conformed(f"""
SELECT DISTINCT location_key FROM ({DAILY_SUMMARY_SQL}) WHERE location_key IS NOT NULL
""")

LOCATION_HISTORY_SQL = _conformed(f"""
WITH s AS ({DAILY_SUMMARY_SQL})
SELECT * FROM s WHERE location_key = (SELECT min(location_key) FROM s)
""")

TEMPERATURE_TREND_SQL = _conformed(f"""
WITH s AS ({DAILY_SUMMARY_SQL})
SELECT date_key, dominant_wind_dir, min_temp, avg_temp, max_temp FROM s
WHERE location_key = (SELECT min(location_key) FROM s)
""")

DIM_DATE_SQL = _conformed("SELECT DISTINCT date_key, obs_date FROM conformed")

DIM_LOCATION_SQL = ("SELECT location_key, location, region, latitude, longitude, elevation_m "
                    "FROM weather_locations")

SUMMARY_BACKFILL_RANGE_SQL = _conformed(f"""
SELECT * FROM ({DAILY_SUMMARY_SQL}) WHERE date_key BETWEEN 20220101 AND 20220331
""")

SUMMARY_FOLDER_EXPORT_SQL = _conformed(f"""
SELECT *, CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month
FROM ({DAILY_SUMMARY_SQL})
""")

RAIN_PROBABILITY_CALIBRATION_SQL = _conformed(climate.RAIN_PROBABILITY_CALIBRATION_SQL.format(
    summary=DAILY_SUMMARY_SQL, daily=climate.LOCATION_DAILY_MEANS_SQL))

# Reports loaded before the default cut-off, and the load comparison against them.
_BEFORE_CUTOFF = ("(SELECT * FROM weather_obs WHERE ingested_at < TIMESTAMP '2024-07-01 00:00:00') "
                  "AS weather_obs")
SUMMARY_LOAD_DIFF_SQL = analytics.summary_load_diff_sql(
    with_conformed_sql(CONFORMED_OBSERVATIONS_SQL.replace("FROM weather_obs", f"FROM {_BEFORE_CUTOFF}", 1),
                       DAILY_SUMMARY_SQL),
    SUMMARY_SQL)

DELIVERY_WITHDRAWAL_SQL = with_conformed_sql(CONFORMED_OBSERVATIONS_SQL.replace(
    "FROM weather_obs", "FROM weather_obs WHERE NOT starts_with(source_file, 'landing/corrections/')", 1), DAILY_SUMMARY_SQL)

REFERENCE_SQL: dict[str, str] = {
    "conformed_observations": CONFORMED_OBSERVATIONS_SQL,
    "daily_summary": SUMMARY_SQL,
    "aggregate_presentation": SUMMARY_SQL,
    "incremental_summary_merge": SUMMARY_SQL,
    "streaming_daily_summary": SUMMARY_SQL,
    "parallel_feed_merge": SUMMARY_SQL,
    "delivery_withdrawal": DELIVERY_WITHDRAWAL_SQL,
    "summary_lineage": _conformed(SUMMARY_LINEAGE_SQL),
    "station_break_test": _conformed(station_breaks.STATION_BREAK_TEST_SQL),
    "complete_daily_series": _conformed(climate.over_daily(spatial.COMPLETE_DAILY_SERIES_SQL)),
    "monthly_rainfall_grid": _conformed(climate.over_daily(spatial.MONTHLY_RAINFALL_GRID_SQL)),
    "summary_backfill_range": SUMMARY_BACKFILL_RANGE_SQL,
    "summary_folder_export": SUMMARY_FOLDER_EXPORT_SQL,
    "location_list": LOCATION_LIST_SQL,
    "location_history": LOCATION_HISTORY_SQL,
    "temperature_trend": TEMPERATURE_TREND_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "location_daily_means": _conformed(climate.LOCATION_DAILY_MEANS_SQL),
    "monthly_climate_summary": _conformed(climate.over_daily(climate.MONTHLY_CLIMATE_SUMMARY_SQL)),
    "rolling_7day_rainfall": _conformed(climate.ROLLING_7DAY_RAINFALL_SQL),
    "temperature_anomaly": _conformed(climate.TEMPERATURE_ANOMALY_SQL),
    "longest_dry_spell": _conformed(climate.LONGEST_DRY_SPELL_SQL),
    "heatwave_events": _conformed(climate.HEATWAVE_EVENTS_SQL),
    "record_temperatures": _conformed(climate.RECORD_TEMPERATURES_SQL),
    "wettest_locations_by_month": _conformed(climate.WETTEST_LOCATIONS_BY_MONTH_SQL),
    "region_daily_rollup": _conformed(climate.REGION_DAILY_ROLLUP_SQL),
    "growing_degree_days": _conformed(climate.GROWING_DEGREE_DAYS_SQL),
    "monthly_rainfall_pivot": _conformed(climate.MONTHLY_RAINFALL_PIVOT_SQL),
    "temperature_trend_slope": _conformed(climate.TEMPERATURE_TREND_SLOPE_SQL),
    "year_over_year_temperature": _conformed(climate.YEAR_OVER_YEAR_TEMPERATURE_SQL),
    "rain_persistence": _conformed(climate.RAIN_PERSISTENCE_SQL),
    "location_freshness": _conformed(climate.LOCATION_FRESHNESS_SQL),
    "rain_probability_calibration": RAIN_PROBABILITY_CALIBRATION_SQL,
    "location_rain_correlation": _conformed(climate.LOCATION_RAIN_CORRELATION_SQL),
    "wind_rose": _conformed(analytics.WIND_ROSE_SQL),
    "wind_shift_matrix": _conformed(analytics.WIND_SHIFT_MATRIX_SQL),
    "pressure_tendency_rain_rate": _conformed(analytics.PRESSURE_TENDENCY_RAIN_RATE_SQL),
    "diurnal_temperature_range": _conformed(analytics.DIURNAL_TEMPERATURE_RANGE_SQL),
    "station_outlier_flags": _conformed(analytics.STATION_OUTLIER_FLAGS_SQL),
    "missing_temperature_fill": _conformed(analytics.MISSING_TEMPERATURE_FILL_SQL),
    "neighbouring_locations": analytics.NEIGHBOURING_LOCATIONS_SQL,
    "summary_load_diff": SUMMARY_LOAD_DIFF_SQL,
    "run_log_current": runlog.RUN_LOG_CURRENT_SQL,
    "run_log_anomalies": runlog.RUN_LOG_ANOMALIES_SQL,
    "stage_duration_stats": runlog.STAGE_DURATION_STATS_SQL,
    "csv_header_drift": csv_audit.CSV_HEADER_DRIFT_SQL,
    "csv_file_duplicates": csv_audit.CSV_FILE_DUPLICATES_SQL,
}
