"""Jobs on tables without rows, or without rows that count, return no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nimbus import jobs


@pytest.fixture(scope="module")
def tables(spark, sf001, tmp_path_factory):
    """The delivered tables, with no report at all and with late ones only."""
    obs = spark.read.parquet(f"{sf001}/weather_obs.parquet")
    late = obs.withColumn("ingested_at", F.lit("2031-01-01").cast("timestamp_ntz")).limit(50)
    found = {}
    for name, rows in (("none", obs.limit(0)), ("late", late)):
        folder = found[name] = str(tmp_path_factory.mktemp(name))
        rows.coalesce(1).write.parquet(f"{folder}/weather_obs.parquet")
        spark.read.parquet(f"{sf001}/weather_locations.parquet").write.parquet(f"{folder}/weather_locations.parquet")
    return found


@pytest.mark.parametrize("job", [
    jobs.streaming_daily_summary, jobs.streaming_on_time_rainfall, jobs.location_climate_clusters, jobs.rain_tomorrow_classifier,
    jobs.week_ahead_temperature_forecast, jobs.complete_daily_series, jobs.monthly_rainfall_grid, jobs.layer_reconciliation,
    jobs.named_summary_report, jobs.rain_systems, jobs.station_break_test, jobs.summary_revision_history,
    jobs.delivery_withdrawal, jobs.incremental_summary_merge, jobs.summary_backfill_range, jobs.parallel_feed_merge])
def test_no_reports_give_no_rows(spark, tables, warehouse_dir, job):
    assert job(spark, tables["none"]).count() == 0


def test_reports_that_are_all_late_give_no_rainfall(spark, tables, warehouse_dir):
    assert jobs.streaming_on_time_rainfall(spark, tables["late"]).count() == 0
    assert jobs.streaming_daily_summary(spark, tables["late"]).count() > 0
