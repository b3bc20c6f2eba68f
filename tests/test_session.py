"""Where the warehouse lies, and what happens when its files cannot be seen."""

from __future__ import annotations

import pytest

from nimbus import jobs
from nimbus.session import warehouse_root


# Jobs that keep tables, files or stream state in the warehouse.
JOBS = [
    "aggregate_presentation",
    "corrected_csv_refresh",
    "delivery_withdrawal",
    "dim_date",
    "dim_location",
    "dim_weather_condition",
    "full_refresh",
    "extract_to_staging",
    "incremental_summary_merge",
    "interrupted_refresh_recovery",
    "layer_sql_query",
    "layer_reconciliation",
    "named_summary_report",
    "observation_quarantine",
    "parallel_feed_merge",
    "rain_tomorrow_classifier",
    "recent_summaries_json",
    "streaming_on_time_rainfall",
    "run_log_streaming_state",
    "streaming_daily_summary",
    "summary_backfill_range",
    "summary_json_export",
]


def test_cluster_may_mount_its_shared_warehouse_as_a_folder(spark, sf001, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert warehouse_root(spark) == spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/nimbus"


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_a_cluster_with_a_mounted_warehouse(spark, sf001, monkeypatch, job):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert not getattr(jobs, job)(spark, sf001).isEmpty()


# Jobs that read CSV files from a folder, with what they take besides.
FILE_JOBS = {
    "csv_files_to_staging": (),
    "incremental_csv_refresh": ("source_dir",),
}


@pytest.mark.parametrize("job", FILE_JOBS)
def test_file_job_runs_on_a_cluster_with_a_mounted_warehouse(spark, sf001, monkeypatch, tmp_path, job):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    (tmp_path / "a.csv").write_text("Date,Location,MinTemp,MaxTemp\n2024-01-05,Made Up,1.0,2.0\n")
    given = {"source_dir": sf001}
    assert not getattr(jobs, job)(spark, str(tmp_path), *[given[name] for name in FILE_JOBS[job]]).isEmpty()
