"""The load pipeline: the star-schema summary, publishing rules and the run log."""

from __future__ import annotations

import datetime as dt

import pytest

from nimbus.plans import pipeline
from nimbus.plans.summary import star_summary

from helpers import rows_of, same_rows

NA = None

# A made-up star schema and the summary worked out by hand from the rules.
GOLDEN_CONDITIONS = [(1, "N", "Yes"), (2, "N", "No"), (3, "N", "Unknown"), (4, "W", "No"),
                     (5, NA, NA)]
GOLDEN_FACTS = [
    (1, 20240101, 1, 10.0, 20.0, 80.0, 60.0, 2.5),
    (1, 20240101, 2, 12.0, 26.0, 70.0, NA, 0.5),
    (1, 20240101, 3, NA, 30.0, 50.0, 30.0, NA),
    (1, 20240102, 2, 8.0, 18.0, 60.0, 40.0, 0.0),
    (1, 20240102, 4, 9.0, 15.5, 90.0, 70.0, 1.25),
    (2, 20240102, 5, NA, NA, NA, NA, NA),
    (NA, 20240103, 1, -4.0, 3.0, 100.0, 90.0, 7.0),
    (2, 20240103, 99, 1.0, 2.0, 3.0, 4.0, 5.0),
    (2, 20240103, NA, 1.0, 2.0, 3.0, 4.0, 5.0),
    (2, 20240109, 1, 1.0, 2.0, 3.0, 4.0, 5.0),
]
GOLDEN_SUMMARY = [
    (1, 20240101, 17.0, 30.0, 10.0, 55.0, 3.0, "N", 0.5),
    (1, 20240102, 13.0, 18.0, 8.0, 50.0, 0.0, "N", 0.0),
    (1, 20240102, 12.25, 15.5, 9.0, 80.0, 1.25, "W", 0.0),
    (2, 20240102, NA, NA, NA, NA, NA, NA, 0.5),
    (NA, 20240103, -0.5, 3.0, -4.0, 95.0, 7.0, "N", 1.0),
]


def _golden(spark):
    facts = spark.createDataFrame(GOLDEN_FACTS, "location_key long, date_key int, condition_key long, "
                                  "min_temp double, max_temp double, humidity9am double, "
                                  "humidity3pm double, rainfall double")
    cond = spark.createDataFrame(GOLDEN_CONDITIONS, "condition_key long, wind_gust_dir string, "
                                 "rain_tomorrow string")
    dates = spark.createDataFrame([(20240101,), (20240102,), (20240103,)], "date_key int")
    return facts, cond, dates


def test_star_summary_golden(spark):
    got = rows_of(star_summary(*_golden(spark)).collect())
    assert same_rows(got, rows_of(GOLDEN_SUMMARY)) == "ok"


def test_recent_rows_are_stored_as_json(spark, sf001, warehouse_dir):
    import json

    from nimbus import jobs

    got = jobs.recent_summaries_json(spark, sf001).collect()
    assert len(got) == 10
    assert all(json.loads(r.record)["date_key"] == r.date_key for r in got)


@pytest.mark.parametrize("cutoff", ["2018-01-01", "2022-06-01", "2030-01-01"])
def test_merge_gives_the_whole_summary_for_any_cutoff(spark, sf001, warehouse_dir, cutoff):
    from nimbus import jobs

    want = rows_of(jobs.daily_summary(spark, sf001).collect())
    for _ in range(2):  # on a new warehouse, then on the summary that is there
        assert same_rows(rows_of(jobs.incremental_summary_merge(spark, sf001, cutoff).collect()), want) == "ok"


def test_files_delivered_during_a_session_are_read(spark, warehouse_dir):
    import os
    import tempfile

    from nimbus import jobs

    folder = tempfile.mkdtemp(prefix="nimbus-delivery-")
    os.makedirs(f"{folder}/obs_csv_lines.parquet")

    def deliver(n):  # made-up delivery files
        lines = [(f"f{n}.csv", 1, "Date,Location,MinTemp"), (f"f{n}.csv", 2, "2024-01-01,Perth,12.5f"),
                 (f"f{n}.csv", 3, "2024-01-02,Perth,1e1"), (f"f{n}.csv", 4, '2024-01-03,Perth,"NaN"')]
        import pandas as pd
        pd.DataFrame(lines, columns=["file_name", "line_no", "line"]).to_parquet(f"{folder}/obs_csv_lines.parquet/{n}.parquet")

    deliver(1)
    assert [r.min_temp for r in jobs.extract_to_staging(spark, folder).orderBy("line_no").collect()] == [None, 10.0, None]
    deliver(2)
    assert jobs.extract_to_staging(spark, folder).count() == 6
    assert jobs.csv_load_report(spark, folder).count() == 2
