"""Report order, display text and the held-out quality of the rain classifier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nimbus import jobs
from nimbus.plans import reports
from nimbus.plans.summary import SUMMARY_COLUMNS

from helpers import rows_of, same_rows

SCHEMA = ("location_key long, date_key int, avg_temp double, max_temp double, min_temp double, "
          "avg_humidity double, total_rainfall double, dominant_wind_dir string, rain_probability double")


def _summary(spark):
    # A made-up summary for the tests.
    rows = [
        (2, 20240101, 8.25, 12.0, 4.0, 50.0, 0.05, "N", 0.125),
        (2, 20240103, -0.04, 1.0, -3.0, 90.0, 1234.5, "SE", 0.5),
        (2, 20240103, 3.0, 5.0, 1.0, 80.0, 2.0, "N", 0.0),
        (1, 20240102, None, None, None, None, None, "Unknown", 0.675),
        (None, 20240104, 1.0, 1.0, 1.0, 1.0, 1.0, "W", 1.0),
        (1, 20231231, 20.75, 25.0, 16.5, 40.0, 0.0, "E", 0.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_location_list_and_history_order(spark):
    s = _summary(spark)
    assert [r[0] for r in reports.location_list(s).collect()] == [1, 2]
    hist = reports.location_history(s, 1).collect()
    assert [r.date_key for r in hist] == [20231231, 20240102]
    assert [r.date_key for r in reports.location_history(s, 2).collect()] == [20240101, 20240103, 20240103]
    assert reports.location_history(s, 999).count() == 0
    trend = reports.temperature_trend(s, 2).collect()
    assert [tuple(r) for r in trend][0] == (20240101, "N", 4.0, 8.25, 12.0)


def test_recent_rows_are_newest_first(spark):
    got = reports.recent_summaries_json(_summary(spark), 3).collect()
    assert [r.date_key for r in got] == [20240104, 20240103, 20240103]
    import json
    record = json.loads(got[0].record)
    assert set(record) == set(SUMMARY_COLUMNS) and record["location_key"] is None
    assert reports.summary_preview(_summary(spark), 20).count() == 6


def test_latest_rows_and_display_text(spark):
    s = _summary(spark)
    latest = {r.location_key: r for r in reports.latest_per_location(s).collect()}
    assert set(latest) == {1, 2} and latest[2].date_key == 20240103 and latest[1].date_key == 20240102
    kpis = {r.location_key: r for r in reports.latest_kpis(s).collect()}
    one = kpis[1]
    assert (one.avg_temp_text, one.max_temp_text, one.rainfall_text, one.rain_chance_text) == \
        ("nan °C", "nan °C", "nan mm", "68 %")
    two = kpis[2]
    src = latest[2]
    assert two.avg_temp_text == "%.1f °C" % src.avg_temp
    assert two.rainfall_text == "%.1f mm" % src.total_rainfall
    assert two.rain_chance_text == "%.0f %%" % (src.rain_probability * 100)


def test_display_rounding_matches_python(spark):
    values = [0.05, 0.15, 0.25, 0.35, 2.675, -0.04, -0.05, 8.25, 1234567.85, 12.349999, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(reports._display(F.col("x"), 1, " u")).collect()]
    assert got == [("nan" if v is None else "%.1f" % v) + " u" for v in values]


def test_rain_classifier_quality(spark, sf01, warehouse_dir):
    scored = jobs.rain_tomorrow_classifier(spark, sf01)
    metrics = spark.read.parquet(f"{warehouse_dir}/models/rain_tomorrow_classifier_metrics").first()
    assert metrics.test_auc >= 0.85 and metrics.test_accuracy >= 0.80
    conformed = jobs.conformed_observations(spark, sf01)
    test_rows = conformed.where((F.col("obs_date") >= F.lit(dt.date(2024, 1, 1)))
                                & F.col("rain_tomorrow").isin("Yes", "No"))
    assert scored.count() == test_rows.count()
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)
                       | ((F.col("probability") >= 0.5) != (F.col("predicted") == "Yes"))).count()
    assert bad == 0


def test_named_report_reads_the_published_summary(spark, sf001, warehouse_dir):
    whole = jobs.named_summary_report(spark, sf001)
    assert same_rows(rows_of(whole.select(*SUMMARY_COLUMNS).collect()),
                     rows_of(jobs.daily_summary(spark, sf001).collect())) == "ok"
    files = set(whole.inputFiles())
    assert set(jobs.named_summary_report(spark, sf001).inputFiles()) == files  # nothing is published again
    jobs.aggregate_presentation(spark, sf001)
    assert not set(jobs.named_summary_report(spark, sf001).inputFiles()) & files
    key = whole.where("location_key is not null").first().location_key
    some = jobs.named_summary_report(spark, sf001, [key], dt.date(2020, 2, 10), dt.date(2020, 5, 3)).collect()
    want = whole.where(f"location_key = {key} and date_key between 20200210 and 20200503").collect()
    assert sorted(map(str, some)) == sorted(map(str, want))
    counted = jobs.layer_sql_query(spark, sf001, "SELECT count(*) AS n FROM staging_layer.weather_raw").first().n
    assert counted == spark.read.parquet(f"{sf001}/weather_obs.parquet").count()
