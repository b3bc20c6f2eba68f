"""Cleaning rules on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from nimbus.functions import conform as C
from nimbus.operators.versions import latest_versions
from nimbus.plans.observations import conformed_observations, location_name_resolution


def test_obs_date_forms(spark):
    texts = ["2024-01-05", " 2024-01-05 ", "05/01/2024", "31/02/2022", "00/00/0000", "2024-1-5",
             "", "NA", "unknown", None, "2024-02-29", "2023-02-29", "5/1/2024", "2024/01/05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.parse_obs_date("t")).collect()]
    want = [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None,
            None, None, None, None, dt.date(2024, 2, 29), None, None, None]
    assert got == want


def test_date_key_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 1),), (dt.date(2024, 12, 31),)], "d date")
    rows = df.select(C.date_key("d").alias("k")).select("k", C.date_from_key("k").alias("d")).collect()
    assert [(r.k, r.d) for r in rows] == [(20190101, dt.date(2019, 1, 1)), (20241231, dt.date(2024, 12, 31))]


def test_compass_and_rain_labels(spark):
    df = spark.createDataFrame(
        [(" nnw ", "yes "), ("SSW", " No"), ("NA", "NA"), ("", None), (None, "maybe"), ("nw", "YES")],
        "d string, r string")
    got = [tuple(r) for r in df.select(C.compass_code("d"), C.rain_label("r")).collect()]
    assert got == [("NNW", "Yes"), ("SSW", "No"), ("Unknown", "Unknown"), ("Unknown", "Unknown"),
                   ("Unknown", "Unknown"), ("NW", "Yes")]


def test_nan_becomes_null_and_impossible_values_stay(spark):
    df = spark.createDataFrame([(float("nan"),), (-3.0,), (None,), (140.0,)], "x double")
    assert [r[0] for r in df.select(C.nan_to_null("x")).collect()] == [None, -3.0, None, 140.0]


def test_location_text_key():
    nfd = unicodedata.normalize("NFD", "Mount Côrford")
    assert C.location_text_key(nfd) == C.location_text_key("Mount Côrford") == "mount côrford"
    assert C.location_text_key("  MOUNT   côrford ") == "mount côrford"
    assert C.location_text_key("NA") is None
    assert C.location_text_key(" na ") is None
    assert C.location_text_key("") is None
    assert C.location_text_key(None) is None


def _obs(spark, rows):
    # Made-up reports for the tests, including misspelt locations and broken dates.
    schema = ("obs_id bigint, station_id bigint, location string, obs_date string, min_temp double, "
              "max_temp double, rainfall double, evaporation double, sunshine double, "
              "wind_gust_dir string, wind_gust_speed double, wind_dir9am string, wind_dir3pm string, "
              "wind_speed9am double, wind_speed3pm double, humidity9am double, humidity3pm double, "
              "pressure9am double, pressure3pm double, cloud9am double, cloud3pm double, "
              "temp9am double, temp3pm double, rain_today string, rain_tomorrow string, "
              "source_file string, ingested_at timestamp_ntz")
    full = []
    for r in rows:
        obs_id, location, obs_date, max_temp, gust, tomorrow, at = r
        full.append((obs_id, 7, location, obs_date, 10.0, max_temp, 0.0, None, None, gust, 30.0,
                     "N", "S", 5.0, 6.0, 50.0, 40.0, 1010.0, 1008.0, None, None, 15.0, 20.0,
                     "No", tomorrow, "f.csv", at))
    return spark.createDataFrame(full, schema)


def _locations(spark):
    return spark.createDataFrame(
        [(1, "Mount Côrford", "R1", 0.0, 0.0, None), (2, "Fenmere", "R2", 1.0, 1.0, 5.0)],
        "location_key bigint, location string, region string, latitude double, longitude double, "
        "elevation_m double")


def test_conformed_observations_rules(spark):
    t1, t2 = dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 9, 1)
    nfd = unicodedata.normalize("NFD", "MOUNT  CÔRFORD ")
    obs = _obs(spark, [
        (1, "Fenmere", "2024-01-01", 20.0, "n", "yes", t1),
        (1, "Fenmere", "2024-01-01", 22.0, "n", "yes", t2),      # correction wins
        (1, "Fenmere", "2024-01-01", 22.0, "n", "yes", t2),      # exact repeat
        (2, nfd, "01/01/2024", float("nan"), " SE", "No ", t1),  # NFD spelling, NaN measure
        (3, "Nowhere", "2024-01-01", 15.0, "NA", None, t1),      # unknown location
        (4, "NA", "2024-01-01", 15.0, "", "maybe", t1),
        (5, None, "2024-01-01", 15.0, "W", "No", t1),
        (6, "Fenmere", "31/02/2024", 15.0, "W", "No", t1),        # impossible date: dropped
        (7, "Fenmere", "2024-01-03", 15.0, "W", "No", t2),
        (7, "Fenmere", "garbage", 15.0, "W", "No", dt.datetime(2024, 2, 1)),  # newest is unusable
    ])
    got = {r.obs_id: r for r in conformed_observations(obs, _locations(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1].max_temp == 22.0 and got[1].location_key == 2 and got[1].wind_gust_dir == "N"
    assert got[2].location_key == 1 and got[2].max_temp is None and got[2].rain_tomorrow == "No"
    assert got[2].date_key == 20240101 and got[2].wind_gust_dir == "SE"
    assert got[3].location_key is None and got[3].wind_gust_dir == "Unknown"
    assert got[4].location_key is None and got[4].rain_tomorrow == "Unknown"
    assert got[5].location_key is None


def test_location_name_resolution_counts_every_row(spark):
    t = dt.datetime(2024, 1, 2)
    obs = _obs(spark, [(1, "Fenmere", "2024-01-01", 1.0, "N", "No", t),
                       (1, "Fenmere", "2024-01-01", 1.0, "N", "No", t),
                       (2, " fenmere", "2024-01-01", 1.0, "N", "No", t),
                       (3, None, "2024-01-01", 1.0, "N", "No", t),
                       (4, "Elsewhere", "2024-01-01", 1.0, "N", "No", t)])
    got = {r.raw_location: (r.rows, r.location_key, r.canonical)
           for r in location_name_resolution(obs, _locations(spark)).collect()}
    assert got == {"Fenmere": (2, 2, "Fenmere"), " fenmere": (1, 2, "Fenmere"),
                   None: (1, None, None), "Elsewhere": (1, None, None)}


def test_latest_versions_keeps_one_row_per_id(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 3, "c"), (2, 5, "x")],
                               "obs_id long, ingested_at long, v string")
    got = sorted(tuple(r) for r in latest_versions(df).collect())
    assert got == [(1, 3, "c"), (2, 5, "x")]
    hot = spark.range(0, 20000).select(F.lit(9).alias("obs_id"), F.lit(1).alias("ingested_at"),
                                        F.lit("copy").alias("v")).repartition(8)
    assert latest_versions(hot).count() == 1
