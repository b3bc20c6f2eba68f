"""Streaming jobs: several batches, a stop and a restart, then the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from nimbus.functions.conform import parse_obs_date
from nimbus.plans import runlog
from nimbus.plans.observations import conformed_observations
from nimbus.plans.summary import daily_summary
from nimbus.streaming import rainfall_stream, runlog_stream

from helpers import rows_of, same_rows


def _split_table(source_dir: str, name: str, order: str, parts: int) -> tuple[str, list]:
    """A new source folder whose ``name`` table is a folder of ``parts`` files in
    ``order`` order, plus the locations table; the chunks are returned unwritten."""
    folder = tempfile.mkdtemp(prefix="nimbus-stream-src-")
    table = pq.read_table(f"{source_dir}/{name}.parquet").sort_by(order)
    os.makedirs(f"{folder}/{name}.parquet")
    pq.write_table(pq.read_table(f"{source_dir}/weather_locations.parquet"),
                   f"{folder}/weather_locations.parquet")
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    return folder, chunks


def _deliver(folder: str, name: str, chunks, start: int) -> None:
    for i, chunk in enumerate(chunks, start=start):
        pq.write_table(chunk, f"{folder}/{name}.parquet/part-{i:04d}.parquet")
        time.sleep(0.05)


def test_on_time_rainfall_matches_batch_rule(spark, sf001):
    folder, chunks = _split_table(sf001, "weather_obs", "ingested_at", 4)
    locations = spark.read.parquet(f"{folder}/weather_locations.parquet")
    state = tempfile.mkdtemp(prefix="nimbus-stream-state-")
    _deliver(folder, "weather_obs", chunks[:1], 0)
    rainfall_stream.run_on_time_rainfall(spark, folder, locations, state, max_files_per_trigger=1)
    _deliver(folder, "weather_obs", chunks[1:], 1)
    got = rainfall_stream.run_on_time_rainfall(spark, folder, locations, state, max_files_per_trigger=1)
    obs = spark.read.parquet(f"{sf001}/weather_obs.parquet")
    rows = obs.withColumn("_d", parse_obs_date(F.col("obs_date")))
    on_time = rows.where(F.col("_d").isNotNull()
                         & (F.col("ingested_at") < F.date_add("_d", 4).cast("timestamp_ntz"))).drop("_d")
    want = rainfall_stream.daily_rainfall(on_time, locations)
    assert same_rows(rows_of(got.collect()),
                     rows_of(want.select(*rainfall_stream.RAINFALL_COLUMNS).collect())) == "ok"
    job = rainfall_stream.OnTimeRainfallStream(spark, state, locations)
    late = rows.where(F.col("_d").isNotNull()
                      & (F.col("ingested_at") >= F.date_add("_d", 4).cast("timestamp_ntz"))).count()
    assert job.late_rows_dropped() == late
    emitted = job.emitted().collect()
    assert len({(r.location_key, r.date_key) for r in emitted}) == len(emitted)


def test_on_time_rainfall_does_not_depend_on_arrival_order(spark, sf001):
    folder, chunks = _split_table(sf001, "weather_obs", "ingested_at", 4)
    locations = spark.read.parquet(f"{folder}/weather_locations.parquet")
    results = []
    for order in ([0, 1, 2, 3], [2, 0, 3, 1]):
        source = tempfile.mkdtemp(prefix="nimbus-stream-src-")
        os.makedirs(f"{source}/weather_obs.parquet")
        state = tempfile.mkdtemp(prefix="nimbus-stream-state-")
        for n, i in enumerate(order):  # a restart after every file
            _deliver(source, "weather_obs", [chunks[i]], n)
            got = rainfall_stream.run_on_time_rainfall(spark, source, locations, state, max_files_per_trigger=1)
        results.append(rows_of(got.collect()))
    assert same_rows(*results) == "ok"


def test_run_log_stream_matches_current_state(spark, sf001):
    folder, chunks = _split_table(sf001, "etl_log_writes", "written_at", 3)
    state = tempfile.mkdtemp(prefix="nimbus-stream-state-")
    _deliver(folder, "etl_log_writes", chunks[:1], 0)
    runlog_stream.run_log_stream(spark, folder, state, max_files_per_trigger=1)
    _deliver(folder, "etl_log_writes", chunks[1:], 1)
    got = runlog_stream.run_log_stream(spark, folder, state, max_files_per_trigger=1)
    writes = spark.read.parquet(f"{sf001}/etl_log_writes.parquet")
    want = runlog.run_log_current(writes)
    cols = runlog.RUN_LOG_COLUMNS
    assert same_rows(rows_of(got.select(*cols).collect()), rows_of(want.select(*cols).collect())) == "ok"
    newest = writes.agg(F.max("written_at")).first()[0]
    for r in got.collect():
        expect = r.status == "running" and r.start_time < newest - dt.timedelta(hours=6)
        assert r.stuck == expect


def test_report_ids_are_not_broadcast(spark):
    rows = spark.range(5).selectExpr("id AS obs_id", "timestamp_ntz'2024-01-01' AS ingested_at", "202401 AS obs_month", "0 AS batch")
    current = rainfall_stream.OnTimeRainfallStream(spark, "unused", rows)._current(rows, rows)
    assert "Broadcast" not in current._jdf.queryExecution().executedPlan().toString()
    assert current.count() == 5
