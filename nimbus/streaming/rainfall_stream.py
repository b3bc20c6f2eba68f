"""Streaming daily rainfall that closes each day three days after it ends.

A report counts only when it arrives less than 72 hours after the end of its
observation day (``obs_date + 1 day``); later reports are dropped and counted.
The decision depends on the row alone, so it holds whatever order rows arrive
in. The stream's event-time clock is the greatest load time seen so far: a
day closes once that clock passes ``obs_date + 4 days``, and each closed day is
emitted then, from the counted reports after the version rule. When a counted
report for a closed day arrives out of order, that day is emitted again, and its
newest rows replace the earlier ones.

Each micro-batch, idempotently:

1. lands its counted reports under ``landed/batch=<id>/obs_month=<yyyymm>``;
2. records its greatest load time and its dropped late rows under ``progress/batch=<id>``;
3. emits, under ``emitted/batch=<id>``, the days that closed between the previous
   clock and the new one, and closed days that its reports change.

A replayed batch overwrites its own partitions, so a restart after a stop
neither loses nor double counts rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.conform import parse_obs_date
from nimbus.functions.timestamps import ntz_literal
from nimbus.plans.observations import attach_location_key, conform_rows
from nimbus.sources.streams import has_parts, stream_table

# A day accepts reports until this many hours after it ends.
ON_TIME_HOURS = 72

RAINFALL_COLUMNS = ["location_key", "date_key", "reports", "total_rainfall", "wet_reports"]
RAINFALL_SCHEMA = "location_key bigint, date_key int, reports bigint, total_rainfall double, wet_reports bigint"


def _close_at(obs_date):
    """Moment a day stops accepting reports: its end plus the allowed delay."""
    return (F.date_add(obs_date, 1).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(ON_TIME_HOURS)))


def daily_rainfall(counted: DataFrame, locations: DataFrame) -> DataFrame:
    """Reports, rain total and wet reports per location and day, from counted reports.

    The version rule applies among the counted reports only.
    """
    latest = counted.groupBy("obs_id").agg(F.max("ingested_at").alias("ingested_at"))
    current = counted.join(latest.hint("merge"), ["obs_id", "ingested_at"], "left_semi").dropDuplicates(["obs_id"])
    conformed = conform_rows(attach_location_key(current, locations))
    return (conformed.groupBy("location_key", "date_key")
                     .agg(F.count(F.lit(1)).alias("reports"),
                          F.sum("rainfall").alias("total_rainfall"),
                          F.count_if(F.col("rain_today") == "Yes").alias("wet_reports")))


class OnTimeRainfallStream:
    def __init__(self, spark: SparkSession, state_dir: str, locations: DataFrame):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.locations = locations

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _write(self, df: DataFrame, name: str, partitions: list[str]) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partitions).parquet(self._path(name)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        d = parse_obs_date(F.col("obs_date"))
        rows = batch.withColumn("_day", d).where(F.col("_day").isNotNull())
        on_time = F.col("ingested_at") < _close_at(F.col("_day"))
        flagged = rows.withColumn("_on_time", on_time).persist()
        counted = (flagged.where(F.col("_on_time"))
                          .withColumn("obs_month", (F.year("_day") * 100 + F.month("_day")).cast("int"))
                          .drop("_day", "_on_time")
                          .withColumn("batch", F.lit(batch_id)))
        self._write(counted, "landed", ["batch", "obs_month"])
        late = d.isNotNull() & (F.col("ingested_at") >= _close_at(d))
        stats = batch.agg(F.max("ingested_at").alias("max_ingested_at"),
                          F.count_if(late).alias("late_rows"))
        self._write(stats.withColumn("batch", F.lit(batch_id)), "progress", ["batch"])
        flagged.unpersist()
        progress = self.spark.read.parquet(self._path("progress")).where(F.col("batch") <= batch_id)
        clocks = progress.agg(
            F.max("max_ingested_at").alias("now"),
            F.max(F.when(F.col("batch") < batch_id, F.col("max_ingested_at"))).alias("before")).first()
        self._emit(batch_id, clocks["before"], clocks["now"])

    def _current(self, rows: DataFrame, landed: DataFrame) -> DataFrame:
        """The counted reports among ``rows`` that are the newest counted version
        of their report id; other versions are found with a narrow scan.

        The ids grow with the reports, so they are never broadcast.
        """
        ids = rows.select("obs_id").distinct()
        latest = (landed.select("obs_id", "ingested_at").join(ids.hint("merge"), "obs_id", "left_semi")
                        .groupBy("obs_id").agg(F.max("ingested_at").alias("ingested_at")))
        return (rows.join(latest.hint("merge"), ["obs_id", "ingested_at"], "left_semi")
                    .dropDuplicates(["obs_id"]).drop("obs_month", "batch"))

    @staticmethod
    def _months_between(first: dt.date, last: dt.date):
        return (F.col("obs_month") >= first.year * 100 + first.month) & \
               (F.col("obs_month") <= last.year * 100 + last.month)

    def _emit(self, batch_id: int, before, now) -> None:
        if now is None or not has_parts(self.spark, self._path("landed")):
            return
        landed = self.spark.read.parquet(self._path("landed")).where(F.col("batch") <= batch_id)
        delay = dt.timedelta(days=1, hours=ON_TIME_HOURS)
        last_day = (now - delay).date()
        first_day = (before - delay).date() if before is not None else dt.date(1, 1, 1)
        closes = _close_at(parse_obs_date(F.col("obs_date")))
        cond = closes <= ntz_literal(now)
        if before is not None:
            cond = cond & (closes > ntz_literal(before))
        changed = self._changed_days(landed, batch_id, before)
        months = sorted({d.year * 100 + d.month for d in changed})
        again = F.col("obs_month").isin(months) & parse_obs_date(F.col("obs_date")).isin(changed)
        closing = landed.where((self._months_between(first_day, last_day) & cond) | again)
        out = daily_rainfall(self._current(closing, landed), self.locations)
        self._write(out.select(*RAINFALL_COLUMNS).withColumn("batch", F.lit(batch_id)), "emitted", ["batch"])

    def _changed_days(self, landed: DataFrame, batch_id: int, before) -> list[dt.date]:
        """Days closed before this batch for which it holds reports, or newer versions of them."""
        if before is None:
            return []
        ids = landed.where(F.col("batch") == batch_id).select("obs_id").distinct()
        days = landed.join(ids.hint("merge"), "obs_id", "left_semi").select(parse_obs_date(F.col("obs_date")).alias("day"))
        closed = days.where(_close_at(F.col("day")) <= ntz_literal(before)).distinct()
        return [row.day for row in closed.collect()]  # bounded by the calendar

    def emitted(self) -> DataFrame:
        """The newest rows of every day emitted so far."""
        if not has_parts(self.spark, self._path("emitted")):
            return self.spark.createDataFrame([], RAINFALL_SCHEMA)
        rows = self.spark.read.parquet(self._path("emitted"))
        newest = rows.groupBy("date_key").agg(F.max("batch").alias("batch"))
        return rows.join(newest, ["date_key", "batch"], "left_semi").select(*RAINFALL_COLUMNS)

    def open_days(self) -> DataFrame:
        """Days whose window is still open, from the reports counted so far."""
        if not has_parts(self.spark, self._path("landed")):
            return self.spark.createDataFrame([], RAINFALL_SCHEMA)
        landed = self.spark.read.parquet(self._path("landed"))
        now = self.spark.read.parquet(self._path("progress")).agg(F.max("max_ingested_at")).first()[0]
        first_day = (now - dt.timedelta(days=1, hours=ON_TIME_HOURS)).date()
        still_open = landed.where(self._months_between(first_day, dt.date(9999, 12, 31))
                                  & (_close_at(parse_obs_date(F.col("obs_date"))) > ntz_literal(now)))
        return daily_rainfall(self._current(still_open, landed), self.locations).select(*RAINFALL_COLUMNS)

    def late_rows_dropped(self) -> int:
        return self.spark.read.parquet(self._path("progress")).agg(F.sum("late_rows")).first()[0] or 0


def run_on_time_rainfall(spark: SparkSession, source_dir: str, locations: DataFrame, state_dir: str,
                         max_files_per_trigger: int | None = None,
                         include_open_days: bool = True) -> DataFrame:
    """Process every report available now; return the emitted days, plus (by default)
    the days still open, computed from the reports counted so far."""
    job = OnTimeRainfallStream(spark, state_dir, locations)
    source = stream_table(spark, source_dir, "weather_obs", max_files_per_trigger)
    query = (source.writeStream.foreachBatch(job.process)
                   .option("checkpointLocation", f"{job.state_dir}/checkpoint")
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    result = job.emitted()
    if include_open_days:
        result = result.unionByName(job.open_days())
    return result
