"""The current run-log state, maintained from the stream of log writes.

A streaming aggregation by run id keeps, in the state store, each run's
opening write and its last close (``max_by`` over ``write_seq``); a repeated
write changes neither, so repeats count once. Every micro-batch writes the
complete state to ``<state>/runs``; the stream checkpoint holds the progress
and the aggregation state, so a restart resumes without losing writes.

A run is *stuck* when it is still running and started more than six hours
before the newest write seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.timestamps import ntz_literal
from nimbus.plans.runlog import RUN_LOG_COLUMNS
from nimbus.sources.streams import stream_table

# A run still open this long after its start, measured on the log's own clock, is stuck.
STUCK_AFTER_HOURS = 6


def run_state_aggregation(writes: DataFrame) -> DataFrame:
    is_open = F.col("write_seq") == 0
    is_close = F.col("write_seq") >= 1
    return writes.groupBy("log_id").agg(
        F.max(is_open.cast("int")).alias("opened"),
        F.max(is_close.cast("int")).alias("closed"),
        F.min_by(F.struct("process_name", "written_at"), F.when(is_open, F.col("written_at"))).alias("open_write"),
        F.max_by(F.struct("status", "records_loaded", "message", "written_at"),
                 F.when(is_close, F.struct("write_seq", "written_at"))).alias("last_close"),
        F.max("written_at").alias("last_written_at"))


def current_with_stuck(runs: DataFrame) -> DataFrame:
    """Current state rows plus the stuck flag, from the aggregated run state."""
    closed = F.col("closed") == 1
    newest = runs.agg(F.max("last_written_at")).first()[0]
    rows = runs.where(F.col("opened") == 1).select(
        F.col("log_id").alias("id"),
        F.col("open_write.process_name").alias("process_name"),
        F.when(closed, F.col("last_close.status")).otherwise(F.lit("running")).alias("status"),
        F.col("open_write.written_at").alias("start_time"),
        F.when(closed, F.col("last_close.written_at")).alias("end_time"),
        F.when(closed, F.col("last_close.records_loaded")).alias("records_loaded"),
        F.when(closed, F.col("last_close.message")).alias("message"))
    if newest is None:
        return rows.select(*RUN_LOG_COLUMNS, F.lit(False).alias("stuck"))
    limit = ntz_literal(newest) - F.make_dt_interval(F.lit(0), F.lit(STUCK_AFTER_HOURS))
    stuck = (F.col("status") == "running") & (F.col("start_time") < limit)
    return rows.select(*RUN_LOG_COLUMNS, F.coalesce(stuck, F.lit(False)).alias("stuck"))


def run_log_stream(spark: SparkSession, source_dir: str, state_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every log write available now; return the current state with ``stuck``."""
    state_dir = state_dir.rstrip("/")
    writes = stream_table(spark, source_dir, "etl_log_writes", max_files_per_trigger)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/runs")

    query = (run_state_aggregation(writes).writeStream.outputMode("complete")
             .foreachBatch(save)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_with_stuck(spark.read.parquet(f"{state_dir}/runs"))
