"""Queries over the run log's write events.

The log is append-only: an opening write (``write_seq`` 0) and closing writes
(1 and up). Exact repeats of a write count once. Everything here is one
aggregation by ``log_id`` with map-side partial aggregation; ``max_by`` picks
the last close without sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges of run ids that are put in order separately.
RANGES = 32

RUN_LOG_COLUMNS = ["id", "process_name", "status", "start_time", "end_time",
                   "records_loaded", "message"]


def _per_run(writes: DataFrame, distinct: bool = True) -> DataFrame:
    """Open facts, close count and the last close of every log id."""
    w = writes.dropDuplicates(["log_id", "write_seq", "written_at", "process_name", "status",
                               "records_loaded", "message"]) if distinct else writes
    is_open = F.col("write_seq") == 0
    is_close = F.col("write_seq") >= 1
    last_close = F.max_by(
        F.struct("status", "records_loaded", "message", "written_at"),
        F.when(is_close, F.struct("write_seq", "written_at")))
    opening = F.min_by(F.struct("process_name", "written_at"), F.when(is_open, F.col("written_at")))
    return w.groupBy("log_id").agg(
        F.count_if(is_open).alias("opens"),
        F.count_if(is_close).alias("closes"),
        opening.alias("open_write"),
        last_close.alias("last_close"),
        F.max("written_at").alias("last_written_at"),
    )


def run_log_current(writes: DataFrame) -> DataFrame:
    """Current state: one row per run with an opening write; the last close wins."""
    # Repeats of a write change neither the first opening nor the last close, so they may count.
    runs = _per_run(writes, distinct=False).where(F.col("opens") > 0)
    closed = F.col("closes") > 0
    return runs.select(
        F.col("log_id").alias("id"),
        F.col("open_write.process_name").alias("process_name"),
        F.when(closed, F.col("last_close.status")).otherwise(F.lit("running")).alias("status"),
        F.col("open_write.written_at").alias("start_time"),
        F.when(closed, F.col("last_close.written_at")).alias("end_time"),
        F.when(closed, F.col("last_close.records_loaded")).alias("records_loaded"),
        F.when(closed, F.col("last_close.message")).alias("message"),
    )


def run_log_anomalies(writes: DataFrame) -> DataFrame:
    """Runs that never closed, closed more than once, or closed without opening."""
    runs = _per_run(writes)
    anomaly = (F.when((F.col("closes") > 0) & (F.col("opens") == 0), F.lit("no_open"))
                .when((F.col("opens") > 0) & (F.col("closes") == 0), F.lit("never_closed"))
                .when(F.col("closes") >= 2, F.lit("closed_twice")))
    return (runs.select(
                "log_id", anomaly.alias("anomaly"),
                F.col("open_write.process_name").alias("process_name"),
                F.col("closes").cast("bigint").alias("closes"),
                F.when(F.col("closes") > 0, F.col("last_close.status")).alias("final_status"))
            .where(F.col("anomaly").isNotNull()))


def stage_failure_streaks(current: DataFrame) -> DataFrame:
    """One row per unbroken series of failed runs of a stage; runs without an outcome don't count.

    The window holds one stage's runs, five narrow columns each.
    """
    order = Window.partitionBy("process_name").orderBy("start_time", "id")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    failed = F.col("status") == "failed"
    runs = (current.where(F.col("status") != "running")
            .withColumn("others_before", F.count_if(~failed).over(upto))
            .withColumn("others", F.count_if(~failed).over(Window.partitionBy("process_name"))))
    place = F.struct("start_time", "id")
    last = F.max_by(F.struct("id", "end_time", "message"), place)
    return (runs.where(failed).groupBy("process_name", "others_before", "others").agg(
                F.min_by("id", place).alias("first_id"), last.alias("last"),
                F.count("*").alias("failures"), F.min("start_time").alias("first_start_time"))
            .select("process_name", "first_id", F.col("last.id").alias("last_id"), "failures", "first_start_time",
                    F.col("last.end_time").alias("last_end_time"), F.col("last.message").alias("last_message"),
                    (F.col("others_before") == F.col("others")).alias("ongoing")))


def refresh_history(current: DataFrame) -> DataFrame:
    """One row per refresh: an ``extract`` run and all runs opened after it up to the next one.

    A run's refresh is the greatest extract id that is not above its own. The ids are
    cut into ranges, so that no task has to order the whole log.
    """
    bounds = F.array(*[F.lit(b) for b in current.stat.approxQuantile("id", [i / RANGES for i in range(1, RANGES)], 0.01)])
    ranged = current.withColumn("part", F.size(F.filter(bounds, lambda b: b <= F.col("id"))))
    starts = F.max(F.when(F.col("process_name") == "extract", F.col("id")))
    earlier = ranged.groupBy("part").agg(starts.alias("last")).select(
        "part", F.max("last").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    order = Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    runs = (ranged.withColumn("own", starts.over(order)).join(earlier, "part")
            .withColumn("refresh_id", F.coalesce("own", "before")).where("refresh_id is not null"))
    status, stage = F.col("status"), F.col("process_name")
    first_failed = F.min_by(F.struct("process_name", "message"), F.when(status == "failed", F.col("id")))
    published = F.when((stage == "aggregate_presentation") & (status == "success"), F.col("id"))
    found = runs.groupBy("refresh_id").agg(
        F.min_by("start_time", "id").alias("start_time"), F.max("end_time").alias("latest"),
        F.count("*").alias("stages"), F.count_if(status == "running").alias("running"),
        F.count_if(status == "failed").alias("failed"), F.count(published).alias("published"),
        first_failed.alias("f"), F.max_by("records_loaded", published).alias("rows_published"))
    end = F.when(F.col("running") == 0, F.col("latest"))
    outcome = (F.when(F.col("failed") > 0, "failed")
               .when((F.col("running") == 0) & (F.col("published") > 0), "success").otherwise("incomplete"))
    return found.select(
        "refresh_id", "start_time", end.alias("end_time"),
        (F.timestamp_diff("MICROSECOND", F.col("start_time"), end) / 1e6).alias("seconds"), "stages",
        outcome.alias("outcome"), F.col("f.process_name").alias("failed_stage"),
        F.col("f.message").alias("failed_message"), "rows_published")


def stage_duration_stats(current: DataFrame) -> DataFrame:
    """Monthly runs, failures, open runs, rows loaded and duration percentiles per stage.

    The lower median is the value at position ceil(n/2): ``percentile_disc(0.5)``.
    """
    # Wall-clock difference of two zone-less timestamps, independent of the session zone.
    seconds = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / 1e6
    rows = current.select(
        "process_name", "status", "records_loaded",
        F.trunc(F.col("start_time").cast("date"), "month").alias("month"),
        F.when(F.col("end_time").isNotNull(), seconds).alias("seconds"))
    return rows.groupBy("process_name", "month").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "running").alias("still_running"),
        F.sum(F.when(F.col("status") == "success", F.col("records_loaded"))).alias("rows_loaded"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").alias("median_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


# --- the same queries in DuckDB SQL over ``etl_log_writes``, for tests ----------------------

RUN_LOG_CURRENT_SQL = """
WITH w AS (SELECT DISTINCT * FROM etl_log_writes),
o AS (SELECT log_id, arg_min_null(process_name, written_at) AS process_name, min(written_at) AS start_time
      FROM w WHERE write_seq = 0 GROUP BY 1),
c AS (SELECT log_id, arg_max_null(status, write_seq) AS status, arg_max_null(written_at, write_seq) AS end_time,
             arg_max_null(records_loaded, write_seq) AS records_loaded, arg_max_null(message, write_seq) AS message
      FROM w WHERE write_seq >= 1 GROUP BY 1)
SELECT o.log_id AS id, o.process_name, coalesce(c.status, 'running') AS status, o.start_time,
       c.end_time, c.records_loaded, c.message
FROM o LEFT JOIN c USING (log_id)
"""

RUN_LOG_ANOMALIES_SQL = """
WITH w AS (SELECT DISTINCT * FROM etl_log_writes),
r AS (SELECT log_id, count_if(write_seq = 0) AS opens, count_if(write_seq >= 1) AS closes,
             arg_min(process_name, written_at) FILTER (WHERE write_seq = 0) AS process_name,
             arg_max(status, write_seq) FILTER (WHERE write_seq >= 1) AS final_status
      FROM w GROUP BY 1)
SELECT log_id,
       CASE WHEN closes > 0 AND opens = 0 THEN 'no_open'
            WHEN opens > 0 AND closes = 0 THEN 'never_closed'
            WHEN closes >= 2 THEN 'closed_twice' END AS anomaly,
       process_name, closes, final_status
FROM r WHERE (closes > 0 AND opens = 0) OR (opens > 0 AND closes = 0) OR closes >= 2
"""

STAGE_DURATION_STATS_SQL = f"""
WITH cur AS ({RUN_LOG_CURRENT_SQL})
SELECT process_name, CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS runs,
       count_if(status = 'failed') AS failed, count_if(status = 'running') AS still_running,
       sum(records_loaded) FILTER (WHERE status = 'success') AS rows_loaded,
       quantile_disc(epoch_us(end_time - start_time) / 1e6, 0.5) AS median_seconds,
       max(epoch_us(end_time - start_time) / 1e6) AS max_seconds
FROM cur GROUP BY 1, 2
"""
