"""The load pipeline: extract, transform, aggregate, and the full refresh.

Each stage is one lazy plan ending in a write, wrapped in an open/close pair
of the run log. A stage that fails is logged as ``failed`` with its error and
re-raises, so a refresh stops there and later stages do not start; the
published summary is then left as it was.

* ``extract``: delivered CSV text -> ``staging_layer.weather_raw`` (replaced whole,
  also with zero rows); ``staging_layer.delivered_files`` lists the files with their
  headers, ``staging_layer.rejected_files`` those that were rejected.
* ``transform``: staged observations -> ``warehouse_layer`` fact and dimensions.
* ``aggregate_presentation``: star schema -> ``presentation_layer.weather_summary_daily``,
  published only when the new summary has rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.plans import star
from nimbus.plans.observations import attach_location_key, conform_rows, conformed_observations
from nimbus.plans.summary import SUMMARY_COLUMNS, star_summary
from nimbus.sources import csv_lines
from nimbus.sources.runlog import RunLog
from nimbus.sources.warehouse import LOG, PRESENTATION, STAGING, WAREHOUSE, Warehouse

STAGING_TABLE = "weather_raw"
FILES_TABLE = "delivered_files"
REJECTED_TABLE = "rejected_files"
SUMMARY_TABLE = "weather_summary_daily"
RUN_LOG_TABLE = "etl_log_writes"

# The published summary is split into one folder per year and month, so a
# backfill or merge rewrites only the months it touches.
SUMMARY_PARTITIONS = ["year", "month"]


def run_log(wh: Warehouse) -> RunLog:
    return RunLog(wh.spark, wh.path(LOG, RUN_LOG_TABLE))


def with_summary_partitions(summary: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` derived from ``date_key``."""
    return (summary.withColumn("year", F.floor(F.col("date_key") / 10000).cast("int"))
                   .withColumn("month", (F.floor(F.col("date_key") / 100) % 100).cast("int")))


def read_published_summary(wh: Warehouse) -> DataFrame:
    return wh.read(PRESENTATION, SUMMARY_TABLE).select(*SUMMARY_COLUMNS)


def extract(wh: Warehouse, lines: DataFrame | Callable[[], DataFrame], log: RunLog | None = None,
            columns: dict[str, str] = csv_lines.HEADER_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the delivered CSV text, replace the staging table, report rejected files.

    ``lines`` may be a function that reads them: it is called within the stage, so
    that its failure is logged. ``columns`` and ``keep`` are those of
    :func:`nimbus.sources.csv_lines.staged_rows`. Returns the staging table as written.
    """
    log = log or run_log(wh)
    with log.stage("extract", "staging table replaced") as run:
        lines = lines() if callable(lines) else lines
        wh.replace(csv_lines.file_facts(csv_lines.prepared_lines(lines)), STAGING, FILES_TABLE)
        files = wh.read(STAGING, FILES_TABLE)
        wh.replace(files.where("rejected").select("file_name", F.lit(csv_lines.REJECTED_FOR).alias("reason"),
                                                  "header_fields", "max_data_fields"), STAGING, REJECTED_TABLE)
        if files.where("not rejected").isEmpty():
            raise ValueError("no delivered file could be read")
        run.rows = wh.replace(csv_lines.staged_rows(lines, files, columns, keep), STAGING, STAGING_TABLE)
    return wh.read(STAGING, STAGING_TABLE)


def conform_staged_csv(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Conform rows staged from CSV files.

    The files carry no report id or load time, so every staged line is its own
    observation: its id is derived from the file name and line number, and the
    version rule does not apply.
    """
    rows = staged.select(
        F.xxhash64("file_name", "line_no").alias("obs_id"),
        *[c for c in csv_lines.STAGING_COLUMNS if c not in ("file_name", "line_no")],
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"))
    return conform_rows(attach_location_key(rows, locations))


def transform(wh: Warehouse, conformed: DataFrame, locations: DataFrame,
              log: RunLog | None = None) -> DataFrame:
    """Write the fact table, then the dimensions derived from it; return the facts."""
    log = log or run_log(wh)
    with log.stage("transform", "star schema rebuilt") as run:
        facts = star.fact_weather(conformed)
        run.rows = wh.replace(facts, WAREHOUSE, "fact_weather")
        written = wh.read(WAREHOUSE, "fact_weather")
        wh.replace(star.dim_date(written), WAREHOUSE, "dim_date")
        wh.replace(star.dim_weather_condition(written), WAREHOUSE, "dim_weather_condition")
        wh.replace(star.dim_location(locations), WAREHOUSE, "dim_location")
    return wh.read(WAREHOUSE, "fact_weather")


def aggregate_presentation(wh: Warehouse, log: RunLog | None = None) -> DataFrame:
    """Aggregate the star schema into the daily summary and publish it.

    An empty summary is not published: the previous table stays and the run
    is logged as a success with 0 rows. Returns the rows published (none when
    the result was empty).
    """
    log = log or run_log(wh)
    with log.stage("aggregate_presentation", "summary published") as run:
        summary = star_summary(wh.read(WAREHOUSE, "fact_weather"),
                               wh.read(WAREHOUSE, "dim_weather_condition"),
                               wh.read(WAREHOUSE, "dim_date"))
        run.rows = wh.replace(with_summary_partitions(summary), PRESENTATION, SUMMARY_TABLE,
                              SUMMARY_PARTITIONS, keep_if_empty=True)
        if run.rows == 0:
            run.message = "the star schema gave no rows; the published summary was kept"
            return summary.limit(0)
    return read_published_summary(wh)


def transform_observations(wh: Warehouse, obs: DataFrame, locations: DataFrame) -> DataFrame:
    """The transform stage over delivered observation reports (the version rule applies)."""
    return transform(wh, conformed_observations(obs, locations), locations)


def full_refresh(wh: Warehouse, lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Delivered CSV files to the published daily summary, stage by stage.

    A failing stage stops the run; a rerun rebuilds every table from scratch,
    so running twice on the same files gives the same tables.
    """
    log = run_log(wh)
    staged = extract(wh, lines, log)
    transform(wh, conform_staged_csv(staged, locations), locations, log)
    return aggregate_presentation(wh, log)


def newest_reports(staged: DataFrame) -> DataFrame:
    """The newest version of every report among staged rows; a row without ``report_id`` is a report of its own.

    The newest was delivered last; among equal times the greater file name, then the
    later line counts.
    """
    order = Window.partitionBy("report_id").orderBy(F.desc("delivered_at"), F.desc("file_name"), F.desc("line_no"))
    with_id = staged.where(F.col("report_id").isNotNull()).withColumn("_age", F.row_number().over(order))
    return with_id.where(F.col("_age") == 1).drop("_age").unionByName(staged.where(F.col("report_id").isNull()))


def corrected_refresh(wh: Warehouse, lines: DataFrame, locations: DataFrame) -> DataFrame:
    """A full refresh from CSV files whose rows correct earlier ones with the same ``ReportId``.

    ``lines`` has ``delivered_at``, too. The staging table keeps all versions.
    """
    log = run_log(wh)
    staged = extract(wh, lines, log, csv_lines.VERSIONED_COLUMNS, ("delivered_at",))
    transform(wh, conform_staged_csv(newest_reports(staged), locations), locations, log)
    return aggregate_presentation(wh, log)


def interrupted_refresh_recovery(wh: Warehouse, lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Bring every layer and the run log to a consistent state after a stopped refresh.

    Runs still ``running`` that show no sign of life are closed as ``failed``;
    those at work are left alone. Then the refresh is redone from the delivered
    files: each stage replaces its tables whole. Returns the run-log state afterwards.
    """
    from nimbus.plans.runlog import run_log_current

    log = run_log(wh)
    if wh.exists(LOG, RUN_LOG_TABLE):
        current = run_log_current(wh.read(LOG, RUN_LOG_TABLE))
        stopped = current.where((F.col("status") == "running") & ~F.col("id").isin(log.alive()))
        log.close_all(stopped.select(F.col("id").alias("log_id")), "failed", "stopped before it closed; refresh redone")
    full_refresh(wh, lines, locations)
    return run_log_current(wh.read(LOG, RUN_LOG_TABLE))
