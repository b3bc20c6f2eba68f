"""Loading only the CSV files that are new, and loads that can be stopped anywhere.

``staging_layer.csv_loads`` is the ledger: one row per delivered file with what
became of it, in one partition per load. A load

1. enters its files in the ledger, each as loaded, as a repeat of a file loaded
   before or as rejected, with the reason;
2. adds their rows to the staging table, in a partition of its own;
3. adds their facts to the fact table, in partitions by month and load;
4. recomputes the summary groups that the new facts touch, and publishes them;
5. marks its ledger entries as finished.

Every step replaces the load's own partitions. A load stopped at any point is
therefore done again from its ledger entries, with the same files, and nothing
counts twice. Files loaded earlier are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.plans import star
from nimbus.plans.pipeline import SUMMARY_TABLE, conform_staged_csv, read_published_summary, run_log
from nimbus.plans.publish import on_published, publish_summary, replace_groups
from nimbus.plans.summary import daily_summary
from nimbus.sources import csv_lines
from nimbus.sources.csv_files import csv_file_names, read_csv_lines
from nimbus.sources.runlog import new_run_id
from nimbus.sources.warehouse import PRESENTATION, STAGING, WAREHOUSE, Conflict, Warehouse

LEDGER_TABLE = "csv_loads"
ROWS_TABLE = "weather_raw_loads"
FACTS_TABLE = "fact_weather_loads"

LEDGER_COLUMNS = ["file_name", "path", "outcome", "reason", "content", "header", "finished", "load"]


def _entries(wh: Warehouse, folder: str) -> DataFrame | None:
    """Ledger entries for the files that no load has entered so far, or None if there are none."""
    found = csv_file_names(wh.spark, folder)
    earlier = wh.read(STAGING, LEDGER_TABLE) if wh.exists(STAGING, LEDGER_TABLE) else None
    if earlier is not None:
        found = found.join(earlier, "file_name", "left_anti")
    paths = [row.path for row in found.select("path").collect()]  # Spark's own list of files is on the driver, too
    if not paths:
        return None
    lines = csv_lines.prepared_lines(read_csv_lines(wh.spark, folder, paths))
    files = csv_lines.file_facts(lines).select("file_name", "header", "rejected", "content").join(found, "file_name")
    # Of equal files, the one loaded before stands, else the first by name.
    first = files.where(~F.col("rejected")).groupBy("content").agg(F.min("file_name").alias("first"))
    if earlier is not None:
        loaded = earlier.where(F.col("outcome") == "loaded").select("content", F.col("file_name").alias("loaded"))
        first = first.join(loaded, "content", "left").select("content", F.coalesce("loaded", "first").alias("first"))
    repeat = F.col("first") != F.col("file_name")
    return files.join(first, "content", "left").select(
        "file_name", "path",
        F.when(F.col("rejected"), "rejected").when(repeat, "repeat").otherwise("loaded").alias("outcome"),
        F.when(F.col("rejected"), csv_lines.REJECTED_FOR).when(repeat, F.concat(F.lit("same content as "), "first")).alias("reason"),
        "content", "header", F.lit(False).alias("finished"))


def _enter_files(wh: Warehouse, folder: str) -> int | None:
    """The load to work on: one that was stopped, else a new one; None if there is nothing to load."""
    while True:
        wh.pin(STAGING, LEDGER_TABLE)
        if wh.exists(STAGING, LEDGER_TABLE):
            stopped = wh.read(STAGING, LEDGER_TABLE).where(~F.col("finished")).agg(F.min("load")).first()[0]
            if stopped is not None:
                return stopped
        entries = _entries(wh, folder)
        if entries is None:
            return None
        load = new_run_id()
        try:
            wh.replace_partitions(entries.withColumn("load", F.lit(load)), STAGING, LEDGER_TABLE, ["load"], [], check="all")
            return load
        except Conflict:  # another run entered files, maybe the same ones
            continue


def _do_load(wh: Warehouse, folder: str, locations: DataFrame, load: int) -> None:
    log = run_log(wh)
    entries = wh.read(STAGING, LEDGER_TABLE).where(F.col("load") == load)
    with log.stage("extract", "new files staged") as run:
        files = entries.where(F.col("outcome") == "loaded").select("file_name", "header", F.lit(False).alias("rejected"))
        paths = [row.path for row in entries.where(F.col("outcome") == "loaded").select("path").collect()]
        rows = csv_lines.staged_rows(read_csv_lines(wh.spark, folder, paths), files)
        run.rows = wh.replace_partitions(rows.withColumn("load", F.lit(load)), STAGING, ROWS_TABLE, ["load"],
                                         [f"load={load}"], check=None)
    with log.stage("transform", "new facts added") as run:
        staged = wh.read(STAGING, ROWS_TABLE).where(F.col("load") == load)
        facts = star.fact_weather(conform_staged_csv(staged, locations))
        facts = facts.withColumn("month", F.floor(F.col("date_key") / 100).cast("int")).withColumn("load", F.lit(load))
        stopped = [part for part in wh.parts(WAREHOUSE, FACTS_TABLE) if part.endswith(f"load={load}")]
        run.rows = wh.replace_partitions(facts, WAREHOUSE, FACTS_TABLE, ["month", "load"], stopped, check=None)
    with log.stage("aggregate_presentation", "changed groups published") as run:

        def publish(notes: dict) -> None:
            wh.pin(WAREHOUSE, FACTS_TABLE)
            stored = wh.read(WAREHOUSE, FACTS_TABLE)
            if notes["source"] != wh.source:  # there is no summary, or one of other data
                run.rows = publish_summary(wh, daily_summary(star.with_condition(stored)))
                return
            changed = stored.where(F.col("load") == load)
            months = [row.month for row in changed.select("month").distinct().collect()]  # bounded by the calendar
            run.rows = replace_groups(wh, changed, lambda keep: star.with_condition(
                keep(stored.where(F.col("month").isin(months)))))

        on_published(wh, publish)
    finished = entries.withColumn("finished", F.lit(True)).select(*LEDGER_COLUMNS)
    wh.replace_partitions(finished, STAGING, LEDGER_TABLE, ["load"], [f"load={load}"], check=None)


def load_new_files(wh: Warehouse, folder: str, locations: DataFrame) -> DataFrame:
    """Load the CSV files in ``folder`` that no earlier run loaded; return the published summary.

    A load that was stopped is finished first. Without new files nothing changes.
    Empty files hold no header and are left alone.
    """
    wh.source = f"files loaded from {folder}"
    while (load := _enter_files(wh, folder)) is not None:
        _do_load(wh, folder, locations, load)
    wh.pin(PRESENTATION, SUMMARY_TABLE)
    return read_published_summary(wh)
