"""Maintaining the published daily summary: merges, backfills, withdrawals, parallel loads and exports.

The published summary is partitioned by ``year`` and ``month`` (of ``date_key``).
Changing some groups rewrites only the months they fall in: the old rows that
stay and the recomputed ones are written to new files, and the table switches to
them in one step. Months outside the change keep their files. If another run
has changed one of the months in the meantime, the work is done again on its version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.timestamps import ntz_literal
from nimbus.plans.observations import attach_location_key, conform_rows, conformed_observations
from nimbus.plans.pipeline import SUMMARY_PARTITIONS, SUMMARY_TABLE, run_log, with_summary_partitions
from nimbus.plans.summary import SUMMARY_COLUMNS, daily_summary
from nimbus.session import checkpoint_dir
from nimbus.sources.json_records import json_record
from nimbus.sources.warehouse import EXPORTS, PRESENTATION, STAGING, Conflict, Warehouse

GROUP_KEY = ["location_key", "date_key"]

# Reports of feeds that are loaded side by side, one partition per feed.
FEED_TABLE = "feed_reports"


def months_of(keys: DataFrame) -> DataFrame:
    return with_summary_partitions(keys.select("date_key")).select(*SUMMARY_PARTITIONS).distinct()


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def rewrite_months(wh: Warehouse, months: DataFrame, kept_old: DataFrame, new_rows: DataFrame,
                   table: str = SUMMARY_TABLE, layer: str = PRESENTATION) -> int:
    """Replace the months in ``months`` with ``kept_old`` plus ``new_rows``.

    A month without rows disappears; other months keep their files. Returns the rows written.
    """
    content = (kept_old.select(*SUMMARY_COLUMNS, *SUMMARY_PARTITIONS)
               .unionByName(with_summary_partitions(new_rows.select(*SUMMARY_COLUMNS))))
    replaced = [f"year={m.year}/month={m.month}" for m in months.collect()]  # bounded by the calendar
    return wh.replace_partitions(content, layer, table, SUMMARY_PARTITIONS, replaced)


def publish_summary(wh: Warehouse, summary: DataFrame, table: str = SUMMARY_TABLE) -> int:
    """Replace the published summary with ``summary`` (kept when it is empty)."""
    return wh.replace(with_summary_partitions(summary.select(*SUMMARY_COLUMNS)), PRESENTATION, table,
                      SUMMARY_PARTITIONS, keep_if_empty=True)


def newest_load(obs: DataFrame) -> str | None:
    """The greatest load time among the reports, as text."""
    newest = obs.agg(F.max("ingested_at")).first()[0]
    return newest and newest.isoformat(sep=" ")


def on_published(wh: Warehouse, work: Callable[[dict], None], table: str = SUMMARY_TABLE) -> None:
    """Do ``work`` on the newest published summary, again if another run changes the same months meanwhile.

    ``work`` gets what the summary notes about itself.
    """
    while True:
        notes = wh.pin(PRESENTATION, table)
        try:
            return work(notes)
        except Conflict:
            continue


def prepare_summary(wh: Warehouse, obs: DataFrame, locations: DataFrame, table: str = SUMMARY_TABLE) -> None:
    """Give this run the summary of ``obs`` to work on; others see it with the next change."""
    wh.replace(with_summary_partitions(daily_summary(conformed_observations(obs, locations))),
               PRESENTATION, table, SUMMARY_PARTITIONS, publish=False)


def current_rows_where(obs: DataFrame, locations: DataFrame, keep) -> DataFrame:
    """Conformed observations restricted to rows satisfying ``keep``, without
    running the version rule over the whole table.

    A current version satisfies ``keep`` only if its report id has some row
    that does, so the ids of rows that pass ``keep`` on their own are found
    first, from narrow rows; the
    version rule then runs over all versions of those ids only.
    """
    keyed = conform_rows(attach_location_key(obs, locations))
    ids = keep(keyed).select("obs_id").distinct()
    versions = obs.join(ids, "obs_id", "left_semi")
    return keep(conformed_observations(versions, locations))


def affected_groups(new_rows: DataFrame, other_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """(location_key, date_key) of ``new_rows`` and of the other versions of their reports."""
    ids = new_rows.select("obs_id").distinct()
    touched = new_rows.unionByName(other_rows.join(ids, "obs_id", "left_semi"))
    return conform_rows(attach_location_key(touched, locations)).select(*GROUP_KEY).distinct()


def replace_groups(wh: Warehouse, affected: DataFrame, rows_where: Callable[[Callable], DataFrame],
                   table: str = SUMMARY_TABLE) -> int:
    """Recompute the groups in ``affected`` and put them in place of their old rows.

    ``rows_where`` gets a filter that keeps the rows of these groups, and returns
    the conformed rows it keeps. Groups without rows disappear. ``affected`` may
    hold a NULL location key. Returns the rows written.
    """
    checkpoint_dir(wh.spark)
    affected = affected.select(*GROUP_KEY).distinct().checkpoint()  # used five times below

    def in_groups(df: DataFrame) -> DataFrame:
        return df.join(affected, null_safe_on(df, affected, GROUP_KEY), "left_semi")

    recomputed = daily_summary(rows_where(in_groups))
    months = months_of(affected)
    if wh.exists(PRESENTATION, table):
        old = wh.read(PRESENTATION, table).join(months, SUMMARY_PARTITIONS, "left_semi")
        kept = old.join(affected, null_safe_on(old, affected, GROUP_KEY), "left_anti")
    else:
        kept = with_summary_partitions(recomputed).where(F.lit(False))
    return rewrite_months(wh, months, kept, recomputed, table)


def backfill_range(wh: Warehouse, obs: DataFrame, locations: DataFrame, first: dt.date,
                   last: dt.date, table: str = SUMMARY_TABLE) -> DataFrame:
    """Recompute the summary for dates ``first``..``last`` (inclusive) and replace
    just those dates in the published summary. Returns the recomputed rows as
    published. A summary of other tables than the run's is first replaced whole."""
    k1 = first.year * 10000 + first.month * 100 + first.day
    k2 = last.year * 10000 + last.month * 100 + last.day
    in_range = (F.col("date_key") >= k1) & (F.col("date_key") <= k2)
    in_months = F.col("year") * 100 + F.col("month")
    in_months = (in_months >= k1 // 100) & (in_months <= k2 // 100)
    months = wh.spark.createDataFrame(
        [(m // 12, m % 12 + 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)],
        "year int, month int")

    def replace(notes: dict) -> None:
        wh.loaded_to = notes["loaded_to"]
        if notes["source"] != wh.source or not wh.exists(PRESENTATION, table):
            wh.loaded_to = newest_load(obs)
            prepare_summary(wh, obs, locations, table)
        recomputed = daily_summary(current_rows_where(obs, locations, lambda df: df.where(in_range)))
        kept = wh.read(PRESENTATION, table).where(in_months & ~in_range)
        rewrite_months(wh, months, kept, recomputed, table)

    on_published(wh, replace, table)
    return wh.read(PRESENTATION, table).where(in_months & in_range).select(*SUMMARY_COLUMNS)


def incremental_merge(wh: Warehouse, obs: DataFrame, locations: DataFrame, cutoff: dt.datetime,
                      table: str = SUMMARY_TABLE) -> DataFrame:
    """Bring the published summary up to date by recomputing only the groups that new rows touch.

    The summary notes up to which load time it covers these tables; the rows loaded
    since are merged. If it covers other tables, the summary of the rows before
    ``cutoff`` is made first and the later ones are merged into it. The result equals
    the summary over the whole table; a rerun finds no new rows and changes nothing.
    """

    def merge(notes: dict) -> None:
        wh.loaded_to = newest_load(obs)
        known = notes["loaded_to"] if wh.source and notes["source"] == wh.source else None
        if known and known == wh.loaded_to:
            return
        new = F.col("ingested_at") > F.lit(known).cast("timestamp_ntz") if known else F.col("ingested_at") >= ntz_literal(cutoff)
        if not known:
            prepare_summary(wh, obs.where(~new), locations, table)
        affected = affected_groups(obs.where(new), obs.where(~new), locations)
        replace_groups(wh, affected, lambda keep: current_rows_where(obs, locations, keep), table)

    on_published(wh, merge, table)
    return wh.read(PRESENTATION, table).select(*SUMMARY_COLUMNS)


def withdraw_delivery(wh: Warehouse, obs: DataFrame, locations: DataFrame, folder: str,
                      table: str = SUMMARY_TABLE) -> DataFrame:
    """Take the reports out of the published summary that came in files under ``folder``.

    Their earlier versions count again where there are any; groups left without
    reports disappear. Only the months of these groups get new files. The summary
    notes the withdrawal, so that doing it again changes nothing.
    """
    withdrawn = F.col("source_file").startswith(folder)
    delivered, remaining = wh.source, f"{wh.source} without {folder}"
    with run_log(wh).stage("delivery_withdrawal", f"reports under {folder} withdrawn") as run:

        def take_out(notes: dict) -> None:
            if delivered and notes["source"] == remaining:
                return
            wh.source, wh.loaded_to = delivered, notes["loaded_to"]
            if not delivered or notes["source"] != delivered:
                wh.loaded_to = newest_load(obs)
                prepare_summary(wh, obs, locations, table)
            wh.source = remaining
            affected = affected_groups(obs.where(withdrawn), obs.where(~withdrawn), locations)
            run.rows = replace_groups(wh, affected, lambda keep: current_rows_where(
                obs.where(~withdrawn), locations, keep), table)

        on_published(wh, take_out, table)
    return wh.read(PRESENTATION, table).select(*SUMMARY_COLUMNS)


def load_feed(wh: Warehouse, feed: str, reports: DataFrame, locations: DataFrame,
              table: str = SUMMARY_TABLE) -> None:
    """Store a feed's reports in place of its earlier ones and merge them into the published summary.

    Loads of other feeds may run at the same time: the groups are recomputed from the
    reports of all feeds stored so far. A stopped load can simply be started again.
    """
    with run_log(wh).stage(f"load {feed}", "feed merged into the summary") as run:
        run.rows = wh.replace_partitions(reports.withColumn("feed", F.lit(feed)), STAGING, FEED_TABLE,
                                         ["feed"], [f"feed={feed}"])

        def merge(_: dict) -> None:
            # The summary was pinned first: feeds stored after this show as a conflict there.
            wh.pin(STAGING, FEED_TABLE)
            stored = wh.read(STAGING, FEED_TABLE)
            every = stored.drop("feed")
            affected = affected_groups(stored.where(F.col("feed") == feed).drop("feed"),
                                       stored.where(F.col("feed") != feed).drop("feed"), locations)
            replace_groups(wh, affected, lambda keep: current_rows_where(every, locations, keep), table)

        on_published(wh, merge, table)


def load_feeds(wh: Warehouse, feeds: dict[str, DataFrame], locations: DataFrame,
               table: str = SUMMARY_TABLE) -> DataFrame:
    """Load several feeds at the same time, each in a run of its own; return the published summary."""
    with ThreadPoolExecutor(len(feeds)) as pool:
        runs = [pool.submit(load_feed, Warehouse(wh.spark, wh.root, source=wh.source), feed, reports, locations, table)
                for feed, reports in feeds.items()]
    for run in runs:
        run.result()
    wh.pin(PRESENTATION, table)
    return wh.read(PRESENTATION, table).select(*SUMMARY_COLUMNS)


def export_folder(wh: Warehouse, summary: DataFrame, name: str = SUMMARY_TABLE) -> DataFrame:
    """Write the summary in one folder per year and month, in place of the last export.

    Readers find the folders of the current export in the newest version file, so
    they never see a half-written one. Returns the export as read back.
    """
    wh.replace(with_summary_partitions(summary.select(*SUMMARY_COLUMNS)), EXPORTS, name, SUMMARY_PARTITIONS)
    return wh.read(EXPORTS, name)


def export_json(wh: Warehouse, summary: DataFrame, name: str = "weather_summary_json") -> DataFrame:
    """Write every summary row as a line of JSON, in one folder per month, in place of the last export.

    Returns the lines as read back: the fields, ``month`` (yyyymm) and the line as ``record``.
    """
    lines = summary.select(json_record(SUMMARY_COLUMNS).alias("value"),
                           F.floor(F.col("date_key") / 100).cast("int").alias("month"))
    wh.replace(lines, EXPORTS, name, ["month"], file_format="text")
    fields = summary.select(*SUMMARY_COLUMNS).schema
    parsed = F.from_json("value", fields)
    return wh.read(EXPORTS, name).select(parsed.alias("r"), "month", "value").select(
        "r.*", "month", F.col("value").alias("record"))


def export_jdbc(summary: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 1000, read_partitions: int = 8) -> DataFrame:
    """Replace a relational table with the summary, inserting ``batch_size`` rows per
    batch, and read it back in parallel ranges of ``location_key``.

    The database must be reachable from every executor. NULL location keys
    are read by the first range.
    """
    (summary.select(*SUMMARY_COLUMNS).write.mode("overwrite")
            .option("batchsize", batch_size).jdbc(url, table, properties=properties))
    bounds = summary.agg(F.min("location_key").alias("lo"), F.max("location_key").alias("hi")).first()
    spark = summary.sparkSession
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column="location_key", lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=read_partitions,
                           properties=properties)
