"""Keep the daily summary current while observation reports stream in.

Each micro-batch (``foreachBatch``) does three idempotent steps:

1. land the batch's reports in ``<state>/landed`` under ``batch=<id>``
   (a dynamic partition overwrite, so a replayed batch replaces itself);
2. find the (location, day) groups the batch touches, including the groups of
   earlier versions that its corrections replace;
3. recompute just those groups from the landed reports of the months they
   fall in, after the version rule, and rewrite those months of the published
   summary.

Progress lives in the stream checkpoint: after a stop, a restart resumes with
the first batch not committed, and replaying a batch that was half done gives
the same tables. Exact repeats count once and corrections replace the version
they supersede, so the summary after the last batch equals the batch summary
over the whole table, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.conform import parse_obs_date
from nimbus.plans.observations import attach_location_key, conform_rows
from nimbus.plans.pipeline import SUMMARY_PARTITIONS, with_summary_partitions
from nimbus.plans.publish import GROUP_KEY, months_of, null_safe_on, rewrite_months
from nimbus.plans.summary import SUMMARY_COLUMNS, SUMMARY_SCHEMA, daily_summary
from nimbus.sources.streams import has_parts, stream_table
from nimbus.sources.warehouse import PRESENTATION, Warehouse

LIVE_SUMMARY_TABLE = "weather_summary_daily_live"


def _obs_month(col: str = "obs_date"):
    """Landing partition: the observation month, or -1 for an unusable date."""
    d = parse_obs_date(F.col(col))
    return F.coalesce((F.year(d) * 100 + F.month(d)).cast("int"), F.lit(-1))


class SummaryStream:
    """State and logic of the streaming summary for one source of reports."""

    def __init__(self, wh: Warehouse, state_dir: str, locations: DataFrame,
                 table: str = LIVE_SUMMARY_TABLE):
        self.wh = wh
        self.spark = wh.spark
        self.state_dir = state_dir.rstrip("/")
        self.locations = locations
        self.table = table

    @property
    def landed_path(self) -> str:
        return f"{self.state_dir}/landed"

    def landed(self) -> DataFrame:
        return self.spark.read.parquet(self.landed_path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("obs_month", _obs_month()).withColumn("batch", F.lit(batch_id))
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch", "obs_month").parquet(self.landed_path))
        if not has_parts(self.spark, self.landed_path):
            return  # no report so far
        landed = self.landed()
        this = landed.where(F.col("batch") == batch_id)
        earlier = landed.where(F.col("batch") < batch_id)
        ids = this.select("obs_id").distinct()
        # Find the landed partitions holding earlier versions of this batch's
        # reports with a narrow scan (three columns), then read only those.
        holders = (earlier.select("obs_id", "batch", "obs_month").join(ids, "obs_id", "left_semi")
                          .select("batch", "obs_month").distinct())
        replaced = earlier.join(holders, ["batch", "obs_month"], "left_semi") \
                          .join(ids, "obs_id", "left_semi")
        touched = this.unionByName(replaced)
        keys = conform_rows(attach_location_key(touched.drop("obs_month", "batch"), self.locations))
        affected = keys.select(*GROUP_KEY).distinct()
        months = months_of(affected)
        month_codes = months.select((F.col("year") * 100 + F.col("month")).alias("obs_month"))
        upto = landed.where(F.col("batch") <= batch_id)
        in_months = upto.join(month_codes, "obs_month", "left_semi")
        latest = (upto.join(in_months.select("obs_id").distinct(), "obs_id", "left_semi")
                      .groupBy("obs_id").agg(F.max("ingested_at").alias("ingested_at")))
        current = (in_months.join(latest, ["obs_id", "ingested_at"], "left_semi")
                            .dropDuplicates(["obs_id"]).drop("obs_month", "batch"))
        conformed = conform_rows(attach_location_key(current, self.locations))
        rows = conformed.join(affected, null_safe_on(conformed, affected, GROUP_KEY), "left_semi")
        recomputed = daily_summary(rows)
        if self.wh.exists(PRESENTATION, self.table):
            old = self.wh.read(PRESENTATION, self.table)
            in_m = old.join(months, SUMMARY_PARTITIONS, "left_semi")
            kept = in_m.join(affected, null_safe_on(in_m, affected, GROUP_KEY), "left_anti")
            rewrite_months(self.wh, months, kept, recomputed, self.table)
        else:
            nothing = with_summary_partitions(recomputed).limit(0)
            rewrite_months(self.wh, months, nothing, recomputed, self.table)

    def summary(self) -> DataFrame:
        if not self.wh.exists(PRESENTATION, self.table):
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return self.wh.read(PRESENTATION, self.table).select(*SUMMARY_COLUMNS)


def run_summary_stream(spark: SparkSession, wh: Warehouse, source_dir: str, locations: DataFrame,
                       state_dir: str, max_files_per_trigger: int | None = None,
                       table: str = LIVE_SUMMARY_TABLE) -> DataFrame:
    """Process every report available now, then stop; return the maintained summary."""
    job = SummaryStream(wh, state_dir, locations, table)
    source = stream_table(spark, source_dir, "weather_obs", max_files_per_trigger)
    query = (source.writeStream.foreachBatch(job.process)
                   .option("checkpointLocation", f"{job.state_dir}/checkpoint")
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    return job.summary()
