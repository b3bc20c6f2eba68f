"""Readers for the delivered tables, one Parquet file or folder per table.

Delivered text is heavy to parse, so a small table of it is spread over the task
slots first. Columns are never selected here: callers project what they need and Catalyst
prunes the scan to those columns and pushes their filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus.operators.partitioning import spread_small


class SourceTables:
    """The delivered tables found under one folder (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def weather_obs(self) -> DataFrame:
        """Observation reports as delivered: repeats, corrections and dirty values."""
        return self.read("weather_obs")

    def weather_locations(self) -> DataFrame:
        """Reference list of locations (a fixed, small list)."""
        return self.read("weather_locations")

    def obs_csv_lines(self) -> DataFrame:
        """Raw text of the delivered CSV files, one row per line."""
        return spread_small(self.read("obs_csv_lines"))

    def report_csv_lines(self) -> DataFrame:
        """Raw text of CSV files whose rows carry report ids, with the time each file arrived."""
        return spread_small(self.read("report_csv_lines"))

    def etl_log_writes(self) -> DataFrame:
        """Every write made to the load-run log."""
        return self.read("etl_log_writes")
