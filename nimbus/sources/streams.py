"""Streaming reads of the delivered tables.

A table is either a folder of Parquet files (each new file is new data) or a
single Parquet file inside a folder of tables; the file source needs a folder,
so a single file is streamed from its folder with a file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def has_parts(spark: SparkSession, path: str) -> bool:
    """True if a partitioned table was written to ``path`` with at least one row."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any("=" in found.getPath().getName() for found in fs.listStatus(folder))


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``<source_dir>/<name>.parquet`` as a stream, with the schema of the table as it is."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
