"""Working tables and files in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nimbus.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, unused so far, under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, stored as Parquet in the shared folder and read back.

    Later steps then neither recompute it nor depend on the executors that made
    it. The files stay until the checkpoint folder is cleaned, as the returned
    DataFrame reads them whenever it is used.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
