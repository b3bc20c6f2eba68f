"""Session helpers: building a session and locating shared storage.

Two folders matter to the jobs:

* the warehouse root, where the staging, warehouse, presentation and log layers
  live. It is ``spark.nimbus.warehouse.dir`` when set, else a ``nimbus`` folder
  under ``spark.sql.warehouse.dir``. On a cluster all machines must share it; it
  may be mounted as a folder (``file:``).
* the checkpoint folder, used to cut long lineages. It is the one the cluster
  names in ``spark.checkpoint.dir``; only when that is unset does a folder under
  the warehouse root stand in.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.nimbus.warehouse.dir"


def build_session(app_name: str = "nimbus", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions; the session time zone is UTC because all timestamps
    in the warehouse are UTC wall clock without a zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse layers for this session."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/nimbus"


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder and return it.

    The cluster's ``spark.checkpoint.dir`` wins; an explicit
    ``SparkContext.setCheckpointDir`` made earlier is kept as it is.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc._jsc.sc().getCheckpointDir().get()


def run_scratch(spark: SparkSession, run_id: str) -> str:
    """A folder owned by one run, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "runs", run_id)
