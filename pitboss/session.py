"""Spark session settings suited to the floor report.

On a cluster, the session comes from the platform and only the SQL settings
below matter: adaptive execution (coalescing small shuffle partitions,
converting joins to broadcast when a side turns out small, splitting skewed
partitions), UTC session time, ANSI arithmetic, dynamic partition overwrite
for stored tables, and Parquet aggregate pushdown so that row counts of
dimensions are answered from file footers.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

REPORT_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def apply_report_conf(spark: SparkSession) -> SparkSession:
    """Set the SQL options the report relies on for an existing session."""
    for k, v in REPORT_SQL_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "pitboss") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", os.environ.get("PITBOSS_DRIVER_MEMORY", "8g"))
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for k, v in REPORT_SQL_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _configured_checkpoint(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitboss-checkpoint-"))
    ensure_checkpoint_dir(spark)
    return spark


def _configured_checkpoint(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return (sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or sc.getConf().get("spark.checkpoint.dir", None))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Stored-table jobs cut lineage there and keep their scratch tables
    there, so it must be a folder every executor reaches.  A session that
    names none is an error rather than a silent machine-local fallback.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_checkpoint(spark)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
