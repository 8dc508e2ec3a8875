"""Spark session defaults and the shared working folder.

Jobs that write tables, models or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that suit the jobs in this package: adaptive execution re-plans
# shuffles at run time, skewed joins get split, time is always UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "weekcast",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with this package's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this package's tables, models and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh temporary folder; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current
    if not base:
        if not _is_local(spark):
            raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_WORK_DIRS:
            _LOCAL_WORK_DIRS[app] = tempfile.mkdtemp(prefix="weekcast-")
        base = _LOCAL_WORK_DIRS[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``output_path(spark, 'tables', 'features')``."""
    return "/".join([work_dir(spark), "weekcast", *parts])


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the files.

    Used where a result feeds several later steps (a scalar and the rows
    themselves): the upstream plan runs once, lineage is cut, and a lost
    executor recomputes from the stored files rather than from raw input.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
