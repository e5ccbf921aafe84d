"""Where jobs write: folders under the cluster's shared checkpoint folder.

The lake root, stream checkpoints and versioned serving tables of a run live under the folder named
by ``spark.checkpoint.dir``. The library never invents that folder: a machine-local folder would not
survive the loss of an executor, so a session without the setting is an error. Tests set it to a
scratch folder of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder: ``spark.checkpoint.dir`` or the context's checkpoint dir."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let Spark list many folders or files with a task for each core, not one for each path, which takes longer to start than to run."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: event days and months are UTC calendar values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
