"""Zones that grow batch by batch and can be read as a stream while they do.

A stream that reads a folder takes every new file name for new rows. A writer that stops halfway and
writes its batch again would therefore count twice further down. Here a batch is first written whole to
a staging folder that readers don't see, and then its folders move to their place one by one. A writer
that starts again after a stop moves the rest of the same files, so each row has one file name for good.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from .versioned import child_dirs, file_system, path_exists


def _staged(path: str, batch_id: int) -> str:
    return f"{path}/_staged/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ("ingest_date",)) -> None:
    """Add one batch to the zone at ``path``, partitioned by ``partition_by`` and ``batch_id``.

    A batch whose rows were all staged before a stop is completed without computing ``df`` again.
    """
    staged = _staged(path, batch_id)
    if not path_exists(df.sparkSession, f"{staged}/_SUCCESS"):
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(staged)
    complete_batch(df.sparkSession, path, batch_id)


def write_batch_apart(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str]) -> None:
    """Add one batch to the zone at ``path`` in a folder of its own, partitioned by ``partition_by`` below.

    For zones with very many partitions: the batch moves to its place as one folder. One that is there is left as it is.
    """
    spark, staged, place = df.sparkSession, _staged(path, batch_id), f"{path}/batch_id={batch_id}"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        if path_exists(spark, place):
            return
        # Small files take time by their number, which hashing spreads evenly, and not by their size.
        tasks = 4 * spark.sparkContext.defaultParallelism
        df.repartition(tasks, *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(staged)
    _move(spark, staged, place)


def complete_batch(spark: SparkSession, path: str, batch_id: int) -> None:
    """Move the folders of a staged batch to their place; nothing happens if it wasn't staged whole, or all have moved."""
    staged = _staged(path, batch_id)
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        return
    for days in _leaf_folders(spark, staged):
        _move(spark, f"{staged}/{days}", f"{path}/{days}/batch_id={batch_id}")


def _leaf_folders(spark: SparkSession, path: str, below: str = "") -> list[str]:
    """The innermost partition folders under ``path``, relative to it."""
    found = []
    for name in child_dirs(spark, f"{path}/{below}"):
        found += _leaf_folders(spark, path, f"{below}{name}/") or [below + name]
    return found


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder or file. Where a store moves a folder's files one by one and was stopped, the rest follows."""
    fs, to = file_system(spark, target)
    old = file_system(spark, source)[1]
    if not fs.exists(to):
        fs.mkdirs(to.getParent())
        if not fs.rename(old, to):
            raise OSError(f"{source} could not be moved to {target}")
    elif fs.getFileStatus(old).isDirectory():
        for child in fs.listStatus(old):
            _move(spark, f"{source}/{child.getPath().getName()}", f"{target}/{child.getPath().getName()}")


def staged_batches(spark: SparkSession, path: str) -> list[int]:
    """The ids of all batches that were ever staged in a zone."""
    return sorted(int(name.split("=", 1)[1]) for name in child_dirs(spark, f"{path}/_staged"))
