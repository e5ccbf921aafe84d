"""Running a stream over what is there by now, then stopping it."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..workspace import list_in_few_tasks

_ADAPTIVE, _PARTITIONS = "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"
_STARTING = Lock()  # streams that start at the same time share the session's settings


def adaptively(body: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``body`` for ``foreachBatch``, with adaptive execution on while it runs.

    Spark turns it off in a stream's session, as state needs fixed partitions. A batch has left the stateful
    steps behind, and without it the rebalance hint is dropped, so that every task writes a file for every day.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, "true")
        try:
            body(batch, batch_id)
        finally:
            conf.set(_ADAPTIVE, before)

    return run


def run_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process the input present, then stop; the next run with the same checkpoint goes on from there.

    Each state partition writes files of its own for every micro-batch, so there are at most two for each core.
    A checkpoint keeps the number that it began with.
    """
    list_in_few_tasks(spark)
    with _STARTING:
        before = spark.conf.get(_PARTITIONS)
        spark.conf.set(_PARTITIONS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
        try:
            query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        finally:
            spark.conf.set(_PARTITIONS, before)
    query.awaitTermination()
    return query
