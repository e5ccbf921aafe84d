"""What each micro-batch of a stream read and lost, kept beyond the life of the stream.

Spark reports the rows that a watermark drops only in a running query's progress. The log stores every report as
one small JSON file, so that lost rows can be audited per batch later on.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryListener

from ..sources.versioned import child_dirs, file_system

PROGRESS = "query string, batch bigint, watermark timestamp, rows_read bigint, rows_dropped bigint"


class ProgressLog(StreamingQueryListener):
    """Stores the progress of all streams of a session that run while it is added (``spark.streams.addListener``).

    A batch that is reported again, as after a restart, replaces its earlier report.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        row = {"query": str(p.id), "batch": p.batchId, "watermark": dict(p.eventTime or {}).get("watermark"), "rows_read": p.numInputRows,
               "rows_dropped": sum(op.numRowsDroppedByWatermark for op in p.stateOperators)}
        fs, file = file_system(self.spark, f"{self.path}/query={p.id}/{p.batchId:012d}.json")
        out = fs.create(file, True)
        try:
            out.write(bytearray(json.dumps(row).encode()))
        finally:
            out.close()


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """One row for each batch on record: the rows it read, the watermark then and the rows dropped as too late."""
    if not child_dirs(spark, path):
        return spark.createDataFrame([], PROGRESS)
    return spark.read.schema(PROGRESS).json(f"{path.rstrip('/')}/*/*.json")
