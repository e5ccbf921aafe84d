"""Rows stored for lookup by a key, with a large key's rows spread over several buckets.

Each folder holds one bucket of one key and never more than ``max_rows`` rows, so a hot organisation doesn't make
one folder outgrow the others, and a lookup reads its buckets only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import write_batch_apart
from .versioned import child_dirs

#: Rows of one key that are numbered in one task.
CELL_ROWS = 500_000


class BucketedTable:
    """Rows of ``schema`` at ``root``, found by ``key`` (text) and told apart by ``id_col``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "org_id", id_col: str = "event_id",
                 max_rows: int = 1000, cell_rows: int = CELL_ROWS):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.id_col, self.max_rows, self.cell_rows = key, id_col, max_rows, cell_rows

    def read(self) -> DataFrame:
        """All rows, with the ``bucket`` that holds them."""
        # The key's text is kept in the rows too, as a folder name can't tell '' from NULL.
        stored = T.StructType([*self.schema.fields, T.StructField("key_part", T.StringType()), T.StructField("bucket", T.IntegerType())])
        if not child_dirs(self.spark, self.root):
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(self.root)

    def lookup(self, value: str) -> DataFrame:
        """The rows of one key, from all of its buckets; folders of other keys are not read."""
        own_folders = F.col("key_part") == F.lit(value) if value else F.col("key_part").isNull()
        return self.read().filter(own_folders & (F.col(self.key) == F.lit(value))).select(*self.schema.names)

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows whose id isn't stored yet; rows without key or id are left out.

        A key's rows are numbered on from those it has, and each ``max_rows`` numbers make a bucket. A batch that is published
        again after a stop completes what is missing. ``rows`` is read several times, so pass a stored table. One writer is assumed.
        """
        held = self.read()
        given = rows.filter(F.col(self.key).isNotNull() & F.col(self.id_col).isNotNull()).select(*self.schema.names)
        new = given.dropDuplicates([self.id_col]).join(held.select(self.id_col), self.id_col, "left_anti")
        cells = F.ceil(F.count(F.lit(1)) / F.lit(self.cell_rows)).alias("_cells")
        celled = new.join(new.groupBy(self.key).agg(cells), self.key).withColumn("_cell", F.pmod(F.xxhash64(self.id_col), "_cells"))
        in_cell = celled.groupBy(self.key, "_cell").agg(F.count(F.lit(1)).alias("_n"))
        earlier = Window.partitionBy(self.key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
        stored = held.groupBy(self.key).agg(F.count(F.lit(1)).alias("_stored"))
        first = (in_cell.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(stored, self.key, "left")
                 .select(self.key, "_cell", (F.col("_before") + F.coalesce("_stored", F.lit(0))).alias("_first")))
        number = F.row_number().over(Window.partitionBy(self.key, "_cell").orderBy(self.id_col)) - 1
        placed = (celled.withColumn("_number", number).join(first, [self.key, "_cell"])
                  .withColumn("bucket", F.floor((F.col("_first") + F.col("_number")) / F.lit(self.max_rows)).cast("int"))
                  .withColumn("key_part", F.col(self.key)))
        write_batch_apart(placed.select(*self.schema.names, "key_part", "bucket"), self.root, batch_id, ("key_part", "bucket"))
