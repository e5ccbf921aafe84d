"""What the vector searches share: valid vectors, query blocks against row blocks, and the best rows of each query."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries and rows that meet in one task.
QUERY_BLOCK, ROW_BLOCK = 4096, 16384


def valid_vectors(table: DataFrame, nonzero: bool = False) -> DataFrame:
    """``vec_id`` (long) and ``embedding`` (doubles) of the rows whose vector is whole and finite."""
    ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    table = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ok)
    return table.where(F.exists("embedding", lambda x: x != 0)) if nonzero else table


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = vectors.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(vectors), -1)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def search_blocks(queries: DataFrame, rows: DataFrame, k: int, block: Callable[[pa.Table, pa.Table], pa.Table], score_type: str) -> DataFrame:
    """:func:`search_met` where each block of queries meets each block of rows."""
    n_queries, n_rows = queries.count(), rows.count()
    across, down = 1 + n_queries // QUERY_BLOCK, 1 + n_rows // ROW_BLOCK
    at = lambda df, own, count, other, n: (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
                                           .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n - 1)))))
    return search_met(at(queries, "across", across, "down", down), at(rows, "down", down, "across", across), k, block, score_type)


def search_met(queries: DataFrame, rows: DataFrame, k: int, block: Callable[[pa.Table, pa.Table], pa.Table], score_type: str) -> DataFrame:
    """The ``k`` best rows of each query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Queries and rows with the same ``across`` and ``down`` meet in a task, where ``block`` finds the best of them; only these
    are shuffled on. Vectors are compared with vectors of their own length. Both frames need ``vec_id`` and ``embedding``.
    """
    grouped = lambda df: df.withColumn("width", F.size("embedding")).groupBy("width", "across", "down")
    found = grouped(queries).cogroup(grouped(rows)).applyInArrow(
        lambda q, r: block(q, r) if len(q) and len(r) else pa.schema(
            [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score_type == "long" else pa.float64())]).empty_table(),
        f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def one_per_id(queries: DataFrame) -> DataFrame:
    """Queries with one vector for each id: the smallest, where an id is repeated."""
    return queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
