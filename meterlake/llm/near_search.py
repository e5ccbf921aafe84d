"""Approximate nearest neighbours by inner product with an inverted multi-index.

Both halves of a vector are quantised with codebooks of their own, so a few centroids span a fine grid of
cells. A query walks the pairs of centroids from the best sum downwards with a heap, until the cells it has
opened hold a set share of all rows, and scores the rows in them exactly. Queries are dealt into blocks by their
own cell, so those of a block open much the same cells, and rows are sent only to blocks that open theirs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.parts import stored
from meterlake.llm.search import QUERY_BLOCK, ROW_BLOCK, best_of, matrix, one_per_id, search_met, valid_vectors


def codebook(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Up to ``count`` centroids of ``points`` by k-means."""
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        own = nearest(points, centres)
        centres = np.array([points[own == c].mean(0) if (own == c).any() else centres[c] for c in range(len(centres))])
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centroid of each point."""
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def open_cells(query: np.ndarray, books: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Cells in descending order of their centroids' inner product with ``query`` until they hold ``wanted`` rows."""
    half = books[0].shape[1]
    near = [-(query[:half] @ books[0].T), -(query[half:] @ books[1].T)]
    first, second = (np.argsort(x, kind="stable").tolist() for x in near)
    a, b = near[0][first].tolist(), near[1][second].tolist()
    heap, cells, held = [(a[0] + b[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = first[i] * len(b) + second[j]
        cells.append(cell)
        held += sizes[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return np.array(cells, np.int64)


def dealt_by_cell(indexed: DataFrame, cells: DataFrame, name: str, size: int) -> DataFrame:
    """``indexed`` with a block number ``name``: about ``size`` rows to a block in the order of their cells; a large cell takes several."""
    place = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("n"))
    return indexed.join(F.broadcast(cells), "cell").withColumn(name, F.floor(place / size).cast("int")).drop("first", "n")


def cells_of_blocks(walked: DataFrame) -> DataFrame:
    """Each block ``across`` of queries with every ``cell`` that one of them opens."""

    def union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            across = batch["across"].to_numpy()
            opened = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(len(across), -1)
            for own in np.unique(across):
                cell = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(opened[across == own], axis=0)))
                yield pa.RecordBatch.from_pydict({"across": np.full(len(cell), own, np.int32), "cell": cell.astype(np.int32)})

    return walked.select("across", "cells").mapInArrow(union, "across int, cell int").distinct()


def search_near(table: DataFrame, queries: DataFrame, k: int = 20, centroids: int = 32, share: float = 0.7, sample: int = 8192, seed: int = 5,
                query_block: int = QUERY_BLOCK, row_block: int = ROW_BLOCK) -> DataFrame:
    """About the ``k`` rows of ``table`` with the largest inner product with each query's vector, with exact scores.

    Both frames hold ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (double); ties go
    to the smaller ``vec_id``, and rows with the query's own id are left out. Codebooks of ``centroids`` entries are fitted
    on at most ``sample`` vectors; every row is indexed. ``share`` is the part of all rows a query scores: clustered vectors
    need a few hundredths, vectors without structure more than half for a recall of 0.9. A query always opens cells with
    more than ``k`` rows. About ``query_block`` queries meet ``row_block`` rows in a task. Vectors that are null, empty
    or zero, or hold null or non-finite components, take no part, as do rows without an id. Vectors of another length
    than most of the sample have one cell and are compared in full.
    """
    rows, queries = valid_vectors(table, nonzero=True), one_per_id(valid_vectors(queries, nonzero=True))
    fitted = rows.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(sample).toArrow()["embedding"].to_pylist()
    widths = [len(x) for x in fitted]
    width = max(set(widths), key=lambda w: (widths.count(w), w)) if widths else 1
    points, rng = np.array([x for x in fitted if len(x) == width]).reshape(-1, width), np.random.default_rng(seed)
    books = tuple(codebook(x, centroids, rng) if len(x) else x for x in (points[:, : width // 2], points[:, width // 2 :]))

    def cell_of(vectors: pa.Array) -> np.ndarray:
        cells = np.zeros(len(vectors), np.int64)
        usual = np.flatnonzero(np.diff(vectors.offsets.to_numpy()) == width)
        if len(usual):
            x = matrix(pa.chunked_array([vectors.take(pa.array(usual))]))
            cells[usual] = nearest(x[:, : width // 2], books[0]) * len(books[1]) + nearest(x[:, width // 2 :], books[1])
        return cells

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({**{n: batch[n] for n in batch.schema.names}, "cell": pa.array(cell_of(batch["embedding"]).astype(np.int32))})

    indexed, asking = (x.mapInArrow(index, "vec_id long, embedding array<double>, cell int") for x in (rows, queries))
    count = max(1, len(books[0]) * len(books[1]))

    def counted(frame: DataFrame) -> tuple[np.ndarray, DataFrame]:
        """Rows in each cell, and the same as a table with the number of rows before each; at most one row for each pair of centroids."""
        sizes = np.zeros(count, np.int64)
        for r in frame.groupBy("cell").count().toLocalIterator():
            sizes[r["cell"]] = r["count"]
        cell = np.flatnonzero(sizes)
        columns = {"cell": cell.astype(np.int32), "first": (np.cumsum(sizes) - sizes)[cell], "n": sizes[cell]}
        return sizes, table.sparkSession.createDataFrame(pa.table(columns))

    (sizes, row_cells), (_, query_cells) = counted(indexed), counted(asking)
    wanted = max(share * sizes.sum(), k + 1)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [open_cells(np.array(q), books, sizes, wanted) if len(q) == width else np.zeros(1, np.int64) for q in batch["embedding"].to_pylist()]
            opened = np.zeros((len(cells), len(sizes)), bool)
            for at, own in enumerate(cells):
                opened[at, own] = True
            yield pa.RecordBatch.from_pydict({**{n: batch[n] for n in batch.schema.names}, "cells": [x.tobytes() for x in np.packbits(opened, axis=1)]})

    def block(some: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell")
        x, ids, cell = matrix(rows["embedding"]), rows["vec_id"].to_numpy(), rows["cell"].to_numpy()
        begins = np.flatnonzero(np.diff(cell, prepend=-1))
        out = []
        for a in range(0, len(some), 256):
            part = some.slice(a, 256)
            q, own = matrix(part["embedding"]), part["vec_id"].to_numpy()
            opened = np.unpackbits(np.frombuffer(b"".join(part["cells"].to_pylist()), np.uint8).reshape(len(part), -1), axis=1).astype(bool)
            score = np.full((len(part), len(x)), -np.inf)
            for b, e in zip(begins, [*begins[1:], len(x)]):
                ask = np.flatnonzero(opened[:, cell[b]])
                score[ask, b:e] = q[ask] @ x[b:e].T
            for i in range(len(part)):
                seen = np.flatnonzero((score[i] > -np.inf) & (ids != own[i]))
                best = seen[best_of(score[i, seen], ids[seen], k)]
                out.append((np.full(len(best), own[i]), ids[best], score[i, best]))
        return pa.table({name: np.concatenate([o[n] for o in out]) for n, name in enumerate(("query_id", "vec_id", "score"))})

    # Kept, as the walk is needed for the cells of each block and again with the queries.
    dealt = dealt_by_cell(asking, query_cells, "across", query_block).drop("cell")
    walked = stored(dealt.mapInArrow(walk, "vec_id long, embedding array<double>, across int, cells binary"), "opened-cells")
    opened = cells_of_blocks(walked)
    number = lambda place: F.floor(place / row_block).cast("int")
    downs = F.sequence(number(F.col("first")), number(F.col("first") + F.col("n") - 1))
    met = opened.join(F.broadcast(row_cells), "cell").select("across", F.explode(downs).alias("down")).distinct()
    sent = dealt_by_cell(indexed, row_cells, "down", row_block).join(opened, "cell")
    return search_met(walked.join(met, "across"), sent, k, block, "double")
