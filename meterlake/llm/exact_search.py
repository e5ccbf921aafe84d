"""Exact search by inner product of integer vectors, with an impact-ordered index read score at a time.

The index of a block keeps, for every component, segments of rows with about the same value. For a query,
a segment adds the same impact to all of its rows, so segments of all components are read in descending
impact while scores build up. Reading stops once the unread impacts prove most rows to be outside the result;
the few that may still belong to it are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.parts import spread
from meterlake.llm.search import best_of, matrix, one_per_id, search_blocks, valid_vectors

#: Steps of a component's range that get a segment each. Rounding to a step must cost little against the spread of the scores.
LEVELS = 128

#: The part of all segments that is read between two tests for the end, and the part of all rows that may be left to score.
READ, LEFT = 1 / 16, 1 / 32


class ImpactIndex:
    """Segments of the rows of an integer matrix by component and quantised value."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, levels: int = LEVELS):
        self.rows, self.ids, self.levels = rows, ids, levels
        self.low = rows.min(0)
        self.step = (rows.max(0) - self.low) // levels + 1
        level = (rows - self.low) // self.step
        self.flat = np.argsort(level, axis=0, kind="stable").T.ravel().astype(np.int32)
        # Segment component * levels + level lies between two neighbouring ends.
        self.sizes = np.bincount((level + np.arange(rows.shape[1]) * levels).ravel(), minlength=rows.shape[1] * levels)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def candidates(self, query: np.ndarray, own: int, k: int) -> np.ndarray:
        """The rows that the index can't prove to be outside the ``k`` best for a query, its own left out."""
        weight, levels = np.abs(query), self.levels
        # A positive weight gains with the level, a negative one with the distance from the highest level.
        gain = np.where(query[:, None] > 0, np.arange(levels), levels - 1 - np.arange(levels)) * (weight * self.step)[:, None]
        segments = np.argsort(-gain, axis=None, kind="stable")
        segments = segments[(self.sizes[segments] > 0) & (gain.ravel()[segments] > 0)]  # the rest adds nothing
        component, impact = segments // levels, gain.ravel()[segments]
        slack = int((weight * (self.step - 1)).sum())
        possible, score = np.flatnonzero(self.ids != own), np.zeros(len(self.rows), np.int64)
        read, enough = max(1, int(len(segments) * READ)), max(4 * k, int(len(score) * LEFT))
        for a in range(0, len(segments), read):
            if len(possible) <= enough:
                break
            part = segments[a : a + read]
            rows = self.flat[spread(self.starts[part], self.sizes[part])]
            np.add.at(score, rows, np.repeat(impact[a : a + read], self.sizes[part]))
            # No row gains more from a component than its next unread segment gives.
            _, first = np.unique(component[a + read :], return_index=True)
            left = int(impact[a + read :][first].sum())
            seen = score[possible]
            sure = np.partition(seen, len(seen) - k)[len(seen) - k]
            possible = possible[seen + left + slack >= sure]
        return possible

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best rows other than the query's own."""
        possible = self.candidates(query, own, k)
        exact = self.rows[possible] @ query
        best = best_of(exact, self.ids[possible], k)
        return self.ids[possible[best]], exact[best]


def search_exact(table: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows of ``table`` with the highest integer inner product with each query's vector.

    Both frames hold ``vec_id`` and ``embedding``; a component x counts as floor(``scale`` * x). Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and rows with the query's own id are left out.
    Vectors that are null or empty, or hold null or non-finite components, take no part, as do rows without an id.
    Repeated rows are candidates each; a repeated query id is searched once. Scores must fit 64 bits.
    """
    whole = lambda df: valid_vectors(df).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale)).cast("array<long>"))

    def block(some: pa.Table, rows: pa.Table) -> pa.Table:
        index = ImpactIndex(matrix(rows["embedding"]), rows["vec_id"].to_numpy())
        ids = some["vec_id"].to_pylist()
        found = [index.search(q, own, k) for q, own in zip(matrix(some["embedding"]), ids)]
        return pa.table({"query_id": np.repeat(ids, [len(f[0]) for f in found]).astype(np.int64),
                         "vec_id": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])})

    return search_blocks(one_per_id(whole(queries)), whole(table), k, block, "long")
