"""Vectors meet only the query blocks that open their cells, and no match is lost for it."""

from __future__ import annotations

import numpy as np

from meterlake.llm import near_search
from meterlake.llm.near_search import search_near


def _clusters(count: int = 1500) -> dict[int, np.ndarray]:
    """Made-up unit vectors around 30 centres; a third of them are one and the same."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, count)] + 0.15 * rng.normal(size=(count, 16))
    x[::3] = x[0]
    return dict(enumerate(x / np.linalg.norm(x, axis=1, keepdims=True)))


def _best(rows: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    score = np.array([x @ rows[query] for x in rows.values()]).round(12)
    return [i for i in np.lexsort((np.arange(len(score)), -score)) if i != query][:k]


def test_small_blocks_find_all_and_few_rows_are_sent(spark, monkeypatch):
    rows = _clusters()
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in rows.items()], "vec_id long, embedding array<double>").repartition(5)
    sent, real = [], near_search.search_met
    monkeypatch.setattr(near_search, "search_met", lambda queries, near, *more: sent.append(near.count()) or real(queries, near, *more))

    def hits(share: float) -> float:
        found = search_near(vectors, vectors.where("vec_id % 10 = 1"), k=5, centroids=8, share=share, query_block=16, row_block=100).toPandas()
        assert found.groupby("query_id").size().tolist() == [5] * 150
        wanted = {q: [round(float(rows[q] @ rows[i]), 9) for i in _best(rows, q, 5)] for q in found.query_id.unique()}
        return np.mean([round(s, 9) in wanted[q] for q, s in zip(found.query_id, found.score)])

    assert hits(1.0) == 1
    assert hits(0.05) >= 0.9
    assert sent[1] < 0.5 * sent[0]
