"""The stages of the corpus pipeline on rows that share an id or have none."""

from __future__ import annotations

import numpy as np

from corpus_pipeline import cut_repeats, keep_one_of_each_group


def test_rows_that_share_an_id_or_have_none_are_kept_once(spark):
    rng = np.random.default_rng(5)
    prose = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 10_000, n))
    copy, other, passage = prose(60), prose(60), prose(30)
    tails = [passage + " " + prose(40) for _ in range(4)]
    rows = [(1, copy), (1, copy), (1, other), (None, copy), (None, other), (None, tails[0]), (None, tails[1]), (7, tails[2]), (7, tails[3]), (8, prose(50))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = keep_one_of_each_group(spark, docs, "")
    texts = [r["text"] for r in kept.collect()]
    assert sorted(texts) == sorted({t for _, t in rows})
    cut = cut_repeats(spark, kept, "")
    assert cut.columns == docs.columns and cut.count() == len(texts)
    assert sum(passage in r["text"] for r in cut.collect()) == 1
    assert sorted(r["doc_id"] for r in cut.where("doc_id > 1").collect()) == [7, 7, 8]
