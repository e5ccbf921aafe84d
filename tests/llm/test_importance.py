"""Importance resampling against a plain version of itself, on small rows built here."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm.importance import resample, word_runs

WORDS = "Sun moon river stone QUICK brown fox été don't naïve 42 中文 a-b".split()
SCHEMA = "doc_id long, text string, weight string, key string"


def _runs(text: str | None) -> list[bytes]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _texts() -> list[str | None]:
    rng = np.random.default_rng(6)
    odd = [None, "", " !? ", "one", "one two", "é" * 5000 + " end", "x" * 33 + " " + "y" * 32, "end", "start next\x00word"]
    return odd + [" ".join(rng.choice(WORDS, rng.integers(1, 60))) for _ in range(400)]


def test_word_runs_are_hashed_as_strings():
    texts = _texts()[1:]
    text, bucket, words = word_runs(pa.array(["left out", *texts]).slice(1), 3, 10_000)
    for i, t in enumerate(texts):
        assert sorted(bucket[text == i]) == sorted(zlib.crc32(r) % 10_000 for r in _runs(t))
        assert words[i] == sum(b" " not in r for r in _runs(t))


@pytest.mark.parametrize("pivots", [1, 32])
def test_draw(spark, monkeypatch, pivots):
    monkeypatch.setattr("meterlake.llm.importance.PIVOTS", pivots)
    texts, target = _texts(), ["river stone river stone", None, "Sun"]
    rows = [*enumerate(texts), (50, texts[50]), (50, texts[50]), (None, texts[60])]
    own, wanted = (Counter(zlib.crc32(r) % 10_000 for t in ts for r in _runs(t)) for ts in ([t for _, t in rows], target))
    s, t = own.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000))))
    expected = []
    for doc, text in rows:
        runs = _runs(text)
        weight = sum(gain(zlib.crc32(r) % 10_000) for r in runs)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([doc, len(runs), weight, score, sum(b" " not in r for r in runs) >= 20])
    fit = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], 2**63 if r[0] is None else r[0]))
    k = 30 * len(fit) // 100
    drawn = [(*r[:4], i + 1) for i, r in enumerate(fit[:k])]
    docs = spark.createDataFrame([(*r, "kept", "kept") for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in resample(docs, spark.createDataFrame([(x,) for x in target], "text string").selectExpr("0L as doc_id", "text"), percent=30).collect()]
    assert sorted((r for r in got if r[4]), key=lambda r: r[4]) == drawn
    key = lambda r: tuple(-1 if x is None else x for x in r[:4])
    assert sorted(map(key, got)) == sorted(map(key, expected))


def test_nothing_to_draw(spark):
    docs = spark.createDataFrame([(1, "too short", "", "")], SCHEMA)
    assert resample(docs, docs.limit(0)).first()["rank"] is None
    assert resample(docs.limit(0), docs).count() == 0
