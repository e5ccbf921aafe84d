"""Importance resampling: draw the documents that look most like a target collection.

The word runs of both collections are counted in hashed buckets. A bucket that is more common in the target than in
the documents adds to the weight of a document, any other takes from it. Noise from each document's id turns the
weights into a draw without replacement: the documents with the highest scores are the sample.

The sample's last place is found by distributed quickselect. Random rows serve as pivots, one count of the rows
between them shows where the wanted place lies, and the next pivots come from there. Only drawn rows are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.parts import slices, spread, texts_of
from meterlake.workspace import new_run_dir

#: Pivots of one round of the selection; their number bounds what a round brings to the driver.
PIVOTS = 32

#: Stands for a missing doc_id, behind all others.
LAST_ID = 2**63 - 1

#: Words up to this many bytes are hashed side by side, longer ones one by one.
SHORT = 32

#: Each byte as words see it: A-Z in lower case, other ASCII signs as a space.
_SEEN = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)

#: What CRC-32 makes of one byte.
_STEP = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def _fed(crc: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    """Raw CRC-32 registers after one more byte each."""
    return _STEP[(crc ^ np.uint32(byte) if np.isscalar(byte) else crc ^ byte) & np.uint32(255)] ^ (crc >> np.uint32(8))


@cache
def _zeros(power: int) -> np.ndarray:
    """What 2**power zero bytes make of a register, for each value of each of its four bytes."""
    values = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).astype(np.uint32)
    if not power:
        return _fed(values, 0)
    return _moved(_moved(values, _zeros(power - 1)), _zeros(power - 1))


def _moved(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    low = np.uint32(255)
    return (table[0][crc & low] ^ table[1][(crc >> np.uint32(8)) & low] ^ table[2][(crc >> np.uint32(16)) & low] ^ table[3][crc >> np.uint32(24)])


def _joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings written together, from their own and the second one's length."""
    out, power = first.copy(), 0
    while (rest := length >> power).any():
        at = np.flatnonzero(rest & 1)
        out[at] = _moved(out[at], _zeros(power))
        power += 1
    return out ^ second


def word_runs(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words: the text and the bucket of each run, and the words of each text."""
    texts = texts.cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset :][: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = _SEEN[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = raw != 32
    edges = np.diff(inside)
    # A word also ends where its text ends.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    cuts = np.unique(cuts[inside[cuts].astype(bool) & inside[cuts + 1].astype(bool)])
    start = np.sort(np.concatenate([np.flatnonzero(edges == 1), cuts]))
    length = np.sort(np.concatenate([np.flatnonzero(edges == -1), cuts])) - start
    text = np.searchsorted(offsets, start, side="right") - 1

    crc = np.full(len(start), 0xFFFFFFFF, np.uint32)
    at = np.flatnonzero(length <= SHORT)
    at = at[np.argsort(-length[at], kind="stable")]
    left = np.searchsorted(-length[at], -np.arange(SHORT + 1), side="left")  # how many words are longer than each number
    for i in range(SHORT):
        now = at[: left[i]]
        if not len(now):
            break
        crc[now] = _fed(crc[now], raw[start[now] + i])
    crc ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(length > SHORT):
        crc[i] = zlib.crc32(raw[start[i] : start[i] + length[i]])
    found, where, run = [crc], [text], crc
    for n in range(1, longest):
        same = text[n:] == text[: len(text) - n]
        run = run[:-1] if len(run) else run
        spaced = _fed(run ^ np.uint32(0xFFFFFFFF), 32) ^ np.uint32(0xFFFFFFFF)
        run = _joined(spaced, crc[n:], length[n:])
        found.append(run[same])
        where.append(text[n:][same])
    return np.concatenate(where), (np.concatenate(found) % np.uint32(buckets)).astype(np.int64), np.bincount(text, minlength=len(texts))


def run_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall in each bucket. Each task sends one number for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches):
            total += np.bincount(word_runs(part["text"].combine_chunks(), longest, buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": at, "n": total[at]})

    out = np.zeros(buckets, np.int64)
    for r in texts_of(docs).select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        out[r["bucket"]] = r["n"]
    return out


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's word runs."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, bucket, words = word_runs(part["text"].combine_chunks(), longest, len(gains))
            order = np.argsort(text, kind="stable")
            sums = np.concatenate([[0], np.cumsum(gains[bucket[order]])])
            ends = np.cumsum(np.bincount(text, minlength=len(words)))
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"].combine_chunks(), "n_words": words, "n_features": ends - starts,
                                              "weight": sums[ends] - sums[starts]})

    return texts_of(docs).mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def _key(a, b):
    """A composite key, of columns or numbers; keys compare by ``a``, then ``b``."""
    return F.struct(*((x if isinstance(x, Column) else F.lit(x)).cast("long").alias(n) for x, n in ((a, "a"), (b, "b"))))


def _place(rows: DataFrame, k: int) -> tuple[int, int]:
    """The k-th of ``rows`` by ``key``, ascending; equal rows take a place each."""
    low = high = None  # the wanted key lies between these, both excluded
    while True:
        within = rows
        if low is not None:
            within = within.where(F.col("key") > _key(*low))
        if high is not None:
            within = within.where(F.col("key") < _key(*high))
        pivots = sorted({tuple(r["key"]) for r in within.orderBy(F.rand()).limit(PIVOTS).collect()})
        # Between pivots i-1 and i lies part 2i, and pivot i is part 2i+1.
        part = sum((F.when(F.col("key") > _key(*p), 2).when(F.col("key") == _key(*p), 1).otherwise(0) for p in pivots), F.lit(0))
        counts = {r["part"]: r["count"] for r in within.groupBy(part.alias("part")).count().collect()}
        for i in range(2 * len(pivots) + 1):
            n = counts.get(i, 0)
            if k <= n:
                break
            k -= n
        if i % 2:
            return pivots[i // 2]
        low, high = (pivots[i // 2 - 1] if i else low), (pivots[i // 2] if i // 2 < len(pivots) else high)


def _ranked(rows: DataFrame, *keys) -> DataFrame:
    """``rows`` with ``rank``, their place in the order of ``keys``; sorted over many tasks."""
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "ranked")
    rows.orderBy(*keys).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("task", F.shiftright("at", 33))
    ends = placed.groupBy("task").agg(F.count("*").alias("n"))  # one row for each task of the sort
    before = ends.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    return placed.join(before, "task").withColumn("rank", F.col("before") + F.col("at").bitwiseAND(2**33 - 1) + 1).drop("at", "task", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, longest: int = 3, buckets: int = 10_000,
             seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, most likely those that read like ``target``.

    Returns every document's ``doc_id``, ``n_features`` (its runs of 1 to ``longest`` words), ``weight``, ``score`` and ``rank``
    (from 1 for the highest score, ties to the smaller ``doc_id``; null for those not drawn). Words are digits, letters A to Z in
    either case, and all characters beyond ASCII. A null or empty text has no features and weight 0. Rows that share a ``doc_id`` are
    separate documents; rows without one share their noise and come last among equals. An empty table gives an empty
    result; further columns are ignored.
    """
    spark = docs.sparkSession
    own, wanted = run_counts(docs, longest, buckets), run_counts(target, longest, buckets)
    gains = np.floor(1000 * np.log((wanted + 1) * float(own.sum() + buckets) / ((own + 1) * float(wanted.sum() + buckets)))).astype(np.int64)
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 2.0**32)))
    path = new_run_dir(spark, "weights")
    weigh(docs, gains, longest).withColumn("score", (F.col("weight") + noise).cast("long")).write.parquet(path)
    scored = spark.read.parquet(path)
    key = _key(-F.col("score"), F.coalesce("doc_id", F.lit(LAST_ID)))
    fit = F.col("n_words") >= least_words
    k = percent * scored.where(fit).count() // 100
    out = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"))
    last = _key(*_place(scored.where(fit).select(key.alias("key")), k))
    ranked = _ranked(scored.where(fit & (key <= last)).select(*out), F.desc("score"), F.asc_nulls_last("doc_id"))
    rank = F.when(F.col("rank") <= k, F.col("rank"))  # rows equal to the last one drawn may be left over
    return ranked.select(*out, rank.alias("rank")).unionByName(scored.where(~(fit & (key <= last))).select(*out, F.lit(None).cast("long").alias("rank")))
