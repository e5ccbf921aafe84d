"""A store of token ids, compressed by a pair grammar that allows decoding from any position.

Documents lie in ascending ``doc_id`` order, in shards that never cut a document. In each shard, frequent
pairs of neighbouring symbols are replaced by new symbols again and again; the shard keeps the rules, the
number of ids that each symbol stands for, and the short remaining sequence. Shards are rows of Parquet
files, which Spark writes and reads in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.llm.parts import bucket_count, numbers, pack, slices, texts_of, unpack
from meterlake.llm.words_to_ids import word_tokenizer

#: Text bytes of one range of documents, and of one shard in it.
RANGE_BYTES = 24 << 20
SHARD_BYTES = 12 << 20

#: Words whose ids a worker remembers.
KEPT_WORDS = 1_000_000

#: New symbols in the first round of replacement, and how often a pair must occur to earn one.
FIRST_RULES, LEAST = 4096, 8

#: The part of its symbols that a sequence must lose in a round for another one to follow.
GAIN = 0.001

_SLOTS = 20


def _pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair as one number, and its slot in a counting table."""
    key = (left.astype(np.uint64) << np.uint64(32)) | right
    return key, (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).view(np.int64)


def compress(ids: np.ndarray, rules: int = FIRST_RULES, least: int = LEAST, gain: float = GAIN) -> dict[str, np.ndarray]:
    """The grammar of ``ids``: ``symbols``, ``left`` and ``right`` of each rule, ``size`` of each rule in ids, and ``bases``.

    ``bases`` holds the first symbol of every round. The most frequent pairs go first: each round has twice the new symbols
    of the last, until one finds no pair often enough or shortens the sequence by less than ``gain`` of it. Counting is by slot,
    so that two pairs can share a count; a rule always replaces one exact pair.
    """
    symbols = ids.astype(np.uint32)
    top = int(ids.max()) + 1 if len(ids) else 0
    left, right, bases, before = [], [], [top], np.inf
    while len(symbols) > 1 and len(symbols) <= before * (1 - gain):
        key, slot = _pairs(symbols[:-1], symbols[1:])
        count = np.bincount(slot, minlength=1 << _SLOTS)
        chosen = np.argpartition(count, -rules)[-rules:] if rules < len(count) else np.arange(len(count))
        chosen = chosen[count[chosen] >= least]
        if not len(chosen):
            break
        pair, symbol = np.zeros(1 << _SLOTS, np.uint64), np.zeros(1 << _SLOTS, np.uint32)
        symbol[chosen] = bases[-1] + np.arange(len(chosen))
        hit = np.flatnonzero(symbol[slot])
        key, slot = key[hit], slot[hit]
        pair[slot] = key
        same = pair[slot] == key  # of pairs that share a slot, one gets the rule
        hit, slot = hit[same], slot[same]
        begins = np.concatenate([[True], np.diff(hit) > 1])  # neighbouring hits overlap: take every other one
        other = (hit - np.maximum.accumulate(np.where(begins, hit, 0))) % 2 == 0
        hit, slot = hit[other], slot[other]
        left.append((pair[chosen] >> np.uint64(32)).astype(np.uint32))
        right.append(pair[chosen].astype(np.uint32))
        symbols[hit], before = symbol[slot], len(symbols)
        kept = np.ones(len(symbols), bool)
        kept[hit + 1] = False
        symbols = symbols[kept]
        bases.append(bases[-1] + len(chosen))
        rules *= 2
    left, right = (np.concatenate([np.zeros(0, np.uint32), *x]) for x in (left, right))
    size = np.ones(len(left), np.int64)
    of = lambda symbol: np.where(symbol < top, 1, size[np.maximum(symbol.astype(np.int64) - top, 0)])
    for a, b in zip(bases[:-1], bases[1:]):
        size[a - top : b - top] = of(left[a - top : b - top]) + of(right[a - top : b - top])
    return {"symbols": symbols, "left": left, "right": right, "size": size, "bases": np.array(bases, np.int64)}


def expand(grammar: dict[str, np.ndarray], start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` (default: all), without expanding what lies outside."""
    symbols, bases, left, right, size = (grammar[k] for k in ("symbols", "bases", "left", "right", "size"))
    top, skip = int(bases[0]), 0
    if start or stop is not None:
        ends = np.cumsum(np.where(symbols < top, 1, size[np.maximum(symbols.astype(np.int64) - top, 0)] if len(size) else 1))
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        skip = start - (int(ends[a - 1]) if a else 0)
        symbols = symbols[a:b]
    for base in bases[-2::-1]:
        at = np.flatnonzero(symbols >= base)
        rule = symbols[at].astype(np.int64) - top
        symbols = np.insert(symbols, at + 1, right[rule])
        symbols[at + np.arange(len(at))] = left[rule]
    return symbols if stop is None else symbols[skip : skip + max(0, stop - start)]


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Tokenize all documents and write them to a new store at ``path``, in ascending ``doc_id`` order.

    Each document is its text's ids and ``end_id``; a null or empty text has only the latter. Documents without
    ``doc_id`` come first, and rows that share one follow each other in the order of their texts. An empty table
    makes an empty store; further columns of ``docs`` are ignored.
    """
    docs = texts_of(docs)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, number = word_tokenizer(tokenizer_path, KEPT_WORDS), TaskContext.get().partitionId()
        for k, part in enumerate(slices(batches, limit=SHARD_BYTES)):
            starts, flat = tokenizer.encode(part["text"].combine_chunks())
            ids = np.insert(flat, starts[1:], end_id)
            grammar = compress(ids)
            yield pa.RecordBatch.from_pydict({
                "range": pa.array([number], pa.int32()), "shard": pa.array([k], pa.int32()), "n_ids": pa.array([len(ids)], pa.int64()),
                "documents": [pack(doc_id=part["doc_id"].combine_chunks(), length=np.diff(starts) + 1)],
                "rules": [pack(left=grammar["left"], right=grammar["right"], size=grammar["size"])],
                "bases": [pack(first=grammar["bases"])], "symbols": [pack(symbols=grammar["symbols"])]})

    (docs.repartitionByRange(bucket_count(docs, RANGE_BYTES), "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, "range int, shard int, n_ids long, documents binary, rules binary, bases binary, symbols binary")
     .write.parquet(path))


def _grammar(row: dict) -> dict[str, np.ndarray]:
    rules = unpack(row["rules"])
    return {"symbols": numbers(unpack(row["symbols"]), "symbols", np.uint32), "left": numbers(rules, "left", np.uint32),
            "right": numbers(rules, "right", np.uint32), "size": numbers(rules, "size"), "bases": numbers(unpack(row["bases"]), "first")}


def stored_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a store with ``first``, the number of ids in all shards before each."""
    store = spark.read.parquet(path)
    ranges = store.groupBy("range").agg(F.sum("n_ids").alias("n"))
    ranges = ranges.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    sizes = store.select("range", "shard", "n_ids").withColumn(
        "inside", F.sum("n_ids").over(Window.partitionBy("range").orderBy("shard")) - F.col("n_ids"))
    firsts = sizes.join(ranges, "range").select("range", "shard", (F.col("before") + F.col("inside")).alias("first"))
    return store.join(firsts, ["range", "shard"])


def read_tokens(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                documents, flat = unpack(row["documents"]), expand(_grammar(row))
                length = numbers(documents, "length")
                ends = np.cumsum(length)
                out = {"doc_id": documents["doc_id"].cast(pa.int64()), "start": ends - length + row["first"], "n_tokens": length,
                       "ids_crc32": pa.array([zlib.crc32(flat[b - n : b]) for b, n in zip(ends, length)], pa.int64())}
                if ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(out)

    return stored_shards(spark, path).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of a whole store; only the shards that hold them are decoded, and in those only that part."""
    near = stored_shards(spark, path).where((F.col("first") < stop) & (F.col("first") + F.col("n_ids") > start)).orderBy("first")
    parts = [expand(_grammar(r.asDict()), max(0, start - r["first"]), min(r["n_ids"], stop - r["first"])) for r in near.toLocalIterator()]
    return np.concatenate([np.zeros(0, np.uint32), *parts])
