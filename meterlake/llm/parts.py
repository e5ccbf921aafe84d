"""Helpers shared by the corpus operators: slices of a partition, packed parts, buckets and word names.

The heavy operators work on arrays inside tasks and let Spark move packed *parts*: a task sorts its
array entries into buckets by a hash of their key and ships one row per bucket, so a shuffle carries
thousands of large rows instead of billions of small ones. The number of buckets follows the measured
size of the input, so a bucket keeps its size while the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.workspace import new_run_dir

#: Text bytes that a task holds as arrays at a time; one longer text makes a slice of its own.
SLICE_BYTES = 8 << 20

#: Text bytes behind one bucket of a shuffle.
BUCKET_BYTES = 16 << 20

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32))


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` (long), ``text`` (null reads as empty) and the columns named in ``more``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *more)


def bucket_count(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """How many buckets the text of ``docs`` needs, from its measured size."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return 1 + int(size // bucket_bytes)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table in the shared folder and read back, so that nothing is computed twice and the size is known."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """The rows of a partition in tables of about ``limit`` bytes (or list entries) of ``column``, whatever the batches hold."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(length(batch[column]), 0).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + limit - size, side="right"))
            stop = min(max(stop, start if held else start + 1), batch.num_rows)
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1] - before)
            if stop < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
            start = stop
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
    del held
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def pack(**columns) -> bytes:
    """Arrays of one length as bytes: integers in the narrowest type that holds them, then zstd."""
    out = {}
    for name, values in columns.items():
        if isinstance(values, np.ndarray) and values.dtype.kind in "iu" and len(values):
            low = np.min_scalar_type(min(int(values.min()), 0))
            values = values.astype(np.promote_types(low, np.min_scalar_type(int(values.max()))) if low.kind == "i"
                                   else np.min_scalar_type(int(values.max())))
        out[name] = pa.array(values)
    batch = pa.RecordBatch.from_pydict(out)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(part: bytes) -> pa.RecordBatch:
    """What ``pack`` packed."""
    return pa.ipc.open_stream(part).read_next_batch()


def numbers(batch: pa.RecordBatch, name: str, kind=np.int64) -> np.ndarray:
    """A numeric column of an unpacked part."""
    return batch[name].to_numpy(zero_copy_only=False).astype(kind, copy=False)


def mix(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit name for each ordered pair of 64-bit names."""
    with np.errstate(over="ignore"):
        x = np.asarray(a, np.uint64) * _MIX[0] + np.asarray(b, np.uint64)
        x ^= x >> _MIX[2]
        x *= _MIX[1]
        x ^= x >> _MIX[2]
        return x


def buckets(names: np.ndarray, count: int) -> np.ndarray:
    """The bucket of each 64-bit name."""
    return (mix(names, 11) % np.uint64(count)).astype(np.int64)


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the positions of its entries in their order."""
    order = np.argsort(bucket, kind="stable")
    ends = np.flatnonzero(np.diff(bucket[order])) + 1
    for at in np.split(order, ends):
        if len(at):
            yield int(bucket[at[0]]), at


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between the six ASCII white-space characters: where each text's words start, and all words.

    The first array has one entry more than there are texts.
    """
    lists = pc.ascii_split_whitespace(texts)
    flat, starts = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        flat = flat.filter(pa.array(full))
    return starts.astype(np.int64), flat


def word_names(words: pa.Array) -> np.ndarray:
    """A 64-bit name for each word, the same wherever the word occurs."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), dtype=object)
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one range after the other."""
    lengths = np.asarray(lengths, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(np.asarray(starts, np.int64) - (ends - lengths), lengths)
