"""Packing of documents into training sequences that keep to target shares of their sources.

Every source is a queue of tokens. Sequences are filled by deficit round-robin: the source furthest
behind its share is served next, with a short piece of its front document, and what it is ahead or behind
carries over to the next sequence. Documents are dealt over partitions by a hash, so that each partition
holds all sources in about their overall proportions; what is left of a partition once no full sequence
remains travels, with the standing of its sources, to a second round that packs these rests together.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.parts import bucket_count, numbers, pack, slices, texts_of, unpack
from meterlake.llm.words_to_ids import word_tokenizer
from meterlake.workspace import new_run_dir

#: Text bytes of one packing partition; its token ids are held in memory.
PARTITION_BYTES = 16 << 20

#: Partitions whose rests are packed together.
CARRY = 256

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def deal(source: np.ndarray, length: np.ndarray, shares: dict, served: dict, window: int, longest: int, rest: bool):
    """Pieces as (document, from, tokens, window number, offset), and how far each queue was taken.

    ``source`` and ``length`` describe the documents in queue order. ``served`` holds the tokens each source
    has had so far and is kept up to date. A piece has up to ``longest`` tokens. Without ``rest``, dealing stops when no full window remains.
    """
    queues: dict = {}
    for i in range(len(length) - 1, -1, -1):
        if length[i]:
            queues.setdefault(source[i], []).append(i)
    heap = [(served.get(s, 0) / shares[s], s) for s in queues]
    heapq.heapify(heap)
    taken, pieces = np.zeros(len(length), np.int64), []
    left, number, room = int(length.sum()), 0, window
    while left and (rest or room < window or left >= window):
        _, s = heapq.heappop(heap)
        doc = queues[s][-1]
        n = min(int(length[doc] - taken[doc]), room, longest)
        pieces.append((doc, int(taken[doc]), n, number, window - room))
        taken[doc] += n
        served[s] = served.get(s, 0) + n
        left, room = left - n, room - n
        if taken[doc] == length[doc]:
            queues[s].pop()
        if queues[s]:
            heapq.heappush(heap, (served[s] / shares[s], s))
        if not room:
            number, room = number + 1, window
    return pieces, taken


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 4096, longest: int = 256, end_id: int = 2,
                   shares: dict[str, float] | None = None) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of the
    piece's ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A document's tokens are its text's ids and ``end_id``; a null or empty text has only the latter. Every token
    lies in one piece. Only the last sequence of every ``CARRY`` partitions can be shorter than ``window``.

    ``shares`` are the target proportions by ``source``; sources without one, and all sources by default, get
    their proportion of the partition's tokens. As all tokens are packed, fixed proportions would leave each partition's last
    sequences to the sources that it has more of. The shorter the
    ``longest`` piece, the closer each sequence keeps to the proportions. A null source is a source of its own. Rows that share a ``doc_id`` are separate
    documents. An empty table gives an empty result; further columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit("")
    docs = texts_of(docs, F.coalesce(source, F.lit("")).alias("source"))
    dealt = docs.repartition(bucket_count(docs, PARTITION_BYTES), F.xxhash64("doc_id", F.substring("text", 1, 64)))

    def targets(source: np.ndarray, length: np.ndarray) -> dict:
        names, at = np.unique(source, return_inverse=True)
        own = dict(zip(names.tolist(), np.bincount(at, length) / max(1, length.sum())))
        return {s: max((shares or {}).get(s, share), 1e-12) for s, share in own.items()}

    def rows(pieces: list, base: int, doc_id, before, crc_of, doc_tokens) -> pa.RecordBatch:
        doc, start, n, number, offset = np.array(pieces, np.int64).reshape(-1, 5).T
        return pa.RecordBatch.from_pydict({
            "doc_id": doc_id.take(pa.array(doc)), "start": start + before[doc], "length": n,
            "ids_crc32": pa.array([crc_of(d, a, k) for d, a, k in zip(doc, start, n)], pa.int64()),
            "doc_tokens": doc_tokens[doc], "sequence_id": number + base, "offset": offset})

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        doc_id, names, ids, length = [], [], [], []
        for part in slices(batches):
            starts, flat = tokenizer.encode(part["text"].combine_chunks())
            ids.append(np.insert(flat, starts[1:], end_id))
            length.append(np.diff(starts) + 1)
            doc_id.append(part["doc_id"].combine_chunks())
            names.append(part["source"].to_numpy())
        if not length:
            return
        doc_id, names, flat, length = pa.concat_arrays(doc_id), np.concatenate(names), np.concatenate(ids), np.concatenate(length)
        first = np.cumsum(length) - length
        crc = lambda d, a, k: zlib.crc32(flat[first[d] + a : first[d] + a + k])
        order = np.lexsort((length, doc_id.fill_null(-1).to_numpy()))  # the same queues if the task runs again
        names, length, first, doc_id = names[order], length[order], first[order], doc_id.take(pa.array(order))
        share, served = targets(names, length), {}
        pieces, taken = deal(names, length, share, served, window, longest, rest=False)
        number = TaskContext.get().partitionId()
        none = np.zeros(len(length), np.int64)
        out = rows(pieces, (number + 1) << 32, doc_id, none, crc, length)
        yield pa.RecordBatch.from_arrays([*out.columns, pa.nulls(len(out), pa.int32()), pa.nulls(len(out), pa.binary())], schema=ROW)
        left = np.flatnonzero(taken < length)
        ahead = {s: served.get(s, 0) - share[s] * sum(served.values()) for s in share}
        # A row without tokens for each source carries its standing, also where none of its documents is left.
        more, known = len(share), list(share)
        rest = pack(doc_id=pa.concat_arrays([doc_id.take(pa.array(left)), pa.nulls(more, pa.int64())]),
                    source=pa.array([*names[left], *known], pa.string()), start=np.append(taken[left], np.zeros(more, np.int64)),
                    doc_tokens=np.append(length[left], np.zeros(more, np.int64)), ahead=np.array([0.0] * len(left) + [ahead[s] for s in known]),
                    ids=pa.array([*(flat[first[d] + taken[d] : first[d] + length[d]].tobytes() for d in left), *[b""] * more], pa.binary()))
        yield pa.RecordBatch.from_arrays([pa.nulls(1, t.type) for t in out.schema] + [pa.array([number // CARRY], pa.int32()), pa.array([rest], pa.binary())], schema=ROW)

    def carried(key: tuple, group: pa.Table) -> pa.Table:
        rest = pa.Table.from_batches([unpack(x).cast(REST) for x in sorted(group["rest"].to_pylist())]).combine_chunks()
        if not len(rest):
            return pa.schema(list(ROW)[:7]).empty_table()
        names, ids = rest["source"].to_numpy(), rest["ids"].to_pylist()
        length = np.array([len(x) // 4 for x in ids], np.int64)
        served: dict = {}
        for s, ahead in zip(names, rest["ahead"].to_pylist()):
            served[s] = served.get(s, 0) + ahead
        pieces, _ = deal(names, length, targets(names, length), served, window, longest, rest=True)
        return pa.Table.from_batches([rows(pieces, key[0].as_py() << 16, rest["doc_id"].combine_chunks(), rest["start"].to_numpy(),
                                           lambda d, a, k: zlib.crc32(ids[d][4 * a : 4 * (a + k)]), rest["doc_tokens"].to_numpy())])

    path = new_run_dir(spark, "packing")
    dealt.mapInArrow(partition, PIECES + ", carry int, rest binary").write.parquet(path)
    packed = spark.read.schema(PIECES + ", carry int, rest binary").parquet(path)
    rests = packed.where("rest is not null").select("carry", "rest").groupBy("carry").applyInArrow(carried, PIECES)
    return packed.where("rest is null").drop("carry", "rest").unionByName(rests)


ROW = pa.schema([(x.split()[0], pa.int64()) for x in PIECES.split(", ")] + [("carry", pa.int32()), ("rest", pa.binary())])
REST = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
                  ("ahead", pa.float64()), ("ids", pa.binary())])
