"""Shared beginnings of conversations: a trie of turns, built by peeling the last turn off again and again.

A conversation is a path of turn digests. Paths are sorted over many tasks, so that those with a common beginning
stand together. A task starts at its greatest depth and goes up turn by turn: conversations that end at a depth join
the nodes that came up from below, and a node passes its totals to its parent once all of its conversations are in.

Only the nodes on a task's first and last path can have conversations in other tasks. These stay open: their totals
go on, as two chains for each task, to a further round that merges them in fewer tasks, the last round in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.parts import spread
from meterlake.workspace import new_run_dir

#: Turns that a task holds at a time, about 200 bytes each, and tasks whose open chains meet in one task.
TASK_TURNS, MERGED = 1_000_000, 64

#: Conversation ids that are joined to one text before the texts of a path meet: ids with the same quotient.
ID_RANGE = 1024

#: Stands for a missing conv_id.
NO_ID = -(2**63)

#: A path and the totals at its last turns, as many as the lists are long.
CHAIN = "path binary, sizes array<long>, convs array<long>, low array<long>, children array<long>, leaves array<long>, saved array<long>, ends array<string>"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
        "own binary, above binary")

_TOTALS = ("convs", "children", "leaves", "saved")
_LISTS = pa.schema([("path", pa.binary()), *((n, pa.list_(pa.int64())) for n in ("sizes", "convs", "low", "children", "leaves", "saved")),
                    ("ends", pa.list_(pa.string()))])
_NODES = pa.schema([*((x.split()[0], pa.int64()) for x in NODE.split(", ")[:7]), ("ends_sha256", pa.string()), ("own", pa.binary()), ("above", pa.binary())])


def _names(path: bytes) -> list[bytes]:
    """A name for each beginning of a path, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    out = [digest.digest()]
    for i in range(0, len(path), 16):
        digest.update(path[i : i + 16])
        out.append(digest.digest())
    return out


def _common(flat: np.ndarray, start: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """How many turns each path shares with the one before it; -1 for the first."""
    m = np.minimum(turns[1:], turns[:-1])
    differs = (flat[spread(start[1:], m)] != flat[spread(start[:-1], m)]).any(1)
    at, ends = np.flatnonzero(differs), np.cumsum(m)
    first = np.searchsorted(at, ends - m)
    found = np.append(at, len(differs))[first]
    return np.concatenate([[-1], np.where(found < ends, found - (ends - m), m)])


def peel(table: pa.Table, last: bool, later: bool) -> tuple[pa.Table, pa.Table]:
    """The finished nodes of sorted chains, and the chains that stay open (none in the ``last`` round).

    In ``later`` rounds nodes carry their own names, as others wait for them.
    """
    paths, sizes = table["path"].to_pylist(), table["sizes"].combine_chunks().flatten().to_numpy()
    turns = np.array([len(p) // 16 for p in paths], np.int64)
    start = np.cumsum(turns) - turns
    common = _common(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2), start, turns)
    made = turns - common
    base = np.cumsum(made) - made
    count = int(made.sum())
    depth = spread(common + 1, made)
    parent = np.arange(count) - 1
    size = np.where(depth > 0, np.append(sizes, 0)[np.repeat(start, made) + depth - 1], 0)

    # Walk along the paths; ``path`` holds the node at each depth of the current one.
    path, held, above = np.zeros(int(turns.max()) + 1, np.int64), [], common.tolist()
    lengths = np.array(table["convs"].combine_chunks().value_lengths())
    name = np.full(count, None, object)
    for i, (n, c, b, k) in enumerate(zip(turns.tolist(), above, base.tolist(), lengths.tolist())):
        if n > c:
            path[c + 1 : n + 1] = np.arange(b, b + n - c)
            if c >= 0:
                parent[b] = path[c]
        held.append(path[n + 1 - k : n + 1].copy())
        if i == 0:
            first = path[: n + 1].copy()
        if later:
            name[b : b + n - c] = _names(paths[i])[c + 1 :]
    final = path[: turns[-1] + 1]
    at = np.concatenate(held)
    values = lambda x: table[x].combine_chunks().flatten()
    total = {x: np.zeros(count, np.int64) for x in _TOTALS}
    for x in _TOTALS:
        np.add.at(total[x], at, values(x).to_numpy())
    low = np.full(count, 2**63 - 1)
    np.minimum.at(low, at, values("low").to_numpy())
    ends, texts = np.full(count, None, object), values("ends").to_numpy(zero_copy_only=False)
    given = np.array([x is not None for x in texts], bool)
    ends[at[given]] = texts[given]

    still_open = np.zeros(count, bool)
    if not last:
        still_open[first] = still_open[final] = True
        name[first], name[final] = _names(paths[0]), _names(paths[-1])
    order = np.argsort(depth, kind="stable")
    levels = np.searchsorted(depth[order], np.arange(int(depth.max()) + 2))
    for a, b in zip(levels[-2::-1], levels[:0:-1]):
        ready = order[a:b]
        ready = ready[~still_open[ready]]
        total["leaves"][ready] += total["children"][ready] == 0
        total["saved"][ready] += (total["convs"][ready] - 1) * size[ready]
        ready = ready[parent[ready] >= 0]
        to = parent[ready]
        for x in ("convs", "leaves", "saved"):
            np.add.at(total[x], to, total[x][ready])
        np.add.at(total["children"], to, 1)
        np.minimum.at(low, to, low[ready])

    done = np.flatnonzero(~still_open)
    up = parent[done]
    waits = (up >= 0) & still_open[up]
    nodes = pa.Table.from_arrays([
        pa.array(low[done]), pa.array(depth[done]), pa.array(low[up], mask=waits | (up < 0)), *(pa.array(total[x][done]) for x in _TOTALS),
        pa.array(ends[done], pa.string()), pa.array(name[done] if later else [None] * len(done), pa.binary()),
        pa.array(np.where(waits, name[up], None), pa.binary())], schema=_NODES)
    chains = []
    if not last:
        shared = int((first[: len(final)] == final[: len(first)]).sum())
        for row, own in ((0, first), (len(paths) - 1, final[shared:])):
            if len(own):
                chains.append({"path": paths[row], "sizes": sizes[start[row] : start[row] + turns[row]], "low": low[own], "ends": ends[own],
                               **{x: total[x][own] for x in _TOTALS}})
    return nodes, pa.Table.from_pylist(chains, schema=_LISTS)


def _peeled(chains: DataFrame, last: bool, later: bool) -> DataFrame:
    """``peel`` over each partition of sorted chains: rows are finished nodes or, with a ``path``, open chains."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            del held
            for part in peel(table, last, later):
                yield from pa.concat_tables([part, both.empty_table()], promote_options="default").select(both.names).to_batches(max_chunksize=100_000)

    both = pa.schema([*_NODES, *_LISTS])
    return chains.sortWithinPartitions("path").mapInArrow(task, f"{NODE}, {CHAIN}")


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One chain for each path of sorted rows, with the digest of all its conversation ids."""
    path, digest = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if path is not None:
                    out.append({**own, "ends": [digest.hexdigest()]})
                path, digest = row["path"], hashlib.sha256(row["ids"].encode())
                own = {"path": path, "sizes": row["sizes"], "convs": [0], "low": [row["low"]], "children": [0], "leaves": [0], "saved": [0]}
            else:
                digest.update(b"," + row["ids"].encode())
            own["convs"][0] += row["n"]
        yield from pa.Table.from_pylist(out, schema=_LISTS).to_batches()
    if path is not None:
        yield from pa.Table.from_pylist([{**own, "ends": [digest.hexdigest()]}], schema=_LISTS).to_batches()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list the ``conv_id`` of all, also of those without
    a turn. Turns are ordered by ``turn``, null first, equal ones by their content; a null role or text is empty, and rows
    without ``conv_id`` are one conversation with the smallest id. Returns, for each node: ``conv_id`` (its smallest conversation),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from it down), ``saved_tokens`` (bytes that
    storing each turn once saves from it down) and ``ends_sha256`` (of the ids that end here, ascending, comma-joined). An
    empty table gives an empty result; further columns are ignored.

    A task holds the digests of a whole conversation, 24 bytes a turn, but never its texts.
    """
    spark = turns.sparkSession
    part = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    conv_id = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id")
    content = F.concat(F.octet_length(part("role")).cast("string"), F.lit(":"), part("role"), part("text"))
    own = F.struct("turn", F.substring(F.sha2(content, 256), 1, 32).alias("digest"), F.octet_length(part("text")).cast("long").alias("size"))
    rows = turns.select(conv_id, own.alias("own"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own")).select(
        "conv_id", F.unhex(F.array_join("own.digest", "")).alias("path"), F.col("own.size").alias("sizes"))
    ids = F.sort_array(F.collect_list("conv_id"))
    ended = (paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
             .agg(F.first("sizes").alias("sizes"), F.min("conv_id").alias("low"), F.count("*").alias("n"), F.array_join(ids.cast("array<string>"), ",").alias("ids"))
             .repartition("path").sortWithinPartitions("path", "low"))
    folder = new_run_dir(spark, "prefix-trie")
    ended.mapInArrow(_ends, CHAIN).write.parquet(f"{folder}/0")

    chains, nodes = spark.read.parquet(f"{folder}/0"), []
    tasks = 1 + (chains.agg(F.sum(F.size("sizes"))).first()[0] or 0) // TASK_TURNS
    while True:
        last, later = tasks == 1, bool(nodes)
        dealt = chains.repartition(1) if last else chains.repartitionByRange(tasks, "path")
        at = f"{folder}/{len(nodes) + 1}"
        _peeled(dealt, last, later).write.parquet(at)
        peeled = spark.read.parquet(at)
        nodes.append(peeled.where("path is null").select(*_NODES.names))
        if last:
            break
        chains, tasks = peeled.where("path is not null").select(*_LISTS.names), -(-tasks // MERGED)
    done = nodes[0]
    for more in nodes[1:]:
        done = done.unionByName(more)
    out = [x for x in _NODES.names if x not in ("own", "above")]
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    if len(nodes) > 1:
        found = done.where("own is not null").select(F.col("own").alias("above"), F.col("conv_id").alias("parent_id"))
        waiting = done.where("above is not null").join(found, "above").withColumn("parent_conv_id", F.col("parent_id"))
        done = done.where("above is null").select(out).unionByName(waiting.select(out))
    return done.select(*out[:-1], digest)
