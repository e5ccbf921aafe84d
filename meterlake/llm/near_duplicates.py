"""Near duplicates: documents whose sets of word shingles overlap, found with SetSketch registers.

A register holds the smallest of exponentially distributed values that its hash gives the members of a set,
on a logarithmic scale. Registers of a union are the maxima of the parts' registers, and two sets agree in a
register about as often as they overlap. Documents that agree in a whole band of registers become candidates;
within groups of candidates, a likelihood estimate from all registers picks the pairs whose full sets are compared.

A large group is first compared in blocks that all hold the document which leads most of their members' bands, so
that copies of one text are linked after being sent once. Only documents that are still apart then meet in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.llm.parts import BUCKET_BYTES, mix, slices, stored, texts_of, word_names, words_of

#: Bands of registers, and registers in each: sets with an overlap of 0.8 share a band but for 5 in a million.
BANDS, ROWS = 40, 6

#: Base of the registers' scale, rate of the exponential values, and highest register.
BASE, RATE, TOP = 1.001, 20.0, 65534

#: Candidates that are compared with each other at once; larger groups are compared block by block.
BLOCK = 2000

#: Places in the filter of candidates. With a bit for each it takes 8 MB, whatever the size of the corpus.
FILTER_PLACES = 1 << 26

#: Stands for a missing doc_id.
NO_ID = -(2**63)

_SALT = mix(np.arange(2 * BANDS * ROWS, dtype=np.uint64), 3).astype(np.uint32).reshape(2, -1, 1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, ascending, as 64-bit names.

    Words are in lower case (A-Z only). A text with fewer than ``size`` words has one shingle of all its words,
    one without words none.
    """
    starts, words = words_of(pc.ascii_lower(texts))
    names = word_names(words)
    chained = names
    for n in range(1, size):
        chained = mix(chained[:-1], names[n:]) if len(chained) else chained
    out = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= size:
            out.append(np.unique(chained[a : b - size + 1]))
        else:
            short = names[a : min(a + 1, b)]
            for n in range(a + 1, b):
                short = mix(short, names[n : n + 1])
            out.append(short)
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a set that isn't empty."""
    low = np.full(_SALT.shape[1], 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(short), 2048):
        low = np.minimum(low, ((short[a : a + 2048] ^ _SALT[0]) * (_SALT[1] | np.uint32(1))).min(1))
    smallest = -np.log1p(-(low + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.uint16)


def overlap(own: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, grid: int = 64) -> np.ndarray:
    """The likeliest overlap (Jaccard) of one set with each of others, from their registers and sizes."""
    more, less = (own > others).sum(1)[:, None], (own < others).sum(1)[:, None]
    u = (size / (size + sizes))[:, None]
    v = 1 - u
    j = np.minimum(u / v, v / u) * np.linspace(0, 1, grid)
    chance = lambda x: np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    up, down = chance(u - v * j), chance(v - u * j)
    likelihood = more * np.log(up) + less * np.log(down) + (len(own) - more - less) * np.log(np.clip(1 - up - down, 1e-9, 1))
    return np.take_along_axis(j, likelihood.argmax(1)[:, None], 1)[:, 0]


def links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links between overlapping sets to connect all that belong together: at most one for each set.

    A set is compared with all that aren't reached yet. Pairs whose estimated overlap is far too low are passed over;
    all others are decided on the full sets.
    """
    sizes, sketches = np.array([len(s) for s in sets]), np.array([registers(s) for s in sets])
    waiting, found = np.arange(len(ids)), []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            x = reached.pop()
            n = sizes[waiting]
            fits = 100 * np.minimum(n, sizes[x]) >= percent * np.maximum(n, sizes[x])
            near = np.flatnonzero(fits)
            near = near[overlap(sketches[x], sketches[waiting[near]], sizes[x], n[near]) >= percent / 100 - 0.25]
            hit = []
            for k in near:
                common = len(np.intersect1d(sets[x], sets[waiting[k]], assume_unique=True))
                if 100 * common >= percent * (sizes[x] + n[k] - common):
                    hit.append(k)
                    found.append((int(ids[x]), int(ids[waiting[k]])))
            reached += waiting[hit].tolist()
            waiting = np.delete(waiting, hit)
    return found


def _blocks(count: str):
    return (1 + F.floor(F.col(count) / BLOCK)).cast("int")


def _led_cells(banded: DataFrame) -> DataFrame:
    """Cells (``doc_id``, ``cell``) in which each document meets the earlier one that leads most of its bands.

    ``banded`` holds ``node``, ``band`` and ``leader``. The followers of one leader are dealt over blocks, and it is in all of them.
    """
    led = (banded.where("leader < node").groupBy("node", "leader").count()
           .groupBy("node").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader")))
    leaders = led.groupBy("leader").count().select("leader", _blocks("count").alias("blocks"))
    followers = led.join(leaders, "leader").select(F.col("node").alias("doc_id"), "leader", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    themselves = leaders.select(F.col("leader").alias("doc_id"), "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return followers.unionByName(themselves).select("doc_id", F.xxhash64("leader", "block").alias("cell"))


def _largest_parts(table: DataFrame, key: str) -> DataFrame:
    """The largest part of each ``key`` that has several, and how many documents are ``inside`` and ``outside`` of it."""
    return (table.groupBy(key, "part").count().groupBy(key)
            .agg(F.max_by("part", F.struct("count", "part")).alias("largest"), F.max("count").alias("inside"), F.sum("count").alias("outside"))
            .withColumn("outside", F.col("outside") - F.col("inside")).where("outside > 0"))


def _cells_of_parts(parts: DataFrame, banded: DataFrame) -> DataFrame:
    """Cells (``doc_id``, ``cell``) in which candidates meet that are in different parts of their group.

    ``parts`` holds ``group``, ``node`` and ``part``. Where few documents are outside the largest part, they meet their whole
    group; else candidates meet band by band. Documents of the largest part don't have to meet each other.
    """
    split = parts.join(_largest_parts(parts, "group").select("group", "outside"), "group")
    whole = split.where(F.col("outside") <= BLOCK).select(F.col("group").alias("unit"), "node", "part")
    by_band = split.where(F.col("outside") > BLOCK).join(banded, "node").select(F.col("band").alias("unit"), "node", "part")
    units = whole.unionByName(by_band)
    sizes = _largest_parts(units, "unit").withColumns({"inside": _blocks("inside"), "outside": _blocks("outside")})
    inner, name = F.col("part") == F.col("largest"), F.xxhash64("node")
    own = F.when(inner, F.col("outside") + F.pmod(name, "inside")).otherwise(F.pmod(name, "outside")).cast("int")
    others = F.sequence(F.lit(0), F.col("outside") + F.when(inner, 0).otherwise(F.col("inside")) - 1)
    return (units.join(sizes, "unit").select("unit", F.col("node").alias("doc_id"), own.alias("own"), F.explode(others).alias("other"))
            .where("own <> other").select("doc_id", F.xxhash64("unit", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))


def _likely_in(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """``docs`` without most of those that are in no cell, so that their texts aren't shuffled.

    The ids of ``cells`` are marked in a bitmap of fixed size by their hashes. The more there are, the more others pass as well.
    """
    place = 1 + F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_PLACES))
    page, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = cells.select(page.alias("page"), bit.alias("bit")).repartition("page").groupBy("page").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (1 + F.floor(bit / 8)).cast("int"), F.lit(1))), 16, 10).cast("long")
    return docs.join(F.broadcast(marks), page == F.col("page")).where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by at least ``percent``, directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable, itself included) and ``kept``
    (whether that is the document itself). A null or empty text has no shingles and is linked with nothing. Rows without
    ``doc_id`` are one document with the smallest id, and rows that share a ``doc_id`` count as linked. An empty table gives
    an empty result; further columns of ``docs`` are ignored.
    """
    docs = texts_of(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, bands, sizes = [], [], []
            for own in shingle_sets(part["text"].combine_chunks(), shingle):
                sizes.append(len(own))
                keys.append(int(np.bitwise_xor.reduce(mix(own, 7)) ^ np.uint64(len(own))) - 2**63 if len(own) else None)
                if len(own):
                    name = np.full(BANDS, len(keys) * 0, np.uint64)
                    for row in registers(own).reshape(BANDS, ROWS).T:
                        name = mix(name, row)
                    bands.append(mix(name, np.arange(BANDS)).view(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"].combine_chunks(), "n_shingles": pa.array(sizes, pa.int64()),
                                              "set_key": pa.array(keys, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64())),
                                              "n_bytes": pc.binary_length(part["text"].combine_chunks()).cast(pa.int64())})

    schema = "doc_id long, n_shingles long, set_key long, bands array<long>, n_bytes long"
    sketched = stored(docs.mapInArrow(sketch, schema), "set-sketches")

    # Equal sets are one candidate, whatever their number.
    firsts = sketched.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    banded = firsts.select(F.col("first").alias("node"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last").drop("last")
    banded = stored(banded.join(shared, "band"), "bands")  # far fewer rows than all bands
    groups = connected_components(banded.select(F.col("leader").alias("a"), F.col("node").alias("b")))
    groups = groups.join(groups.groupBy("root").count(), "root").withColumnRenamed("root", "group")
    large = stored(groups.where(F.col("count") > BLOCK).select("group", "node"), "large-groups")
    text_bytes = sketched.agg(F.sum("n_bytes")).first()[0] or 0

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
        cell, ids, texts = group["cell"].to_numpy(), group["doc_id"].to_numpy(), group["text"].combine_chunks()
        ends = [*(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
        found = [x for a, b in zip([0, *ends], ends) for x in links(ids[a:b], shingle_sets(texts[a:b], shingle), percent)]
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    def compared(cells: DataFrame) -> DataFrame:
        """Links between the documents of each cell; buckets are as many as the text that is sent to cells needs."""
        cells = stored(cells, "cells")
        sent = cells.join(sketched.select("doc_id", "n_bytes"), "doc_id").agg(F.sum("n_bytes")).first()[0] or 0
        count = 1 + max(sent, text_bytes) // BUCKET_BYTES
        return (_likely_in(docs.where("text <> ''"), cells).join(cells, "doc_id").withColumn("bucket", F.pmod("cell", F.lit(count)))
                .groupBy("bucket").applyInArrow(compare, "a long, b long"))

    cells = groups.where(F.col("count") <= BLOCK).select(F.col("node").alias("doc_id"), F.xxhash64("group").alias("cell"))
    apart = not large.isEmpty()
    if apart:
        cells = cells.unionByName(_led_cells(banded.join(large, "node")))
    roots = connected_components(compared(cells))
    if apart:
        parts = stored(large.join(roots, "node", "left").select("group", "node", F.coalesce("root", "node").alias("part")), "parts")
        if not _largest_parts(parts, "group").isEmpty():
            known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
            roots = connected_components(known.unionByName(compared(_cells_of_parts(parts, banded))))

    first = sketched.groupBy("set_key").agg(F.min("doc_id").alias("first")).where("set_key is not null")
    joined = first.join(roots, first["first"] == roots["node"], "left").select("set_key", F.coalesce("root", "first").alias("root"))
    same_id = lambda x: F.when(F.col(x) != NO_ID, F.col(x)).alias(x)
    return (sketched.drop("bands", "n_bytes").join(joined, "set_key", "left").withColumn("component_id", F.coalesce("root", "doc_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")).select(same_id("doc_id"), "n_shingles", same_id("component_id"), "kept"))
