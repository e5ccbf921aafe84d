"""Removal of passages that repeat across or within documents, found by recompression.

Recompression shortens a text in rounds: doubled words and then pairs of neighbouring symbols get a name of
their own. Names are hashes of what they stand for, so they are the same everywhere without a lookup, and
whether two symbols join depends on few words around them. Equal passages therefore break into the same
symbols inside, whatever surrounds them. A symbol border with its neighbourhood is a landmark; landmarks
that occur once in the corpus rule out their surroundings, and only windows of words around repeated
landmarks are compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meterlake.llm.parts import SLICE_BYTES, bucket_count, buckets, by_bucket, mix, numbers, pack, slices, spread, unpack, word_names, words_of

#: Longest symbols, in words, that may join in each round of pairing.
ROUNDS = (1, 2)

#: Words on either side of a border that decide about it: two for doubled words, then each round's longest symbol.
REACH = 2 + sum(ROUNDS)

NO_ID = -(2**63)


def borders(names: np.ndarray) -> np.ndarray:
    """Where symbols begin after recompression of a sequence of word names."""
    if len(names) < 2:
        return np.arange(len(names))
    same = np.concatenate([[False], names[1:] == names[:-1], [False]])
    doubled = same[1:-1] & ~same[:-2] & ~same[2:]
    starts = np.flatnonzero(np.concatenate([[True], ~doubled]))
    size = np.diff(starts, append=len(names))
    symbols = np.where(size > 1, mix(names[starts], 1), names[starts])
    for number, longest in enumerate(ROUNDS, 2):
        left = (mix(symbols, number) >> np.uint64(40)) & np.uint64(1) == 0
        joins = np.flatnonzero(left[:-1] & ~left[1:] & (size[:-1] <= longest) & (size[1:] <= longest))
        symbols[joins], size[joins] = mix(symbols[joins], symbols[joins + 1]), size[joins] + size[joins + 1]
        symbols, size, starts = (np.delete(x, joins + 1) for x in (symbols, size, starts))
    return starts


def runs_named(names: np.ndarray, length: int) -> np.ndarray:
    """A name for the ``length`` words from each position on, from names of runs of 1, 2, 4, 8 ... words."""
    out, covered, part, size = None, 0, names, 1
    while size <= length:
        if length & size:
            n = len(names) - length + 1
            piece = part[covered : covered + n]
            out, covered = piece if out is None else mix(out, piece), covered + size
        part, size = mix(part[:-size], part[size:]), 2 * size
    return out


def _slide(values: np.ndarray, width: int, of) -> np.ndarray:
    """``of`` (minimum or maximum) over each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = of(values[:-size], values[size:]), 2 * size
    return of(values[: len(values) - (width - size)], values[width - size :])


def landmarks(names: np.ndarray, window: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and names of the landmarks: of the borders well inside each window, the one with the smallest name.

    ``window`` tells where a whole window of ``length`` words begins.
    """
    if not window.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    around = runs_named(names, 2 * REACH)
    at = borders(names)
    at = at[(at >= REACH) & (at - REACH < len(around))]
    key = np.full(len(around), np.iinfo(np.uint64).max)
    key[at - REACH] = around[at - REACH]
    width = length - 2 * REACH + 1
    smallest = np.where(window[: len(key) - width + 1], _slide(key, width, np.minimum), 0)
    reached = _slide(np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)]), width, np.maximum)
    chosen = at[reached[at - REACH] == key[at - REACH]]
    return chosen, key[chosen - REACH]


def _order(name: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries by name and then by place, and which of them are the first of their name."""
    order = np.lexsort((start, doc_id, name))
    return order, np.diff(name[order], prepend=~name[order[:1]]) != 0


def _windows(starts: np.ndarray, total: int, length: int) -> np.ndarray:
    """Marks the words that begin a window lying inside one text."""
    size = np.maximum(np.diff(starts) - length + 1, 0)
    mark = np.zeros(total, bool)
    mark[spread(starts[:-1], size)] = True
    return mark


def _places(doc_id: np.ndarray, start: np.ndarray, count: int) -> Iterator[dict]:
    """Rows that carry places to their documents' buckets, with neighbouring starts as one entry."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    first = np.flatnonzero((np.diff(doc_id, prepend=~doc_id[:1]) != 0) | (np.diff(start, prepend=-2) != 1))
    size = np.diff(first, append=len(start))
    for bucket, at in by_bucket(buckets(doc_id[first].view(np.uint64), count)):
        yield {"bucket": bucket, "part": pack(doc_id=doc_id[first][at], start=start[first][at], n=size[at])}


PART = pa.schema([("bucket", pa.int32()), ("part", pa.binary())])
_HOME = "bucket int, part binary"


def _table(rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), PART)


def _joined(parts: list[bytes], *names: str) -> list[np.ndarray]:
    read = [unpack(p) for p in parts]
    return [np.concatenate([np.zeros(0, np.int64), *(numbers(r, n, np.uint64 if n == "name" else np.int64) for r in read)]).astype(
        np.uint64 if n == "name" else np.int64) for n in names]


def _joined_texts(parts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Packed texts in batches of about ``SLICE_BYTES``, however small the parts are."""
    held, size = [], 0
    for number, part in enumerate(parts, 1):
        held.append(unpack(part))
        size += held[-1].nbytes
        if size >= SLICE_BYTES or number == len(parts):
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """``docs`` without the words of passages that also start earlier, and with ``n_words`` and ``n_removed``.

    A word goes if it lies in ``length`` consecutive words of its document that also start earlier: in a document with a
    smaller ``doc_id``, or further up in the same one. Words are what lies between ASCII white space. A text that loses words
    becomes its other words joined by one space; all others stay as they are. A null text has no words. Rows without
    ``doc_id`` come first; in rows that share one, equal passages at the same word are both kept. An empty table gives an
    empty result. Other columns are kept, except that ``n_words`` and ``n_removed`` are replaced. ``length`` must be 14 or more.
    """
    if length < 2 * REACH + 2 * max(ROUNDS):
        raise ValueError(f"length must be {2 * REACH + 2 * max(ROUNDS)} or more")
    docs = docs.drop("n_words", "n_removed").withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    count = bucket_count(docs)
    ids = lambda table: pc.fill_null(table["doc_id"].combine_chunks(), NO_ID).to_numpy()

    def entries(name, doc_id, start, known) -> Iterator[dict]:
        """First entries of each name by the name's bucket, and places already known to repeat."""
        for bucket, at in by_bucket(buckets(name, count)):
            yield {"bucket": bucket, "part": pack(name=name[at], doc_id=doc_id[at], start=start[at])}
        if len(known[0]):
            yield from ({**x, "part": b"=" + x["part"]} for x in _places(*known, count))

    def find_landmarks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            starts, words = words_of(pc.fill_null(part["text"].combine_chunks(), ""))
            names = word_names(words)
            at, name = landmarks(names, _windows(starts, len(names), length), length)
            text = np.searchsorted(starts, at, side="right") - 1
            doc_id, start = ids(part)[text], at - starts[text]
            order, first = _order(name, doc_id, start)
            name, doc_id, start = name[order], doc_id[order], start[order]
            group = np.cumsum(first) - 1
            several = (np.bincount(group) > 1)[group] if len(group) else first
            # A landmark seen twice here is settled here; its name still travels once, for the other tasks.
            start_out = np.where(several, -1, start)
            yield from _table(entries(name[first], doc_id[first], start_out[first], (doc_id[several], start[several]))).to_batches()

    def repeated_landmarks(group: pa.Table) -> pa.Table:
        parts = group["part"].to_pylist()
        name, doc_id, start = _joined([p for p in parts if p[:1] != b"="], "name", "doc_id", "start")
        order, first = _order(name, doc_id, start)
        of = np.cumsum(first) - 1
        several = (np.bincount(of) > 1)[of] if len(of) else first
        at = order[several & (start[order] >= 0)]
        return _table([*_places(doc_id[at], start[at], count), *_passed(parts)])

    def _passed(parts: list[bytes]) -> Iterator[dict]:
        known = [p[1:] for p in parts if p[:1] == b"="]
        if known:
            doc_id, start, n = _joined(known, "doc_id", "start", "n")
            yield from _places(np.repeat(doc_id, n), spread(start, n), count)

    def texts_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            home = by_bucket(buckets(ids(part).view(np.uint64), count))
            rows = ((b, part.take(pa.array(at)).combine_chunks()) for b, at in home)
            yield from _table({"bucket": b, "part": pack(**{str(i): c.combine_chunks() for i, c in enumerate(t.columns)})} for b, t in rows).to_batches()

    names_of_columns = docs.columns
    id_at, text_at = str(names_of_columns.index("doc_id")), names_of_columns.index("text")

    def read_places(places: pa.Table) -> list[np.ndarray]:
        return _joined(places["part"].to_pylist(), "doc_id", "start", "n")

    def marked(texts: pa.RecordBatch, places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each place on record, the row of its document, the first word and how many starts follow."""
        doc_id, start, n = places
        own = pc.fill_null(texts[id_at], NO_ID).to_numpy()
        order = np.argsort(own, kind="stable")
        low, high = np.searchsorted(own[order], doc_id), np.searchsorted(own[order], doc_id, side="right")
        return order[spread(low, high - low)], np.repeat(start, high - low), np.repeat(n, high - low)

    def compare_windows(texts: pa.Table, places: pa.Table) -> pa.Table:
        out, known = [], read_places(places)
        for rows in _joined_texts(texts["part"].to_pylist()):
            row, start, n = marked(rows, known)
            near, row = np.unique(row, return_inverse=True)  # texts without a repeated landmark end here
            starts, words = words_of(pc.fill_null(rows[str(text_at)].take(pa.array(near)), ""))
            names = word_names(words)
            if len(names) < length:
                continue
            # All windows that hold the landmark with its neighbourhood.
            begin, size = starts[row] + np.maximum(start - (length - REACH), 0), n + length - 2 * REACH
            wanted = np.zeros(len(names), bool)
            wanted[np.minimum(spread(begin, size), len(names) - 1)] = True
            at = np.flatnonzero(wanted & _windows(starts, len(names), length))
            text = np.searchsorted(starts, at, side="right") - 1
            out.append((runs_named(names, length)[at], pc.fill_null(rows[id_at], NO_ID).to_numpy()[near[text]], at - starts[text]))
        if not out:
            return PART.empty_table()
        name, doc_id, start = map(np.concatenate, zip(*out))
        order, first = _order(name, doc_id, start)
        later, order = order[~first & ~_ties(name[order], doc_id[order], start[order], first)], order[first]
        return _table(entries(name[order], doc_id[order], start[order], (doc_id[later], start[later])))

    def _ties(name, doc_id, start, first) -> np.ndarray:
        """Entries at the very place of their name's first one, which are not later than it."""
        head = np.flatnonzero(first)[np.cumsum(first) - 1]
        return (doc_id == doc_id[head]) & (start == start[head])

    def later_windows(group: pa.Table) -> pa.Table:
        parts = group["part"].to_pylist()
        name, doc_id, start = _joined([p for p in parts if p[:1] != b"="], "name", "doc_id", "start")
        if not len(name):
            return _table(_passed(parts))
        order, first = _order(name, doc_id, start)
        at = order[~first & ~_ties(name[order], doc_id[order], start[order], first)]
        return _table([*_places(doc_id[at], start[at], count), *_passed(parts)])

    def cut(texts: pa.Table, places: pa.Table) -> pa.Table:
        out, known = [], read_places(places)
        for rows in _joined_texts(texts["part"].to_pylist()):
            text = rows[str(text_at)]
            starts, words = words_of(pc.fill_null(text, ""))
            row, start, n = marked(rows, known)
            drop = np.zeros(len(words), bool)
            drop[spread(starts[row] + start, n + length - 1)] = True
            kept = np.concatenate([[0], np.cumsum(~drop)])[starts]
            removed = np.diff(starts) - np.diff(kept)
            rest = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words.filter(pa.array(~drop)))
            columns = [rows[str(i)] for i in range(len(names_of_columns))]
            columns[text_at] = pc.if_else(pa.array(removed > 0), pc.binary_join(rest, " "), text)
            out.append(pa.Table.from_arrays([*columns, pa.array(np.diff(starts)), pa.array(removed)], [*names_of_columns, "n_words", "n_removed"]))
        return pa.concat_tables(out) if out else pa.table({})

    grouped = lambda parts: parts.groupBy("bucket")
    texts = docs.mapInArrow(texts_by_bucket, _HOME)
    found = grouped(docs.select("doc_id", "text").mapInArrow(find_landmarks, _HOME)).applyInArrow(repeated_landmarks, _HOME)
    windows = grouped(texts).cogroup(grouped(found)).applyInArrow(compare_windows, _HOME)
    later = grouped(windows).applyInArrow(later_windows, _HOME)
    counts = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return grouped(texts).cogroup(grouped(later)).applyInArrow(cut, StructType([*docs.schema.fields, *counts]))
