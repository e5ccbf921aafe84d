"""SentencePiece ids with seeded merge-dropout, and their way back to text.

A merge-type vocabulary builds pieces from characters by merging the best-scored neighbours first. With
dropout, a hash of the seed, the document and the word's place in it decides which merges are skipped, so that a
word is cut anew wherever it stands, always the same way for the same seed, and always without loss.
Merges never cross from a word to the space after it, so equal words of a slice that skip the same merges are cut once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from meterlake.llm.parts import mix, slices, spread

SPACE = "▁"

#: Characters of a word up to which words are merged side by side; longer ones are merged one by one.
SHORT = 64

#: Text bytes, or four times the ids, that a task holds as arrays.
SLICE = 8 << 20

_LEVEL, _FREE = 18, np.uint64(2**64 - 1)
_FACTORS = mix(np.arange(32, dtype=np.uint64), 5) | np.uint64(1)


class PairTable:
    """Merged piece of a left and a right piece, looked up for whole arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        key = np.array([(a << 32) | b for a, b in pairs], np.uint64)
        value = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.levels = []
        while len(key):
            keys, values = np.full(1 << _LEVEL, _FREE), np.full(1 << _LEVEL, -1, np.int32)
            slot = self._slot(key, len(self.levels))
            keys[slot], values[slot] = key, value
            self.levels.append((keys, values))
            left = keys[slot] != key
            key, value = key[left], value[left]

    @staticmethod
    def _slot(key: np.ndarray, level: int) -> np.ndarray:
        return (key * _FACTORS[level] >> np.uint64(64 - _LEVEL)).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged piece of each pair, or -1."""
        key = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        keys, values = self.levels[0]
        slot = self._slot(key, 0)
        seen, out = keys[slot], values[slot]
        other = np.flatnonzero(seen != key)
        out[other] = -1
        other = other[seen[other] != _FREE]  # a pair moves to the next level only where its slot was taken
        for level, (keys, values) in enumerate(self.levels[1:], 1):
            slot = self._slot(key[other], level)
            hit = keys[slot] == key[other]
            out[other[hit]] = values[slot[hit]]
            other = other[~hit]
        return out


class MergeVocabulary:
    """The pieces of a SentencePiece model of the merge type with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        plain = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.piece = {model.id_to_piece(i): i for i in plain}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.count = count
        self.parts = sorted({c for p in self.piece for c in p} - set(self.piece))  # letters only found in longer pieces
        known = self.piece | {c: count + i for i, c in enumerate(self.parts)}
        self.letters = np.full(0x110000, -1, np.int32)
        for c, i in known.items():
            if len(c) == 1:
                self.letters[ord(c)] = i
        self.letters[[ord(" "), ord(SPACE)]] = known[SPACE], -1
        self.next = count + len(self.parts)
        self.pairs = {(known[p[:k]], known[p[k:]]): i for p, i in self.piece.items() for k in range(1, len(p)) if p[:k] in known and p[k:] in known}
        self.table = PairTable(self.pairs)
        score = np.full(count, -np.inf)
        score[plain] = [model.get_score(i) for i in plain]
        self.rank = np.unique(-score, return_inverse=True)[1]
        text = [b""] * count
        for p, i in self.piece.items():
            text[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            text[i] = bytes([b])
        self.size = np.fromiter(map(len, text), np.int64, count)
        self.text, self.begin = np.frombuffer(b"".join(text), np.uint8), np.cumsum(self.size) - self.size

    @staticmethod
    def _made(key, number: int, dropout: float):
        """How many merges are made before the next one is skipped, if each is skipped with the chance ``dropout``."""
        chance = (mix(key, number) >> np.uint64(11)) * 2.0**-53
        with np.errstate(divide="ignore"):
            return np.minimum(np.log1p(-chance) / np.log1p(-dropout), 2.0**40).astype(np.int64)

    def merge_one(self, symbols: list[int], key: int, dropout: float) -> list[int]:
        """Merge the symbols of one word through an agenda of candidates, best score first, then leftmost."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        symbols, agenda, skipped = list(symbols), [], 0
        left_to_make = int(self._made(np.uint64(key), 0, dropout)) if dropout else -1

        def offer(a: int, b: int) -> None:
            merged = self.pairs.get((symbols[a], symbols[b])) if a >= 0 and b < len(symbols) else None
            if merged is not None:
                heapq.heappush(agenda, (int(self.rank[merged]), a, b, symbols[a], symbols[b], merged))

        for a in range(len(symbols) - 1):
            offer(a, a + 1)
        while agenda:
            _, a, b, left, right, merged = heapq.heappop(agenda)
            if symbols[a] != left or symbols[b] != right or after[a] != b:
                continue
            if left_to_make == 0:
                skipped += 1
                left_to_make = int(self._made(np.uint64(key), skipped, dropout))
                continue
            left_to_make -= 1
            symbols[a], symbols[b], after[a] = merged, -1, after[b]
            if after[b] < len(symbols):
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [s for s in symbols if s >= 0]

    def merge_many(self, symbols: np.ndarray, size: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``merge_one`` for many short words side by side: every round makes or skips the next merge of each word.

        A row of ``skips`` holds the numbers of the merges that a word skips, ascending, and then -1. Returns the pieces of all
        words, how many each has, and how many merges came up in it.
        """
        word, first = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
        place, out, kept = np.arange(len(symbols)), symbols.copy(), np.zeros(len(symbols), bool)
        apart, seen, skipped = np.zeros(len(symbols), bool), np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        while len(symbols):
            merged = self.table.find(symbols[:-1], symbols[1:])
            at = np.flatnonzero((merged >= 0) & (word[:-1] == word[1:]) & ~apart[:-1])
            heads = np.flatnonzero(np.diff(word[at], prepend=-1))
            best = np.minimum.reduceat((self.rank[merged[at]].astype(np.int64) << 40) | at, heads) & ((1 << 40) - 1) if len(at) else at
            own, going = word[best], np.zeros(len(size), bool)
            going[own] = True
            mine = going[word]
            ended = place[~mine]
            out[ended], kept[ended] = symbols[~mine], True
            skip = skips[own, skipped[own]] == seen[own]
            seen[own] += 1
            skipped[own] += skip
            apart[best[skip]] = True
            best = best[~skip]
            symbols[best] = merged[best]
            apart[best - 1] = False  # a merged piece is a new neighbour
            mine[best + 1] = False
            symbols, word, place, apart = symbols[mine], word[mine], place[mine], apart[mine]
        return out[kept], np.add.reduceat(kept, first, dtype=np.int64) if len(first) else first, seen

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each has. ``keys`` holds a 64-bit key for each text."""
        length = pc.binary_length(texts).to_numpy()
        texts = pc.if_else(pa.array(length > 0), pc.binary_join_element_wise(" ", texts, ""), texts)  # every text starts like a word
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space, line = data == 32, data == 10
        cut = np.concatenate([[True], (space[1:] & ~space[:-1]) | line[1:] | line[:-1]])
        cut[ends[:-1][length > 0]] = True
        begins = np.flatnonzero(cut)
        words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(data)).astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        of = np.searchsorted(ends, begins, side="right") - 1
        words, of_word = words.dictionary, words.indices.to_numpy()
        key = mix(keys[of], begins - ends[of])

        distinct = words.to_pylist()
        size = np.fromiter(map(len, distinct), np.int64, len(distinct))
        letters = np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32)
        symbols = self.letters[letters]
        unknown = np.flatnonzero(symbols < 0)
        spelt, symbols[unknown] = np.unique(letters[unknown], return_inverse=True)
        symbols[unknown] += self.next
        first, which, total, cuts, counts = np.cumsum(size) - size, np.zeros(len(of_word), np.int64), 0, [], []
        # Words are cut without skips, then those with a first skip again, and so on; equal words with equal skips are cut once.
        waiting = np.flatnonzero(size[of_word] <= SHORT)
        word, at = np.unique(of_word[waiting], return_inverse=True)
        skips, last = np.full((len(word), 1), -1), np.full(len(waiting), -1)
        while len(waiting):
            flat, count, seen = self.merge_many(symbols[spread(first[word], size[word])], size[word], skips)
            which[waiting], total = total + at, total + len(word)
            cuts.append(flat)
            counts.append(count)
            if not dropout:
                break
            last = last + 1 + self._made(key[waiting], skips.shape[1] - 1, dropout)
            more = np.flatnonzero(last < seen[at])
            waiting, last = waiting[more], last[more]
            cut, at = np.unique((at[more] << 16) | last, return_inverse=True)
            word, skips = word[cut >> 16], np.column_stack([skips[cut >> 16, :-1], cut & 0xFFFF, np.full(len(cut), -1)])
        known: dict[int, int] = {}
        for i in np.flatnonzero(size[of_word] > SHORT):
            w = int(of_word[i])
            if dropout or w not in known:
                cuts.append(np.array(self.merge_one(symbols[first[w] : first[w] + size[w]].tolist(), int(key[i]), dropout), np.int32))
                counts.append(np.array([len(cuts[-1])]))
                known[w], total = total, total + 1
            which[i] = known[w]
        flat, counts = np.concatenate(cuts), np.concatenate(counts)
        begin = np.cumsum(counts) - counts
        out = flat[spread(begin[which], counts[which])]
        n_ids = np.bincount(of, counts[which], len(texts)).astype(np.int64)
        if (out >= self.count).any():  # letters without a piece of their own become bytes
            bytes_of = lambda i: self.bytes[list((chr(spelt[i - self.next]) if i >= self.next else self.parts[i - self.count]).encode())]
            owner = np.repeat(np.arange(len(texts)), n_ids)
            size = np.ones(len(out), np.int64)
            odd = np.flatnonzero(out >= self.count)
            found = [bytes_of(int(i)) for i in out[odd]]
            size[odd] = list(map(len, found))
            n_ids, at = np.bincount(owner, size, len(texts)).astype(np.int64), np.cumsum(size) - size
            longer = np.repeat(out, size)
            longer[spread(at[odd], size[odd])] = np.concatenate(found)
            out = longer
        return out, n_ids

    def decode(self, ids: np.ndarray, count: np.ndarray) -> pa.Array:
        """The texts of consecutive runs of ids; invalid UTF-8, which no encoded text gives, becomes U+FFFD."""
        size = self.size[ids]
        data = self.text[spread(self.begin[ids], size)]
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(count)])]
        full = np.diff(ends) > 0
        data = np.delete(data, ends[:-1][full])  # the space that every text was given
        ends = ends - np.concatenate([[0], np.cumsum(full)])
        raw = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode(errors="replace") for x in raw.to_pylist()], pa.string())


@cache
def merge_vocabulary(path: str) -> MergeVocabulary:
    """One vocabulary for each worker process."""
    return MergeVocabulary(path)


def encode_pieces(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0,
                  verify: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole text; a column of that name is replaced.

    ``dropout`` is the chance that a possible merge is skipped; 0 gives the ids that the SentencePiece library gives, but
    for the character U+2581, which the library reads as a space and which is kept here. Each word is cut by ``seed``,
    ``doc_id`` and its place in the text, so only equal texts under one ``doc_id`` (or none) get equal ids. A null text has no ids, like an empty one. Other columns are kept. With ``verify``, all ids are
    decoded at once and ``lossless`` tells whether they gave the text.
    """
    docs = docs.drop("token_ids", *["lossless"] * verify).withColumns({"text": F.col("text").cast("string"), "doc_id": F.col("doc_id").cast("long")})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = merge_vocabulary(model_path)
        for part in slices(batches, limit=SLICE):
            doc_id = pc.fill_null(part["doc_id"].combine_chunks(), -1).to_numpy()
            keys = mix(mix(doc_id.view(np.uint64)), seed)
            ids, count = vocabulary.encode(pc.fill_null(part["text"].combine_chunks(), ""), keys, dropout)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pa.array(ids, pa.int32()))
            part = part.append_column("token_ids", lists)
            if verify:
                part = part.append_column("lossless", pc.equal(vocabulary.decode(ids, count), pc.fill_null(part["text"].combine_chunks(), "")))
            yield from part.combine_chunks().to_batches()

    added = [StructField("token_ids", ArrayType(IntegerType())), *[StructField("lossless", BooleanType())] * verify]
    return docs.mapInArrow(encode, StructType([*docs.schema.fields, *added]))


def decode_pieces(table: DataFrame, model_path: str, into: str = "decoded") -> DataFrame:
    """``table`` with the text of its ``token_ids`` in the column ``into``; null ids give an empty text."""
    table = table.drop(into)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = merge_vocabulary(model_path)
        for part in slices(batches, "token_ids", SLICE // 4):
            lists = part["token_ids"].combine_chunks()
            count = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            yield from part.append_column(into, vocabulary.decode(lists.flatten().to_numpy(), count)).combine_chunks().to_batches()

    return table.mapInArrow(decode, StructType([*table.schema.fields, StructField(into, StringType())]))
