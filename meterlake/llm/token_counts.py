"""Token counts of whole texts without token ids.

A byte-level BPE vocabulary never merges across pre-tokens, so a text has as many tokens as its
pre-tokens have together. Tasks turn texts into frequencies of pre-tokens per document; Spark brings
equal pre-tokens of the whole corpus together, each distinct one is tokenized once in its bucket and
joined to the frequencies, and the products are summed per document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.parts import bucket_count, buckets, by_bucket, numbers, pack, slices, texts_of, unpack, word_names

#: How byte-level vocabularies of this family split a text.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Beyond this character the tokenizer's own splitter decides, as character classes vary by Unicode version.
LAST_SETTLED = "ɏ"

#: Stands for a missing doc_id.
NO_ID = -(2**63)

SUMS = pa.schema([("home", pa.int32()), ("sums", pa.binary())])


def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` file; it works on one thread, as Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def pre_token_splitter(tokenizer):
    """A function from a text to its pre-tokens; a special token in the text is one pre-token."""
    find = regex.compile(PRE_TOKEN).findall
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def plain(text: str) -> list[str]:
        if text.isascii() or max(text) <= LAST_SETTLED:
            return find(text)
        return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def split(text: str) -> list[str]:
        if cut is None or not any(s in text for s in special):
            return plain(text)
        return [x for k, piece in enumerate(cut.split(text)) if piece for x in ([piece] if k % 2 else plain(piece))]

    return split


def deal_frequent(home: np.ndarray, piece: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """The bucket of each entry (a ``piece`` in a document, its ``owner``), given each piece's ``home``.

    A piece that alone has more entries than a bucket's fair share goes to several buckets, by document: signs like the full stop
    occur in nearly every text, and one bucket for them would grow with the corpus. Each of these buckets tokenizes the piece once.
    """
    share = max(1, len(piece) // count)
    several = 1 + np.bincount(piece, minlength=len(home)) // share
    return (home[piece] + owner % several[piece]) % count


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Tokens of each whole text: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text is empty and has no
    tokens. Rows that share a ``doc_id`` (or have none) are one document in pieces: their counts add up.
    An empty table gives an empty result. ``over_limit`` tells whether there are more than ``limit`` tokens.
    """
    docs = texts_of(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    count = bucket_count(docs)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = pre_token_splitter(load_tokenizer(tokenizer_path))
        for part in slices(batches):
            ids, texts = part["doc_id"].combine_chunks(), part["text"].to_pylist()
            lists = list(map(split, texts))
            owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            coded = pa.array(chain.from_iterable(lists), pa.string()).dictionary_encode()
            del lists
            pairs, n = np.unique(coded.indices.to_numpy() * np.int64(len(texts)) + owner, return_counts=True)
            piece, owner = np.divmod(pairs, max(1, len(texts)))
            home = buckets(word_names(coded.dictionary), count)
            own, at = np.unique(ids.to_numpy(), return_inverse=True)
            size = np.bincount(at, np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts))).astype(np.int64)
            out = [(b, pack(n=size[at]), None, pa.array(own[at])) for b, at in by_bucket(buckets(own.view(np.uint64), count))]
            for b, at in by_bucket(deal_frequent(home, piece, owner, count)):
                own, local = np.unique(piece[at], return_inverse=True)
                docs_in, doc = np.unique(owner[at], return_inverse=True)
                out.append((b, pack(piece=local, doc=doc, n=n[at]), pack(piece=coded.dictionary.take(pa.array(own))),
                            ids.take(pa.array(docs_in))))
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([x[0] for x in out], pa.int32()), "entries": pa.array([x[1] for x in out], pa.binary()),
                "pieces": pa.array([x[2] for x in out], pa.binary()), "ids": pa.array([pack(doc_id=x[3]) for x in out], pa.binary())})

    def join_counts(group: pa.Table) -> pa.Table:
        tokenizer = load_tokenizer(tokenizer_path)
        rows = [r for r in group.to_pylist() if r["pieces"]]
        pieces = [unpack(r["pieces"])["piece"].cast(pa.string()) for r in rows]
        found = [(numbers(unpack(r["ids"]), "doc_id"), None, numbers(unpack(r["entries"]), "n")) for r in group.to_pylist() if not r["pieces"]]
        if rows:
            coded = pa.chunked_array(pieces).combine_chunks().dictionary_encode()
            size = np.fromiter(map(len, tokenizer.encode_batch_fast(coded.dictionary.to_pylist(), add_special_tokens=False)),
                               np.int64, len(coded.dictionary))[coded.indices.to_numpy()]
            first = 0
            for r, own in zip(rows, pieces):
                entries, ids = unpack(r["entries"]), numbers(unpack(r["ids"]), "doc_id")
                products = size[first + numbers(entries, "piece")] * numbers(entries, "n")
                found.append((ids, np.bincount(numbers(entries, "doc"), products, len(ids)).astype(np.int64), None))
                first += len(own)
        doc_id = np.concatenate([x[0] for x in found])
        tokens, size = (np.concatenate([np.zeros(len(x[0]), np.int64) if x[k] is None else x[k] for x in found]) for k in (1, 2))
        return pa.Table.from_pylist([{"home": b, "sums": pack(**summed(doc_id[at], tokens[at], size[at]))}
                                     for b, at in by_bucket(buckets(doc_id.view(np.uint64), count))], SUMS)

    def summed(doc_id: np.ndarray, tokens: np.ndarray, size: np.ndarray) -> dict[str, np.ndarray]:
        own, at = np.unique(doc_id, return_inverse=True)
        return {"doc_id": own, "n_bytes": np.bincount(at, size).astype(np.int64), "n_tokens": np.bincount(at, tokens).astype(np.int64)}

    def total(group: pa.Table) -> pa.Table:
        parts = [unpack(x) for x in group["sums"].to_pylist()]
        return pa.table(summed(*(np.concatenate([numbers(p, n) for p in parts]) for n in ("doc_id", "n_tokens", "n_bytes"))))

    parts = docs.mapInArrow(frequencies, "bucket int, entries binary, pieces binary, ids binary")
    counts = (parts.groupBy("bucket").applyInArrow(join_counts, "home int, sums binary")
              .groupBy("home").applyInArrow(total, "doc_id long, n_bytes long, n_tokens long"))
    return counts.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
