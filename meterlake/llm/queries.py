"""Ready-made runs of the corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.exact_search import search_exact
from meterlake.llm.importance import resample
from meterlake.llm.merge_dropout import encode_pieces
from meterlake.llm.near_duplicates import near_duplicates
from meterlake.llm.near_search import search_near
from meterlake.llm.packing import pack_documents
from meterlake.llm.quality import fit_quality, score_quality
from meterlake.llm.repeats import remove_repeats
from meterlake.llm.token_counts import count_tokens
from meterlake.llm.token_store import read_tokens, write_tokens
from meterlake.llm.url_filter import judge_urls
from meterlake.workspace import new_run_dir

#: Quality score from which a document counts as good.
GOOD = 0.7


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary, for cost estimates and length limits."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into training sequences of 4096 tokens that keep to the sources' proportions."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and report each document as read back from them."""
    path = new_run_dir(spark, "token-store")
    write_tokens(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_tokens(spark, path, ids=False)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the documents marked that were kept from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return score_quality(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest integer inner product for one vector in a hundred, exactly."""
    vectors = _table(spark, folder, "embeddings")
    return search_exact(vectors, vectors.where("vec_id % 100 = 0"))


def near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest vectors for one vector in twenty."""
    vectors = _table(spark, folder, "embeddings")
    return search_near(vectors, vectors.where("vec_id % 20 = 0"))


#: Hosts and paths that are decided without looking at words.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's url is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat passages of 20 words from further up, and a digest of the rest."""
    kept = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, with the one of each group to keep."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=2, percent=80)


def varied_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids with a tenth of the merges skipped, and whether they decode to its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), verify=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "lossless")


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a draw of a twentieth of the documents by it."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark").select(F.lit(0).alias("doc_id"), "text"))
