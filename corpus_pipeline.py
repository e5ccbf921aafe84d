"""From crawled documents to packed training sequences, in four stages.

Each stage takes the documents its predecessor kept, is written as Parquet and read again:

1. ``quality`` drops documents that the quality network, trained on the labelled ones, takes for bad.
2. ``near duplicates`` keeps one document of each group that shares four fifths of its five-word shingles.
3. ``repeats`` cuts passages of 20 and more words that also stand in an earlier document.
4. ``packing`` tokenizes what is left and packs it into sequences of 4096 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.near_duplicates import near_duplicates
from meterlake.llm.packing import pack_documents
from meterlake.llm.quality import fit_quality, score_quality
from meterlake.llm.queries import GOOD, tokenizer_file
from meterlake.llm.repeats import remove_repeats
from meterlake.workspace import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality network doesn't take for bad."""
    net = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, net).where(F.col("quality_score") >= GOOD).drop("quality_score")


def with_own_ids(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and text, with an ``own_id`` that no other row has.

    That is ``doc_id`` where one row alone has it. Rows without ``doc_id``, or with one that others have too, get an id
    below zero, made from ``doc_id`` and text.
    """
    doc_id = F.col("doc_id").cast("long")
    shared = docs.groupBy(doc_id.alias("shared_id")).count().where("count > 1 or shared_id is null").select("shared_id").checkpoint()
    if shared.isEmpty():  # as usual; spares a shuffle of all texts
        return docs.withColumn("own_id", doc_id)
    same = doc_id.eqNullSafe(F.col("shared_id"))
    single = docs.join(shared, same, "left_anti").withColumn("own_id", doc_id)
    made = F.xxhash64(doc_id, F.col("text")).bitwiseOR(F.lit(-(2**63)))
    return single.unionByName(docs.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"]).withColumn("own_id", made))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the smallest id of their group of near duplicates; rows that share an id, or have none, are compared too."""
    own = with_own_ids(docs)
    kept = near_duplicates(own.select(F.col("own_id").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("own_id"))
    return own.join(kept, "own_id", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that stand in an earlier place; ``n_chars`` follows the text."""
    own = with_own_ids(docs).withColumnRenamed("doc_id", "given_id").withColumnRenamed("own_id", "doc_id")
    cut = remove_repeats(own).drop("doc_id").withColumnRenamed("given_id", "doc_id")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in their training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("near duplicates", keep_one_of_each_group), ("repeats", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return what the last one made."""
    path, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
