"""From raw documents to tokens, in stages that each write their result.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; what it returns is
written as Parquet and read again as the next stage's documents, so a failed run loses one
stage's work at most. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.llm import bpe, decontamination, exact_dedup, language_id, near_duplicates
from reviewmart.llm.tables import read_table
from reviewmart.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.keep_known_language(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token ids, ready for training."""
    return bpe.encode_texts(docs, bpe.word_tokenizer_file())


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", no_near_copies),
    ("benchmark decontamination", no_benchmark_items),
    ("tokenisation", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the stored documents; the last stage's table."""
    docs = read_table(spark, source_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
