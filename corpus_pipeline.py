"""From raw documents to packed training sequences, one stored table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendalytics.llm.bpe import read_vocabulary
from vendalytics.llm.language import keep_identified
from vendalytics.llm.packing import pack_documents
from vendalytics.llm.secrets import mask_secrets
from vendalytics.llm.simhash import drop_near_duplicates
from vendalytics.llm.substrings import drop_repeated_passages
from vendalytics.session import stage_table, work_dir
from vendalytics.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one holds too."""
    return drop_repeated_passages(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with passwords, keys and tokens masked."""
    return mask_secrets(docs, work_dir(spark, "secrets"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most 1024 tokens."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
