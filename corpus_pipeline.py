"""Prepare a collection of documents for training a language model.

The stages filter by quality, remove repeated lines, keep one of each group of near copies, drop
documents that contain benchmark passages, and turn what is left into tokens. Each stage is
written before the next one starts, so a run that breaks off loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.bpe import with_tokens
from quarry.llm.decontamination import clean_documents
from quarry.llm.frames import read_raw
from quarry.llm.line_dedup import documents_without_repeated_lines
from quarry.llm.ngram_join import one_of_each_group
from quarry.llm.quality import kept_documents
from quarry.session import job_dir, run_id


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return kept_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return documents_without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return clean_documents(docs, read_raw(spark, base_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return with_tokens(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the documents that are left with their
    tokens. Every stage is kept under the shared folder, in a new place for each run."""
    docs = read_raw(spark, base_dir, "documents")
    folder = f"{job_dir(spark, 'corpus_pipeline', base_dir)}/{run_id()}"
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
