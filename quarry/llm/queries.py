"""The operators of this package over the stored tables ``documents``, ``benchmark``, ``labels``
and ``pages``: each job reads its tables whole and returns a row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import token_digests
from quarry.llm.decontamination import contamination
from quarry.llm.fill_in_middle import fill_in_middle, original_text
from quarry.llm.frames import read_raw
from quarry.llm.line_dedup import line_dedup_report
from quarry.llm.lm_scoring import score_documents
from quarry.llm.ngram_join import similar_classes
from quarry.llm.pii import personal_data_report
from quarry.llm.quality import quality_verdicts
from quarry.llm.substring_dedup import passage_report
from quarry.llm.token_counts import token_counts
from quarry.llm.toxicity import score_toxicity
from quarry.llm.url_reputation import judge_pages


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts without blocks of three lines that an earlier document has too."""
    return line_dedup_report(read_raw(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose five-word n-grams agree to 80 % or more."""
    return similar_classes(read_raw(spark, base_dir, "documents"))


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores learnt from the labelled documents."""
    return score_toxicity(read_raw(spark, base_dir, "documents"), read_raw(spark, base_dir, "labels"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of e-mail addresses, IP addresses, card, phone, account and identity numbers."""
    return personal_data_report(read_raw(spark, base_dir, "documents"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and the verdict of rules that adapt to language and source."""
    return quality_verdicts(read_raw(spark, base_dir, "documents")).drop("key")


def bpe_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts."""
    return token_digests(read_raw(spark, base_dir, "documents"))


def url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to fetch, by rules and by the reputation of their hosts."""
    return judge_pages(read_raw(spark, base_dir, "pages"))


def decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat passages of benchmark items."""
    return contamination(read_raw(spark, base_dir, "documents"), read_raw(spark, base_dir, "benchmark")).drop("key")


def lm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every text under models learnt from the collection."""
    return score_documents(read_raw(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every text once passages of 35 words that stand elsewhere too are gone."""
    return passage_report(read_raw(spark, base_dir, "documents"))


def middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each text is rearranged for filling in its middle, with digests of what comes out and
    of the text put together again from it."""
    return fill_in_middle(read_raw(spark, base_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"))


def token_lengths(spark: SparkSession, base_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more tokens than a model takes at once."""
    return token_counts(read_raw(spark, base_dir, "documents")).withColumn("over_limit", F.col("n_tokens") > limit)
