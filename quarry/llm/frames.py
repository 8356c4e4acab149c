"""Reading the text tables and cutting long lineages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]+"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The stored table with the columns it has."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, from where later
    steps read it, also after executors are lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text``, more ``columns`` and a ``key`` to join on.

    Rows with the same id and text share the key, which is never null.
    """
    return docs.select("doc_id", "text", *columns).withColumn("key", F.xxhash64("doc_id", "text"))
