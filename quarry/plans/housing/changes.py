"""Keep the stored sales table current by a list of new, corrected and withdrawn records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.changes import apply_changes
from quarry.plans.housing.queries import ID
from quarry.sources import read_snapshot, write_snapshot


def apply_sale_changes(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the newest version of the sales stored at ``table`` and store the result
    as the next version. A run that breaks off leaves the version before in place, and can be repeated."""
    return spark.read.parquet(write_snapshot(apply_changes(read_snapshot(spark, table), changes, ID), table))
