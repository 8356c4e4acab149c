"""Reading the input tables.

A table is one Parquet dataset ``<base_dir>/<name>.parquet`` (a file or a folder of part
files). Reads use the declared schema, so column pruning and filter pushdown reach the
Parquet scan and no inference pass runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a whole table with its declared schema; ``SELECT * FROM t``."""
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))

