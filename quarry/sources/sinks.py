"""Writing results: versioned snapshots and catalog views.

A snapshot is a folder of versions ``<base>/v=<run id>``. Each write makes a new version
and never touches an earlier one; a version counts only once Spark's commit marker
``_SUCCESS`` is in it, so a job that dies half-way leaves no visible partial table. Readers
take the newest complete version, which is how a rerun "replaces" the previous output
without deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_id

_VERSION_PREFIX = "v="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def complete_versions(spark: SparkSession, base: str) -> list[str]:
    """Paths of the committed versions of a snapshot, oldest first."""
    out = []
    for name in list_children(spark, base):
        if name.startswith(_VERSION_PREFIX) and path_exists(spark, f"{base}/{name}/_SUCCESS"):
            out.append(f"{base}/{name}")
    return out


def latest_version(spark: SparkSession, base: str) -> str | None:
    versions = complete_versions(spark, base)
    return versions[-1] if versions else None


def write_snapshot(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the snapshot at ``base`` and return its path."""
    path = f"{base.rstrip('/')}/{_VERSION_PREFIX}{run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """Read the newest complete version of a snapshot."""
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {base}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Store a query under a name, replacing an earlier view of that name; ``CREATE VIEW``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_view(spark: SparkSession, name: str) -> None:
    """Remove a view if it exists; ``DROP VIEW IF EXISTS``."""
    spark.catalog.dropTempView(name)
