"""Shared pieces of the streaming jobs: file-stream sources and per-batch upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.schemas import SCHEMAS
from quarry.sources.sinks import _fs_and_path, latest_version, write_snapshot
from quarry.sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None,
                 files_per_batch: int = 1000) -> DataFrame:
    """Read a table as a stream of its files, a bounded number of files per micro-batch.

    A backlog of many delivered files is taken in a few large batches rather than one batch
    per file, since every batch ends in an upsert of the result table; the bound keeps each
    batch's work and state update a fixed size.

    A table stored as a folder is streamed as that folder; a table stored as a single file is
    streamed from its parent folder restricted to that file name. Files count however old they
    are: by default Spark skips those a week older than the newest it has seen.
    """
    schema = schema or SCHEMAS[name]
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    fs, hpath = _fs_and_path(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def upsert_into(table: str, keys: Sequence[str], rebuild: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None):
    """A ``foreachBatch`` function that merges each batch into a versioned snapshot table.

    The batch replaces stored rows with the same key. ``rebuild(merged_rows, batch)`` may
    recompute derived columns of the affected rows. Rows are final values, not deltas, so
    replaying a batch after a restart writes the same table again.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            current = latest_version(spark, table)
            if current is None:
                merged = batch
            else:
                stored = spark.read.parquet(current)
                merged = stored.join(batch.select(*keys), list(keys), "left_anti").unionByName(
                    batch, allowMissingColumns=True
                )
            if rebuild is not None:
                merged = rebuild(merged, batch)
            write_snapshot(merged, table)
        finally:
            batch.unpersist()

    return merge


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def event_time(col: str) -> F.Column:
    """A TIMESTAMP copy of a wall-clock column, for watermarks."""
    return F.col(col).cast("timestamp")
