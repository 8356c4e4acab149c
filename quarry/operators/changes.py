"""Applying a list of changes to a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def apply_changes(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``stored`` after all ``changes``, with ``last_change``, the step that last changed each row.

    A change has ``step`` (a number; steps take effect in its order, whatever the order of the
    rows), ``action``, the ``key`` and the columns of ``stored``. An ``insert`` gives a whole row and
    replaces one that is there. An ``update`` gives new values for the columns named in its array
    ``changed``; without a row to change it does nothing. A ``delete`` removes the row. Changes to
    one key must have different steps, and keys must not be NULL.

    Applying a whole list again changes nothing. Rows without a change are passed on as they are;
    only changed ones are shuffled with their changes and put together column by column.
    """
    columns = [c for c in stored.columns if c not in (key, "last_change")]
    if "last_change" not in stored.columns:
        stored = stored.withColumn("last_change", F.lit(None).cast("int"))
    touched = changes.groupBy(key).agg(F.max(F.when(F.col("action") == DELETE, F.col("step"))).alias("deleted"))

    given = F.struct(F.lit(1).alias("listed"), F.col("step").cast("int").alias("step"))
    start = F.struct(F.lit(0).alias("listed"), F.col("last_change").alias("step"))
    rows = stored.select(key, *columns, start.alias("at"), F.lit(INSERT).alias("action"), F.lit(None).cast("array<string>").alias("changed"))
    rows = rows.unionByName(changes.select(key, *columns, given.alias("at"), "action", "changed")).join(touched, key)
    rows = rows.where(F.col("deleted").isNull() | ((F.col("at.listed") == 1) & (F.col("at.step") > F.col("deleted"))))

    whole = F.col("action") == INSERT
    last = rows.groupBy(key).agg(
        F.min(F.when(whole, F.col("at"))).alias("since"),
        F.max("at").alias("at"),
        *[F.max_by(c, F.when(whole | F.array_contains("changed", c), F.col("at"))).alias(c) for c in columns])
    # An update from before the first row had nothing to change.
    changed = last.where(F.col("since").isNotNull()).select(key, *columns, F.col("at.step").alias("last_change"))
    return stored.join(touched, key, "left_anti").select(key, *columns, "last_change").unionByName(changed).select(*stored.columns)
