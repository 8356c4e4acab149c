"""Comparing each row with the one before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], chunk: Column, name: str = "previous") -> DataFrame:
    """Add the ``values`` of the row before, in ``order`` among rows of one ``key``, as a struct.

    It is NULL on the first row of a key. ``chunk`` cuts a key's rows into stretches, such as
    months: it must never fall as ``order`` rises. Rows are only sorted within a stretch, and
    stretches are linked by their last rows, so a key with very many rows is still spread out.
    """
    row = F.struct(*values)
    df = df.withColumn("__chunk", chunk)
    within = Window.partitionBy(key, "__chunk").orderBy(*order)
    last = df.groupBy(key, "__chunk").agg(F.max_by(row, F.struct(*order)).alias("__last"))
    before = last.select(key, "__chunk", F.lag("__last").over(Window.partitionBy(key).orderBy("__chunk")).alias("__before"))
    return (
        df.withColumn(name, F.lag(row).over(within))
        .join(before, [key, "__chunk"])
        .withColumn(name, F.coalesce(name, "__before"))
        .drop("__chunk", "__before")
    )
