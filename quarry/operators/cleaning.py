"""Cleaning operators: fill, update, recode, drop, dedupe.

Each takes and returns a DataFrame and adds no action; the in-place UPDATE/DELETE/ALTER steps
of a SQL cleaning script become a chain of immutable transforms and one final write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numeric import is_missing
from quarry.functions.util import as_col


def update(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Overwrite columns on all rows, or only where ``where`` is true; ``UPDATE ... SET``."""
    if where is None:
        return df.withColumns(dict(assignments))
    cond = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def add_columns(df: DataFrame, fields: Mapping[str, str | T.DataType]) -> DataFrame:
    """Append typed all-NULL columns; ``ALTER TABLE ADD``."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in fields.items()})


def insert_after(df: DataFrame, anchor: str, name: str, expr: Column) -> DataFrame:
    """Add ``name`` right after the column ``anchor``."""
    cols = [c for c in df.columns if c != name]
    i = cols.index(anchor) + 1
    return df.select(*[F.col(c) for c in cols[:i]], expr.alias(name), *[F.col(c) for c in cols[i:]])


def fill_from_group(
    df: DataFrame,
    col: str,
    keys: Sequence[str],
    order_by: str,
    target: Column,
    donor: Column,
) -> DataFrame:
    """Fill ``col`` on target rows from the donor row with the lowest ``order_by`` of the same key.

    Only the donor candidates are aggregated (one value per key, partial aggregation before
    the shuffle) and only the target rows are joined to them; every other row passes straight
    through without a shuffle. A target with no donor keeps its value, so the row count never
    changes, and keys never match NULL keys.
    """
    is_target = F.coalesce(target, F.lit(False))
    donors = (
        df.where(F.coalesce(donor, F.lit(False)))
        .groupBy(*keys)
        .agg(F.min_by(F.col(col), F.col(order_by)).alias("__fill"))
    )
    targets = df.where(is_target).join(donors, list(keys), "left")
    filled = targets.select(
        *[F.coalesce(F.col("__fill"), F.col(c)).alias(c) if c == col else F.col(c) for c in df.columns]
    )
    return df.where(~is_target).unionByName(filled)


def sibling_pairs(df: DataFrame, key: str, id_col: str, left_where: Column, cols: Sequence[str]) -> DataFrame:
    """Pairs (a, b) of rows with equal ``key`` and different ``id_col`` where ``left_where`` holds on a.

    Every pair is produced; the output size is the sum over keys of (matching a rows) x (rows),
    which the caller bounds by choosing a selective ``left_where``.
    """
    a = df.where(F.coalesce(left_where, F.lit(False))).select(
        F.col(key).alias("__k"), *[F.col(c).alias(f"a_{c}") for c in cols]
    )
    b = df.select(F.col(key).alias("__k2"), *[F.col(c).alias(f"b_{c}") for c in cols])
    pairs = a.join(b, (F.col("__k") == F.col("__k2")) & (F.col(f"a_{id_col}") != F.col(f"b_{id_col}")))
    return pairs.withColumnRenamed("__k", key).drop("__k2")


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace listed whole values of ``col`` and keep every other value; ``CASE ... ELSE c``."""
    c = F.col(col)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new)))
    return df.withColumn(col, expr.otherwise(c) if expr is not None else c)


def recode_rules(df: DataFrame, col: str, rules: Sequence[tuple[str, str, str]], ignore_case: bool = False) -> DataFrame:
    """Repair values with ordered rules ``(kind, pattern, replacement)``; the first match wins.

    ``kind`` is ``'equals'`` or ``'prefix'``; comparison is exact, unless ``ignore_case`` compares
    the lower-case forms.
    """
    c = F.col(col)
    expr = None
    for kind, pattern, new in rules:
        left, right = (F.lower(c), F.lower(F.lit(pattern))) if ignore_case else (c, F.lit(pattern))
        cond = left == right if kind == "equals" else left.startswith(right)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return df.withColumn(col, expr.otherwise(c) if expr is not None else c)


def replace_everywhere(df: DataFrame, old: str, new: str) -> DataFrame:
    """Replace a whole-cell text value in every text column."""
    exprs = {
        f.name: F.when(F.col(f.name) == F.lit(old), F.lit(new)).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(exprs)


def any_missing(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """True when any of the columns is NULL (or NaN for floating-point columns)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = list(cols) if cols is not None else df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | is_missing(F.col(c), fields[c])
    return cond


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any column; ``''`` is a value, not a missing one."""
    return df.where(~any_missing(df, cols))


def coerce_integers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Truncate numbers toward zero into bigint; values that cannot be read become NULL."""
    whole = {"tinyint", "smallint", "int", "bigint"}
    kinds = dict(df.dtypes)
    return df.withColumns({
        c: F.col(c).cast("bigint") if kinds[c] in whole else F.col(c).try_cast("double").try_cast("bigint") for c in cols})


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order_by`` order; NULL keys group together.

    Written as ``row_number() == 1`` so Spark can cut every key down to one row per input
    partition before the shuffle; a key holding a large share of the rows sends only one row
    per map task across the network.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (ties: any one)."""
    return keep_first(df, keys, [F.col(order_col).desc()])


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def delete_matching(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows that match ``other`` on ``keys``; ``DELETE ... USING ... JOIN``."""
    return df.join(other, list(keys), "left_anti")
