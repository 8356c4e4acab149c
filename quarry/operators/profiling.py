"""Profiling and data-quality checks that return DataFrames instead of printing.

Per-column checks are fused into a single aggregation over the table (one scan, one job)
and unpivoted into one row per column afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numeric import is_missing

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def _unpivot_struct_columns(wide: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn one row of ``<field>__<i>`` columns into one row per column ``i``."""
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("name"),
                 *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, n in enumerate(names)
    ])
    return wide.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column, with the row count."""
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"missing__{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"missing__{i}").alias("missing"), F.col("__rows").alias("rows"))
        for i, f in enumerate(fields)
    ])
    return wide.select(F.inline(rows))


def distinct_value_key(c: Column, dtype: T.DataType) -> Column:
    """``c`` as text that is equal exactly when Spark's grouping treats two values as equal.

    Floating -0.0 and 0.0 are one value (as are all NaNs); binary is hex-encoded and nested
    values written as JSON, so the text identifies the value.
    """
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        c = F.when(c == F.lit(0), F.lit(0).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def distinct_counts(df: DataFrame, exprs: Sequence[tuple[Column, T.DataType]]) -> DataFrame:
    """Exact number of distinct non-NULL values of each expression, as (position, distinct) rows.

    Each row is unpivoted into one (position, value) pair per expression and the pairs are
    grouped, so partial aggregation ships each distinct value at most once per map task and
    the grouping key stays two columns wide, however many expressions are counted. Positions
    count from 1; an expression with no values has no row.
    """
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), distinct_value_key(c, t).alias("value"))
        for i, (c, t) in enumerate(exprs)
    ])
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("position").agg(F.count(F.lit(1)).alias("distinct"))
    )


def _with_distinct(profile: DataFrame, distinct: DataFrame, name: str) -> DataFrame:
    """Attach distinct counts by position; a column without values counts 0."""
    return profile.join(distinct, "position", "left").withColumn(
        name, F.coalesce(F.col("distinct"), F.lit(0).cast("bigint"))
    ).drop("distinct")


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, fill and range of every column.

    Columns: position, name, data_type, is_numeric, rows, nulls, blanks, distinct_values,
    min_value, max_value (as text; text compared by code point). Counts, minima and maxima
    are one aggregation over the table; exact distinct counts are a second, unpivoted one.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        blank = F.count_if(c == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
        aggs += [
            F.count_if(c.isNull()).alias(f"nulls__{i}"),
            blank.alias(f"blanks__{i}"),
            F.min(c).cast("string").alias(f"min_value__{i}"),
            F.max(c).cast("string").alias(f"max_value__{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(is_numeric_type(f.dataType)).alias("is_numeric"),
            F.col("__rows").alias("rows"),
            F.col(f"nulls__{i}").cast("bigint").alias("nulls"),
            F.col(f"blanks__{i}").cast("bigint").alias("blanks"),
            F.col(f"min_value__{i}").alias("min_value"),
            F.col(f"max_value__{i}").alias("max_value"),
        )
        for i, f in enumerate(fields)
    ])
    distinct = distinct_counts(df, [(F.col(f.name), f.dataType) for f in fields])
    return _with_distinct(wide.select(F.inline(rows)), distinct, "distinct_values").select(
        "position", "name", "data_type", "is_numeric", "rows", "nulls", "blanks", "distinct_values",
        "min_value", "max_value",
    ).orderBy("position")


def numeric_profile(df: DataFrame, cols: Sequence[str], stage: str) -> DataFrame:
    """rows, present (non-NULL, non-NaN), distinct, min, max and mean of numeric columns."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    present = [F.when(~is_missing(F.col(c), fields[c]), F.col(c).cast("double")) for c in cols]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, v in enumerate(present):
        aggs += [
            F.count(v).alias(f"present__{i}"),
            F.min(v).alias(f"min__{i}"),
            F.max(v).alias(f"max__{i}"),
            F.avg(v).alias(f"mean__{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(stage).alias("stage"), F.lit(c).alias("column_name"), F.col("__rows").alias("rows"),
            F.col(f"present__{i}").alias("present"),
            F.col(f"min__{i}").alias("min_value"), F.col(f"max__{i}").alias("max_value"),
            F.col(f"mean__{i}").alias("mean_value"),
        )
        for i, c in enumerate(cols)
    ])
    distinct = distinct_counts(df, [(v, T.DoubleType()) for v in present])
    return _with_distinct(wide.select(F.inline(rows)), distinct, "distinct_values").select(
        "stage", "column_name", "rows", "present", "distinct_values", "min_value", "max_value", "mean_value",
    )


def column_domains(df: DataFrame, cols: Sequence[str], count_name: str = "films") -> DataFrame:
    """Every distinct value of each listed column with its frequency, NULL included; one scan.

    Rows are unpivoted to (column_name, value) and counted with partial aggregation, so the
    shuffle carries one row per distinct value per map task.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows and their difference, over all columns (NULL equal to NULL)."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return distinct.agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
        F.col("distinct_rows"),
        (F.coalesce(F.col("rows"), F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def compare_schemas(spark: SparkSession, sources: Mapping[str, tuple[T.StructType, Sequence[str | None]]], columns: Sequence[str]) -> DataFrame:
    """Which source provides which target column, under what header and type; reads no rows.

    ``sources`` maps a source name to its schema and, per target column in order, the
    source header that maps to it (or None when the source lacks it).
    """
    rows = []
    for source, (schema, headers) in sources.items():
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
        for col, header in zip(columns, headers):
            present = header is not None and header in types
            rows.append((source, col, header if present else None, types.get(header) if present else None, present))
    out_schema = T.StructType([
        T.StructField("source", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("header", T.StringType()), T.StructField("source_type", T.StringType()),
        T.StructField("present", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, out_schema)


def exact_quantiles(df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact, linearly interpolated quantiles per group (position 1 + (n-1)p)."""
    return df.groupBy(*by).agg(*[
        F.percentile(F.col(col), F.lit(p)).alias(n) for p, n in zip(probs, names)
    ])
