"""Grouped reports: frequencies, modes, shares, group-versus-overall means, top-k, pivots.

All aggregates are built-in Spark aggregates, so each runs as a partial aggregation before
the shuffle and a final one after it; a key that holds a large share of the rows costs one
partial row per map task, not one task with all its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.util import as_col


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each value using ``COUNT(col)``, so the NULL group reports 0."""
    return df.groupBy(col).agg(F.count(F.col(col)).alias(name))


def count_where(cond: Column) -> Column:
    """Rows of the group where ``cond`` is true."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def share_where(cond: Column) -> Column:
    """Fraction of the group's rows where ``cond`` is true (a fraction of 1)."""
    return F.try_divide(count_where(cond).cast("double"), F.count(F.lit(1)).cast("double"))


def ratio_of_sums(num, den, scale: float = 1.0) -> Column:
    """Pooled rate ``sum(num) / sum(den) * scale``; NULL when a sum is NULL or the divisor 0."""
    return F.try_divide(F.sum(as_col(num)).cast("double"), F.sum(as_col(den)).cast("double")) * F.lit(scale)


def exact_mean(value) -> Column:
    """Mean of an integer column from its exact sum, the same in whatever order rows are added."""
    v = as_col(value)
    return F.try_divide(F.sum(v.cast("decimal(38,0)")).cast("double"), F.count(v).cast("double"))


def mean_half_up(value, digits: int = 2) -> Column:
    """Exact mean of an integer column rounded half away from zero, as a double.

    The sum and count are exact integers, so the rounding is decided in integer arithmetic
    and never by the last bits of a floating-point mean.
    """
    v = as_col(value).cast("decimal(38,0)")
    return _ratio_half_up(F.sum(v), F.count(v), digits)


def _ratio_half_up(s: Column, n: Column, digits: int = 2) -> Column:
    """An exact sum over a count, rounded as ``mean_half_up`` says."""
    n = n.cast("decimal(38,0)")
    scale = 10**digits
    num = F.abs(s) * F.lit(2 * scale) + n
    den = n * F.lit(2)
    q0 = F.floor(num / den)
    q = F.when(q0 * den > num, q0 - F.lit(1)).otherwise(q0)
    return F.when(n > 0, (F.signum(s) * q / F.lit(scale)).cast("double"))


def compare_to_overall(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    names: tuple[str, str],
    having: Column,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per group the ``measures``, the mean of an integer ``value`` and its mean over the whole table.

    ``names`` are those of the two means, both rounded as ``mean_half_up`` does. The overall mean
    covers every row, including those of groups that ``having`` removes. It is totalled from the
    exact sums and counts of the groups, so ``df`` is read and prepared once, and the task that
    totals them gets one row per group.
    """
    v, measures = value.cast("decimal(38,0)"), measures or {}
    grouped = df.groupBy(*by).agg(
        *[m.alias(n) for n, m in measures.items()], F.sum(v).alias("__sum"), F.count(v).alias("__n"), having.alias("__keep"))
    every_group = Window.partitionBy()
    totals = grouped.select(
        "*", F.sum("__sum").over(every_group).alias("__all_sum"), F.sum("__n").over(every_group).alias("__all_n"))
    return totals.where("__keep").select(
        *by, *measures,
        _ratio_half_up(F.col("__sum"), F.col("__n")).alias(names[0]),
        _ratio_half_up(F.col("__all_sum"), F.col("__all_n")).alias(names[1]),
    )


def all_modes(df: DataFrame, by: Sequence[str], values: Sequence[str], count: str) -> DataFrame:
    """Every most frequent combination of ``values`` per group, all ties included, with its ``count``."""
    counts = df.groupBy(*by, *values).agg(F.count(F.lit(1)).alias(count))
    place = F.rank().over(Window.partitionBy(*by).orderBy(F.desc(count)))
    return counts.withColumn("__place", place).where("__place = 1").drop("__place")


def summary_with_modes(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, tuple] | None = None,
    mode_cols: Sequence[str] = (),
) -> DataFrame:
    """Per-group measures and the most frequent value of each ``mode_cols`` column, in one scan.

    ``measures`` maps an output name to ``(aggregate function, column)``, e.g.
    ``{"mean_len": (F.avg, "trip_duration"), "rides": (F.count, None)}`` (``None`` counts rows).
    Each input row is emitted once as itself and once per counted column as a
    (column, value) pair; one grouped aggregation with partial aggregation before the shuffle
    counts the pairs and computes the measures, and a second aggregation over that small
    result picks each mode: the highest count, ties to the lowest value, NULLs ignored.
    ``F.median`` measures are read off the same per-value counts (see ``_median_of_ranked``),
    so the big aggregation holds only code-generated counters and sums.
    Returns ``by``, the measures, then the mode columns under their own names.
    """
    measures = dict(measures or {})
    medians = {name: c for name, (fn, c) in measures.items() if fn is F.median}
    direct = {name: m for name, m in measures.items() if name not in medians}
    types = dict(df.dtypes)
    counted_cols = list(dict.fromkeys([*mode_cols, *medians.values()]))
    inputs = sorted({c for _, c in direct.values() if c is not None})
    slot = {c: f"__slot{i}" for i, c in enumerate(counted_cols)}
    k_of = {c: i + 1 for i, c in enumerate(counted_cols)}

    def entry(k: int, counted: str | None) -> Column:
        fields = [F.lit(k).alias("__k")]
        fields += [(F.col(c) if c == counted else F.lit(None).cast(types[c])).alias(slot[c]) for c in counted_cols]
        fields += [(F.col(c) if k == 0 else F.lit(None).cast(types[c])).alias(f"__in_{c}") for c in inputs]
        return F.struct(*fields)

    entries = [entry(0, None)] if direct else []
    entries += [entry(k_of[c], c) for c in counted_cols]
    long = df.select(*by, F.inline(F.array(*entries)))
    base = F.col("__k") == F.lit(0)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for name, (fn, c) in direct.items():
        aggs.append((F.count_if(base) if c is None else fn(F.col(f"__in_{c}"))).alias(f"__m_{name}"))
    counted = long.groupBy(*by, "__k", *slot.values()).agg(*aggs)
    if medians:
        counted = _with_value_ranks(counted, by, [(k_of[c], slot[c]) for c in dict.fromkeys(medians.values())])
    final = []
    for name in direct:
        final.append(F.max(F.when(base, F.col(f"__m_{name}"))).alias(f"__m_{name}"))
    for c in mode_cols:
        pick = (F.col("__k") == F.lit(k_of[c])) & F.col(slot[c]).isNotNull()
        best = F.min(F.when(pick, F.struct((-F.col("__n")).alias("__neg_count"), F.col(slot[c]).alias("v"))))
        final.append(best["v"].alias(f"__mode_{c}"))
    for name, c in medians.items():
        final.append(_median_of_ranked(k_of[c], slot[c]).alias(f"__med_{name}"))
    out = counted.groupBy(*by).agg(*final)
    return out.select(
        *by,
        *[F.col(f"__med_{n}" if n in medians else f"__m_{n}").alias(n) for n in measures],
        *[F.col(f"__mode_{c}").alias(c) for c in mode_cols],
    )


def _with_value_ranks(counted: DataFrame, by: Sequence[str], keyed: Sequence[tuple[int, str]]) -> DataFrame:
    """Add, to counted (group, column key, value, count) rows, the span of 0-based positions
    each value covers among the sorted non-NULL values of its column in its group, and the
    number of those values; rows of other column keys weigh nothing.

    The windows are partitioned by the group alone, the way the following aggregation is, so
    they add no shuffle; they run over one row per distinct value, not per input row.
    """
    nv = F.lit(0).cast("bigint")
    for k, sl in keyed:
        nv = F.when((F.col("__k") == F.lit(k)) & F.col(sl).isNotNull(), F.col("__n")).otherwise(nv)
    by_group = Window.partitionBy(*by)
    running = by_group.orderBy("__k", *[sl for _, sl in keyed]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    through_k = by_group.orderBy("__k").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before_k = by_group.orderBy("__k").rangeBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("__nv", nv).select(
        "*",
        F.sum("__nv").over(running).alias("__cum"),
        F.sum("__nv").over(through_k).alias("__through"),
        F.coalesce(F.sum("__nv").over(before_k), F.lit(0).cast("bigint")).alias("__before"),
    ).select(
        *counted.columns,
        (F.col("__cum") - F.col("__nv") - F.col("__before")).alias("__from"),
        (F.col("__cum") - F.col("__before")).alias("__to"),
        (F.col("__through") - F.col("__before")).alias("__values"),
    )


def _median_of_ranked(k: int, sl: str) -> Column:
    """Exact median of the values under column key ``k``, interpolated like ``F.median``.

    With N values the median sits at 0-based position (N - 1) / 2; the values at the floor
    and ceiling of that position are the ones whose spans hold them, and the result is
    ``(ceil - pos) * lo + (pos - floor) * hi``, as Spark's ``percentile`` computes it.
    NULL when the group has no values.
    """
    mine = (F.col("__k") == F.lit(k)) & F.col(sl).isNotNull()
    pos = (F.col("__values") - F.lit(1)).cast("double") / F.lit(2.0)

    def value_at(p: Column) -> Column:
        return F.max(F.when(mine & (F.col("__from") <= p) & (p < F.col("__to")), F.col(sl).cast("double")))

    at = F.max(F.when(mine, pos))
    lo, hi = value_at(F.floor(pos)), value_at(F.ceil(pos))
    return F.when((F.floor(at) == F.ceil(at)) | (lo == hi), lo).otherwise(
        (F.ceil(at) - at) * lo + (at - F.floor(at)) * hi
    )


def modes(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Most frequent value of each column per group, ties to the lowest value; NULLs ignored."""
    return summary_with_modes(df, by, None, cols)


def shares_within(counts: DataFrame, outer: Sequence[str], count_col: str = "rides", name: str = "share") -> DataFrame:
    """Divide each count by the total of its ``outer`` group, so shares sum to 1 per group.

    ``counts`` is already aggregated, so the window runs over a handful of rows per group.
    """
    total = F.sum(F.col(count_col)).over(Window.partitionBy(*outer))
    return counts.withColumn(name, F.try_divide(F.col(count_col).cast("double"), total.cast("double")))


def top_k_per_group(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, numbered from 1.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per group in each task before the
    shuffle, so a huge group ships at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def running_sum(value: Column, by: Sequence[str], order_by: str) -> Column:
    """Cumulative total per entity over a RANGE frame, so equal order values share a total."""
    w = (
        Window.partitionBy(*by)
        .orderBy(F.col(order_by))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(w)


def running_total(df: DataFrame, value: Column, by: Sequence[str], order_col: str, name: str) -> DataFrame:
    """Add the cumulative total of ``value`` per ``by`` group in ``order_col`` order as ``name``.

    Same result as ``running_sum`` (a RANGE frame: rows with equal order values share a
    total), but the window runs over one row per (group, order value), summed with partial
    aggregation, and the totals are joined back on those keys. A group holding a large share
    of the rows therefore costs the window its distinct order values (for a daily panel, its
    days), not its rows. When ``df`` is already hash-partitioned on the keys (the output of a
    join on them), the rows are not shuffled again: the aggregate and the join back reuse
    that partitioning, and only the small totals table moves. Rows with a NULL group or order
    value get no total, so callers pass rows whose keys are present.
    """
    keys = [*by, order_col]
    result_type = df.select(F.sum(value)).schema.fields[0].dataType
    steps = df.groupBy(*keys).agg(F.sum(value).alias("__step"))
    w = Window.partitionBy(*by).orderBy(F.col(order_col)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.select(
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)],
        F.sum("__step").over(w).cast(result_type).alias(name),
    )
    cond = [F.col(k) == F.col(f"__key{i}") for i, k in enumerate(keys)]
    return df.join(totals, cond, "left").drop(*[f"__key{i}" for i in range(len(keys))])


def pivot_table(df: DataFrame, rows: Sequence[str], column: Column, values: Sequence, value: Column,
                measure, names: Sequence[str], beside: Mapping[str, Column] | None = None) -> DataFrame:
    """Cross-tabulate ``measure`` of ``value`` by ``rows`` and listed values of ``column``, with
    the aggregates ``beside`` of each row's group after them.

    Each listed value becomes one conditional aggregate in a single grouped pass, so no job
    runs to discover the values and the pivot shares its scan and shuffle with other
    measures of the same groups.
    """
    return df.groupBy(*rows).agg(*[
        measure(F.when(column == F.lit(v), value)).alias(n) for v, n in zip(values, names)
    ], *[m.alias(n) for n, m in (beside or {}).items()])


def slice_rows(df: DataFrame, selections: Mapping[str, Sequence] | None = None, ranges: Mapping[str, tuple] | None = None) -> DataFrame:
    """Keep rows whose columns take the chosen values and lie in inclusive ranges (a slicer)."""
    cond = F.lit(True)
    for c, values in (selections or {}).items():
        values = list(values)
        cond = cond & (F.col(c).isin(values) if values else F.lit(False))
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            cond = cond & (F.col(c) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(c) <= F.lit(hi))
    return df.where(F.coalesce(cond, F.lit(False)))
