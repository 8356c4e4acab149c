"""Physical plans of the jobs whose layout matters at scale, planned as for large inputs
(no broadcast joins)."""

import re
from contextlib import contextmanager

from pyspark.sql import functions as F

from quarry.operators.cleaning import keep_first
from quarry.plans.epidemic import queries as epidemic
from quarry.plans.housing import queries as housing
from quarry.plans.sales import queries as sales


@contextmanager
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def operators(df):
    """Operator lines of the physical plan, top-down, without tree drawing or ids."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = [re.sub(r"^[\s:+\-]*", "", line) for line in plan.splitlines()]
    return [re.sub(r"#\d+L?", "", line) for line in lines if line]


def below(ops, prefix):
    """The operator directly under the first line starting with ``prefix``."""
    i = next(i for i, op in enumerate(ops) if op.startswith(prefix))
    return ops[i + 1]


def test_brand_summary_sums_orders_on_the_join_partitioning(spark, sf001):
    with no_broadcast(spark):
        ops = operators(sales.brand_summary(spark, sf001))
    final = "HashAggregate(keys=[p_brand, n_name, l_orderkey], functions=[sum("
    assert below(ops, final).startswith("HashAggregate(keys=[p_brand, n_name, l_orderkey], functions=[partial_sum(")
    partial = "HashAggregate(keys=[p_brand, n_name, l_orderkey], functions=[partial_sum("
    assert below(ops, partial).startswith("Project") or below(ops, partial).startswith("SortMergeJoin")
    line_scans = [op for op in ops if op.startswith("Exchange hashpartitioning(l_")]
    assert len(line_scans) == 3


def test_running_vaccinations_reuse_the_join_partitioning(spark, sf001):
    with no_broadcast(spark):
        ops = operators(epidemic.vaccination_progress(spark, sf001))
    final = "HashAggregate(keys=[location, date], functions=[sum("
    assert below(ops, final).startswith("HashAggregate(keys=[location, date], functions=[partial_sum(")
    window_input = below(ops, "Window [sum(")
    assert window_input.startswith("Sort")


def test_first_row_per_key_is_cut_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id"))
    ops = operators(keep_first(df, ["k"], [F.col("id").asc()]))
    exchange = next(i for i, op in enumerate(ops) if op.startswith("Exchange hashpartitioning(k"))
    assert any(op.startswith("WindowGroupLimit") and op.endswith("Partial") for op in ops[exchange + 1:])


def test_price_reports_clean_the_sales_once(spark, sf001):
    once = sum("Scan parquet" in op for op in operators(housing.cleaned(spark, sf001)))
    for report in (housing.price_by_use_city, housing.premium_by_use_city, housing.price_by_rooms,
                   housing.price_pivot, housing.price_slice):
        assert sum("Scan parquet" in op for op in operators(report(spark, sf001))) == once > 0
