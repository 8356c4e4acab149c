"""Dashboard jobs over ``lineitem``, ``orders``, ``customer``, ``part``, ``supplier``,
``nation`` and ``region``.

Line items are the large fact table. They are summed per order before any dimension join,
so the joins carry one row per order instead of one per line, and the aggregation output
is already partitioned on the order key the orders join needs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import read_table


def net_revenue() -> Column:
    """Line revenue after discount; NULL when price or discount is missing."""
    return F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and line count per order key, summed before joining."""
    return read_table(spark, base_dir, "lineitem").groupBy("l_orderkey").agg(
        F.sum(net_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def orders_in_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with its customer's segment, nation and region; orders lacking any link drop out."""
    orders = read_table(spark, base_dir, "orders").where(F.col("o_orderdate").isNotNull())
    customer = read_table(spark, base_dir, "customer").select("c_custkey", "c_nationkey", "c_mktsegment")
    nation = read_table(spark, base_dir, "nation").select("n_nationkey", "n_regionkey")
    region = read_table(spark, base_dir, "region").select("r_regionkey", "r_name")
    return (
        orders.select("o_orderkey", "o_custkey", "o_orderdate")
        .join(customer, F.col("o_custkey") == F.col("c_custkey"))
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
    )


def region_year_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue, orders and lines per customer region and order year (pivot-table cells)."""
    lines = order_lines(spark, base_dir)
    joined = lines.join(orders_in_regions(spark, base_dir), F.col("l_orderkey") == F.col("o_orderkey"))
    return joined.groupBy("r_name", F.year("o_orderdate").alias("order_year")).agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


DEFAULT_REGIONS = ("AMERICA", "EUROPE")
DEFAULT_RANGE = (dt.date(1994, 1, 1), dt.date(1997, 12, 31))


def segment_slice(
    spark: SparkSession, base_dir: str, regions: Sequence[str] = DEFAULT_REGIONS,
    start: dt.date = DEFAULT_RANGE[0], end: dt.date = DEFAULT_RANGE[1],
) -> DataFrame:
    """Monthly revenue, orders and customers per market segment for chosen regions and dates.

    The region and date filters reach the dimension and order scans, so only the chosen
    orders meet the line items.
    """
    regions = list(regions)
    orders = orders_in_regions(spark, base_dir)
    day = F.to_date("o_orderdate")
    orders = orders.where(
        (F.col("r_name").isin(regions) if regions else F.lit(False)) & (day >= F.lit(start)) & (day <= F.lit(end))
    )
    joined = order_lines(spark, base_dir).join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    keys = ["c_mktsegment", F.trunc(day, "month").alias("month")]
    per_customer = joined.groupBy(*keys, "c_custkey").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    return per_customer.groupBy("c_mktsegment", "month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.count("c_custkey").alias("customers"),
    )


def brand_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity, revenue, orders and mean discount per part brand and supplier nation.

    Lines are first summed per (brand, nation, order), so counting distinct orders needs no
    second copy of the lines; the mean discount is the ratio of the summed parts. The check
    that a line's order exists is a join with the distinct order keys after the part and
    supplier joins (a semi-join would be pushed below them): it leaves the lines partitioned
    on the order key, which is all the per-order sum needs, so the lines are not shuffled
    again before it.
    """
    lines = read_table(spark, base_dir, "lineitem").select(
        "l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount"
    )
    orders = read_table(spark, base_dir, "orders").select("o_orderkey")
    part = read_table(spark, base_dir, "part").select("p_partkey", "p_brand")
    supplier = read_table(spark, base_dir, "supplier").select("s_suppkey", "s_nationkey")
    nation = read_table(spark, base_dir, "nation").select("n_nationkey", "n_name")
    joined = (
        lines.join(part, F.col("l_partkey") == F.col("p_partkey"))
        .join(supplier.join(nation, F.col("s_nationkey") == F.col("n_nationkey")),
              F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders.distinct(), F.col("l_orderkey") == F.col("o_orderkey"))
    )
    per_order = joined.groupBy("p_brand", "n_name", "l_orderkey").agg(
        F.sum("l_quantity").alias("quantity"),
        F.sum(net_revenue()).alias("revenue"),
        F.sum("l_discount").alias("discount_sum"),
        F.count("l_discount").alias("discount_n"),
    )
    out = per_order.groupBy("p_brand", "n_name").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.try_divide(F.sum("discount_sum"), F.sum("discount_n").cast("double")).alias("avg_discount"),
        F.count("l_orderkey").alias("orders"),
    )
    return out.orderBy(F.col("revenue").desc_nulls_last(), F.col("p_brand").asc(), F.col("n_name").asc())
