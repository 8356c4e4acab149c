"""A house price index from repeat sales.

Two sales of one parcel show how prices moved between their quarters, whatever kind of home it is.
The index is the level per quarter that fits all such moves best by least squares.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sequences import with_previous
from quarry.plans.housing.queries import ID, cleaned


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Per pair of quarters the number of repeat sales between them and the sum of their log price ratios."""
    pairs = with_previous(
        sales.select("ParcelID", ID, "SaleDate", "quarter", "SalePrice").where(F.col("ParcelID").isNotNull()),
        "ParcelID", ["SaleDate", ID], ["quarter", "SalePrice"], F.year("SaleDate"))
    change = F.log(F.col("SalePrice").cast("double") / F.col("previous.SalePrice"))
    return pairs.where("previous is not null").groupBy(F.col("previous.quarter").alias("earlier"), F.col("quarter").alias("later")).agg(
        F.count("*").alias("pairs"), F.sum(change).alias("change"))


def levels(moves: list[tuple[dt.date, dt.date, int, float]], base: dt.date) -> dict[dt.date, float]:
    """Log price level of every quarter that moves link to ``base``, whose level is 0.

    A move is ``(earlier, later, pairs, sum of changes)``. At the least squares each quarter's level
    balances its moves, which gives one linear equation per quarter.
    """
    near: dict[dt.date, set[dt.date]] = {}
    for a, b, _, _ in moves:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    linked, ahead = {base}, [base]
    while ahead:
        new = near.get(ahead.pop(), set()) - linked
        linked |= new
        ahead += new
    place = {q: k for k, q in enumerate(sorted(linked - {base}))}
    balance, moved = np.zeros((len(place), len(place))), np.zeros(len(place))
    for a, b, pairs, change in moves:
        if a != b and a in linked:
            for own, other, sign in ((a, b, -1), (b, a, 1)):
                if own in place:
                    balance[place[own], place[own]] += pairs
                    moved[place[own]] += sign * change
                    if other in place:
                        balance[place[own], place[other]] -= pairs
    found = np.linalg.solve(balance, moved) if place else []
    return {base: 0.0} | {q: float(found[k]) for q, k in place.items()}


def index_of(sales: DataFrame) -> DataFrame:
    """``quarter, sales, price_index`` over cleaned sales, 100 in the first quarter.

    Only sales with a price above 0 and a date count. The driver gets sums per pair of quarters, so
    their number depends on the calendar, not on the sales.
    """
    spark = sales.sparkSession
    sales = sales.where("SalePrice > 0 and SaleDate is not null").withColumn("quarter", F.trunc("SaleDate", "quarter"))
    counts = sales.groupBy("quarter").agg(F.count("*").alias("sales")).collect()
    moves = [tuple(r) for r in repeat_sales(sales).collect()]
    found = levels(moves, min(r.quarter for r in counts)) if counts else {}
    rows = [(r.quarter, r.sales, 100 * float(np.exp(found[r.quarter])) if r.quarter in found else None) for r in counts]
    return spark.createDataFrame(sorted(rows), "quarter date, sales bigint, price_index double")


def price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly price index from repeat sales; NULL where no chain of repeat sales leads to the first quarter."""
    return index_of(cleaned(spark, base_dir))
