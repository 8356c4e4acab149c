"""The price index against a direct least-squares fit."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans.housing import price_index as pi
from quarry.plans.housing.queries import cleaned

SCHEMA = "UniqueID bigint, ParcelID string, SaleDate date, SalePrice bigint"


def fitted(rows):
    """quarter -> (sales, index): one equation per pair, solved with the smallest norm."""
    quarter = lambda d: dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1)
    rows = sorted((r for r in rows if r[3] > 0), key=lambda r: (r[1], r[2], r[0]))
    names = sorted({quarter(r[2]) for r in rows})
    pairs = [(quarter(a[2]), quarter(b[2]), np.log(b[3] / a[3])) for a, b in zip(rows, rows[1:]) if a[1] == b[1]]
    matrix, moved = np.zeros((len(pairs), len(names))), np.array([p[2] for p in pairs])
    for k, (a, b, _) in enumerate(pairs):
        matrix[k, names.index(b)] += 1
        matrix[k, names.index(a)] -= 1
    level = np.linalg.lstsq(matrix, moved, rcond=None)[0]
    group = {q: q for q in names}
    for _ in names:
        for a, b, _ in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {q: (sum(quarter(r[2]) == q for r in rows), 100 * np.exp(level[k] - level[0]) if group[q] == names[0] else None)
            for k, q in enumerate(names)}


def check(df):
    expected = fitted([tuple(r) for r in df.select("UniqueID", "ParcelID", "SaleDate", "SalePrice").collect()])
    found = {r.quarter: (r.sales, r.price_index) for r in pi.index_of(df).collect()}
    assert found.keys() == expected.keys()
    for q, (n, value) in expected.items():
        assert found[q] == (n, None if value is None else pytest.approx(value, rel=1e-8))
    return found


def test_stored_sales_and_scaled_prices(spark, odd):
    df = cleaned(spark, odd)
    found = check(df)
    assert min(found) and found[min(found)][1] == 100
    scaled = pi.index_of(df.withColumn("SalePrice", F.col("SalePrice") * 7)).collect()
    assert {r.quarter: r.price_index for r in scaled} == pytest.approx({q: v for q, (_, v) in found.items()})


def test_unlinked_quarters_have_no_index(spark):
    # Invented sales: two chains of quarters that never meet, a single sale, a hot parcel, equal dates.
    day = lambda y, m: dt.date(y, m, 5)
    rows = [(1, "a", day(2013, 1), 100), (2, "a", day(2013, 5), 150), (3, "b", day(2013, 5), 10), (4, "b", day(2014, 2), 40),
            (5, "c", day(2015, 1), 7), (6, "c", day(2015, 8), 9), (7, "d", day(2016, 1), 5), (8, "a", day(2014, 2), 0), (9, "a", day(2014, 2), 300)]
    rows += [(100 + k, "hot", day(2013 + k % 2, 1 + k % 3), 100 + k) for k in range(60)]
    found = check(spark.createDataFrame(rows, SCHEMA))
    assert found[dt.date(2015, 1, 1)][1] is None and found[dt.date(2016, 1, 1)] == (1, None)


def test_no_sales(spark):
    assert pi.index_of(spark.createDataFrame([], SCHEMA)).collect() == []
