import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans.sales import queries as q
from quarry.plans.sql import load_sql
from tests.oracle import assert_same

PKG = "quarry.plans.sales"

CASES = [
    ("region_year_pivot", q.region_year_pivot, None),
    ("segment_slice", q.segment_slice, None),
    ("brand_summary", q.brand_summary, ["revenue", "p_brand", "n_name"]),
]


@pytest.mark.parametrize("name,job,order", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd, name, job, order):
    assert_same(job(spark, odd), load_sql(PKG, name), odd, order_keys=order, rel=1e-7)


def test_full_slice_totals_match_pivot(spark, odd):
    regions = [r.r_name for r in spark.read.parquet(f"{odd}/region.parquet").collect()]
    full = q.segment_slice(spark, odd, regions, start=dt.date(1900, 1, 1), end=dt.date(2100, 1, 1))
    a = full.agg(F.sum("revenue")).first()[0]
    b = q.region_year_pivot(spark, odd).agg(F.sum("revenue")).first()[0]
    assert a == pytest.approx(b, rel=1e-9)


def test_empty_region_list_keeps_nothing(spark, odd):
    assert q.segment_slice(spark, odd, []).count() == 0
