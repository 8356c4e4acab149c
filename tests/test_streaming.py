import pytest

from quarry.plans.epidemic import queries as epidemic
from quarry.plans.sql import load_sql
from quarry.streaming import epidemic as epidemic_stream
from tests.oracle import assert_same


def test_peak_deaths_stream(spark, odd):
    assert_same(epidemic_stream.peak_deaths_stream(spark, odd), load_sql("quarry.plans.epidemic", "peak_deaths_stream"), odd)


def test_peak_deaths_stream_agrees_with_batch(spark, odd):
    got = {r.location: r.HighestDeathCount for r in epidemic_stream.peak_deaths_stream(spark, odd).collect()}
    want = {r.location: r.HighestDeathCount for r in epidemic.peak_deaths(spark, odd).collect()}
    assert got == want


def test_vaccination_stream(spark, odd):
    assert_same(epidemic_stream.vaccination_stream(spark, odd), load_sql("quarry.plans.epidemic", "vaccination_stream"), odd)


def test_vaccination_stream_rerun_is_stable(spark, odd):
    first = sorted(epidemic_stream.vaccination_stream(spark, odd).collect())
    again = sorted(epidemic_stream.vaccination_stream(spark, odd).collect())
    assert first == again
