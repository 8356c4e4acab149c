import pytest
from pyspark.sql import functions as F
from quarry.plans.movies import queries as q

PKG = "quarry.plans.movies"


def test_clean_twice_changes_nothing(spark, odd):
    once = q.cleaned(spark, odd)
    twice = q.clean_films(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("rating") == "Not Rated").count() == 0


def test_preview_has_five_raw_rows(spark, odd):
    rows = q.preview(spark, odd).collect()
    assert len(rows) == 5 and len(rows[0]) == 15
