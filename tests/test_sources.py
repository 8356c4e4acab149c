import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.sets import union_all
from quarry.sources import create_view, drop_view, latest_version, read_csv, read_table, write_snapshot
from quarry.sources.schemas import FILMS, SCHEMAS


def test_declared_schemas_match_stored_tables(spark, odd):
    for name, schema in SCHEMAS.items():
        stored = spark.read.parquet(os.path.join(odd, f"{name}.parquet")).schema
        assert [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in schema], name


def test_csv_round_trip(spark, odd):
    films = read_table(spark, odd, "films").where(F.col("name").isNotNull())
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "films")
    films.write.option("header", True).option("escape", '"').csv(folder)
    back = read_csv(spark, folder, FILMS, na_values=(), multi_line=True)
    # CSV cannot tell '' from NULL or keep NaN apart from missing, so compare on text form
    def canon(df):
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())
    assert canon(back.na.fill("")) == canon(films.na.fill(""))


def test_csv_keeps_quoted_line_breaks_when_asked(spark, odd):
    sales = read_table(spark, odd, "home_sales").select("UniqueID", "LandUse").where(F.col("LandUse").isNotNull())
    assert sales.where(F.col("LandUse").contains("\n")).count() > 0
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "sales")
    sales.write.option("header", True).option("escape", '"').csv(folder)
    back = read_csv(spark, folder, sales.schema, na_values=(), multi_line=True)
    assert sorted(back.collect()) == sorted(sales.collect())
    split = read_csv(spark, folder, sales.schema, na_values=())
    assert split.count() > back.count()


def test_union_all_rejects_type_conflicts(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, t string")
    b = spark.createDataFrame([("2", "y")], "key string, t string")
    with pytest.raises(ValueError):
        union_all([a, b], [None, {"key": "id"}])
    c = spark.createDataFrame([(3,)], "key bigint")
    out = union_all([a, c], [None, {"key": "id"}])
    assert sorted((r.id, r.t) for r in out.collect()) == [(1, "x"), (3, None)]


def test_snapshots_are_versioned_and_views_replaced(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    first = write_snapshot(spark.range(3), base)
    second = write_snapshot(spark.range(5), base)
    assert first != second and latest_version(spark, base) == second
    assert spark.read.parquet(first).count() == 3
    create_view(spark.range(2), "quarry_view_test")
    create_view(spark.range(4), "quarry_view_test")
    assert spark.table("quarry_view_test").count() == 4
    drop_view(spark, "quarry_view_test")
    drop_view(spark, "quarry_view_test")
    assert "quarry_view_test" not in [t.name for t in spark.catalog.listTables()]
