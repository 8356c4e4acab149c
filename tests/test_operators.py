import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators.aggregates import exact_mean, running_total
from quarry.operators.cleaning import add_columns, delete_matching, update


def test_running_total_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        # one entity holds most rows, with many rows on the same day
        loc = "hot" if i % 3 else rng.choice(["a", "b", "c"])
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(20))
        value = None if i % 11 == 0 else rng.randrange(-5, 50)
        rows.append((i, loc, day, value))
    df = spark.createDataFrame(rows, "id int, loc string, day date, v int")
    got = {r.id: r.total for r in running_total(df, F.col("v"), ["loc"], "day", "total").collect()}

    expected = {}
    for i, loc, day, _ in rows:
        seen = [v for _, l2, d2, v in rows if l2 == loc and d2 <= day and v is not None]
        expected[i] = sum(seen) if seen else None
    assert got == expected


def test_running_total_keeps_every_row_and_type(spark):
    df = spark.createDataFrame(
        [("x", dt.date(2021, 1, 1), 1), ("x", dt.date(2021, 1, 1), 1), ("x", dt.date(2021, 1, 3), None)],
        "loc string, day date, v bigint",
    )
    out = running_total(df, F.col("v"), ["loc"], "day", "total")
    assert out.columns == ["loc", "day", "v", "total"]
    assert dict(out.dtypes)["total"] == "bigint"
    assert sorted((r.day, r.total) for r in out.collect()) == [
        (dt.date(2021, 1, 1), 2), (dt.date(2021, 1, 1), 2), (dt.date(2021, 1, 3), 2),
    ]


def test_distinct_counts_match_count_distinct(spark):
    from pyspark.sql import types as T

    from quarry.operators.profiling import distinct_counts

    rows = [
        (1.0, "a", b"\x00", dt.date(2020, 1, 1)),
        (-0.0, "a", b"\x01", None),
        (0.0, "", None, dt.date(2020, 1, 1)),
        (float("nan"), None, b"\x00", dt.date(2020, 1, 2)),
        (float("nan"), "A", b"\x00", None),
        (None, "a ", None, None),
    ]
    schema = "x double, s string, b binary, d date"
    df = spark.createDataFrame(rows, schema)
    fields = df.schema.fields
    got = {r.position: r.distinct for r in distinct_counts(df, [(F.col(f.name), f.dataType) for f in fields]).collect()}
    want = df.agg(*[F.count_distinct(f.name) for f in fields]).first()
    assert [got.get(i + 1, 0) for i in range(len(fields))] == list(want)
    assert list(want) == [3, 4, 2, 2]

    empty = spark.createDataFrame([(None,)], "x double")
    assert distinct_counts(empty, [(F.col("x"), T.DoubleType())]).count() == 0


def test_medians_and_modes_match_builtin_aggregates(spark):
    from quarry.operators.aggregates import summary_with_modes

    rng = random.Random(11)
    rows = []
    for i in range(300):
        g = [None, "x", "y", "y", "y"][i % 5]
        a = None if i % 13 == 0 else rng.randrange(0, 9)
        b = None if i % 7 == 0 else rng.randrange(-40, 40)
        rows.append((g, a, b))
    rows += [("only_nulls", None, None), ("one", 5, 5)]
    df = spark.createDataFrame(rows, "g string, a int, b bigint")
    got = summary_with_modes(
        df, ["g"],
        {"n": (F.count, None), "med_a": (F.median, "a"), "med_b": (F.median, "b"), "avg_b": (F.avg, "b")},
        ["a"],
    )
    want = df.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.median("a").alias("med_a"), F.median("b").alias("med_b"),
        F.avg("b").alias("avg_b"),
    )
    assert sorted(got.drop("a").collect(), key=repr) == sorted(want.collect(), key=repr)

    expected_mode = {}
    for g in {r[0] for r in rows}:
        counts = {}
        for gg, a, _ in rows:
            if gg == g and a is not None:
                counts[a] = counts.get(a, 0) + 1
        expected_mode[g] = min(counts, key=lambda v: (-counts[v], v)) if counts else None
    assert {r.g: r.a for r in got.collect()} == expected_mode


def test_scale_settings_keep_what_the_application_set(spark):
    from quarry.session import SCALE_SETTINGS, apply_scale_settings

    given = {k for k, _ in spark.sparkContext.getConf().getAll()}
    before = {k: spark.conf.get(k, None) for k in SCALE_SETTINGS}
    try:
        apply_scale_settings(spark)
        for key, value in SCALE_SETTINGS.items():
            if key in given:
                assert spark.conf.get(key) == before[key]
            else:
                assert spark.conf.get(key) == value
    finally:
        for key in SCALE_SETTINGS:
            if key not in given:
                spark.conf.unset(key)


def test_mean_of_large_integers_is_exact(spark):
    df = spark.createDataFrame([(2**53,), (1,), (1,), (None,)], "v bigint")
    assert df.agg(exact_mean("v")).first()[0] == (2**53 + 2) / 3
    assert df.where("v is null").agg(exact_mean("v")).first()[0] is None


def test_update_changes_only_rows_where_the_condition_holds(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    assert [r.v for r in update(df, {"v": F.lit("x")}, F.col("k") > 1).collect()] == ["a", "x", "c"]
    assert [r.v for r in update(df, {"v": F.lit("x")}).collect()] == ["x"] * 3


def test_added_columns_are_typed_and_empty(spark):
    out = add_columns(spark.range(1), {"city": "string", "price": "bigint"})
    assert out.dtypes == [("id", "bigint"), ("city", "string"), ("price", "bigint")]
    assert tuple(out.first()) == (0, None, None)


def test_deleting_keeps_rows_without_a_match_or_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    gone = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r.v for r in delete_matching(df, gone, ["k"]).collect()) == ["c", "d"]
