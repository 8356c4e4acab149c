"""Change lists against applying each change by hand."""

import random

from pyspark.sql import functions as F

from quarry.operators.changes import apply_changes
from quarry.plans.housing.changes import apply_sale_changes
from quarry.plans.housing.queries import sales
from quarry.sources import write_snapshot

STORED = "id bigint, a string, b int"
CHANGES = STORED + ", step int, action string, changed array<string>"


def by_hand(stored, changes):
    rows = {r[0]: [*r[1:], None] for r in stored}
    for i, a, b, step, action, changed in sorted(changes, key=lambda c: c[3]):
        if action == "insert":
            rows[i] = [a, b, step]
        elif action == "delete":
            rows.pop(i, None)
        elif i in rows:
            rows[i] = [a if "a" in changed else rows[i][0], b if "b" in changed else rows[i][1], step]
    return sorted((i, *r) for i, r in rows.items())


def test_random_lists(spark):
    # Made-up rows with NULLs; some changes meet no row.
    rng = random.Random(4)
    value = lambda: rng.choice([None, "x", "y"])
    stored = [(i, value(), rng.choice([None, 1, 2])) for i in range(60)]
    changes = [(i, value(), rng.choice([None, 7]), step, rng.choice(["insert", "update", "update", "delete"]), rng.choice([["a"], ["b"], ["a", "b"]]))
               for i in range(20, 160) for step in rng.sample(range(1, 9), rng.randint(0, 5))]
    rng.shuffle(changes)
    listed = spark.createDataFrame(changes, CHANGES).repartition(5)
    once = apply_changes(spark.createDataFrame(stored, STORED), listed, "id")
    key = lambda r: r[0]
    assert sorted(map(tuple, once.collect()), key=key) == sorted(by_hand(stored, changes), key=key)
    assert once.columns == ["id", "a", "b", "last_change"]


def test_same_list_twice_changes_nothing(spark, odd, tmp_path):
    raw = sales(spark, odd)
    table = str(tmp_path / "sales")
    write_snapshot(raw.where("SaleDate < '2015-01-01'"), table)
    step = lambda rows, n, action, *c: rows.withColumns({"step": F.lit(n), "action": F.lit(action), "changed": F.array(*map(F.lit, c)).cast("array<string>")})
    changes = step(raw.where("SaleDate >= '2015-01-01'"), 1, "insert").unionByName(
        step(raw.where("SalePrice > 200000").withColumn("Acreage", F.lit(0.5)), 2, "update", "Acreage")).unionByName(
        step(raw.where("SalePrice < 100000"), 3, "delete"))
    order = lambda df: df.orderBy("UniqueID").collect()
    once = order(apply_sale_changes(spark, table, changes))
    assert order(apply_sale_changes(spark, table, changes.orderBy(F.rand(1)))) == once
    assert len(once) == raw.where("SalePrice >= 100000").count()


def test_no_changes(spark):
    df = spark.createDataFrame([(1, "x", 2)], STORED)
    assert [tuple(r) for r in apply_changes(df, spark.createDataFrame([], CHANGES), "id").collect()] == [(1, "x", 2, None)]
