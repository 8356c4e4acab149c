"""Inputs that arrive late, renamed or damaged."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.calendar import whole_hour
from quarry.functions.text import parse_release
from quarry.operators.cleaning import coerce_integers
from quarry.plans.trips import queries as trips
from quarry.session import PARTITION_BYTES, apply_scale_settings, shuffle_partitions
from quarry.streaming import epidemic as epidemic_stream
from quarry.streaming import trips as trips_stream

YEAR = 365 * 24 * 3600


def deliver(df, folder, part, age):
    """Add rows to a table folder as one file that looks ``age`` seconds old."""
    df.coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if name.startswith("part-") and path not in part:
            part.add(path)
            at = os.path.getmtime(path) - age
            os.utime(path, (at, at))


def test_vaccination_stream_takes_old_files_and_older_deliveries(spark, odd, tmp_path):
    rows = spark.read.parquet(os.path.join(odd, "epi_vaccinations.parquet"))
    middle = F.lit("2022-01-01").cast("date")
    folder, seen = str(tmp_path / "epi_vaccinations.parquet"), set()
    deliver(rows.where(F.col("date") >= middle), folder, seen, 0)
    epidemic_stream.vaccination_stream(spark, str(tmp_path)).count()
    deliver(rows.where((F.col("date") < middle) | F.col("date").isNull()), folder, seen, YEAR)
    in_parts = epidemic_stream.vaccination_stream(spark, str(tmp_path))
    at_once = epidemic_stream.vaccination_stream(spark, odd)
    assert sorted(map(str, in_parts.collect())) == sorted(map(str, at_once.collect()))


def test_hours_have_no_time_zone(spark, odd):
    assert dict(trips_stream.station_hourly_stream(spark, odd).dtypes)["hour_start"] == "timestamp_ntz"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        spring = spark.sql("select timestamp_ntz'2019-03-10 02:30:00.5' t")
        assert str(spring.select(whole_hour("t")).first()[0]) == "2019-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_renamed_header_is_an_error_and_nan_is_missing(spark, odd, tmp_path):
    read = lambda name: spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
    read("bike_trips").withColumnRenamed("gender", "sex").write.parquet(str(tmp_path / "bike_trips.parquet"))
    damaged = read("bike_trips_q2").limit(5).withColumn("member_birthday_year", F.lit(float("nan")))
    damaged.write.parquet(str(tmp_path / "bike_trips_q2.parquet"))
    with pytest.raises(ValueError, match="gender"):
        trips.merged(spark, str(tmp_path))
    rides = trips.to_ride_layout(spark.read.parquet(str(tmp_path / "bike_trips_q2.parquet")), trips.Q2_HEADERS)
    assert {r.reason for r in trips.quarantined(rides).collect()} == {"missing value"}


def test_country_is_in_the_last_parentheses(spark):
    texts = ["June 1, 2001 (A (B))", "June 1, 2001 (USA))", "June 1, 2001 (X) (Y)", "none"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_release("t")[1]).collect()] == ["B", "USA", "Y", None]


def test_large_integers_stay_exact(spark):
    df = spark.createDataFrame([(2**62 + 1, "12.7")], "a long, b string")
    assert tuple(coerce_integers(df, ["a", "b"]).first()) == (2**62 + 1, 12)


def test_shuffles_grow_with_the_input(spark):
    assert [shuffle_partitions(n * PARTITION_BYTES) for n in (0, 200, 201, 400_000)] == [200, 200, 201, 400_000]
    new = spark.newSession()
    apply_scale_settings(new, 1000 * PARTITION_BYTES)
    given = dict(spark.sparkContext.getConf().getAll())
    assert new.conf.get("spark.sql.shuffle.partitions") == given.get("spark.sql.shuffle.partitions", "1000")
