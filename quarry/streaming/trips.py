"""Streaming ride jobs: continuous cleaning and hourly station counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.trips.queries import Q2_HEADERS, RIDE_COLUMNS, SOURCES, check_stored_layout, clean_rides, quarantined, to_ride_layout
from quarry.functions.calendar import whole_hour
from quarry.session import job_dir
from quarry.sources import read_snapshot
from quarry.streaming.common import run_until_caught_up, table_stream, upsert_into


def ride_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both file layouts as one stream of rides in the merged layout."""
    for name in SOURCES:
        check_stored_layout(spark, base_dir, name)
    q134 = to_ride_layout(table_stream(spark, base_dir, "bike_trips"), RIDE_COLUMNS)
    q2 = to_ride_layout(table_stream(spark, base_dir, "bike_trips_q2"), Q2_HEADERS)
    return q134.unionByName(q2)


def clean_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rides continuously into the clean ride table, rejected rides beside it.

    Cleaning is row-local, so each ride is cleaned on its own. Both outputs are Parquet file
    sinks, whose commit log makes every append exactly-once across restarts; reading a sink
    folder sees only committed files.
    """
    home = job_dir(spark, "trips_clean_stream", base_dir)
    rides = ride_stream(spark, base_dir)
    run_until_caught_up(
        clean_rides(rides).writeStream.format("parquet").option("path", f"{home}/clean"),
        f"{home}/checkpoint-clean",
    )
    run_until_caught_up(
        quarantined(rides).writeStream.format("parquet").option("path", f"{home}/rejected"),
        f"{home}/checkpoint-rejected",
    )
    return spark.read.parquet(f"{home}/clean")


def rejected_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected output of ``clean_stream`` (rides with the first rule they fail)."""
    return spark.read.parquet(f"{job_dir(spark, 'trips_clean_stream', base_dir)}/rejected")


def station_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep ride counts per start station and hour current as rides stream in.

    A trip id is counted once, also across restarts, by streaming deduplication on trip_id;
    rides may arrive in any time order, so that state keeps every id seen (a RocksDB state
    store suits it at scale). Hourly counts are a streaming aggregation in update mode,
    upserted into a versioned table after each batch.
    """
    home = job_dir(spark, "trips_station_hourly_stream", base_dir)
    counts = (
        ride_stream(spark, base_dir)
        .dropDuplicates(["trip_id"])
        .groupBy("from_station_id", whole_hour("start_time").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(F.col("usertype") == F.lit("Subscriber")).alias("member_rides"),
            F.count_if(F.col("usertype") == F.lit("Customer")).alias("casual_rides"),
        )
    )
    sink = upsert_into(f"{home}/counts", ["from_station_id", "hour_start"])
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(sink), f"{home}/checkpoint")
    return read_snapshot(spark, f"{home}/counts").select(
        "from_station_id", "hour_start", "rides", "member_rides", "casual_rides"
    )
