"""Where bikes were moved between rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sequences import with_previous
from quarry.plans.trips.queries import merged


def moves(rides: DataFrame) -> DataFrame:
    """``station_id, bikes_taken, bikes_brought, net_brought`` for stations with a move.

    A bike whose ride starts elsewhere than its ride before ended was moved in between. Rides count
    once per ``trip_id``, in order of start time, then ``trip_id``, also where they overlap.
    """
    once = rides.select("trip_id", "bikeid", "start_time", "from_station_id", "to_station_id").dropDuplicates(["trip_id"])
    linked = with_previous(once, "bikeid", ["start_time", "trip_id"], ["to_station_id"], F.trunc("start_time", "month"))
    moved = linked.where(F.col("previous.to_station_id") != F.col("from_station_id"))
    ends = F.array(
        F.struct(F.col("previous.to_station_id").alias("station_id"), F.lit(1).alias("taken"), F.lit(0).alias("brought")),
        F.struct(F.col("from_station_id").alias("station_id"), F.lit(0).alias("taken"), F.lit(1).alias("brought")))
    return moved.select(F.inline(ends)).groupBy("station_id").agg(
        F.sum("taken").alias("bikes_taken"), F.sum("brought").alias("bikes_brought"),
        F.sum(F.col("brought") - F.col("taken")).alias("net_brought"))


def bike_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes that crews took from and brought to each station."""
    return moves(merged(spark, base_dir))
