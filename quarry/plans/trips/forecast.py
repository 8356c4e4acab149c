"""Forecast each station's rides for the next day.

A linear model sees a station's counts up to the day before: the same weekday in the last weeks,
the last week, the last four weeks, and the weekday. Days without rides count 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.learning import feature_stages, fit_and_keep, in_memory, keep_metrics
from quarry.plans.trips.queries import merged
from quarry.session import job_dir

FIRST, LAST = dt.date(2019, 10, 1), dt.date(2019, 12, 31)
#: Days of counts that a forecast looks back on.
HISTORY = 28
_LAGS = ("lag_7", "same_weekday", "last_week", "last_weeks", "yesterday")


def daily_counts(rides: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``station_id, date, rides`` for every station with a ride before ``first`` and every day from its
    first ride to ``last``, zero days included. Rides count once per ``trip_id``."""
    once = rides.select("trip_id", F.col("from_station_id").alias("station_id"), F.to_date("start_time").alias("date")).dropDuplicates(["trip_id"])
    counts = once.where(F.col("date") <= last).groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("rides"))
    calendar = counts.where(F.col("date") < first).groupBy("station_id").agg(F.min("date").alias("start")).select(
        "station_id", F.explode(F.sequence("start", F.lit(last))).alias("date"))
    return calendar.join(counts, ["station_id", "date"], "left").na.fill(0, ["rides"])


def with_history(days: DataFrame) -> DataFrame:
    """Add what was known on the evening before each day."""
    order = Window.partitionBy("station_id").orderBy("date")
    mean = lambda n: F.avg("rides").over(order.rowsBetween(-n, -1))
    lag = lambda n: F.lag("rides", n).over(order).cast("double")
    weeks = [lag(7 * k) for k in range(1, HISTORY // 7 + 1)]
    return days.withColumns({
        "lag_7": weeks[0], "same_weekday": sum(weeks[1:], weeks[0]) / len(weeks), "last_week": mean(7), "last_weeks": mean(HISTORY),
        "yesterday": lag(1), "weekday": F.date_format("date", "E")})


def forecasts(rides: DataFrame, home: str, first: dt.date = FIRST, last: dt.date = LAST) -> DataFrame:
    """``station_id, date, rides, predicted_rides`` for the days from ``first`` to ``last``.

    The model learns from days before ``first`` and is kept at ``home``, with the mean squared error
    of its forecasts and of taking the count of a week earlier. With less than five weeks of
    history the mean of the counts so far is the forecast.
    """
    from pyspark.ml.regression import LinearRegression

    days = with_history(daily_counts(rides, first, last))
    known = F.col("same_weekday").isNotNull()
    train = days.where(known & (F.col("date") < first))
    test = days.where(F.col("date") >= first)
    if train.isEmpty():
        forecast = test.withColumn("prediction", F.coalesce("last_weeks", F.lit(0.0)))
    else:
        stages = feature_stages(_LAGS, ["weekday"]) + [LinearRegression(labelCol="rides", regParam=0.001)]
        with in_memory(train) as rows:
            model = fit_and_keep(rows, stages, f"{home}/model")
        scored = model.transform(test.na.fill(0.0, list(_LAGS)).withColumn("known", known))
        forecast = scored.withColumn("prediction", F.when(F.col("known"), F.col("prediction")).otherwise(F.col("last_weeks")))
    result = forecast.withColumn("predicted_rides", F.greatest("prediction", F.lit(0.0)))
    off = lambda c: F.avg(F.pow(F.col(c) - F.col("rides"), 2))
    keep_metrics(result.agg(off("predicted_rides").alias("model_error"), off("lag_7").alias("last_week_error")), f"{home}/metrics")
    return result.select("station_id", "date", "rides", "predicted_rides")


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides per station and day of the last quarter beside what was forecast the day before."""
    return forecasts(merged(spark, base_dir), job_dir(spark, "trips_demand_forecast", base_dir))
