import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import clock_text, time_of_day
from quarry.operators.aggregates import modes
from quarry.plans.sql import load_sql
from quarry.plans.trips import bikes, forecast
from quarry.plans.trips import queries as q
from quarry.sources import read_snapshot
from tests.oracle import assert_same

PKG = "quarry.plans.trips"

CASES = [
    ("merge", q.merge, None),
    ("audit", q.audit, None),
    ("duration_summary", q.duration_summary, None),
    ("clean", q.clean, None),
    ("quarantine", q.quarantine, None),
    ("domains", q.domains, None),
    ("features", q.features, None),
    ("segment_profile", q.segment_profile, None),
    ("weekday_profile", q.weekday_profile, ["usertype", "day_number"]),
    ("gender_share", q.gender_share, None),
    ("round_trip_share", q.round_trip_share, None),
    ("minutes_by_weekday", q.minutes_by_weekday, None),
    ("rides_by_weekday", q.rides_by_weekday, None),
    ("gender_stack", q.gender_stack, None),
    ("season_profile", q.season_profile, ["usertype", "season"]),
    ("time_of_day_profile", q.time_of_day_profile, ["usertype", "time_of_week", "time_of_day"]),
    ("age_distribution", q.age_distribution, ["usertype", "age"]),
    ("daily_rides", q.daily_rides, ["date", "usertype"]),
    ("route_counts", q.route_counts, None),
    ("station_flow", q.station_flow, None),
    ("top_stations", q.top_stations, None),
    ("segment_slice", q.segment_slice, None),
    ("station_peak_times", q.station_peak_times, None),
    ("bike_moves", bikes.bike_moves, None),
]


def test_day_parts_include_upper_bound(spark):
    times = ["2019-03-10 00:00:00", "2019-03-10 06:00:00.700", "2019-03-10 06:00:01", "2019-03-10 12:00:00",
             "2019-03-10 18:00:00", "2019-03-10 18:00:01", "2019-03-10 23:59:59.999"]
    df = spark.createDataFrame([(t,) for t in times], "s string").select(F.col("s").cast("timestamp_ntz").alias("ts"))
    got = [r[0] for r in df.select(time_of_day(clock_text("ts"))).collect()]
    assert got == ["early morning", "early morning", "morning", "morning", "afternoon", "evening", "evening"]


def test_modes_tie_to_lowest_value(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "y", 1), ("a", "x", 1), ("b", "z", None)],
                               "g string, s string, n int")
    got = {r.g: (r.s, r.n) for r in modes(df, ["g"], ["s", "n"]).collect()}
    assert got == {"a": ("x", 1), "b": ("z", None)}


def test_schema_check_reads_only_schemas(spark, odd):
    rows = q.schema_check(spark, odd).collect()
    assert len(rows) == 24
    by = {(r.source, r.column_name): r for r in rows}
    assert by[("bike_trips_q2", "birthyear")].header == "member_birthday_year"
    assert by[("bike_trips_q2", "birthyear")].source_type == "double"
    assert by[("bike_trips", "tripduration")].source_type == "string"
    assert all(r.present for r in rows)


def test_quarantine_and_clean_cover_merged(spark, odd):
    assert q.cleaned(spark, odd).count() + q.quarantined(q.merged(spark, odd)).count() == q.merged(spark, odd).count()


def test_station_flow_balances(spark, odd):
    row = q.station_flow(spark, odd).agg(F.sum("starts"), F.sum("ends"), F.sum("net_inflow")).first()
    assert row[0] == row[1] and row[2] == 0


def test_distinct_bikes_within_bounds(spark, odd):
    exact = q.merged(spark, odd).withColumn("month", F.date_format("start_time", "MM")).groupBy(
        "from_station_id", "month").agg(F.count_distinct("bikeid").alias("exact"))
    got = q.distinct_bikes_approx(spark, odd).join(exact, ["from_station_id", "month"]).collect()
    assert got
    close = sum(1 for r in got if abs(r.approx_bikes - r.exact) <= 0.05 * r.exact)
    assert close >= 0.95 * len(got)
    assert all(r.approx_bikes <= r.rides for r in got)


def test_clean_is_idempotent(spark):
    rows = [(1, dt.datetime(2019, 1, 1, 8), dt.datetime(2019, 1, 1, 8, 10), 5, 600.0, 1, "A", 2, "B",
             "Subscriber", "Male", 1990)]
    schema = ", ".join(f"{c} {t}" for c, t in q.MERGED_TYPES.items())
    df = spark.createDataFrame(rows, schema)
    once = q.clean_rides(df)
    again = q.clean_rides(once.withColumn("tripduration", F.col("trip_duration").cast("double"))
                          .select(*q.RIDE_COLUMNS))
    assert [tuple(r) for r in once.collect()] == [tuple(r) for r in again.collect()]


def _rides(spark, rows):
    return spark.createDataFrame(rows, "trip_id bigint, bikeid bigint, start_time timestamp_ntz, from_station_id bigint, to_station_id bigint")


def test_moves_across_months_and_copies(spark):
    # Made-up rides of two bikes; ride 3 is delivered twice, rides 5 and 4 start together.
    at = lambda month, day: dt.datetime(2019, month, day, 9)
    rows = [(1, 7, at(1, 5), 10, 11), (2, 7, at(1, 6), 11, 12), (3, 7, at(4, 1), 13, 14), (3, 7, at(4, 1), 13, 14), (5, 7, at(4, 2), 15, 16),
            (4, 7, at(4, 2), 14, 15), (6, 8, at(2, 1), 10, 10), (7, 8, at(12, 1), 12, 10)]
    got = sorted(map(tuple, bikes.moves(_rides(spark, rows)).collect()))
    assert got == [(10, 1, 0, -1), (12, 1, 1, 0), (13, 0, 1, 1)]


def test_forecast_counts_every_day_and_beats_last_week(spark, sf001, tmp_path):
    out = forecast.forecasts(q.merged(spark, sf001), str(tmp_path)).cache()
    assert_same(out.drop("predicted_rides"), load_sql(PKG, "demand_actuals"), sf001)
    assert out.where("predicted_rides is null or predicted_rides < 0").count() == 0
    error = read_snapshot(spark, str(tmp_path / "metrics")).first()
    own = out.agg(F.avg(F.pow(F.col("predicted_rides") - F.col("rides"), 2))).first()[0]
    assert error.model_error == pytest.approx(own) and error.model_error <= error.last_week_error


def test_later_rides_do_not_change_a_forecast(spark, odd, tmp_path):
    rides = q.merged(spark, odd)
    day = dt.date(2019, 11, 10)
    kept = rides.where((F.to_date("start_time") < day) | (F.col("trip_id") % 2 == 0))
    more = kept.unionByName(rides.where(F.to_date("start_time") >= day).limit(50).withColumn("trip_id", -F.col("trip_id")))
    known = lambda df, name: {(r.station_id, r.date): r.predicted_rides for r in forecast.forecasts(df, str(tmp_path / name)).where(F.col("date") <= day).collect()}
    assert known(more, "a") == pytest.approx(known(rides, "b"), abs=1e-9)


def test_forecast_without_history(spark, tmp_path):
    at = lambda day: dt.datetime(2019, 9, day, 9)
    rows = [(k, 1, at(28 + k % 3), 5, 6) for k in range(9)] + [(99, 1, dt.datetime(2019, 11, 1), 8, 9)]
    out = forecast.forecasts(_rides(spark, rows), str(tmp_path)).orderBy("date").collect()
    assert len(out) == 92 and {r.station_id for r in out} == {5} and out[0].predicted_rides == 3
    assert forecast.forecasts(_rides(spark, []), str(tmp_path)).count() == 0
