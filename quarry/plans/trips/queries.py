"""Ride jobs over ``bike_trips`` (first, third and fourth quarters) and ``bike_trips_q2``
(second quarter, other headers).

merge -> audit -> clean (rename rider types, drop incomplete rides, drop impossible birth
years, recompute duration, keep positive durations) -> features -> reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import (
    DAY_PARTS, SEASONS, WEEKDAYS, age_in, calendar_date, clock_text, day_text, grouped_number,
    level_rank, month_text, same_flag, season, seconds_between, time_of_day, time_of_week, weekday_name,
)
from quarry.operators.aggregates import all_modes, share_where, summary_with_modes, shares_within, slice_rows, top_k_per_group
from quarry.operators.cleaning import any_missing, insert_after, recode
from quarry.operators.profiling import compare_schemas
from quarry.operators.sets import union_all
from quarry.session import job_dir
from quarry.sources import read_table, write_snapshot
from quarry.sources.schemas import SCHEMAS
from quarry.sources.sinks import latest_version
from quarry.sources.tables import table_path

# The twelve merged ride columns, and the second-quarter headers that map to them in order.
RIDE_COLUMNS = (
    "trip_id", "start_time", "end_time", "bikeid", "tripduration", "from_station_id",
    "from_station_name", "to_station_id", "to_station_name", "usertype", "gender", "birthyear",
)
Q2_HEADERS = (
    "rental_id", "local_start_time", "local_end_time", "rental_bike_id", "duration_in_seconds_uncapped",
    "rental_start_station_id", "rental_start_station_name", "rental_end_station_id",
    "rental_end_station_name", "user_type", "member_gender", "member_birthday_year",
)
MERGED_TYPES = {
    "trip_id": "bigint", "start_time": "timestamp_ntz", "end_time": "timestamp_ntz", "bikeid": "bigint",
    "tripduration": "double", "from_station_id": "bigint", "from_station_name": "string",
    "to_station_id": "bigint", "to_station_name": "string", "usertype": "string", "gender": "string",
    "birthyear": "int",
}
USER_TYPES = {"Subscriber": "Member", "Customer": "Casual"}
MIN_BIRTH_YEAR = 1910
AGE_YEAR = 2019
SOURCES = ("bike_trips", "bike_trips_q2")


# ---------------------------------------------------------------- merge


def to_ride_layout(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Map one file layout onto the twelve typed ride columns."""
    renamed = df.select(*[F.col(h).alias(c) for h, c in zip(headers, RIDE_COLUMNS)])
    return renamed.withColumns({
        "tripduration": grouped_number("tripduration"),
        "birthyear": F.col("birthyear").try_cast("int"),
    }).select(*[F.col(c).cast(MERGED_TYPES[c]).alias(c) for c in RIDE_COLUMNS])


def layouts(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    q134 = to_ride_layout(read_table(spark, base_dir, "bike_trips"), RIDE_COLUMNS)
    q2 = to_ride_layout(read_table(spark, base_dir, "bike_trips_q2"), Q2_HEADERS)
    return [q134, q2]


def check_stored_layout(spark: SparkSession, base_dir: str, name: str) -> None:
    """Refuse a table whose stored columns do not fit its ride layout. Read with the declared
    schema, a renamed column would only turn up as missing values."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(base_dir, name)).schema.fields}
    wrong = [f.name for f in SCHEMAS[name].fields if not _fits(stored.get(f.name), f.dataType)]
    if wrong:
        raise ValueError(f"{name} does not have the ride layout: missing or of another type: {', '.join(wrong)}")


def _fits(stored: T.DataType | None, declared: T.DataType) -> bool:
    return stored == declared or any(
        isinstance(stored, kind) and isinstance(declared, kind) for kind in (T.NumericType, (T.TimestampType, T.TimestampNTZType)))


def merged(spark: SparkSession, base_dir: str) -> DataFrame:
    for name in SOURCES:
        check_stored_layout(spark, base_dir, name)
    return union_all(layouts(spark, base_dir))


def merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stack both layouts into one typed ride table and store it."""
    path = write_snapshot(merged(spark, base_dir), f"{job_dir(spark, 'trips_merge', base_dir)}/rides")
    return spark.read.parquet(path)


def schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the twelve ride columns each layout provides, under what header and stored type."""
    stored = {
        "bike_trips": (spark.read.parquet(table_path(base_dir, "bike_trips")).schema, RIDE_COLUMNS),
        "bike_trips_q2": (spark.read.parquet(table_path(base_dir, "bike_trips_q2")).schema, Q2_HEADERS),
    }
    return compare_schemas(spark, stored, RIDE_COLUMNS)


# ---------------------------------------------------------------- audit and cleaning


def complete(df: DataFrame) -> Column:
    return ~any_missing(df, RIDE_COLUMNS)


def audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the problems cleaning checks for, over the merged rides.

    Rows are first counted per trip_id (partial aggregation before the shuffle), so the
    distinct-id count needs no second copy of the rows; the totals are sums of those counts.
    """
    df = merged(spark, base_dir)
    ok = complete(df)
    born_ok = ok & (F.col("birthyear") >= MIN_BIRTH_YEAR)
    seconds = seconds_between("start_time", "end_time")
    per_id = df.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("complete"),
        F.count_if(ok & (F.col("birthyear") < MIN_BIRTH_YEAR)).alias("early"),
        F.count_if(born_ok).alias("checked"),
        F.count_if(born_ok & (F.col("tripduration") == seconds.cast("double"))).alias("matching"),
    )
    return per_id.agg(
        _total("rows").alias("raw_rides"),
        (_total("rows") - F.count("trip_id")).alias("repeated_ids"),
        _total("complete").alias("complete_rides"),
        _total("early").alias("births_before_1910"),
        _total("checked").alias("checked_rides"),
        _total("matching").alias("matching_durations"),
    )


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def failed_rule(df: DataFrame) -> Column:
    """The first cleaning rule a ride fails, or NULL when it passes them all."""
    return (
        F.when(~complete(df), F.lit("missing value"))
        .when(F.col("birthyear") < MIN_BIRTH_YEAR, F.lit("birth year before 1910"))
        .when(seconds_between("start_time", "end_time") <= 0, F.lit("duration not positive"))
    )


def clean_rides(rides: DataFrame) -> DataFrame:
    """Rename rider types, drop incomplete rides and impossible birth years, replace the stored
    duration by the recomputed one and keep positive durations. Row-local, so it streams."""
    df = rides.where(failed_rule(rides).isNull())
    df = recode(df, "usertype", USER_TYPES)
    df = insert_after(df, "end_time", "trip_duration", seconds_between("start_time", "end_time"))
    return df.drop("tripduration")


def duration_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, quartiles, mean and max of recomputed durations before non-positive rides go."""
    df = merged(spark, base_dir)
    df = df.where(complete(df) & (F.col("birthyear") >= MIN_BIRTH_YEAR))
    d = seconds_between("start_time", "end_time").cast("double")
    q = F.percentile(d, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.agg(F.min(d).alias("min_seconds"), q.alias("q"), F.avg(d).alias("mean_seconds"),
                  F.max(d).alias("max_seconds")).select(
        "min_seconds", F.col("q")[0].alias("q1_seconds"), F.col("q")[1].alias("median_seconds"),
        "mean_seconds", F.col("q")[2].alias("q3_seconds"), "max_seconds",
    )


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_rides(merged(spark, base_dir))


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the merged rides and store the table every rider comparison reads. What cleaning had
    to deal with (repeated ids, early births, matching durations) is counted and stored beside it."""
    home = job_dir(spark, "trips_clean", base_dir)
    write_snapshot(audit(spark, base_dir), f"{home}/counts")
    path = write_snapshot(cleaned(spark, base_dir), f"{home}/rides")
    return spark.read.parquet(path)


def quarantined(rides: DataFrame) -> DataFrame:
    reason = failed_rule(rides)
    return rides.select("trip_id", "start_time", "end_time", "usertype", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ride cleaning removes, with the first rule it fails, stored for inspection."""
    path = write_snapshot(quarantined(merged(spark, base_dir)), f"{job_dir(spark, 'trips_quarantine', base_dir)}/rides")
    return spark.read.parquet(path)


def domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct gender and usertype on all merged rides, and birthyear on complete rides."""
    df = merged(spark, base_dir)
    pairs = F.array(
        F.struct(F.lit("gender").alias("column_name"), F.col("gender").alias("value"), F.lit(True).alias("use")),
        F.struct(F.lit("usertype").alias("column_name"), F.col("usertype").alias("value"), F.lit(True).alias("use")),
        F.struct(F.lit("birthyear").alias("column_name"), F.col("birthyear").cast("string").alias("value"),
                 complete(df).alias("use")),
    )
    return (
        df.select(F.inline(pairs)).where(F.col("use"))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rides"))
    )


# ---------------------------------------------------------------- features


def add_features(clean_df: DataFrame) -> DataFrame:
    """Calendar, age, season, round-trip and time-of-day features of every ride."""
    df = clean_df.withColumns({
        "date": calendar_date("start_time"),
        "age": age_in(AGE_YEAR, "birthyear"),
        "round_trip": same_flag("from_station_id", "to_station_id"),
        "time": clock_text("start_time"),
    })
    df = df.withColumns({
        "month": month_text("date"), "day": day_text("date"), "day_of_week": weekday_name("date"),
        "time_of_day": time_of_day("time"),
    })
    df = df.withColumns({"season": season("month"), "time_of_week": time_of_week("day_of_week")})
    order = list(clean_df.columns) + ["date", "month", "day", "day_of_week", "age", "season", "round_trip",
                                      "time", "time_of_day", "time_of_week"]
    return df.select(*order)


def featured(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_features(cleaned(spark, base_dir))


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the ride features and store the featured table."""
    path = write_snapshot(featured(spark, base_dir), f"{job_dir(spark, 'trips_features', base_dir)}/rides")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- rider comparisons


def segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members against casual riders: counts, mean and median ride length and age, and the
    most common day, age, month, season and time of riding (ties to the lowest value).

    Measures and modes come from one scan of the featured rides.
    """
    out = summary_with_modes(
        featured(spark, base_dir), ["usertype"],
        {
            "number_of_rides": (F.count, None),
            "average_ride_length": (F.avg, "trip_duration"),
            "median_ride_length": (F.median, "trip_duration"),
            "average_age": (F.avg, "age"),
            "median_age": (F.median, "age"),
        },
        ["day_of_week", "age", "month", "season", "time_of_day", "time_of_week"],
    )
    return out.select(
        "usertype", "number_of_rides", "average_ride_length", F.col("median_ride_length").cast("double"),
        F.col("day_of_week").alias("most_popular_day"), "average_age",
        F.col("median_age").cast("double"), F.col("age").cast("int").alias("mode_age"),
        F.col("month").alias("most_popular_month"), F.col("season").alias("most_popular_season"),
        F.col("time_of_day").alias("most_popular_time_of_day"),
        F.col("time_of_week").alias("most_popular_time_of_week"),
    )


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rider type and weekday: rides, mean ride length and the most common month, season
    and time of day, from one scan of the featured rides."""
    out = summary_with_modes(
        featured(spark, base_dir), ["usertype", "day_of_week"],
        {"number_of_rides": (F.count, None), "average_ride_length": (F.avg, "trip_duration")},
        ["month", "season", "time_of_day"],
    )
    return out.select(
        "usertype", "day_of_week", day_number_of("day_of_week").alias("day_number"), "number_of_rides",
        "average_ride_length", F.col("month").alias("most_popular_month"),
        F.col("season").alias("most_popular_season"), F.col("time_of_day").alias("most_popular_time_of_day"),
    ).orderBy("usertype", "day_number")


def day_number_of(day_name) -> Column:
    """Sunday 1 through Saturday 7, from the day name."""
    return level_rank(day_name, WEEKDAYS)


def gender_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fractions of each rider type's rides by male and by female riders."""
    return featured(spark, base_dir).groupBy("usertype").agg(
        share_where(F.col("gender") == F.lit("Male")).alias("percent_male_trips"),
        share_where(F.col("gender") == F.lit("Female")).alias("percent_female_trips"),
    )


def round_trip_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraction of each rider type's rides that end at their start station."""
    return featured(spark, base_dir).groupBy("usertype").agg(
        F.try_divide(F.sum("round_trip").cast("double"), F.count(F.lit(1)).cast("double")).alias("percent_round_trips")
    )


def _by_weekday(df: DataFrame, *aggs: Column) -> DataFrame:
    return df.groupBy("usertype", "day_of_week").agg(*aggs).withColumn(
        "day_number", day_number_of("day_of_week")
    )


def minutes_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ride length in seconds and minutes per rider type and weekday (clustered columns)."""
    out = _by_weekday(featured(spark, base_dir), F.avg("trip_duration").alias("average_ride_length"))
    return out.select("usertype", "day_of_week", "day_number", "average_ride_length",
                      (F.col("average_ride_length") / F.lit(60.0)).alias("avg_ride_length_mins"))


def rides_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides per rider type and weekday, also in thousands (clustered columns)."""
    out = _by_weekday(featured(spark, base_dir), F.count(F.lit(1)).alias("number_of_rides"))
    return out.select("usertype", "day_of_week", "day_number", "number_of_rides",
                      (F.col("number_of_rides") / F.lit(1000.0)).alias("rides_thousands"))


def gender_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender mix of each rider type as counts and shares summing to 1 (filled stacked bar)."""
    counts = featured(spark, base_dir).groupBy("usertype", "gender").agg(F.count(F.lit(1)).alias("rides"))
    return shares_within(counts, ["usertype"], "rides", "share")


def season_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, mean and exact median ride length per rider type and season."""
    out = featured(spark, base_dir).groupBy("usertype", "season").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("trip_duration").alias("mean_duration"),
        F.median("trip_duration").cast("double").alias("median_duration"),
    )
    return out.orderBy("usertype", level_rank("season", SEASONS))


def time_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each rider type's rides in each part of the day and week, with mean length."""
    counts = featured(spark, base_dir).groupBy("usertype", "time_of_week", "time_of_day").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("trip_duration").alias("mean_duration"),
    )
    out = shares_within(counts, ["usertype"], "rides", "share")
    return out.select("usertype", "time_of_week", "time_of_day", "rides", "share", "mean_duration").orderBy(
        "usertype", "time_of_week", level_rank("time_of_day", DAY_PARTS)
    )


def age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides by rider age per rider type, with each age's share of the type (age histogram)."""
    counts = featured(spark, base_dir).groupBy("usertype", "age").agg(F.count(F.lit(1)).alias("rides"))
    return shares_within(counts, ["usertype"], "rides", "share").orderBy("usertype", "age")


def daily_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, total and mean ride seconds per day and rider type (time series)."""
    df = cleaned(spark, base_dir).withColumn("date", calendar_date("start_time"))
    out = df.groupBy("date", "usertype").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("trip_duration").alias("total_seconds"),
    )
    return out.withColumn("mean_duration", F.col("total_seconds") / F.col("rides").cast("double")).orderBy(
        "date", "usertype"
    )


def route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides and mean length per (rider type, start station, end station)."""
    out = cleaned(spark, base_dir).groupBy("usertype", "from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("trip_duration").alias("mean_seconds"),
    )
    return out.select("usertype", "from_station_id", "to_station_id",
                      (F.col("from_station_id") == F.col("to_station_id")).alias("round_trip"),
                      "rides", "mean_seconds")


def station_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides started and ended per station and the net inflow.

    Each ride is emitted once for each end and counted with partial aggregation, so both
    ends are combined in one shuffle and no join is needed.
    """
    df = cleaned(spark, base_dir)
    ends = F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.lit(1).alias("s"), F.lit(0).alias("e"),
                 (F.col("from_station_id") == F.col("to_station_id")).cast("int").alias("r")),
        F.struct(F.col("to_station_id").alias("station_id"), F.lit(0).alias("s"), F.lit(1).alias("e"),
                 F.lit(0).alias("r")),
    )
    out = df.select(F.inline(ends)).groupBy("station_id").agg(
        F.sum("s").cast("bigint").alias("starts"), F.sum("e").cast("bigint").alias("ends"),
        F.sum("r").cast("bigint").alias("round_trips"),
    )
    return out.withColumn("net_inflow", F.col("ends") - F.col("starts"))


def top_stations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest start stations of each rider type (ties to the lower station id)."""
    counts = cleaned(spark, base_dir).groupBy("usertype", "from_station_id").agg(F.count(F.lit(1)).alias("rides"))
    ranked = top_k_per_group(counts, ["usertype"], [F.col("rides").desc(), F.col("from_station_id").asc()], k)
    return ranked.select("usertype", F.col("rank").cast("int"), "from_station_id", "rides")


def station_peak_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekday and part of the day with most casual rides from each station, ties included."""
    casual = featured(spark, base_dir).where(F.col("usertype") == "Casual")
    return all_modes(casual, ["from_station_id"], ["day_of_week", "time_of_day"], "casual_rides")


ALL_MONTHS = tuple(f"{m:02d}" for m in range(1, 13))


def segment_slice(spark: SparkSession, base_dir: str, months: Sequence[str] = ALL_MONTHS,
                  min_seconds: int = 60, max_seconds: int = 86400) -> DataFrame:
    """The rider-type comparison recomputed for chosen months and a ride-length range."""
    df = slice_rows(featured(spark, base_dir), {"month": months}, {"trip_duration": (min_seconds, max_seconds)})
    return df.groupBy("usertype").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("trip_duration").alias("average_ride_length"),
        F.avg("age").alias("average_age"), F.avg("round_trip").alias("percent_round_trips"),
    )


def distinct_bikes_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rides and approximate distinct bikes per start station and month (HyperLogLog++)."""
    df = merged(spark, base_dir).withColumn("month", month_text("start_time"))
    out = df.groupBy("from_station_id", "month").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("bikeid").alias("__present"),
        F.approx_count_distinct("bikeid", 0.01).alias("__approx"),
    )
    return out.select("from_station_id", "month", "rides",
                      F.least(F.col("__approx"), F.col("__present")).cast("bigint").alias("approx_bikes"))


# ---------------------------------------------------------------- file-at-a-time loading

LAYOUT_HEADERS = {"bike_trips": RIDE_COLUMNS, "bike_trips_q2": Q2_HEADERS}


def quarter_append(spark: SparkSession, base_dir: str, order: Sequence[str] = SOURCES) -> DataFrame:
    """Load delivered ride files one at a time into a stored ride table, each exactly once.

    A file's rows are written to a fresh folder, then a manifest entry naming that folder is
    committed; the manifest entry is the commit point. A file with an entry is never loaded
    again, a stop before the entry leaves an orphan folder that no reader sees, and the
    stored table is the union of the folders the manifest names.
    """
    home = job_dir(spark, "trips_quarter_append", base_dir)
    for source in order:
        manifest = f"{home}/manifest/{source}"
        if latest_version(spark, manifest) is not None:
            continue
        check_stored_layout(spark, base_dir, source)
        rows = to_ride_layout(read_table(spark, base_dir, source), LAYOUT_HEADERS[source])
        path = write_snapshot(rows, f"{home}/rides/{source}")
        entry = spark.createDataFrame([(source, path)], "source string, path string")
        write_snapshot(entry.coalesce(1), manifest)
    return loaded_rides(spark, base_dir)


def loaded_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored ride table of ``quarter_append``: every committed file's rows."""
    home = job_dir(spark, "trips_quarter_append", base_dir)
    frames = []
    for source in LAYOUT_HEADERS:
        manifest = latest_version(spark, f"{home}/manifest/{source}")
        if manifest is not None:
            path = spark.read.parquet(manifest).first()["path"]
            frames.append(spark.read.parquet(path))
    if not frames:
        return spark.createDataFrame([], ", ".join(f"{c} {MERGED_TYPES[c]}" for c in RIDE_COLUMNS))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out.select(*RIDE_COLUMNS)


# ---------------------------------------------------------------- member model

MODEL_NUMERIC = ("log_duration", "age", "round_trip")
MODEL_CATEGORICAL = ("day_of_week", "time_of_day", "time_of_week", "gender", "month", "from_station")
TEST_START = "2019-10-01 00:00:00"
