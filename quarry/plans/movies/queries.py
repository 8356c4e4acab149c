"""Film jobs over ``films`` (one row per film as listed, no key, whole-row copies possible).

Cleaning unifies the unrated spelling in every text column, drops films with any missing
value and truncates counts and money to whole numbers; reports read the cleaned films.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import parse_release, truncate_int
from quarry.operators.aggregates import exact_mean, top_k_per_group
from quarry.operators.cleaning import coerce_integers, drop_missing, replace_everywhere
from quarry.operators.profiling import column_domains as domains_of
from quarry.operators.profiling import duplicate_row_count, null_counts as null_counts_of, numeric_profile
from quarry.session import job_dir
from quarry.sources import read_table, write_snapshot

NUMERIC = ("year", "score", "votes", "budget", "gross", "runtime")
WHOLE_NUMBERS = ("votes", "budget", "gross", "runtime")
TEXT = ("name", "rating", "genre", "released", "director", "writer", "star", "country", "company")
UNRATED = ("Not Rated", "Unrated")


def films(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "films")


def clean_films(raw: DataFrame) -> DataFrame:
    """'Not Rated' -> 'Unrated' in every text column, drop rows with any NULL or NaN, and
    truncate votes, budget, gross and runtime to whole numbers. Copies stay."""
    df = drop_missing(replace_everywhere(raw, *UNRATED))
    return coerce_integers(df, WHOLE_NUMBERS).select(*raw.columns)


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_films(films(spark, base_dir))


# ---------------------------------------------------------------- profiling


def preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows as delivered, to eyeball the raw layout."""
    return films(spark, base_dir).limit(n)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in double columns) per raw film column."""
    return null_counts_of(films(spark, base_dir))


def column_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct value of each text column with its frequency, NULL included."""
    return domains_of(films(spark, base_dir), TEXT, "films")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range, mean and distinct count of each numeric column, raw and after cleaning."""
    raw = films(spark, base_dir)
    return numeric_profile(raw, NUMERIC, "raw").unionByName(numeric_profile(clean_films(raw), NUMERIC, "clean"))


def release_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release text read into a date and a country, flagging years that differ from ``year``."""
    date, country = parse_release("released")
    df = films(spark, base_dir).select("name", "year", "released", date.alias("release_date"),
                                       country.alias("release_country"))
    return df.withColumn("year_mismatch", F.year("release_date").cast("bigint") != F.col("year"))


# ---------------------------------------------------------------- cleaning and copies


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the film list, store NULL counts before and after the drop, and store the result."""
    raw = films(spark, base_dir)
    home = job_dir(spark, "movies_clean", base_dir)
    out = clean_films(raw)
    before = null_counts_of(replace_everywhere(raw, *UNRATED)).withColumn("stage", F.lit("before"))
    after = null_counts_of(out).withColumn("stage", F.lit("after"))
    write_snapshot(before.unionByName(after), f"{home}/null_counts")
    return spark.read.parquet(write_snapshot(out, f"{home}/films"))


def dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw films (all fifteen columns equal, NULL and NaN equal to themselves), stored."""
    out = films(spark, base_dir).distinct()
    return spark.read.parquet(write_snapshot(out, f"{job_dir(spark, 'movies_dedupe', base_dir)}/films"))


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned films, distinct cleaned films and the number of whole-row copies."""
    return duplicate_row_count(cleaned(spark, base_dir)).select(
        F.col("rows").alias("films"), F.col("distinct_rows").alias("distinct_films"), "duplicate_rows"
    )


# ---------------------------------------------------------------- statistics


# ---------------------------------------------------------------- rankings


def top_companies(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` companies with the highest mean gross, ranked on the exact mean."""
    means = cleaned(spark, base_dir).groupBy("company").agg(exact_mean("gross").alias("__mean"))
    best = means.orderBy(F.col("__mean").desc(), F.col("company").asc()).limit(k)
    w = Window.orderBy(F.col("__mean").desc(), F.col("company").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "company",
                       truncate_int("__mean").alias("mean_gross"))


def genre_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every genre ranked by mean gross; the ranking runs over one row per genre."""
    means = cleaned(spark, base_dir).groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"), exact_mean("gross").alias("__mean")
    )
    w = Window.orderBy(F.col("__mean").desc(), F.col("genre").asc())
    return means.select(F.row_number().over(w).cast("int").alias("rank"), "genre", "films",
                        truncate_int("__mean").alias("mean_gross")).orderBy("rank")


def genre_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films, total and mean gross per genre and release year (trend charts)."""
    out = cleaned(spark, base_dir).groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("films"), F.sum("gross").alias("total_gross")
    )
    return out.withColumn("mean_gross", F.col("total_gross") / F.col("films").cast("double")).orderBy("genre", "year")


def top_films_per_company(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-grossing distinct films of every company."""
    df = cleaned(spark, base_dir).distinct()
    ranked = top_k_per_group(df, ["company"], [F.col("gross").desc(), F.col("name").asc(), F.col("year").asc()], k)
    return ranked.select("company", F.col("rank").cast("int"), "name", "year", "gross")


# ---------------------------------------------------------------- gross model

#: Columns to learn from; which set is used is decided on the training years alone.
MODEL_COLUMNS = (("budget",), ("budget", "score", "votes"), ("budget", "score", "votes", "runtime", "year", "genre"))
LAST_TRAINING_YEAR = 2015
