"""Epidemic jobs over ``epi_deaths`` and ``epi_vaccinations``.

Detail rows have a non-empty continent, roll-up rows have exactly ``''``, and a NULL continent
is neither. Rows are taken as delivered unless a job says it collapses repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import is_blank, is_present, lenient_int, percent
from quarry.operators.aggregates import ratio_of_sums, running_sum, running_total
from quarry.operators.cleaning import latest_per_key
from quarry.session import job_dir
from quarry.sources import create_view, drop_view, read_snapshot, read_table, write_snapshot

KEY = ["location", "date"]
VIEW_NAME = "RollingPopulationVaccinated"


def deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "epi_deaths")


def vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "epi_vaccinations")


def detail(df: DataFrame) -> DataFrame:
    return df.where(is_present("continent"))


def rollup(df: DataFrame) -> DataFrame:
    return df.where(is_blank("continent"))


# ---------------------------------------------------------------- listings and rates


def deaths_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every death report, ordered by location then date."""
    return deaths(spark, base_dir).orderBy("location", "date")


def vaccinations_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vaccination report as delivered (counts stay text), ordered by location then date."""
    return vaccinations(spark, base_dir).orderBy("location", "date")


def rollup_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations whose rows are roll-ups (continent exactly ``''``)."""
    return rollup(deaths(spark, base_dir)).select("location").distinct()


def detail_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core case, death and population columns of country rows, by location and date."""
    return (
        detail(deaths(spark, base_dir))
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
        .orderBy("location", "date")
    )


def death_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of cumulative cases that ended in death, per country row, as a percentage."""
    return (
        detail(deaths(spark, base_dir))
        .select(
            "location", "date", "population", "total_cases", "total_deaths",
            percent("total_deaths", "total_cases").alias("death_rate"),
        )
        .orderBy("location", "date")
    )


def case_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative cases as a percentage of population, per country row."""
    return (
        detail(deaths(spark, base_dir))
        .select("location", "date", "population", "total_cases",
                percent("total_cases", "population").alias("case_rate"))
        .orderBy("location", "date")
    )


# ---------------------------------------------------------------- peaks and totals


def peak_infection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest case count and highest share of population infected per (location, population)."""
    return (
        detail(deaths(spark, base_dir))
        .groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("HighestInfectionCount"),
            F.max(percent("total_cases", "population")).alias("HighestInfectionRate"),
        )
        .orderBy(F.col("HighestInfectionRate").desc_nulls_last(), F.col("location").asc())
    )


def _peak_deaths(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("location")
        .agg(F.max("total_deaths").alias("HighestDeathCount"))
        .orderBy(F.col("HighestDeathCount").desc_nulls_last(), F.col("location").asc())
    )


def peak_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries ranked by their highest reported cumulative death count."""
    return _peak_deaths(detail(deaths(spark, base_dir)))


def rollup_peak_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll-up locations ranked by their highest reported cumulative death count."""
    return _peak_deaths(rollup(deaths(spark, base_dir)))


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global new cases and deaths per day over country rows, and the pooled death rate."""
    return (
        detail(deaths(spark, base_dir))
        .groupBy("date")
        .agg(
            F.sum("new_cases").alias("TotalNewCases"),
            F.sum("new_deaths").alias("TotalNewDeaths"),
            ratio_of_sums("new_deaths", "new_cases", 100.0).alias("NewGlobalDeathRate"),
        )
        .orderBy("date")
    )


def continent_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per continent: locations, summed new cases and deaths, and vaccinations of its locations.

    Country rows are first summed per (continent, location); that small table gives the
    location count, the case and death totals, and the locations to which each location's
    vaccination total (itself summed once per location) is attached.
    """
    per_location = detail(deaths(spark, base_dir)).groupBy("continent", "location").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
    )
    vacc_per_location = (
        vaccinations(spark, base_dir)
        .groupBy("location")
        .agg(F.sum(lenient_int("new_vaccinations")).alias("vaccinations"))
    )
    return (
        per_location.join(vacc_per_location, "location", "left")
        .groupBy("continent")
        .agg(
            F.count("location").alias("locations"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.sum("vaccinations").alias("vaccinations"),
        )
    )


# ---------------------------------------------------------------- running vaccinations


def vaccination_pairs(d: DataFrame, v: DataFrame) -> DataFrame:
    """Each country death row with each vaccination row of the same location and date,
    plus the running people-vaccinated total and its share of population.

    All pairs of one date share a total (a RANGE frame), named once and reused for the
    percentage. The total is summed per (location, date) on the join's own partitioning and
    accumulated over those day rows, so the pairs are shuffled once, for the join, however
    many rows one location holds.
    """
    pairs = detail(d).select("continent", "location", "date", "population").join(
        v.select("location", "date", "new_vaccinations"), KEY
    )
    rolling = running_total(pairs, lenient_int("new_vaccinations"), ["location"], "date", "RollingPeopleVaccinated")
    return rolling.select(
        "continent", "location", "date", "population", "new_vaccinations", "RollingPeopleVaccinated",
    ).withColumn("RollingPercentVaccinated", percent("RollingPeopleVaccinated", "population"))


def vaccination_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running vaccinations per country beside population and the running share vaccinated."""
    return vaccination_pairs(deaths(spark, base_dir), vaccinations(spark, base_dir)).orderBy("location", "date")


def vaccination_cte(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running vaccination rows under capitalised names, as a named intermediate result."""
    named = vaccination_pairs(deaths(spark, base_dir), vaccinations(spark, base_dir))
    return named.toDF(
        "Continent", "Location", "Date", "Population", "New_Vaccinations",
        "RollingPeopleVaccinated", "RollingPercentVaccinated",
    )


def vaccination_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the running vaccination rows as the view RollingPopulationVaccinated and read it back."""
    drop_view(spark, VIEW_NAME)
    create_view(vaccination_pairs(deaths(spark, base_dir), vaccinations(spark, base_dir)), VIEW_NAME)
    return spark.table(VIEW_NAME)


# ---------------------------------------------------------------- clean panel and merges


def latest_panel(d: DataFrame, v: DataFrame) -> DataFrame:
    """One row per (location, date): the latest death report beside the latest vaccination count."""
    latest_d = latest_per_key(d, KEY, "loaded_at")
    latest_v = latest_per_key(v.select("location", "date", "new_vaccinations", "loaded_at"), KEY, "loaded_at")
    return latest_d.join(
        latest_v.select(*KEY, lenient_int("new_vaccinations").alias("new_vaccinations")), KEY, "left"
    ).select(*d.columns, "new_vaccinations")


def load_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest both report tables into one clean panel, latest delivery winning, and store it.

    Rows without a location or date cannot be placed on the panel; they are written to a
    quarantine table beside it. Each run writes a new version of the panel and the returned
    DataFrame reads that version, so a rerun over the same input yields the same table.
    """
    d, v = deaths(spark, base_dir), vaccinations(spark, base_dir)
    keyed = F.col("location").isNotNull() & F.col("date").isNotNull()
    home = job_dir(spark, "epidemic_panel", base_dir)
    write_snapshot(d.where(~keyed).unionByName(
        v.where(~keyed).select(*[F.col(c) if c in v.columns else F.lit(None).cast(t).alias(c) for c, t in d.dtypes]),
    ), f"{home}/quarantine")
    path = write_snapshot(latest_panel(d.where(keyed), v.where(keyed)), f"{home}/panel")
    return spark.read.parquet(path)


def totals_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: do reported cumulative cases match the running sum of daily new cases?

    The panel holds one row per (location, date), so the window over a location sorts its
    days, however many raw reports it had.
    """
    panel = latest_per_key(deaths(spark, base_dir), KEY, "loaded_at")
    running = running_sum(F.coalesce(F.col("new_cases"), F.lit(0)), ["location"], "date")
    rows = panel.select("location", "date", "total_cases", running.alias("running_new"))
    checked = F.col("total_cases").isNotNull()
    matched = checked & (F.col("total_cases") == F.col("running_new"))
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(checked).alias("checked_days"),
        F.count_if(matched).alias("matched_days"),
        F.min(F.when(checked & ~matched, F.col("date"))).alias("first_mismatch"),
        F.max(F.when(checked, F.abs(F.col("total_cases") - F.col("running_new")))).alias("max_gap"),
    )


def rollup_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per continent roll-up: do its daily new cases and deaths equal the sums over its countries?

    Each (location, date) keeps its latest delivery. Country rows are summed per (continent,
    date) with partial aggregation, so a continent with most of the rows sends a few partial
    rows per task; the roll-up rows named after a continent are joined to those day sums.
    A day counts as checked when the roll-up reports the measure and at least one country
    row exists that day; the report gives checked and matching days, the largest gap and
    the first mismatching day per measure. Roll-ups that are not continents (World, income
    groups, unions) have no member rule in the data and are left out.
    """
    return rollup_drift(deaths(spark, base_dir))


def rollup_drift(d: DataFrame) -> DataFrame:
    """The report of ``rollup_check`` over any death-report rows."""
    latest = latest_per_key(d, KEY, "loaded_at")
    members = detail(latest).groupBy(F.col("continent").alias("location"), "date").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("new_cases").alias("member_new_cases"),
        F.sum("new_deaths").alias("member_new_deaths"),
    )
    continents = detail(latest).select(F.col("continent").alias("location")).distinct()
    rollups = rollup(latest).join(continents, "location", "left_semi").select(*KEY, "new_cases", "new_deaths")
    days = rollups.join(members, KEY, "left")
    out = [F.count(F.lit(1)).alias("days")]
    for measure in ("new_cases", "new_deaths"):
        mine, theirs = F.col(measure), F.col(f"member_{measure}")
        checked = mine.isNotNull() & F.col("countries").isNotNull()
        matched = checked & (mine == F.coalesce(theirs, F.lit(0)))
        out += [
            F.count_if(checked).alias(f"{measure}_checked_days"),
            F.count_if(matched).alias(f"{measure}_matched_days"),
            F.max(F.when(checked, F.abs(mine - F.coalesce(theirs, F.lit(0))))).alias(f"{measure}_max_gap"),
            F.min(F.when(checked & ~matched, F.col("date"))).alias(f"{measure}_first_mismatch"),
        ]
    return days.groupBy(F.col("location").alias("continent")).agg(*out)


DEFAULT_CUTOFF = dt.datetime(2022, 1, 1)


def merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``stored`` by (location, date): a newer delivery replaces the
    stored row, an equal or older one does not, and new keys are inserted."""
    tagged = stored.withColumn("__src", F.lit(0)).unionByName(batch.withColumn("__src", F.lit(1)))
    w = Window.partitionBy(*KEY).orderBy(F.col("loaded_at").desc(), F.col("__src").asc())
    return tagged.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn", "__src")


def panel_upsert(spark: SparkSession, base_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Keep a stored per-day panel current by merging later death reports into it.

    The initial panel holds the latest report per key delivered before ``cutoff``; reports
    delivered at or after it are merged in as a later batch. Each step writes a new version
    of the stored panel; merging the same batch again changes nothing.
    """
    d = deaths(spark, base_dir)
    home = job_dir(spark, "epidemic_upsert", base_dir, cutoff.isoformat())
    ts = F.lit(cutoff).cast("timestamp_ntz")
    first = latest_per_key(d.where(F.col("loaded_at") < ts), KEY, "loaded_at")
    write_snapshot(first, f"{home}/panel")
    batch = latest_per_key(d.where(F.col("loaded_at") >= ts), KEY, "loaded_at")
    merged = merge_latest(read_snapshot(spark, f"{home}/panel", d.schema), batch)
    return spark.read.parquet(write_snapshot(merged, f"{home}/panel"))
