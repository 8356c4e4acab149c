"""Weekly incidence and the effect of vaccination, from the latest report of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import lenient_int
from quarry.plans.epidemic.queries import KEY, deaths, detail, vaccinations


def latest_report() -> Column:
    """The report delivered last; of reports delivered at once, the one with the highest counts."""
    return F.max(F.struct("loaded_at", "new_cases", "new_deaths", "population"))


def _above_zero(c: Column) -> Column:
    return F.when(c > 0, c.cast("double"))


def weekly(reports: DataFrame) -> DataFrame:
    """Weekly sums per country, from Monday to Sunday, and growth over the calendar week before.

    Both ratios are NULL where a part is missing, also where the week before has no report.
    """
    days = detail(reports).groupBy(*KEY).agg(latest_report().alias("report"))
    weeks = days.groupBy("location", F.to_date(F.date_trunc("week", "date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("reported_days"), F.sum("report.new_cases").alias("new_cases"),
        F.sum("report.new_deaths").alias("new_deaths"), F.max_by("report.population", "date").alias("population"))
    before = F.lag(F.struct("week_start", "new_cases")).over(Window.partitionBy("location").orderBy("week_start"))
    last = F.when(F.date_add("before.week_start", 7) == F.col("week_start"), F.col("before.new_cases"))
    cases = F.col("new_cases").cast("double")
    return weeks.withColumn("before", before).select(
        "location", "week_start", "reported_days", "new_cases", "new_deaths",
        (cases / _above_zero(F.col("population")) * 100000).alias("cases_per_100k"), (cases / _above_zero(last) - 1).alias("case_growth"))


def by_coverage(reports: DataFrame, doses: DataFrame) -> DataFrame:
    """Death rate of reported cases per tenth of the population vaccinated at the time.

    The vaccinated are the highest count dated on or before a report. Reports and counts are first
    brought to one row per location and day and then run through together, so no report meets more
    than one row of counts and a location costs its days, not its deliveries.
    """
    counts = doses.select(*KEY, lenient_int("people_vaccinated").alias("people"))
    days = detail(reports).unionByName(counts, allowMissingColumns=True).groupBy(*KEY).agg(
        F.max(F.when(F.col("loaded_at").isNotNull(), F.struct("loaded_at", "new_cases", "new_deaths", "population"))).alias("report"),
        F.max("people").alias("people"))
    so_far = F.max("people").over(Window.partitionBy("location").orderBy("date"))
    known = days.withColumn("vaccinated", F.greatest(so_far, F.lit(0))).where("report.population > 0").select("vaccinated", "report.*")
    share = F.least("vaccinated", "population").cast("decimal(38,0)") * 10 / F.col("population")
    return known.groupBy((F.floor(share) * 10).cast("int").alias("coverage_band")).agg(
        F.count(F.lit(1)).alias("location_days"), F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
    ).withColumn("death_rate", F.col("new_deaths") / _above_zero(F.col("new_cases")) * 100)


def weekly_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases and deaths per country and week, per 100,000 people, and their growth."""
    return weekly(deaths(spark, base_dir))


def deaths_by_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How deadly reported cases were at rising vaccination coverage, over all countries."""
    return by_coverage(deaths(spark, base_dir), vaccinations(spark, base_dir))
