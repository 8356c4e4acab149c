"""Streaming epidemic jobs: current peaks and running vaccination totals as reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import is_present, lenient_int
from quarry.session import job_dir
from quarry.sources import read_snapshot
from quarry.streaming.common import event_time, run_until_caught_up, table_stream, upsert_into


def peak_deaths_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep each country's highest death count and latest report date current.

    A streaming max per location (update mode) is upserted into a versioned table after
    every micro-batch. Maxima only grow, so late and repeated reports are harmless, and a
    replayed batch rewrites the same values.
    """
    home = job_dir(spark, "epidemic_peak_deaths_stream", base_dir)
    peaks = (
        table_stream(spark, base_dir, "epi_deaths")
        .where(is_present("continent"))
        .groupBy("location")
        .agg(F.max("total_deaths").alias("HighestDeathCount"), F.max("date").alias("last_report"))
    )
    writer = peaks.writeStream.outputMode("update").foreachBatch(upsert_into(f"{home}/peaks", ["location"]))
    run_until_caught_up(writer, f"{home}/checkpoint")
    return read_snapshot(spark, f"{home}/peaks").select("location", "HighestDeathCount", "last_report")


def _running_totals(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Recompute ``to_date`` for the locations a batch touched; keep other rows as stored."""
    touched = batch.select("location").distinct()
    affected = rows.join(touched, "location", "left_semi").select("location", "date", "vaccinations")
    w = Window.partitionBy("location").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    redone = affected.withColumn("to_date", F.sum("vaccinations").over(w))
    if "to_date" not in rows.columns:
        return redone
    kept = rows.join(touched, "location", "left_anti").select("location", "date", "vaccinations", "to_date")
    return kept.unionByName(redone)


def vaccination_stream(spark: SparkSession, base_dir: str, late_delivery: str | None = None) -> DataFrame:
    """Keep per-location running vaccination totals current as daily reports stream in.

    Exact repeated rows are dropped by a streaming deduplication that remembers every row, so
    deliveries count in whatever order their files arrive. Where they are known to arrive in
    order, ``late_delivery`` (such as ``"7 days"``) bounds that memory; anything later is lost.
    Per-day sums are a streaming aggregation in update mode; each batch rewrites the running totals of only the locations it touched, so a late row updates its
    day and every later day of its location.
    """
    home = job_dir(spark, "epidemic_vaccination_stream", base_dir, late_delivery or "")
    rows = table_stream(spark, base_dir, "epi_vaccinations")
    if late_delivery:
        rows = rows.withColumn("__delivered", event_time("loaded_at")).withWatermark("__delivered", late_delivery)
    per_day = (
        rows.dropDuplicates(rows.columns)
        .groupBy("location", "date")
        .agg(F.sum(lenient_int("new_vaccinations")).alias("vaccinations"))
    )
    sink = upsert_into(f"{home}/totals", ["location", "date"], rebuild=_running_totals)
    run_until_caught_up(per_day.writeStream.outputMode("update").foreachBatch(sink), f"{home}/checkpoint")
    return read_snapshot(spark, f"{home}/totals").select("location", "date", "vaccinations", "to_date")
