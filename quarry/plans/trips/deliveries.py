"""Load ride files delivered as CSV text.

Files come in two layouts with different headers. Each file's header says which one it has, in
whatever order its columns stand. Rides and everything that could not be loaded are written in
one pass, so that no delivered row gets lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import grouped_number
from quarry.plans.trips.queries import LAYOUT_HEADERS, MERGED_TYPES, RIDE_COLUMNS
from quarry.sources import read_snapshot, write_snapshot
from quarry.sources.csv_files import DAMAGED, FILE, files_by_header, scan_csv

#: Written instead of a missing value.
MISSING = "NA"

STORED = ", ".join(f"{c} {t}" for c, t in MERGED_TYPES.items()) + ", file string, reason string, record string, fits int"


def layout_of(header: tuple[str, ...]) -> dict[str, str] | None:
    """Ride column -> name in this header, if the header has exactly the columns of a known layout."""
    for names in LAYOUT_HEADERS.values():
        if sorted(names) == sorted(header):
            return dict(zip(RIDE_COLUMNS, names))
    return None


def typed_rides(text: DataFrame, layout: dict[str, str]) -> DataFrame:
    """Delivered text as typed ride columns, with ``reason`` where a row does not fit them.

    Empty fields and ``NA`` are missing values. A stored duration may have grouping commas; one
    that cannot be read is missing, since it is recomputed from the times later on. A birth year
    may have a fraction. Any other text that its column's type cannot hold makes the row unfit,
    as do missing or surplus fields.
    """
    given = {c: F.when(~F.col(f"text.{h}").isin("", MISSING), F.col(f"text.{h}")) for c, h in layout.items()}
    typed = {c: v.try_cast(MERGED_TYPES[c]) for c, v in given.items()}
    typed |= {"tripduration": grouped_number(given["tripduration"]), "birthyear": given["birthyear"].try_cast("double")}
    # Each step reads columns of the one before, so a value is cast once however often it is used.
    rows = text.select(F.struct(*layout.values()).alias("text"), DAMAGED, F.col(FILE).alias("file")).withColumns(typed)
    unfit = [F.when(given[c].isNotNull() & F.col(c).isNull(), F.lit(h)) for c, h in layout.items() if c != "tripduration"]
    rows = rows.withColumn("unfit", F.concat_ws(", ", *unfit)).withColumn("reason", F.when(
        F.col(DAMAGED).isNotNull(), F.lit("wrong number of fields")).when(F.col("unfit") != "", F.concat(F.lit("value does not fit: "), "unfit")))
    return rows.withColumn("birthyear", F.col("birthyear").try_cast("int")).select(
        *RIDE_COLUMNS, "file", "reason", F.when(F.col("reason").isNotNull(), F.coalesce(DAMAGED, F.to_json("text"))).alias("record"),
        F.col("reason").isNull().cast("int").alias("fits"))


def load_ride_files(spark: SparkSession, paths: str | list[str], home: str) -> DataFrame:
    """Load all CSV files under ``paths`` into a new version of the ride table at ``home``.

    Returns the rides, one for each delivered row that fits. The other rows are kept as delivered,
    see ``refused_rows``; a file with another header is refused whole and stands there once.
    Large files are split across tasks. Quoted fields may hold line breaks; a file that has some is
    read by one task. They come back as they are, but for a file whose own lines end in
    ``\\r\\n``: there the reader turns both into ``\\n``.
    """
    parts, refused = [], []
    for (header, end), files in files_by_header(spark, paths).items():
        layout = layout_of(header)
        if layout is None:
            refused += [(file, "unknown header", ",".join(header)) for file in files]
            continue
        text = T.StructType([T.StructField(name, T.StringType()) for name in (*header, DAMAGED)])
        parts.append(typed_rides(scan_csv(spark, files, text, multi_line=True, end=end), layout))
    whole = spark.createDataFrame(refused, "file string, reason string, record string").withColumn("fits", F.lit(0))
    rows = whole.select(*[F.lit(None).cast(t).alias(c) for c, t in MERGED_TYPES.items()], *whole.columns)
    for part in parts:
        rows = rows.unionByName(part)
    write_snapshot(rows, home, partition_by=["fits"])
    return read_snapshot(spark, home, STORED).where("fits = 1").select(*RIDE_COLUMNS)


def refused_rows(spark: SparkSession, home: str) -> DataFrame:
    """What the latest load did not take: ``file, reason, record``; the record is the delivered text."""
    return read_snapshot(spark, home, STORED).where("fits = 0").select("file", "reason", "record")
