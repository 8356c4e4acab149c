"""Property sale jobs over ``home_sales``.

The cleaning steps run in this order, each seeing the result of the one before:
fill blank addresses -> split addresses -> recode SoldAsVacant -> remove duplicate entries
-> drop the raw address columns -> repair LandUse spellings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import is_blank, split_address, split_first
from quarry.operators.aggregates import compare_to_overall, mean_half_up, pivot_table, slice_rows, value_counts
from quarry.operators.cleaning import (
    fill_from_group, keep_first, null_safe_join_condition, recode, recode_rules, sibling_pairs,
)
from quarry.operators.profiling import profile_columns
from quarry.session import job_dir
from quarry.sources import read_snapshot, read_table, write_snapshot
from quarry.sources.sinks import latest_version

ID = "UniqueID"
SALE_KEY = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]
VACANT_CODES = {"Y": "Yes", "N": "No"}
# Land-use spelling repairs, in order; the first matching rule wins.
LAND_USE_RULES = (
    ("equals", "VACANT RES LAND", "VACANT RESIDENTIAL LAND"),
    ("equals", "VACANT RESIENTIAL LAND", "VACANT RESIDENTIAL LAND"),
    ("prefix", "GREENBELT/RES", "GREENBELT"),
    ("equals", "RESTURANT/CAFETERIA", "RESTAURANT/CAFETERIA"),
)
DROPPED = ("OwnerAddress", "TaxDistrict", "PropertyAddress")
CLEAN_COLUMNS = (
    "UniqueID", "ParcelID", "LandUse", "SaleDate", "SalePrice", "LegalReference", "SoldAsVacant",
    "OwnerName", "Acreage", "LandValue", "BuildingValue", "TotalValue", "YearBuilt", "Bedrooms",
    "FullBath", "HalfBath", "PropertyStreetAddress", "PropertyCity", "OwnerStreetAddress",
    "OwnerCity", "OwnerState",
)


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "home_sales")


# ---------------------------------------------------------------- cleaning steps


def fill_addresses(df: DataFrame) -> DataFrame:
    """A blank ('') PropertyAddress takes the address of the lowest-UniqueID other sale of its
    parcel whose address is neither blank nor NULL; without one it stays blank."""
    addr = F.col("PropertyAddress")
    return fill_from_group(df, "PropertyAddress", ["ParcelID"], ID, target=is_blank(addr),
                           donor=addr.isNotNull() & (addr != F.lit("")))


def split_property(df: DataFrame) -> DataFrame:
    street, city = split_first("PropertyAddress")
    return df.withColumns({"PropertyStreetAddress": street, "PropertyCity": city})


def split_owner(df: DataFrame) -> DataFrame:
    street, city, state = split_address("OwnerAddress")
    return df.withColumns({"OwnerStreetAddress": street, "OwnerCity": city, "OwnerState": state})


def recode_vacant(df: DataFrame) -> DataFrame:
    return recode(df, "SoldAsVacant", VACANT_CODES)


def remove_duplicates(filled: DataFrame) -> DataFrame:
    """Keep the lowest UniqueID of each (ParcelID, PropertyAddress, SalePrice, SaleDate,
    LegalReference) group, NULLs equal."""
    return keep_first(filled, SALE_KEY, [F.col(ID).asc()])


def repair_land_use(df: DataFrame) -> DataFrame:
    return recode_rules(df, "LandUse", LAND_USE_RULES)


def clean_sales(raw: DataFrame) -> DataFrame:
    """The whole cleaning chain as one lazy plan."""
    df = split_owner(split_property(fill_addresses(raw)))
    df = remove_duplicates(recode_vacant(df))
    return repair_land_use(df.drop(*DROPPED)).select(*CLEAN_COLUMNS)


def check_unique_ids(df: DataFrame) -> None:
    """Fail unless UniqueID is never NULL and never repeated, since duplicates are resolved by it."""
    bad = df.groupBy(ID).agg(F.count(F.lit(1)).alias("n")).where(F.col(ID).isNull() | (F.col("n") > 1))
    offender = bad.take(1)
    if offender:
        raise ValueError(f"UniqueID must be present and unique; offending value: {offender[0][ID]!r}")


# ---------------------------------------------------------------- step-by-step views


def blank_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sales whose PropertyAddress is exactly ''."""
    return sales(spark, base_dir).where(is_blank("PropertyAddress"))


def filled_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale with blank addresses filled from another sale of the same parcel."""
    raw = sales(spark, base_dir)
    return fill_addresses(raw).select(*raw.columns)


def parcel_sibling_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every blank-address sale paired with each other sale of its parcel, to review candidates."""
    pairs = sibling_pairs(sales(spark, base_dir), "ParcelID", ID, is_blank("PropertyAddress"),
                          [ID, "PropertyAddress"])
    return pairs.select("ParcelID", "a_UniqueID", "a_PropertyAddress", "b_UniqueID", "b_PropertyAddress")


def property_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled property address split at its first comma into street and city."""
    df = split_property(fill_addresses(sales(spark, base_dir)))
    return df.select(ID, "PropertyAddress", "PropertyStreetAddress", "PropertyCity")


def owner_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner address split into its first, second-to-last and last comma fields."""
    return split_owner(sales(spark, base_dir)).select(
        ID, "OwnerAddress", "OwnerStreetAddress", "OwnerCity", "OwnerState"
    )


def vacant_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each stored SoldAsVacant value, before recoding and duplicate removal."""
    return value_counts(sales(spark, base_dir), "SoldAsVacant")


def vacant_recoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """SoldAsVacant with 'Y' -> 'Yes' and 'N' -> 'No'."""
    return recode_vacant(sales(spark, base_dir)).select(ID, "SoldAsVacant")


def deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales left after removing repeated entries of the same sale (first entered kept)."""
    df = remove_duplicates(fill_addresses(sales(spark, base_dir)))
    return df.select(ID, "ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference")


def duplicate_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each removed record with the UniqueID of the record it duplicates.

    Groups are found with one aggregation (partial before the shuffle); only groups with
    copies are joined back, on a NULL-safe key.
    """
    filled = fill_addresses(sales(spark, base_dir)).select(ID, *SALE_KEY)
    groups = (
        filled.groupBy(*SALE_KEY)
        .agg(F.min(ID).alias("kept_UniqueID"), F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
    )
    joined = filled.join(groups, null_safe_join_condition(filled, groups, SALE_KEY))
    return joined.where(filled[ID] != F.col("kept_UniqueID")).select(filled[ID].alias(ID), "kept_UniqueID")


def land_use_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of stored LandUse values after duplicate removal, before spelling repair."""
    return value_counts(remove_duplicates(fill_addresses(sales(spark, base_dir))), "LandUse")


def standard_spellings(raw: DataFrame) -> DataFrame:
    """``column_name, stored_value, standard_value, rows`` for every land use and vacancy code.

    The repairs of the cleaning apply whatever the letter case. Any other value takes the most
    frequent spelling among those that differ from it only in case, the lowest if tied.
    """
    rules = {"LandUse": LAND_USE_RULES, "SoldAsVacant": [("equals", old, new) for old, new in VACANT_CODES.items()]}
    books = []
    for column, repairs in rules.items():
        counts = raw.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value")).agg(F.count(F.lit(1)).alias("rows"))
        alike = Window.partitionBy(F.lower("stored_value")).orderBy(F.desc("rows"), "stored_value")
        usual = counts.withColumn("standard_value", F.first("stored_value").over(alike))
        known = [("equals", new, new) for new in dict.fromkeys(new for _, _, new in repairs)]
        books.append(recode_rules(usual, "standard_value", [*repairs, *known], ignore_case=True).select(
            F.lit(column).alias("column_name"), "stored_value", "standard_value", "rows"))
    return books[0].unionByName(books[1])


def code_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard spelling of every stored land use and vacancy code, to repair later deliveries."""
    return standard_spellings(sales(spark, base_dir))


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean raw sales end to end and store the result as a new snapshot version.

    Reads with the declared schema, checks UniqueID before duplicates are resolved by it,
    writes to a new location (never in place) and returns the written table.
    """
    raw = sales(spark, base_dir)
    check_unique_ids(raw)
    path = write_snapshot(clean_sales(raw), f"{job_dir(spark, 'housing_clean', base_dir)}/clean")
    return spark.read.parquet(path)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, fill and range of every raw sales column in one pass."""
    return profile_columns(sales(spark, base_dir))


# ---------------------------------------------------------------- reports on cleaned sales


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_sales(sales(spark, base_dir))


def owner_location_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, parcels and mean price per owner city and state.

    Sales are first summed per (city, state, parcel), so counting parcels needs no extra
    copy of the rows; the mean is the ratio of exact integer sums.
    """
    per_parcel = cleaned(spark, base_dir).groupBy("OwnerCity", "OwnerState", "ParcelID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("SalePrice").alias("price_sum"), F.count("SalePrice").alias("price_n"),
    )
    return (
        per_parcel.groupBy("OwnerCity", "OwnerState")
        .agg(
            F.sum("n").cast("bigint").alias("sales"),
            F.count("ParcelID").alias("parcels"),
            F.try_divide(F.sum("price_sum").cast("double"), F.sum("price_n").cast("double")).alias("mean_price"),
        )
        .orderBy(F.col("sales").desc(), F.col("OwnerState").asc_nulls_first(), F.col("OwnerCity").asc_nulls_first())
    )


def parcel_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per parcel: sales, first and last sale dates and prices, and the price change."""
    order = F.struct(F.col("SaleDate"), F.col(ID))
    return (
        cleaned(spark, base_dir)
        .groupBy("ParcelID")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.min("SaleDate").alias("first_sale"),
            F.max("SaleDate").alias("last_sale"),
            F.min_by("SalePrice", order).alias("first_price"),
            F.max_by("SalePrice", order).alias("last_price"),
        )
        .withColumn("price_change", F.col("last_price") - F.col("first_price"))
    )


def _by_use_city(df: DataFrame) -> DataFrame:
    return compare_to_overall(
        df, ["LandUse", "PropertyCity"], F.col("SalePrice"),
        ("SpecificAverageSalePrice", "OverallAverageSalePrice"),
        having=F.count("LandUse") > 10, measures={"Count": F.count(F.lit(1))},
    ).orderBy(F.col("SpecificAverageSalePrice").desc_nulls_last(), "LandUse", "PropertyCity")


def price_by_use_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale price per (LandUse, PropertyCity) with more than 10 rows, beside the overall mean."""
    return _by_use_city(cleaned(spark, base_dir))


def premium_by_use_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of SalePrice - TotalValue per (LandUse, PropertyCity), beside the overall mean."""
    return compare_to_overall(
        cleaned(spark, base_dir), ["LandUse", "PropertyCity"], F.col("SalePrice") - F.col("TotalValue"),
        ("SpecificAverageSalePriceDifference", "OverallAverageSalePriceDifference"),
        having=F.count("LandUse") > 10, measures={"Count": F.count(F.lit(1))},
    ).orderBy(F.col("SpecificAverageSalePriceDifference").desc_nulls_last(), "LandUse", "PropertyCity")


def price_by_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale price per (Bedrooms, FullBath, HalfBath) with at least 5 rows, beside the overall mean."""
    return compare_to_overall(
        cleaned(spark, base_dir), ["Bedrooms", "FullBath", "HalfBath"], F.col("SalePrice"),
        ("SpecificAverageSalePrice", "OverallAverageSalePrice"), having=F.count(F.lit(1)) >= 5,
    ).orderBy(F.col("SpecificAverageSalePrice").desc_nulls_last(), "Bedrooms", "FullBath", "HalfBath")


PIVOT_YEARS = (2013, 2014, 2015, 2016)


def price_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale price by LandUse (rows) and sale year 2013-2016 (columns), with the sale count."""
    year = F.year("SaleDate")
    return pivot_table(cleaned(spark, base_dir), ["LandUse"], year, PIVOT_YEARS, F.col("SalePrice"), mean_half_up,
                       [f"y{y}" for y in PIVOT_YEARS], {"total_sales": F.count_if(year.isin(*PIVOT_YEARS))})


DEFAULT_SLICE = (dt.date(2014, 1, 1), dt.date(2015, 12, 31))


def price_slice(
    spark: SparkSession, base_dir: str, cities: Sequence[str] | None = None,
    start: dt.date | None = DEFAULT_SLICE[0], end: dt.date | None = DEFAULT_SLICE[1],
) -> DataFrame:
    """The price-by-use-and-city report over chosen cities (None: all) and a sale date range."""
    df = cleaned(spark, base_dir)
    df = slice_rows(df, {"PropertyCity": cities} if cities is not None else None, {"SaleDate": (start, end)})
    return _by_use_city(df)


# ---------------------------------------------------------------- incremental upkeep


def merge_batch(stored_raw: DataFrame, stored_clean: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring stored raw and cleaned tables up to date with a batch of raw sales.

    Fill and duplicate removal only look inside a parcel, so only parcels named in the
    batch are cleaned again; every other cleaned row is carried over untouched. A sale
    already stored (same UniqueID) is not added twice, so merging a batch again is a no-op.
    """
    new_rows = batch.join(stored_raw.select(ID), ID, "left_anti")
    raw = stored_raw.unionByName(new_rows)
    touched = new_rows.select("ParcelID").distinct()
    recomputed = clean_sales(raw.join(touched, "ParcelID", "left_semi").select(*stored_raw.columns))

    kept = stored_clean.join(touched, "ParcelID", "left_anti").select(*CLEAN_COLUMNS)
    return raw, kept.unionByName(recomputed)


DEFAULT_BATCH_START = dt.date(2016, 1, 1)


def snapshot_merge(spark: SparkSession, base_dir: str, batch_start: dt.date = DEFAULT_BATCH_START) -> DataFrame:
    """Store cleaned sales recorded before ``batch_start``, then merge the later sales into it.

    Each step writes new versions of the stored raw and cleaned tables; the result equals
    cleaning all sales at once.
    """
    raw = sales(spark, base_dir)
    check_unique_ids(raw)
    home = job_dir(spark, "housing_snapshot", base_dir, batch_start.isoformat())
    earlier = raw.where(F.col("SaleDate") < F.lit(batch_start))
    write_snapshot(earlier, f"{home}/raw")
    write_snapshot(clean_sales(earlier), f"{home}/clean")
    stored_raw = read_snapshot(spark, f"{home}/raw", raw.schema)
    stored_clean = spark.read.parquet(latest_version(spark, f"{home}/clean"))
    batch = raw.where(~(F.col("SaleDate") < F.lit(batch_start)) | F.col("SaleDate").isNull())
    new_raw, new_clean = merge_batch(stored_raw, stored_clean, batch)
    write_snapshot(new_raw, f"{home}/raw")
    return spark.read.parquet(write_snapshot(new_clean, f"{home}/clean"))


