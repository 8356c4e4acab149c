import pytest
from pyspark.sql import functions as F

from quarry.functions import split_address, split_first
from quarry.plans.housing import queries as q

PKG = "quarry.plans.housing"

CASES = [
    ("blank_addresses", q.blank_addresses, None),
    ("filled_addresses", q.filled_addresses, None),
    ("parcel_sibling_pairs", q.parcel_sibling_pairs, None),
    ("property_split", q.property_split, None),
    ("owner_split", q.owner_split, None),
    ("vacant_counts", q.vacant_counts, None),
    ("vacant_recoded", q.vacant_recoded, None),
    ("deduplicated", q.deduplicated, None),
    ("duplicate_sales", q.duplicate_sales, None),
    ("land_use_counts", q.land_use_counts, None),
    ("clean", q.clean, None),
    ("snapshot_merge", q.snapshot_merge, None),
    ("code_book", q.code_book, None),
    ("owner_location_counts", q.owner_location_counts, ["sales", "OwnerState", "OwnerCity"]),
    ("parcel_history", q.parcel_history, None),
    ("price_by_use_city", q.price_by_use_city, ["SpecificAverageSalePrice", "LandUse", "PropertyCity"]),
    ("premium_by_use_city", q.premium_by_use_city, ["SpecificAverageSalePriceDifference", "LandUse", "PropertyCity"]),
    ("price_by_rooms", q.price_by_rooms, ["SpecificAverageSalePrice", "Bedrooms", "FullBath", "HalfBath"]),
    ("price_pivot", q.price_pivot, None),
    ("price_slice", q.price_slice, ["SpecificAverageSalePrice", "LandUse", "PropertyCity"]),
]


def test_split_edge_cases(spark):
    df = spark.createDataFrame([("1 A ST, CITY",), ("NOCOMMA",), ("",), (None,), ("a, b, c, d",), ("PO BOX 12, TN",)], "s string")
    street, city = split_first("s")
    first, middle, last = split_address("s")
    got = df.select(street, city, first, middle, last).collect()
    assert [tuple(r) for r in got] == [
        ("1 A ST", " CITY", "1 A ST", "1 A ST", " CITY"),
        ("", "NOCOMMA", "NOCOMMA", "NOCOMMA", "NOCOMMA"),
        ("", "", "", "", ""),
        (None, None, None, None, None),
        ("a", " b, c, d", "a", " c", " d"),
        ("PO BOX 12", " TN", "PO BOX 12", "PO BOX 12", " TN"),
    ]


def _sales(spark, rows):
    cols = "UniqueID bigint, ParcelID string, PropertyAddress string, SalePrice bigint"
    return spark.createDataFrame(rows, cols)


def test_fill_takes_lowest_present_donor_and_is_idempotent(spark):
    df = _sales(spark, [(5, "P", "", 1), (3, "P", "", 1), (4, "P", "B ST", 1), (9, "P", "A ST", 1),
                        (7, "Q", "", 1), (8, "Q", None, 1), (1, None, "", 1)])
    once = q.fill_addresses(df)
    got = {r.UniqueID: r.PropertyAddress for r in once.collect()}
    assert got == {5: "B ST", 3: "B ST", 4: "B ST", 9: "A ST", 7: "", 8: None, 1: ""}
    assert sorted(q.fill_addresses(once).collect()) == sorted(once.collect())


def test_clean_rejects_repeated_ids(spark, odd):
    df = q.sales(spark, odd)
    with pytest.raises(ValueError):
        q.check_unique_ids(df.unionByName(df.limit(1)))


def test_snapshot_merge_twice_changes_nothing(spark, odd):
    raw = q.sales(spark, odd)
    early = raw.where(F.col("SaleDate") < "2016-01-01")
    late = raw.where(F.col("SaleDate") >= "2016-01-01")
    r1, c1 = q.merge_batch(early, q.clean_sales(early), late)
    r2, c2 = q.merge_batch(r1, c1, late)
    assert r2.count() == r1.count()
    assert sorted(c2.collect()) == sorted(c1.collect()) == sorted(q.clean_sales(raw).collect())


def test_column_profile_counts(spark, odd):
    rows = {r.name: r for r in q.column_profile(spark, odd).collect()}
    assert list(rows)[0] == "UniqueID" and len(rows) == 19
    addr = rows["PropertyAddress"]
    raw = q.sales(spark, odd)
    assert addr.blanks == raw.where(F.col("PropertyAddress") == "").count()
    assert addr.nulls == raw.where(F.col("PropertyAddress").isNull()).count()
    assert rows["SalePrice"].is_numeric and not rows["ParcelID"].is_numeric
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in raw.columns]).first().asDict()
    assert {n: r.distinct_values for n, r in rows.items()} == exact


def test_spellings_that_differ_in_case_share_one_standard(spark):
    # Made-up codes beside stored ones.
    uses = ["CHURCH", "Church", "Church", "church", "DUPLEX", "duplex", "Greenbelt/Res\nGrrenbelt", "greenbelt", "vacant res land", " CHURCH", None]
    df = spark.createDataFrame([(u, "y" if k % 2 else "nO") for k, u in enumerate(uses)], "LandUse string, SoldAsVacant string")
    got = {(r.column_name, r.stored_value): (r.standard_value, r.rows) for r in q.standard_spellings(df).collect()}
    assert got == {
        **{("LandUse", u): ("Church", 2 if u == "Church" else 1) for u in ("CHURCH", "Church", "church")},
        ("LandUse", "DUPLEX"): ("DUPLEX", 1), ("LandUse", "duplex"): ("DUPLEX", 1), ("LandUse", uses[6]): ("GREENBELT", 1),
        ("LandUse", "greenbelt"): ("GREENBELT", 1), ("LandUse", "vacant res land"): ("VACANT RESIDENTIAL LAND", 1),
        ("LandUse", " CHURCH"): (" CHURCH", 1), ("SoldAsVacant", "y"): ("Yes", 5), ("SoldAsVacant", "nO"): ("No", 6)}
