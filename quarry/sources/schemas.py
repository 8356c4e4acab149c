"""Declared schemas of the input tables.

Reading with a declared schema costs no inference scan and fails loudly when a delivery
drifts, instead of silently changing a column's type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EPI_DEATHS = _struct(
    ("iso_code", _S), ("continent", _S), ("location", _S), ("date", _DATE),
    ("population", _L), ("total_cases", _L), ("new_cases", _L),
    ("total_deaths", _L), ("new_deaths", _L), ("loaded_at", _TS),
)

EPI_VACCINATIONS = _struct(
    ("iso_code", _S), ("continent", _S), ("location", _S), ("date", _DATE),
    ("new_vaccinations", _S), ("total_vaccinations", _S), ("people_vaccinated", _S),
    ("loaded_at", _TS),
)

HOME_SALES = _struct(
    ("UniqueID", _L), ("ParcelID", _S), ("LandUse", _S), ("PropertyAddress", _S),
    ("SaleDate", _DATE), ("SalePrice", _L), ("LegalReference", _S), ("SoldAsVacant", _S),
    ("OwnerName", _S), ("OwnerAddress", _S), ("Acreage", _D), ("TaxDistrict", _S),
    ("LandValue", _L), ("BuildingValue", _L), ("TotalValue", _L),
    ("YearBuilt", _I), ("Bedrooms", _I), ("FullBath", _I), ("HalfBath", _I),
)

# Ride files of the first, third and fourth quarters.
BIKE_TRIPS = _struct(
    ("trip_id", _L), ("start_time", _TS), ("end_time", _TS), ("bikeid", _L),
    ("tripduration", _S), ("from_station_id", _L), ("from_station_name", _S),
    ("to_station_id", _L), ("to_station_name", _S), ("usertype", _S), ("gender", _S),
    ("birthyear", _I),
)

# Ride files of the second quarter: same content, other headers, birth year as a double.
BIKE_TRIPS_Q2 = _struct(
    ("rental_id", _L), ("local_start_time", _TS), ("local_end_time", _TS),
    ("rental_bike_id", _L), ("duration_in_seconds_uncapped", _S),
    ("rental_start_station_id", _L), ("rental_start_station_name", _S),
    ("rental_end_station_id", _L), ("rental_end_station_name", _S),
    ("user_type", _S), ("member_gender", _S), ("member_birthday_year", _D),
)

FILMS = _struct(
    ("name", _S), ("rating", _S), ("genre", _S), ("year", _L), ("released", _S),
    ("score", _D), ("votes", _D), ("director", _S), ("writer", _S), ("star", _S),
    ("country", _S), ("budget", _D), ("gross", _D), ("company", _S), ("runtime", _D),
)

LINEITEM = _struct(
    ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
    ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
    ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS),
)
ORDERS = _struct(
    ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
    ("o_orderdate", _TS), ("o_orderpriority", _S),
)
CUSTOMER = _struct(
    ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D), ("c_mktsegment", _S),
)
PART = _struct(
    ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
    ("p_retailprice", _D),
)
SUPPLIER = _struct(("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", _D))
NATION = _struct(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I))
REGION = _struct(("r_regionkey", _I), ("r_name", _S))

SCHEMAS: dict[str, T.StructType] = {
    "epi_deaths": EPI_DEATHS,
    "epi_vaccinations": EPI_VACCINATIONS,
    "home_sales": HOME_SALES,
    "bike_trips": BIKE_TRIPS,
    "bike_trips_q2": BIKE_TRIPS_Q2,
    "films": FILMS,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "customer": CUSTOMER,
    "part": PART,
    "supplier": SUPPLIER,
    "nation": NATION,
    "region": REGION,
}
