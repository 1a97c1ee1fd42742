"""Schemas of the raw report layouts and of the cleaned ``reports`` table."""

from __future__ import annotations

from pyspark.sql import types as T

UNKNOWN = "Unknown"

LAYOUTS = ("v1", "v2", "v3", "v4")

_STR = T.StringType()
_LONG = T.LongType()
_DBL = T.DoubleType()

# Raw staging layouts, columns in file order.  Each layout adds columns to the
# previous one; CSV files bind to these fields by position.
RAW_LAYOUT_SCHEMAS: dict[str, T.StructType] = {
    "v1": T.StructType(
        [
            T.StructField("id", _LONG),
            T.StructField("province_state", _STR),
            T.StructField("country_region", _STR),
            T.StructField("last_update", _STR),
            T.StructField("confirmed", _LONG),
            T.StructField("deaths", _LONG),
            T.StructField("recovered", _LONG),
        ]
    ),
    "v2": T.StructType(
        [
            T.StructField("id", _LONG),
            T.StructField("province_state", _STR),
            T.StructField("country_region", _STR),
            T.StructField("last_update", _STR),
            T.StructField("confirmed", _LONG),
            T.StructField("deaths", _LONG),
            T.StructField("recovered", _LONG),
            T.StructField("latitude", _DBL),
            T.StructField("longitude", _DBL),
        ]
    ),
    "v3": T.StructType(
        [
            T.StructField("id", _LONG),
            T.StructField("fips", _STR),
            T.StructField("admin2", _STR),
            T.StructField("province_state", _STR),
            T.StructField("country_region", _STR),
            T.StructField("last_update", _STR),
            T.StructField("latitude", _DBL),
            T.StructField("longitude", _DBL),
            T.StructField("confirmed", _LONG),
            T.StructField("deaths", _LONG),
            T.StructField("recovered", _LONG),
            T.StructField("active", _LONG),
            T.StructField("combined_key", _STR),
        ]
    ),
    "v4": T.StructType(
        [
            T.StructField("id", _LONG),
            T.StructField("fips", _STR),
            T.StructField("admin2", _STR),
            T.StructField("province_state", _STR),
            T.StructField("country_region", _STR),
            T.StructField("last_update", _STR),
            T.StructField("latitude", _DBL),
            T.StructField("longitude", _DBL),
            T.StructField("confirmed", _LONG),
            T.StructField("deaths", _LONG),
            T.StructField("recovered", _LONG),
            T.StructField("active", _LONG),
            T.StructField("combined_key", _STR),
            T.StructField("incidence_rate", _DBL),
            T.StructField("case_fatality_ratio", _DBL),
        ]
    ),
}

# Every raw column of the widest layout except the load id: the columns that
# whole-row dedupe compares.
RAW_VALUE_COLUMNS: tuple[str, ...] = tuple(
    f.name for f in RAW_LAYOUT_SCHEMAS["v4"].fields if f.name != "id"
)

# Raw text columns whose blank or NULL values become 'Unknown'.
FILLED_TEXT_COLUMNS = ("admin2", "province_state", "country_region", "last_update", "combined_key")

# Raw name -> cleaned name.
RAW_TO_REPORT_NAMES = {
    "admin2": "admin",
    "province_state": "province",
    "country_region": "country",
}

REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("fips", _STR),
        T.StructField("admin", _STR),
        T.StructField("country", _STR),
        T.StructField("province", _STR),
        T.StructField("latitude", _DBL),
        T.StructField("longitude", _DBL),
        T.StructField("report_date", T.DateType()),
        T.StructField("report_time", _STR),
        T.StructField("report_ts", T.TimestampType()),
        T.StructField("confirmed", _LONG),
        T.StructField("active", _LONG),
        T.StructField("deaths", _LONG),
        T.StructField("recovered", _LONG),
        T.StructField("incidence_rate", _DBL),
        T.StructField("case_fatality_ratio", _DBL),
        T.StructField("combined_key", _STR),
    ]
)

REPORT_COLUMNS: tuple[str, ...] = tuple(REPORTS_SCHEMA.fieldNames())

MEASURES = ("confirmed", "active", "recovered", "deaths")

PLACE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("uid", _LONG),
        T.StructField("fips", _STR),
        T.StructField("admin2", _STR),
        T.StructField("province_state", _STR),
        T.StructField("country_region", _STR),
        T.StructField("latitude", _DBL),
        T.StructField("longitude", _DBL),
        T.StructField("combined_key", _STR),
        T.StructField("population", _LONG),
    ]
)

LOCKDOWN_PHASES_SCHEMA = T.StructType(
    [
        T.StructField("phase", _STR),
        T.StructField("country_region", _STR),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)


def raw_table_name(layout: str) -> str:
    """Name of the staging table holding one raw layout."""
    return f"raw_reports_{layout}"
