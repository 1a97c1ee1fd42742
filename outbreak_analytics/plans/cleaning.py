"""Cleaning and merging of the raw report layouts into the typed ``reports`` table.

Per layout: blank or NULL text becomes ``'Unknown'``, the load id is dropped
and rows equal in every other column are kept once (within a layout only,
before timestamps are parsed, so one instant spelled two ways stays twice).
The layouts are then merged by column name, older layouts reading NULL in the
columns they lack, the update time is parsed and the place key recomputed.

All four layouts are deduplicated by one aggregation over their union, with
the layout as part of the key, so the whole merge costs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.functions.text import or_unknown, place_key
from outbreak_analytics.functions.timestamps import parse_report_ts, utc_date, utc_time
from outbreak_analytics.schema import (
    FILLED_TEXT_COLUMNS,
    LAYOUTS,
    RAW_LAYOUT_SCHEMAS,
    RAW_VALUE_COLUMNS,
    REPORT_COLUMNS,
)
from outbreak_analytics.sources.tables import read_raw_layout, read_raw_layouts

LAYOUT_COLUMN = "layout"


def fill_unknown(df: DataFrame, columns=FILLED_TEXT_COLUMNS) -> DataFrame:
    """Replace blank or NULL text by ``'Unknown'`` in those of ``columns`` the frame has."""
    present = {c: or_unknown(c) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def widen_layout(df: DataFrame, layout: str) -> DataFrame:
    """Raw value columns of the widest layout, typed NULL where ``layout`` lacks one, plus its tag."""
    wide = RAW_LAYOUT_SCHEMAS["v4"]
    cols = [
        F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in wide.fields
        if f.name in RAW_VALUE_COLUMNS
    ]
    return df.select(F.lit(layout).alias(LAYOUT_COLUMN), *cols)


def dedupe_layouts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Filled, id-free, whole-row-distinct rows of every layout, tagged with the layout.

    One aggregation over the union: map tasks first collapse the copies they
    hold (partial aggregation), so even a row repeated across a large share
    of the input reaches its reducer at most once per map task.
    """
    tagged = [widen_layout(fill_unknown(frames[v]), v) for v in frames]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    return union.distinct()


def finish_reports(deduped: DataFrame) -> DataFrame:
    """Typed report columns from deduplicated raw rows.

    The update time is parsed once into ``report_ts``; date and time of day
    are read from that column, so the parse is not repeated per output.
    """
    parsed = deduped.withColumns(
        {"report_ts": parse_report_ts("last_update"), "admin": or_unknown("admin2")}
    )
    return parsed.select(
        F.col("fips"),
        F.col("admin"),
        F.col("country_region").alias("country"),
        F.col("province_state").alias("province"),
        F.col("latitude"),
        F.col("longitude"),
        utc_date("report_ts").alias("report_date"),
        utc_time("report_ts").alias("report_time"),
        F.col("report_ts"),
        F.col("confirmed"),
        F.col("active"),
        F.col("deaths"),
        F.col("recovered"),
        F.col("incidence_rate"),
        F.col("case_fatality_ratio"),
        place_key("admin", "province_state", "country_region").alias("combined_key"),
    )


def build_reports(frames: Mapping[str, DataFrame]) -> DataFrame:
    """The merged, typed ``reports`` table from raw layouts keyed ``v1`` .. ``v4``."""
    return finish_reports(dedupe_layouts(frames)).select(*REPORT_COLUMNS)


def clean_layout(raw: DataFrame, layout: str) -> DataFrame:
    """The rows ``build_reports`` keeps from one layout, with the same columns."""
    return build_reports({layout: raw})


def load_reports(spark: SparkSession, root: str) -> DataFrame:
    """``reports`` built from the four raw tables stored under ``root``."""
    return build_reports(read_raw_layouts(spark, root))


def load_layout_reports(spark: SparkSession, root: str, layout: str = "v4") -> DataFrame:
    """``reports`` rows of a single layout, built from its raw table under ``root``."""
    return clean_layout(read_raw_layout(spark, root, layout), layout)


# Reference SQL (DuckDB) for the cleaned table, used by the tests to check the
# Spark plan.  It parses the update time with regular expressions and
# make_timestamp, independently of Spark's datetime patterns.
def _duck_fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END"


def _duck_raw_select(layout: str) -> str:
    present = {f.name for f in RAW_LAYOUT_SCHEMAS[layout].fields}
    wide = RAW_LAYOUT_SCHEMAS["v4"]
    cols = []
    for f in wide.fields:
        if f.name == "id":
            continue
        if f.name not in present:
            sql_type = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE"}[
                f.dataType.simpleString()
            ]
            cols.append(f"CAST(NULL AS {sql_type}) AS {f.name}")
        elif f.name in FILLED_TEXT_COLUMNS:
            cols.append(f"{_duck_fill(f.name)} AS {f.name}")
        else:
            cols.append(f.name)
    return f"SELECT '{layout}' AS layout, {', '.join(cols)} FROM raw_reports_{layout}"


_DUCK_TS_SHAPES = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$",
    r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$",
    r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$",
    r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})(?::(\d{2}))?$",
)


def _duck_parse(c: str) -> str:
    parts = []
    for i, shape in enumerate(_DUCK_TS_SHAPES):
        order = ["y", "m", "d"] if i < 2 else ["m", "d", "y"]
        names = order + ["h", "mi", "s"]
        grab = {n: f"regexp_extract({c}, '{shape}', {k + 1})" for k, n in enumerate(names)}
        year = f"CAST({grab['y']} AS INTEGER)"
        sec = f"CAST(CASE WHEN {grab['s']} = '' THEN '0' ELSE {grab['s']} END AS INTEGER)"
        parts.append(
            f"CASE WHEN regexp_full_match({c}, '{shape}') THEN try(make_timestamp("
            f"CASE WHEN {year} < 100 THEN {year} + 2000 ELSE {year} END, "
            f"CAST({grab['m']} AS INTEGER), CAST({grab['d']} AS INTEGER), "
            f"CAST({grab['h']} AS INTEGER), CAST({grab['mi']} AS INTEGER), {sec})) END"
        )
    return "coalesce(" + ", ".join(parts) + ")"


def duck_parse_report_ts(c: str) -> str:
    """DuckDB expression parsing update-time text ``c`` by the same rules."""
    return _duck_parse(c)


def reports_sql(layouts=LAYOUTS) -> str:
    """Reference SQL (DuckDB) of the cleaned rows of ``layouts``."""
    deduped = " UNION ALL ".join(f"SELECT DISTINCT * FROM ({_duck_raw_select(v)})" for v in layouts)
    return f"""
SELECT fips,
       {_duck_fill('admin2')} AS admin,
       country_region AS country,
       province_state AS province,
       latitude, longitude,
       CAST(ts AS DATE) AS report_date,
       strftime(ts, '%H:%M:%S') AS report_time,
       ts AS report_ts,
       confirmed, active, deaths, recovered, incidence_rate, case_fatality_ratio,
       {_duck_fill('admin2')} || ' ' || province_state || ' ' || country_region AS combined_key
FROM (SELECT *, {_duck_parse('last_update')} AS ts FROM ({deduped}))
"""


REPORTS_SQL = reports_sql()


def with_reports_sql(query_sql: str) -> str:
    """Wrap a query over a relation ``reports`` so it runs on the raw tables."""
    return f"WITH reports AS ({REPORTS_SQL}) SELECT * FROM ({query_sql})"


def with_layout_reports_sql(query_sql: str, layouts) -> str:
    """Wrap a query over ``reports`` built from only the given layouts."""
    return f"WITH reports AS ({reports_sql(layouts)}) SELECT * FROM ({query_sql})"


BUILD_REPORTS_SQL = with_reports_sql("SELECT * FROM reports")
CLEAN_LAYOUT_SQL = f"SELECT * FROM ({reports_sql(['v4'])})"
STAGE_COUNT_AUDIT_SQL = " UNION ALL ".join(
    [f"SELECT '{v}' AS stage, (SELECT count(*) FROM ({reports_sql([v])})) AS row_count" for v in LAYOUTS]
    + [f"SELECT 'merged' AS stage, (SELECT count(*) FROM ({REPORTS_SQL})) AS row_count"]
)
