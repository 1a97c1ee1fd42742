"""Data-quality audits of the raw layouts and of the cleaned reports.

Audits over the raw tables tag each layout and union them, so one
aggregation (one shuffle) covers all four.  Audits that feed a quarantine
store their rows as a table under the session's shared storage folder and
return what they stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_analytics.functions.text import is_blank, is_padded, normalized_name, strip_unicode_space
from outbreak_analytics.functions.timestamps import parse_report_ts, utc_date, utc_time
from outbreak_analytics.operators.snapshot import snapshot
from outbreak_analytics.plans.cleaning import LAYOUT_COLUMN, duck_parse_report_ts, load_reports
from outbreak_analytics.plans.trends import place_daily_new_cases
from outbreak_analytics.schema import LAYOUTS, RAW_LAYOUT_SCHEMAS, REPORT_COLUMNS, raw_table_name
from outbreak_analytics.sinks.paths import materialize
from outbreak_analytics.sources.tables import read_raw_layouts


def _tagged(frames: Mapping[str, DataFrame], columns) -> DataFrame:
    """Union of the layouts on ``columns`` (typed NULL where a layout lacks one), tagged."""
    wide = {f.name: f.dataType for f in RAW_LAYOUT_SCHEMAS["v4"].fields}
    parts = []
    for v, df in frames.items():
        cols = [
            F.col(c) if c in df.columns else F.lit(None).cast(wide[c]).alias(c) for c in columns
        ]
        parts.append(df.select(F.lit(v).alias(LAYOUT_COLUMN), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_row_per_layout(agg_row: DataFrame, layouts, fields) -> DataFrame:
    """Turn one row of per-layout conditional aggregates into one row per layout."""
    structs = [
        F.struct(F.lit(v).alias(LAYOUT_COLUMN), *[F.col(f"{v}__{f}").alias(f) for f in fields])
        for v in layouts
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# --- raw-table audits -----------------------------------------------------------


def blank_text_profile(frames: Mapping[str, DataFrame]) -> DataFrame:
    """NULL, empty, blank and padded counts per raw table and text column, in one scan each."""
    parts = []
    for v, df in frames.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        aggs = []
        for c in text_cols:
            col = F.col(c)
            aggs += [
                F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(col == "", 1)).alias(f"{c}__empty"),
                F.count(F.when(is_blank(col), 1)).alias(f"{c}__blank"),
                F.count(F.when(is_padded(col), 1)).alias(f"{c}__padded"),
            ]
        row = df.agg(*aggs)
        structs = [
            F.struct(
                F.lit(raw_table_name(v)).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__empty").alias("empty_count"),
                F.col(f"{c}__blank").alias("blank_count"),
                F.col(f"{c}__padded").alias("padded_count"),
            )
            for c in text_cols
        ]
        parts.append(row.select(F.explode(F.array(*structs)).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_raw_rows(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Raw and distinct row counts per layout, rows compared on every column but id."""
    value_cols = [f.name for f in RAW_LAYOUT_SCHEMAS["v4"].fields if f.name != "id"]
    per_row = _tagged(frames, value_cols).groupBy(LAYOUT_COLUMN, *value_cols).count()
    layouts = list(frames)
    aggs = []
    for v in layouts:
        mine = F.col(LAYOUT_COLUMN) == v
        aggs += [
            F.coalesce(F.sum(F.when(mine, F.col("count"))), F.lit(0)).alias(f"{v}__raw_rows"),
            F.count(F.when(mine, 1)).alias(f"{v}__distinct_rows"),
        ]
    out = _one_row_per_layout(per_row.agg(*aggs), layouts, ["raw_rows", "distinct_rows"])
    return out.withColumn("repeated_rows", F.col("raw_rows") - F.col("distinct_rows"))


def unparsed_timestamps(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows whose update time cannot be read, with layout and load id."""
    rows = _tagged(frames, ["id", "last_update"])
    return rows.where(parse_report_ts("last_update").isNull())


VALIDATION_REASONS = (
    "bad_timestamp",
    "no_country",
    "no_confirmed",
    "negative_count",
    "deaths_exceed_confirmed",
    "bad_coordinates",
)


def validation_failures(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per raw row and broken rule, with the rule's name as the reason."""
    cols = ["id", "country_region", "last_update", "confirmed", "deaths", "recovered", "active",
            "latitude", "longitude"]
    rows = _tagged(frames, cols)
    country = F.col("country_region")
    counts = [F.col(c) for c in ("confirmed", "deaths", "recovered", "active")]
    negative = F.lit(False)
    for c in counts:
        negative = negative | F.coalesce(c < 0, F.lit(False))
    lat, lon = F.col("latitude"), F.col("longitude")
    checks = {
        "bad_timestamp": parse_report_ts("last_update").isNull(),
        "no_country": country.isNull() | (strip_unicode_space(country) == ""),
        "no_confirmed": F.col("confirmed").isNull(),
        "negative_count": negative,
        "deaths_exceed_confirmed": F.coalesce(F.col("deaths") > F.col("confirmed"), F.lit(False)),
        "bad_coordinates": F.coalesce((lat < -90) | (lat > 90), F.lit(False))
        | F.coalesce((lon < -180) | (lon > 180), F.lit(False)),
    }
    reasons = F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_REASONS])
    return (
        rows.select(LAYOUT_COLUMN, "id", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def update_time_spellings(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct non-NULL update-time text of the raw tables and how it parses."""
    texts = _tagged(frames, ["last_update"]).select("last_update").where(
        F.col("last_update").isNotNull()
    ).distinct()
    ts = parse_report_ts("last_update")
    parsed = texts.withColumn("report_ts", ts)
    return parsed.select(
        "last_update",
        "report_ts",
        utc_date("report_ts").alias("report_date"),
        utc_time("report_ts").alias("report_time"),
    )


# --- audits of the cleaned reports --------------------------------------------


def conflicting_reports(reports: DataFrame) -> DataFrame:
    """Places with more than one report row for the same update time."""
    return (
        reports.where(F.col("report_ts").isNotNull())
        .groupBy("combined_key", "report_ts")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("confirmed").alias("min_confirmed"),
            F.max("confirmed").alias("max_confirmed"),
        )
        .where(F.col("rows") >= 2)
    )


def cumulative_decreases(reports: DataFrame) -> DataFrame:
    """Place-days whose running confirmed total fell since the previous reported date."""
    fell = place_daily_new_cases(reports).where(F.col("new_cases") < 0)
    previous = F.col("confirmed") - F.col("new_cases")
    return fell.select(
        "combined_key",
        "report_date",
        "confirmed",
        previous.alias("previous_confirmed"),
        (previous - F.col("confirmed")).alias("drop"),
    )


def spelling_twins(reports: DataFrame) -> DataFrame:
    """Groups of identical cleaned rows, which whole-row dedupe of raw text could not merge."""
    return (
        reports.groupBy(*REPORT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
        .select("combined_key", "report_ts", "confirmed", "rows")
    )


def country_variants(reports: DataFrame) -> DataFrame:
    """Country spellings that differ only by case, outer white space or Unicode form.

    Rows are counted per exact spelling first; the Python normalisation then
    runs on distinct spellings only.
    """
    per_spelling = reports.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    normed = per_spelling.withColumn("normalized", normalized_name("country"))
    w = Window.partitionBy("normalized")
    return (
        normed.withColumn("_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("_spellings") > 1)
        .select("country", "normalized", "rows")
    )


def reporting_lag(reports: DataFrame) -> DataFrame:
    """Per country and date: rows with an update time and the median update hour (UTC).

    A late median hour marks a country whose places report late in the day.
    The exact median runs over seconds of the day, so its buffer holds at
    most 86,400 distinct values per group, however many rows the group has.
    """
    secs = F.pmod(F.unix_seconds("report_ts"), F.lit(86400))
    return (
        reports.where(F.col("report_ts").isNotNull())
        .groupBy("country", "report_date")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            (F.median(secs) / 3600.0).alias("median_update_hour"),
        )
    )


def latest_date_rows(reports: DataFrame) -> DataFrame:
    """The latest report date and how many rows carry it; one row."""
    per_date = (
        reports.where(F.col("report_date").isNotNull()).groupBy("report_date").agg(
            F.count(F.lit(1)).alias("rows")
        )
    )
    return per_date.agg(
        F.max("report_date").alias("latest_date"),
        F.coalesce(F.max_by("rows", "report_date"), F.lit(0)).cast("long").alias("rows_on_latest"),
    )


def measure_consistency(reports: DataFrame) -> DataFrame:
    """Per country and date, places with more deaths, or more known outcomes, than confirmed cases.

    Values are compared within a row; a row with a NULL among them is no fault.
    """

    def fault(condition: str):
        return F.max(F.coalesce(F.expr(condition), F.lit(False)))

    places = (
        reports.where(F.col("report_date").isNotNull())
        .groupBy("country", "report_date", "combined_key")
        .agg(fault("deaths > confirmed").alias("deaths"), fault("recovered + deaths > confirmed").alias("outcomes"))
    )
    return places.groupBy("country", "report_date").agg(
        F.count(F.lit(1)).alias("places"),
        F.count_if("deaths").alias("deaths_over_confirmed"),
        F.count_if("outcomes").alias("outcomes_over_confirmed"),
    )


# --- jobs over the stored raw tables ----------------------------------------


def text_blank_profile(spark: SparkSession, root: str) -> DataFrame:
    """Blank, missing and padded text per raw table and column."""
    return blank_text_profile(read_raw_layouts(spark, root))


def duplicate_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per layout that repeat another row except for the load id."""
    return repeated_raw_rows(read_raw_layouts(spark, root))


def unparsed_timestamp_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stores and returns the raw rows whose update time cannot be parsed."""
    rows = unparsed_timestamps(read_raw_layouts(spark, root))
    return materialize(rows, "timestamp_quarantine")


def raw_row_validation(spark: SparkSession, root: str) -> DataFrame:
    """Stores and returns one row per raw row and broken validation rule."""
    failures = validation_failures(read_raw_layouts(spark, root))
    return materialize(failures, "validation_quarantine")


def parse_last_update(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw update-time spelling with its parsed timestamp, date and time."""
    return update_time_spellings(read_raw_layouts(spark, root))


def conflicting_place_reports(spark: SparkSession, root: str) -> DataFrame:
    """Places that sent more than one report for the same update time."""
    return conflicting_reports(load_reports(spark, root))


def cumulative_decrease_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Places whose running confirmed total fell between consecutive reported dates."""
    return cumulative_decreases(load_reports(spark, root))


def same_instant_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept twice because one update time was spelled two ways."""
    return spelling_twins(load_reports(spark, root))


def country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country spellings that should map to one name."""
    return country_variants(load_reports(spark, root))


def snapshot_on_date(spark: SparkSession, root: str, on: str = "2020-08-01") -> DataFrame:
    """All cleaned report rows of one chosen date."""
    return snapshot(load_reports(spark, root), on)


def country_reporting_lag(spark: SparkSession, root: str) -> DataFrame:
    """Median update hour of each country's reports per date."""
    return reporting_lag(load_reports(spark, root))


def latest_report_date(spark: SparkSession, root: str) -> DataFrame:
    """The latest report date and how many rows carry it."""
    return latest_date_rows(load_reports(spark, root))


# --- reference SQL -------------------------------------------------------------------

# Unicode White_Space characters as an RE2 class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _raw_union_sql(columns) -> str:
    parts = []
    for v in LAYOUTS:
        have = set(RAW_LAYOUT_SCHEMAS[v].fieldNames())
        cols = ", ".join(c if c in have else f"NULL AS {c}" for c in columns)
        parts.append(f"SELECT '{v}' AS layout, {cols} FROM raw_reports_{v}")
    return " UNION ALL ".join(parts)


def _text_profile_sql() -> str:
    parts = []
    for v in LAYOUTS:
        for f in RAW_LAYOUT_SCHEMAS[v].fields:
            if f.dataType.simpleString() != "string":
                continue
            c = f.name
            parts.append(
                f"SELECT 'raw_reports_{v}' AS table_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
                f"count(*) FILTER (WHERE {c} = '') AS empty_count, "
                f"count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '{_WS}+')) AS blank_count, "
                f"count(*) FILTER (WHERE {c} <> '' AND NOT regexp_full_match({c}, '{_WS}+') "
                f"AND regexp_matches({c}, '^{_WS}|{_WS}$')) AS padded_count "
                f"FROM raw_reports_{v}"
            )
    return " UNION ALL ".join(parts)


TEXT_BLANK_PROFILE_SQL = _text_profile_sql()


def _duplicate_rows_sql() -> str:
    parts = []
    for v in LAYOUTS:
        cols = ", ".join(c for c in RAW_LAYOUT_SCHEMAS[v].fieldNames() if c != "id")
        parts.append(
            f"SELECT '{v}' AS layout, raw_rows, distinct_rows, raw_rows - distinct_rows AS repeated_rows "
            f"FROM (SELECT (SELECT count(*) FROM raw_reports_{v}) AS raw_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM raw_reports_{v})) AS distinct_rows)"
        )
    return " UNION ALL ".join(parts)


DUPLICATE_ROWS_AUDIT_SQL = _duplicate_rows_sql()


def _parse_sql(c: str) -> str:
    return duck_parse_report_ts(c)


UNPARSED_TIMESTAMP_QUARANTINE_SQL = f"""
SELECT layout, id, last_update FROM ({_raw_union_sql(['id', 'last_update'])})
WHERE {_parse_sql('last_update')} IS NULL
"""

RAW_ROW_VALIDATION_SQL = f"""
WITH r AS (SELECT * FROM ({_raw_union_sql(['id', 'country_region', 'last_update', 'confirmed', 'deaths',
                                           'recovered', 'active', 'latitude', 'longitude'])}))
SELECT layout, id, 'bad_timestamp' AS reason FROM r WHERE {_parse_sql('last_update')} IS NULL
UNION ALL SELECT layout, id, 'no_country' FROM r
  WHERE country_region IS NULL OR regexp_replace(country_region, '^{_WS}+|{_WS}+$', '', 'g') = ''
UNION ALL SELECT layout, id, 'no_confirmed' FROM r WHERE confirmed IS NULL
UNION ALL SELECT layout, id, 'negative_count' FROM r
  WHERE confirmed < 0 OR deaths < 0 OR recovered < 0 OR active < 0
UNION ALL SELECT layout, id, 'deaths_exceed_confirmed' FROM r WHERE deaths > confirmed
UNION ALL SELECT layout, id, 'bad_coordinates' FROM r
  WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
"""

PARSE_LAST_UPDATE_SQL = f"""
SELECT last_update, ts AS report_ts, CAST(ts AS DATE) AS report_date,
       strftime(ts, '%H:%M:%S') AS report_time
FROM (SELECT last_update, {_parse_sql('last_update')} AS ts
      FROM (SELECT DISTINCT last_update FROM ({_raw_union_sql(['last_update'])}) WHERE last_update IS NOT NULL))
"""

CONFLICTING_PLACE_REPORTS_SQL = """
SELECT combined_key, report_ts, count(*) AS rows, min(confirmed) AS min_confirmed, max(confirmed) AS max_confirmed
FROM reports WHERE report_ts IS NOT NULL GROUP BY combined_key, report_ts HAVING count(*) >= 2
"""

CUMULATIVE_DECREASE_ANOMALIES_SQL = """
SELECT combined_key, report_date, confirmed, prev AS previous_confirmed, prev - confirmed AS drop
FROM (SELECT combined_key, report_date, confirmed,
             lag(confirmed) OVER (PARTITION BY combined_key ORDER BY report_date) AS prev
      FROM (SELECT combined_key, report_date, max(confirmed) AS confirmed FROM reports
            WHERE report_date IS NOT NULL GROUP BY 1, 2 HAVING max(confirmed) IS NOT NULL))
WHERE confirmed < prev
"""

SAME_INSTANT_SPELLINGS_SQL = f"""
SELECT combined_key, report_ts, confirmed, count(*) AS rows FROM reports
GROUP BY {', '.join(REPORT_COLUMNS)} HAVING count(*) >= 2
"""

COUNTRY_NAME_VARIANTS_SQL = f"""
WITH c AS (SELECT country, count(*) AS rows,
                  lower(nfc_normalize(regexp_replace(country, '^{_WS}+|{_WS}+$', '', 'g'))) AS normalized
           FROM reports GROUP BY country)
SELECT country, normalized, rows FROM c
WHERE normalized IN (SELECT normalized FROM c GROUP BY normalized HAVING count(*) > 1)
"""

SNAPSHOT_ON_DATE_SQL = "SELECT * FROM reports WHERE report_date = DATE '2020-08-01'"

COUNTRY_REPORTING_LAG_SQL = """
SELECT country, report_date, count(*) AS reports,
       median(CAST(epoch(report_ts) AS BIGINT) % 86400) / 3600.0 AS median_update_hour
FROM reports WHERE report_ts IS NOT NULL GROUP BY country, report_date
"""

LATEST_REPORT_DATE_SQL = """
SELECT max(report_date) AS latest_date,
       (SELECT count(*) FROM reports WHERE report_date = (SELECT max(report_date) FROM reports)) AS rows_on_latest
FROM reports
"""


def country_measure_consistency(spark: SparkSession, root: str) -> DataFrame:
    """How many places of each country report impossible counts on each date."""
    return measure_consistency(load_reports(spark, root))


COUNTRY_MEASURE_CONSISTENCY_SQL = """
SELECT country, report_date, count(DISTINCT combined_key) AS places,
       count(DISTINCT combined_key) FILTER (deaths > confirmed) AS deaths_over_confirmed,
       count(DISTINCT combined_key) FILTER (recovered + deaths > confirmed) AS outcomes_over_confirmed
FROM reports WHERE report_date IS NOT NULL GROUP BY country, report_date
"""
