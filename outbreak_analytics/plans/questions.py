"""The daily-report questions: latest totals, rankings, growth and fatality statistics.

Each question has a DataFrame-level function taking the cleaned ``reports``
table and a job taking ``(spark, root)`` that builds ``reports`` from the raw
tables under ``root`` and answers it with the usual daily-report parameters.
Counts are cumulative snapshots: totals are read from one date and growth
is one date minus another; they add across places, never across days
(except where a question says it sums snapshots on purpose).

Results are unordered sets, to be sorted where they are shown; only top-k
questions order, to choose their rows.

Next to each job is its reference SQL over a relation ``reports``, used by
the tests to check the Spark plan against an independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.functions.timestamps import month_name
from outbreak_analytics.operators.aggregates import (
    means,
    peaks,
    period_change,
    rollup_with_total,
    totals,
)
from outbreak_analytics.operators.ranking import nth_ranked, top_k
from outbreak_analytics.operators.snapshot import as_date, known_places, of_country, snapshot
from outbreak_analytics.plans.cleaning import load_reports
from outbreak_analytics.sources.tables import read_lockdown_phases

PHASE_MEASURES = ("confirmed", "active", "recovered", "deaths")
SUMMARY_MEASURES = ("confirmed", "recovered", "active", "deaths")
FATALITY_COLUMNS = ("country", "province", "confirmed", "deaths", "case_fatality_ratio")


# --- DataFrame-level questions ---------------------------------------------


def confirmed_by_province(reports: DataFrame, on: str | dt.date) -> DataFrame:
    """Confirmed per known province on one date; same-named provinces of two countries merge."""
    rows = known_places(snapshot(reports, on))
    return totals(rows, ["province"], ["confirmed"])


def country_totals(reports: DataFrame, measure: str) -> DataFrame:
    """Latest-date sum of ``measure`` per country over places with a known province and country."""
    rows = known_places(snapshot(reports))
    return totals(rows, ["country"], [measure])


def province_summary(reports: DataFrame, country: str) -> DataFrame:
    """Latest-date sums of the four measures per province of one country, 'Unknown' included."""
    rows = of_country(snapshot(reports), country)
    return totals(rows, ["country", "province"], SUMMARY_MEASURES)


def worst_province_of(reports: DataFrame, country: str) -> DataFrame:
    """The province of ``country`` with the most confirmed cases on the latest date."""
    return top_k(province_summary(reports, country), "confirmed", 1, ["province"])


def nth_country(reports: DataFrame, n: int) -> DataFrame:
    """Countries holding dense rank ``n`` by latest confirmed total, all places counted."""
    per_country = totals(snapshot(reports), ["country"], ["confirmed"])
    return nth_ranked(per_country, "confirmed", n)


def new_cases(reports: DataFrame, country: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Confirmed on ``end`` minus confirmed on ``start`` for one country; always one row."""
    return period_change(of_country(reports, country), start, end, ["confirmed"], names=["new_cases"])


def change_by_country(reports: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Growth of confirmed and deaths per country from ``start`` to ``end``.

    Countries without a row on ``end`` are left out; a country missing on
    ``start`` gets NULL changes rather than its running total.
    """
    return period_change(
        reports, start, end, ["confirmed", "deaths"], by=["country"],
        names=["confirmed_change", "deaths_change"], require_end=True,
    )


def deaths_by_province(reports: DataFrame) -> DataFrame:
    """Latest-date deaths per known (province, country)."""
    rows = known_places(snapshot(reports))
    return totals(rows, ["province", "country"], ["deaths"])


def phase_growth(reports: DataFrame, phases: DataFrame, by_country: bool = False) -> DataFrame:
    """Change of the four measures across each lockdown phase, baseline its own first day.

    ``phases`` has ``phase, country_region, start_date, end_date``.  Each
    phase contributes its two boundary dates; reports join them on (country,
    date), so only rows on a boundary date are read, and one aggregation
    computes every phase.  The phase table is tiny and Spark broadcasts it
    on its measured size; a large one would be shuffle-joined instead.
    A phase whose country has no row on its end date gives no row; a
    repeated phase row counts once.
    """
    bounds = phases.select(
        F.col("phase"),
        F.col("country_region").alias("country"),
        F.explode(
            F.array(
                F.struct(F.col("start_date").alias("report_date"), F.lit(False).alias("is_end")),
                F.struct(F.col("end_date").alias("report_date"), F.lit(True).alias("is_end")),
            )
        ).alias("bound"),
    ).select("phase", "country", "bound.report_date", "bound.is_end").distinct()
    rows = reports.select("country", "report_date", *PHASE_MEASURES).join(
        bounds, ["country", "report_date"]
    )
    keys = ["country", "phase"] if by_country else ["phase"]
    is_end = F.col("is_end")
    aggs = [
        (F.sum(F.when(is_end, F.col(m))) - F.sum(F.when(~is_end, F.col(m)))).alias(m)
        for m in PHASE_MEASURES
    ]
    out = rows.groupBy(*keys).agg(*aggs, F.count(F.when(is_end, F.lit(1))).alias("_on_end"))
    return out.where(F.col("_on_end") > 0).select(*keys, *PHASE_MEASURES)


def peak_fatality(reports: DataFrame, country: str, k: int) -> DataFrame:
    """Top ``k`` provinces of a country by the highest fatality ratio they ever reported."""
    per_province = peaks(of_country(reports, country), ["province"], "case_fatality_ratio")
    return top_k(per_province, "case_fatality_ratio", k, ["province"])


def monthly_deaths(reports: DataFrame) -> DataFrame:
    """Deaths summed over every report row per country and month name.

    This adds running totals across the days of a month, and months of
    different years fall together: it is a summed-snapshot figure, not the
    deaths that occurred in the month.  See
    :func:`outbreak_analytics.plans.trends.monthly_new_cases` for true
    monthly growth.
    """
    rows = reports.select("country", month_name("report_date").alias("month"), "deaths")
    return totals(rows, ["country", "month"], ["deaths"])


def province_means(reports: DataFrame, on: str | dt.date) -> DataFrame:
    """Mean of the four measures per (country, province) over the rows of one date."""
    rows = snapshot(reports, on)
    return means(rows, ["country", "province"], ["confirmed", "active", "recovered", "deaths"])


def mean_fatality(reports: DataFrame) -> DataFrame:
    """Unweighted mean of the reported fatality ratio over all rows; always one row."""
    return reports.agg(F.avg("case_fatality_ratio").alias("avg_case_fatality_ratio"))


def high_fatality(reports: DataFrame, threshold: float | None = 2.77) -> DataFrame:
    """Report rows whose fatality ratio is strictly above ``threshold``, repeats kept.

    With ``threshold=None`` the overall mean ratio of the same rows is used,
    computed by a scalar subquery in the same plan.
    """
    limit = mean_fatality(reports).scalar() if threshold is None else F.lit(float(threshold))
    return reports.where(F.col("case_fatality_ratio") > limit).select(*FATALITY_COLUMNS)


def peak_incidence(reports: DataFrame, k: int) -> DataFrame:
    """Top ``k`` countries by the highest incidence rate any of their places reported."""
    return top_k(peaks(reports, ["country"], "incidence_rate"), "incidence_rate", k, ["country"])


def daily_rollup(reports: DataFrame, country: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Daily sums of one country over a date range plus a labelled total row."""
    rows = of_country(reports, country).where(
        F.col("report_date").between(as_date(start), as_date(end))
    )
    return rollup_with_total(rows, "report_date", PHASE_MEASURES)


# --- jobs over the stored raw tables ---------------------------------------


def confirmed_by_province_on_date(spark: SparkSession, root: str, on: str = "2020-10-17") -> DataFrame:
    """Confirmed cases per known province on one chosen date."""
    return confirmed_by_province(load_reports(spark, root), on)


def latest_confirmed_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Headline ranking: latest confirmed cases per country over known places."""
    return country_totals(load_reports(spark, root), "confirmed")


def latest_recovered_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Headline ranking: latest recovered cases per country over known places."""
    return country_totals(load_reports(spark, root), "recovered")


def latest_active_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Headline ranking: latest active cases per country over known places."""
    return country_totals(load_reports(spark, root), "active")


def latest_deaths_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Headline ranking: latest deaths per country over known places."""
    return country_totals(load_reports(spark, root), "deaths")


def latest_province_summary(spark: SparkSession, root: str, country: str = "India") -> DataFrame:
    """State-level report: latest four totals per province of one country."""
    return province_summary(load_reports(spark, root), country)


def worst_province(spark: SparkSession, root: str, country: str = "India") -> DataFrame:
    """The province of one country with the most confirmed cases on the latest date."""
    return worst_province_of(load_reports(spark, root), country)


def third_ranked_country(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Countries holding dense rank ``n`` by latest confirmed total."""
    return nth_country(load_reports(spark, root), n)


def us_august_new_cases(
    spark: SparkSession, root: str, start: str = "2020-08-01", end: str = "2020-08-30"
) -> DataFrame:
    """New confirmed US cases between two dates, from two cumulative snapshots."""
    return new_cases(load_reports(spark, root), "US", start, end)


def india_august_new_cases(
    spark: SparkSession, root: str, start: str = "2020-08-01", end: str = "2020-08-30"
) -> DataFrame:
    """New confirmed cases in India between two dates, from two cumulative snapshots."""
    return new_cases(load_reports(spark, root), "India", start, end)


def country_period_change(
    spark: SparkSession, root: str, start: str = "2020-08-01", end: str = "2020-08-30"
) -> DataFrame:
    """Growth of confirmed cases and deaths for every country between two dates."""
    return change_by_country(load_reports(spark, root), start, end)


def latest_deaths_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Province-level death ranking on the latest date."""
    return deaths_by_province(load_reports(spark, root))


def lockdown_phase_growth(spark: SparkSession, root: str, country: str = "India") -> DataFrame:
    """Change in the four measures across each national lockdown phase of one country."""
    phases = of_country(read_lockdown_phases(spark, root), country, "country_region")
    return phase_growth(load_reports(spark, root), phases)


def peak_fatality_by_province(spark: SparkSession, root: str, country: str = "India", k: int = 10) -> DataFrame:
    """Top provinces of one country by the highest fatality ratio they ever reported."""
    return peak_fatality(load_reports(spark, root), country, k)


def monthly_deaths_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per country and month name, summed over all report rows (summed snapshots)."""
    return monthly_deaths(load_reports(spark, root))


def province_means_on_date(spark: SparkSession, root: str, on: str = "2020-10-17") -> DataFrame:
    """Mean of the four measures per country and province on one date."""
    return province_means(load_reports(spark, root), on)


def mean_fatality_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of the reported fatality ratio over all report rows."""
    return mean_fatality(load_reports(spark, root))


def high_fatality_reports(spark: SparkSession, root: str, threshold: float = 2.77) -> DataFrame:
    """Every report row whose fatality ratio exceeds a fixed threshold."""
    return high_fatality(load_reports(spark, root), threshold)


def high_fatality_above_mean(spark: SparkSession, root: str) -> DataFrame:
    """Every report row whose fatality ratio exceeds the overall mean ratio."""
    return high_fatality(load_reports(spark, root), None)


def peak_incidence_by_country(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top countries by the highest incidence rate any of their places reported."""
    return peak_incidence(load_reports(spark, root), k)


def daily_rollup_with_total(
    spark: SparkSession, root: str, country: str = "India",
    start: str = "2020-03-25", end: str = "2020-04-14",
) -> DataFrame:
    """Daily totals of one country in a date range plus a labelled total row."""
    return daily_rollup(load_reports(spark, root), country, start, end)


# --- reference SQL over ``reports`` -----------------------------------------

_LATEST = "(SELECT max(report_date) FROM reports)"
_KNOWN = "province <> 'Unknown' AND country <> 'Unknown'"


def _country_totals_sql(measure: str) -> str:
    return (
        f"SELECT country, CAST(sum({measure}) AS BIGINT) AS {measure} FROM reports "
        f"WHERE report_date = {_LATEST} AND {_KNOWN} GROUP BY country"
    )


CONFIRMED_BY_PROVINCE_ON_DATE_SQL = (
    "SELECT province, CAST(sum(confirmed) AS BIGINT) AS confirmed FROM reports "
    f"WHERE report_date = DATE '2020-10-17' AND {_KNOWN} GROUP BY province"
)
LATEST_CONFIRMED_BY_COUNTRY_SQL = _country_totals_sql("confirmed")
LATEST_RECOVERED_BY_COUNTRY_SQL = _country_totals_sql("recovered")
LATEST_ACTIVE_BY_COUNTRY_SQL = _country_totals_sql("active")
LATEST_DEATHS_BY_COUNTRY_SQL = _country_totals_sql("deaths")

LATEST_PROVINCE_SUMMARY_SQL = f"""
SELECT country, province,
       CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(active) AS BIGINT) AS active, CAST(sum(deaths) AS BIGINT) AS deaths
FROM reports WHERE report_date = {_LATEST} AND country = 'India'
GROUP BY country, province
"""

WORST_PROVINCE_SQL = f"""
SELECT * FROM ({LATEST_PROVINCE_SUMMARY_SQL})
ORDER BY confirmed DESC NULLS LAST, province ASC LIMIT 1
"""

THIRD_RANKED_COUNTRY_SQL = f"""
SELECT country, confirmed, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT country, confirmed, dense_rank() OVER (ORDER BY confirmed DESC NULLS LAST) AS rnk
  FROM (SELECT country, CAST(sum(confirmed) AS BIGINT) AS confirmed FROM reports
        WHERE report_date = {_LATEST} GROUP BY country))
WHERE rnk = 3
"""


def _new_cases_sql(country: str) -> str:
    return f"""
SELECT CAST((SELECT sum(confirmed) FROM reports WHERE country = '{country}' AND report_date = DATE '2020-08-30')
          - (SELECT sum(confirmed) FROM reports WHERE country = '{country}' AND report_date = DATE '2020-08-01')
       AS BIGINT) AS new_cases
"""


US_AUGUST_NEW_CASES_SQL = _new_cases_sql("US")
INDIA_AUGUST_NEW_CASES_SQL = _new_cases_sql("India")

COUNTRY_PERIOD_CHANGE_SQL = """
SELECT country,
       CAST(sum(CASE WHEN report_date = DATE '2020-08-30' THEN confirmed END)
          - sum(CASE WHEN report_date = DATE '2020-08-01' THEN confirmed END) AS BIGINT) AS confirmed_change,
       CAST(sum(CASE WHEN report_date = DATE '2020-08-30' THEN deaths END)
          - sum(CASE WHEN report_date = DATE '2020-08-01' THEN deaths END) AS BIGINT) AS deaths_change
FROM reports GROUP BY country
HAVING count(*) FILTER (WHERE report_date = DATE '2020-08-30') > 0
"""

LATEST_DEATHS_BY_PROVINCE_SQL = (
    "SELECT province, country, CAST(sum(deaths) AS BIGINT) AS deaths FROM reports "
    f"WHERE report_date = {_LATEST} AND {_KNOWN} GROUP BY province, country"
)


def _phase_growth_sql(country_filter: str, with_country: bool) -> str:
    cols = ", ".join(
        f"CAST((SELECT sum({m}) FROM reports r WHERE r.country = p.country_region AND r.report_date = p.end_date)"
        f" - (SELECT sum({m}) FROM reports r WHERE r.country = p.country_region AND r.report_date = p.start_date)"
        f" AS BIGINT) AS {m}"
        for m in PHASE_MEASURES
    )
    lead = "p.country_region AS country, " if with_country else ""
    return f"""
SELECT {lead}p.phase, {cols}
FROM lockdown_phases p
WHERE {country_filter}
  AND EXISTS (SELECT 1 FROM reports r WHERE r.country = p.country_region AND r.report_date = p.end_date)
"""


LOCKDOWN_PHASE_GROWTH_SQL = _phase_growth_sql("p.country_region = 'India'", False)
LOCKDOWN_PHASE_GROWTH_ALL_COUNTRIES_SQL = _phase_growth_sql("TRUE", True)

PEAK_FATALITY_BY_PROVINCE_SQL = """
SELECT province, max(case_fatality_ratio) AS case_fatality_ratio FROM reports
WHERE country = 'India' GROUP BY province
ORDER BY case_fatality_ratio DESC NULLS LAST, province ASC LIMIT 10
"""

MONTHLY_DEATHS_BY_COUNTRY_SQL = """
SELECT country, strftime(report_date, '%B') AS month, CAST(sum(deaths) AS BIGINT) AS deaths
FROM reports GROUP BY country, strftime(report_date, '%B')
"""

PROVINCE_MEANS_ON_DATE_SQL = """
SELECT country, province, avg(confirmed) AS avg_confirmed, avg(active) AS avg_active,
       avg(recovered) AS avg_recovered, avg(deaths) AS avg_deaths
FROM reports WHERE report_date = DATE '2020-10-17' GROUP BY country, province
"""

MEAN_FATALITY_RATIO_SQL = "SELECT avg(case_fatality_ratio) AS avg_case_fatality_ratio FROM reports"

HIGH_FATALITY_REPORTS_SQL = """
SELECT country, province, confirmed, deaths, case_fatality_ratio FROM reports
WHERE case_fatality_ratio > 2.77
"""

HIGH_FATALITY_ABOVE_MEAN_SQL = """
SELECT country, province, confirmed, deaths, case_fatality_ratio FROM reports
WHERE case_fatality_ratio > (SELECT avg(case_fatality_ratio) FROM reports)
"""

PEAK_INCIDENCE_BY_COUNTRY_SQL = """
SELECT country, max(incidence_rate) AS incidence_rate FROM reports GROUP BY country
ORDER BY incidence_rate DESC NULLS LAST, country ASC LIMIT 5
"""

DAILY_ROLLUP_WITH_TOTAL_SQL = """
SELECT CASE WHEN grouping(report_date) = 1 THEN 'Total' ELSE strftime(report_date, '%Y-%m-%d') END AS label,
       CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(active) AS BIGINT) AS active,
       CAST(sum(recovered) AS BIGINT) AS recovered, CAST(sum(deaths) AS BIGINT) AS deaths
FROM reports
WHERE country = 'India' AND report_date BETWEEN DATE '2020-03-25' AND DATE '2020-04-14'
GROUP BY ROLLUP (report_date)
HAVING count(*) > 0
"""



def lockdown_phase_growth_all_countries(spark: SparkSession, root: str) -> DataFrame:
    """Change in the four measures across every lockdown phase of every listed country.

    The days between the first and the last phase boundary are picked before the
    reports are deduplicated, so only their rows are shuffled.
    """
    phases = read_lockdown_phases(spark, root)
    first, last = phases.agg(F.min("start_date"), F.max("end_date")).first()
    reports = load_reports(spark, root).where(F.col("report_date").between(F.lit(first), F.lit(last)))
    return phase_growth(reports, phases, by_country=True)
