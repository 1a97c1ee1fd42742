"""Trend series, growth indicators and chart datasets over the cleaned reports.

Running totals are turned into daily changes with window functions over
series already aggregated to one row per group and date.  Each analysis has
a DataFrame-level function over ``reports`` and a ``(spark, root)`` job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_analytics.functions.metrics import fatality_ratio, ratio
from outbreak_analytics.functions.text import normalized_fips
from outbreak_analytics.operators.aggregates import totals
from outbreak_analytics.operators.ranking import dense_ranked, top_k
from outbreak_analytics.operators.series import (
    daily_totals,
    previous_value,
    trailing_mean,
    value_days_before,
    with_change,
)
from outbreak_analytics.operators.snapshot import latest_date, of_country, snapshot
from outbreak_analytics.plans.cleaning import load_reports
from outbreak_analytics.plans.questions import PHASE_MEASURES, SUMMARY_MEASURES, province_summary
from outbreak_analytics.sources.tables import read_lockdown_phases

DAILY_MEASURES = ("confirmed", "deaths", "recovered", "active")


# --- DataFrame-level analyses -------------------------------------------------


def place_daily_new_cases(reports: DataFrame) -> DataFrame:
    """Per place and date: its largest confirmed value and the change since its previous date."""
    series = daily_totals(reports, ["combined_key"], "confirmed", how="max")
    return with_change(series, "confirmed", ["combined_key"]).select(
        "combined_key", "report_date", "confirmed", "new_cases"
    )


def daily_new_deaths(reports: DataFrame, days: int = 7) -> DataFrame:
    """Daily new deaths per country from its running death totals, with a trailing mean."""
    series = daily_totals(reports, ["country"], "deaths")
    changed = with_change(series, "deaths", ["country"], "new_deaths")
    return changed.select(
        "country", "report_date", "deaths", "new_deaths",
        trailing_mean("new_deaths", ["country"], days).alias("avg_7d"),
    )


def place_changes(reports: DataFrame, by: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Daily changes per group and date, summed from each place's own running totals.

    ``measures`` maps a running total to the name of its change.  A place's
    total on a date is its largest value there, its change the difference to its
    closest earlier date with a value; its first value is no change.  So a double
    report counts once, and a place that misses a date neither leaves nor enters
    the sum.  ``<measure>_seen`` is what places reported so far, each at its
    latest value.
    """
    place = [*by, "combined_key"]
    daily = (
        reports.where(F.col("report_date").isNotNull())
        .groupBy(*place, "report_date")
        .agg(*[F.max(m).alias(m) for m in measures])
    )
    before = Window.partitionBy(*place).orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    previous = {f"_{m}": F.last(m, ignorenulls=True).over(before) for m in measures}
    changes = [F.sum(F.col(m) - F.col(f"_{m}")).alias(name) for m, name in measures.items()]
    growth = [F.sum(F.col(m) - F.coalesce(f"_{m}", F.lit(0))).alias(f"{m}_grown") for m in measures]
    summed = daily.withColumns(previous).groupBy(*by, "report_date").agg(*changes, *growth)
    so_far = Window.partitionBy(*by).orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    seen = [F.sum(f"{m}_grown").over(so_far).alias(f"{m}_seen") for m in measures]
    return summed.select(*by, "report_date", *measures.values(), *seen)


def weekly_fatality(reports: DataFrame, days: int = 7) -> DataFrame:
    """Fatality ratio of the trailing ``days`` days per country: new deaths over new cases.

    Unlike the cumulative ratio it follows the current state of the outbreak.
    New deaths and cases come from :func:`place_changes`; the ratio is NULL when
    the window's new cases are not positive.
    """
    changes = place_changes(reports, ["country"], {"confirmed": "new_cases", "deaths": "new_deaths"})
    w = Window.partitionBy("country").orderBy(F.unix_date("report_date")).rangeBetween(-(days - 1), 0)
    sums = changes.select(
        "country", "report_date",
        F.sum("new_cases").over(w).alias("new_cases_7d"),
        F.sum("new_deaths").over(w).alias("new_deaths_7d"),
    )
    cfr = F.when(F.col("new_cases_7d") > 0, fatality_ratio("new_deaths_7d", "new_cases_7d"))
    return sums.withColumn("cfr_7d", cfr)


def accelerating_provinces(reports: DataFrame, weeks: int = 3, days: int = 7) -> DataFrame:
    """Provinces whose daily new cases rose in each of the last ``weeks`` weeks.

    New cases come from :func:`place_changes`.  Their sum over ``days`` days,
    divided by ``days``, is read on the table's latest date and on each date
    ``days`` apart before it; a province qualifies when all of them are present
    and each is larger than the one a week earlier.
    """
    by = ["country", "province"]
    changes = place_changes(reports, by, {"confirmed": "new_cases"})
    week = Window.partitionBy(*by).orderBy(F.unix_date("report_date")).rangeBetween(-(days - 1), 0)
    means = changes.withColumn("avg_7d", F.sum("new_cases").over(week) / days)
    last = latest_date(reports)
    names = [f"avg_7d_{i}w_ago" if i else "avg_7d_now" for i in range(weeks + 1)]
    picks = [
        F.max(F.when(F.col("report_date") == F.date_sub(last, i * days), F.col("avg_7d"))).alias(n)
        for i, n in enumerate(names)
    ]
    per_province = means.groupBy("country", "province").agg(*picks)
    rising = F.lit(True)
    for newer, older in zip(names, names[1:]):
        rising = rising & (F.col(newer) > F.col(older))
    return per_province.where(rising)


def recovery_ratio(reports: DataFrame) -> DataFrame:
    """Latest recovered as a share of latest confirmed per country, all places counted."""
    per_country = totals(snapshot(reports), ["country"], ["confirmed", "recovered"])
    return per_country.withColumn("recovery_ratio", ratio("recovered", "confirmed"))


def country_daily(reports: DataFrame) -> DataFrame:
    """Sums of the four measures and the number of rows per country and date."""
    return (
        reports.where(F.col("report_date").isNotNull())
        .groupBy("country", "report_date")
        .agg(*[F.sum(m).alias(m) for m in DAILY_MEASURES], F.count(F.lit(1)).alias("reports"))
    )


def country_confirmed_series(reports: DataFrame) -> DataFrame:
    """A country's confirmed total per date, dates with a NULL total skipped."""
    return daily_totals(reports, ["country"], "confirmed")


def rolling_new_cases(reports: DataFrame, days: int = 7) -> DataFrame:
    """Daily new cases per country and their trailing ``days``-day mean over present dates."""
    series = with_change(country_confirmed_series(reports), "confirmed", ["country"])
    return series.select(
        "country",
        "report_date",
        "new_cases",
        trailing_mean("new_cases", ["country"], days).alias("avg_7d"),
    )


def week_over_week(reports: DataFrame) -> DataFrame:
    """Each country's total against its total exactly seven days earlier."""
    series = country_confirmed_series(reports)
    before = value_days_before("confirmed", ["country"], 7)
    out = series.withColumn("confirmed_week_before", before)
    return out.withColumn(
        "growth", ratio("confirmed", "confirmed_week_before") - F.lit(1.0)
    ).select("country", "report_date", "confirmed", "confirmed_week_before", "growth")


def doubling_time(reports: DataFrame, by: tuple[str, ...] = ("country",), how: str = "sum") -> DataFrame:
    """Days from the latest earlier date holding at most half the latest total, per group."""
    by = list(by)
    series = daily_totals(reports, by, "confirmed", how)
    whole = Window.partitionBy(*by)
    marked = series.withColumns(
        {
            "latest_date": F.max("report_date").over(whole),
            "latest_total": F.max_by("confirmed", "report_date").over(whole),
        }
    )
    half_date = F.max(
        F.when(
            (F.col("report_date") < F.col("latest_date"))
            & (F.col("confirmed") * 2 <= F.col("latest_total")),
            F.col("report_date"),
        )
    )
    out = marked.groupBy(*by).agg(
        F.first("latest_date").alias("latest_date"),
        F.first("latest_total").alias("confirmed"),
        half_date.alias("half_date"),
    )
    days = F.when(F.col("confirmed") != 0, F.datediff("latest_date", "half_date"))
    return out.select(*by, "latest_date", "confirmed", days.cast("int").alias("doubling_days"))


def county_doubling(reports: DataFrame) -> DataFrame:
    """Doubling time of each US county, keyed by five-digit code; of two reports on a date the larger counts."""
    counties = reports.where(F.col("country") == "US").withColumn("fips", normalized_fips("fips")).where(
        F.col("fips").isNotNull()
    )
    return doubling_time(counties, ("fips",), how="max")


def peak_day(reports: DataFrame) -> DataFrame:
    """Largest single-day rise per country and the earliest date it happened."""
    rises = with_change(country_confirmed_series(reports), "confirmed", ["country"], "rise").where(
        F.col("rise").isNotNull()
    )
    best = F.max(F.struct(F.col("rise"), (-F.unix_date("report_date")).alias("neg_day")))
    out = rises.groupBy("country").agg(best.alias("best"))
    return out.select(
        "country",
        F.date_from_unix_date(-F.col("best.neg_day")).alias("peak_date"),
        F.col("best.rise").alias("peak_new_cases"),
    )


def province_share(reports: DataFrame) -> DataFrame:
    """Each province's share of its country's confirmed total on the latest date."""
    per_province = totals(snapshot(reports), ["country", "province"], ["confirmed"])
    country_sum = F.sum("confirmed").over(Window.partitionBy("country"))
    return per_province.withColumn("share", ratio(F.col("confirmed"), country_sum))


def place_activity(reports: DataFrame) -> DataFrame:
    """First and last report date, distinct report days and rows per place."""
    return reports.groupBy("combined_key").agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.countDistinct("report_date").alias("report_days"),
        F.count(F.lit(1)).alias("rows"),
    )


def reporting_streaks(reports: DataFrame) -> DataFrame:
    """Per place: days with a report, number of unbroken runs of days, and the longest run.

    Consecutive days share ``day number - rank`` (gaps and islands), so runs
    come from two aggregations around one window over each place's days.
    """
    days = (
        reports.where(F.col("report_date").isNotNull())
        .select("combined_key", "report_date")
        .distinct()
    )
    order = Window.partitionBy("combined_key").orderBy("report_date")
    islands = days.withColumn("island", F.unix_date("report_date") - F.row_number().over(order))
    runs = islands.groupBy("combined_key", "island").agg(F.count(F.lit(1)).alias("length"))
    return runs.groupBy("combined_key").agg(
        F.sum("length").alias("report_days"),
        F.count(F.lit(1)).alias("streaks"),
        F.max("length").alias("longest_streak"),
    )


def silent_places(reports: DataFrame, gap_days: int = 7) -> DataFrame:
    """Places whose last report is more than ``gap_days`` before the table's latest date."""
    last = (
        reports.where(F.col("report_date").isNotNull())
        .groupBy("combined_key")
        .agg(F.max("report_date").alias("last_date"))
    )
    silent = F.datediff(latest_date(reports), F.col("last_date"))
    return last.withColumn("days_silent", silent.cast("int")).where(F.col("days_silent") > gap_days)


def reporting_gaps(reports: DataFrame) -> DataFrame:
    """Calendar days without a report inside each place's reporting span, where any."""
    spans = (
        reports.where(F.col("report_date").isNotNull())
        .groupBy("combined_key")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.countDistinct("report_date").alias("report_days"),
        )
    )
    missing = (F.datediff("last_date", "first_date") + 1).cast("long") - F.col("report_days")
    return spans.withColumn("missing_days", missing).where(F.col("missing_days") > 0)


def monthly_new_cases(reports: DataFrame) -> DataFrame:
    """New cases per country and calendar month, from month-end running totals."""
    series = country_confirmed_series(reports).withColumn(
        "month", F.date_format("report_date", "yyyy-MM")
    )
    month_end = series.groupBy("country", "month").agg(
        F.max_by("confirmed", "report_date").alias("month_end_total")
    )
    w = Window.partitionBy("country").orderBy("month")
    return month_end.withColumn(
        "new_cases", F.col("month_end_total") - F.lag("month_end_total").over(w)
    )


def situation_report(reports: DataFrame) -> DataFrame:
    """Per country: latest totals, fatality ratio and the smoothed daily new cases there."""
    daily = (
        reports.where(F.col("report_date").isNotNull())
        .groupBy("country", "report_date")
        .agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"))
        .where(F.col("confirmed").isNotNull())
    )
    smoothed = with_change(daily, "confirmed", ["country"]).withColumn(
        "avg_new_7d", trailing_mean("new_cases", ["country"], 7)
    )
    last = smoothed.groupBy("country").agg(
        F.max_by(
            F.struct("report_date", "confirmed", "deaths", "avg_new_7d"), "report_date"
        ).alias("last")
    )
    return last.select(
        "country",
        F.col("last.report_date").alias("latest_date"),
        F.col("last.confirmed").alias("confirmed"),
        F.col("last.deaths").alias("deaths"),
        fatality_ratio("last.deaths", "last.confirmed").alias("cfr"),
        F.col("last.avg_new_7d").alias("avg_new_7d"),
    )


def province_ranks(reports: DataFrame) -> DataFrame:
    """Dense rank of provinces within their country by latest confirmed total."""
    per_province = totals(snapshot(reports), ["country", "province"], ["confirmed"])
    return dense_ranked(per_province, "confirmed", ["country"])


def density_map(reports: DataFrame, country: str) -> DataFrame:
    """Latest totals and mean coordinates per province of one country."""
    rows = of_country(snapshot(reports), country)
    return rows.groupBy("province").agg(
        *[F.sum(m).alias(m) for m in SUMMARY_MEASURES],
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )


def world_trend(reports: DataFrame) -> DataFrame:
    """Worldwide confirmed per date and the rise since the previous date present.

    The window has no partition; it runs over one row per calendar day.
    """
    per_date = (
        reports.where(F.col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(F.sum("confirmed").alias("confirmed"))
    )
    return per_date.withColumn("rise", F.col("confirmed") - previous_value("confirmed", []))


def top_countries_by(reports: DataFrame, measure: str, k: int, how: str = "sum") -> DataFrame:
    """The ``k`` countries with the largest latest-date sum (or max) of ``measure``, all places."""
    agg = {"sum": F.sum, "max": F.max}[how]
    per_country = snapshot(reports).groupBy("country").agg(agg(measure).alias(measure))
    return top_k(per_country, measure, k, ["country"])


def phase_trend(reports: DataFrame, phases: DataFrame, country: str) -> DataFrame:
    """Daily sums of one country, each date labelled with the lockdown phase covering it.

    Dates are aggregated first.  Each phase of the country is expanded into
    its days, so dates and phases meet in an equi-join on the date (the
    phase days are few and Spark broadcasts them on their measured size).
    """
    daily = (
        of_country(reports, country)
        .where(F.col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(*[F.sum(m).alias(m) for m in PHASE_MEASURES])
    )
    phase_days = (
        of_country(phases, country, "country_region")
        .select("phase", F.explode(F.sequence("start_date", "end_date")).alias("report_date"))
        .distinct()
    )
    return daily.join(phase_days, "report_date", "left").select("report_date", "phase", *PHASE_MEASURES)


# --- jobs over the stored raw tables ----------------------------------------


def daily_new_cases_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Daily new confirmed cases per place from consecutive running totals."""
    return place_daily_new_cases(load_reports(spark, root))


def country_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Four totals and report count per country and date, the base trend series."""
    return country_daily(load_reports(spark, root))


def daily_new_deaths_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily new deaths per country and their trailing seven-day mean."""
    return daily_new_deaths(load_reports(spark, root))


def case_fatality_trend_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day fatality ratio of new deaths over new cases per country and date."""
    return weekly_fatality(load_reports(spark, root))


def province_growth_acceleration(spark: SparkSession, root: str) -> DataFrame:
    """Provinces whose seven-day mean of new cases rose in each of the last three weeks."""
    return accelerating_provinces(load_reports(spark, root))


def recovery_ratio_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of latest confirmed cases reported recovered, per country."""
    return recovery_ratio(load_reports(spark, root))


def rolling_weekly_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """Daily new cases per country with their trailing seven-day mean."""
    return rolling_new_cases(load_reports(spark, root))


def week_over_week_growth(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week growth of each country's confirmed total."""
    return week_over_week(load_reports(spark, root))


def doubling_time_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Days each country took to double its confirmed total up to its latest date."""
    return doubling_time(load_reports(spark, root))


def county_doubling_time(spark: SparkSession, root: str) -> DataFrame:
    """Days each US county took to double its confirmed total up to its latest date."""
    return county_doubling(load_reports(spark, root))


def peak_day_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Date and size of each country's largest single-day rise."""
    return peak_day(load_reports(spark, root))


def province_share_of_country(spark: SparkSession, root: str) -> DataFrame:
    """Each province's share of its country's latest confirmed total."""
    return province_share(load_reports(spark, root))


def first_report_by_place(spark: SparkSession, root: str) -> DataFrame:
    """When each place first and last reported, on how many dates, in how many rows."""
    return place_activity(load_reports(spark, root))


def place_reporting_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive reporting days per place."""
    return reporting_streaks(load_reports(spark, root))


def stopped_reporting_places(spark: SparkSession, root: str, gap_days: int = 7) -> DataFrame:
    """Places silent for more than a week before the table's latest date."""
    return silent_places(load_reports(spark, root), gap_days)


def reporting_gaps_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Missing calendar days inside each place's reporting span."""
    return reporting_gaps(load_reports(spark, root))


def monthly_new_cases_by_country(spark: SparkSession, root: str) -> DataFrame:
    """True new cases per country and month from month-end running totals."""
    return monthly_new_cases(load_reports(spark, root))


def country_situation_report(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per country for a situation report."""
    return situation_report(load_reports(spark, root))


def province_rank_within_country(spark: SparkSession, root: str) -> DataFrame:
    """Per-country league tables of provinces by latest confirmed total."""
    return province_ranks(load_reports(spark, root))


def province_density_map(spark: SparkSession, root: str, country: str = "India") -> DataFrame:
    """Case-density map dataset: latest totals and mean coordinates per province."""
    return density_map(load_reports(spark, root), country)


def top_provinces(spark: SparkSession, root: str, country: str = "India", k: int = 10) -> DataFrame:
    """Chart dataset: the provinces of one country with most confirmed cases on the latest date."""
    return top_k(province_summary(load_reports(spark, root), country), "confirmed", k, ["province"])


def world_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Chart dataset: worldwide confirmed per date and its rise."""
    return world_trend(load_reports(spark, root))


def top_recovery_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Chart dataset: countries with most recoveries on the latest date, all places."""
    return top_countries_by(load_reports(spark, root), "recovered", k)


def top_incidence_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Chart dataset: countries by highest incidence rate on the latest date."""
    return top_countries_by(load_reports(spark, root), "incidence_rate", k, how="max")


def phase_daily_trend(spark: SparkSession, root: str, country: str = "India") -> DataFrame:
    """Chart dataset: one country's daily totals labelled by lockdown phase."""
    return phase_trend(load_reports(spark, root), read_lockdown_phases(spark, root), country)


# --- reference SQL over ``reports`` -----------------------------------------

_LATEST = "(SELECT max(report_date) FROM reports)"

_COUNTRY_SERIES = """
SELECT country, report_date, CAST(sum(confirmed) AS BIGINT) AS confirmed FROM reports
WHERE report_date IS NOT NULL GROUP BY country, report_date HAVING sum(confirmed) IS NOT NULL
"""

DAILY_NEW_CASES_BY_PLACE_SQL = """
SELECT combined_key, report_date, confirmed,
       confirmed - lag(confirmed) OVER (PARTITION BY combined_key ORDER BY report_date) AS new_cases
FROM (SELECT combined_key, report_date, max(confirmed) AS confirmed FROM reports
      WHERE report_date IS NOT NULL GROUP BY combined_key, report_date HAVING max(confirmed) IS NOT NULL)
"""

DAILY_NEW_DEATHS_BY_COUNTRY_SQL = """
WITH s AS (SELECT country, report_date, CAST(sum(deaths) AS BIGINT) AS deaths FROM reports
           WHERE report_date IS NOT NULL GROUP BY country, report_date HAVING sum(deaths) IS NOT NULL),
c AS (SELECT *, deaths - lag(deaths) OVER (PARTITION BY country ORDER BY report_date) AS new_deaths FROM s)
SELECT a.country, a.report_date, a.deaths, a.new_deaths,
       (SELECT avg(b.new_deaths) FROM c b WHERE b.country = a.country
          AND b.report_date BETWEEN a.report_date - INTERVAL 6 DAY AND a.report_date) AS avg_7d
FROM c a
"""

#: Changes per place; {by} lists the columns of a group.
_PLACE_CHANGES = """
p AS (SELECT {by}, combined_key, report_date, max(confirmed) AS c, max(deaths) AS d FROM reports
      WHERE report_date IS NOT NULL GROUP BY {by}, combined_key, report_date),
q AS (SELECT {by}, report_date, c - last_value(c IGNORE NULLS) OVER w AS nc, d - last_value(d IGNORE NULLS) OVER w AS nd
      FROM p WINDOW w AS (PARTITION BY {by}, combined_key ORDER BY report_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT {by}, report_date, sum(nc) AS nc, sum(nd) AS nd FROM q GROUP BY {by}, report_date)"""

CASE_FATALITY_TREND_BY_COUNTRY_SQL = f"""
WITH {_PLACE_CHANGES.format(by="country")},
s AS (SELECT a.country, a.report_date,
             (SELECT sum(b.nc) FROM c b WHERE b.country = a.country
                AND b.report_date BETWEEN a.report_date - INTERVAL 6 DAY AND a.report_date) AS new_cases_7d,
             (SELECT sum(b.nd) FROM c b WHERE b.country = a.country
                AND b.report_date BETWEEN a.report_date - INTERVAL 6 DAY AND a.report_date) AS new_deaths_7d
      FROM c a)
SELECT country, report_date, CAST(new_cases_7d AS BIGINT) AS new_cases_7d,
       CAST(new_deaths_7d AS BIGINT) AS new_deaths_7d,
       CASE WHEN new_cases_7d > 0 THEN new_deaths_7d * 100.0 / new_cases_7d END AS cfr_7d
FROM s
"""

PROVINCE_GROWTH_ACCELERATION_SQL = f"""
WITH {_PLACE_CHANGES.format(by="country, province")},
a AS (SELECT x.country, x.province, x.report_date,
             (SELECT sum(y.nc) / 7.0 FROM c y WHERE y.country = x.country AND y.province = x.province
                AND y.report_date BETWEEN x.report_date - INTERVAL 6 DAY AND x.report_date) AS avg_7d
      FROM c x),
w AS (SELECT country, province,
             max(CASE WHEN report_date = {_LATEST} THEN avg_7d END) AS avg_7d_now,
             max(CASE WHEN report_date = {_LATEST} - INTERVAL 7 DAY THEN avg_7d END) AS avg_7d_1w_ago,
             max(CASE WHEN report_date = {_LATEST} - INTERVAL 14 DAY THEN avg_7d END) AS avg_7d_2w_ago,
             max(CASE WHEN report_date = {_LATEST} - INTERVAL 21 DAY THEN avg_7d END) AS avg_7d_3w_ago
      FROM a GROUP BY country, province)
SELECT * FROM w
WHERE avg_7d_now > avg_7d_1w_ago AND avg_7d_1w_ago > avg_7d_2w_ago AND avg_7d_2w_ago > avg_7d_3w_ago
"""

RECOVERY_RATIO_BY_COUNTRY_SQL = f"""
SELECT country, confirmed, recovered,
       CASE WHEN confirmed = 0 THEN NULL ELSE recovered::DOUBLE / confirmed END AS recovery_ratio
FROM (SELECT country, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(recovered) AS BIGINT) AS recovered
      FROM reports WHERE report_date = {_LATEST} GROUP BY country)
"""

COUNTRY_DAILY_TOTALS_SQL = """
SELECT country, report_date,
       CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(sum(recovered) AS BIGINT) AS recovered, CAST(sum(active) AS BIGINT) AS active,
       count(*) AS reports
FROM reports WHERE report_date IS NOT NULL GROUP BY country, report_date
"""

ROLLING_WEEKLY_NEW_CASES_SQL = f"""
WITH s AS ({_COUNTRY_SERIES}),
c AS (SELECT country, report_date,
             confirmed - lag(confirmed) OVER (PARTITION BY country ORDER BY report_date) AS new_cases FROM s)
SELECT a.country, a.report_date, a.new_cases,
       (SELECT avg(b.new_cases) FROM c b WHERE b.country = a.country
          AND b.report_date BETWEEN a.report_date - INTERVAL 6 DAY AND a.report_date) AS avg_7d
FROM c a
"""

WEEK_OVER_WEEK_GROWTH_SQL = f"""
WITH s AS ({_COUNTRY_SERIES})
SELECT a.country, a.report_date, a.confirmed, b.confirmed AS confirmed_week_before,
       CASE WHEN b.confirmed IS NULL OR b.confirmed = 0 THEN NULL
            ELSE a.confirmed::DOUBLE / b.confirmed - 1 END AS growth
FROM s a LEFT JOIN s b ON a.country = b.country AND b.report_date = a.report_date - INTERVAL 7 DAY
"""

DOUBLING_TIME_BY_COUNTRY_SQL = f"""
WITH s AS ({_COUNTRY_SERIES}),
l AS (SELECT country, max(report_date) AS latest_date, arg_max(confirmed, report_date) AS confirmed
      FROM s GROUP BY country)
SELECT l.country, l.latest_date, l.confirmed,
       CASE WHEN l.confirmed = 0 THEN NULL ELSE
         CAST(date_diff('day', (SELECT max(s.report_date) FROM s WHERE s.country = l.country
              AND s.report_date < l.latest_date AND s.confirmed * 2 <= l.confirmed), l.latest_date) AS INTEGER)
       END AS doubling_days
FROM l
"""

COUNTY_DOUBLING_TIME_SQL = """
WITH s AS (SELECT lpad(regexp_extract(fips, '^([0-9]{1,5})(\\.0+)?$', 1), 5, '0') AS fips, report_date,
                  CAST(max(confirmed) AS BIGINT) AS confirmed
           FROM reports WHERE country = 'US' AND regexp_full_match(fips, '[0-9]{1,5}(\\.0+)?')
             AND report_date IS NOT NULL
           GROUP BY 1, 2 HAVING max(confirmed) IS NOT NULL),
l AS (SELECT fips, max(report_date) AS latest_date, arg_max(confirmed, report_date) AS confirmed
      FROM s GROUP BY fips)
SELECT l.fips, l.latest_date, l.confirmed,
       CASE WHEN l.confirmed = 0 THEN NULL ELSE
         CAST(date_diff('day', (SELECT max(s.report_date) FROM s WHERE s.fips = l.fips
              AND s.report_date < l.latest_date AND s.confirmed * 2 <= l.confirmed), l.latest_date) AS INTEGER)
       END AS doubling_days
FROM l
"""

PEAK_DAY_BY_COUNTRY_SQL = f"""
WITH s AS ({_COUNTRY_SERIES}),
r AS (SELECT country, report_date,
             confirmed - lag(confirmed) OVER (PARTITION BY country ORDER BY report_date) AS rise FROM s),
m AS (SELECT country, max(rise) AS peak FROM r WHERE rise IS NOT NULL GROUP BY country)
SELECT m.country, min(r.report_date) AS peak_date, m.peak AS peak_new_cases
FROM m JOIN r ON r.country = m.country AND r.rise = m.peak GROUP BY m.country, m.peak
"""

PROVINCE_SHARE_OF_COUNTRY_SQL = f"""
WITH p AS (SELECT country, province, CAST(sum(confirmed) AS BIGINT) AS confirmed FROM reports
           WHERE report_date = {_LATEST} GROUP BY country, province)
SELECT country, province, confirmed,
       CASE WHEN sum(confirmed) OVER (PARTITION BY country) = 0 THEN NULL
            ELSE confirmed::DOUBLE / sum(confirmed) OVER (PARTITION BY country) END AS share
FROM p
"""

FIRST_REPORT_BY_PLACE_SQL = """
SELECT combined_key, min(report_date) AS first_date, max(report_date) AS last_date,
       count(DISTINCT report_date) AS report_days, count(*) AS rows
FROM reports GROUP BY combined_key
"""

PLACE_REPORTING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT combined_key, report_date FROM reports WHERE report_date IS NOT NULL),
i AS (SELECT combined_key,
             date_diff('day', DATE '1970-01-01', report_date)
               - row_number() OVER (PARTITION BY combined_key ORDER BY report_date) AS island FROM d),
r AS (SELECT combined_key, island, count(*) AS length FROM i GROUP BY combined_key, island)
SELECT combined_key, CAST(sum(length) AS BIGINT) AS report_days, count(*) AS streaks,
       max(length) AS longest_streak
FROM r GROUP BY combined_key
"""

STOPPED_REPORTING_PLACES_SQL = f"""
SELECT combined_key, max(report_date) AS last_date,
       CAST(date_diff('day', max(report_date), {_LATEST}) AS INTEGER) AS days_silent
FROM reports WHERE report_date IS NOT NULL GROUP BY combined_key
HAVING date_diff('day', max(report_date), {_LATEST}) > 7
"""

REPORTING_GAPS_BY_PLACE_SQL = """
SELECT * FROM (
  SELECT combined_key, min(report_date) AS first_date, max(report_date) AS last_date,
         count(DISTINCT report_date) AS report_days,
         date_diff('day', min(report_date), max(report_date)) + 1 - count(DISTINCT report_date) AS missing_days
  FROM reports WHERE report_date IS NOT NULL GROUP BY combined_key)
WHERE missing_days > 0
"""

MONTHLY_NEW_CASES_BY_COUNTRY_SQL = f"""
WITH s AS ({_COUNTRY_SERIES}),
m AS (SELECT country, strftime(report_date, '%Y-%m') AS month,
             arg_max(confirmed, report_date) AS month_end_total FROM s GROUP BY 1, 2)
SELECT country, month, month_end_total,
       month_end_total - lag(month_end_total) OVER (PARTITION BY country ORDER BY month) AS new_cases
FROM m
"""

COUNTRY_SITUATION_REPORT_SQL = f"""
WITH d AS (SELECT country, report_date, CAST(sum(confirmed) AS BIGINT) AS confirmed,
                  CAST(sum(deaths) AS BIGINT) AS deaths
           FROM reports WHERE report_date IS NOT NULL GROUP BY country, report_date
           HAVING sum(confirmed) IS NOT NULL),
c AS (SELECT *, confirmed - lag(confirmed) OVER (PARTITION BY country ORDER BY report_date) AS new_cases FROM d),
a AS (SELECT x.*, (SELECT avg(y.new_cases) FROM c y WHERE y.country = x.country
                   AND y.report_date BETWEEN x.report_date - INTERVAL 6 DAY AND x.report_date) AS avg_new_7d
      FROM c x),
l AS (SELECT country, max(report_date) AS latest_date FROM d GROUP BY country)
SELECT a.country, a.report_date AS latest_date, a.confirmed, a.deaths,
       CASE WHEN a.confirmed = 0 THEN NULL ELSE a.deaths * 100.0 / a.confirmed END AS cfr,
       a.avg_new_7d
FROM a JOIN l ON a.country = l.country AND a.report_date = l.latest_date
"""

PROVINCE_RANK_WITHIN_COUNTRY_SQL = f"""
SELECT country, province, confirmed,
       CAST(dense_rank() OVER (PARTITION BY country ORDER BY confirmed DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT country, province, CAST(sum(confirmed) AS BIGINT) AS confirmed FROM reports
      WHERE report_date = {_LATEST} GROUP BY country, province)
"""

PROVINCE_DENSITY_MAP_SQL = f"""
SELECT province, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(active) AS BIGINT) AS active, CAST(sum(deaths) AS BIGINT) AS deaths,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM reports WHERE report_date = {_LATEST} AND country = 'India' GROUP BY province
"""

TOP_PROVINCES_SQL = f"""
SELECT country, province,
       CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(active) AS BIGINT) AS active, CAST(sum(deaths) AS BIGINT) AS deaths
FROM reports WHERE report_date = {_LATEST} AND country = 'India'
GROUP BY country, province ORDER BY confirmed DESC NULLS LAST, province ASC LIMIT 10
"""

WORLD_DAILY_TREND_SQL = """
SELECT report_date, confirmed, confirmed - lag(confirmed) OVER (ORDER BY report_date) AS rise
FROM (SELECT report_date, CAST(sum(confirmed) AS BIGINT) AS confirmed FROM reports
      WHERE report_date IS NOT NULL GROUP BY report_date)
"""

TOP_RECOVERY_COUNTRIES_SQL = f"""
SELECT country, CAST(sum(recovered) AS BIGINT) AS recovered FROM reports
WHERE report_date = {_LATEST} GROUP BY country
ORDER BY recovered DESC NULLS LAST, country ASC LIMIT 10
"""

TOP_INCIDENCE_COUNTRIES_SQL = f"""
SELECT country, max(incidence_rate) AS incidence_rate FROM reports
WHERE report_date = {_LATEST} GROUP BY country
ORDER BY incidence_rate DESC NULLS LAST, country ASC LIMIT 10
"""

PHASE_DAILY_TREND_SQL = """
SELECT d.report_date, p.phase, d.confirmed, d.active, d.recovered, d.deaths
FROM (SELECT report_date, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(active) AS BIGINT) AS active,
             CAST(sum(recovered) AS BIGINT) AS recovered, CAST(sum(deaths) AS BIGINT) AS deaths
      FROM reports WHERE country = 'India' AND report_date IS NOT NULL GROUP BY report_date) d
LEFT JOIN lockdown_phases p
  ON p.country_region = 'India' AND d.report_date BETWEEN p.start_date AND p.end_date
"""

