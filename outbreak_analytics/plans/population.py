"""Recomputed metrics and everything that joins the reports to the place lookup.

The lookup has one row per known place.  It is reduced to one row per join
key before joining, so a place listed twice never multiplies report rows,
and the join is an equi-join Spark can broadcast when the lookup is small
(by its measured size) or shuffle-join when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.functions.metrics import (
    active_cases,
    fatality_ratio,
    incidence_rate,
)
from outbreak_analytics.functions.text import normalized_fips
from outbreak_analytics.operators.ranking import top_k
from outbreak_analytics.operators.snapshot import latest_date, snapshot
from outbreak_analytics.plans.cleaning import load_reports
from outbreak_analytics.schema import UNKNOWN
from outbreak_analytics.sinks.buckets import join_buckets, stored_in_buckets
from outbreak_analytics.sources.tables import read_place_lookup

PLACE_KEYS = ("country", "province", "admin")


# --- DataFrame-level analyses -------------------------------------------------


def with_active_recomputed(reports: DataFrame) -> DataFrame:
    """Every report with active recomputed beside the reported value."""
    return reports.select(
        "combined_key", "report_ts", "confirmed", "recovered", "deaths", "active",
        active_cases("confirmed", "recovered", "deaths").alias("active_computed"),
    )


def active_mismatches(reports: DataFrame) -> DataFrame:
    """Reports whose stated active count differs from the recomputed one."""
    both = with_active_recomputed(reports).where(
        F.col("active").isNotNull()
        & F.col("active_computed").isNotNull()
        & (F.col("active") != F.col("active_computed"))
    )
    return both.select(
        "combined_key", "report_ts", "active", "active_computed",
        (F.col("active") - F.col("active_computed")).alias("difference"),
    )


def with_fatality_recomputed(reports: DataFrame) -> DataFrame:
    """Every report with the fatality ratio recomputed beside the reported value."""
    return reports.select(
        "combined_key", "report_date", "confirmed", "deaths", "case_fatality_ratio",
        fatality_ratio("deaths", "confirmed").alias("cfr_computed"),
    )


def lookup_by_place(lookup: DataFrame) -> DataFrame:
    """One lookup row per (country, province, admin) key: the smallest uid's population.

    A NULL province or admin in the lookup reads as ``'Unknown'``, the way
    the reports spell a missing one.
    """
    keyed = lookup.select(
        F.col("country_region").alias("country"),
        F.coalesce("province_state", F.lit(UNKNOWN)).alias("province"),
        F.coalesce("admin2", F.lit(UNKNOWN)).alias("admin"),
        "uid",
        "population",
    ).where(F.col("country").isNotNull())
    return keyed.groupBy(*PLACE_KEYS).agg(
        F.min_by(F.struct("population"), "uid").alias("best")
    ).select(*PLACE_KEYS, F.col("best.population").alias("population"))


def _with_incidence(joined: DataFrame) -> DataFrame:
    return joined.select(
        "combined_key", "report_date", "confirmed", "population",
        incidence_rate("confirmed", "population").alias("incidence_rate"),
    )


def with_population(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every report with its place's population (NULL when unmatched) and incidence."""
    return _with_incidence(reports.join(lookup_by_place(lookup), list(PLACE_KEYS), "left"))


def unmatched_places(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Report places with no lookup entry, and how many report rows each has."""
    places = reports.groupBy(*PLACE_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    keys = lookup_by_place(lookup).select(*PLACE_KEYS)
    return places.join(keys, list(PLACE_KEYS), "left_anti")


def duplicate_lookup_places(lookup: DataFrame) -> DataFrame:
    """Lookup places listed more than once (NULL keys equal), with their uid and population range."""
    return (
        lookup.groupBy("country_region", "province_state", "admin2")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("uid").alias("min_uid"),
            F.min("population").alias("min_population"),
            F.max("population").alias("max_population"),
        )
        .where(F.col("entries") >= 2)
    )


def country_population(lookup: DataFrame) -> DataFrame:
    """Population per lookup country, each uid counted once."""
    per_uid = lookup.groupBy("country_region", "uid").agg(F.max("population").alias("population"))
    return per_uid.groupBy(F.col("country_region").alias("country")).agg(
        F.sum("population").alias("population")
    )


def per_capita_ranking(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Latest confirmed per country and per 100,000 residents of the lookup's places."""
    per_country = snapshot(reports).groupBy("country").agg(F.sum("confirmed").alias("confirmed"))
    joined = per_country.join(country_population(lookup), "country", "left")
    return joined.select(
        "country", "confirmed", "population",
        incidence_rate("confirmed", "population").alias("cases_per_100k"),
    )


def hotspots(reports: DataFrame, lookup: DataFrame, days: int = 14, k: int = 20) -> DataFrame:
    """Provinces with the most new cases per 100,000 residents over the last ``days`` days.

    Only rows of the latest date and of ``days`` earlier are read; both
    totals come out of one aggregation.
    """
    last = latest_date(reports)
    first = F.date_sub(last, days)
    d = F.col("report_date")
    rows = reports.where((d == last) | (d == first))
    per_province = rows.groupBy("country", "province").agg(
        F.sum(F.when(d == last, F.col("confirmed"))).alias("total_last"),
        F.sum(F.when(d == first, F.col("confirmed"))).alias("total_first"),
    ).where(F.col("total_last").isNotNull())
    population = (
        lookup.where(F.col("population").isNotNull())
        .groupBy(F.col("country_region").alias("country"), F.col("province_state").alias("province"))
        .agg(F.sum("population").alias("population"))
    )
    joined = per_province.join(population, ["country", "province"], "left")
    rise = F.col("total_last") - F.col("total_first")
    scored = joined.select(
        "country", "province", rise.alias("rise_14d"), "population",
        incidence_rate(rise, "population").alias("per_100k"),
    )
    return top_k(scored, "per_100k", k, ["country", "province"])


def county_hotspots(reports: DataFrame, lookup: DataFrame, days: int = 14, k: int = 20) -> DataFrame:
    """US counties with the most new cases per 100,000 residents over the last ``days`` days.

    Counties are keyed by their normalised five-digit code on both sides;
    the lookup is reduced to one population per code (smallest uid) first.  Of two
    reports of a county on one date the larger counts.
    """
    last = latest_date(reports)
    first = F.date_sub(last, days)
    d = F.col("report_date")
    rows = reports.where((F.col("country") == "US") & ((d == last) | (d == first))).withColumn(
        "fips5", normalized_fips("fips")
    ).where(F.col("fips5").isNotNull())
    per_county = rows.groupBy("fips5").agg(
        F.max(F.when(d == last, F.col("confirmed"))).alias("total_last"),
        F.max(F.when(d == first, F.col("confirmed"))).alias("total_first"),
        F.max(F.when(d == last, F.col("admin"))).alias("admin"),
        F.max(F.when(d == last, F.col("province"))).alias("province"),
    ).where(F.col("total_last").isNotNull())
    population = (
        lookup.where(F.col("country_region") == "US")
        .withColumn("fips5", normalized_fips("fips"))
        .where(F.col("fips5").isNotNull())
        .groupBy("fips5")
        .agg(F.min_by(F.struct("population"), "uid").alias("p"))
        .select("fips5", F.col("p.population").alias("population"))
    )
    rise = F.col("total_last") - F.col("total_first")
    scored = per_county.join(population, "fips5", "left").select(
        F.col("fips5").alias("fips"), "admin", "province", rise.alias("rise_14d"), "population",
        incidence_rate(rise, "population").alias("per_100k"),
    )
    return top_k(scored, "per_100k", k, ["fips"])


# --- jobs over the stored raw tables ----------------------------------------


def active_recomputed(spark: SparkSession, root: str) -> DataFrame:
    """Active cases recomputed for every report beside the reported value."""
    return with_active_recomputed(load_reports(spark, root))


def active_mismatch_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports whose active count disagrees with confirmed - recovered - deaths."""
    return active_mismatches(load_reports(spark, root))


def fatality_ratio_recomputed(spark: SparkSession, root: str) -> DataFrame:
    """Case fatality ratio recomputed for every report beside the reported value."""
    return with_fatality_recomputed(load_reports(spark, root))


def incidence_from_population(spark: SparkSession, root: str) -> DataFrame:
    """Cases per 100,000 residents for every report, from the place lookup."""
    return with_population(load_reports(spark, root), read_place_lookup(spark, root))


def incidence_from_stored_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Incidence of every report from two tables that are both stored by place and so joined without moving a row.

    Storing costs one shuffle; every later join by place costs none.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    reports = stored_in_buckets(load_reports(spark, root), "reports_by_place", PLACE_KEYS, buckets)
    places = stored_in_buckets(lookup_by_place(read_place_lookup(spark, root)), "lookup_by_place", PLACE_KEYS, buckets)
    return _with_incidence(join_buckets(reports, places, PLACE_KEYS))


def unmatched_lookup_places(spark: SparkSession, root: str) -> DataFrame:
    """Report places that find no entry in the place lookup."""
    return unmatched_places(load_reports(spark, root), read_place_lookup(spark, root))


def lookup_duplicate_places(spark: SparkSession, root: str) -> DataFrame:
    """Places listed more than once in the place lookup."""
    return duplicate_lookup_places(read_place_lookup(spark, root))


def per_capita_country_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Latest confirmed cases per 100,000 residents by country."""
    return per_capita_ranking(load_reports(spark, root), read_place_lookup(spark, root))


def us_county_hotspots(spark: SparkSession, root: str, days: int = 14, k: int = 20) -> DataFrame:
    """US counties with the most new cases per 100,000 residents over the last two weeks."""
    return county_hotspots(load_reports(spark, root), read_place_lookup(spark, root), days, k)


def hotspot_provinces(spark: SparkSession, root: str, days: int = 14, k: int = 20) -> DataFrame:
    """Provinces with the most new cases per 100,000 residents over the last two weeks."""
    return hotspots(load_reports(spark, root), read_place_lookup(spark, root), days, k)


# --- reference SQL over ``reports`` and ``place_lookup`` ----------------------

_LATEST = "(SELECT max(report_date) FROM reports)"

_LOOKUP_BY_PLACE = """
SELECT country_region AS country,
       coalesce(province_state, 'Unknown') AS province,
       coalesce(admin2, 'Unknown') AS admin,
       arg_min(population, uid) AS population
FROM place_lookup WHERE country_region IS NOT NULL GROUP BY 1, 2, 3
"""

ACTIVE_RECOMPUTED_SQL = """
SELECT combined_key, report_ts, confirmed, recovered, deaths, active,
       confirmed - recovered - deaths AS active_computed FROM reports
"""

ACTIVE_MISMATCH_REPORTS_SQL = """
SELECT combined_key, report_ts, active, confirmed - recovered - deaths AS active_computed,
       active - (confirmed - recovered - deaths) AS difference
FROM reports WHERE active IS NOT NULL AND confirmed - recovered - deaths IS NOT NULL
  AND active <> confirmed - recovered - deaths
"""

FATALITY_RATIO_RECOMPUTED_SQL = """
SELECT combined_key, report_date, confirmed, deaths, case_fatality_ratio,
       CASE WHEN confirmed = 0 THEN NULL ELSE deaths * 100.0 / confirmed END AS cfr_computed
FROM reports
"""

INCIDENCE_FROM_POPULATION_SQL = f"""
SELECT r.combined_key, r.report_date, r.confirmed, l.population,
       CASE WHEN l.population = 0 THEN NULL ELSE r.confirmed * 100000.0 / l.population END AS incidence_rate
FROM reports r LEFT JOIN ({_LOOKUP_BY_PLACE}) l
  ON r.country = l.country AND r.province = l.province AND r.admin = l.admin
"""

UNMATCHED_LOOKUP_PLACES_SQL = f"""
SELECT r.country, r.province, r.admin, count(*) AS rows
FROM reports r WHERE NOT EXISTS (
  SELECT 1 FROM ({_LOOKUP_BY_PLACE}) l
  WHERE r.country = l.country AND r.province = l.province AND r.admin = l.admin)
GROUP BY r.country, r.province, r.admin
"""

LOOKUP_DUPLICATE_PLACES_SQL = """
SELECT country_region, province_state, admin2, count(*) AS entries, min(uid) AS min_uid,
       min(population) AS min_population, max(population) AS max_population
FROM place_lookup GROUP BY country_region, province_state, admin2 HAVING count(*) >= 2
"""

PER_CAPITA_COUNTRY_RANKING_SQL = f"""
WITH c AS (SELECT country, CAST(sum(confirmed) AS BIGINT) AS confirmed FROM reports
           WHERE report_date = {_LATEST} GROUP BY country),
p AS (SELECT country_region AS country, CAST(sum(population) AS BIGINT) AS population
      FROM (SELECT DISTINCT country_region, uid, population FROM place_lookup) GROUP BY country_region)
SELECT c.country, c.confirmed, p.population,
       CASE WHEN p.population = 0 THEN NULL ELSE c.confirmed * 100000.0 / p.population END AS cases_per_100k
FROM c LEFT JOIN p ON c.country = p.country
"""

HOTSPOT_PROVINCES_SQL = f"""
WITH t AS (SELECT country, province,
                  sum(CASE WHEN report_date = {_LATEST} THEN confirmed END) AS total_last,
                  sum(CASE WHEN report_date = {_LATEST} - INTERVAL 14 DAY THEN confirmed END) AS total_first
           FROM reports GROUP BY country, province),
p AS (SELECT country_region AS country, province_state AS province, sum(population) AS population
      FROM place_lookup WHERE population IS NOT NULL GROUP BY 1, 2),
s AS (SELECT t.country, t.province, CAST(t.total_last - t.total_first AS BIGINT) AS rise_14d,
             CAST(p.population AS BIGINT) AS population,
             CASE WHEN p.population = 0 THEN NULL
                  ELSE (t.total_last - t.total_first) * 100000.0 / p.population END AS per_100k
      FROM t LEFT JOIN p ON t.country = p.country AND t.province = p.province
      WHERE t.total_last IS NOT NULL)
SELECT * FROM s ORDER BY per_100k DESC NULLS LAST, country ASC, province ASC LIMIT 20
"""

_FIPS5 = "lpad(regexp_extract({c}, '^([0-9]{{1,5}})(\\.0+)?$', 1), 5, '0')"

US_COUNTY_HOTSPOTS_SQL = f"""
WITH r AS (SELECT *, {_FIPS5.format(c='fips')} AS fips5 FROM reports
           WHERE country = 'US' AND regexp_full_match(fips, '[0-9]{{1,5}}(\\.0+)?')),
t AS (SELECT fips5,
             max(CASE WHEN report_date = {_LATEST} THEN confirmed END) AS total_last,
             max(CASE WHEN report_date = {_LATEST} - INTERVAL 14 DAY THEN confirmed END) AS total_first,
             max(CASE WHEN report_date = {_LATEST} THEN admin END) AS admin,
             max(CASE WHEN report_date = {_LATEST} THEN province END) AS province
      FROM r GROUP BY fips5),
p AS (SELECT {_FIPS5.format(c='fips')} AS fips5, arg_min(population, uid) AS population
      FROM place_lookup WHERE country_region = 'US' AND regexp_full_match(fips, '[0-9]{{1,5}}(\\.0+)?')
      GROUP BY 1),
s AS (SELECT t.fips5 AS fips, t.admin, t.province, CAST(t.total_last - t.total_first AS BIGINT) AS rise_14d,
             p.population,
             CASE WHEN p.population = 0 THEN NULL
                  ELSE (t.total_last - t.total_first) * 100000.0 / p.population END AS per_100k
      FROM t LEFT JOIN p ON t.fips5 = p.fips5 WHERE t.total_last IS NOT NULL)
SELECT * FROM s ORDER BY per_100k DESC NULLS LAST, fips ASC LIMIT 20
"""
