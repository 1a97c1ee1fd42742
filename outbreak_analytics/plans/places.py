"""Reports tied to known places, and what only such places can tell: true daily changes, waves, cases nearby.

Sources renamed countries, left out names and moved spaces over time, which
splits one place's running totals into several short series.  Here every
distinct spelling of a place is looked up once and the result is joined back
to the reports, so the work on names grows with the places and not with the
reports.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_analytics.functions.text import normalized_name
from outbreak_analytics.operators.snapshot import latest_date
from outbreak_analytics.plans.cleaning import load_reports
from outbreak_analytics.schema import UNKNOWN
from outbreak_analytics.sinks.paths import materialize
from outbreak_analytics.sources.tables import read_place_lookup

#: Country names of early reports and the names used since.
RENAMED_COUNTRIES = {
    "Mainland China": "China",
    "South Korea": "Korea, South",
    "UK": "United Kingdom",
    "Iran (Islamic Republic of)": "Iran",
    "Taipei and environs": "Taiwan*",
    "Czech Republic": "Czechia",
}
#: What tells the places of two report rows apart.
SPELLING = ("country", "province", "admin", "fips", "latitude", "longitude")
PLACE = ("uid", "country", "province", "admin", "population")
EARTH_RADIUS_KM = 6371.0
#: Known places whose days one task sorts, so that its memory doesn't grow with the number of places.
PLACES_PER_TASK = 1000


# --- DataFrame-level analyses -------------------------------------------------


def name_key(c: str) -> Column:
    """Trimmed, composed, lower-cased name; a missing one reads ``'unknown'``."""
    return F.coalesce(F.nullif(normalized_name(c), F.lit("")), F.lit(UNKNOWN.lower()))


def _with_keys(places: DataFrame) -> DataFrame:
    keyed = places.select("*", *[name_key(c).alias(f"{c}_key") for c in ("country", "province", "admin")])
    renamed = {old.lower(): new.lower() for old, new in RENAMED_COUNTRIES.items()}
    return keyed.replace(renamed, subset=["country_key"]).withColumn("code", F.expr("try_cast(fips as double)"))


def tied_to_places(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every report row with the ``uid``, names and population of its place.

    A row without country or province is placed by its exact coordinates;
    any other, or one that these don't place, by its names and, where both sides have
    one, its county code.  Rows of unknown places keep their names, with the
    country in the lookup's spelling, and have no ``uid``.
    """
    known = lookup.select(
        "uid", "population", "fips", "latitude", "longitude",
        F.col("country_region").alias("country"),
        F.coalesce("province_state", F.lit(UNKNOWN)).alias("province"),
        F.coalesce("admin2", F.lit(UNKNOWN)).alias("admin"),
    )
    known = _with_keys(known).withColumn("entry", F.struct(*PLACE))
    spellings = _with_keys(reports.select(*SPELLING).distinct())

    named = known.select(
        "country_key", "province_key", "admin_key", F.col("code").alias("known_code"), F.col("entry").alias("by_name")
    )
    same_code = F.coalesce(F.col("code") == F.col("known_code"), F.lit(True))
    keys = ["country_key", "province_key", "admin_key"]
    by_name = spellings.alias("s").join(
        named.alias("n"), [F.col(f"s.{k}") == F.col(f"n.{k}") for k in keys] + [same_code], "left"
    )
    # The smallest uid comes first in the order of entries.
    by_name = by_name.groupBy(*SPELLING, "s.country_key", "s.province_key").agg(F.min("by_name").alias("by_name"))

    located = known.where("latitude != 0 and longitude != 0").groupBy("latitude", "longitude")
    by_location = by_name.join(located.agg(F.min("entry").alias("there")), ["latitude", "longitude"], "left")
    nameless = (F.col("country_key") == UNKNOWN.lower()) | (F.col("province_key") == UNKNOWN.lower())
    entry = F.coalesce(F.when(nameless, F.col("there")), F.col("by_name"))

    countries = known.groupBy("country_key").agg(F.min("country").alias("known_country"))
    found = by_location.join(countries, "country_key", "left").select(
        *[F.col(c).alias(f"s_{c}") for c in SPELLING], entry.alias("entry"), "known_country"
    )
    same = [reports[c].eqNullSafe(found[f"s_{c}"]) for c in SPELLING]
    return reports.join(found, same, "left").select(
        F.col("entry.uid").alias("uid"),
        F.coalesce("entry.country", "known_country", "country").alias("country"),
        F.coalesce("entry.province", "province").alias("province"),
        F.coalesce("entry.admin", "admin").alias("admin"),
        "report_date", "report_ts", "confirmed", "deaths", "recovered", "active",
        F.col("entry.population").alias("population"),
    )


def place_totals(tied: DataFrame) -> DataFrame:
    """One row per known place and day with a report: the largest confirmed and deaths of that day."""
    dated = tied.where("uid is not null and report_date is not null and confirmed is not null")
    return dated.groupBy(*PLACE, "report_date").agg(F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths"))


def place_tasks(lookup: DataFrame) -> int:
    """How many tasks to deal the known places out to.

    Spark's own choice goes by the bytes of a shuffle, which say little here: the days
    of a place compress to a small part of what they take up while they are sorted.
    """
    return max(1, math.ceil(lookup.count() / PLACES_PER_TASK))


def filled_days(totals: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per known place and calendar day, from its first to its last report.

    A day without a report carries on the totals of the day before.  With ``tasks``,
    the places are dealt out to that many.
    """
    if tasks is not None:
        totals = totals.repartition(tasks, "uid")
    by_day = Window.partitionBy("uid").orderBy("report_date")
    last_day = F.coalesce(F.date_sub(F.lead("report_date").over(by_day), 1), F.col("report_date"))
    runs = totals.select(
        *PLACE, "confirmed", F.col("report_date").alias("first_day"), last_day.alias("last_day"),
        F.last("deaths", ignorenulls=True).over(by_day).alias("deaths"),
    )
    days = runs.select("*", F.explode(F.sequence("first_day", "last_day")).alias("report_date"))

    def rise(days_back: int) -> Column:
        return F.col("confirmed") - F.lag("confirmed", days_back).over(by_day)

    return days.select(
        *PLACE, "report_date", (F.col("report_date") == F.col("first_day")).alias("reported"),
        "confirmed", "deaths", rise(1).alias("new_cases"), (rise(7) / 7).alias("avg_7d"),
    )


def recent_rises(totals: DataFrame, periods: Sequence[int] = (14,)) -> DataFrame:
    """New cases of every known place over the latest days, without filling in the days between.

    ``periods`` are lengths in days of successive periods, the first ending on
    the latest day of all places: ``rise_1`` belongs to it, ``rise_2`` to the one
    before.  A place counts from its first report on.  ``current`` tells whether
    it still reported on the latest day.
    """
    latest = latest_date(totals)
    cuts = [0, *accumulate(periods)]
    as_of = [
        F.max(F.when(F.col("report_date") <= F.date_sub(latest, back), F.struct("report_date", "confirmed"))).alias(f"t{i}")
        for i, back in enumerate(cuts)
    ]
    first = F.min_by("confirmed", "report_date").alias("first")
    places = totals.groupBy(*PLACE).agg(*as_of, first)

    def rise(i: int) -> Column:
        return F.coalesce(F.col(f"t{i - 1}.confirmed") - F.coalesce(f"t{i}.confirmed", "first"), F.lit(0))

    return places.select(
        *PLACE, latest.alias("latest"), (F.col("t0.report_date") == latest).alias("current"),
        F.col("t0.confirmed").alias("confirmed"), *[rise(i).alias(f"rise_{i}") for i in range(1, len(cuts))],
    )


def country_new_cases(tied: DataFrame) -> DataFrame:
    """Daily new cases per country, summed from the changes of its places since their own last report."""
    dated = tied.where(f"report_date is not null and confirmed is not null and country != '{UNKNOWN}'")
    # Places without a uid are told apart by name; those with one have the same names on every row.
    place = ["uid", "country", "province", "admin"]
    totals = dated.groupBy(*place, "report_date").agg(F.max("confirmed").alias("confirmed"))
    change = F.col("confirmed") - F.lag("confirmed").over(Window.partitionBy(*place).orderBy("report_date"))
    daily = totals.withColumn("change", change).groupBy("country", "report_date").agg(
        F.count(F.lit(1)).alias("places"), F.sum("change").alias("new_cases")
    )
    series = Window.partitionBy("country").orderBy(F.unix_date("report_date"))
    week = F.coalesce(F.sum("new_cases").over(series.rangeBetween(-6, 0)), F.lit(0)) / 7
    first = F.min("report_date").over(Window.partitionBy("country"))
    return daily.withColumn("avg_7d", F.when(F.date_sub("report_date", 6) >= first, week))


def province_waves(
    days: DataFrame, threshold: float = 50.0, gap_days: int = 14, tasks: int | None = None
) -> DataFrame:
    """Outbreak waves per province: runs of days whose weekly incidence reaches ``threshold`` per 100,000.

    High days at most ``gap_days`` apart belong to one wave.  Places without a
    known population are left out.  With ``tasks``, the provinces are dealt out to
    that many.
    """
    province = ["country", "province"]
    # Each place has no change on its first day only, so that day's rows count every resident once.
    residents = F.sum(F.when(F.col("new_cases").isNull(), F.col("population")))
    daily = days.where("population > 0").groupBy(*province, "report_date").agg(
        F.coalesce(F.sum("new_cases"), F.lit(0)).alias("cases"), residents.alias("residents")
    )
    if tasks is not None:
        daily = daily.repartition(tasks, *province)
    series = Window.partitionBy(*province).orderBy(F.unix_date("report_date"))
    everyone = F.sum("residents").over(Window.partitionBy(*province))
    incidence = F.sum("cases").over(series.rangeBetween(-6, 0)) * 100000 / everyone
    high = daily.select(
        *province, "report_date", "cases", incidence.alias("incidence"),
        F.sum("cases").over(series.rangeBetween(Window.unboundedPreceding, 0)).alias("so_far"),
    ).where(F.col("incidence") >= threshold)
    apart = F.datediff("report_date", F.lag("report_date").over(series))
    high = high.withColumn("starts", F.when(apart <= gap_days, 0).otherwise(1))
    high = high.withColumn("wave", F.sum("starts").over(series))
    peak = F.max_by("report_date", F.struct("incidence", -F.unix_date("report_date")))
    before = F.min_by(F.col("so_far") - F.col("cases"), "report_date")
    return high.groupBy(*province, "wave").agg(
        F.min("report_date").alias("start_date"),
        F.max("report_date").alias("end_date"),
        F.count(F.lit(1)).alias("high_days"),
        (F.max_by("so_far", "report_date") - before).alias("new_cases"),
        peak.alias("peak_date"),
        F.max("incidence").alias("peak_incidence"),
    ).drop("wave")


def current_points(totals: DataFrame, lookup: DataFrame, recent_days: int = 14) -> DataFrame:
    """Located places below the level of a country that still report, with their total and recent cases."""
    rises = recent_rises(totals, [recent_days]).where(f"current and province != '{UNKNOWN}'")
    located = lookup.where("latitude is not null and longitude is not null").select("uid", "latitude", "longitude")
    return rises.withColumnRenamed("rise_1", "own_cases").join(located, "uid")


def cases_nearby(totals: DataFrame, lookup: DataFrame, reach_km: float = 200.0, recent_days: int = 14) -> DataFrame:
    """Recent cases of every province-level or smaller place and of all such places within ``reach_km``.

    Places at one point are summed first.  Points are put into cubes of side
    ``reach_km`` in space, so that only those of adjoining cubes are compared,
    at the poles and across the date line too.
    """
    places = current_points(totals, lookup, recent_days)
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    points = places.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("places"), F.sum("own_cases").alias("cases"), F.sum("population").alias("residents")
    ).select(
        "*",
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    )
    # The straight line between two points is never longer than the way over the surface.
    cube = [F.floor(F.col(axis) * EARTH_RADIUS_KM / reach_km) for axis in "xyz"]
    near = points.select("latitude", "longitude", "x", "y", "z", *[c.alias(f"c{i}") for i, c in enumerate(cube)])
    far = points.select("places", "cases", "residents", *[F.col(a).alias(f"far_{a}") for a in "xyz"], *[c.alias(f"c{i}") for i, c in enumerate(cube)])
    for i in range(3):
        steps = F.array(*[F.col(f"c{i}") + step for step in (-1, 0, 1)])
        far = far.withColumn(f"c{i}", F.explode(steps))
    chord = F.sqrt(sum(F.pow(F.col(a) - F.col(f"far_{a}"), 2) for a in "xyz"))
    most = 2 * math.sin(min(reach_km / EARTH_RADIUS_KM, math.pi) / 2)
    around = near.join(far, ["c0", "c1", "c2"]).where(chord <= most).groupBy("latitude", "longitude").agg(
        F.sum("places").alias("nearby_places"),
        F.sum("cases").alias("nearby_cases"),
        F.sum("residents").alias("nearby_population"),
    )
    return places.join(around, ["latitude", "longitude"]).select(
        "uid", "country", "province", "admin", "own_cases", "nearby_places", "nearby_cases", "nearby_population"
    )



def forecast_errors(days: DataFrame, horizon: int = 14, origins: int = 6) -> DataFrame:
    """A forecast of new cases made on past days, per country, beside what came and what had been before.

    The forecast lets the pace of the last week before each origin go on for
    ``horizon`` days; later counts never enter it.  Only places with counts on
    the origin and ``horizon`` days to either side take part.
    """
    latest = days.agg(F.max("report_date").alias("latest"))
    back = F.datediff("latest", "report_date")
    dated = days.join(F.broadcast(latest)).where(back <= horizon * (origins + 1))
    # One total per place and day, for a fixed number of days.
    totals = dated.groupBy("uid", "country", "latest").agg(
        F.map_from_entries(F.collect_list(F.struct(back, "confirmed"))).alias("on")
    )
    steps = F.explode(F.sequence(F.lit(horizon), F.lit(horizon * origins), F.lit(horizon)))
    each = totals.select("*", steps.alias("back"))

    def total(shift: int) -> Column:
        return F.try_element_at("on", F.col("back") + shift)

    rises = each.select(
        F.date_sub("latest", F.col("back")).alias("origin"), "country",
        (total(-horizon) - total(0)).alias("actual"),
        (total(0) - total(horizon)).alias("baseline"),
        (total(0) - total(7)).alias("last_week"),
    ).where("actual is not null and baseline is not null")
    sums = rises.groupBy("origin", "country").agg(*[F.sum(c).alias(c) for c in ("actual", "baseline", "last_week")])
    forecast = F.greatest(F.col("last_week") * (horizon / 7), F.lit(0.0))
    return sums.select(
        "origin", "country", "actual", "baseline", forecast.alias("forecast"),
        F.abs(forecast - F.col("actual")).alias("abs_error"),
    )

# --- Jobs over stored tables ---------------------------------------------------


def harmonised_reports(spark: SparkSession, root: str) -> DataFrame:
    """All reports, each tied to its known place."""
    return tied_to_places(load_reports(spark, root), read_place_lookup(spark, root))


def place_day_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per known place and day without gaps, the base table for models."""
    return filled_days(place_totals(harmonised_reports(spark, root)), place_tasks(read_place_lookup(spark, root)))


def stored_place_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals per known place and reported day, stored first, for analyses that read them more than once."""
    return materialize(place_totals(harmonised_reports(spark, root)), "place_totals")


def country_new_cases_from_places(spark: SparkSession, root: str) -> DataFrame:
    """Daily new cases per country that missed and double reports don't distort."""
    return country_new_cases(harmonised_reports(spark, root))


def outbreak_waves_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Start, peak, end and cases of every province's outbreak waves."""
    return province_waves(place_day_panel(spark, root), tasks=place_tasks(read_place_lookup(spark, root)))


def cases_within_reach(spark: SparkSession, root: str) -> DataFrame:
    """Recent cases within 200 km of every place."""
    return cases_nearby(stored_place_totals(spark, root), read_place_lookup(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far a 14-day case forecast was off on six past days, per country."""
    tasks = place_tasks(read_place_lookup(spark, root))
    return forecast_errors(filled_days(stored_place_totals(spark, root), tasks))


# --- Reference SQL (DuckDB) over a relation ``reports`` -------------------------


def _key_sql(c: str) -> str:
    space = r"[\s\x0B\x85\p{Z}]+"
    return f"coalesce(nullif(lower(nfc_normalize(regexp_replace({c}, '^{space}|{space}$', '', 'g'))), ''), 'unknown')"


_RENAMED_SQL = " ".join(f"WHEN '{old.lower()}' THEN '{new.lower()}'" for old, new in RENAMED_COUNTRIES.items())


def _country_key_sql(c: str) -> str:
    return f"CASE {_key_sql(c)} {_RENAMED_SQL} ELSE {_key_sql(c)} END"


HARMONISED_SQL = f"""
WITH known AS (
  SELECT *, {_country_key_sql('country_region')} AS ck, {_key_sql('province_state')} AS pk, {_key_sql('admin2')} AS ak
  FROM place_lookup
), keyed AS (
  SELECT *, {_country_key_sql('country')} AS ck, {_key_sql('province')} AS pk, {_key_sql('admin')} AS ak FROM reports
), spelt AS (
  SELECT DISTINCT ck, pk, ak, fips, latitude, longitude FROM keyed
), found AS (
  SELECT s.*, coalesce(
    (SELECT min(uid) FROM known k WHERE (s.ck = 'unknown' OR s.pk = 'unknown') AND k.latitude = s.latitude
       AND k.longitude = s.longitude AND k.latitude != 0 AND k.longitude != 0),
    (SELECT min(uid) FROM known k WHERE k.ck = s.ck AND k.pk = s.pk AND k.ak = s.ak
       AND coalesce(try_cast(k.fips AS DOUBLE) = try_cast(s.fips AS DOUBLE), true))) AS uid
  FROM spelt s
)
SELECT f.uid,
       coalesce(k.country_region, (SELECT min(country_region) FROM known c WHERE c.ck = r.ck), r.country) AS country,
       CASE WHEN f.uid IS NULL THEN r.province ELSE coalesce(k.province_state, 'Unknown') END AS province,
       CASE WHEN f.uid IS NULL THEN r.admin ELSE coalesce(k.admin2, 'Unknown') END AS admin,
       report_date, report_ts, confirmed, deaths, recovered, active, k.population
FROM keyed r
JOIN found f ON r.ck = f.ck AND r.pk = f.pk AND r.ak = f.ak AND r.fips IS NOT DISTINCT FROM f.fips
  AND r.latitude IS NOT DISTINCT FROM f.latitude AND r.longitude IS NOT DISTINCT FROM f.longitude
LEFT JOIN known k ON k.uid = f.uid
"""

PANEL_SQL = f"""
WITH h AS ({HARMONISED_SQL}), d AS (
  SELECT uid, country, province, admin, population, report_date, max(confirmed) AS confirmed, max(deaths) AS deaths
  FROM h WHERE uid IS NOT NULL AND report_date IS NOT NULL AND confirmed IS NOT NULL GROUP BY ALL
), span AS (
  SELECT uid, country, province, admin, population,
         CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS report_date
  FROM (SELECT uid, country, province, admin, population, min(report_date) AS first_day, max(report_date) AS last_day
        FROM d GROUP BY ALL)
), filled AS (
  SELECT s.*, d.uid IS NOT NULL AS reported,
         last_value(d.confirmed IGNORE NULLS) OVER w AS confirmed, last_value(d.deaths IGNORE NULLS) OVER w AS deaths
  FROM span s LEFT JOIN d ON s.uid = d.uid AND s.report_date = d.report_date
  WINDOW w AS (PARTITION BY s.uid ORDER BY s.report_date)
), changed AS (
  SELECT *, confirmed - lag(confirmed) OVER (PARTITION BY uid ORDER BY report_date) AS new_cases FROM filled
), p AS (
  SELECT *, CASE WHEN count(new_cases) OVER w = 7 THEN avg(new_cases) OVER w END AS avg_7d
  FROM changed WINDOW w AS (PARTITION BY uid ORDER BY report_date ROWS 6 PRECEDING)
)
"""
PLACE_DAYS_SQL = f"{PANEL_SQL} SELECT * FROM p"

COUNTRY_NEW_CASES_SQL = f"""
WITH h AS ({HARMONISED_SQL}), t AS (
  SELECT uid, country, province, admin, report_date, max(confirmed) AS total FROM h
  WHERE report_date IS NOT NULL AND confirmed IS NOT NULL AND country != 'Unknown' GROUP BY ALL
), c AS (
  SELECT *, total - lag(total) OVER (PARTITION BY uid, country, province, admin ORDER BY report_date) AS change FROM t
), n AS (
  SELECT country, report_date, count(*) AS places, CAST(sum(change) AS BIGINT) AS new_cases FROM c GROUP BY ALL
)
SELECT a.*, CASE WHEN a.report_date - 6 >= (SELECT min(report_date) FROM n b WHERE b.country = a.country) THEN
         coalesce((SELECT sum(new_cases) FROM n b WHERE b.country = a.country
                   AND b.report_date BETWEEN a.report_date - 6 AND a.report_date), 0) / 7 END AS avg_7d
FROM n a
"""

PROVINCE_WAVES_SQL = f"""
{PANEL_SQL}, q AS (SELECT * FROM p WHERE population > 0), people AS (
  SELECT country, province, sum(population) AS population
  FROM (SELECT DISTINCT uid, country, province, population FROM q) GROUP BY ALL
), n AS (
  SELECT country, province, report_date, coalesce(sum(new_cases), 0) AS cases FROM q GROUP BY ALL
), i AS (
  SELECT n.*, sum(cases) OVER (PARTITION BY country, province ORDER BY report_date
           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) * 100000 / population AS incidence
  FROM n JOIN people USING (country, province)
), high AS (
  SELECT *, report_date - lag(report_date) OVER (PARTITION BY country, province ORDER BY report_date) AS apart
  FROM i WHERE incidence >= 50
), numbered AS (
  SELECT *, sum(CASE WHEN apart <= 14 THEN 0 ELSE 1 END)
           OVER (PARTITION BY country, province ORDER BY report_date) AS wave FROM high
), waves AS (
  SELECT country, province, wave, min(report_date) AS start_date, max(report_date) AS end_date, count(*) AS high_days,
         max(incidence) AS peak_incidence, first(report_date ORDER BY incidence DESC, report_date) AS peak_date
  FROM numbered GROUP BY ALL
)
SELECT w.*, (SELECT CAST(sum(cases) AS BIGINT) FROM n WHERE n.country = w.country AND n.province = w.province
               AND n.report_date BETWEEN w.start_date AND w.end_date) AS new_cases
FROM waves w
"""

FORECAST_ERRORS_SQL = f"""
{PANEL_SQL}, o AS (
  SELECT (SELECT max(report_date) FROM p) - CAST(14 * k AS INTEGER) AS origin FROM range(1, 7) r(k)
), s AS (
  SELECT o.origin, now.country, CAST(sum(later.confirmed - now.confirmed) AS BIGINT) AS actual,
         CAST(sum(now.confirmed - past.confirmed) AS BIGINT) AS baseline, sum(now.confirmed - week.confirmed) AS last_week
  FROM o JOIN p now ON now.report_date = o.origin
  JOIN p later ON later.uid = now.uid AND later.report_date = o.origin + 14
  JOIN p past ON past.uid = now.uid AND past.report_date = o.origin - 14
  JOIN p week ON week.uid = now.uid AND week.report_date = o.origin - 7
  GROUP BY ALL
)
SELECT origin, country, actual, baseline, CAST(greatest(2 * last_week, 0) AS DOUBLE) AS forecast,
       abs(forecast - actual) AS abs_error
FROM s
"""

CASES_NEARBY_SQL = f"""
{PANEL_SQL}, latest AS (SELECT max(report_date) AS day FROM p), own AS (
  SELECT p.uid, p.country, p.province, p.admin, p.population, radians(l.latitude) AS a, radians(l.longitude) AS o,
         CAST(coalesce(sum(new_cases), 0) AS BIGINT) AS own_cases
  FROM p JOIN place_lookup l USING (uid), latest
  WHERE p.province != 'Unknown' AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND report_date > latest.day - 14
  GROUP BY ALL HAVING max(report_date) = any_value(latest.day)
)
SELECT s.uid, s.country, s.province, s.admin, s.own_cases, count(*) AS nearby_places,
       CAST(sum(t.own_cases) AS BIGINT) AS nearby_cases, CAST(sum(t.population) AS BIGINT) AS nearby_population
FROM own s JOIN own t ON 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(
  pow(sin((s.a - t.a) / 2), 2) + cos(s.a) * cos(t.a) * pow(sin((s.o - t.o) / 2), 2)))) <= 200
GROUP BY ALL
"""
