"""Where help is needed next: the provinces behind a rise, beds needed soon, and case numbers for a web map.

All of it starts from the stored totals per place and reported day, read a
second time only for their latest date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_analytics.plans.places import PANEL_SQL, current_points, recent_rises, stored_place_totals
from outbreak_analytics.schema import UNKNOWN
from outbreak_analytics.sources.tables import read_place_lookup

#: Deepest zoom level of the map.
DEEPEST = 10
#: Beyond these latitudes a web map has no tiles; such places go to its edge.
MAP_LATITUDE = 86.0


def rise_drivers(totals: DataFrame, days: int = 14, share: float = 0.8) -> DataFrame:
    """The fewest provinces per country whose rises make up ``share`` of the country's rise, largest first.

    Countries without a rise are left out.  Falls elsewhere can push the
    running share above one.
    """
    rises = recent_rises(totals, [days]).where(f"province != '{UNKNOWN}'")
    provinces = rises.groupBy("country", "province").agg(F.sum("rise_1").alias("rise"))
    countries = provinces.groupBy("country").agg(F.sum("rise").alias("whole")).where("whole > 0")
    # Only provinces that rose can be among the fewest, so only they are put in order.
    largest_first = Window.partitionBy("country").orderBy(F.desc("rise"), "province")
    so_far = F.sum("rise").over(largest_first.rowsBetween(Window.unboundedPreceding, 0))
    ordered = provinces.where("rise > 0").select(
        "*", F.row_number().over(largest_first).alias("position"), so_far.alias("so_far")
    )
    return ordered.join(countries, "country").where(F.col("so_far") - F.col("rise") < share * F.col("whole")).select(
        "country", "province", "position", "rise",
        (F.col("rise") / F.col("whole")).alias("share"), (F.col("so_far") / F.col("whole")).alias("running_share"),
    )


def bed_demand(totals: DataFrame, period_days: int = 10, periods: int = 9, bed_share: float = 0.05) -> DataFrame:
    """New cases and hospital beds per province over the coming periods, if its outbreak keeps its pace.

    The pace is the ratio of the last two periods' new cases.  Each period's
    cases grow by it, slowed by the share of residents still to be infected, so
    they never add up to more than those residents.
    """
    places = recent_rises(totals, [period_days, period_days]).where("current and population > 0")
    sums = [F.sum(c).alias(c) for c in ("population", "confirmed", "rise_1", "rise_2")]
    provinces = places.groupBy("country", "province", "latest").agg(*sums)
    recent, before = (F.greatest(F.col(c), F.lit(0)).cast("double") for c in ("rise_1", "rise_2"))
    start = provinces.select(
        "country", "province", "latest", F.col("population").cast("double").alias("residents"),
        F.greatest(F.col("population") - F.col("confirmed"), F.lit(0)).cast("double").alias("left"),
        recent.alias("cases"), F.when(before > 0, recent / before).otherwise(1.0).alias("pace"),
    )

    def next_period(state, _):
        share = F.least(F.lit(1.0), F.col("pace") * state["cases"] / F.col("residents"))
        cases = state["left"] * share
        return F.struct(
            (state["left"] - cases).alias("left"), cases.alias("cases"), F.array_append(state["all"], cases).alias("all")
        )

    nothing = F.array().cast("array<double>")
    coming = F.aggregate(
        F.sequence(F.lit(1), F.lit(periods)), F.struct("left", "cases", nothing.alias("all")), next_period,
        lambda state: state["all"],
    )
    each = start.select("country", "province", "latest", F.posexplode(coming).alias("k", "new_cases"))
    return each.select(
        "country", "province", F.date_add("latest", F.col("k") * period_days + 1).alias("period_start"),
        "new_cases", (F.col("new_cases") * bed_share).alias("beds"),
    )


def map_tiles(totals: DataFrame, lookup: DataFrame, recent_days: int = 14) -> DataFrame:
    """Places, cases and residents per tile of a web map, at every zoom level down to ``DEEPEST``.

    Places are summed into the smallest tiles once.  The number of a tile at a
    higher level is that of any tile inside it without its last binary digits,
    so all other levels are summed from those tiles.
    """
    side = 1 << DEEPEST
    latitude = F.radians(F.greatest(F.least("latitude", F.lit(MAP_LATITUDE)), F.lit(-MAP_LATITUDE)))
    across = F.floor(side * (F.col("longitude") + 180) / 360)
    down = F.floor(side * (1 - F.log(F.tan(latitude) + 1 / F.cos(latitude)) / F.pi()) / 2)

    def inside(tile):
        return F.greatest(F.least(tile, F.lit(side - 1)), F.lit(0)).cast("int")

    measures = ["places", "confirmed", "new_cases", "population"]
    points = current_points(totals, lookup, recent_days).select(
        inside(across).alias("x"), inside(down).alias("y"), F.lit(1).cast("long").alias("places"), "confirmed",
        F.col("own_cases").alias("new_cases"), "population",
    )
    smallest = points.groupBy("x", "y").agg(*[F.sum(m).alias(m) for m in measures])
    levels = smallest.select("*", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("zoom"))
    tile = [F.expr(f"shiftright({axis}, {DEEPEST} - zoom)").alias(axis) for axis in "xy"]
    return levels.select("zoom", *tile, *measures).groupBy("zoom", "x", "y").agg(*[F.sum(m).alias(m) for m in measures])


# --- Jobs over stored tables ---------------------------------------------------


def rise_drivers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The provinces behind four fifths of each country's rise in the last 14 days."""
    return rise_drivers(stored_place_totals(spark, root))


def bed_demand_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Beds that each province may need over the next 90 days."""
    return bed_demand(stored_place_totals(spark, root))


def case_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Case numbers for every tile of a zoomable map."""
    return map_tiles(stored_place_totals(spark, root), read_place_lookup(spark, root))


# --- Reference SQL (DuckDB) over a relation ``reports`` -------------------------

RISE_DRIVERS_SQL = f"""
{PANEL_SQL}, r AS (
  SELECT country, province, coalesce(sum(new_cases) FILTER (report_date > (SELECT max(report_date) FROM p) - 14), 0) AS rise
  FROM p WHERE province != 'Unknown' GROUP BY ALL
), ordered AS (
  SELECT *, row_number() OVER w AS position, sum(rise) OVER w AS so_far, sum(rise) OVER (PARTITION BY country) AS whole
  FROM r WINDOW w AS (PARTITION BY country ORDER BY rise DESC, province ROWS UNBOUNDED PRECEDING)
)
SELECT country, province, position, CAST(rise AS BIGINT) AS rise, rise / whole AS share, so_far / whole AS running_share
FROM ordered WHERE whole > 0 AND 5 * (so_far - rise) < 4 * whole
"""

BED_DEMAND_SQL = f"""
{PANEL_SQL.replace("WITH h AS", "WITH RECURSIVE h AS", 1)}, latest AS (SELECT max(report_date) AS day FROM p), here AS (
  SELECT uid FROM p, latest WHERE report_date = day AND population > 0
), place AS (
  SELECT uid, country, province, any_value(population) AS people, max_by(confirmed, report_date) AS total,
         coalesce(sum(new_cases) FILTER (report_date > day - 10), 0) AS recent,
         coalesce(sum(new_cases) FILTER (report_date <= day - 10 AND report_date > day - 20), 0) AS before
  FROM p JOIN here USING (uid), latest GROUP BY ALL
), start AS (
  SELECT country, province, CAST(sum(people) AS DOUBLE) AS people, greatest(sum(people) - sum(total), 0) AS remaining,
         greatest(sum(recent), 0) AS recent, greatest(sum(before), 0) AS before
  FROM place GROUP BY ALL
), course AS (
  SELECT country, province, people, 0 AS k, CAST(remaining AS DOUBLE) AS remaining, CAST(recent AS DOUBLE) AS cases,
         CASE WHEN before = 0 THEN 1.0 ELSE recent / before END AS pace
  FROM start
  UNION ALL
  SELECT country, province, people, k + 1, remaining - remaining * least(1.0, pace * cases / people),
         remaining * least(1.0, pace * cases / people), pace
  FROM course WHERE k < 9
)
SELECT country, province, day + 10 * (k - 1) + 1 AS period_start, cases AS new_cases, cases * 0.05 AS beds
FROM course, latest WHERE k > 0
"""

MAP_TILES_SQL = f"""
{PANEL_SQL}, latest AS (SELECT max(report_date) AS day FROM p), own AS (
  SELECT p.uid, p.population, l.longitude AS lon, radians(least(greatest(l.latitude, -86), 86)) AS lat,
         max_by(confirmed, report_date) AS confirmed, coalesce(sum(new_cases), 0) AS new_cases
  FROM p JOIN place_lookup l USING (uid), latest
  WHERE p.province != 'Unknown' AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND report_date > latest.day - 14
  GROUP BY ALL HAVING max(report_date) = any_value(latest.day)
), tiles AS (
  SELECT z AS zoom, least(greatest(floor(pow(2, z) * (lon + 180) / 360), 0), pow(2, z) - 1) AS x,
         least(greatest(floor(pow(2, z) * (1 - ln(tan(lat) + 1 / cos(lat)) / pi()) / 2), 0), pow(2, z) - 1) AS y, own.*
  FROM own, range(0, 11) levels(z)
)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, count(*) AS places,
       CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(population) AS BIGINT) AS population
FROM tiles GROUP BY ALL
"""
