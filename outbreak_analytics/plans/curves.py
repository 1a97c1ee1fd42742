"""What daily curves tell once they are fitted: totals that never fall, turning points, effects of lockdowns.

A series has at most one row per calendar day, so fitting one in a task takes
bounded memory, however many reports lie behind it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.operators.as_of import with_value_as_of
from outbreak_analytics.plans.places import PANEL_SQL, country_new_cases, harmonised_reports, place_totals, stored_place_totals
from outbreak_analytics.sources.tables import read_lockdown_phases

# The helpers here run in Python workers; pickling them by value means workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PHASES = "country string, phase int, start_date date, end_date date, weekly_factor double, new_cases long"


# --- Totals that never fall ------------------------------------------------------


def never_falling(values: np.ndarray) -> np.ndarray:
    """The series without a fall that lies closest to ``values`` by squared difference.

    Neighbours in the wrong order are pooled and take their mean, until no mean
    is below the one before it.
    """
    if (np.diff(values) >= 0).all():
        return values.astype(float)
    sums: list[int] = []
    sizes: list[int] = []
    for value in values.tolist():
        total, size = value, 1
        while sums and sums[-1] * size >= total * sizes[-1]:
            total, size = total + sums.pop(), size + sizes.pop()
        sums.append(total)
        sizes.append(size)
    return np.repeat(np.array(sums, float) / np.array(sizes), sizes)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        series = batch.column(batch.num_columns - 1)
        values, offsets = series.values.to_numpy(zero_copy_only=False), series.offsets.to_numpy()
        fitted = [never_falling(values[a:b]) for a, b in zip(offsets, offsets[1:])]
        lists = pa.ListArray.from_arrays(series.offsets, pa.array(np.concatenate([np.empty(offsets[0]), *fitted])))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "repaired"])


def repaired_totals(totals: DataFrame) -> DataFrame:
    """Running totals per place with ``repaired``, the closest series that never falls.

    ``totals`` has one row per place and reported day; each weighs the same.
    """
    place = ["uid", "country", "province", "admin"]
    series = totals.groupBy(*place).agg(F.sort_array(F.collect_list(F.struct("report_date", "confirmed"))).alias("days"))
    series = series.select(*place, F.col("days.report_date").alias("dates"), F.col("days.confirmed").alias("totals"))
    fitted = series.mapInArrow(
        _repaired, "uid long, country string, province string, admin string, dates array<date>, totals array<long>, repaired array<double>"
    )
    each = fitted.select(*place, F.explode(F.arrays_zip("dates", "totals", "repaired")).alias("day"))
    return each.select(
        *place, F.col("day.dates").alias("report_date"), F.col("day.totals").alias("confirmed"), F.col("day.repaired").alias("repaired")
    )


# --- Turning points --------------------------------------------------------------


def divided(days: np.ndarray, y: np.ndarray, least: int, cost: float) -> list[tuple[int, int, float]]:
    """First row, end and slope of each phase in the division of a series with the smallest total cost.

    A phase has at least ``least`` rows and costs ``cost`` plus the squared
    differences from its own straight line.  The best division up to a row
    extends the best one up to some earlier row; ties go to fewer phases.
    """
    x = (days - days.mean()).astype(float)
    y = y - y.mean()
    sums = [np.concatenate(([0.0], np.cumsum(v))) for v in (x, y, x * x, x * y, y * y)]
    total, phases = np.full(len(y) + 1, np.inf), np.zeros(len(y) + 1, int)
    total[0] = 0.0
    came_from, slopes = np.zeros(len(y) + 1, int), np.zeros(len(y) + 1)
    for stop in range(least, len(y) + 1):
        start = np.arange(stop - least + 1)
        n = stop - start
        sx, sy, sxx, sxy, syy = (s[stop] - s[start] for s in sums)
        spread = sxx - sx * sx / n
        together = sxy - sx * sy / n
        slope = together / spread
        errors = np.maximum(syy - sy * sy / n - slope * together, 0.0)
        costs = total[start] + errors + cost
        # Sums are rounded, so what differs by less counts as a tie.
        tied = np.flatnonzero(costs <= costs.min() + 1e-9)
        if np.isfinite(costs.min()):
            best = tied[phases[tied].argmin()]
            total[stop], phases[stop], came_from[stop], slopes[stop] = costs[best], phases[best] + 1, best, slope[best]
    found, stop = [], len(y)
    while stop and np.isfinite(total[stop]):
        found.append((int(came_from[stop]), stop, float(slopes[stop])))
        stop = came_from[stop]
    return found[::-1]


def _phases(least: int, cost: float):
    def of_country(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("report_date")
        dates = pd.to_datetime(rows["report_date"])
        days = (dates - dates.iloc[0]).dt.days.to_numpy()
        y = np.log1p(np.maximum(rows["avg_7d"].to_numpy(float), 0.0))
        found = []
        for number, (start, stop, slope) in enumerate(divided(days, y, least, cost), 1):
            part = rows.iloc[start:stop]
            cases = part["new_cases"].dropna()
            first, last = part["report_date"].iloc[0], part["report_date"].iloc[-1]
            found.append((key[0], number, first, last, float(np.exp(7 * slope)), int(cases.sum()) if len(cases) else None))
        names = ["country", "phase", "start_date", "end_date", "weekly_factor", "new_cases"]
        return pd.DataFrame(found, columns=names).astype({"new_cases": "Int64"})

    return of_country


def growth_phases(daily: DataFrame, least_days: int = 14, phase_cost: float = 2.0) -> DataFrame:
    """Phases of steady growth or decline of each country's smoothed new cases.

    ``daily`` has ``country``, ``report_date``, ``new_cases`` and ``avg_7d``, one
    row per country and date.  Each phase is a straight line through the
    logarithm of one plus ``avg_7d``; ``weekly_factor`` is its growth in a week.
    Countries with fewer than ``least_days`` rows have no phase.
    """
    rows = daily.where("avg_7d is not null").select("country", "report_date", "new_cases", "avg_7d")
    return rows.groupBy("country").applyInPandas(_phases(least_days, phase_cost), PHASES)


# --- Lockdowns -------------------------------------------------------------------


def lockdown_effects(totals: DataFrame, phases: DataFrame, around_days: int = 14) -> DataFrame:
    """New cases per day of each place before, during and after every lockdown phase of its country.

    Totals at the boundaries are the most recent ones up to that day;
    ``start_age`` and ``end_age`` tell how old they were.  A rate is NULL if a total is
    missing, no day lies between, or its period isn't over yet.
    """
    place = ["uid", "country", "province", "admin"]
    days = {
        "before": F.date_sub("start_date", around_days), "start": F.col("start_date"),
        "end": F.col("end_date"), "after": F.date_add("end_date", around_days),
    }
    boundary = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), d.alias("day")) for n, d in days.items()]))
    phases = phases.select("phase", F.col("country_region").alias("country"), "start_date", "end_date", boundary.alias("at"))
    latest = totals.agg(F.max("report_date")).scalar()
    asked = totals.select(*place).distinct().join(phases, "country").select(
        *place, "phase", "start_date", "end_date", F.col("at.name").alias("boundary"), F.col("at.day").alias("report_date")
    )
    found = with_value_as_of(asked, totals.select("uid", "report_date", "confirmed"), ["uid"], "report_date", "confirmed")

    def at(boundary: str, value: str) -> Column:
        return F.max(F.when(F.col("boundary") == boundary, F.col(value)))

    sides = [at(n, c).alias(f"{n}_{c}") for n in days for c in ("confirmed", "confirmed_age")]
    wide = found.groupBy(*place, "phase", "start_date", "end_date").agg(*sides).where("end_confirmed is not null")

    def rate(first: str, last: str) -> Column:
        between = F.datediff(days[last], days[first])
        new_cases = F.col(f"{last}_confirmed") - F.col(f"{first}_confirmed")
        return F.when((days[last] <= latest) & (between > 0), new_cases / between)

    return wide.select(
        "phase", *place, rate("before", "start").alias("before_rate"), rate("start", "end").alias("during_rate"),
        rate("end", "after").alias("after_rate"), F.col("start_confirmed_age").alias("start_age"),
        F.col("end_confirmed_age").alias("end_age"),
    )


# --- Jobs over stored tables -------------------------------------------------------


def repaired_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running totals per place that never fall, as close as possible to the reported ones."""
    return repaired_totals(place_totals(harmonised_reports(spark, root)))


def growth_phases_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The turning points of each country's outbreak."""
    return growth_phases(country_new_cases(harmonised_reports(spark, root)))


def lockdown_effect_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Whether each lockdown phase slowed the outbreak, place by place."""
    return lockdown_effects(stored_place_totals(spark, root), read_lockdown_phases(spark, root))


# --- Reference SQL (DuckDB) over a relation ``reports`` ------------------------------

LOCKDOWN_EFFECTS_SQL = f"""
{PANEL_SQL}, latest AS (SELECT max(report_date) AS day FROM d), places AS (
  SELECT DISTINCT uid, country, province, admin FROM d
), asked AS (
  SELECT l.phase, q.*, l.start_date, l.end_date FROM places q JOIN lockdown_phases l ON l.country_region = q.country
), found AS (
  SELECT a.*, b.confirmed AS at_before, s.confirmed AS at_start, s.report_date AS start_day,
         e.confirmed AS at_end, e.report_date AS end_day, f.confirmed AS at_after
  FROM asked a
  ASOF LEFT JOIN d b ON b.uid = a.uid AND b.report_date <= a.start_date - 14
  ASOF LEFT JOIN d s ON s.uid = a.uid AND s.report_date <= a.start_date
  ASOF LEFT JOIN d e ON e.uid = a.uid AND e.report_date <= a.end_date
  ASOF LEFT JOIN d f ON f.uid = a.uid AND f.report_date <= a.end_date + 14
)
SELECT phase, uid, country, province, admin,
       CASE WHEN start_date <= day THEN (at_start - at_before) / 14 END AS before_rate,
       CASE WHEN end_date <= day AND end_date > start_date THEN (at_end - at_start) / (end_date - start_date) END AS during_rate,
       CASE WHEN end_date + 14 <= day THEN (at_after - at_end) / 14 END AS after_rate,
       start_date - start_day AS start_age, end_date - end_day AS end_age
FROM found, latest WHERE at_end IS NOT NULL
"""
