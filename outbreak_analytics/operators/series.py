"""Daily series built from cumulative report totals.

Every series is first aggregated to one row per (group, date) and only then
windowed, so a window partition holds at most one row per calendar day of a
group, however many reports the group has.  Windows without a partition
(one series for the whole world) run over dates only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_totals(
    reports: DataFrame,
    by: Sequence[str],
    measure: str = "confirmed",
    how: str = "sum",
    name: str | None = None,
) -> DataFrame:
    """One row per group and non-NULL date with a non-NULL total of ``measure``.

    ``how`` is ``"sum"`` (a country's total over its places) or ``"max"`` (a
    place's largest value among its rows of that date).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    name = name or measure
    return (
        reports.where(F.col("report_date").isNotNull())
        .groupBy(*by, "report_date")
        .agg(agg(measure).alias(name))
        .where(F.col(name).isNotNull())
    )


def by_date(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy("report_date")


def day_number(c: str = "report_date") -> Column:
    """Days since 1970-01-01, for range frames measured in days."""
    return F.unix_date(F.col(c))


def previous_value(value: str, by: Sequence[str]) -> Column:
    """Value of the closest earlier date present in the group, whatever the gap."""
    return F.lag(value).over(by_date(by))


def with_change(df: DataFrame, value: str, by: Sequence[str], name: str = "new_cases") -> DataFrame:
    """Adds ``name`` = value minus the value of the closest earlier date (NULL first)."""
    return df.withColumn(name, F.col(value) - previous_value(value, by))


def trailing_mean(value: str, by: Sequence[str], days: int) -> Column:
    """Mean of non-NULL ``value`` over dates d with date - (days-1) <= d <= date present in the group."""
    w = Window.partitionBy(*by).orderBy(day_number()).rangeBetween(-(days - 1), 0)
    return F.avg(value).over(w)


def value_days_before(value: str, by: Sequence[str], days: int) -> Column:
    """The group's value exactly ``days`` calendar days earlier, NULL if that date is absent."""
    w = Window.partitionBy(*by).orderBy(day_number()).rangeBetween(-days, -days)
    return F.max(value).over(w)
