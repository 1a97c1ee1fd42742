"""Row selections on the reports table: one date, the latest date, known places."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outbreak_analytics.schema import UNKNOWN


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal from ISO text or a ``date``; a Column passes through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def latest_date(reports: DataFrame, date_col: str = "report_date") -> Column:
    """Greatest non-NULL report date of the whole table, as an uncorrelated scalar subquery.

    It is computed over ``reports`` before any filter, so places that stopped
    reporting drop out of snapshots taken on it.
    """
    return reports.agg(F.max(date_col)).scalar()


def snapshot(reports: DataFrame, on: str | dt.date | Column | None = None) -> DataFrame:
    """Rows of one date; the table-wide latest date when ``on`` is None."""
    day = latest_date(reports) if on is None else as_date(on)
    return reports.where(F.col("report_date") == day)


def known_places(df: DataFrame, columns=("province", "country")) -> DataFrame:
    """Rows whose ``columns`` are all something other than ``'Unknown'`` (NULL drops too)."""
    cond = None
    for c in columns:
        term = F.col(c) != F.lit(UNKNOWN)
        cond = term if cond is None else cond & term
    return df.where(cond)


def of_country(df: DataFrame, country: str, column: str = "country") -> DataFrame:
    """Rows of one country, compared as exact text."""
    return df.where(F.col(column) == F.lit(country))
