"""The three documented epidemic metrics, as NULL-safe column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outbreak_analytics.functions.text import ColumnOrName, _col


def active_cases(confirmed: ColumnOrName, recovered: ColumnOrName, deaths: ColumnOrName) -> Column:
    """Active = confirmed - recovered - deaths; NULL if any is NULL, may be negative."""
    return _col(confirmed) - _col(recovered) - _col(deaths)


def incidence_rate(confirmed: ColumnOrName, population: ColumnOrName) -> Column:
    """Cases per 100,000 residents; NULL when either is NULL or population is 0."""
    return F.try_divide(_col(confirmed).cast("double") * F.lit(100000.0), _col(population))


def fatality_ratio(deaths: ColumnOrName, confirmed: ColumnOrName) -> Column:
    """Deaths as a percentage of confirmed; NULL when either is NULL or confirmed is 0."""
    return F.try_divide(_col(deaths).cast("double") * F.lit(100.0), _col(confirmed))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator))
