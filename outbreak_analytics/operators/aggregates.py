"""Grouped sums, extremes, means, changes between two dates and labelled rollups.

All of them are plain hash aggregations: Spark combines partial results on
the map side before the shuffle, so a very large group (one country holding
a third of all rows) is reduced locally first and costs no more than others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outbreak_analytics.operators.snapshot import as_date


def totals(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum of each measure per group; NULLs skipped, NULL when a group has no value."""
    return df.groupBy(*by).agg(*[F.sum(m).alias(m) for m in measures])


def peaks(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Largest non-NULL value of ``measure`` per group."""
    return df.groupBy(*by).agg(F.max(measure).alias(measure))


def means(df: DataFrame, by: Sequence[str], measures: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """Arithmetic mean of the non-NULL values of each measure per group."""
    return df.groupBy(*by).agg(*[F.avg(m).alias(prefix + m) for m in measures])


def change_between(
    measure: str, start: Column, end: Column, date_col: str = "report_date"
) -> Column:
    """Sum of ``measure`` on ``end`` minus its sum on ``start``, as one aggregate.

    Each side is NULL when it has no non-NULL value, so a missing boundary
    gives NULL rather than a whole running total.
    """
    d = F.col(date_col)
    on_end = F.sum(F.when(d == end, F.col(measure)))
    on_start = F.sum(F.when(d == start, F.col(measure)))
    return on_end - on_start


def period_change(
    df: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    measures: Sequence[str],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    require_end: bool = False,
    date_col: str = "report_date",
) -> DataFrame:
    """Change of each measure from ``start`` to ``end`` in a single scan.

    Only rows of the two dates are read (the filter reaches the scan).
    Ungrouped, the result is always one row.  With ``require_end`` a group
    without any row on ``end`` is left out.
    """
    s, e = as_date(start), as_date(end)
    names = list(names or measures)
    aggs = [change_between(m, s, e, date_col).alias(n) for m, n in zip(measures, names)]
    rows = df.where(F.col(date_col).isin(s, e))
    if require_end:
        aggs.append(F.count(F.when(F.col(date_col) == e, F.lit(1))).alias("_on_end"))
        return rows.groupBy(*by).agg(*aggs).where(F.col("_on_end") > 0).drop("_on_end")
    return rows.groupBy(*by).agg(*aggs)


def rollup_with_total(
    df: DataFrame, key: str, measures: Sequence[str], total_label: str = "Total",
    key_format: str = "yyyy-MM-dd", total_only: bool = False,
) -> DataFrame:
    """Sums per value of ``key`` plus one total row labelled ``total_label``.

    ``grouping`` tells the total row apart from a real NULL key.  No rows at
    all, not even the total, come out of an empty input.  With
    ``total_only`` just the labelled total row is kept.
    """
    agg = df.rollup(key).agg(
        *[F.sum(m).alias(m) for m in measures], F.grouping(key).alias("_total")
    )
    if total_only:
        agg = agg.where(F.col("_total") == 1)
    label = F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(
        F.date_format(F.col(key), key_format)
    )
    return agg.select(label.alias("label"), *measures)
