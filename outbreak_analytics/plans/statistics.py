"""Distribution statistics per country: approximate distinct places and quantiles, exact median.

The approximate forms use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which combine partial results on the
map side, so a country holding a third of all rows costs no more than a
small one.

The exact median avoids sorting a whole country in one task: quantile
sketches bracket the median in two rounds, exact counts check each bracket,
and only the few values inside the last one are ranked.  Its input is stored
once, since it is read several times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_analytics.plans.cleaning import load_reports
from outbreak_analytics.sinks.paths import materialize

# Relative rank error of the approximate quantiles (1 / accuracy).
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct ``value`` per group (HyperLogLog++, relative error ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).cast("double").alias("places"))


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group; each is a value of the group's set."""
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(q.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _checked_bounds(vals: DataFrame, state: DataFrame, by: list[str], value: str) -> DataFrame:
    """Keep a group's proposed ``[lo, hi]`` only if exact counts show it holds position ``k``.

    ``state`` has ``by, k, lo, hi, below, new_lo, new_hi``: the current
    bracket (``below`` values lie under ``lo``) and a proposed narrower one.
    """
    v = F.col(value)
    in_current = (F.col("lo").isNull() | (v >= F.col("lo"))) & (F.col("hi").isNull() | (v <= F.col("hi")))
    counted = vals.join(state, by).where(in_current).groupBy(
        *by, "k", "lo", "hi", "below", "new_lo", "new_hi"
    ).agg(
        F.count(F.when(v < F.col("new_lo"), 1)).alias("under"),
        F.count(F.when((v >= F.col("new_lo")) & (v <= F.col("new_hi")), 1)).alias("inside"),
    )
    below_new = F.col("below") + F.col("under")
    holds = (below_new < F.col("k")) & (F.col("k") <= below_new + F.col("inside"))
    return counted.select(
        *by,
        "k",
        F.when(holds, F.col("new_lo")).otherwise(F.col("lo")).alias("lo"),
        F.when(holds, F.col("new_hi")).otherwise(F.col("hi")).alias("hi"),
        F.when(holds, below_new).otherwise(F.col("below")).alias("below"),
    )


def _within(vals: DataFrame, state: DataFrame, by: list[str], value: str) -> DataFrame:
    v = F.col(value)
    return vals.join(state, by).where(
        (F.col("lo").isNull() | (v >= F.col("lo"))) & (F.col("hi").isNull() | (v <= F.col("hi")))
    )


def exact_lower_median(
    df: DataFrame, by: Sequence[str], value: str, accuracy: int = 1000, grid: int = 1000
) -> DataFrame:
    """Per group: n non-NULL values and the value at position ceil(n / 2) in ascending order.

    Round one brackets the median with a quantile sketch; round two sketches
    only the bracketed values at ``grid`` evenly spaced ranks and narrows the
    bracket around the wanted rank.  Exact counts check each bracket (a
    bracket that fails the check is not narrowed).  Only the distinct values in
    the final bracket are ranked, each with its number of rows, so many rows
    that share the median value cost one row per task.
    """
    by = list(by)
    eps = 2.0 / accuracy
    vals = materialize(df.where(F.col(value).isNotNull()).select(*by, value), "median_values")

    first = vals.groupBy(*by).agg(
        F.ceil(F.count(F.lit(1)) / 2).alias("k"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
    )
    state = first.select(
        *by, "k",
        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
        F.lit(0).cast("long").alias("below"),
        F.col("_b")[0].alias("new_lo"), F.col("_b")[1].alias("new_hi"),
    )
    state = materialize(_checked_bounds(vals, state, by, value), "median_bracket")

    cand = _within(vals, state, by, value)
    points = [i / grid for i in range(grid + 1)]
    second = cand.groupBy(*by, "k", "lo", "hi", "below").agg(
        F.count(F.lit(1)).alias("m"),
        F.percentile_approx(value, points, accuracy).alias("_g"),
    )
    target = (F.col("k") - F.col("below")) / F.col("m")
    lo_i = F.greatest(F.lit(0), F.floor((target - eps) * grid).cast("int"))
    hi_i = F.least(F.lit(grid), F.ceil((target + eps) * grid).cast("int"))
    state = second.select(
        *by, "k", "lo", "hi", "below",
        F.col("_g")[lo_i].alias("new_lo"), F.col("_g")[hi_i].alias("new_hi"),
    )
    state = _checked_bounds(vals, state, by, value)

    distinct = _within(vals, state, by, value).groupBy(*by, "k", "below", value).agg(F.count(F.lit(1)).alias("_m"))
    last = F.col("below") + F.sum("_m").over(Window.partitionBy(*by).orderBy(value))
    ranked = distinct.withColumn("_last", last)
    median = ranked.where((F.col("_last") >= F.col("k")) & (F.col("_last") - F.col("_m") < F.col("k")))
    counts = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return median.select(*by, F.col(value).alias("median")).join(counts, by).select(*by, "n", "median")


# --- jobs over the stored raw tables ----------------------------------------


def approx_distinct_places_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct reporting places per country."""
    return approx_distinct(load_reports(spark, root), ["country"], "combined_key")


def approx_fatality_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of the reported fatality ratio per country."""
    return approx_quantiles(
        load_reports(spark, root), ["country"], "case_fatality_ratio", [0.5, 0.9], ["p50", "p90"]
    )


def median_fatality_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of the reported fatality ratio per country."""
    return exact_lower_median(load_reports(spark, root), ["country"], "case_fatality_ratio")


MEDIAN_FATALITY_BY_COUNTRY_SQL = """
SELECT country, n, v AS median FROM (
  SELECT country, case_fatality_ratio AS v, count(*) OVER (PARTITION BY country) AS n,
         row_number() OVER (PARTITION BY country ORDER BY case_fatality_ratio) AS pos
  FROM reports WHERE case_fatality_ratio IS NOT NULL)
WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)
"""
