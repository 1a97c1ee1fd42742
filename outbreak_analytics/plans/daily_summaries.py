"""Small stored summaries per country and day that answer questions about any period without the reports.

A summary holds the exact number of reports, a HyperLogLog sketch of the places
and a KLL sketch of the fatality ratios.  Sketches of several days merge into
one of the same size, so a period costs one summary per day, however many
reports the days had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_analytics.plans.cleaning import load_reports
from outbreak_analytics.sinks.paths import materialize

#: 2 ** 14 registers: the number of places is off by 0.8 % on average, small numbers are nearly exact.
PLACES_DETAIL = 14
#: Ranks are off by about 0.4 % at most; up to about so many values are kept as they are.
RATIO_DETAIL = 1000


def daily_summaries(reports: DataFrame) -> DataFrame:
    """One summary per country and date; reports without a date are left out."""
    return reports.where("report_date is not null").groupBy("country", "report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.hll_sketch_agg("combined_key", PLACES_DETAIL).alias("places"),
        F.count("case_fatality_ratio").alias("ratios"),
        F.kll_sketch_agg_double("case_fatality_ratio", RATIO_DETAIL).alias("fatality"),
    )


def _answers(reports, places, ratios, fatality) -> list:
    median = F.when(ratios > 0, F.kll_sketch_get_quantile_double(fatality, F.lit(0.5)))
    return [reports.alias("reports"), F.hll_sketch_estimate(places).cast("double").alias("places"), median.alias("p50")]


def activity(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Reports, places and median fatality ratio per country from day ``first`` to day ``last``."""
    merged = summaries.where(F.col("report_date").between(first, last)).groupBy("country").agg(
        F.sum("reports").alias("reports"), F.hll_union_agg("places").alias("places"),
        F.sum("ratios").alias("ratios"), F.kll_merge_agg_double("fatality").alias("fatality"),
    )
    return merged.select("country", *_answers(*[F.col(c) for c in ("reports", "places", "ratios", "fatality")]))


def trailing_activity(summaries: DataFrame, days: int = 28) -> DataFrame:
    """The same for the ``days`` days up to each date with a report."""
    period = Window.partitionBy("country").orderBy(F.unix_date("report_date")).rangeBetween(-(days - 1), 0)
    merged = summaries.select(
        "country", "report_date", F.sum("reports").over(period).alias("reports"),
        F.hll_union_agg("places").over(period).alias("places"), F.sum("ratios").over(period).alias("ratios"),
        F.kll_merge_agg_double("fatality").over(period).alias("fatality"),
    )
    return merged.select("country", "report_date", *_answers(*[F.col(c) for c in ("reports", "places", "ratios", "fatality")]))


def trailing_activity_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Reports, places and median fatality ratio of every country's trailing 28 days, from stored summaries alone."""
    return trailing_activity(materialize(daily_summaries(load_reports(spark, root)), "daily_summaries"))
