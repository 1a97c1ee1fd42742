"""All daily-report questions answered in one run and stored in reading order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from outbreak_analytics.operators.union import union_distinct
from outbreak_analytics.plans import questions as q
from outbreak_analytics.plans.cleaning import load_reports
from outbreak_analytics.plans.etl import lockdown_view_sql, publish_view, register_table
from outbreak_analytics.sinks.files import write_parquet
from outbreak_analytics.sinks.paths import fresh_folder, materialize
from outbreak_analytics.sources.tables import table_path

AUGUST = ("2020-08-01", "2020-08-30")
OCTOBER_DAY = "2020-10-17"


def publish_phase_views(spark: SparkSession, reports: str, phases: str, database: str, country: str = "India") -> DataFrame:
    """One view per lockdown phase of ``country`` with its total row, and their distinct union as ``lockdown``."""
    growth = lockdown_view_sql(reports, phases, country)
    sums = ", ".join(f"sum({m}) AS {m}" for m in q.PHASE_MEASURES)
    # One row per lockdown phase: a short list.
    labels = [r.phase for r in spark.read.table(phases).where(F.col("country_region") == country).orderBy("phase").collect()]
    views = []
    for number, label in enumerate(labels, 1):
        text = label.replace("\\", "\\\\").replace("'", "\\'")
        rollup = f"SELECT grouping(phase) AS total, {sums} FROM ({growth}) WHERE phase = '{text}' GROUP BY ROLLUP (phase)"
        total = f"SELECT '{text}' AS phase, {', '.join(q.PHASE_MEASURES)} FROM ({rollup}) WHERE total = 1"
        views.append(publish_view(spark, f"{database}.lockdown_{number}", total))
    if not views:
        return spark.sql(growth)
    publish_view(spark, f"{database}.lockdown", " UNION ".join(f"SELECT * FROM {v}" for v in views))
    return union_distinct([spark.read.table(v) for v in views])


def _answer(number: int, question: str, result: DataFrame, value: str | None = None) -> DataFrame:
    """A result as rows of the common form; its value is ``value`` or else its first numeric column."""
    value = value or next(f.name for f in result.schema if isinstance(f.dataType, NumericType))

    def text(*names: str):
        return F.coalesce(*[F.col(n) for n in names if n in result.columns], F.lit(None).cast("string"))

    return result.select(
        F.lit(number).alias("number"), F.lit(question).alias("question"), text("country").alias("country"),
        text("province").alias("province"), text("month", "phase").alias("label"), F.col(value).cast("double").alias("value"),
    )


def with_positions(answers: DataFrame) -> DataFrame:
    """Adds each row's place in the reading order of its question; ties share it.

    The largest value comes first, except that the province summary starts
    with the smallest and lockdown phases go by name.  Rows are counted per
    value and values are ranked within narrow ranges, so a question with very
    many rows is not ranked by one task.
    """
    rising = F.col("question") == "latest_province_summary"
    by_phase = F.col("question") == "lockdown_phase_growth"
    order = F.when(rising, F.col("value")).when(~by_phase, -F.col("value"))
    name = F.when(by_phase, F.coalesce("label", F.lit("")))
    # Missing values are last, or first where values rise.
    side = F.when(by_phase | F.col("value").isNotNull(), 0).when(rising, -1).otherwise(1)
    ranked = answers.withColumns({"side": side, "order": order, "name": name, "span": F.floor(order * 100)})
    span, place = ["question", "side", "span"], ["order", "name"]
    counts = ranked.groupBy(*span, *place).agg(F.count(F.lit(1)).alias("n"))
    spans = counts.groupBy(*span).agg(F.sum("n").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("question").orderBy("side", "span")) - F.col("rows")
    within = F.sum("n").over(Window.partitionBy(*span).orderBy(*place)) - F.col("n")

    def joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        right = right.select(*[F.col(k).alias(f"r_{k}") for k in keys], right.columns[-1])
        return left.join(right, [F.col(k).eqNullSafe(F.col(f"r_{k}")) for k in keys]).drop(*[f"r_{k}" for k in keys])

    placed = joined(counts.withColumn("within", within), spans.select(*span, before.alias("before")), span)
    placed = placed.withColumn("position", F.col("before") + F.col("within") + 1)
    return joined(ranked, placed, span + place).drop("side", "order", "name", "span")


def answer_questions(reports: DataFrame, phase_totals: DataFrame) -> DataFrame:
    """The rows of all eighteen answers with their ``number``, the place of the question in the report."""
    results = {
        "confirmed_by_province_on_date": q.confirmed_by_province(reports, OCTOBER_DAY),
        "latest_confirmed_by_country": q.country_totals(reports, "confirmed"),
        "latest_recovered_by_country": q.country_totals(reports, "recovered"),
        "latest_active_by_country": q.country_totals(reports, "active"),
        "latest_deaths_by_country": q.country_totals(reports, "deaths"),
        "latest_province_summary": q.province_summary(reports, "India"),
        "worst_province": q.worst_province_of(reports, "India"),
        "third_ranked_country": q.nth_country(reports, 3),
        "us_august_new_cases": q.new_cases(reports, "US", *AUGUST),
        "india_august_new_cases": q.new_cases(reports, "India", *AUGUST),
        "latest_deaths_by_province": q.deaths_by_province(reports),
        "lockdown_phase_growth": phase_totals,
        "peak_fatality_by_province": q.peak_fatality(reports, "India", 10),
        "monthly_deaths_by_country": q.monthly_deaths(reports),
        "province_means_on_date": q.province_means(reports, OCTOBER_DAY),
        "mean_fatality_ratio": q.mean_fatality(reports),
        "high_fatality_reports": q.high_fatality(reports),
        "peak_incidence_by_country": q.peak_incidence(reports, 5),
    }
    answers = None
    for number, (question, result) in enumerate(results.items(), 1):
        value = "case_fatality_ratio" if question == "high_fatality_reports" else None
        rows = _answer(number, question, result, value)
        answers = rows if answers is None else answers.unionByName(rows)
    return answers


def business_question_report(spark: SparkSession, root: str, database: str = "outbreak_answers") -> DataFrame:
    """Answers to all daily-report questions, stored in reading order; publishes the lockdown views on the way."""
    path = write_parquet(load_reports(spark, root), fresh_folder(spark, "answered_reports"))
    table = register_table(spark, "reports", path, database)
    phases = register_table(spark, "lockdown_phases", table_path(root, "lockdown_phases"), database)
    totals = publish_phase_views(spark, table, phases, database)
    answers = materialize(answer_questions(spark.read.parquet(path), totals), "answers")
    ordered = with_positions(answers).orderBy("number", "position")
    return materialize(ordered.select("question", "position", "country", "province", "label", "value"), "answers_in_order")
