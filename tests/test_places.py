"""Reports tied to places, and what is derived from them, match their reference SQL run by DuckDB."""

import os

import pytest

from compare import assert_same_rows
from outbreak_analytics.plans import cleaning, places

CASES = [
    (places.harmonised_reports, places.HARMONISED_SQL),
    (places.place_day_panel, places.PLACE_DAYS_SQL),
    (places.country_new_cases_from_places, places.COUNTRY_NEW_CASES_SQL),
    (places.outbreak_waves_by_province, places.PROVINCE_WAVES_SQL),
    (places.cases_within_reach, places.CASES_NEARBY_SQL),
    (places.forecast_backtest, places.FORECAST_ERRORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), cleaning.with_reports_sql(sql), root)


def test_days_are_sorted_by_more_tasks_for_more_places(spark, monkeypatch):
    monkeypatch.setattr(places, "PLACES_PER_TASK", 10)
    known = spark.range(95).withColumnRenamed("id", "uid")
    totals = known.selectExpr(
        "uid", "'A' AS country", "'B' AS province", "'C' AS admin", "100L AS population",
        "explode(array(DATE '2020-07-01', DATE '2020-07-03')) AS report_date", "uid AS confirmed", "0L AS deaths",
    )
    tasks = places.place_tasks(known)
    days = places.filled_days(totals, tasks)
    assert (tasks, days.rdd.getNumPartitions()) == (10, 10)
    assert days.exceptAll(places.filled_days(totals)).isEmpty() and days.count() == 3 * 95
