"""Each question matches its reference SQL, run by DuckDB on the same raw tables."""

import pytest

from compare import assert_same_rows
from outbreak_analytics.plans import cleaning
from outbreak_analytics.plans import questions as q

CASES = [
    (q.confirmed_by_province_on_date, q.CONFIRMED_BY_PROVINCE_ON_DATE_SQL),
    (q.latest_confirmed_by_country, q.LATEST_CONFIRMED_BY_COUNTRY_SQL),
    (q.latest_recovered_by_country, q.LATEST_RECOVERED_BY_COUNTRY_SQL),
    (q.latest_active_by_country, q.LATEST_ACTIVE_BY_COUNTRY_SQL),
    (q.latest_deaths_by_country, q.LATEST_DEATHS_BY_COUNTRY_SQL),
    (q.latest_province_summary, q.LATEST_PROVINCE_SUMMARY_SQL),
    (q.worst_province, q.WORST_PROVINCE_SQL),
    (q.third_ranked_country, q.THIRD_RANKED_COUNTRY_SQL),
    (q.us_august_new_cases, q.US_AUGUST_NEW_CASES_SQL),
    (q.india_august_new_cases, q.INDIA_AUGUST_NEW_CASES_SQL),
    (q.latest_deaths_by_province, q.LATEST_DEATHS_BY_PROVINCE_SQL),
    (q.lockdown_phase_growth, q.LOCKDOWN_PHASE_GROWTH_SQL),
    (q.peak_fatality_by_province, q.PEAK_FATALITY_BY_PROVINCE_SQL),
    (q.monthly_deaths_by_country, q.MONTHLY_DEATHS_BY_COUNTRY_SQL),
    (q.province_means_on_date, q.PROVINCE_MEANS_ON_DATE_SQL),
    (q.mean_fatality_ratio, q.MEAN_FATALITY_RATIO_SQL),
    (q.high_fatality_reports, q.HIGH_FATALITY_REPORTS_SQL),
    (q.high_fatality_above_mean, q.HIGH_FATALITY_ABOVE_MEAN_SQL),
    (q.peak_incidence_by_country, q.PEAK_INCIDENCE_BY_COUNTRY_SQL),
    (q.daily_rollup_with_total, q.DAILY_ROLLUP_WITH_TOTAL_SQL),
    (q.country_period_change, q.COUNTRY_PERIOD_CHANGE_SQL),
    (q.lockdown_phase_growth_all_countries, q.LOCKDOWN_PHASE_GROWTH_ALL_COUNTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_question_matches_reference_sql(spark, job, sql, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), cleaning.with_reports_sql(sql), root)
