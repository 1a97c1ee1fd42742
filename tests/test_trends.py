"""Trend series and chart datasets match their reference SQL run by DuckDB."""

import os

import pytest

from compare import assert_same_rows
from outbreak_analytics.plans import cleaning
from outbreak_analytics.plans import trends as t

CASES = [
    (t.daily_new_cases_by_place, t.DAILY_NEW_CASES_BY_PLACE_SQL),
    (t.country_daily_totals, t.COUNTRY_DAILY_TOTALS_SQL),
    (t.rolling_weekly_new_cases, t.ROLLING_WEEKLY_NEW_CASES_SQL),
    (t.week_over_week_growth, t.WEEK_OVER_WEEK_GROWTH_SQL),
    (t.doubling_time_by_country, t.DOUBLING_TIME_BY_COUNTRY_SQL),
    (t.peak_day_by_country, t.PEAK_DAY_BY_COUNTRY_SQL),
    (t.province_share_of_country, t.PROVINCE_SHARE_OF_COUNTRY_SQL),
    (t.first_report_by_place, t.FIRST_REPORT_BY_PLACE_SQL),
    (t.stopped_reporting_places, t.STOPPED_REPORTING_PLACES_SQL),
    (t.reporting_gaps_by_place, t.REPORTING_GAPS_BY_PLACE_SQL),
    (t.monthly_new_cases_by_country, t.MONTHLY_NEW_CASES_BY_COUNTRY_SQL),
    (t.country_situation_report, t.COUNTRY_SITUATION_REPORT_SQL),
    (t.province_rank_within_country, t.PROVINCE_RANK_WITHIN_COUNTRY_SQL),
    (t.province_density_map, t.PROVINCE_DENSITY_MAP_SQL),
    (t.top_provinces, t.TOP_PROVINCES_SQL),
    (t.world_daily_trend, t.WORLD_DAILY_TREND_SQL),
    (t.top_recovery_countries, t.TOP_RECOVERY_COUNTRIES_SQL),
    (t.top_incidence_countries, t.TOP_INCIDENCE_COUNTRIES_SQL),
    (t.phase_daily_trend, t.PHASE_DAILY_TREND_SQL),
    (t.daily_new_deaths_by_country, t.DAILY_NEW_DEATHS_BY_COUNTRY_SQL),
    (t.recovery_ratio_by_country, t.RECOVERY_RATIO_BY_COUNTRY_SQL),
    (t.case_fatality_trend_by_country, t.CASE_FATALITY_TREND_BY_COUNTRY_SQL),
    (t.province_growth_acceleration, t.PROVINCE_GROWTH_ACCELERATION_SQL),
    (t.county_doubling_time, t.COUNTY_DOUBLING_TIME_SQL),
    (t.place_reporting_streaks, t.PLACE_REPORTING_STREAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trend_matches_reference_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), cleaning.with_reports_sql(sql), root)
