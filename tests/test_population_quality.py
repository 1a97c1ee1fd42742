"""Metric, lookup and data-quality queries match their reference SQL run by DuckDB."""

import os

import pytest

from compare import assert_same_rows
from outbreak_analytics.plans import cleaning, population as p, quality as qa, statistics as st

CASES = [
    (p.active_recomputed, p.ACTIVE_RECOMPUTED_SQL),
    (p.active_mismatch_reports, p.ACTIVE_MISMATCH_REPORTS_SQL),
    (p.fatality_ratio_recomputed, p.FATALITY_RATIO_RECOMPUTED_SQL),
    (p.incidence_from_population, p.INCIDENCE_FROM_POPULATION_SQL),
    (p.unmatched_lookup_places, p.UNMATCHED_LOOKUP_PLACES_SQL),
    (p.lookup_duplicate_places, p.LOOKUP_DUPLICATE_PLACES_SQL),
    (p.per_capita_country_ranking, p.PER_CAPITA_COUNTRY_RANKING_SQL),
    (p.hotspot_provinces, p.HOTSPOT_PROVINCES_SQL),
    (qa.text_blank_profile, qa.TEXT_BLANK_PROFILE_SQL),
    (qa.duplicate_rows_audit, qa.DUPLICATE_ROWS_AUDIT_SQL),
    (qa.unparsed_timestamp_quarantine, qa.UNPARSED_TIMESTAMP_QUARANTINE_SQL),
    (qa.raw_row_validation, qa.RAW_ROW_VALIDATION_SQL),
    (qa.parse_last_update, qa.PARSE_LAST_UPDATE_SQL),
    (qa.conflicting_place_reports, qa.CONFLICTING_PLACE_REPORTS_SQL),
    (qa.cumulative_decrease_anomalies, qa.CUMULATIVE_DECREASE_ANOMALIES_SQL),
    (qa.same_instant_spellings, qa.SAME_INSTANT_SPELLINGS_SQL),
    (qa.country_name_variants, qa.COUNTRY_NAME_VARIANTS_SQL),
    (qa.snapshot_on_date, qa.SNAPSHOT_ON_DATE_SQL),
    (qa.latest_report_date, qa.LATEST_REPORT_DATE_SQL),
    (qa.country_reporting_lag, qa.COUNTRY_REPORTING_LAG_SQL),
    (qa.country_measure_consistency, qa.COUNTRY_MEASURE_CONSISTENCY_SQL),
    (st.median_fatality_by_country, st.MEDIAN_FATALITY_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), cleaning.with_reports_sql(sql), root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_us_county_hotspots(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(p.us_county_hotspots(spark, root), cleaning.with_reports_sql(p.US_COUNTY_HOTSPOTS_SQL), root)


def test_normalized_fips(spark):
    from outbreak_analytics.functions.text import normalized_fips

    df = spark.createDataFrame([("01001",), ("1001",), ("1001.0",), ("",), (None,), ("1001.5",), ("123456",)], "f string")
    assert [r[0] for r in df.select(normalized_fips("f")).collect()] == ["01001", "01001", "01001", None, None, None, None]


def test_tables_stored_by_place_join_without_a_shuffle(spark, root_sf001):
    result = p.incidence_from_stored_buckets(spark, root_sf001)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(result, cleaning.with_reports_sql(p.INCIDENCE_FROM_POPULATION_SQL), root_sf001)
