"""Edge cases of the daily-report questions on small report tables built here.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from outbreak_analytics.plans import questions as q
from outbreak_analytics.schema import REPORTS_SCHEMA

D = dt.date


def reports_of(spark, rows):
    """A reports table from dicts; unspecified columns are NULL, place key filled in."""
    full = []
    for r in rows:
        r = {"admin": "Unknown", "province": "Unknown", **r}
        r.setdefault("combined_key", f"{r['admin']} {r['province']} {r['country']}")
        full.append(tuple(r.get(f.name) for f in REPORTS_SCHEMA.fields))
    return spark.createDataFrame(full, REPORTS_SCHEMA)


def test_dense_rank_ties_all_return(spark):
    last = D(2021, 2, 28)
    rows = [{"country": c, "report_date": last, "confirmed": v}
            for c, v in [("A", 9), ("B", 9), ("C", 7), ("D", 5), ("E", 5)]]
    got = {(r.country, r.confirmed, r.rank) for r in q.nth_country(reports_of(spark, rows), 3).collect()}
    assert got == {("D", 5, 3), ("E", 5, 3)}


def test_worst_province_tie_goes_to_first_name(spark):
    last = D(2021, 2, 28)
    rows = [{"country": "India", "province": p, "report_date": last, "confirmed": 10} for p in ("Pb", "Pa")]
    rows.append({"country": "India", "province": "Pc", "report_date": last, "confirmed": None})
    got = q.worst_province_of(reports_of(spark, rows), "India").collect()
    assert [(r.province, r.confirmed) for r in got] == [("Pa", 10)]


def test_new_cases_between_dates(spark):
    s, e = D(2020, 8, 1), D(2020, 8, 30)
    both = reports_of(spark, [{"country": "US", "report_date": s, "confirmed": 100},
                              {"country": "US", "report_date": e, "confirmed": 160},
                              {"country": "US", "report_date": D(2020, 8, 15), "confirmed": 999}])
    assert q.new_cases(both, "US", s, e).collect()[0].new_cases == 60
    only_end = reports_of(spark, [{"country": "US", "report_date": e, "confirmed": 160}])
    rows = q.new_cases(only_end, "US", s, e).collect()
    assert len(rows) == 1 and rows[0].new_cases is None
    assert q.new_cases(only_end.where("false"), "US", s, e).collect()[0].new_cases is None


def test_phase_growth_missing_days_and_falling_active(spark):
    phases = spark.createDataFrame(
        [("P1", "India", D(2020, 3, 25), D(2020, 4, 14)),
         ("P1", "India", D(2020, 3, 25), D(2020, 4, 14)),  # a repeated phase row
         ("P2", "India", D(2020, 4, 15), D(2020, 5, 3)),
         ("P3", "India", D(2020, 5, 4), D(2020, 5, 17))],
        "phase string, country_region string, start_date date, end_date date",
    )
    rows = [
        {"country": "India", "report_date": D(2020, 3, 25), "confirmed": 10, "active": 8, "recovered": 1, "deaths": 1},
        {"country": "India", "report_date": D(2020, 4, 14), "confirmed": 50, "active": 5, "recovered": 40, "deaths": 5},
        {"country": "India", "report_date": D(2020, 5, 3), "confirmed": 90, "active": 9, "recovered": 70, "deaths": 11},
    ]
    got = {r.phase: r for r in q.phase_growth(reports_of(spark, rows), phases).collect()}
    assert set(got) == {"P1", "P2"}  # P3 has no row on its end date
    assert (got["P1"].confirmed, got["P1"].active) == (40, -3)
    assert got["P2"].confirmed is None and got["P2"].deaths is None  # no row on its start date


def test_monthly_deaths_sum_snapshots(spark):
    rows = [{"country": "X", "report_date": D(2020, 7, d), "deaths": v} for d, v in [(1, 1), (2, 2), (3, 3)]]
    rows.append({"country": "X", "report_date": D(2021, 7, 1), "deaths": 4})
    rows.append({"country": "X", "report_date": None, "deaths": 5})
    got = {(r.month, r.deaths) for r in q.monthly_deaths(reports_of(spark, rows)).collect()}
    assert got == {("July", 10), (None, 5)}


def test_high_fatality_is_strict_and_skips_null(spark):
    rows = [{"country": "X", "case_fatality_ratio": v} for v in (2.77, None, 2.7700001, 3.0, 3.0)]
    got = sorted(r.case_fatality_ratio for r in q.high_fatality(reports_of(spark, rows), 2.77).collect())
    assert got == [2.7700001, 3.0, 3.0]
    above_mean = q.high_fatality(reports_of(spark, rows), None).collect()
    assert sorted(r.case_fatality_ratio for r in above_mean) == [3.0, 3.0]


def test_latest_totals_drop_stopped_and_unknown_places(spark):
    last, before = D(2021, 2, 28), D(2021, 2, 20)
    rows = [
        {"country": "A", "province": "p", "report_date": last, "confirmed": 5},
        {"country": "A", "province": "p", "report_date": last, "confirmed": 6},  # two rows, both summed
        {"country": "A", "province": "Unknown", "report_date": last, "confirmed": 100},
        {"country": "Unknown", "province": "q", "report_date": last, "confirmed": 50},
        {"country": "Stopped", "province": "r", "report_date": before, "confirmed": 70},
        {"country": " A", "province": "p", "report_date": last, "confirmed": 1},
    ]
    df = reports_of(spark, rows)
    got = {(r.country, r.confirmed) for r in q.country_totals(df, "confirmed").collect()}
    assert got == {("A", 11), (" A", 1)}
    assert q.province_summary(df, "Stopped").count() == 0
    ranks = {r.country: r.rank for r in q.nth_country(df, 1).collect()}
    assert ranks == {"A": 1}  # all places count for the rank: 5 + 6 + 100
    assert {r.country for r in q.nth_country(df, 2).collect()} == {"Unknown"}


def test_province_names_merge_across_countries(spark):
    on = D(2020, 10, 17)
    rows = [{"country": c, "province": "Punjab", "report_date": on, "confirmed": v} for c, v in [("India", 3), ("Pakistan", 4)]]
    got = q.confirmed_by_province(reports_of(spark, rows), on).collect()
    assert [(r.province, r.confirmed) for r in got] == [("Punjab", 7)]


def test_daily_rollup_has_no_rows_without_data(spark):
    rows = [{"country": "India", "report_date": D(2020, 3, 26), "confirmed": 4, "active": 1, "recovered": 2, "deaths": 1}]
    df = reports_of(spark, rows)
    got = {r.label: r.confirmed for r in q.daily_rollup(df, "India", D(2020, 3, 25), D(2020, 4, 14)).collect()}
    assert got == {"2020-03-26": 4, "Total": 4}
    assert q.daily_rollup(df.where(F.lit(False)), "India", D(2020, 3, 25), D(2020, 4, 14)).count() == 0
