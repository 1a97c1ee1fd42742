"""Edge cases of the cleaning rules, on small rows built here (odd values included).

All rows built here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import SparkSession

from outbreak_analytics.functions.metrics import active_cases, fatality_ratio, incidence_rate
from outbreak_analytics.functions.text import normalized_name, or_unknown, place_key
from outbreak_analytics.functions.timestamps import parse_report_ts, utc_date, utc_time
from outbreak_analytics.plans.cleaning import build_reports
from outbreak_analytics.schema import RAW_LAYOUT_SCHEMAS

PARSE_CASES = [
    ("2020-02-01T19:43:03", dt.datetime(2020, 2, 1, 19, 43, 3)),
    ("2020-04-14 23:33:31", dt.datetime(2020, 4, 14, 23, 33, 31)),
    ("1/22/2020 17:00", dt.datetime(2020, 1, 22, 17, 0)),
    ("01/22/2020 17:00", dt.datetime(2020, 1, 22, 17, 0)),
    ("4/6/20 9:37", dt.datetime(2020, 4, 6, 9, 37)),
    ("3/8/21 5:00", dt.datetime(2021, 3, 8, 5, 0)),
    ("10/17/2020 04:24:12", dt.datetime(2020, 10, 17, 4, 24, 12)),
    ("1/22/0020 17:00", dt.datetime(2020, 1, 22, 17, 0)),
    ("0020-02-29 23:45:00", dt.datetime(2020, 2, 29, 23, 45)),
    ("0021-01-05T00:00:01", dt.datetime(2021, 1, 5, 0, 0, 1)),
    ("2/30/2020 1:00", None),
    ("13/45/2020 25:61", None),
    ("0021-02-29 00:00:00", None),
    ("2020-08-01", None),
    ("Unknown", None),
    ("N/A", None),
    ("", None),
    (" ", None),
    (" 1/22/2020 17:00", None),
    ("1/22/2020 17:00 ", None),
    ("1/22/202 17:00", None),
    (None, None),
]


def _parse_all(spark):
    df = spark.createDataFrame([(v,) for v, _ in PARSE_CASES], "s string")
    out = df.select("s", parse_report_ts("s").alias("ts"))
    out = out.select("s", "ts", utc_date("ts").alias("d"), utc_time("ts").alias("t"))
    return {r.s: r for r in out.collect()}


def _naive_utc(ts):
    """Collected timestamps are naive local times of this process; express them in UTC."""
    return None if ts is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_update_time_spellings(spark):
    got = _parse_all(spark)
    for text, want in PARSE_CASES:
        row = got[text]
        assert _naive_utc(row.ts) == want, text
        assert row.d == (want.date() if want else None), text
        assert row.t == (want.strftime("%H:%M:%S") if want else None), text


def test_parsing_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _parse_all(spark)
        for text, want in PARSE_CASES:
            assert got[text].d == (want.date() if want else None), text
            assert got[text].t == (want.strftime("%H:%M:%S") if want else None), text
        # a wall time that does not exist in that zone (spring-forward gap) still parses
        df = spark.createDataFrame([("3/8/2020 2:30",)], "s string")
        row = df.select(utc_time(parse_report_ts("s")).alias("t")).first()
        assert row.t == "02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_or_unknown_keeps_white_space(spark):
    df = spark.createDataFrame([("",), (None,), (" ",), ("x",)], "s string")
    assert [r[0] for r in df.select(or_unknown("s")).collect()] == ["Unknown", "Unknown", " ", "x"]


def test_place_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "x string, y string, z string")
    assert [r[0] for r in df.select(place_key("x", "y", "z")).collect()] == ["a b c", None]


def test_metrics_with_zero_and_null(spark):
    df = spark.createDataFrame([(10, 2, 3, 0), (0, 0, 0, None), (None, 1, 1, 5)], "c long, r long, d long, p long")
    rows = df.select(
        active_cases("c", "r", "d").alias("a"),
        fatality_ratio("d", "c").alias("f"),
        incidence_rate("c", "p").alias("i"),
    ).collect()
    assert [r.a for r in rows] == [5, 0, None]
    assert rows[0].f == pytest.approx(30.0) and rows[1].f is None and rows[2].f is None
    assert rows[0].i is None and rows[1].i is None and rows[2].i is None


def test_normalized_name_folds_case_space_and_unicode_form(spark):
    # made-up spellings of one name: composed, decomposed, padded, upper-case
    names = ["C\u00f4te d'Ivoire", "Co\u0302te d'Ivoire", " c\u00f4te d'ivoire ", "C\u00d4TE D'IVOIRE"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    assert {r[0] for r in df.select(normalized_name("s")).collect()} == {"côte d'ivoire"}


def _raw(spark, layout, rows):
    return spark.createDataFrame(rows, RAW_LAYOUT_SCHEMAS[layout])


def test_build_reports_fills_dedupes_and_merges(spark: SparkSession):
    v1 = _raw(spark, "v1", [
        (1, "", "India", "1/22/2020 17:00", 5, 0, 0),
        (2, None, "India", "1/22/2020 17:00", 5, 0, 0),  # repeat once blanks are filled
        (3, None, "India", "01/22/2020 17:00", 5, 0, 0),  # same instant, other spelling
        (4, "P", None, None, None, None, None),
    ])
    v4 = _raw(spark, "v4", [
        (10, "01001", "", "State", "US", "2020-06-01 10:00:00", 1.0, 2.0, 100, 1, 50, 49, "", 10.0, 1.0),
        (11, "01001", "", "State", "US", "2020-06-01 10:00:00", 1.0, 2.0, 100, 1, 50, 49, "", 10.0, 1.0),
    ])
    empty_v2 = spark.createDataFrame([], RAW_LAYOUT_SCHEMAS["v2"])
    out = build_reports({"v1": v1, "v2": empty_v2, "v4": v4}).collect()
    assert len(out) == 4
    india = [r for r in out if r.country == "India"]
    assert len(india) == 2
    assert {r.combined_key for r in india} == {"Unknown Unknown India"}
    assert all(r.active is None and r.admin == "Unknown" for r in india)
    unknown = [r for r in out if r.country == "Unknown"]
    assert unknown[0].report_ts is None and unknown[0].combined_key == "Unknown P Unknown"
    us = [r for r in out if r.country == "US"][0]
    assert us.fips == "01001" and us.admin == "Unknown" and us.combined_key == "Unknown State US"
    assert us.report_date == dt.date(2020, 6, 1) and us.report_time == "10:00:00"


def test_dedupe_is_idempotent_and_ignores_partitioning(spark):
    v1 = _raw(spark, "v1", [(i, "p", "c", "1/2/2020 3:04", i % 3, 0, 0) for i in range(50)])
    once = build_reports({"v1": v1})
    again = build_reports({"v1": v1.repartition(7)})
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))
    assert once.count() == 3
    assert once.count() == once.distinct().count()


def test_set_operations_and_rollup(spark):
    from outbreak_analytics.functions.timestamps import month_name
    from outbreak_analytics.operators.aggregates import rollup_with_total
    from outbreak_analytics.operators.union import merge_versions, union_distinct

    old = spark.createDataFrame([("a", 1)], "k string, x long")
    new = spark.createDataFrame([("a", 1, 2.0), ("b", 3, None)], "k string, x long, y double")
    merged = merge_versions([old, new])
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(
        [("a", 1, None), ("a", 1, 2.0), ("b", 3, None)], key=repr
    )
    assert union_distinct([old, old, old.where("false")]).count() == 1

    days = spark.createDataFrame(
        [(dt.date(2020, 7, d), c) for d, c in [(1, 1), (2, 2), (3, 3)]], "d date, deaths long"
    )
    assert {r[0] for r in days.select(month_name("d")).collect()} == {"July"}
    full = {r.label: r.deaths for r in rollup_with_total(days, "d", ["deaths"]).collect()}
    assert full == {"2020-07-01": 1, "2020-07-02": 2, "2020-07-03": 3, "Total": 6}
    only = rollup_with_total(days, "d", ["deaths"], total_only=True).collect()
    assert [(r.label, r.deaths) for r in only] == [("Total", 6)]
    assert rollup_with_total(days.where("false"), "d", ["deaths"]).count() == 0
