"""Daily figures summed from places, with double reports, missed dates and repeated loads made up here."""

import datetime as dt

import pytest

from outbreak_analytics.operators.snapshot import latest_date
from outbreak_analytics.plans import  population, statistics, trends
from outbreak_analytics.sinks import paths

DAY = dt.date(2020, 5, 1)
SCHEMA = (
    "country string, province string, admin string, fips string, combined_key string, report_date date, "
    "confirmed long, deaths long"
)


def county(key, day, confirmed, country="US"):
    return (country, "P", key, f"{int(key):05d}", f"{key}, P, {country}", DAY + dt.timedelta(day), confirmed, confirmed // 10)


@pytest.fixture
def reports(spark):
    """Two places growing by 10 and 20 a day; one reports twice on day 9, the other misses day 5."""
    rows = [county("1", d, 100 + 10 * d) for d in range(30)] + [county("2", d, 500 + 20 * d) for d in range(30) if d != 5]
    rows += [county("1", 9, 189), county("2", 29, 1079)]
    return spark.createDataFrame(rows + rows[:8], SCHEMA)


def test_changes_are_the_true_daily_figures(reports):
    got = {r.report_date: r for r in trends.place_changes(reports, ["country"], {"confirmed": "new_cases"}).collect()}

    def day(n):
        return got[DAY + dt.timedelta(n)]

    assert day(0).new_cases is None and day(5).new_cases == 10 and day(6).new_cases == 50
    assert [day(n).new_cases for n in (1, 4, 9, 10, 29)] == [30] * 5
    assert day(29).confirmed_seen == 390 + 1080


def test_county_reporting_twice_keeps_its_true_rise(spark, reports):
    lookup = spark.createDataFrame(
        [(1, "US", "00001", 1000), (2, "US", "00002", 1000)], "uid long, country_region string, fips string, population long"
    )
    assert latest_date(reports) is not None
    rises = {r.fips: r.rise_14d for r in population.county_hotspots(reports, lookup).collect()}
    assert rises == {"00001": 140, "00002": 280}
    assert {r.fips: r.confirmed for r in trends.county_doubling(reports).collect()} == {"00001": 390, "00002": 1080}


def test_median_ranks_distinct_values_only(spark):
    values = spark.createDataFrame([("a", 5.0)] * 4000 + [("a", float(i)) for i in range(11)] + [("b", None)], "g string, v double")
    result = statistics.exact_lower_median(values, ["g"], "v")
    assert [tuple(r) for r in result.collect()] == [("a", 4011, 5.0)]


def test_local_storage_is_refused_on_a_cluster(monkeypatch):
    class Session:
        conf: dict = {}

    monkeypatch.setattr(paths, "_context_checkpoint_dir", lambda spark: None)
    local = {"spark.sql.warehouse.dir": "file:/w", "spark.master": "local[8]"}
    session = Session()
    session.conf = local
    assert paths.storage_root(session) == "file:/w"
    session.conf = local | {"spark.master": "spark://host:7077"}
    with pytest.raises(ValueError, match="checkpoint.dir"):
        paths.storage_root(session)
    session.conf |= {"spark.checkpoint.dir": "file:/shared/"}
    assert paths.storage_root(session) == "file:/shared"
