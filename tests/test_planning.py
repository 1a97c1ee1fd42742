"""Drivers of a rise, bed demand, map tiles and lockdown effects match their reference SQL and keep their laws."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from outbreak_analytics.plans import cleaning, curves, planning

CASES = [
    (planning.rise_drivers_by_country, planning.RISE_DRIVERS_SQL),
    (planning.bed_demand_outlook, planning.BED_DEMAND_SQL),
    (planning.case_map_tiles, planning.MAP_TILES_SQL),
    (curves.lockdown_effect_by_place, curves.LOCKDOWN_EFFECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), cleaning.with_reports_sql(sql), root)


def test_tiles_add_up_to_the_level_above(spark, root_sf001):
    tiles = planning.case_map_tiles(spark, root_sf001).cache()
    inside = tiles.where("zoom > 0").groupBy(
        (F.col("zoom") - 1).alias("zoom"), F.shiftright("x", 1).alias("x"), F.shiftright("y", 1).alias("y")
    ).agg(*[F.sum(c).alias(c) for c in ("places", "confirmed", "new_cases", "population")])
    above = tiles.where(f"zoom < {planning.DEEPEST}")
    assert above.count() > 100 and above.exceptAll(inside).isEmpty() and inside.exceptAll(above).isEmpty()


def test_bed_demand_never_exceeds_the_residents_left(spark):
    made = [(1, "A", "a", "Unknown", 1000, f"2021-01-{day:02}", 3 ** (day // 4)) for day in range(1, 29)]
    made += [(2, "A", "b", "Unknown", 50, "2021-01-28", 90), (3, "A", "c", "Unknown", None, "2021-01-28", 5)]
    made += [(4, "B", "d", "Unknown", 500, "2021-01-02", 10)]  # silent since
    columns = "uid long, country string, province string, admin string, population long, report_date string, confirmed long"
    totals = spark.createDataFrame(made, columns).withColumn("report_date", F.col("report_date").cast("date"))
    rows = planning.bed_demand(totals).collect()
    assert {r.province for r in rows} == {"a", "b"} and len(rows) == 18
    for province, left in {"a": 1000 - 3**7, "b": 0}.items():
        cases = [r.new_cases for r in rows if r.province == province]
        assert min(cases) >= 0 and sum(cases) <= max(left, 0) + 1e-9
