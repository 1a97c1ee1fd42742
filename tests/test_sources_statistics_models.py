"""CSV reading, distribution statistics and models, checked against brute force on made-up rows.

All rows, files and curves built here are made up for the tests.
"""

import datetime as dt
import math
import random

import numpy as np
import pytest
from outbreak_analytics.plans.statistics import approx_distinct, approx_quantiles, exact_lower_median

HEADER = "id,province_state,country_region,last_update,confirmed,deaths,recovered\n"


def _values(spark, groups):
    rows = [(g, v) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "country string, v double")


def test_exact_median_with_a_hot_group(spark):
    rng = random.Random(3)
    groups = {
        "hot": [rng.random() * 10 for _ in range(20001)],  # a group holding most rows
        "one": [4.0],
        "two": [1.0, 2.0],
        "ties": [5.0] * 6 + [1.0] * 5,
        "none": [None, None],
    }
    out = {r.country: (r.n, r.median) for r in exact_lower_median(_values(spark, groups), ["country"], "v").collect()}
    for g, vals in groups.items():
        vals = sorted(v for v in vals if v is not None)
        if not vals:
            assert g not in out
            continue
        k = math.ceil(len(vals) / 2)
        assert out[g] == (len(vals), vals[k - 1]), g


def test_approx_statistics_within_their_bounds(spark):
    rng = random.Random(5)
    groups = {"big": [rng.random() for _ in range(30000)], "small": [float(i) for i in range(7)]}
    df = _values(spark, groups)
    q = {r.country: r for r in approx_quantiles(df, ["country"], "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    for g, vals in groups.items():
        vals = sorted(vals)
        n = len(vals)
        for p, got in ((0.5, q[g].p50), (0.9, q[g].p90)):
            assert got in vals
            rank = vals.index(got) + 1
            assert abs(rank - math.ceil(p * n)) <= 0.01 * n + 1
    keys = spark.createDataFrame(
        [("big", f"k{i % 5000}") for i in range(40000)] + [("small", f"k{i}") for i in range(8)],
        "country string, combined_key string",
    )
    est = {r.country: r.places for r in approx_distinct(keys, ["country"], "combined_key").collect()}
    assert abs(est["big"] - 5000) <= 0.05 * 5000
    assert abs(est["small"] - 8) <= 1


def _series(spark, curves):
    start = dt.date(2020, 3, 1)
    rows = [
        (c, c, start + dt.timedelta(days=d), int(v), 0)
        for c, vals in curves.items() for d, v in enumerate(vals) if v is not None
    ]
    return spark.createDataFrame(
        rows, "country string, combined_key string, report_date date, confirmed long, deaths long"
    )


def test_exact_median_with_coarse_sketches(spark):
    rng = random.Random(11)
    groups = {
        "spread": [rng.random() for _ in range(3001)],
        "ties": [float(rng.randint(0, 3)) for _ in range(2000)],
        "skewed": [0.0] * 1500 + [rng.random() for _ in range(20)],
        "pair": [2.0, 1.0],
    }
    df = _values(spark, groups)
    for accuracy, grid in ((10, 4), (50, 7), (3, 2)):
        out = {r.country: (r.n, r.median)
               for r in exact_lower_median(df, ["country"], "v", accuracy=accuracy, grid=grid).collect()}
        for g, vals in groups.items():
            vals = sorted(vals)
            assert out[g] == (len(vals), vals[math.ceil(len(vals) / 2) - 1]), (g, accuracy, grid)
