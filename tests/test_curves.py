"""Fits to daily curves against exhaustive search, and the as-of join against a plain look-up, on rows made up here."""

import datetime as dt
import random

import numpy as np
import pytest

from outbreak_analytics.operators.as_of import with_value_as_of
from outbreak_analytics.plans import curves

DAY = dt.date(2020, 3, 1)


def closest_never_falling(values):
    """The greatest mean over earlier starts of the least mean over later ends."""
    n = len(values)
    return [max(min(np.mean(values[j : k + 1]) for k in range(i, n)) for j in range(i + 1)) for i in range(n)]


def test_repaired_totals_are_the_closest_that_never_fall(spark):
    rng = random.Random(1)
    series = {uid: [rng.randint(0, 30) + uid * i for i in range(rng.randint(1, 25))] for uid in range(30)}
    series |= {100: [1, 2, 2, 9], 101: [9, 5, 1], 102: [4] * 6}
    made = [(u, "A", "b", "c", DAY + dt.timedelta(3 * i), v) for u, values in series.items() for i, v in enumerate(values)]
    rng.shuffle(made)
    totals = spark.createDataFrame(made, "uid long, country string, province string, admin string, report_date date, confirmed long")
    rows = curves.repaired_totals(totals.repartition(5)).orderBy("report_date").collect()
    assert len(rows) == len(made)
    for uid, values in series.items():
        own = [r for r in rows if r.uid == uid]
        assert [r.confirmed for r in own] == values
        assert [r.repaired for r in own] == pytest.approx(closest_never_falling(values))
        assert sum(r.repaired for r in own) == pytest.approx(sum(values))
    assert curves.repaired_totals(totals.where("false")).count() == 0


def line_error(x, y):
    slope, start = np.polyfit(x, y, 1)
    return float(((y - slope * x - start) ** 2).sum()), slope


def every_division(n, least):
    if n == 0:
        yield []
    for size in range(least, n + 1):
        for rest in every_division(n - size, least):
            yield [size, *rest]


@pytest.mark.parametrize("seed", range(12))
def test_division_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    n, least, cost = int(rng.integers(3, 15)), 3, 0.3
    days = np.cumsum(rng.integers(1, 4, n))
    y = np.cumsum(rng.normal(0, 1, n)) if seed % 3 else np.zeros(n)

    def price(sizes):
        edges = np.cumsum([0, *sizes])
        return sum(cost + line_error(days[a:b], y[a:b])[0] for a, b in zip(edges, edges[1:]))

    best = min(every_division(n, least), key=lambda sizes: (round(price(sizes), 9), len(sizes)))
    found = curves.divided(days, y, least, cost)
    assert [stop - start for start, stop, _ in found] == best
    for start, stop, slope in found:
        assert slope == pytest.approx(line_error(days[start:stop], y[start:stop])[1], abs=1e-9)


def test_growth_phases_of_made_up_outbreaks(spark):
    def rows(country, logs):
        return [(country, DAY + dt.timedelta(i), None if i == 3 else i, float(np.expm1(v))) for i, v in enumerate(logs)]

    rise_and_fall = [0.1 * i for i in range(60)] + [6 - 0.05 * i for i in range(60)]
    made = rows("A", rise_and_fall) + rows("B", [0.0] * 20) + rows("C", [1.0] * 13) + [("A", DAY + dt.timedelta(500), 5, None)]
    daily = spark.createDataFrame(made, "country string, report_date date, new_cases long, avg_7d double")
    found = sorted(curves.growth_phases(daily.repartition(4)).collect())
    assert [(r.country, r.phase) for r in found] == [("A", 1), ("A", 2), ("B", 1)]
    assert found[0].weekly_factor == pytest.approx(np.exp(0.7), rel=0.01)
    assert found[1].weekly_factor == pytest.approx(np.exp(-0.35), rel=0.01)
    assert abs((found[1].start_date - DAY).days - 60) <= 1
    assert sum(r.new_cases for r in found[:2]) == sum(range(120)) - 3
    assert curves.growth_phases(daily.where("false")).count() == 0


def test_value_as_of_a_date(spark):
    rng = random.Random(2)
    facts = [(rng.choice(["x", "y", None]), DAY + dt.timedelta(rng.randint(0, 60)), rng.choice([None, 1, 2, 3])) for _ in range(80)]
    facts += [("x", None, 9)]
    probes = [(k, DAY + dt.timedelta(d), f"{k}{d}") for k in ("x", "y", "z", None) for d in range(-2, 70, 3)] + [("x", None, "undated")]
    facts_table = spark.createDataFrame(facts, "k string, day date, v int")
    probe_table = spark.createDataFrame(probes + probes[:2], "k string, day date, v string")
    found = with_value_as_of(probe_table, facts_table, ["k"], "day", "v", name="total").collect()
    assert len(found) == len(probes) + 2
    for row in found:
        earlier = [(d, v) for k, d, v in facts if k == row.k and v is not None and d and row.day and d <= row.day]
        want = max(earlier, default=(None, None))
        assert (row.total, row.total_age) == (want[1], (row.day - want[0]).days if want[0] else None)
