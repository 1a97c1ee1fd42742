"""Physical plans stay as designed, and growth between dates adds up.

Rows for the property test are made up by hypothesis.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from outbreak_analytics.operators.aggregates import period_change
from outbreak_analytics.plans import cleaning
from outbreak_analytics.plans import trends as t


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_shuffles_once(spark, root_sf001):
    plan = _plan(cleaning.load_reports(spark, root_sf001))
    assert plan.count("Exchange hashpartitioning") == 1


counts = st.lists(st.one_of(st.none(), st.integers(min_value=-1000, max_value=100000)), min_size=1, max_size=4)


@settings(max_examples=15, deadline=None)
@given(a=counts, b=counts, c=counts)
def test_changes_between_dates_add_up(spark, a, b, c):
    days = [dt.date(2020, 8, 1), dt.date(2020, 8, 15), dt.date(2020, 8, 30)]
    rows = [(d, v) for d, vals in zip(days, (a, b, c)) for v in vals]
    df = spark.createDataFrame(rows, "report_date date, confirmed long")

    def change(s, e):
        return period_change(df, s, e, ["confirmed"]).first()[0]

    ab, bc, ac = change(days[0], days[1]), change(days[1], days[2]), change(days[0], days[2])
    if None in (ab, bc, ac):
        sums = [sum(v for v in x if v is not None) if any(v is not None for v in x) else None for x in (a, b, c)]
        assert ac == (None if None in (sums[0], sums[2]) else sums[2] - sums[0])
    else:
        assert ab + bc == ac
