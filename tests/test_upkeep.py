"""Tables kept up to date, copies compared, names matched and periods summarised, against brute force on made-up rows."""

import datetime as dt
import os
import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows, normalized
from outbreak_analytics.operators.near_names import closest_names
from outbreak_analytics.plans import cleaning, corrections, daily_summaries
from outbreak_analytics.plans.comparison import compared_copies, differing_days
from outbreak_analytics.sources.tables import read_raw_layout

HEADER = "id,province_state,country_region,last_update,confirmed,deaths,recovered\n"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrected_totals_match_reference_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(corrections.corrected_country_totals(spark, root), corrections.CORRECTED_TOTALS_SQL, root)


def test_corrected_totals_are_the_same_for_any_batches(spark, tmp_path):
    rng = random.Random(1)
    made = [
        (i, rng.choice("pq"), rng.choice(["A", "B", " A"]), f"2020-03-0{rng.randint(1, 4)}T0{rng.randint(0, 2)}:00:00",
         rng.choice([None, 1, 5, 9]), rng.choice([None, 2]), None)
        for i in range(1, 120)
    ] + [(200, "p", "A", "no time", 7, 7, 7)]
    raw = spark.createDataFrame(made, "id long, province_state string, country_region string, last_update string, confirmed long, deaths long, recovered long")
    last = {}
    for i, province, country, time, *counts in sorted(made)[:-1]:
        last[province, country, time] = (country, dt.date.fromisoformat(time[:10]), counts)
    want = {}
    for country, day, counts in last.values():
        want.setdefault((country, day), []).append(counts)

    def total(values):
        return sum(v for v in values if v is not None) if any(v is not None for v in values) else None

    want = {key: (*[total(v) for v in zip(*rows)], None, len(rows)) for key, rows in want.items()}
    for size in (200, 37):
        table = corrections.CorrectedTotals(spark, str(tmp_path / str(size)))
        assert table.read().count() == 0
        for _ in range(2):  # running every batch again changes nothing
            table.load({"v1": raw}, size)
        assert {(r.country, r.report_date): tuple(r)[2:] for r in table.read().collect()} == want


def test_comparison_of_copies_counts_repeated_rows(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["1", "2", None]), rng.choice(["", None, "x"]), rng.choice([None, 1, 2]), rng.choice([None, 1, 2])) for _ in range(300)]
    other = rows[5:] + [("3", "new", None, 1), ("1", None, 1, None), ("1", None, None, 1)]
    first, second = (spark.createDataFrame(r, "day string, t string, a int, b int").repartition(3) for r in (rows, other))
    surplus = Counter(rows)
    surplus.subtract(other)
    want = {}
    for row, n in surplus.items():
        if n:
            a, b = want.get(row[0], (0, 0))
            want[row[0]] = (a + max(n, 0), b + max(-n, 0))
    assert {r.day: (r.only_first, r.only_second) for r in compared_copies(first, second, "day").collect()} == want
    assert {r.day: (r.only_second, r.only_first) for r in compared_copies(second, first, "day").collect()} == want
    swapped = first.select("day", "t", F.col("b").alias("a"), F.col("a").alias("b"))  # other places of the same values
    assert differing_days(first, first.repartition(7), "day").isEmpty() and not differing_days(first, swapped, "day").isEmpty()


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_misspelt_names_match_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(60)] + ["x" * 50 + s for s in ("ab", "ba", "abcd", "")]
    known = [(rng.choice("KL"), rng.choice([" {}", "{}", "{} "]).format(rng.choice([s, s.upper(), unicodedata.normalize("NFD", s)]))) for s in stems]
    known += [("K", None), ("K", known[0][1])]

    def mistyped(text):
        for _ in range(rng.randint(0, 3)):
            i = rng.randint(0, len(text))
            text = text[:i] + rng.choice(["", "a", "é"]) + text[i + rng.randint(0, 1) :]
        return text

    typed = [(i, rng.choice("KLM"), mistyped(rng.choice(stems))) for i in range(250)] + [(900, "K", None), (901, None, "a"), (902, "K", "")]
    found = closest_names(
        spark.createDataFrame(typed, "n int, area string, name string"), spark.createDataFrame(known, "area string, full string"),
        "area", "name", "full", "meant",
    ).collect()
    assert len(found) == len(typed)

    def plain(text):
        return unicodedata.normalize("NFC", text.strip()).lower()

    for row in found:
        near = [(edits_between(plain(row.name), plain(full)), full) for area, full in known if full is not None and area == row.area] if row.name is not None else []
        edits, meant = min(near, default=(9, None))
        assert (row.meant, row.edits) == ((meant, edits) if edits <= 2 else (None, None)), row


def test_index_entries_of_names_are_not_sent_to_every_task(spark):
    names = spark.createDataFrame([(1, "Land", "Northmark"), (2, "Land", "Southmark")], "uid long, country string, name string")
    plan = closest_names(names, names, "country", "name", "name", "meant")._jdf.queryExecution().sparkPlan().toString()
    assert [line for line in plan.splitlines() if "SortMergeJoin" in line and "rest#" in line]
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "rest#" in line]


def test_summaries_answer_any_period_within_their_errors(spark, root_sf001):
    reports = cleaning.load_reports(spark, root_sf001)
    summaries = daily_summaries.daily_summaries(reports).cache()
    _, exact = duck_rows(cleaning.with_reports_sql("SELECT country, report_date, combined_key, case_fatality_ratio AS ratio FROM reports WHERE report_date IS NOT NULL"), root_sf001)
    own = {}
    for country, day, place, ratio in exact:
        own.setdefault(country, []).append((day, place, ratio))

    def check(row, first, last):
        rows = [r for r in own[row.country] if first <= r[0] <= last]
        places, ratios = len({p for _, p, _ in rows}), sorted(r for *_, r in rows if r is not None)
        assert row.reports == len(rows)
        assert abs(row.places - places) <= (1 if places < 10 else 0.05 * places)
        if not ratios:
            assert row.p50 is None
            return
        ranks = [i + 1 for i, r in enumerate(ratios) if r == row.p50]
        assert ranks and min(abs(i - len(ratios) / 2) for i in ranks) <= 0.01 * len(ratios) + 1

    rows = daily_summaries.trailing_activity(summaries).where("country in ('US', 'India', ' Australia', 'Peru')").collect()
    assert len(rows) > 300
    for row in rows[::5]:
        check(row, row.report_date - dt.timedelta(27), row.report_date)
    for row in daily_summaries.activity(summaries, "2020-05-05", "2020-11-20").collect():
        check(row, dt.date(2020, 5, 5), dt.date(2020, 11, 20))


AWKWARD = ["plain", "a\nb", "a\r\nb", "a\rb", "\n", ' "q", x ', "tail\r", "tail\n", None, "\\", 'a\\"b', '"', "Korea, South"]


def test_raw_layout_equals_itself(spark, root_sf001):
    rows = read_raw_layout(spark, root_sf001, "v3").drop("id")
    assert compared_copies(rows, rows.repartition(5), "last_update").isEmpty() and normalized(rows.limit(1).collect())
