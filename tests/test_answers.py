"""The report of all questions holds each question's own answer in reading order."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import NumericType

from outbreak_analytics.plans import answers, questions


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_holds_every_answer_in_order(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = defaultdict(list)
    for row in answers.business_question_report(spark, root).collect():
        found[row.question].append(row)
    for question, rows in found.items():
        if question == "lockdown_phase_growth":
            keys = [r.label for r in rows]
        elif question == "latest_province_summary":
            keys = [(r.value is not None, r.value or 0) for r in rows]
        else:
            keys = [(r.value is None, -(r.value or 0)) for r in rows]
        assert [r.position for r in rows] == [1 + sum(k < key for k in keys) for key in keys], question
    assert len(found) == 18
    for question, rows in found.items():
        result = getattr(questions, question)(spark, root)
        numbers = [f.name for f in result.schema if isinstance(f.dataType, NumericType)]
        value = "case_fatality_ratio" if question == "high_fatality_reports" else numbers[0]
        own = [r[value] for r in result.collect()]
        # A mean's last digits depend on the order of its rows.
        same = [Counter(None if v is None else round(float(v), 9) for v in values) for values in ([r.value for r in rows], own)]
        assert same[0] == same[1], question
