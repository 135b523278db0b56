"""Reducing equal rows with bounded memory."""

from __future__ import annotations

import pytest

from wareflow.operators.dedupe import counted_rows, distinct_rows


@pytest.mark.parametrize("reduced", [distinct_rows, counted_rows])
def test_rows_are_gathered_before_they_are_compared(spark, reduced):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a long, b string")
    found = reduced(df)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "HashAggregate" not in plan[plan.rindex("Exchange"):]
    assert sorted((r["a"], r["b"]) for r in found.collect()) == [(1, None), (2, "x")]
