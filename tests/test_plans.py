"""Physical plans: pruning, pushdown, broadcast joins, top-k, one scan, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import MEDIUM
from wareflow.plans import cpu, loads, operations, quality, suite
from wareflow.plans import warehouse as wh


def plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_year_revenue_prunes_and_pushes_down(spark):
    text = plan(suite.run_year_revenue(spark, MEDIUM))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "EqualTo(year,2023)" in text
    assert "ReadSchema: struct<date_id:bigint,amount:decimal(12,2)>" in text


def test_top_k_is_distributed(spark):
    assert "TakeOrderedAndProject" in plan(suite.run_top_year_category(spark, MEDIUM))


def test_year_over_year_reads_facts_once(spark):
    assert plan(suite.run_yoy_revenue(spark, MEDIUM)).count("sale_records.parquet") == 1


def test_city_means_aggregate_before_customer_join(spark):
    text = plan(suite.run_high_value_cities(spark, MEDIUM))
    join_at = text.index("BroadcastHashJoin")
    assert "partial_sum(amount" in text[join_at:]


def test_stored_table_year_filter_prunes_partitions(spark):
    loads.run_rebuild_by_month(spark, MEDIUM, table="plan_sales")
    wide = spark.table(f"{wh.DEFAULT_DATABASE}.plan_sales")
    text = plan(suite.year_revenue(wide))
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text


@pytest.mark.parametrize("job", [suite.run_category_revenue, suite.run_monthly_revenue,
                                 suite.run_high_value_cities, loads.run_denormalize_left,
                                 quality.run_orphan_report, operations.run_efficiency_absolute,
                                 cpu.run_cpu_by_step, quality.run_exact_sample],
                         ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, job):
    text = plan(job(spark, MEDIUM))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text
