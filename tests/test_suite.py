"""The revenue query suite against DuckDB and against hand-worked edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import MEDIUM, assert_close_rows, assert_rows_match, duck_rows
from tests.fixtures import warehouse_frames, write_warehouse_dir
from wareflow.functions.numeric import money_sum
from wareflow.operators.joins import denormalize
from wareflow.plans import suite

CASES = [
    ("sales_count", suite.run_sales_count, suite.SALES_COUNT_SQL, False),
    ("year_revenue", suite.run_year_revenue, suite.YEAR_REVENUE_SQL, False),
    ("max_sale", suite.run_max_sale, suite.MAX_SALE_SQL, False),
    ("category_revenue", suite.run_category_revenue, suite.CATEGORY_REVENUE_SQL, False),
    ("monthly_revenue", suite.run_monthly_revenue, suite.MONTHLY_REVENUE_SQL, True),
    ("high_value_cities", suite.run_high_value_cities, suite.HIGH_VALUE_CITIES_SQL, False),
    ("top_year_category", suite.run_top_year_category, suite.TOP_YEAR_CATEGORY_SQL, True),
    ("yoy_revenue", suite.run_yoy_revenue, suite.YOY_REVENUE_SQL, False),
    ("top_customers_by_revenue", suite.run_top_customers_by_revenue,
     suite.TOP_CUSTOMERS_BY_REVENUE_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_suite_matches_duckdb(spark, name, job, sql, ordered):
    actual = [tuple(r) for r in job(spark, MEDIUM).collect()]
    assert_close_rows(actual, duck_rows(sql, MEDIUM), ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_wide_form_matches_raw_form(spark, name, job, sql, ordered):
    from wareflow.sources import tables

    wide = denormalize(*tables.warehouse_inputs(spark, MEDIUM))
    query = {q.name: q.run for q in suite.QUERY_SUITE}.get(name, suite.top_customers_by_revenue)
    assert_close_rows([tuple(r) for r in query(wide).collect()],
                      [tuple(r) for r in job(spark, MEDIUM).collect()], ordered=ordered)


@pytest.fixture(scope="module")
def small_wide(spark):
    return denormalize(*warehouse_frames(spark)).cache()


def test_left_load_keeps_orphan(small_wide):
    assert suite.sales_count(small_wide).collect()[0][0] == 6
    assert suite.year_revenue(small_wide).collect()[0][0] == Decimal("1110.00")
    assert suite.year_revenue(small_wide, 2020).collect()[0][0] == Decimal("0.00")
    assert suite.max_sale(small_wide).collect()[0][0] == Decimal("900.00")


def test_category_and_month_edge_cases(small_wide):
    assert_rows_match(suite.category_revenue(small_wide).collect(),
                      [("Books", Decimal("1500.00")), ("Food", Decimal("1110.00"))])
    assert_rows_match(suite.monthly_revenue(small_wide).collect(),
                      [(2018, 1, Decimal("100")), (2019, 1, Decimal("500")), (2022, 1, Decimal("900")),
                       (2023, 1, Decimal("600")), (2023, 2, Decimal("510"))], ordered=True)


def test_threshold_is_strict(small_wide):
    rows = suite.high_value_cities(small_wide).collect()
    assert [r[0] for r in rows] == ["Oslo"]
    assert abs(rows[0][1] - 1600 / 3) < 1e-9


def test_top_k_tie_breaks_on_year(small_wide):
    assert_rows_match(suite.top_year_category(small_wide, 3).collect(),
                      [(2022, "Books", Decimal("900")), (2023, "Food", Decimal("610")),
                       (2019, "Food", Decimal("500"))], ordered=True)


def test_yoy_skips_gap_year(small_wide):
    assert_rows_match(suite.yoy_revenue(small_wide).collect(),
                      [(2019, 2019, Decimal("400")), (2023, 2023, Decimal("210"))])


def test_raw_jobs_on_hand_sized_folder(spark, tmp_path):
    folder = write_warehouse_dir(spark, str(tmp_path))
    assert suite.run_sales_count(spark, folder).collect()[0][0] == 6
    assert [r[0] for r in suite.run_high_value_cities(spark, folder).collect()] == ["Oslo"]
    assert_rows_match(suite.run_yoy_revenue(spark, folder).collect(),
                      [(2019, 2019, Decimal("400")), (2023, 2023, Decimal("210"))])
    top = suite.run_top_customers_by_revenue(spark, folder, 2).collect()
    assert [(r[0], r[2], r[3]) for r in top] == [(2, 2, Decimal("1000.00")), (3, 1, Decimal("900.00"))]


def test_money_sum_is_exact_for_any_amount(spark):
    # Amounts made up for the test: short and long ones, of both signs, and nulls.
    amounts = ["999999.99", "1000000.00", "9999999999.99", "-9999999999.99", "-1000000.01", "-0.01", "0.07", None]
    data = [(i % 3, None if a is None else Decimal(a)) for i, a in enumerate(amounts * 3)] + [(9, None)]
    df = spark.createDataFrame(data, "k int, amount decimal(12,2)")
    found = df.groupBy("k").agg(money_sum("amount").alias("total"), F.sum("amount").alias("plain"))
    assert found.schema["total"].dataType == found.schema["plain"].dataType
    assert all(r["total"] == r["plain"] for r in found.collect())


def test_revenue_is_summed_in_longs(spark):
    sales, *dims = warehouse_frames(spark)
    plan = suite.category_revenue(denormalize(sales, *dims))._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(UnscaledValue(" in plan and "sum(amount" not in plan
