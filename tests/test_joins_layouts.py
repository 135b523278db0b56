"""Dimension joins (broadcast and salted paths), layouts and the generator."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import MEDIUM, SMALL, assert_close_rows, duck_rows
from wareflow.operators import generate
from wareflow.operators.joins import denormalize, denormalize_dealt, hot_keys, salted_join
from wareflow.plans import layouts, loads, suite
from wareflow.sources import tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_salted_join_equals_broadcast_join(spark):
    inputs = tables.warehouse_inputs(spark, MEDIUM)
    broadcast = rows(denormalize(*inputs, how="left"))
    salted = rows(denormalize(*inputs, how="left", max_broadcast_rows=0))
    inner = rows(denormalize(*inputs, how="inner", max_broadcast_rows=0))
    assert_close_rows(salted, broadcast)
    assert_close_rows(inner, duck_rows(loads.FULL_LOAD_STAR_SQL, MEDIUM))


def test_hot_keys_find_walk_in_accounts(spark):
    sales = tables.sales(spark, MEDIUM)
    hot = set(hot_keys(sales, "customer_id", min_share=0.01))
    assert {1, 2, 3} <= hot
    assert 1207 in set(hot_keys(sales, "product_id", min_share=0.05))


def test_layouts_reassemble_the_wide_table(spark):
    expected = duck_rows(loads.REBUILD_BY_MONTH_SQL, SMALL)
    assert_close_rows(rows(layouts.run_store_snowflake(spark, SMALL)), expected)
    assert_close_rows(rows(layouts.run_store_normalized(spark, SMALL)), expected)


def test_layout_consistency_agrees_across_layouts(spark):
    got = rows(layouts.run_layout_consistency(spark, SMALL))
    per_layout = {}
    for layout, *rest in got:
        per_layout.setdefault(layout, set()).add(tuple(rest))
    assert per_layout["star"] == per_layout["snowflake"] == per_layout["normalized"]


def test_suite_counts_equal_on_every_layout(spark):
    star = {r[1]: r[3] for r in layouts.run_query_suite_results(spark, SMALL).collect()}
    view = layouts.store_normalized(spark, *tables.warehouse_inputs(spark, SMALL), prefix="counts")
    normalized = {r[1]: r[3] for r in suite.suite_result_counts(spark, spark.table(view)).collect()}
    assert star == normalized and len(star) == 8


def test_generated_sales_are_reproducible_and_in_domain(spark):
    a = generate.sales(spark, 20_000, seed=3, partitions=1)
    b = generate.sales(spark, 20_000, seed=3, partitions=7)
    assert sorted(rows(a)) == sorted(rows(b))
    stats = a.agg(F.min("customer_id"), F.max("customer_id"), F.min("product_id"), F.max("product_id"),
                  F.min("date_id"), F.max("date_id"), F.min("quantity"), F.max("quantity"),
                  F.min("amount"), F.max("amount"), F.count_distinct("sale_id")).first()
    assert stats[0] >= 1 and stats[1] <= 20 and stats[2] >= 1 and stats[3] <= 10_000
    assert stats[4] >= 1 and stats[5] <= 2922 and (stats[6], stats[7]) == (1, 9)
    assert float(stats[8]) >= 10 and float(stats[9]) <= 1000 and stats[10] == 20_000
    assert sorted(rows(generate.sales(spark, 2000, seed=4))) != sorted(rows(generate.sales(spark, 2000, seed=3)))


def test_generated_dimensions(spark):
    customers = generate.customers(spark, 65_000, seed=1)
    assert customers.count() == 65 and customers.where("customer_name = '' OR customer_city = ''").count() == 0
    cats = Counter(r[0] for r in generate.products(spark, seed=1).select("product_category").collect())
    assert set(cats) == set(generate.CATEGORIES) and all(2300 < c < 2700 for c in cats.values())
    cal = {r[0]: (r[1], r[2]) for r in generate.calendar(spark).collect()}
    assert len(cal) == 2922 and cal[1] == (2018, 1) and cal[2922] == (2025, 12)
    given = {r[0]: (r[1], r[2]) for r in tables.dates(spark, MEDIUM).collect()}
    assert cal == given


def test_unknown_size_label_is_rejected():
    with pytest.raises(ValueError):
        generate.label_size(5)
    assert generate.label_size(10) == 50_000_000
    assert generate.CALENDAR_END - generate.CALENDAR_START == datetime.timedelta(days=2921)


def test_join_on_differently_named_keys_and_literal_tables(spark):
    from wareflow.operators.joins import join_on_keys, prefixed

    facts = tables.literal_table(spark, [(1, 10), (2, 20), (3, 99)], "sale_id long, cust long")
    dim = tables.literal_table(spark, [(10, "a"), (20, "b")], "customer_id long, name string", view="dim_view")
    got = sorted(rows(join_on_keys(facts, dim, "cust", "customer_id")))
    assert got == [(1, 10, "a"), (2, 20, "b")]
    assert len(rows(join_on_keys(facts, dim, "cust", "customer_id", "left"))) == 3
    assert spark.table("dim_view").count() == 2
    assert prefixed(dim, "customer_", keep=("customer_id",)).columns == ["customer_id", "customer_name"]


def test_truncate_keeps_schema(spark):
    from wareflow.plans import warehouse as wh
    sales, customers, products, dates = tables.warehouse_inputs(spark, SMALL)
    loads.full_load(spark, sales, customers, products, dates, table="truncated_star")
    name = f"{wh.DEFAULT_DATABASE}.truncated_star"
    assert wh.truncate_if_exists(spark, name)
    assert spark.table(name).count() == 0 and spark.table(name).columns[-1] == "year"
    assert not wh.truncate_if_exists(spark, f"{wh.DEFAULT_DATABASE}.no_such_table")


def test_pre_aggregated_fact_joins_without_salting(spark):
    from wareflow.operators.joins import join_dimension

    per_customer = tables.sales(spark, MEDIUM).groupBy("customer_id").count()
    customers = tables.customers(spark, MEDIUM)
    plain = rows(join_dimension(per_customer, customers, "customer_id", "left", max_broadcast_rows=0,
                                fact_unique=True))
    assert_close_rows(plain, rows(per_customer.join(customers, "customer_id", "left")))


@pytest.fixture
def shuffle_joins(spark):
    """No broadcast joins, and shuffle partitions as they are."""
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        spark.conf.set(k, v)


def skewed_sales(spark):
    # Made-up facts: customer 1 holds a third of 60,000 sales, another tenth has no customer.
    n = F.col("id")
    customer = F.when(n % 3 == 0, F.lit(1)).when(n % 10 > 0, n % 997 + 2).cast("long")
    return spark.range(60_000).select(
        n.alias("sale_id"), customer.alias("customer_id"), (n % 5).alias("product_id"), (n % 7).alias("date_id"),
        F.lit(1).alias("quantity"), F.lit(2).cast("decimal(12,2)").alias("amount"))


def largest_task(df):
    return max(r[1] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_salting_spreads_a_key_holding_a_third_of_rows(spark, shuffle_joins):
    facts = skewed_sales(spark)
    customers = spark.range(1, 1000).select(F.col("id").alias("customer_id"),
                                            F.concat(F.lit("c"), F.col("id").cast("string")).alias("name"))
    hot = hot_keys(facts, "customer_id")
    assert 1 in hot
    joined = salted_join(facts, customers, "customer_id", "left", hot, salt_buckets=32, salt_from=["sale_id"])
    assert joined.count() == 60_000
    assert joined.where("name IS NULL AND customer_id IS NOT NULL").count() == 0
    assert largest_task(joined) < 0.1 * 60_000


@pytest.mark.parametrize("layout", ["snowflake", "normalized"])
def test_layout_views_spread_a_hot_customer(spark, shuffle_joins, layout):
    facts = skewed_sales(spark)
    customers = spark.range(1, 1000).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_name"),
        F.concat(F.lit("city"), (F.col("id") % 9).cast("string")).alias("customer_city"))
    products = spark.range(5).select(F.col("id").alias("product_id"), F.lit("toys").alias("product_category"))
    dates = spark.range(7).select(F.col("id").alias("date_id"), F.lit(2020).alias("year"), F.lit(1).alias("month"))
    view = spark.table(layouts.store_layout(spark, layout, facts, customers, products, dates, prefix="hot"))
    expected = facts.join(customers, "customer_id", "left").select("sale_id", "customer_id", "customer_name", "customer_city")
    got = view.select(expected.columns)
    assert got.exceptAll(expected).isEmpty() and got.count() == 60_000
    stored = spark.table(f"warehouse.hot_{layout}_fact_sales")
    named = stored.join(spark.table(f"warehouse.hot_{layout}_customers"), ["customer_id", layouts.SALT], "left")
    assert largest_task(named) < 0.1 * 60_000


@pytest.mark.parametrize("layout", ["snowflake", "normalized"])
def test_counting_a_layout_joins_nothing(spark, layout):
    sales, customers, products, dates = tables.warehouse_inputs(spark, SMALL)
    view = layouts.store_layout(spark, layout, sales, customers, products, dates, prefix="counted")
    count = suite.sales_count(spark.table(view))
    assert "Join" not in count._jdf.queryExecution().optimizedPlan().toString()
    assert count.first()[0] == sales.count()


def test_layout_keeps_rows_of_repeated_dimension_keys(spark):
    sales, customers, products, dates = tables.warehouse_inputs(spark, SMALL)
    twice = products.union(products)
    view = spark.table(layouts.store_snowflake(spark, sales, customers, twice, dates, prefix="repeated"))
    matched = sales.join(products, "product_id", "left_semi").count()
    assert suite.sales_count(view).first()[0] == sales.count() + matched


def test_current_table_shuffles_sales_once(spark):
    sales, *dims = tables.warehouse_inputs(spark, SMALL)
    current = denormalize_dealt(sales.union(sales), *dims, "left", ["year", "month"], distinct=True)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert_close_rows(rows(current), rows(denormalize(sales.distinct(), *dims, how="left")))
