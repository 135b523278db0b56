"""Stored-table loads: full load, rebuild, column evolution, appends, upsert."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import MEDIUM, SMALL, assert_close_rows, duck_rows
from tests.fixtures import warehouse_frames
from wareflow.plans import loads
from wareflow.plans import warehouse as wh
from wareflow.sources import tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rebuild_by_month_matches_left_join(spark):
    out = loads.run_rebuild_by_month(spark, MEDIUM)
    assert_close_rows(rows(out), duck_rows(loads.REBUILD_BY_MONTH_SQL, MEDIUM))
    parts = spark.sql(f"SHOW PARTITIONS {wh.DEFAULT_DATABASE}.{loads.MONTH_TABLE}").count()
    assert parts > 12


def test_full_load_star_is_inner_and_idempotent(spark):
    first = rows(loads.run_full_load_star(spark, SMALL))
    again = rows(loads.run_full_load_star(spark, SMALL))
    assert_close_rows(first, duck_rows(loads.FULL_LOAD_STAR_SQL, SMALL))
    assert_close_rows(again, first)


def test_full_load_rejects_bad_input_and_keeps_target(spark):
    sales, customers, products, dates = warehouse_frames(spark)
    report = loads.full_load(spark, sales, customers, products, dates, table="star_guarded")
    assert report.rows_loaded == 5
    bad = customers.withColumnRenamed("customer_name", "full_name")
    with pytest.raises(tables.SchemaMismatchError):
        loads.full_load(spark, sales, bad, products, dates, table="star_guarded")
    assert spark.table(f"{wh.DEFAULT_DATABASE}.star_guarded").count() == 5


def test_full_load_removes_partitions_absent_from_new_data(spark):
    sales, customers, products, dates = warehouse_frames(spark)
    loads.full_load(spark, sales, customers, products, dates, table="star_shrinking")
    loads.full_load(spark, sales.where("sale_id = 1"), customers, products, dates, table="star_shrinking")
    assert spark.table(f"{wh.DEFAULT_DATABASE}.star_shrinking").count() == 1


def test_add_update_column_twice_then_full_load(spark):
    out = loads.run_add_update_column(spark, SMALL)
    assert_close_rows(rows(out), duck_rows(loads.ADD_UPDATE_COLUMN_SQL, SMALL))
    sales, customers, products, dates = tables.warehouse_inputs(spark, SMALL)
    loads.full_load(spark, sales, customers, products, dates, table="star_sales_evolving")
    table = spark.table(f"{wh.DEFAULT_DATABASE}.star_sales_evolving")
    assert "update_ts" in table.columns
    assert table.where("update_ts <> 0").count() == 0


def test_incremental_append_adds_stamped_sample(spark):
    out = loads.run_incremental_append(spark, SMALL, batch_ts=1000.0)
    n = spark.read.parquet(tables.table_path(SMALL, "sale_records")).count()
    base = duck_rows(loads.FULL_LOAD_STAR_SQL, SMALL)
    stamped = out.where("update_ts = 1000.0")
    assert out.where("update_ts = 0").count() == len(base)
    assert 0 < stamped.count() <= round(0.1 * n)
    base_set = {tuple(r) for r in base}
    assert all(tuple(r)[:11] in base_set for r in stamped.collect())


def test_hand_sized_append_and_upsert(spark):
    sales, customers, products, dates = warehouse_frames(spark)
    name = f"{wh.DEFAULT_DATABASE}.hand_append"
    loads.rebuild_by_month(spark, sales, customers, products, dates, table="hand_append")
    again = sales.where("sale_id = 4").withColumn("amount", F.lit(Decimal("650.00")).cast("decimal(12,2)"))
    loads.append_rows(spark, name, loads._denormalize_keep(again, customers, products, dates, "left", ()), 1000.0)
    table = spark.table(name)
    assert table.count() == 7
    assert table.agg(F.sum("amount")).first()[0] == Decimal("3260.00")
    assert table.where("update_ts = 0").count() == 6

    current = f"{wh.DEFAULT_DATABASE}.hand_current"
    loads.create_current_table(spark, sales, customers, products, dates, current)
    revision = again.withColumn("update_ts", F.lit(1000.0)).withColumn("rev_id", F.lit(1).cast("long")) \
        .withColumn("batch_no", F.lit(1))
    loads.merge_latest(spark, current, revision, customers, products, dates)
    loads.merge_latest(spark, current, revision, customers, products, dates)
    table = spark.table(current)
    assert table.count() == 6
    assert table.agg(F.sum("amount")).first()[0] == Decimal("2660.00")


def test_upsert_moves_sale_and_drops_empty_partition(spark):
    sales, customers, products, dates = warehouse_frames(spark)
    current = f"{wh.DEFAULT_DATABASE}.hand_moves"
    loads.create_current_table(spark, sales, customers, products, dates, current)
    moved = (sales.where("sale_id = 1").withColumn("date_id", F.lit(366).cast("long"))
             .withColumn("update_ts", F.lit(5.0)).withColumn("rev_id", F.lit(3).cast("long")))
    loads.merge_latest(spark, current, moved, customers, products, dates)
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {current}").collect()}
    assert "year=2018/month=1" not in parts
    assert spark.table(current).where("sale_id = 1").first()["year"] == 2019


def test_incremental_upsert_matches_duckdb(spark):
    first = rows(loads.run_incremental_upsert(spark, MEDIUM))
    assert_close_rows(first, duck_rows(loads.INCREMENTAL_UPSERT_SQL, MEDIUM))
    name = f"{wh.DEFAULT_DATABASE}.{loads.CURRENT_TABLE}"
    loads.merge_latest(spark, name, tables.read_input(spark, MEDIUM, "sale_revisions"),
                       *tables.warehouse_inputs(spark, MEDIUM)[1:])
    assert_close_rows(rows(spark.table(name).drop("rev_id").select(*tables.WIDE_COLUMNS, "update_ts")), first)


def test_revision_append_matches_duckdb(spark):
    out = loads.run_revision_append(spark, SMALL)
    assert_close_rows(rows(out), duck_rows(loads.REVISION_APPEND_SQL, SMALL))


def test_category_revenue_after_upsert(spark):
    out = loads.run_category_revenue_after_upsert(spark, MEDIUM)
    assert_close_rows(rows(out), duck_rows(loads.CATEGORY_REVENUE_AFTER_UPSERT_SQL, MEDIUM))


def test_merge_shuffles_only_sales_that_may_have_a_revision(spark, monkeypatch):
    sales, *dims = tables.warehouse_inputs(spark, MEDIUM)
    name, seen = f"{wh.DEFAULT_DATABASE}.merged_in_part", []
    wh.ensure_database(spark)
    loads.create_current_table(spark, sales, *dims, name)
    cluster = wh.cluster_for_write
    monkeypatch.setattr(wh, "cluster_for_write", lambda df, *a: seen.append(df.count()) or cluster(df, *a))
    revised = (sales.where("sale_id % 500 = 0").dropDuplicates(["sale_id"])
               .withColumns({"quantity": F.lit(77), "update_ts": F.lit(9.0), "rev_id": F.col("sale_id")}))
    loads.merge_latest(spark, name, revised, *dims)
    table, changed = spark.table(name), revised.count()
    assert changed <= seen[0] < 0.1 * table.count()
    assert table.count() == sales.select("sale_id").distinct().count()
    assert table.where("quantity = 77 and update_ts = 9").count() == changed
