"""Small cases with written-out results.  All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.conftest import SMALL
from tests.fixtures import warehouse_frames, write_warehouse_dir
from tests.test_streaming import feed, split_source
from wareflow.operators import counters
from wareflow.plans import cpu, loads, operations, quality, revisions
from wareflow.sources import tables
from wareflow.streaming import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def money(text):
    return Decimal(text)


@pytest.fixture(scope="module")
def delivered(spark):
    """Two changes of sale 10 at one time, an older one a batch later, and sale 11 sent twice."""
    return spark.createDataFrame(
        [(1, 1, 10, 1, 1, 1, 1, money("5.00"), 100.0),
         (2, 1, 10, 1, 1, 1, 2, money("6.00"), 100.0),
         (3, 2, 10, 1, 1, 1, 1, money("5.00"), 90.0),
         (4, 2, 11, 1, 1, 1, 1, money("7.00"), 50.0),
         (5, 3, 11, 1, 1, 1, 1, money("7.00"), 50.0)], tables.REVISIONS_SCHEMA)


def test_latest_revision_prefers_time_then_number(delivered):
    assert rows(revisions.latest_revision(delivered).select("sale_id", "rev_id")) == [(10, 2), (11, 5)]


def test_revision_ties_count_rows_and_contents(delivered):
    assert rows(revisions.revision_ties(delivered)) == [(10, 100.0, 2, 2), (11, 50.0, 2, 1)]


def test_late_revision_is_older_than_an_earlier_batch(delivered):
    found = revisions.late_revisions(delivered).select("rev_id", "sale_id", "batch_no", "update_ts", "newer_ts")
    assert rows(found) == [(3, 10, 2, 90.0, 100.0)]


def test_batch_summary_counts_sales_the_warehouse_lacks(spark, delivered):
    sales = spark.createDataFrame([(10, 1, 1, 1, 1, money("5.00"))], tables.SALES_SCHEMA)
    assert rows(revisions.batch_summary(delivered, sales)) == [
        (1, 2, 1, 0, 100.0, 100.0), (2, 2, 2, 1, 50.0, 90.0), (3, 1, 1, 1, 50.0, 50.0)]


def test_orphan_report_separates_null_from_unmatched(spark):
    sales = spark.createDataFrame(
        [(1, None, 1, 1, 1, money("10.00")), (2, 9, 1, 1, 1, money("20.00")),
         (3, 9, 8, 1, 1, None), (4, 1, 1, None, 1, money("1.00"))], tables.SALES_SCHEMA)
    report = quality.orphan_report(sales, spark.createDataFrame([(1, "Ann", "Oslo")], tables.CUSTOMERS_SCHEMA),
                                   spark.createDataFrame([(1, "Books")], tables.PRODUCTS_SCHEMA),
                                   spark.createDataFrame([(1, 2018, 1)], tables.DATES_SCHEMA))
    assert rows(report) == [("customer", 1, 2, 1, money("20.00")), ("date", 1, 0, 0, money("0.00")),
                            ("product", 0, 1, 1, money("0.00"))]


def test_duplicate_sale_ids_count_distinct_contents(spark):
    sales = spark.createDataFrame([(1, 1, 1, 1, 1, money("5.00"))] * 2 + [(1, 1, 1, 1, 2, money("5.00")),
                                  (2, 1, 1, 1, 1, money("5.00"))], tables.SALES_SCHEMA)
    assert rows(quality.repeated_keys(sales, "sale_id")) == [(1, 3, 2)]


def test_quarantine_keeps_the_first_reason_and_every_row(spark):
    sales = spark.createDataFrame(
        [(1, 1, 1, 1, 1, money("5.00")), (2, None, 1, 1, -1, None), (3, 1, 1, None, 1, money("5.00")),
         (4, 1, 1, 1, -2, money("5.00")), (5, 1, 1, 1, 0, None), (5, 1, 1, 1, 0, None)], tables.SALES_SCHEMA)
    name = quality.write_validated(spark, sales, "warehouse", "validated_by_hand")
    assert rows(spark.table(name).select("sale_id", "reason")) == [
        (1, None), (2, "null_customer_id"), (3, "null_date_id"), (4, "negative_quantity"), (5, "null_amount"),
        (5, "null_amount")]
    assert rows(spark.table("warehouse.sales_clean").select("sale_id")) == [(1,)]
    assert rows(spark.table("warehouse.sales_quarantine").select("sale_id")) == [(2,), (3,), (4,), (5,), (5,)]


def test_layout_means_leave_out_missing_scores(spark):
    history = spark.createDataFrame(
        [("star", 10.0, 100.0, 30.0, 1.0), ("star", None, 0.0, 0.0, 3.0), ("snowflake", 4.0, 50.0, 20.0, None)],
        "schema string, e_score double, etl_sec double, throughput_gbh double, query_sec double")
    assert rows(operations.layout_comparison(history)) == [
        ("snowflake", 1, 4.0, 50.0, 20.0, None), ("star", 2, 10.0, 50.0, 15.0, 2.0)]


def test_appended_revisions_keep_every_version(spark):
    sales, customers, products, dates = warehouse_frames(spark)
    loads.full_load(spark, sales.where("sale_id < 3"), customers, products, dates, table="revised_by_hand")
    # Sale 1 changes twice; one change names no known customer, one belongs to no batch.
    changes = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 1, 7, money("1.00"), 50.0), (2, 2, 1, 1, 1, 1, 8, money("2.00"), 60.0),
         (3, 2, 2, 77, 1, 1, 9, money("3.00"), 60.0), (4, None, 2, 1, 1, 1, 9, money("3.00"), 60.0)],
        tables.REVISIONS_SCHEMA)
    name = "warehouse.revised_by_hand"
    assert loads.append_revisions(spark, changes, customers, products, dates, name).rows_loaded == 2
    found = spark.table(name).selectExpr("sale_id", "quantity", "coalesce(update_ts, 0D)")
    assert rows(found) == [(1, 1, 0.0), (1, 7, 50.0), (1, 8, 60.0), (2, 2, 0.0)]


def test_counter_gap_must_exceed_the_limit(spark):
    series = spark.createDataFrame([("n1", "0", "idle", ts, 1.0) for ts in (0, 300, 601)],
                                   "instance string, cpu string, mode string, ts long, value double")
    assert rows(counters.counter_gaps(series)) == [("n1", "0", "idle", 300, 601, 301)]


def test_cpu_window_filters_times_at_the_scan(spark):
    plan = cpu.run_cpu_utilisation(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(ts," in plan and "LessThanOrEqual(ts," in plan


def test_load_log_keeps_earlier_loads(spark, tmp_path):
    folder = write_warehouse_dir(spark, str(tmp_path / "data"))
    changed = [(1, 1, 1, 1, 1, 1, 1, money("5.00"), 100.0), (2, 1, 2, 77, 1, 1, 1, money("5.00"), 100.0)]
    spark.createDataFrame(changed, tables.REVISIONS_SCHEMA).write.parquet(f"{folder}/sale_revisions.parquet")
    log = str(tmp_path / "log")
    first = rows(loads.run_load_log(spark, folder, scale_gb=2, log=log))
    assert [r[:5] for r in first] == [(1, "full", "star", 2, 5), (2, "incremental", "star", 2, 1), (3, "full", "star", 2, 6)]
    again = rows(loads.run_load_log(spark, folder, log=log))
    assert again[:3] == first and [r[0] for r in again] == [1, 2, 3, 4, 5, 6]


def test_streamed_orphans_equal_the_report_across_restarts(spark, tmp_path):
    folder, files = split_source(spark, tmp_path, "sale_records", 4)
    out, checkpoint = str(tmp_path / "keys"), str(tmp_path / "checkpoint")
    assert [r[1:4] for r in rows(jobs.stored_orphans(spark, out))] == [(0, 0, 0)] * 3
    for upto in (2, 4, 4):
        feed(files, folder, "sale_records", upto)
        found = jobs.orphan_report(spark, str(folder), out, checkpoint, max_files_per_trigger=1)
    assert rows(found) == rows(quality.run_orphan_report(spark, SMALL))
