"""The end-to-end refresh.  Hand-sized rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from tests.conftest import MEDIUM, assert_close_rows, duck_rows
from tests.fixtures import warehouse_frames
from wareflow.plans import refresh
from wareflow.plans.load_log import read_log
from wareflow.sources import tables


def test_refresh_matches_duckdb_and_is_logged(spark, tmp_path):
    log = str(tmp_path / "log")
    expected = duck_rows(refresh.WAREHOUSE_REFRESH_SQL, MEDIUM)
    for _ in range(2):
        assert_close_rows([tuple(r) for r in refresh.run_warehouse_refresh(spark, MEDIUM, log=log).collect()], expected)
    logged = read_log(spark, log).collect()
    assert {r["rows_loaded"] for r in logged} == {sum(r[4] for r in expected)} and len(logged) == 2


def test_rejected_revision_leaves_the_accepted_version(spark):
    sales, *dimensions = warehouse_frames(spark)
    changes = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 1, 1, Decimal("150.00"), 10.0),    # accepted
         (2, 1, 1, 1, 1, 1, -1, Decimal("170.00"), 20.0),   # later, but a negative quantity
         (3, 1, 2, 2, 77, 366, 2, Decimal("1.00"), 10.0)],  # no such product
        tables.REVISIONS_SCHEMA)
    report = refresh.refresh(spark, sales, changes, *dimensions, database="refresh_by_hand")
    current = spark.table("refresh_by_hand.sales_refreshed").select("sale_id", "amount").collect()
    assert sorted((r[0], str(r[1])) for r in current) == [
        (1, "150.00"), (2, "500.00"), (3, "900.00"), (4, "600.00"), (5, "500.00")]
    rejected = spark.table("refresh_by_hand.sale_versions_checked").where("not accepted").select("sale_id", "reason")
    assert sorted(map(tuple, rejected.collect())) == [
        (1, "negative_quantity"), (2, "unmatched_product_id"), (6, "unmatched_customer_id")]
    assert (report.load.rows_loaded, report.rows_rejected) == (5, 3)
