"""Loads that are stopped midway: versions, merges, rebuilds and compaction."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import MEDIUM, SMALL, assert_rows_match, duck_rows
from wareflow.plans import compaction, loads, versions
from wareflow.plans import warehouse as wh
from wareflow.sources import tables


def failing(sales):
    """The sales, but reading the last one fails."""
    last = sales.agg(F.max("sale_id")).first()[0]
    return sales.withColumn("quantity", F.when(F.col("sale_id") == last, F.raise_error(F.lit("made to fail")).cast("int"))
                            .otherwise(F.col("quantity")))


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_versions_appear_only_when_complete(spark, tmp_path):
    root = str(tmp_path)
    sales, *dims = tables.warehouse_inputs(spark, SMALL)
    with pytest.raises(versions.MissingVersionError):
        versions.read_version(spark, root)
    assert versions.version_report(spark, root).collect() == []
    revisions = tables.read_input(spark, SMALL, "sale_revisions")
    for start in (0, 3):
        assert versions.publish_rebuild(spark, root, sales, *dims) == start + 1
        assert versions.publish_upsert(spark, root, sales, revisions, *dims) == start + 2
        current = rows_of(versions.read_version(spark, root))
        with pytest.raises(Exception, match="made to fail"):
            versions.publish_rebuild(spark, root, failing(sales), *dims)
        assert rows_of(versions.read_version(spark, root)) == current
        assert versions.restore(spark, root, 1) == start + 3
        assert rows_of(versions.read_version(spark, root)) == rows_of(versions.read_version(spark, root, 1))
        if start == 0:
            first = versions.version_report(spark, root).collect()
            assert_rows_match([tuple(r) for r in first], duck_rows(versions.PUBLISH_VERSIONS_SQL, SMALL))
    again = versions.version_report(spark, root).collect()
    drop = lambda rows: {(r["version_no"], r["source"], r["n_rows"], r["revenue"]) for r in rows}
    assert drop(first) < drop(again) and [r["version_no"] for r in again if r["is_current"]] == [6]


def test_merge_stopped_before_its_end_is_completed_by_the_next(spark, monkeypatch):
    sale = "sale_id long, customer_id long, product_id long, date_id long, quantity int, amount decimal(12,2)"
    sales = spark.createDataFrame([(1, 7, 3, 1, 1, None), (2, 7, 3, 1, 1, None), (3, 7, 3, 40, 1, None)], sale)
    late = spark.createDataFrame([(1, 7, 3, 40, 2, None, 50.0, 1), (2, 7, 3, 40, 2, None, 50.0, 2)], sale + ", update_ts double, rev_id long")
    dims = tables.warehouse_inputs(spark, SMALL)[1:]
    name = "warehouse.stopped_merge"
    wh.ensure_database(spark)
    loads.create_current_table(spark, sales, *dims, name)
    with monkeypatch.context() as patched:
        patched.setattr(wh, "drop_partition", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            loads.merge_latest(spark, name, late, *dims)
    for _ in range(2):
        loads.merge_latest(spark, name, late, *dims)
        assert sorted(tuple(r) for r in spark.table(name).select("sale_id", "month", "quantity").collect()) == [(1, 2, 2), (2, 2, 2), (3, 2, 1)]


def test_rebuild_survives_failures_and_leftover_files(spark):
    sales, *dims = tables.warehouse_inputs(spark, SMALL)
    wh.ensure_database(spark)
    home = spark.catalog.getDatabase("warehouse").locationUri.removeprefix("file:")
    os.makedirs(f"{home}/rebuilt_again/year=2020")
    with open(f"{home}/rebuilt_again/year=2020/part-0.parquet", "w") as left:
        left.write("left by a stopped run")
    for table in ("rebuilt_again", "rebuilt_clean", "rebuilt_again", "rebuilt_clean"):
        loads.rebuild_by_month(spark, sales, *dims, table=table)
        with pytest.raises(Exception, match="made to fail"):
            loads.rebuild_by_month(spark, failing(sales), *dims, table=table)
        assert spark.table(f"warehouse.{table}").count() == sales.count()
    assert os.path.exists(f"{home}/rebuilt_again/year=2020/part-0.parquet")


def test_compaction_keeps_rows_and_resumes(spark, monkeypatch):
    sales, *dims = tables.warehouse_inputs(spark, MEDIUM)
    name = "warehouse.compacted"
    loads.rebuild_by_month(spark, sales.where("sale_id % 4 = 0"), *dims, table="compacted")
    for part in (1, 2, 3):
        loads.append_wide(spark, name, sales.where(f"sale_id % 4 = {part}"), *dims)
    whole = spark.table(name).groupBy(*tables.WIDE_COLUMNS).count()
    before, moved = rows_of(whole), []
    with monkeypatch.context() as patched:
        move = wh.move_partition
        patched.setattr(wh, "move_partition", lambda *a, **k: move(*a, **k) if len(moved) < 5 and not moved.append(1) else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact(spark, name)
    spark.catalog.refreshTable(name)
    assert rows_of(whole) == before and len(moved) == 5
    found = compaction.compaction_report(spark, name).collect()
    assert rows_of(whole) == before and {r["files_after"] for r in found} == {1}
    assert sum(r["files_before"] > 1 for r in found) == len(found) - 5
    assert_rows_match([tuple(r)[:4] for r in found], duck_rows(compaction.MONTH_TOTALS_SQL, MEDIUM))
    assert compaction.compact(spark, name) == 0
    loads.append_wide(spark, name, sales.limit(500), *dims)
    assert compaction.compact(spark, name) > 0


def test_large_partitions_keep_several_files(spark, monkeypatch):
    sales, *dims = tables.warehouse_inputs(spark, MEDIUM)
    name = "warehouse.compacted_large"
    loads.rebuild_by_month(spark, sales, *dims[:2], dims[2].withColumns({"year": F.lit(2020), "month": F.lit(1)}), table="compacted_large")
    for part in range(4):
        loads.append_wide(spark, name, sales.where(f"sale_id % 4 = {part}"), *dims[:2], dims[2].withColumns({"year": F.lit(2020), "month": F.lit(1)}))
    monkeypatch.setattr(compaction, "_needed", lambda target: F.greatest(F.ceil(F.col("n_bytes") / 400_000), F.lit(1)))
    found = {r["year"]: r for r in compaction.compaction_report(spark, name).collect()}
    assert 1 < found[2020]["files_after"] < found[2020]["files_before"] and found[None]["files_after"] == 1
    assert sum(r["n_rows"] for r in found.values()) == 2 * sales.count() and compaction.compact(spark, name) == 0
