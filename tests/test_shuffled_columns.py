"""What loads send through a shuffle: keys and numbers, not the names of small dimensions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import SMALL
from wareflow.operators.joins import denormalize, denormalize_dealt
from wareflow.plans import loads, refresh, versions
from wareflow.plans import warehouse as wh
from wareflow.sources import tables
from wareflow.sources.csv_files import write_csv


def dealt_columns(df) -> str:
    """The rows that are dealt out for a write, as the plan shows them."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return lines[next(i for i, line in enumerate(lines) if "RebalancePartitions" in line) + 1]


@pytest.fixture
def written(monkeypatch):
    """Every frame that a load hands to a writer."""
    frames = []
    for name, place in [("write_observed", 0), ("replace_rows", 2)]:
        def spy(*args, real=getattr(wh, name), place=place):
            frames.append(args[place])
            return real(*args)
        monkeypatch.setattr(wh, name, spy)
    return frames


def checked(frames):
    assert frames
    for df in frames:
        assert "sale_id" in dealt_columns(df) and "customer_name" not in dealt_columns(df)


def test_full_load_and_rebuild(spark, written):
    inputs = tables.warehouse_inputs(spark, SMALL)
    loads.full_load(spark, *inputs, table="narrow_star")
    loads.rebuild_by_month(spark, *inputs, table="narrow_months")
    checked(written)


def test_append(spark, written):
    sales, *dims = tables.warehouse_inputs(spark, SMALL)
    loads.rebuild_by_month(spark, sales.limit(0), *dims, table="narrow_appended")
    written.clear()
    loads.append_wide(spark, "warehouse.narrow_appended", sales, *dims)
    checked(written)


def test_load_from_csv(spark, written, tmp_path):
    sales, customers, products, dates = tables.warehouse_inputs(spark, SMALL)
    files = {"sales": sales, "customers": customers.toDF("customer_id", "full_name", "city"),
             "products": products.toDF("product_id", "category"), "dates": dates}
    for name, rows in files.items():
        write_csv(rows, f"{tmp_path}/{name}")
    loads.load_from_csv(spark, str(tmp_path), table="narrow_csv")
    checked(written)


def test_published_versions(spark, monkeypatch, tmp_path):
    frames = []
    monkeypatch.setattr(versions, "_publish_sorted", lambda spark, root, source, wide: frames.append(wide))
    sales, *dims = tables.warehouse_inputs(spark, SMALL)
    versions.publish_rebuild(spark, str(tmp_path), sales, *dims)
    versions.publish_upsert(spark, str(tmp_path), sales, tables.read_input(spark, SMALL, "sale_revisions"), *dims)
    checked(frames)


def test_refresh_compares_versions_without_names(spark, monkeypatch, written):
    compared = []
    real = refresh.latest_by
    monkeypatch.setattr(refresh, "latest_by", lambda df, *a: compared.append(df.columns) or real(df, *a))
    refresh.run_warehouse_refresh(spark, SMALL)
    assert "sale_id" in compared[0] and "customer_name" not in compared[0]
    checked(written)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("most", [0, 1_000_000])
def test_same_rows_as_a_plain_join(spark, how, most):
    sales, *dims = tables.warehouse_inputs(spark, SMALL)
    odd = sales.limit(3).withColumns({"customer_id": F.lit(None).cast("long"), "product_id": F.lit(-1).cast("long")})
    sales = sales.limit(500).union(odd)
    dealt = denormalize_dealt(sales, *dims, how, ["year", "month"], max_broadcast_rows=most)
    assert sorted(map(str, dealt.collect())) == sorted(map(str, denormalize(sales, *dims, how=how).collect()))
