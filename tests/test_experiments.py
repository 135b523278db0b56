"""Experiments, benchmark logs, history files and the smoke table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import SMALL
from tests.fixtures import warehouse_frames
from wareflow.plans import experiments
from wareflow.sources import history, tables


def test_materialize_skips_existing_dataset(spark, tmp_path):
    path = str(tmp_path / "ds")
    first = {r[0]: r[1] for r in experiments.materialize_dataset(spark, path, 1, n_sales=3000).collect()}
    assert first == {"sales": 3000, "customers": 3, "products": 10_000, "dates": 2922}
    before = sorted(p.name for p in (tmp_path / "ds" / "sales").iterdir())
    again = {r[0]: r[1] for r in experiments.materialize_dataset(spark, path, 1, n_sales=9999).collect()}
    assert again == first
    assert sorted(p.name for p in (tmp_path / "ds" / "sales").iterdir()) == before


def test_experiment_grid_history(spark, tmp_path):
    sales, customers, products, dates = warehouse_frames(spark)
    dataset = experiments.DataSet(sales, customers, products, dates)
    hist = str(tmp_path / "history")
    out = {r["schema"]: r for r in
           experiments.experiment_grid(spark, {1: dataset, 10: dataset}, hist, repeats=2).collect()}
    assert set(out) == {"star", "snowflake", "normalized"}
    assert all(r["n_runs"] == 2 and r["mean_etl_sec"] >= 0 for r in out.values())
    again = experiments.experiment_run(spark, dataset, 1, "star", hist, repeats=2).first()
    assert again["scale_gb"] == 1 and again["query_sec"] >= 0
    assert history.read_history(spark, hist).count() == 7


def test_history_absent_reads_empty_and_appends(spark, tmp_path):
    path = str(tmp_path / "h")
    assert history.read_history(spark, path).count() == 0
    rows = spark.createDataFrame([(1, 1, "star", 1.0, 2.0, 0.5, None)], history.HISTORY_SCHEMA)
    history.record_results(spark, path, rows)
    back = history.record_results(spark, path, rows.withColumn("run_id", F.lit(2).cast("long")))
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, 1, "star", 1.0, 2.0, 0.5, None), (2, 1, "star", 1.0, 2.0, 0.5, None)]


def test_benchmark_log_and_summary(spark, tmp_path):
    wide = spark.createDataFrame([], tables.WIDE_SCHEMA)
    log = experiments.benchmark_log(spark, wide, repeats=2, log_path=str(tmp_path / "log"))
    assert log.count() == 16 and log.where("duration_sec <= 0").count() == 0
    assert spark.read.option("header", True).csv(str(tmp_path / "log")).count() == 16
    summary = {r["type"]: r["count"] for r in experiments.latency_summary(log).collect()}
    assert summary == {"simple": 6, "medium": 6, "complex": 4}


def test_star_evaluation_counts_inner_rows(spark):
    dataset = experiments.DataSet(*tables.warehouse_inputs(spark, SMALL))
    row = experiments.star_evaluation(spark, dataset, repeats=2).first()
    inner = dataset.sales.join(dataset.customers, "customer_id").join(dataset.products, "product_id") \
        .join(dataset.dates, "date_id").count()
    assert row["rows_loaded"] == inner and row["schema"] == "star" and row["query_sec"] > 0


def test_smoke_table_recreates(spark):
    rows = spark.createDataFrame([(1,), (2,)], "x long")
    assert sorted(r[0] for r in experiments.smoke_check(spark, rows).collect()) == [1, 2]
    assert sorted(r[0] for r in experiments.smoke_check(spark, rows).collect()) == [1, 2]


def test_csv_dataset_round_trip(spark, tmp_path):
    path = str(tmp_path / "csv")
    counts = {r[0]: r[1] for r in experiments.materialize_dataset(spark, path, 1, n_sales=2000,
                                                                  file_format="csv").collect()}
    assert counts == {"sales": 2000, "customers": 2, "products": 10_000, "dates": 2922}
    data = experiments.read_dataset(spark, path, "csv")
    parquet = experiments.materialize_dataset(spark, str(tmp_path / "pq"), 1, n_sales=2000)
    assert parquet.count() == 4
    same = experiments.read_dataset(spark, str(tmp_path / "pq"))
    assert sorted(tuple(r) for r in data.sales.collect()) == sorted(tuple(r) for r in same.sales.collect())


def test_timed_results_stay_on_the_cluster(spark, monkeypatch):
    df = spark.range(1000).selectExpr("id", "assert_true(id >= 0) as checked")
    monkeypatch.setattr(type(df), "collect", lambda self: pytest.fail("rows were fetched"))
    assert experiments.time_action(df) > 0
    with pytest.raises(Exception, match="is not true"):
        experiments.time_action(spark.range(1000).selectExpr("assert_true(id < 999) as checked"))
