"""Late, repeated, missing and interrupted inputs."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import SMALL, assert_close_rows
from wareflow.operators import generate
from wareflow.operators.joins import join_dimension
from wareflow.operators.sampling import exact_sample
from wareflow.plans import cpu, experiments, loads
from wareflow.plans import revisions as restate
from wareflow.sources import tables
from wareflow.streaming import jobs

COUNTERS = "instance string, cpu string, mode string, ts long, value double"


def test_late_samples_count_in_the_stream(spark, tmp_path):
    day = [("n1:1", "0", "idle", 3600 * 24 + 15 * i, 9.0 * i) for i in range(3000)]
    late = [r for r in day if (r[3] // 15) % 50 == 0]
    batches = [[r for r in day if r not in late], late[::2], late[1::2] + late[:3]]
    folder = f"{tmp_path}/cpu_counters.parquet"
    for rows in batches:
        spark.createDataFrame(rows, COUNTERS).coalesce(1).write.mode("append").parquet(folder)
    start, end = day[0][3], day[-1][3]
    found = jobs.cpu_utilisation(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/progress", start, end,
                                 max_files_per_trigger=1)
    expected = cpu.run_cpu_by_step(spark, str(tmp_path)).select("instance", "step_ts", "n_cpus", "cpu_util")
    assert_close_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()])


def test_cpu_jobs_without_valid_samples(spark, tmp_path):
    rows = [("n1:1", "0", "idle", 100, float("nan"))]
    spark.createDataFrame(rows, COUNTERS).write.parquet(f"{tmp_path}/cpu_counters.parquet")
    for job in (cpu.run_cpu_utilisation, cpu.run_cpu_first_instance, cpu.run_cpu_by_step, jobs.run_stream_cpu_utilisation):
        assert job(spark, str(tmp_path)).collect() == []


def test_sample_does_not_depend_on_the_files(spark, tmp_path):
    sales = spark.read.parquet(os.path.join(SMALL, "sale_records.parquet"))
    samples = []
    for parts in (1, 5):
        sales.repartition(parts).write.parquet(f"{tmp_path}/{parts}/sale_records.parquet")
        rows = tables.read_with_identity(spark, f"{tmp_path}/{parts}", "sale_records")
        samples.append(sorted(str(tuple(r)) for r in exact_sample(rows, 300, 42, ["_identity"]).collect()))
    assert samples[0] == samples[1] and len(samples[0]) == 300


def test_interrupted_data_set_is_written_again(spark, tmp_path):
    os.makedirs(f"{tmp_path}/set/sales/_temporary/0")
    got = {r[0]: r[1] for r in experiments.materialize_dataset(spark, f"{tmp_path}/set", 1, n_sales=2500).collect()}
    assert got == {"sales": 2500, "customers": 2, "products": 10_000, "dates": 2922}
    again = experiments.materialize_dataset(spark, f"{tmp_path}/set", 1, n_sales=2500)
    assert {r[0]: r[1] for r in again.collect()} == got


def test_fewer_sales_than_one_customer(spark):
    assert generate.customers(spark, 999).count() == 0
    assert generate.sales(spark, 999).agg(F.min("customer_id"), F.max("customer_id")).first() == (1, 1)


def test_failed_full_load_keeps_the_old_rows(spark):
    inputs = tables.warehouse_inputs(spark, SMALL)
    name = "warehouse.star_failed_load"
    loads.full_load(spark, *inputs, table="star_failed_load")
    before = spark.table(name).count()
    last = inputs[0].agg(F.max("sale_id")).first()[0]
    broken = inputs[0].withColumn("quantity", F.when(F.col("sale_id") == last, F.raise_error(F.lit("made to fail")).cast("int"))
                                  .otherwise(F.col("quantity")))
    with pytest.raises(Exception, match="made to fail"):
        loads.full_load(spark, broken, *inputs[1:], table="star_failed_load")
    assert spark.table(name).count() == before > 0
    one_year = inputs[3].where("year = 2023")
    report = loads.full_load(spark, *inputs[:3], one_year, table="star_failed_load")
    assert [r[0] for r in spark.table(name).select("year").distinct().collect()] == [2023]
    assert spark.table(name).count() == report.rows_loaded < before


def test_null_keys_are_spread_over_tasks(spark):
    facts = spark.range(30_000).select(F.col("id").alias("sale_id"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("k"))
    dim = spark.range(30_000).select(F.col("id").alias("k"), F.lit("x").alias("name"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        joined = join_dimension(facts, dim, "k", "left", max_broadcast_rows=0)
        sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert joined.where("name is null").count() == 10_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 30_000 and max(sizes) < 3_000


def test_csv_delivery_loads_or_leaves_the_table(spark, tmp_path):
    files = {
        "sales": "sale_id,customer_id,product_id,date_id,quantity,amount\n1,7,3,20230105,2,10.50\n2,,3,20230105,1,4.00\n3,7,9,20230105,1,4.00\n",
        "customers": 'customer_id,full_name,city\n7,"Ann ""A"", \nB ",""\n',
        "products": "product_id,category\n3,Toys\n",
        "dates": "date_id,year,month\n20230105,2023,1\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    report = loads.load_from_csv(spark, str(tmp_path), table="csv_delivery")
    expected = [(1, 7, 'Ann "A", \nB ', "", 3, "Toys", 20230105, 2023, 1, 2, Decimal("10.50"))]
    read = lambda: [tuple(r) for r in spark.table(report.table).select(*tables.WIDE_COLUMNS).collect()]
    assert read() == expected and report.rows_loaded == 1
    for broken in (files["sales"].replace("10.50", "ten"), files["sales"].replace("quantity", "pieces")):
        (tmp_path / "sales").write_text(broken)
        with pytest.raises(Exception):
            loads.load_from_csv(spark, str(tmp_path), table="csv_delivery")
        assert read() == expected


def test_batches_restate_months(spark):
    columns = "sale_id long, customer_id long, product_id long, date_id long, quantity int, amount decimal(12,2)"
    ten, six = Decimal("10.00"), Decimal("6.00")
    sales = spark.createDataFrame([(1, 7, 3, 20230105, 1, ten), (1, 7, 3, 20230105, 1, ten), (2, 7, 3, None, 1, None)], columns)
    late = [(1, 7, 3, 20230201, 1, six, 50.0, 1, 1), (1, 7, 3, 20230105, 1, ten, 40.0, 2, 2), (2, 7, 3, 20230201, 1, six, 60.0, 3, 2)]
    revisions = spark.createDataFrame(late, columns + ", update_ts double, rev_id long, batch_no int")
    dates = spark.createDataFrame([(20230105, 2023, 1), (20230201, 2023, 2)], "date_id long, year int, month int")
    found = restate.revenue_restatements(sales, revisions, dates).collect()
    none = Decimal("0.00")
    assert {tuple(r) for r in found} == {
        (1, 2023, 1, 0, none, -1, -ten), (1, 2023, 2, 1, six, 1, six),
        (2, None, None, 0, none, -1, none), (2, 2023, 2, 2, 2 * six, 1, six)} and len(found) == 4
