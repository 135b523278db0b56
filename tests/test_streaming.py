"""Streaming jobs: same results as the batch jobs, across stops and restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import SMALL, assert_close_rows, duck_rows
from wareflow.plans import cpu, loads
from wareflow.streaming import jobs, tiers


def rows(df):
    return [tuple(r) for r in df.collect()]


def split_source(spark, tmp_path, name: str, parts: int, data_dir: str = SMALL):
    """A data folder whose ``name`` table is ``parts`` files in stored row order, plus the other tables."""
    folder = tmp_path / "data"
    folder.mkdir(exist_ok=True)
    for table in os.listdir(data_dir):
        if table.endswith(".parquet") and table != f"{name}.parquet":
            target = folder / table
            if not target.exists():
                os.symlink(os.path.join(data_dir, table), target)
    whole = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    staged = tmp_path / "staged"
    ordered = whole.withColumn("_i", F.monotonically_increasing_id())
    (ordered.repartitionByRange(parts, "_i").sortWithinPartitions("_i").drop("_i")
     .write.mode("overwrite").parquet(str(staged)))
    files = sorted(p for p in staged.iterdir() if p.name.startswith("part-"))
    (folder / f"{name}.parquet").mkdir(exist_ok=True)
    return folder, files


def feed(files, folder, name, upto):
    for f in files[:upto]:
        target = folder / f"{name}.parquet" / f.name
        if not target.exists():
            shutil.copy(f, target)


def test_sales_to_wide_survives_restart(spark, tmp_path):
    folder, files = split_source(spark, tmp_path, "sale_records", 4)
    out, ck = str(tmp_path / "wide"), str(tmp_path / "ck")
    feed(files, folder, "sale_records", 2)
    jobs.sales_to_wide(spark, str(folder), out, ck, max_files_per_trigger=1)
    feed(files, folder, "sale_records", 4)
    jobs.sales_to_wide(spark, str(folder), out, ck, max_files_per_trigger=1)
    jobs.sales_to_wide(spark, str(folder), out, ck, max_files_per_trigger=1)
    assert_close_rows(rows(spark.read.parquet(out).select(*jobs.tables.WIDE_COLUMNS)),
                      duck_rows(loads.REBUILD_BY_MONTH_SQL, SMALL))


def test_sales_to_wide_gathers_months(spark, tmp_path):
    folder, files = split_source(spark, tmp_path, "sale_records", 4)
    feed(files, folder, "sale_records", 4)
    out = tmp_path / "wide"
    jobs.sales_to_wide(spark, str(folder), str(out), str(tmp_path / "ck"))
    months = [month for month in out.glob("year=*/month=*")]
    assert len(months) > 12 and all(len(list(month.glob("*.parquet"))) == 1 for month in months)


def test_monthly_revenue_counts_resent_sales_once(spark, tmp_path):
    folder, files = split_source(spark, tmp_path, "sale_records", 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed(files, folder, "sale_records", 1)
    jobs.monthly_revenue(spark, str(folder), out, ck)
    feed(files, folder, "sale_records", 3)
    got = rows(jobs.monthly_revenue(spark, str(folder), out, ck))
    assert_close_rows(got, duck_rows(jobs.STREAM_MONTHLY_REVENUE_SQL, SMALL))


def test_revision_upsert_stream_equals_batch(spark, tmp_path):
    folder, files = split_source(spark, tmp_path, "sale_revisions", 3)
    table = "warehouse.stream_test_current"
    ck = str(tmp_path / "ck")
    spark.sql("CREATE DATABASE IF NOT EXISTS warehouse")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    feed(files, folder, "sale_revisions", 2)
    jobs.revision_upsert(spark, str(folder), table, ck, max_files_per_trigger=1)
    feed(files, folder, "sale_revisions", 3)
    got = rows(jobs.revision_upsert(spark, str(folder), table, ck, max_files_per_trigger=1))
    assert_close_rows(got, duck_rows(loads.INCREMENTAL_UPSERT_SQL, SMALL))


@pytest.mark.parametrize("fan_in", [2, 8])
def test_cpu_stream_with_late_files_equals_batch(spark, tmp_path, fan_in):
    folder, files = split_source(spark, tmp_path, "cpu_counters", 4, SMALL)
    span = cpu.samples(spark, SMALL).agg({"ts": "min"}).first()[0], cpu.samples(spark, SMALL).agg({"ts": "max"}).first()[0]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed(files, folder, "cpu_counters", 2)
    jobs.cpu_utilisation(spark, str(folder), out, ck, span[0], span[1], max_files_per_trigger=1, fan_in=fan_in)
    feed(files, folder, "cpu_counters", 4)
    got = rows(jobs.cpu_utilisation(spark, str(folder), out, ck, span[0], span[1], max_files_per_trigger=1, fan_in=fan_in))
    assert_close_rows(got, rows(cpu.run_cpu_by_step(spark, SMALL, span[0], span[1])), rel=1e-9)


def test_folders_of_a_tiered_store_hold_every_batch_once():
    for last in [0, 1, 6, 7, 8, 63, 64, 100, 4095, 5000]:
        folders = tiers.current_folders(last, 8)
        held = [b for tier, n in folders for b in range(n * 8 ** tier, (n + 1) * 8 ** tier)]
        assert sorted(held) == list(range(last + 1)) and len(folders) <= 35


def test_tiered_store_merges_replays_and_resumes(spark, tmp_path):
    def batch(number):
        return spark.range(number * 10, number * 10 + 10).withColumn("part", F.col("id") % 3)

    schema = batch(0).schema
    store = tiers.TieredStore(spark, str(tmp_path / "store"), "part", fan_in=2)
    for number in range(4):
        store.add(batch(number), number)
    # The last batch is replayed, then another process goes on with the stream.
    store = tiers.TieredStore(spark, str(tmp_path / "store"), "part", fan_in=2)
    for number in range(3, 9):
        store.add(batch(number), number)
        assert sorted(r["id"] for r in store.read(number, schema).collect()) == list(range(10 * number + 10))
    assert len(tiers.current_folders(8, 2)) == 2
