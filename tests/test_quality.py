"""Data-quality jobs: copies, validation, orphans, sampling and CSV files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import MEDIUM, assert_close_rows, duck_rows
from wareflow.operators.sampling import exact_sample
from wareflow.plans import quality
from wareflow.sources import csv_files, tables


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("job,sql", [
    (quality.run_sale_dedupe, quality.SALE_DEDUPE_SQL),
    (quality.run_duplicate_sale_ids, quality.DUPLICATE_SALE_IDS_SQL),
    (quality.run_quarantine_bad_sales, quality.QUARANTINE_BAD_SALES_SQL),
    (quality.run_orphan_report, quality.ORPHAN_REPORT_SQL),
    (quality.run_csv_roundtrip_sales, quality.CSV_ROUNDTRIP_SALES_SQL),
    (quality.run_csv_export_customers, quality.CSV_EXPORT_CUSTOMERS_SQL),
])
def test_quality_jobs_match_duckdb(spark, job, sql):
    assert_close_rows(rows(job(spark, MEDIUM)), duck_rows(sql, MEDIUM))


def test_exact_sample_size_and_membership(spark):
    n = spark.read.parquet(tables.table_path(MEDIUM, "sale_records")).count()
    picked = rows(quality.run_exact_sample(spark, MEDIUM))
    assert len(picked) == round(0.1 * n)
    source = Counter(rows(tables.sales(spark, MEDIUM)))
    for row, count in Counter(picked).items():
        assert count <= source[row]


def test_exact_sample_ignores_partitioning_and_follows_seed(spark):
    df = spark.range(0, 5003).withColumn("v", F.col("id") % 7)
    a = sorted(rows(exact_sample(df.repartition(1), 500, 3, ["id"])))
    b = sorted(rows(exact_sample(df.repartition(13), 500, 3, ["id"])))
    c = sorted(rows(exact_sample(df, 500, 4, ["id"])))
    assert a == b and len(a) == 500 and a != c


def test_exact_sample_refines_large_boundary(spark, monkeypatch):
    from wareflow.operators import sampling
    monkeypatch.setattr(sampling, "HISTOGRAM_BUCKETS", 4)
    monkeypatch.setattr(sampling, "FINAL_ROWS", 10)
    df = spark.range(0, 2000)
    got = sorted(r[0] for r in exact_sample(df, 777, 1, ["id"]).collect())
    expected = sorted(r[0] for r in df.withColumn(
        "_p", sampling.uniform_bits(1, "sample", "id")).orderBy("_p", "id").limit(777).collect())
    assert got == expected


def test_csv_keeps_awkward_text_and_rejects_wrong_header(spark, tmp_path):
    # Made-up names with quotes, commas, padding, Cyrillic, CJK and an empty string.
    data = [(1, 'Bo "B", Jr.', " Oslo "), (2, "Вера 李", None), (3, "", "x" * 500)]
    df = spark.createDataFrame(data, tables.CUSTOMERS_SCHEMA)
    back = csv_files.roundtrip(df, str(tmp_path / "ok"), tables.CUSTOMERS_SCHEMA)
    assert sorted(rows(back)) == sorted(data)
    wrong = df.toDF("customer_id", "full_name", "city")
    csv_files.write_csv(wrong, str(tmp_path / "bad"))
    with pytest.raises(Exception):
        csv_files.read_csv(spark, str(tmp_path / "bad"), tables.CUSTOMERS_SCHEMA).collect()


def test_csv_fails_on_malformed_field(spark, tmp_path):
    path = tmp_path / "sales"
    path.mkdir()
    (path / "part.csv").write_text(
        "sale_id,customer_id,product_id,date_id,quantity,amount\n1,2,3,4,x,10.00\n")
    with pytest.raises(Exception):
        csv_files.read_csv(spark, str(path), tables.SALES_SCHEMA).collect()


def test_hot_key_shares_match_duckdb(spark):
    assert_close_rows(rows(quality.run_hot_key_shares(spark, MEDIUM)),
                      duck_rows(quality.HOT_KEY_SHARES_SQL, MEDIUM), rel=1e-9)


def test_partition_file_report_covers_every_row(spark):
    from wareflow.plans import loads

    report = loads.run_partition_file_report(spark, MEDIUM).collect()
    assert sum(r["n_rows"] for r in report) == spark.read.parquet(
        tables.table_path(MEDIUM, "sale_records")).count()
    assert all(r["n_files"] >= 1 and r["n_bytes"] > 0 for r in report)


def test_exact_sample_is_fair_and_samples_copies_independently(spark):
    from pyspark.sql import functions as F

    # Made-up rows: 1,000 contents, each stored twice at different positions.
    df = spark.range(2000).select(F.col("id").alias("pos"), (F.col("id") % 1000).alias("content"))
    inclusion = Counter()
    split_pairs = 0
    for seed in range(20):
        picked = [r[0] for r in exact_sample(df, 200, seed, ["pos"]).select("pos").collect()]
        assert len(picked) == 200
        inclusion.update(picked)
        chosen = Counter(p % 1000 for p in picked)
        split_pairs += sum(1 for c in chosen.values() if c == 1)
    assert sum(inclusion.values()) == 4000
    assert max(inclusion.values()) < 10
    assert split_pairs > 0
