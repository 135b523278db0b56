"""Compaction of a stored wide table: many small files become few sorted ones.

A partition's rows are written anew beside the old files, and the catalog is then
pointed at them, one partition at a time.  Each partition is thus read from its old
or its new files, never both, wherever a run stops; the next run finishes the rest.
Old files stay for readers that have begun on them and go when the table is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.plans import warehouse as wh
from wareflow.plans.loads import REBUILD_BY_MONTH_SQL, partition_file_report
from wareflow.session import fresh_dir

TARGET_MB = 128


def _needed(target_mb: int):
    return F.greatest(F.ceil(F.col("n_bytes") / (target_mb * 1024 * 1024)), F.lit(1))


def _location(spark: SparkSession, name: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return details["data_type"].rstrip("/")


def _rewrite(spark: SparkSession, name: str, crowded: list, folder: str) -> None:
    """Write the rows of some partitions to ``folder``, each in as many files as it needs."""
    slots = [(r["year"], r["month"], part, r["needed"]) for r in crowded for part in range(r["needed"])]
    plan = spark.createDataFrame([(*s, i) for i, s in enumerate(slots)], "_year int, _month int, _part long, _parts long, _slot int")
    rows = spark.table(name)
    same = F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
    within = F.pmod(F.xxhash64(*wh.SORT_KEY, "sale_id"), F.col("_parts")) == F.col("_part")
    # One row of the plan for each file to write, so its size is bounded by the table's files.
    placed = rows.join(F.broadcast(plan), same & within)
    (placed.repartitionById(len(slots), "_slot").select(*rows.columns).sortWithinPartitions("year", "month", *wh.SORT_KEY)
     .write.partitionBy("year", "month").parquet(folder))


def compact(spark: SparkSession, name: str, target_mb: int = TARGET_MB) -> int:
    """Compact the (year, month)-partitioned table ``name``; returns the number of partitions rewritten.

    A partition of up to ``target_mb`` ends as one file, a larger one as files of about
    that size, each sorted by date, customer and product.  Partitions with no more files than
    they need are left alone, so compacting again changes nothing.  No load may write to the
    table meanwhile.
    """
    rewritten = 0
    while True:
        report = partition_file_report(spark, name).withColumn("needed", _needed(target_mb))
        crowded = report.where("n_files > needed").select("year", "month", "needed").collect()
        if not crowded:
            return rewritten
        folder = fresh_dir(_location(spark, name), "_compacted")
        _rewrite(spark, name, crowded, folder)
        for year, month, _ in crowded:
            wh.move_partition(spark, name, folder, year=year, month=month)
        spark.catalog.refreshTable(name)
        rewritten += len(crowded)


def compaction_report(spark: SparkSession, name: str, target_mb: int = TARGET_MB) -> DataFrame:
    """Compact the table and return rows, revenue and files of each partition, before and after."""
    counted = partition_file_report(spark, name).select("year", "month", F.col("n_files").alias("files_before")).toArrow()
    compact(spark, name, target_mb)
    before = spark.createDataFrame(counted).select(F.col("year").alias("_year"), F.col("month").alias("_month"), "files_before")
    after = partition_file_report(spark, name).select("year", "month", F.col("n_files").alias("files_after"))
    sums = spark.table(name).groupBy("year", "month").agg(F.count("*").alias("n_rows"), F.sum("amount").cast("decimal(22,2)").alias("revenue"))
    same = F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
    found = sums.withColumnsRenamed({"year": "_year", "month": "_month"}).join(after, same).drop("_year", "_month").join(before, same)
    return found.select("year", "month", "n_rows", "revenue", "files_before", "files_after")


MONTH_TOTALS_SQL = f"""
SELECT year, month, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM ({REBUILD_BY_MONTH_SQL}) w GROUP BY year, month
"""
