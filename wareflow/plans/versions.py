"""Numbered versions of the wide sales table: readers never see half a load.

Every load writes a new folder.  It becomes the next version with one row in the
list of versions, added when the folder is complete; so a load that fails or is
stopped publishes nothing, and what it left behind is never read.  A restored version
shares the folder of the one it restores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.plans import loads
from wareflow.plans import warehouse as wh
from wareflow.session import fresh_dir
from wareflow.sources import tables
from wareflow.sources.history import append_history, read_history

VERSIONS_SCHEMA = "version_no int, source string, folder string"


class MissingVersionError(LookupError):
    """No version has the asked number, or there is none at all."""


def published(spark: SparkSession, root: str) -> DataFrame:
    """All versions below ``root``: version_no, source and folder; none where nothing was published."""
    return read_history(spark, f"{root}/versions", VERSIONS_SCHEMA)


def _folder(spark: SparkSession, root: str, version_no: int | None) -> str:
    found = published(spark, root)
    found = found if version_no is None else found.where(F.col("version_no") == version_no)
    newest = found.orderBy(F.desc("version_no")).first()
    if newest is None:
        raise MissingVersionError(f"{root} has no version {version_no or ''}".rstrip())
    return newest["folder"]


def _add(spark: SparkSession, root: str, source: str, folder: str) -> int:
    version_no = (published(spark, root).agg(F.max("version_no")).first()[0] or 0) + 1
    append_history(spark.createDataFrame([(version_no, source, folder)], VERSIONS_SCHEMA).coalesce(1), f"{root}/versions", VERSIONS_SCHEMA)
    return version_no


def publish(spark: SparkSession, root: str, source: str, wide: DataFrame) -> int:
    """Store ``wide`` (with year and month) and publish it as the next version; returns its number.

    Loads of the same table must run one after the other.
    """
    return _publish_sorted(spark, root, source, wh.cluster_for_write(wide, ["year", "month"]))


def _publish_sorted(spark: SparkSession, root: str, source: str, wide: DataFrame) -> int:
    folder = fresh_dir(root, "load")
    wide.write.partitionBy("year", "month").parquet(folder)
    return _add(spark, root, source, folder)


def restore(spark: SparkSession, root: str, version_no: int) -> int:
    """Publish an earlier version again as the newest one, without copying its rows."""
    return _add(spark, root, "restore", _folder(spark, root, version_no))


def read_version(spark: SparkSession, root: str, version_no: int | None = None) -> DataFrame:
    """The rows of a version, by default the newest."""
    return spark.read.schema(tables.WIDE_SCHEMA).parquet(_folder(spark, root, version_no)).select(*tables.WIDE_COLUMNS)


def version_report(spark: SparkSession, root: str) -> DataFrame:
    """Every version with its source, rows and revenue, and whether it is the current one."""
    versions = published(spark, root).orderBy("version_no").collect()
    totals = {folder: spark.read.schema(tables.WIDE_SCHEMA).parquet(folder).agg(
        F.count("*").alias("n_rows"), F.sum("amount").cast("decimal(22,2)").alias("revenue")) for folder in {v["folder"] for v in versions}}
    rows = [totals[v["folder"]].select(F.lit(v["version_no"]).alias("version_no"), F.lit(v["source"]).alias("source"),
                                       F.lit(v is versions[-1]).alias("is_current"), "n_rows", "revenue") for v in versions]
    empty = spark.createDataFrame([], "version_no int, source string, is_current boolean, n_rows long, revenue decimal(22,2)")
    return reduce(DataFrame.union, rows) if rows else empty


def publish_rebuild(spark: SparkSession, root: str, sales: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> int:
    """Publish every delivered sale with its dimension attributes."""
    wide = loads.wide_for_write(sales, customers, products, dates, "left", ["year", "month"])
    return _publish_sorted(spark, root, "rebuild_by_month", wide)


def publish_upsert(spark: SparkSession, root: str, sales: DataFrame, revisions: DataFrame, customers: DataFrame,
                   products: DataFrame, dates: DataFrame) -> int:
    """Publish the latest version of every sale with its dimension attributes."""
    latest = loads.latest_versions(sales, revisions)
    wide = loads.wide_for_write(latest, customers, products, dates, "left", ["year", "month"])
    return _publish_sorted(spark, root, "incremental_upsert", wide)


PUBLISH_VERSIONS_SQL = f"""
WITH versions AS (
  SELECT 1 AS version_no, 'rebuild_by_month' AS source, amount FROM ({loads.REBUILD_BY_MONTH_SQL}) a
  UNION ALL SELECT 2, 'incremental_upsert', amount FROM ({loads.INCREMENTAL_UPSERT_SQL}) b
  UNION ALL SELECT 3, 'restore', amount FROM ({loads.REBUILD_BY_MONTH_SQL}) c)
SELECT version_no, source, version_no = 3 AS is_current, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM versions GROUP BY version_no, source
"""
