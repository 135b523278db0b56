"""Stored warehouse tables: namespace, DDL, clustered writes and load reports.

Tables are Parquet tables in the session catalog, partitioned by ``year``
(the star table) or ``(year, month)`` (the rebuilt wide table and the
layouts), with rows clustered so that each partition folder receives a
few large files sorted by ``(date_id, customer_id, product_id)``.
"""

from __future__ import annotations

import contextlib
import time
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wareflow.session import warehouse_root
from wareflow.sources.history import path_exists
from wareflow.sources.tables import WIDE_SCHEMA

DEFAULT_DATABASE = "warehouse"
SORT_KEY = ["date_id", "customer_id", "product_id"]


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Create the namespace if it is missing.

    With a session-local catalog, the namespace folder is unique to the
    application, so folders left by an earlier application never collide
    with the tables of this one.
    """
    if not spark.catalog.databaseExists(database):
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            location = f"{warehouse_root(spark)}/{database}.db/{spark.sparkContext.applicationId}"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return database


def qualified(database: str, table: str) -> str:
    return f"{database}.{table}"


def wide_table_ddl(name: str, partition_cols: list[str], extra_cols: str = "") -> str:
    cols = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in WIDE_SCHEMA.fields)
    if extra_cols:
        cols += ", " + extra_cols
    return (f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_cols)})")


def create_wide_table(spark: SparkSession, name: str, partition_cols: list[str],
                      extra_cols: str = "") -> None:
    spark.sql(wide_table_ddl(name, partition_cols, extra_cols))


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def truncate_if_exists(spark: SparkSession, name: str) -> bool:
    """Empty a table, keeping its schema and partitioning; a no-op when it is absent."""
    if not spark.catalog.tableExists(name):
        return False
    spark.sql(f"TRUNCATE TABLE {name}")
    return True


def has_column(spark: SparkSession, name: str, column: str) -> bool:
    return column in spark.table(name).columns


def add_update_ts(spark: SparkSession, name: str) -> bool:
    """Add ``update_ts DOUBLE`` (existing rows read 0) unless present.

    Returns True when the column was added.  Calling it again is a no-op.
    """
    if has_column(spark, name, "update_ts"):
        return False
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (update_ts DOUBLE DEFAULT 0)")
    return True


def cluster_for_write(df: DataFrame, partition_cols: list[str],
                      sort_key: list[str] = SORT_KEY) -> DataFrame:
    """Cluster rows by table partition and sort them within each task.

    The rebalance hint shuffles rows by the partition columns; adaptive
    execution splits a hot partition (a busy month) over several tasks and
    merges small ones, so files come out large and few.  Sorting by the
    partition columns first lets the writer keep the order.
    """
    return sort_for_write(df.hint("rebalance", *partition_cols), partition_cols, sort_key)


def sort_for_write(df: DataFrame, partition_cols: list[str], sort_key: list[str] = SORT_KEY) -> DataFrame:
    """Sort rows that are already dealt out to the table's partitions."""
    return df.sortWithinPartitions(*partition_cols, *sort_key)


@contextlib.contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def overwrite_mode(spark: SparkSession, mode: str):
    """Temporarily set how ``INSERT OVERWRITE`` treats partitions."""
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", mode)


def unsorted_writes(spark: SparkSession, partitions: int = 100):
    """Temporarily let a task write up to so many table partitions side by side instead of sorting its rows by them."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(partitions))


@dataclass
class LoadReport:
    """Outcome of one load: what was loaded, how long it took, and how fast."""
    load_type: str
    table: str
    rows_loaded: int
    duration_sec: float
    scale_gb: int | None = None
    schema: str | None = None

    @property
    def throughput_gbh(self) -> float | None:
        if self.scale_gb is None:
            return None
        return self.scale_gb * 3600 / self.duration_sec if self.duration_sec > 0 else 0.0

    def as_row(self) -> dict:
        row = asdict(self)
        row["duration_sec"] = round(self.duration_sec, 1)
        tp = self.throughput_gbh
        row["throughput_gbh"] = None if tp is None else round(tp, 1)
        return row


def write_observed(df: DataFrame, write) -> int:
    """Run ``write(observed_df)`` and return the number of rows written."""
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _partition_spec(values: dict) -> str:
    return ", ".join(f"{c} = {'NULL' if v is None else int(v)}" for c, v in values.items())


def drop_partition(spark: SparkSession, name: str, **values) -> None:
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({_partition_spec(values)})")


def move_partition(spark: SparkSession, name: str, folder: str, **values) -> None:
    """Read a partition from its folder below ``folder`` from now on; its old files stay where they are."""
    path = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else int(v)}" for c, v in values.items())
    spark.sql(f"ALTER TABLE {name} PARTITION ({_partition_spec(values)}) SET LOCATION '{folder}/{path}'")


def replace_rows(spark: SparkSession, name: str, df: DataFrame, column: str) -> int:
    """Replace all rows of a table partitioned by ``column``; returns the rows written.

    New partitions take the place of old ones when the write commits, and only then
    are partitions dropped that the new rows lack, so a failed write leaves the
    table as it was.
    """
    old = [r[0] for r in spark.table(name).select(column).distinct().collect()]
    written = Observation()
    counts = [F.count(F.when(F.col(column).eqNullSafe(F.lit(value)), 1)).alias(f"old_{i}") for i, value in enumerate(old)]
    with overwrite_mode(spark, "dynamic"):
        df.observe(written, F.count(F.lit(1)).alias("rows"), *counts).write.insertInto(name, overwrite=True)
    for i, value in enumerate(old):
        if not written.get[f"old_{i}"]:
            drop_partition(spark, name, **{column: value})
    return int(written.get["rows"])


def rewrite_partitions(spark: SparkSession, name: str, df: DataFrame, columns: list[str], old: list[tuple]) -> int:
    """Replace the partitions ``old`` (values of ``columns``) of a table by ``df``; returns the rows written.

    ``df`` may read the table itself: new files take the place of old ones when all are
    written.  Partitions without a row in ``df`` are dropped.
    """
    written = Observation()
    place = F.struct(*columns)
    counts = [F.count(F.when(place.eqNullSafe(F.struct(*[F.lit(v).cast("int").alias(c) for c, v in zip(columns, values)])), 1)).alias(f"old_{i}")
              for i, values in enumerate(old)]
    with overwrite_mode(spark, "dynamic"), unsorted_writes(spark):
        df.observe(written, F.count(F.lit(1)).alias("rows"), *counts).write.insertInto(name, overwrite=True)
    for i, values in enumerate(old):
        if not written.get[f"old_{i}"]:
            drop_partition(spark, name, **dict(zip(columns, values)))
    return int(written.get["rows"])


def replace_table(spark: SparkSession, name: str, df: DataFrame, partition_cols: list[str]) -> int:
    """Write ``df`` as a new table that takes over ``name`` once it is complete; returns the rows written.

    A stop before that leaves the old table.  A stop between dropping the old and renaming
    the new one leaves neither under ``name``, and the next run completes the job.  Files
    that someone else left where the table would lie are kept; it gets another folder then.
    """
    database, table = name.split(".")
    build = f"{table}_build_{uuid.uuid4().hex[:10]}"
    home = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    own = spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED"
    writer_options = {"path": f"{home}/{build}"} if path_exists(spark, f"{home}/{table}") and not own else {}
    build = qualified(database, build)
    # Created empty and then filled: partitions added by an insert follow the table when it is renamed.
    df.limit(0).write.format("parquet").options(**writer_options).partitionBy(*partition_cols).saveAsTable(build)
    rows = write_observed(df.select(*spark.table(build).columns), lambda out: out.write.insertInto(build))
    drop_table(spark, name)
    spark.sql(f"ALTER TABLE {build} RENAME TO {name}")
    return rows


class Stopwatch:
    def __init__(self):
        self.start = time.perf_counter()

    def seconds(self) -> float:
        return time.perf_counter() - self.start
