"""A lasting log of warehouse loads: every finished load adds its report as one row."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.plans.warehouse import LoadReport
from wareflow.session import warehouse_root
from wareflow.sources.history import append_history, read_history

LOG_SCHEMA = ("load_no int, load_type string, schema string, scale_gb int, rows_loaded long, "
              "duration_sec double, throughput_gbh double")


def default_log(spark: SparkSession) -> str:
    """The warehouse's own log, beside its tables."""
    return f"{warehouse_root(spark)}/load_log"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All logged loads; an absent log reads as empty."""
    return read_history(spark, path, LOG_SCHEMA)


def log_load(spark: SparkSession, path: str, report: LoadReport, scale_gb: int = 1, schema: str = "star") -> None:
    """Add a finished load under the next number; earlier rows stay untouched.

    Call it after the load has returned, so that a failed load leaves no row.  Loads
    that share a log must run one after the other.  ``scale_gb`` and ``schema`` fill in
    what the report itself leaves open.
    """
    known = replace(report, scale_gb=report.scale_gb or scale_gb, schema=report.schema or schema)
    last = read_log(spark, path).agg(F.max("load_no")).first()[0] or 0
    row = known.as_row() | {"load_no": last + 1}
    names = [column.split()[0] for column in LOG_SCHEMA.split(", ")]
    append_history(spark.createDataFrame([tuple(row[name] for name in names)], LOG_SCHEMA).coalesce(1), path, LOG_SCHEMA)
