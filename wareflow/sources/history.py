"""The experiment history: scored runs kept as JSON documents.

The history is an append-only folder of JSON Lines files.  Reading a
missing history gives an empty table; adding results appends a file, so
earlier rows are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORY_SCHEMA = ("run_id long, scale_gb int, schema string, etl_sec double, throughput_gbh double, "
                  "query_sec double, e_score double")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark itself would use for it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def read_history(spark: SparkSession, path: str, schema: str = HISTORY_SCHEMA) -> DataFrame:
    """The history at ``path``; an empty table when there is none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def append_history(rows: DataFrame, path: str, schema: str = HISTORY_SCHEMA) -> None:
    """Add result rows to the history (JSON Lines, nulls written as null)."""
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    rows.select(*columns).write.mode("append").option("ignoreNullFields", "false").json(path)


def record_results(spark: SparkSession, path: str, new_rows: DataFrame,
                   schema: str = HISTORY_SCHEMA) -> DataFrame:
    """Add ``new_rows`` to the history and return all of it, read back."""
    append_history(new_rows, path, schema)
    return read_history(spark, path, schema)
