"""Experiments that load a data set in a layout, time queries and score the run.

* :func:`materialize_dataset` writes a generated data set unless it exists.
* :func:`experiment_run` loads one data set in one layout, times the count
  query, scores the run and appends it to the JSON history.
* :func:`experiment_grid` runs scales x layouts and summarises the history.
* :func:`star_evaluation` is the one-scale evaluation of the star table.
* :func:`benchmark_log` times every suite query repeatedly.

Durations are wall times of Spark actions measured by the calling process; the
actions themselves run on the cluster.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.functions.numeric import round_half_away
from wareflow.functions.scoring import absolute_score, throughput_gbh
from wareflow.operators import generate
from wareflow.plans import layouts, loads, operations, suite
from wareflow.plans import warehouse as wh
from wareflow.sources import csv_files, history, tables

DATASET_TABLES = ["sales", "customers", "products", "dates"]
BENCHMARK_LOG_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("query_no", T.IntegerType()),
    T.StructField("repeat_no", T.IntegerType()), T.StructField("duration_sec", T.DoubleType())])
DATASET_SCHEMAS = {"sales": tables.SALES_SCHEMA, "customers": tables.CUSTOMERS_SCHEMA,
                   "products": tables.PRODUCTS_SCHEMA, "dates": tables.DATES_SCHEMA}


@dataclass
class DataSet:
    """The four input tables of one warehouse load."""
    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    dates: DataFrame

    def frames(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return self.sales, self.customers, self.products, self.dates


def materialize_dataset(spark: SparkSession, path: str, scale_gb: int, n_sales: int | None = None,
                        seed: int = 7, file_format: str = "parquet") -> DataFrame:
    """Write the generated data set of a size label below ``path`` unless it exists.

    ``n_sales`` overrides the label's sales count (the label is still
    checked).  Tables written completely are left untouched; one whose
    write was interrupted before its commit is written again.  ``file_format``
    is ``parquet`` or ``csv`` (header line, quotes doubled).  Returns one
    row per table with its stored row count.
    """
    label_sales = generate.label_size(scale_gb)
    n = label_sales if n_sales is None else n_sales
    frames = generate.dataset(spark, n, seed)
    for name in DATASET_TABLES:
        target = f"{path}/{name}"
        if history.path_exists(spark, f"{target}/_SUCCESS"):
            continue
        if file_format == "csv":
            csv_files.write_csv(frames[name], target, mode="append")
        else:
            frames[name].write.mode("append").parquet(target)
    data = read_dataset(spark, path, file_format)
    rows = [(name, df.count()) for name, df in zip(DATASET_TABLES, data.frames())]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def read_dataset(spark: SparkSession, path: str, file_format: str = "parquet") -> DataSet:
    """The four tables of a stored data set, checked against their declared schemas."""
    if file_format == "csv":
        return DataSet(*[csv_files.read_csv(spark, f"{path}/{name}", DATASET_SCHEMAS[name])
                         for name in DATASET_TABLES])
    return DataSet(*[tables.require_columns(spark.read.parquet(f"{path}/{name}"), DATASET_SCHEMAS[name], name)
                     for name in DATASET_TABLES])


def time_action(df: DataFrame) -> float:
    """Wall time of computing every row of ``df``; the rows stay on the cluster."""
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start


def experiment_run(spark: SparkSession, dataset: DataSet, scale_gb: int, schema: str,
                   history_path: str, database: str = wh.DEFAULT_DATABASE, repeats: int = 60,
                   run_id: int | None = None) -> DataFrame:
    """Load ``dataset`` in layout ``schema``, time ``repeats`` count queries, score, record.

    Returns the scored row, which is also appended to the history.
    """
    start = time.perf_counter()
    name = layouts.store_layout(spark, schema, *dataset.frames(), database=database,
                                prefix=f"experiment_{scale_gb}")
    etl_sec = time.perf_counter() - start
    wide = spark.table(name)
    times = [time_action(suite.sales_count(wide)) for _ in range(repeats)]
    query_sec = sum(times) / len(times)
    raw = spark.createDataFrame([(run_id, scale_gb, schema, etl_sec, query_sec)],
                                "run_id long, scale_gb int, schema string, etl_sec double, query_sec double")
    tp = throughput_gbh(F.col("scale_gb"), F.col("etl_sec"))
    scored = raw.select("run_id", "scale_gb", "schema",
                        round_half_away("etl_sec", 1).alias("etl_sec"),
                        round_half_away(tp, 1).alias("throughput_gbh"),
                        round_half_away("query_sec", 3).alias("query_sec"),
                        round_half_away(absolute_score(F.col("etl_sec"), F.col("query_sec"), tp), 5)
                        .alias("e_score"))
    row = scored.collect()
    result = spark.createDataFrame(row, history.HISTORY_SCHEMA)
    history.append_history(result, history_path)
    return result.drop("run_id")


def experiment_from_path(spark: SparkSession, dataset_path: str, scale_gb: int, schema: str,
                         history_path: str, database: str = wh.DEFAULT_DATABASE, repeats: int = 60,
                         seed: int = 7) -> DataFrame:
    """Generate the label's data set at ``dataset_path`` if missing, then run the experiment."""
    materialize_dataset(spark, dataset_path, scale_gb, seed=seed)
    return experiment_run(spark, read_dataset(spark, dataset_path), scale_gb, schema, history_path,
                          database, repeats)


def experiment_grid(spark: SparkSession, datasets: dict[int, DataSet], history_path: str,
                    database: str = wh.DEFAULT_DATABASE, repeats: int = 60) -> DataFrame:
    """Run every scale x layout in order, then summarise the whole history per layout."""
    for scale_gb in sorted(datasets):
        for schema in layouts.LAYOUTS:
            experiment_run(spark, datasets[scale_gb], scale_gb, schema, history_path, database, repeats)
    return operations.layout_comparison(history.read_history(spark, history_path))


def star_evaluation(spark: SparkSession, dataset: DataSet, database: str = wh.DEFAULT_DATABASE,
                    repeats: int = 10, year: int = 2023) -> DataFrame:
    """Full load of the star table (inner joins), then time three queries ``repeats`` times."""
    report = loads.full_load(spark, *dataset.frames(), database=database, table="evaluation_star")
    wide = spark.table(report.table)
    times = []
    for query in (suite.sales_count, lambda w: suite.year_revenue(w, year), suite.category_revenue):
        times += [time_action(query(wide)) for _ in range(repeats)]
    etl = report.duration_sec
    return spark.createDataFrame(
        [(1, "star", report.rows_loaded, etl, sum(times) / len(times))],
        "scale_gb int, schema string, rows_loaded bigint, etl_sec double, query_sec double",
    ).select("scale_gb", "schema", "rows_loaded", round_half_away("etl_sec", 1).alias("etl_sec"),
             round_half_away(throughput_gbh(F.col("scale_gb"), F.col("etl_sec")), 1).alias("throughput_gbh"),
             "query_sec")


def star_evaluation_from_path(spark: SparkSession, dataset_path: str,
                              database: str = wh.DEFAULT_DATABASE, repeats: int = 10,
                              seed: int = 7) -> DataFrame:
    """Generate the size-1 data set at ``dataset_path`` if missing, then evaluate the star table."""
    materialize_dataset(spark, dataset_path, 1, seed=seed)
    return star_evaluation(spark, read_dataset(spark, dataset_path), database, repeats)


def benchmark_log(spark: SparkSession, wide: DataFrame, repeats: int = 20,
                  log_path: str | None = None) -> DataFrame:
    """Run the eight suite queries ``repeats`` times each, serially; one row per execution.

    When ``log_path`` is given the raw log is also written there as CSV.
    """
    rows = []
    for query in suite.QUERY_SUITE:
        for repeat in range(1, repeats + 1):
            rows.append((query.tier, query.query_no, repeat, time_action(query.run(wide))))
    log = spark.createDataFrame(rows, "type string, query_no int, repeat_no int, duration_sec double")
    if log_path:
        csv_files.write_csv(log, log_path)
    return log


def latency_summary(log: DataFrame) -> DataFrame:
    """Per-tier latency summary of a benchmark log."""
    from wareflow.operators.stats import describe

    return describe(log, ["type"], "duration_sec")


def smoke_check(spark: SparkSession, rows: DataFrame, database: str = wh.DEFAULT_DATABASE,
                table: str = "test") -> DataFrame:
    """Create the namespace, recreate a one-column table ``x``, insert ``rows``, read it back."""
    wh.ensure_database(spark, database)
    name = wh.qualified(database, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (x INT) USING parquet")
    rows.select(F.col("x").cast("int")).write.insertInto(name)
    return spark.table(name)


def run_query_benchmark_log(spark: SparkSession, data_dir: str, repeats: int = 20,
                            database: str = wh.DEFAULT_DATABASE) -> DataFrame:
    """Benchmark the suite on the month-partitioned wide table built from ``data_dir``."""
    from wareflow.session import run_scratch

    loads.rebuild_by_month(spark, *tables.warehouse_inputs(spark, data_dir), database=database,
                           table="benchmark_sales")
    wide = spark.table(wh.qualified(database, "benchmark_sales"))
    folder = run_scratch(spark, "benchmark-log")
    log = benchmark_log(spark, wide, repeats, f"{folder}/log")
    csv_files.write_csv(latency_summary(csv_files.read_csv(spark, f"{folder}/log", BENCHMARK_LOG_SCHEMA)),
                        f"{folder}/summary")
    return log
