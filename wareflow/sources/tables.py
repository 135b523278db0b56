"""Declared schemas of the warehouse's inputs and stored tables, and readers.

Raw inputs arrive as one Parquet dataset per table below a data folder
(``<data_dir>/<name>.parquet``).  Readers validate column names and types
against the declared schema before any job touches a target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.operators.dedupe import counted_rows
from wareflow.session import checkpoint_root

MONEY = T.DecimalType(12, 2)

SALE_COLUMNS = ["sale_id", "customer_id", "product_id", "date_id", "quantity", "amount"]

SALES_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", MONEY),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_city", T.StringType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_category", T.StringType()),
])

DATES_SCHEMA = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

REVISIONS_SCHEMA = T.StructType([
    T.StructField("rev_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    *SALES_SCHEMA.fields,
    T.StructField("update_ts", T.DoubleType()),
])

LOAD_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("scale_gb", T.IntegerType()),
    T.StructField("schema", T.StringType()),
    T.StructField("load_type", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("etl_sec", T.DoubleType()),
])

QUERY_TIMINGS_SCHEMA = T.StructType([
    T.StructField("timing_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("query_no", T.IntegerType()),
    T.StructField("repeat_no", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_sec", T.DoubleType()),
    T.StructField("query_text", T.StringType()),
])

CPU_COUNTERS_SCHEMA = T.StructType([
    T.StructField("instance", T.StringType()),
    T.StructField("cpu", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.DoubleType()),
])

RANGE_REPLIES_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("range_start", T.LongType()),
    T.StructField("range_end", T.LongType()),
    T.StructField("step_sec", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Columns of the wide (denormalised) sales table, in output order.
WIDE_COLUMNS = [
    "sale_id", "customer_id", "customer_name", "customer_city", "product_id",
    "product_category", "date_id", "year", "month", "quantity", "amount",
]

WIDE_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", MONEY),
])

# Raw input tables of the warehouse and their declared schemas.
INPUT_SCHEMAS = {
    "sale_records": SALES_SCHEMA,
    "customer_dim": CUSTOMERS_SCHEMA,
    "product_dim": PRODUCTS_SCHEMA,
    "calendar_days": CALENDAR_SCHEMA,
    "sale_revisions": REVISIONS_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "query_timings": QUERY_TIMINGS_SCHEMA,
    "cpu_counters": CPU_COUNTERS_SCHEMA,
    "range_replies": RANGE_REPLIES_SCHEMA,
}


# Copies of one row that are numbered at a time.
STRETCH = 100_000


class SchemaMismatchError(ValueError):
    """An input's columns or types differ from the declared schema."""


def _same_type(actual: T.DataType, expected: T.DataType) -> bool:
    if isinstance(expected, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return actual == expected


def require_columns(df: DataFrame, expected: T.StructType, what: str = "input") -> DataFrame:
    """Fail unless ``df`` has every declared column with the declared type.

    Extra columns are allowed; the result selects the declared columns in
    declared order.  Nullability is not compared.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _same_type(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str,
                  view: str | None = None) -> DataFrame:
    """A small table from literal rows, optionally registered as a temporary view."""
    df = spark.createDataFrame(rows, schema)
    if view:
        df.createOrReplaceTempView(view)
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw input table, checked against its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    if validate and name in INPUT_SCHEMAS:
        return require_columns(df, INPUT_SCHEMAS[name], name)
    return df


def read_with_identity(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with a text ``_identity`` that no two rows share.

    It holds the row's values (nulls marked) and the number of the copy among
    equal rows, so it doesn't depend on how the table is stored.  The result is
    checkpointed, since sampling reads it several times.
    """
    df = read_input(spark, data_dir, name)
    checkpoint_root(spark)
    values = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("~")) for c in df.columns])
    # Equal rows are counted, not sorted; long runs of copies are numbered in stretches, so none is held at once.
    counted = counted_rows(df)
    stretch = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(STRETCH).cast("long")))
    numbered = counted.withColumn("_start", stretch).withColumn(
        "_copy", F.explode(F.sequence("_start", F.least(F.col("_start") + STRETCH - 1, F.col("_n")))))
    return numbered.select(*df.columns, F.concat_ws("#", values, F.col("_copy").cast("string")).alias("_identity")).checkpoint()


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sale_records")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "customer_dim")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "product_dim")


def dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension as the warehouse joins it: date_id, year, month."""
    return read_input(spark, data_dir, "calendar_days").select("date_id", "year", "month")


def warehouse_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Sales and the three dimensions, each validated."""
    return (sales(spark, data_dir), customers(spark, data_dir),
            products(spark, data_dir), dates(spark, data_dir))
