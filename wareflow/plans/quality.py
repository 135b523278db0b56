"""Data-quality jobs on delivered sales: copies, invalid rows, orphan keys,
exact samples and CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.functions.numeric import zero_money
from wareflow.operators.dedupe import distinct_rows, repeated_keys
from wareflow.operators.joins import join_dimension
from wareflow.operators.sampling import exact_sample, sample_size
from wareflow.plans import warehouse as wh
from wareflow.session import run_scratch
from wareflow.sources import csv_files, tables

# Rejection reasons, checked in this order; the first that applies is kept.
REJECTION_RULES = [
    ("null_customer_id", lambda: F.col("customer_id").isNull()),
    ("null_product_id", lambda: F.col("product_id").isNull()),
    ("null_date_id", lambda: F.col("date_id").isNull()),
    ("null_quantity", lambda: F.col("quantity").isNull()),
    ("null_amount", lambda: F.col("amount").isNull()),
    ("negative_quantity", lambda: F.col("quantity") < 0),
]


def rejection_reason():
    """The first rejection reason that applies to a sale row, else null."""
    expr = None
    for reason, rule in REJECTION_RULES:
        test = rule()
        expr = F.when(test, F.lit(reason)) if expr is None else expr.when(test, F.lit(reason))
    return expr


def classify_sales(sales: DataFrame) -> DataFrame:
    """Every sale row with ``reason`` (null when it passes validation)."""
    return sales.select(*tables.SALE_COLUMNS, rejection_reason().alias("reason"))


def write_validated(spark: SparkSession, sales: DataFrame, database: str,
                    table: str = "sales_validated") -> str:
    """Write classified sales once, partitioned into accepted and quarantined rows.

    The clean table and the quarantine are views over the two partitions,
    so the input is read and validated in a single pass.
    """
    wh.ensure_database(spark, database)
    name = wh.qualified(database, table)
    wh.drop_table(spark, name)
    classified = classify_sales(sales).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")))
    classified.write.format("parquet").partitionBy("outcome").saveAsTable(name)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.sales_clean AS "
              f"SELECT {', '.join(tables.SALE_COLUMNS)} FROM {name} WHERE outcome = 'accepted'")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.sales_quarantine AS "
              f"SELECT {', '.join(tables.SALE_COLUMNS)}, reason FROM {name} WHERE outcome = 'quarantined'")
    return name


def orphan_keys(sales: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Null and unmatched foreign keys, each with its sales (n) and their amount.

    Match flags come from key-only joins (broadcast when the dimension is
    small).  Only null or unmatched rows, a small share, reach the
    aggregation by key.
    """
    flagged = sales.select("customer_id", "product_id", "date_id", "amount")
    for key, dim, flag in [("customer_id", customers, "_c"), ("product_id", products, "_p"),
                           ("date_id", dates, "_d")]:
        flagged = join_dimension(flagged, dim.select(key).withColumn(flag, F.lit(True)), key, "left")
    entries = F.array(*[
        F.struct(F.lit(name).alias("key_name"), F.col(key).alias("key_value"),
                 F.col(flag).isNotNull().alias("matched"), F.col("amount").alias("amount"))
        for name, key, flag in [("customer", "customer_id", "_c"), ("product", "product_id", "_p"),
                                ("date", "date_id", "_d")]])
    bad = (flagged.select(F.explode(entries).alias("e")).select("e.*")
           .where(F.col("key_value").isNull() | ~F.col("matched")))
    return bad.groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))


def orphan_summary(per_key: DataFrame) -> DataFrame:
    """One row per dimension from the rows of :func:`orphan_keys`."""
    summary = per_key.groupBy("key_name").agg(
        F.sum(F.when(F.col("key_value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("key_value").isNotNull(), F.col("n")).otherwise(0)).alias("n_unmatched"),
        F.count(F.col("key_value")).alias("n_unmatched_keys"),
        F.sum(F.when(F.col("key_value").isNotNull(), F.col("amount"))).alias("unmatched_amount"))
    names = per_key.sparkSession.createDataFrame([("customer",), ("product",), ("date",)], "key_name string")
    return (names.join(summary, "key_name", "left")
            .select("key_name",
                    F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
                    F.coalesce("n_unmatched", F.lit(0)).cast("long").alias("n_unmatched"),
                    F.coalesce("n_unmatched_keys", F.lit(0)).cast("long").alias("n_unmatched_keys"),
                    F.coalesce("unmatched_amount", zero_money()).cast("decimal(22,2)")
                    .alias("unmatched_amount")))


def orphan_report(sales: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Null and unmatched foreign keys per dimension, with their amounts."""
    return orphan_summary(orphan_keys(sales, customers, products, dates))


# ------------------------------------------------------------ jobs on a data folder

def run_sale_dedupe(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE,
                    table: str = "sales_deduplicated") -> DataFrame:
    """Write the delivered sales without re-sent copies; returns the table read back."""
    wh.ensure_database(spark, database)
    name = wh.qualified(database, table)
    wh.drop_table(spark, name)
    distinct_rows(tables.sales(spark, data_dir)).write.format("parquet").saveAsTable(name)
    return spark.table(name)


def run_duplicate_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_keys(tables.sales(spark, data_dir), "sale_id")


def run_quarantine_bad_sales(spark: SparkSession, data_dir: str,
                             database: str = wh.DEFAULT_DATABASE) -> DataFrame:
    """Split sales into the clean table and the quarantine; returns both, with reasons."""
    name = write_validated(spark, tables.sales(spark, data_dir), database)
    return spark.table(name).select(*tables.SALE_COLUMNS, "reason")


def run_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_report(*tables.warehouse_inputs(spark, data_dir))


def run_exact_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                     seed: int = 42) -> DataFrame:
    """Exactly ``round(fraction * n)`` sale rows, fixed by the seed and the stored rows."""
    identified = tables.read_with_identity(spark, data_dir, "sale_records")
    n = identified.count()
    return exact_sample(identified, sample_size(n, fraction), seed, ["_identity"], rows=n) \
        .select(*tables.SALE_COLUMNS)


def run_csv_roundtrip_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales written as CSV and read back with the declared, header-checked schema."""
    path = run_scratch(spark, "sales-csv")
    return csv_files.roundtrip(tables.sales(spark, data_dir), path, tables.SALES_SCHEMA)


def run_csv_export_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers written as CSV and read back unchanged."""
    path = run_scratch(spark, "customers-csv")
    return csv_files.roundtrip(tables.customers(spark, data_dir), path, tables.CUSTOMERS_SCHEMA)


ORPHAN_REPORT_SQL = """
WITH k AS (
  SELECT 'customer' AS key_name, s.customer_id AS key_value, c.customer_id IS NOT NULL AS matched, s.amount
  FROM sale_records s LEFT JOIN customer_dim c ON s.customer_id = c.customer_id
  UNION ALL
  SELECT 'product', s.product_id, p.product_id IS NOT NULL, s.amount
  FROM sale_records s LEFT JOIN product_dim p ON s.product_id = p.product_id
  UNION ALL
  SELECT 'date', s.date_id, d.date_id IS NOT NULL, s.amount
  FROM sale_records s LEFT JOIN calendar_days d ON s.date_id = d.date_id),
names AS (SELECT * FROM (VALUES ('customer'), ('product'), ('date')) t(key_name))
SELECT n.key_name,
       count(*) FILTER (WHERE k.key_value IS NULL AND k.key_name IS NOT NULL) AS n_null,
       count(*) FILTER (WHERE k.key_value IS NOT NULL AND NOT k.matched) AS n_unmatched,
       count(DISTINCT k.key_value) FILTER (WHERE NOT k.matched) AS n_unmatched_keys,
       CAST(coalesce(sum(k.amount) FILTER (WHERE k.key_value IS NOT NULL AND NOT k.matched), 0)
            AS DECIMAL(22,2)) AS unmatched_amount
FROM names n LEFT JOIN k ON n.key_name = k.key_name GROUP BY n.key_name
"""

DUPLICATE_SALE_IDS_SQL = """
SELECT sale_id, count(*) AS n_rows,
       count(DISTINCT (customer_id, product_id, date_id, quantity, amount)) AS n_versions
FROM sale_records GROUP BY sale_id HAVING count(*) >= 2
"""

SALE_DEDUPE_SQL = "SELECT DISTINCT * FROM sale_records"

QUARANTINE_BAD_SALES_SQL = """
SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer_id'
               WHEN product_id IS NULL THEN 'null_product_id'
               WHEN date_id IS NULL THEN 'null_date_id'
               WHEN quantity IS NULL THEN 'null_quantity'
               WHEN amount IS NULL THEN 'null_amount'
               WHEN quantity < 0 THEN 'negative_quantity' END AS reason
FROM sale_records
"""

CSV_ROUNDTRIP_SALES_SQL = "SELECT * FROM sale_records"

CSV_EXPORT_CUSTOMERS_SQL = "SELECT * FROM customer_dim"


def hot_key_shares(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most sale rows for each foreign key, with their share.

    Each key kind is counted from a scan of its one column (partial
    aggregation, so a hot key is combined in every task), and each top-k is
    a distributed ordered limit, never a window over all keys of a kind.
    """
    total = sales.count()
    tops = None
    for name, col in [("customer", "customer_id"), ("product", "product_id"), ("date", "date_id")]:
        top = (sales.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
               .orderBy(F.desc("n_rows"), F.asc(col)).limit(k)
               .select(F.lit(name).alias("key_name"), F.col(col).alias("key_value"), "n_rows"))
        tops = top if tops is None else tops.unionByName(top)
    return tops.select("key_name", "key_value", "n_rows",
                       (F.col("n_rows") / F.lit(float(max(total, 1)))).alias("share"))


def run_hot_key_shares(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return hot_key_shares(tables.sales(spark, data_dir), k)


HOT_KEY_SHARES_SQL = """
WITH k AS (
  SELECT 'customer' AS key_name, customer_id AS key_value FROM sale_records
  UNION ALL SELECT 'product', product_id FROM sale_records
  UNION ALL SELECT 'date', date_id FROM sale_records),
c AS (SELECT key_name, key_value, count(*) AS n_rows FROM k WHERE key_value IS NOT NULL
      GROUP BY key_name, key_value),
r AS (SELECT *, row_number() OVER (PARTITION BY key_name ORDER BY n_rows DESC, key_value) AS rn FROM c)
SELECT key_name, key_value, n_rows, n_rows / (SELECT count(*) FROM sale_records) AS share
FROM r WHERE rn <= 10
"""
