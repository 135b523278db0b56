"""Refresh the warehouse end to end from delivered sales and revisions.

Every delivered version of a sale is checked and matched with its dimensions
once.  Rejected versions are kept with a reason, the latest accepted version of
each sale makes up the current table, and a summary table answers the usual
questions about revenue without reading single sales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wareflow.operators.dedupe import latest_by
from wareflow.operators.joins import join_dimension
from wareflow.plans import warehouse as wh
from wareflow.plans.load_log import default_log, log_load
from wareflow.plans.loads import wide_for_write
from wareflow.plans.quality import rejection_reason
from wareflow.sources import tables

VERSIONS_TABLE = "sale_versions_checked"
CURRENT_TABLE = "sales_refreshed"
SUMMARY_TABLE = "revenue_summary"
SUMMARY_KEYS = ["year", "month", "product_category", "customer_city"]


@dataclass
class RefreshReport:
    """Outcome of one refresh; ``load`` describes the current table."""
    load: wh.LoadReport
    rows_rejected: int


def checked_versions(sales: DataFrame, revisions: DataFrame, customers: DataFrame, products: DataFrame,
                     dates: DataFrame) -> DataFrame:
    """Every version as a wide row with ``update_ts``, ``rev_id`` and ``reason`` (null if accepted).

    Delivered sales count as changed at time 0, before any revision.
    """
    base = sales.select(*tables.SALE_COLUMNS, F.lit(0.0).alias("update_ts"), F.lit(-1).cast("long").alias("rev_id"))
    wide = base.unionByName(revisions.select(*tables.SALE_COLUMNS, "update_ts", "rev_id"))
    reasons = [rejection_reason()]
    for key, dimension in [("customer_id", customers), ("product_id", products), ("date_id", dates)]:
        attributes = [c for c in dimension.columns if c in tables.WIDE_COLUMNS]
        wide = join_dimension(wide, dimension.select(*attributes, F.lit(True).alias(f"_{key}")), key, "left")
        reasons.append(F.when(F.col(f"_{key}").isNull(), F.lit(f"unmatched_{key}")))
    return wide.select(*tables.WIDE_COLUMNS, "update_ts", "rev_id", F.coalesce(*reasons).alias("reason"))


def summarise(current: DataFrame) -> DataFrame:
    """Sales, revenue and largest sale per month, category and city."""
    return current.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("n_sales"),
                                              F.sum("amount").cast("decimal(22,2)").alias("revenue"),
                                              F.max("amount").alias("max_amount"))


def refresh(spark: SparkSession, sales: DataFrame, revisions: DataFrame, customers: DataFrame, products: DataFrame,
            dates: DataFrame, database: str = wh.DEFAULT_DATABASE) -> RefreshReport:
    """Replace the checked versions, the current table and the summary, in this order.

    Each table is built from the one stored before it.  After a failure, running the
    refresh again builds all three anew.
    """
    clock = wh.Stopwatch()
    wh.ensure_database(spark, database)
    versions, current, summary = (wh.qualified(database, t) for t in (VERSIONS_TABLE, CURRENT_TABLE, SUMMARY_TABLE))
    counted = Observation()
    checked = checked_versions(sales, revisions, customers, products, dates)
    checked = checked.withColumn("accepted", F.col("reason").isNull())
    (checked.observe(counted, F.count("reason").alias("rejected"))
     .write.format("parquet").mode("overwrite").partitionBy("accepted").saveAsTable(versions))
    # Only keys and numbers are compared and dealt out; every accepted version has its dimension rows.
    accepted = spark.table(versions).where("accepted").select(*tables.SALE_COLUMNS, "update_ts", "rev_id")
    latest = latest_by(accepted.repartition("sale_id"), ["sale_id"], ["update_ts", "rev_id"])
    wide = wide_for_write(latest, customers, products, dates, "inner", ["year", "month"], ("update_ts",))
    rows = wh.write_observed(wide, lambda df: df.write.format("parquet").mode("overwrite")
                             .partitionBy("year", "month").saveAsTable(current))
    summarise(spark.table(current)).write.format("parquet").mode("overwrite").saveAsTable(summary)
    return RefreshReport(wh.LoadReport("full", current, rows, clock.seconds()), int(counted.get["rejected"]))


def run_warehouse_refresh(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE,
                          log: str | None = None) -> DataFrame:
    """Refresh from a data folder, log the load, and return the stored summary."""
    sales, *dimensions = tables.warehouse_inputs(spark, data_dir)
    report = refresh(spark, sales, tables.read_input(spark, data_dir, "sale_revisions"), *dimensions, database=database)
    log_load(spark, log or default_log(spark), report.load)
    return spark.table(wh.qualified(database, SUMMARY_TABLE)).select(*SUMMARY_KEYS, "n_sales", "revenue", "max_amount")


WAREHOUSE_REFRESH_SQL = """
WITH versions AS (
  SELECT DISTINCT sale_id, customer_id, product_id, date_id, quantity, amount, 0.0 AS update_ts, -1 AS rev_id FROM sale_records
  UNION ALL
  SELECT sale_id, customer_id, product_id, date_id, quantity, amount, update_ts, rev_id FROM sale_revisions),
accepted AS (
  SELECT v.*, d.year, d.month, p.product_category, c.customer_city,
         row_number() OVER (PARTITION BY sale_id ORDER BY update_ts DESC, rev_id DESC) AS place
  FROM versions v JOIN customer_dim c USING (customer_id) JOIN product_dim p USING (product_id)
       JOIN calendar_days d USING (date_id)
  WHERE quantity >= 0 AND amount IS NOT NULL)
SELECT year, month, product_category, customer_city, count(*) AS n_sales,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, max(amount) AS max_amount
FROM accepted WHERE place = 1 GROUP BY year, month, product_category, customer_city
"""
