"""Analyses of the delivered revision batches (corrections and late sales)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.operators.dedupe import latest_by
from wareflow.operators.joins import join_dimension
from wareflow.sources import tables

REVISION_COLUMNS = [f.name for f in tables.REVISIONS_SCHEMA.fields]
CONTENT = ["customer_id", "product_id", "date_id", "quantity", "amount"]


def revenue_restatements(sales: DataFrame, revisions: DataFrame, dates: DataFrame) -> DataFrame:
    """Months whose sales or revenue each revision batch changed, with the totals after it.

    A batch replaces a sale's version only by a later one (see
    :func:`wareflow.plans.loads.latest_versions`), so late revisions change nothing.
    Every replacement becomes one row taken from a month and one added to another;
    these are summed per batch and month before totals run over the batches.
    """
    values = ["customer_id", "product_id", "date_id", "quantity", "amount"]
    base = sales.select("sale_id", F.lit(None).cast("int").alias("batch_no"), F.lit(0.0).alias("update_ts"),
                        F.lit(-1).cast("long").alias("rev_id"), *values)
    versions = base.unionByName(revisions.where("batch_no is not null").select("sale_id", "batch_no", "update_ts", "rev_id", *values))
    best = versions.groupBy("sale_id", "batch_no").agg(F.max(F.struct("update_ts", "rev_id", *values)).alias("version"))
    arrivals = Window.partitionBy("sale_id").orderBy(F.asc_nulls_first("batch_no"))
    steps = best.select("batch_no", F.max("version").over(arrivals.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
                        F.max("version").over(arrivals.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))

    def moved(version: str, sign: int):
        amount = F.coalesce(F.col(f"{version}.amount"), F.lit(0)).cast("decimal(22,2)") * sign
        return F.struct(F.col(f"{version}.date_id").alias("date_id"), amount.alias("revenue"),
                        F.when(F.col(version).isNotNull(), sign).otherwise(0).alias("sales"))

    moves = (steps.where("before is null or now > before")
             .select("batch_no", F.explode(F.array(moved("now", 1), moved("before", -1))).alias("move"))
             .select("batch_no", "move.*").where("sales != 0")
             .groupBy("batch_no", "date_id").agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue")))
    monthly = (join_dimension(moves, dates.select("date_id", "year", "month"), "date_id", "left")
               .groupBy("batch_no", "year", "month")
               .agg(F.sum("sales").alias("sales_change"), F.sum("revenue").cast("decimal(22,2)").alias("revenue_change")))
    so_far = Window.partitionBy("year", "month").orderBy(F.asc_nulls_first("batch_no")).rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("n_sales", F.sum("sales_change").over(so_far))
            .withColumn("revenue", F.sum("revenue_change").over(so_far).cast("decimal(22,2)"))
            .where("batch_no is not null and (sales_change != 0 or revenue_change != 0)")
            .select("batch_no", "year", "month", "n_sales", "revenue", "sales_change", "revenue_change"))


def run_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each revision batch restates the monthly revenue."""
    return revenue_restatements(tables.sales(spark, data_dir), tables.read_input(spark, data_dir, "sale_revisions"),
                                tables.dates(spark, data_dir))


def latest_revision(revisions: DataFrame) -> DataFrame:
    """Per sale, the revision with the greatest ``update_ts``, then ``rev_id``."""
    return latest_by(revisions.select(*REVISION_COLUMNS), ["sale_id"], ["update_ts", "rev_id"])


def revision_ties(revisions: DataFrame) -> DataFrame:
    """(sale, change time) pairs shared by two or more revisions, with distinct contents."""
    per_content = (revisions.groupBy("sale_id", "update_ts", *CONTENT)
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_content.groupBy("sale_id", "update_ts")
            .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2))


def late_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions older than a change of the same sale delivered in an earlier batch.

    Reduced first to one row per (sale, batch), so the running maximum over
    earlier batches is a window over at most one row per batch of a sale.
    """
    per_batch = revisions.groupBy("sale_id", "batch_no").agg(F.max("update_ts").alias("_batch_max"))
    earlier = Window.partitionBy("sale_id").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    newer = per_batch.select("sale_id", "batch_no", F.max("_batch_max").over(earlier).alias("newer_ts"))
    return (revisions.join(newer, ["sale_id", "batch_no"])
            .where(F.col("newer_ts") > F.col("update_ts"))
            .select("rev_id", "sale_id", "batch_no", "update_ts", "newer_ts"))


def batch_summary(revisions: DataFrame, sales: DataFrame) -> DataFrame:
    """Per batch: rows, distinct sales, sales new to the warehouse, change-time range.

    Revisions are first reduced to one row per (batch, sale); new sales are
    found with an anti-join against the sales ids, which never needs the
    sales table de-duplicated.
    """
    per_sale = (revisions.groupBy("batch_no", "sale_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("update_ts").alias("_min"),
                     F.max("update_ts").alias("_max")))
    totals = per_sale.groupBy("batch_no").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_sales"),
        F.min("_min").alias("min_update_ts"), F.max("_max").alias("max_update_ts"))
    new = (per_sale.select("batch_no", "sale_id").join(sales.select("sale_id"), "sale_id", "left_anti")
           .groupBy("batch_no").agg(F.count(F.lit(1)).alias("n_new_sales")))
    return (totals.join(new, "batch_no", "left")
            .select("batch_no", "n_rows", "n_sales",
                    F.coalesce("n_new_sales", F.lit(0)).cast("long").alias("n_new_sales"),
                    "min_update_ts", "max_update_ts"))


def _revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_input(spark, data_dir, "sale_revisions")


def run_revision_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_revision(_revisions(spark, data_dir))


def run_revision_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_ties(_revisions(spark, data_dir))


def run_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_revisions(_revisions(spark, data_dir))


def run_revision_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_summary(_revisions(spark, data_dir), tables.sales(spark, data_dir))


REVISION_LATEST_SQL = """
SELECT rev_id, batch_no, sale_id, customer_id, product_id, date_id, quantity, amount, update_ts
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY update_ts DESC, rev_id DESC) AS rn
      FROM sale_revisions) t WHERE rn = 1
"""

REVISION_TIES_SQL = """
SELECT sale_id, update_ts, count(*) AS n_rows,
       count(DISTINCT (customer_id, product_id, date_id, quantity, amount)) AS n_versions
FROM sale_revisions GROUP BY sale_id, update_ts HAVING count(*) >= 2
"""

LATE_REVISIONS_SQL = """
SELECT r.rev_id, r.sale_id, r.batch_no, r.update_ts, max(e.update_ts) AS newer_ts
FROM sale_revisions r JOIN sale_revisions e ON r.sale_id = e.sale_id AND e.batch_no < r.batch_no
GROUP BY r.rev_id, r.sale_id, r.batch_no, r.update_ts
HAVING max(e.update_ts) > r.update_ts
"""

REVISION_BATCH_SUMMARY_SQL = """
SELECT batch_no, count(*) AS n_rows, count(DISTINCT sale_id) AS n_sales,
       count(DISTINCT CASE WHEN sale_id NOT IN (SELECT sale_id FROM sale_records) THEN sale_id END)
         AS n_new_sales,
       min(update_ts) AS min_update_ts, max(update_ts) AS max_update_ts
FROM sale_revisions GROUP BY batch_no
"""
