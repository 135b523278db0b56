"""Loading the wide sales table: full loads, rebuilds, appends and upserts.

* :func:`full_load` replaces the rows of the year-partitioned star table
  (keeping its schema) with the inner-joined sales.
* :func:`rebuild_by_month` drops and recreates a (year, month)-partitioned
  table from the left-joined sales, so every sale is kept.
* :func:`append_sample` and :func:`append_revisions` add stamped rows
  without deduplication, adding ``update_ts`` first if it is missing.
* :func:`merge_latest` upserts versions so that each sale keeps only its
  latest one, rewriting only the partitions that hold an old or a new
  version and dropping partitions that end up empty.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.operators.dedupe import latest_by
from wareflow.operators.joins import denormalize, denormalize_dealt, prefixed
from wareflow.operators.key_filter import possible_matches, split_by_keys
from wareflow.operators.sampling import exact_sample, sample_size
from wareflow.plans import warehouse as wh
from wareflow.plans.load_log import default_log, log_load, read_log
from wareflow.session import checkpoint_root, run_scratch
from wareflow.sources import tables
from wareflow.sources.csv_files import read_csv

STAR_TABLE = "star_sales"
MONTH_TABLE = "sales_by_month"
CURRENT_TABLE = "sales_current"
CSV_DELIVERY = {
    "sales": tables.SALES_SCHEMA,
    "customers": T.StructType().add("customer_id", "long").add("full_name", "string").add("city", "string"),
    "products": T.StructType().add("product_id", "long").add("category", "string"),
    "dates": tables.DATES_SCHEMA,
}


def _validated(sales, customers, products, dates):
    return (tables.require_columns(sales, tables.SALES_SCHEMA, "sales"),
            tables.require_columns(customers, tables.CUSTOMERS_SCHEMA, "customers"),
            tables.require_columns(products, tables.PRODUCTS_SCHEMA, "products"),
            tables.require_columns(dates, tables.DATES_SCHEMA, "dates"))


def full_load(spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame,
              dates: DataFrame, database: str = wh.DEFAULT_DATABASE, table: str = STAR_TABLE,
              scale_gb: int = 1, schema_name: str = "star") -> wh.LoadReport:
    """Replace the star table's contents with the inner-joined sales.

    A load that fails, at validation or midway, leaves the table as it was;
    partitions absent from the new data disappear with the others.  If the
    table has gained an ``update_ts`` column it is kept and filled with 0.
    """
    clock = wh.Stopwatch()
    sales, customers, products, dates = _validated(sales, customers, products, dates)
    wide = wide_for_write(sales, customers, products, dates, "inner", ["year"])
    return _replace_star(spark, wide, clock, database, table, scale_gb, schema_name)


def wide_for_write(sales: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame, how: str,
                   parts: list[str], keep: tuple[str, ...] = (), distinct: bool = False) -> DataFrame:
    """Denormalised sales and the columns ``keep``, dealt out to the table partitions ``parts`` and sorted."""
    return wh.sort_for_write(denormalize_dealt(sales, customers, products, dates, how, parts, keep, distinct=distinct), parts)


def _replace_star(spark: SparkSession, wide: DataFrame, clock: wh.Stopwatch, database: str, table: str,
                  scale_gb: int, schema_name: str) -> wh.LoadReport:
    wh.ensure_database(spark, database)
    name = wh.qualified(database, table)
    wh.create_wide_table(spark, name, ["year"])
    target_cols = spark.table(name).columns
    if "update_ts" in target_cols:
        wide = wide.withColumn("update_ts", F.lit(0.0))
    rows = wh.replace_rows(spark, name, wide.select(*target_cols), "year")
    return wh.LoadReport("full", name, rows, clock.seconds(), scale_gb, schema_name)


def load_from_csv(spark: SparkSession, folder: str, database: str = wh.DEFAULT_DATABASE,
                  table: str = "star_sales_from_csv", scale_gb: int = 1) -> wh.LoadReport:
    """Full load from CSV deliveries ``sales``, ``customers``, ``products`` and ``dates`` in ``folder``.

    Customers arrive as (customer_id, full_name, city), products as (product_id,
    category); their columns are prefixed to the warehouse's names.  A missing
    file, another header or a value that doesn't convert fails the load and leaves
    the table as it was.
    """
    clock = wh.Stopwatch()
    sales, customers, products, dates = (read_csv(spark, f"{folder}/{name}", schema) for name, schema in CSV_DELIVERY.items())
    customers = prefixed(customers, "customer_").withColumnsRenamed(
        {"customer_customer_id": "customer_id", "customer_full_name": "customer_name"})
    products = prefixed(products, "product_").withColumnRenamed("product_product_id", "product_id")
    wide = wide_for_write(sales, customers, products, dates, "inner", ["year"])
    return _replace_star(spark, wide, clock, database, table, scale_gb, "star")


def rebuild_by_month(spark: SparkSession, sales: DataFrame, customers: DataFrame,
                     products: DataFrame, dates: DataFrame, database: str = wh.DEFAULT_DATABASE,
                     table: str = MONTH_TABLE, scale_gb: int = 1,
                     schema_name: str = "star") -> wh.LoadReport:
    """Drop and recreate the (year, month)-partitioned wide table, keeping every sale.

    The new table is written under another name and takes over the old one's only when
    it is complete, so a failed build leaves the old table, and whatever files it left
    behind don't stop the next one.
    """
    clock = wh.Stopwatch()
    sales, customers, products, dates = _validated(sales, customers, products, dates)
    wh.ensure_database(spark, database)
    name = wh.qualified(database, table)
    wide = wide_for_write(sales, customers, products, dates, "left", ["year", "month"])
    rows = wh.replace_table(spark, name, wide, ["year", "month"])
    return wh.LoadReport("full", name, rows, clock.seconds(), scale_gb, schema_name)


def append_wide(spark: SparkSession, name: str, sales: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> int:
    """Append sales as they are, left-joined, to a stored wide table of the same columns; returns the rows written."""
    wide = wide_for_write(sales, customers, products, dates, "left", wh.partition_columns(spark, name))
    return wh.write_observed(wide.select(*spark.table(name).columns), lambda df: df.write.insertInto(name))


def append_rows(spark: SparkSession, name: str, wide_rows: DataFrame, update_ts) -> int:
    """Append wide rows stamped with ``update_ts`` (a value or a column), in few sorted files per partition."""
    wh.add_update_ts(spark, name)
    stamp = update_ts if not isinstance(update_ts, (int, float)) else F.lit(float(update_ts))
    target_cols = spark.table(name).columns
    batch = wide_rows.withColumn("update_ts", stamp.cast("double"))
    for c in target_cols:
        if c not in batch.columns:
            batch = batch.withColumn(c, F.lit(None).cast(spark.table(name).schema[c].dataType))
    clustered = wh.cluster_for_write(batch.select(*target_cols), wh.partition_columns(spark, name))
    return wh.write_observed(clustered, lambda df: df.write.insertInto(name))


def append_sample(spark: SparkSession, identified_sales: DataFrame, customers: DataFrame,
                  products: DataFrame, dates: DataFrame, name: str, fraction: float = 0.1,
                  seed: int = 42, batch_ts: float | None = None) -> wh.LoadReport:
    """Append a seeded, exact-size sample of sales, inner-joined and stamped.

    ``identified_sales`` carries ``_identity`` so that the sample
    is fixed by the seed alone.  Sampled sales already in the table then
    occur twice.
    """
    clock = wh.Stopwatch()
    batch_ts = time.time() if batch_ts is None else batch_ts
    n = identified_sales.count()
    picked = exact_sample(identified_sales, sample_size(n, fraction), seed, ["_identity"],
                          rows=n).select(*tables.SALE_COLUMNS)
    wide = denormalize(picked, customers, products, dates, how="inner")
    rows = append_rows(spark, name, wide, batch_ts)
    return wh.LoadReport("incremental", name, rows, clock.seconds())


def append_revisions(spark: SparkSession, revisions: DataFrame, customers: DataFrame,
                     products: DataFrame, dates: DataFrame, name: str) -> wh.LoadReport:
    """Append every revision (inner-joined) with its own ``update_ts``; all batches go in one write."""
    clock = wh.Stopwatch()
    wide = _denormalize_keep(revisions.where("batch_no is not null"), customers, products, dates, "inner")
    rows = append_rows(spark, name, wide, F.col("update_ts"))
    return wh.LoadReport("incremental", name, rows, clock.seconds())


def _denormalize_keep(rows: DataFrame, customers: DataFrame, products: DataFrame,
                      dates: DataFrame, how: str, keep: tuple[str, ...] = ("update_ts",)) -> DataFrame:
    """Denormalise sale-shaped rows, carrying extra columns such as ``update_ts``."""
    from wareflow.operators.joins import join_dimension

    wide = join_dimension(rows.select(*tables.SALE_COLUMNS, *keep),
                          customers.select("customer_id", "customer_name", "customer_city"), "customer_id", how)
    wide = join_dimension(wide, products.select("product_id", "product_category"), "product_id", how)
    wide = join_dimension(wide, dates.select("date_id", "year", "month"), "date_id", how)
    return wide.select(*tables.WIDE_COLUMNS, *keep)


# ------------------------------------------------------------------ upsert

def latest_versions(sales: DataFrame, revisions: DataFrame) -> DataFrame:
    """The latest version of every sale among the original rows and the revisions.

    Original rows count as version ``update_ts = 0``; among equal
    ``update_ts`` the greater ``rev_id`` wins, and a revision beats an
    original row.  Copies of an original row are identical, so the one
    reduction per sale also collapses them.  Columns: the six sale
    columns, ``update_ts``, ``rev_id``.
    """
    base = (sales.select(*tables.SALE_COLUMNS)
            .withColumn("update_ts", F.lit(0.0)).withColumn("rev_id", F.lit(None).cast("long")))
    incoming = revisions.select(*tables.SALE_COLUMNS, "update_ts", "rev_id")
    return _latest(base.unionByName(incoming))


def _latest(versions: DataFrame) -> DataFrame:
    ranked = versions.withColumn("_rev", F.coalesce(F.col("rev_id"), F.lit(-1).cast("long")))
    # Most sales have one version, so they are gathered first instead of being sorted before and behind the shuffle.
    return latest_by(ranked.repartition("sale_id"), ["sale_id"], ["update_ts", "_rev"]).drop("_rev")


def create_current_table(spark: SparkSession, sales: DataFrame, customers: DataFrame,
                         products: DataFrame, dates: DataFrame, name: str) -> wh.LoadReport:
    """(Re)create the upsert target: one row per sale, left-joined, ``update_ts`` 0."""
    clock = wh.Stopwatch()
    wh.drop_table(spark, name)
    wh.create_wide_table(spark, name, ["year", "month"], "update_ts DOUBLE, rev_id BIGINT")
    base = (sales.select(*tables.SALE_COLUMNS)
            .withColumn("update_ts", F.lit(0.0)).withColumn("rev_id", F.lit(None).cast("long")))
    wide = wide_for_write(base, customers, products, dates, "left", ["year", "month"], ("update_ts", "rev_id"), distinct=True)
    cols = spark.table(name).columns
    rows = wh.write_observed(wide.select(*cols), lambda df: df.write.insertInto(name, overwrite=True))
    return wh.LoadReport("full", name, rows, clock.seconds())


def _partition_filter(parts: list[tuple]):
    cond = F.lit(False)
    for year, month in parts:
        y = F.col("year").isNull() if year is None else F.col("year") == year
        m = F.col("month").isNull() if month is None else F.col("month") == month
        cond = cond | (y & m)
    return cond


def merge_latest(spark: SparkSession, name: str, revisions: DataFrame, customers: DataFrame,
                 products: DataFrame, dates: DataFrame) -> wh.LoadReport:
    """Upsert revisions into the (year, month)-partitioned current table.

    Only partitions holding an old or a new version of a revised sale are
    rewritten (dynamic partition overwrite); partitions left without rows
    are dropped.  Only sales that may have a revision are shuffled, and an outer
    join with the revisions picks the later version of each; all others go from
    their old files straight into new ones.  So a partition may gain a file with
    every merge, which :func:`wareflow.plans.compaction.compact` puts together.
    Rerunning with the same revisions changes nothing, and after a stop it
    completes the merge.
    """
    clock = wh.Stopwatch()
    checkpoint_root(spark)
    parts = ["year", "month"]
    current = spark.table(name)
    cols = current.columns
    incoming = _latest(revisions.select(*tables.SALE_COLUMNS, "update_ts", "rev_id"))
    incoming = _denormalize_keep(incoming, customers, products, dates, "left", ("update_ts", "rev_id")).checkpoint()
    places = possible_matches(current.select("sale_id", *parts), ["sale_id"], incoming)
    old = places.join(incoming.select("sale_id"), "sale_id", "left_semi")
    affected = [tuple(r) for r in old.select(*parts).unionByName(incoming.select(*parts)).distinct().collect()]
    if not affected:
        return wh.LoadReport("upsert", name, 0, clock.seconds())

    def version(row: str):
        rest = [F.col(f"{row}.{c}") for c in cols if c not in ("update_ts", "rev_id")]
        return F.struct(F.col(f"{row}.update_ts"), F.coalesce(f"{row}.rev_id", F.lit(-1)), *rest)

    stored, unchanged = split_by_keys(current.where(_partition_filter(affected)), ["sale_id"], incoming)
    stored = stored.select("sale_id", F.struct(*cols).alias("stored"))
    revised = incoming.select("sale_id", F.struct(*cols).alias("revised"))
    later = F.col("stored").isNull() | (F.col("revised").isNotNull() & (version("revised") > version("stored")))
    merged = (stored.join(revised, "sale_id", "full")
              .select("sale_id", F.when(later, F.col("revised")).otherwise(F.col("stored")).alias("row")))
    # An interrupted merge can leave a moved sale in both its months; its latest version stays.
    latest_first = Window.partitionBy("sale_id").orderBy(F.desc("row.update_ts"), F.desc_nulls_last("row.rev_id"))
    merged = merged.withColumn("place", F.row_number().over(latest_first)).where("place = 1").select("row.*")
    rows = wh.rewrite_partitions(spark, name, wh.cluster_for_write(merged.select(*cols), parts).union(unchanged), parts, affected)
    return wh.LoadReport("upsert", name, rows, clock.seconds())


# ------------------------------------------------------------ jobs on a data folder

def _wide(spark: SparkSession, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return spark.table(name).select(*tables.WIDE_COLUMNS, *extra)


def run_denormalize_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its dimension attributes (nulls where a key has no match)."""
    return denormalize(*tables.warehouse_inputs(spark, data_dir), how="left")


def run_denormalize_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only sales whose customer, product and date all match."""
    return denormalize(*tables.warehouse_inputs(spark, data_dir), how="inner")


def partition_file_report(spark: SparkSession, name: str) -> DataFrame:
    """Files, rows and bytes per (year, month) partition of a stored wide table.

    Reads only file metadata columns, so it checks how clustered writes laid
    the table out without decoding any data column.
    """
    table = spark.table(name)
    per_file = (table.select("year", "month", table["_metadata.file_path"].alias("_file"),
                             table["_metadata.file_size"].alias("_size"))
                .groupBy("year", "month", "_file").agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size")))
    return (per_file.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("_rows").cast("long").alias("n_rows"),
                 F.sum("_size").cast("long").alias("n_bytes"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month")))


def run_partition_file_report(spark: SparkSession, data_dir: str,
                              database: str = wh.DEFAULT_DATABASE) -> DataFrame:
    """Rebuild the month-partitioned wide table, then report its file layout."""
    rebuild_by_month(spark, *tables.warehouse_inputs(spark, data_dir), database=database,
                     table="layout_report_sales")
    return partition_file_report(spark, wh.qualified(database, "layout_report_sales"))


def run_full_load_star(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE,
                       table: str = STAR_TABLE) -> DataFrame:
    """Full load of the star table from a data folder; returns the table read back."""
    log_load(spark, default_log(spark), full_load(spark, *tables.warehouse_inputs(spark, data_dir), database=database, table=table))
    return _wide(spark, wh.qualified(database, table))


def run_rebuild_by_month(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE,
                         table: str = MONTH_TABLE) -> DataFrame:
    """Rebuild the month-partitioned wide table; returns it read back."""
    report = rebuild_by_month(spark, *tables.warehouse_inputs(spark, data_dir), database=database, table=table)
    log_load(spark, default_log(spark), report)
    return _wide(spark, wh.qualified(database, table))


def run_add_update_column(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE,
                          table: str = "star_sales_evolving") -> DataFrame:
    """Full load, then add ``update_ts`` twice (the second time is a no-op)."""
    full_load(spark, *tables.warehouse_inputs(spark, data_dir), database=database, table=table)
    name = wh.qualified(database, table)
    wh.add_update_ts(spark, name)
    wh.add_update_ts(spark, name)
    return _wide(spark, name, ("update_ts",))


def run_incremental_append(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE,
                           table: str = "star_sales_incremental", fraction: float = 0.1,
                           seed: int = 42, batch_ts: float | None = None, log: str | None = None) -> DataFrame:
    """Full load, then append a seeded 10% sample stamped with one load time.

    Both loads are logged in ``log``, by default the warehouse's own load log.
    """
    log = log or default_log(spark)
    sales, customers, products, dates = tables.warehouse_inputs(spark, data_dir)
    log_load(spark, log, full_load(spark, sales, customers, products, dates, database=database, table=table))
    name = wh.qualified(database, table)
    identified = tables.read_with_identity(spark, data_dir, "sale_records")
    log_load(spark, log, append_sample(spark, identified, customers, products, dates, name, fraction, seed, batch_ts))
    return _wide(spark, name, ("update_ts",))


def run_load_log(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE, scale_gb: int = 1,
                 log: str | None = None) -> DataFrame:
    """The log after a full load, an append of all revisions and a rebuild by month.

    Without ``log`` a new one is started; with it, three rows are added to those it holds.
    """
    log = log or run_scratch(spark, "load-log")
    inputs = tables.warehouse_inputs(spark, data_dir)
    star = "star_sales_logged"
    log_load(spark, log, full_load(spark, *inputs, database=database, table=star, scale_gb=scale_gb), scale_gb)
    revisions = tables.read_input(spark, data_dir, "sale_revisions")
    log_load(spark, log, append_revisions(spark, revisions, *inputs[1:], wh.qualified(database, star)), scale_gb)
    log_load(spark, log, rebuild_by_month(spark, *inputs, database=database, table="sales_by_month_logged",
                                          scale_gb=scale_gb), scale_gb)
    return read_log(spark, log)


def run_revision_append(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE,
                        table: str = "star_sales_revisions") -> DataFrame:
    """Full load, then append every revision batch in order with its own ``update_ts``."""
    sales, customers, products, dates = tables.warehouse_inputs(spark, data_dir)
    log = default_log(spark)
    log_load(spark, log, full_load(spark, sales, customers, products, dates, database=database, table=table))
    name = wh.qualified(database, table)
    revisions = tables.read_input(spark, data_dir, "sale_revisions")
    log_load(spark, log, append_revisions(spark, revisions, customers, products, dates, name))
    return _wide(spark, name, ("update_ts",))


def run_incremental_upsert(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE,
                           table: str = CURRENT_TABLE) -> DataFrame:
    """Create the current-version table from the sales, then merge the revisions into it."""
    sales, customers, products, dates = tables.warehouse_inputs(spark, data_dir)
    wh.ensure_database(spark, database)
    name = wh.qualified(database, table)
    create_current_table(spark, sales, customers, products, dates, name)
    merge_latest(spark, name, tables.read_input(spark, data_dir, "sale_revisions"),
                 customers, products, dates)
    return _wide(spark, name, ("update_ts",))


def run_category_revenue_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category counting each sale once, in its latest version.

    Computed from the inputs directly: the latest version per sale is a
    hash aggregation, and only the product dimension is joined.
    """
    from wareflow.operators.joins import join_dimension

    latest = latest_versions(tables.sales(spark, data_dir),
                             tables.read_input(spark, data_dir, "sale_revisions"))
    joined = join_dimension(latest.select("product_id", "amount"), tables.products(spark, data_dir),
                            "product_id", "left")
    return joined.groupBy("product_category").agg(F.count(F.lit(1)).alias("n_sales"),
                                                  F.sum("amount").cast("decimal(22,2)").alias("revenue"))


LATEST_VERSIONS_SQL = """
WITH candidates AS (
  SELECT DISTINCT sale_id, customer_id, product_id, date_id, quantity, amount,
         0.0 AS update_ts, -1 AS rev FROM sale_records
  UNION ALL
  SELECT sale_id, customer_id, product_id, date_id, quantity, amount, update_ts, rev_id
  FROM sale_revisions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY update_ts DESC, rev DESC,
         customer_id DESC, product_id DESC, date_id DESC, quantity DESC, amount DESC) AS rn
  FROM candidates)
SELECT sale_id, customer_id, product_id, date_id, quantity, amount, update_ts FROM ranked WHERE rn = 1
"""

INCREMENTAL_UPSERT_SQL = f"""
SELECT v.sale_id, v.customer_id, c.customer_name, c.customer_city, v.product_id,
       p.product_category, v.date_id, d.year, d.month, v.quantity, v.amount, v.update_ts
FROM ({LATEST_VERSIONS_SQL}) v
LEFT JOIN customer_dim c ON v.customer_id = c.customer_id
LEFT JOIN product_dim p ON v.product_id = p.product_id
LEFT JOIN calendar_days d ON v.date_id = d.date_id
"""

CATEGORY_REVENUE_AFTER_UPSERT_SQL = f"""
SELECT product_category, count(*) AS n_sales, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM ({INCREMENTAL_UPSERT_SQL}) u GROUP BY product_category
"""

REBUILD_BY_MONTH_SQL = """
SELECT s.sale_id, s.customer_id, c.customer_name, c.customer_city, s.product_id,
       p.product_category, s.date_id, d.year, d.month, s.quantity, s.amount
FROM sale_records s
LEFT JOIN customer_dim c ON s.customer_id = c.customer_id
LEFT JOIN product_dim p ON s.product_id = p.product_id
LEFT JOIN calendar_days d ON s.date_id = d.date_id
"""

FULL_LOAD_STAR_SQL = """
SELECT s.sale_id, s.customer_id, c.customer_name, c.customer_city, s.product_id,
       p.product_category, s.date_id, d.year, d.month, s.quantity, s.amount
FROM sale_records s
JOIN customer_dim c ON s.customer_id = c.customer_id
JOIN product_dim p ON s.product_id = p.product_id
JOIN calendar_days d ON s.date_id = d.date_id
"""

ADD_UPDATE_COLUMN_SQL = f"SELECT *, 0.0 AS update_ts FROM ({FULL_LOAD_STAR_SQL}) f"

REVISION_APPEND_SQL = f"""
SELECT *, 0.0 AS update_ts FROM ({FULL_LOAD_STAR_SQL}) f
UNION ALL
SELECT r.sale_id, r.customer_id, c.customer_name, c.customer_city, r.product_id,
       p.product_category, r.date_id, d.year, d.month, r.quantity, r.amount, r.update_ts
FROM sale_revisions r
JOIN customer_dim c ON r.customer_id = c.customer_id
JOIN product_dim p ON r.product_id = p.product_id
JOIN calendar_days d ON r.date_id = d.date_id
"""
