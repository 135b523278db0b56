"""The revenue query suite over the wide sales table.

Each query exists in two forms:

* a function of any wide DataFrame (a stored table or a layout's view),
  used by benchmarks and layout checks;
* a ``run_*`` job over the raw inputs of a data folder that answers the
  same question about the left-joined wide table.  These join only the
  dimensions a query reads and aggregate before a large join where that
  shrinks the shuffle, so they never build the whole wide table.

Tiers follow the benchmark: simple (1-3), medium (4-6), complex (7-8).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.functions.numeric import money_literal, money_sum, zero_money
from wareflow.operators.joins import join_dimension
from wareflow.session import checkpoint_root
from wareflow.sources import tables


# ---------------------------------------------------------------- wide forms

def sales_count(wide: DataFrame) -> DataFrame:
    """Number of rows of the wide table."""
    return wide.agg(F.count(F.lit(1)).alias("n_sales"))


def year_revenue(wide: DataFrame, year: int = 2023) -> DataFrame:
    """Exact revenue of one year; 0.00 when nothing qualifies."""
    return (wide.where(F.col("year") == year)
            .agg(F.coalesce(money_sum("amount"), zero_money()).alias("revenue")))


def max_sale(wide: DataFrame) -> DataFrame:
    """Largest single amount; 0.00 when there is none."""
    return wide.agg(F.coalesce(F.max("amount"), F.lit(0).cast("decimal(12,2)"))
                    .cast("decimal(12,2)").alias("max_amount"))


def category_revenue(wide: DataFrame) -> DataFrame:
    """Revenue per product category, text compared as stored, null a group."""
    return wide.groupBy("product_category").agg(money_sum("amount").alias("revenue"))


def monthly_revenue(wide: DataFrame) -> DataFrame:
    """Revenue per (year, month) in date order, the null month last."""
    return (wide.groupBy("year", "month").agg(money_sum("amount").alias("revenue"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month")))


def _cities_over(per_city: DataFrame, threshold) -> DataFrame:
    """Cities whose exact mean (``total / n``) is strictly above ``threshold``."""
    return (per_city.where((F.col("n") > 0) & (F.col("total") > money_literal(threshold) * F.col("n")))
            .select("customer_city",
                    (F.col("total").cast("double") / F.col("n")).alias("avg_amount")))


def high_value_cities(wide: DataFrame, threshold=500) -> DataFrame:
    """Cities whose mean sale amount is strictly above ``threshold``."""
    per_city = wide.groupBy("customer_city").agg(money_sum("amount").alias("total"),
                                                 F.count("amount").alias("n"))
    return _cities_over(per_city, threshold)


def top_year_category(wide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (year, category) groups with the largest revenue."""
    return (wide.groupBy("year", "product_category")
            .agg(money_sum("amount").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("year"),
                     F.asc_nulls_last("product_category"))
            .limit(k))


def yoy_revenue(wide: DataFrame) -> DataFrame:
    """Revenue change from year Y-1 to Y, for years whose previous year occurs.

    The table is scanned once into yearly totals (one row per year).  A
    range frame of exactly one year back finds year Y-1 among them, so a
    gap year is absent rather than bridged, and a prior year whose total
    is null still counts as present.
    """
    totals = (wide.where(F.col("year").isNotNull())
              .groupBy("year").agg(money_sum("amount").alias("total")))
    prior_year = Window.partitionBy(F.lit(0)).orderBy("year").rangeBetween(-1, -1)
    with_prior = totals.select("year", "total",
                               F.count(F.lit(1)).over(prior_year).alias("_has_prior"),
                               F.max("total").over(prior_year).alias("prior_total"))
    return (with_prior.where(F.col("_has_prior") > 0)
            .select("year", F.col("year").alias("shifted_year"),
                    (F.col("total") - F.col("prior_total")).cast("decimal(23,2)").alias("revenue_delta")))


def top_customers_by_revenue(wide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest revenue, ties by customer id."""
    return (wide.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max("customer_name").alias("customer_name"),
                 F.count(F.lit(1)).alias("n_sales"),
                 money_sum("amount").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id"))
            .limit(k))


@dataclass(frozen=True)
class SuiteQuery:
    query_no: int
    name: str
    tier: str
    run: Callable[[DataFrame], DataFrame]


# The benchmark suite in execution order: number, name, tier, query.
QUERY_SUITE = [
    SuiteQuery(1, "sales_count", "simple", sales_count),
    SuiteQuery(2, "year_revenue", "simple", year_revenue),
    SuiteQuery(3, "max_sale", "simple", max_sale),
    SuiteQuery(4, "category_revenue", "medium", category_revenue),
    SuiteQuery(5, "monthly_revenue", "medium", monthly_revenue),
    SuiteQuery(6, "high_value_cities", "medium", high_value_cities),
    SuiteQuery(7, "top_year_category", "complex", top_year_category),
    SuiteQuery(8, "yoy_revenue", "complex", yoy_revenue),
]


def suite_result_counts(spark: SparkSession, wide: DataFrame) -> DataFrame:
    """Run every suite query on ``wide``; one row per query with its result size."""
    rows = [(q.query_no, q.name, q.tier, q.run(wide).count()) for q in QUERY_SUITE]
    return spark.createDataFrame(rows, "query_no int, name string, type string, n_result_rows bigint")


# ------------------------------------------------------------- raw-input jobs

def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.sales(spark, data_dir)


def run_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the left-joined wide table: dimensions are unique, so it is the sales count."""
    return sales_count(_sales(spark, data_dir))


def run_year_revenue(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Revenue of ``year``; only the calendar is joined, filtered to that year first."""
    days = tables.dates(spark, data_dir).where(F.col("year") == year)
    joined = join_dimension(_sales(spark, data_dir).select("date_id", "amount"), days, "date_id", "inner")
    return year_revenue(joined, year)


def run_max_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest amount: a left join keeps every amount, so no join is needed."""
    return max_sale(_sales(spark, data_dir))


def run_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = join_dimension(_sales(spark, data_dir).select("product_id", "amount"),
                          tables.products(spark, data_dir), "product_id", "left")
    return category_revenue(wide)


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = join_dimension(_sales(spark, data_dir).select("date_id", "amount"),
                          tables.dates(spark, data_dir), "date_id", "left")
    return monthly_revenue(wide)


def _per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales pre-aggregated per customer id (null id is one group).

    Aggregating before the customer join shrinks the join input from one
    row per sale to one per customer, and hot customers cannot skew it.
    """
    return (_sales(spark, data_dir).groupBy("customer_id")
            .agg(F.sum("amount").alias("total"), F.count("amount").alias("n"),
                 F.count(F.lit(1)).alias("n_rows")))


def run_high_value_cities(spark: SparkSession, data_dir: str, threshold=500) -> DataFrame:
    per_customer = _per_customer(spark, data_dir)
    joined = join_dimension(per_customer, tables.customers(spark, data_dir).select("customer_id", "customer_city"),
                            "customer_id", "left", fact_unique=True)
    per_city = joined.groupBy("customer_city").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return _cities_over(per_city, threshold)


def run_top_year_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    sales = _sales(spark, data_dir).select("product_id", "date_id", "amount")
    wide = join_dimension(sales, tables.dates(spark, data_dir), "date_id", "left")
    wide = join_dimension(wide, tables.products(spark, data_dir), "product_id", "left")
    return top_year_category(wide, k)


def run_yoy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = join_dimension(_sales(spark, data_dir).select("date_id", "amount"),
                          tables.dates(spark, data_dir), "date_id", "left")
    return yoy_revenue(wide)


def run_top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top customers; the name is looked up for the ``k`` winners only."""
    per_customer = (_sales(spark, data_dir).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n_sales"),
                         money_sum("amount").alias("revenue")))
    checkpoint_root(spark)
    # Both joins below read the k stored winners, so the sales are aggregated once.
    top = per_customer.orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id")).limit(k).checkpoint()
    names = tables.customers(spark, data_dir).select("customer_id", "customer_name")
    # The k winners are broadcast into a scan of the customer dimension, so
    # the dimension is never shuffled to name k rows.
    found = names.join(F.broadcast(top.select("customer_id")), "customer_id", "inner")
    return (top.join(found, "customer_id", "left")
            .select("customer_id", "customer_name", "n_sales", "revenue")
            .orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id")))


# ------------------------------------------- expected results as DuckDB SQL
# Each statement reads the raw tables registered as views under their names.

WIDE_TABLE_SQL = """
SELECT s.sale_id, s.customer_id, c.customer_name, c.customer_city, s.product_id,
       p.product_category, s.date_id, d.year, d.month, s.quantity, s.amount
FROM sale_records s
LEFT JOIN customer_dim c ON s.customer_id = c.customer_id
LEFT JOIN product_dim p ON s.product_id = p.product_id
LEFT JOIN calendar_days d ON s.date_id = d.date_id
"""

SALES_COUNT_SQL = f"SELECT count(*) AS n_sales FROM ({WIDE_TABLE_SQL}) w"

YEAR_REVENUE_SQL = f"""
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue
FROM ({WIDE_TABLE_SQL}) w WHERE year = 2023
"""

MAX_SALE_SQL = f"""
SELECT CAST(coalesce(max(amount), 0) AS DECIMAL(12,2)) AS max_amount FROM ({WIDE_TABLE_SQL}) w
"""

CATEGORY_REVENUE_SQL = f"""
SELECT product_category, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM ({WIDE_TABLE_SQL}) w GROUP BY product_category
"""

MONTHLY_REVENUE_SQL = f"""
SELECT year, month, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM ({WIDE_TABLE_SQL}) w GROUP BY year, month ORDER BY year NULLS LAST, month NULLS LAST
"""

HIGH_VALUE_CITIES_SQL = f"""
SELECT customer_city, CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM ({WIDE_TABLE_SQL}) w GROUP BY customer_city
HAVING count(amount) > 0 AND sum(amount) > 500 * count(amount)
"""

TOP_YEAR_CATEGORY_SQL = f"""
SELECT year, product_category, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM ({WIDE_TABLE_SQL}) w GROUP BY year, product_category
ORDER BY revenue DESC NULLS LAST, year ASC NULLS LAST, product_category ASC NULLS LAST
LIMIT 10
"""

YOY_REVENUE_SQL = f"""
WITH t AS (SELECT year, sum(amount) AS total FROM ({WIDE_TABLE_SQL}) w
           WHERE year IS NOT NULL GROUP BY year)
SELECT a.year, b.year AS shifted_year, CAST(a.total - b.total AS DECIMAL(23,2)) AS revenue_delta
FROM t a JOIN (SELECT year + 1 AS year, total FROM t) b ON a.year = b.year
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT customer_id, max(customer_name) AS customer_name, count(*) AS n_sales,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM ({WIDE_TABLE_SQL}) w WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY revenue DESC NULLS LAST, customer_id ASC LIMIT 10
"""
