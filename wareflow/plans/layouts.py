"""Storage layouts of the sales warehouse and views that reassemble the wide table.

* ``star``: the wide table itself (see :mod:`wareflow.plans.loads`).
* ``snowflake``: a narrow fact table (the six sale columns, every row) and
  one table per dimension, joined back by a view.
* ``normalized``: as snowflake, but city and category texts live once in
  lookup tables and the dimensions hold their ids.

Every layout exposes a view with the 11 wide columns, so the query suite
and the benchmarks run unchanged on any of them.

Some customers (walk-in accounts) hold a large share of the sales.  Their sales are
stored with different values of ``customer_salt``, and their customer row stands
once for each value, so a view's customer join spreads them over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.operators.joins import hot_keys, join_dimension, repeat_dimension, spread_facts
from wareflow.plans import loads, suite
from wareflow.plans import warehouse as wh
from wareflow.sources import tables

LAYOUTS = ["star", "snowflake", "normalized"]
SALT = "customer_salt"


def _save(df: DataFrame, name: str, sort_by: list[str] | None = None) -> None:
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def _store_sales_and_customers(sales: DataFrame, customers: DataFrame, fact_name: str, customer_name: str) -> None:
    """The narrow fact table, clustered by date so date filters skip files, and its customers."""
    hot = hot_keys(sales, "customer_id")
    facts = spread_facts(sales.select(*tables.SALE_COLUMNS), "customer_id", hot, SALT, salt_from=["sale_id"])
    clustered = facts.select(*tables.SALE_COLUMNS, SALT).hint("rebalance", "date_id")
    _save(clustered, fact_name, ["date_id", "customer_id", "product_id"])
    _save(repeat_dimension(customers, "customer_id", hot, SALT), customer_name)


def _by_key(spark: SparkSession, table: str, *keys: str) -> str:
    """A stored dimension as a view joins it: grouped by its key, if that is unique.

    The grouping changes no row.  It shows the optimizer that the left join can't add
    any, so a query that reads none of the dimension's columns goes without the join.
    """
    stored = spark.table(table)
    if not stored.dropna(subset=list(keys)).groupBy(*keys).count().where("count > 1").isEmpty():
        return table
    rest = [f"any_value({c}) AS {c}" for c in stored.columns if c not in keys]
    return f"(SELECT {', '.join([*keys, *rest])} FROM {table} GROUP BY {', '.join(keys)})"


def store_snowflake(spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame,
                    dates: DataFrame, database: str = wh.DEFAULT_DATABASE,
                    prefix: str = "snowflake") -> str:
    """Write fact and dimension tables and the wide view; returns the view name."""
    wh.ensure_database(spark, database)
    q = _namer(database, prefix)
    _store_sales_and_customers(sales, customers.select("customer_id", "customer_name", "customer_city"),
                               q("fact_sales"), q("customers"))
    _save(products.select("product_id", "product_category"), q("products"))
    _save(dates.select("date_id", "year", "month"), q("dates"))
    view = q("sales")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT f.sale_id, f.customer_id, c.customer_name, c.customer_city, f.product_id,
               p.product_category, f.date_id, d.year, d.month, f.quantity, f.amount
        FROM {q('fact_sales')} f
        LEFT JOIN {_by_key(spark, q('customers'), 'customer_id', SALT)} c ON f.customer_id = c.customer_id AND f.{SALT} = c.{SALT}
        LEFT JOIN {_by_key(spark, q('products'), 'product_id')} p ON f.product_id = p.product_id
        LEFT JOIN {_by_key(spark, q('dates'), 'date_id')} d ON f.date_id = d.date_id""")
    return view


def _namer(database: str, prefix: str):
    def name(table: str) -> str:
        return wh.qualified(database, f"{prefix}_{table}")
    return name


def _lookup(spark: SparkSession, values: DataFrame, text: str, id_col: str, name: str) -> DataFrame:
    """Store each distinct non-null text once with an id; returns the stored table.

    Ids come from ``monotonically_increasing_id`` and are fixed by writing
    the table once; every later join reads the stored ids.
    """
    distinct = values.select(text).where(F.col(text).isNotNull()).distinct()
    _save(distinct.withColumn(id_col, F.monotonically_increasing_id()).select(id_col, text), name)
    return spark.table(name)


def store_normalized(spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame,
                     dates: DataFrame, database: str = wh.DEFAULT_DATABASE,
                     prefix: str = "normalized") -> str:
    """Write facts, id-coded dimensions, lookup tables and the wide view."""
    wh.ensure_database(spark, database)
    q = _namer(database, prefix)
    cities = _lookup(spark, customers, "customer_city", "city_id", q("cities"))
    categories = _lookup(spark, products, "product_category", "category_id", q("categories"))
    coded_customers = join_dimension(customers.select("customer_id", "customer_name", "customer_city"),
                                     cities, "customer_city", "left")
    _store_sales_and_customers(sales, coded_customers.select("customer_id", "customer_name", "city_id"),
                               q("fact_sales"), q("customers"))
    coded_products = join_dimension(products.select("product_id", "product_category"), categories,
                                    "product_category", "left")
    _save(coded_products.select("product_id", "category_id"), q("products"))
    _save(dates.select("date_id", "year", "month"), q("dates"))
    view = q("sales")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT f.sale_id, f.customer_id, c.customer_name, ci.customer_city, f.product_id,
               ca.product_category, f.date_id, d.year, d.month, f.quantity, f.amount
        FROM {q('fact_sales')} f
        LEFT JOIN {_by_key(spark, q('customers'), 'customer_id', SALT)} c ON f.customer_id = c.customer_id AND f.{SALT} = c.{SALT}
        LEFT JOIN {_by_key(spark, q('cities'), 'city_id')} ci ON c.city_id = ci.city_id
        LEFT JOIN {_by_key(spark, q('products'), 'product_id')} p ON f.product_id = p.product_id
        LEFT JOIN {_by_key(spark, q('categories'), 'category_id')} ca ON p.category_id = ca.category_id
        LEFT JOIN {_by_key(spark, q('dates'), 'date_id')} d ON f.date_id = d.date_id""")
    return view


def store_layout(spark: SparkSession, layout: str, sales: DataFrame, customers: DataFrame,
                 products: DataFrame, dates: DataFrame, database: str = wh.DEFAULT_DATABASE,
                 prefix: str | None = None) -> str:
    """Store the sales in ``layout``; returns the table or view with the wide columns."""
    if layout == "star":
        table = f"{prefix}_star" if prefix else loads.MONTH_TABLE
        loads.rebuild_by_month(spark, sales, customers, products, dates, database, table)
        return wh.qualified(database, table)
    if layout == "snowflake":
        return store_snowflake(spark, sales, customers, products, dates, database,
                               f"{prefix}_snowflake" if prefix else "snowflake")
    if layout == "normalized":
        return store_normalized(spark, sales, customers, products, dates, database,
                                f"{prefix}_normalized" if prefix else "normalized")
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def yearly_totals(wide: DataFrame) -> DataFrame:
    return wide.groupBy("year").agg(F.count(F.lit(1)).alias("n_sales"),
                                    F.sum("amount").cast("decimal(22,2)").alias("revenue"))


# ------------------------------------------------------------ jobs on a data folder

def run_store_snowflake(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE) -> DataFrame:
    return spark.table(store_snowflake(spark, *tables.warehouse_inputs(spark, data_dir), database))


def run_store_normalized(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE) -> DataFrame:
    return spark.table(store_normalized(spark, *tables.warehouse_inputs(spark, data_dir), database))


def run_layout_consistency(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE) -> DataFrame:
    """Yearly sale counts and revenue of every layout, stored from the same inputs."""
    inputs = tables.warehouse_inputs(spark, data_dir)
    parts = []
    for layout in LAYOUTS:
        name = store_layout(spark, layout, *inputs, database=database, prefix="consistency")
        parts.append(yearly_totals(spark.table(name)).select(F.lit(layout).alias("layout"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_query_suite_results(spark: SparkSession, data_dir: str, database: str = wh.DEFAULT_DATABASE) -> DataFrame:
    """Result sizes of the eight suite queries on the rebuilt wide table."""
    loads.rebuild_by_month(spark, *tables.warehouse_inputs(spark, data_dir), database=database,
                           table="suite_sales")
    return suite.suite_result_counts(spark, spark.table(wh.qualified(database, "suite_sales")))


def run_approx_distinct_customers_monthly(spark: SparkSession, data_dir: str,
                                          relative_error: float = 0.01) -> DataFrame:
    """Distinct buying customers per month from HyperLogLog++ sketches (bounded memory)."""
    sales = tables.sales(spark, data_dir).where(F.col("customer_id").isNotNull())
    dated = join_dimension(sales.select("customer_id", "date_id"), tables.dates(spark, data_dir),
                           "date_id", "inner")
    return dated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("customer_id", relative_error).alias("n_customers"))


def run_approx_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most sold products by rows.

    Products are a bounded key set, so per-product counts are exact: the
    partial aggregation keeps one counter per product in every task, and a
    best-selling product cannot skew a task.
    """
    counts = (tables.sales(spark, data_dir).where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.orderBy(F.desc("n_rows"), F.asc("product_id")).limit(k)


LAYOUT_CONSISTENCY_SQL = f"""
WITH w AS ({loads.REBUILD_BY_MONTH_SQL}),
y AS (SELECT year, count(*) AS n_sales, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM w GROUP BY year)
SELECT l.layout, y.* FROM (VALUES ('star'), ('snowflake'), ('normalized')) l(layout), y
"""

STORE_SNOWFLAKE_SQL = loads.REBUILD_BY_MONTH_SQL
STORE_NORMALIZED_SQL = loads.REBUILD_BY_MONTH_SQL

QUERY_SUITE_RESULTS_SQL = f"""
SELECT 1 AS query_no, 'sales_count' AS name, 'simple' AS type, CAST(1 AS BIGINT) AS n_result_rows
UNION ALL SELECT 2, 'year_revenue', 'simple', 1
UNION ALL SELECT 3, 'max_sale', 'simple', 1
UNION ALL SELECT 4, 'category_revenue', 'medium', (SELECT count(*) FROM ({suite.CATEGORY_REVENUE_SQL}) q)
UNION ALL SELECT 5, 'monthly_revenue', 'medium', (SELECT count(*) FROM ({suite.MONTHLY_REVENUE_SQL}) q)
UNION ALL SELECT 6, 'high_value_cities', 'medium', (SELECT count(*) FROM ({suite.HIGH_VALUE_CITIES_SQL}) q)
UNION ALL SELECT 7, 'top_year_category', 'complex', (SELECT count(*) FROM ({suite.TOP_YEAR_CATEGORY_SQL}) q)
UNION ALL SELECT 8, 'yoy_revenue', 'complex', (SELECT count(*) FROM ({suite.YOY_REVENUE_SQL}) q)
"""
