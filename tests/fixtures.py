"""Hand-sized warehouse tables with the edge cases the queries must handle.

Sale 6 names a customer that does not exist; 2022 follows a gap year; Riga's
mean is exactly the 500 threshold; (2023, Books) ties (2022, Books) on nothing
but (2023, Food) and (2019, Food) rank around a tie.  The names and amounts
are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from wareflow.sources import tables


def warehouse_frames(spark):
    customers = spark.createDataFrame(
        [(1, "Ann Lee", "Oslo"), (2, 'Bo "B", Jr.', "Riga"), (3, "Вера", "Oslo")],
        tables.CUSTOMERS_SCHEMA)
    products = spark.createDataFrame([(1, "Books"), (2, "Food")], tables.PRODUCTS_SCHEMA)
    dates = spark.createDataFrame(
        [(1, 2018, 1), (366, 2019, 1), (1462, 2022, 1), (1827, 2023, 1), (1858, 2023, 2)],
        tables.DATES_SCHEMA)
    sales = spark.createDataFrame(
        [(1, 1, 1, 1, 1, Decimal("100.00")),
         (2, 2, 2, 366, 2, Decimal("500.00")),
         (3, 3, 1, 1462, 3, Decimal("900.00")),
         (4, 1, 2, 1827, 4, Decimal("600.00")),
         (5, 2, 1, 1858, 5, Decimal("500.00")),
         (6, 9, 2, 1858, 9, Decimal("10.00"))],
        tables.SALES_SCHEMA)
    return sales, customers, products, dates


def write_warehouse_dir(spark, folder: str) -> str:
    """Store the hand-sized tables as a data folder of raw inputs."""
    import datetime

    from pyspark.sql import functions as F

    sales, customers, products, dates = warehouse_frames(spark)
    calendar = dates.select("date_id", F.date_add(F.lit(datetime.date(2018, 1, 1)),
                                                  (F.col("date_id") - 1).cast("int")).alias("day"),
                            "year", "month")
    for name, df in [("sale_records", sales), ("customer_dim", customers),
                     ("product_dim", products), ("calendar_days", calendar)]:
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
