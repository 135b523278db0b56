"""Synthetic warehouse data: sales, customers, products and calendar days.

Every random value is a hash of ``(seed, tag, key)`` (see
:mod:`wareflow.functions.hashing`), so the same seed yields the same rows
on any cluster and any number of partitions, and each table is generated
in parallel from ``spark.range`` without a loop in the calling process.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.functions.hashing import uniform_bits, uniform_int
from wareflow.sources import tables

# Sales per size label: the data-set labels 1, 10 and 100 ("GB").
SALES_PER_LABEL = {1: 5_000_000, 10: 50_000_000, 100: 500_000_000}
PRODUCT_COUNT = 10_000
CALENDAR_START = datetime.date(2018, 1, 1)
CALENDAR_END = datetime.date(2025, 12, 31)
CATEGORIES = ["Electronics", "Clothing", "Food", "Books"]

# Syllables from which person and city names are composed.
NAME_ONSETS = ["Al", "Be", "Ca", "Da", "El", "Fi", "Ga", "Ha", "Io", "Ja", "Ka", "Lu",
               "Ma", "No", "Or", "Pe", "Ra", "Sa", "Te", "Ul", "Va", "Wi", "Ya", "Zo"]
NAME_CODAS = ["ra", "na", "len", "mir", "dan", "sa", "ko", "vin", "ta", "lia", "ron", "mo"]
CITY_ONSETS = ["Nor", "Sud", "Ost", "Wes", "Ber", "Kal", "Mar", "Lin", "Tor", "Val",
               "Riv", "Hal", "Gor", "Fen", "Ash", "Bel"]
CITY_SUFFIXES = ["ton", "burg", "ville", "ford", "stad", "holm", "port", "field", "mouth", "dale"]


def label_size(scale_gb: int) -> int:
    """Sales count of a size label; any other label is rejected."""
    if scale_gb not in SALES_PER_LABEL:
        raise ValueError(f"unknown size label {scale_gb!r}; expected one of {sorted(SALES_PER_LABEL)}")
    return SALES_PER_LABEL[scale_gb]


def customer_count(n_sales: int) -> int:
    return n_sales // 1000


def _choose(words: list[str], seed: int, tag: str, key: Column | str) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    index = F.pmod(uniform_bits(seed, tag, key), F.lit(len(words))) + 1
    return F.element_at(arr, index.cast("int"))


def _name(seed: int, tag: str, key: str) -> Column:
    return F.concat(_choose(NAME_ONSETS, seed, tag + ".a", key), _choose(NAME_CODAS, seed, tag + ".b", key))


def customers(spark: SparkSession, n_sales: int, seed: int = 7, partitions: int | None = None) -> DataFrame:
    """Customers ``1..n_sales // 1000`` with a person-like name and a city."""
    ids = spark.range(1, customer_count(n_sales) + 1, numPartitions=partitions).withColumnRenamed("id", "customer_id")
    city = F.concat(_choose(CITY_ONSETS, seed, "city.a", "customer_id"),
                    _choose(CITY_SUFFIXES, seed, "city.b", "customer_id"))
    return ids.select(F.col("customer_id").cast("long"),
                      F.concat_ws(" ", _name(seed, "given", "customer_id"),
                                  _name(seed, "family", "customer_id")).alias("customer_name"),
                      city.alias("customer_city"))


def products(spark: SparkSession, seed: int = 7, keys: DataFrame | None = None) -> DataFrame:
    """One product per key (default ``1..10000``) with a uniformly random category."""
    ids = keys.select(F.col("product_id").cast("long")) if keys is not None else \
        spark.range(1, PRODUCT_COUNT + 1).select(F.col("id").alias("product_id"))
    return ids.select("product_id", _choose(CATEGORIES, seed, "category", "product_id").alias("product_category"))


def calendar(spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
    """One row per day 2018-01-01..2025-12-31: ``date_id`` (1 = first day), year, month."""
    days = (CALENDAR_END - CALENDAR_START).days + 1
    ids = keys.select(F.col("date_id").cast("long")) if keys is not None else \
        spark.range(1, days + 1).select(F.col("id").alias("date_id"))
    day = F.date_add(F.lit(CALENDAR_START), (F.col("date_id") - 1).cast("int"))
    return ids.select("date_id", F.year(day).alias("year"), F.month(day).alias("month"))


def sales(spark: SparkSession, n_sales: int, seed: int = 7, partitions: int | None = None) -> DataFrame:
    """``n_sales`` sales with uniform keys (always valid), quantity 1..9, amount 10.00..1000.00."""
    # Below 1,000 sales there is no customer to draw; the sales then name customer 1.
    n_customers = max(1, customer_count(n_sales))
    days = (CALENDAR_END - CALENDAR_START).days + 1
    ids = spark.range(1, n_sales + 1, numPartitions=partitions).withColumnRenamed("id", "sale_id")
    cents = uniform_int(seed, "amount", 1_000, 100_000, "sale_id")
    return ids.select(
        F.col("sale_id").cast("long"),
        uniform_int(seed, "customer", 1, n_customers, "sale_id").alias("customer_id"),
        uniform_int(seed, "product", 1, PRODUCT_COUNT, "sale_id").alias("product_id"),
        uniform_int(seed, "date", 1, days, "sale_id").alias("date_id"),
        uniform_int(seed, "quantity", 1, 9, "sale_id").cast("int").alias("quantity"),
        (cents.cast("decimal(14,0)") / 100).cast(tables.MONEY).alias("amount"))


def dataset(spark: SparkSession, n_sales: int, seed: int = 7) -> dict[str, DataFrame]:
    """The four tables of a data set of ``n_sales`` sales."""
    return {"sales": sales(spark, n_sales, seed), "customers": customers(spark, n_sales, seed),
            "products": products(spark, seed), "dates": calendar(spark)}
