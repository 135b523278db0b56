"""Dimension joins that stay correct and balanced at any size.

A dimension is broadcast only after its row count has been checked against
a bound.  A dimension above the bound is joined with a shuffle; fact keys
that hold a large share of the rows (walk-in accounts, a best-selling
product) are salted so that no single task receives a hot key's rows, and
the few dimension rows of those keys are replicated once per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.sources.tables import SALE_COLUMNS, WIDE_COLUMNS

# Largest dimension broadcast to every task (rows).  The fixed product and
# calendar dimensions sit far below it; the customer dimension grows with
# the data and moves to the salted shuffle join beyond it.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Tasks that share the sales of one table partition where copies must meet.
SALE_GROUPS = 4


def checked_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame | None:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else None."""
    if max_rows <= 0:
        return None
    return F.broadcast(dim) if dim.count() <= max_rows else None


def hot_keys(fact: DataFrame, key: str, min_share: float = 0.001) -> list:
    """Keys holding about ``min_share`` of the fact rows or more.

    One pass with a frequent-items sketch, merged across tasks: neither the
    number of rows nor the number of keys matters, and at most ``1 / min_share``
    keys can qualify.  Which keys count as hot only steers the execution; the
    join result does not depend on it.
    """
    most = int(1 / min_share)
    found = (fact.select(F.col(key).alias("key")).where("key is not null")
             .agg(F.expr(f"approx_top_k(key, {most}, {10 * most})").alias("top"), F.count("*").alias("rows")).first())
    return [item["item"] for item in found["top"] or [] if item["count"] >= max(2, min_share * found["rows"])]


def _marked(df: DataFrame, key: str, keys: list) -> DataFrame:
    """``df`` with ``_hot`` set on the rows of ``keys`` (few, see :func:`hot_keys`)."""
    hot = df.sparkSession.createDataFrame([(k,) for k in keys], f"{key} {df.schema[key].dataType.simpleString()}")
    return df.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")


def spread_facts(fact: DataFrame, key: str, keys: list, salt: str, buckets: int = 32,
                 salt_from: list[str] | None = None) -> DataFrame:
    """Add the column ``salt``: rows of a hot key get one of ``buckets`` values.

    The value is a hash of the ``salt_from`` columns, so a retried task sends every
    row to the same place.  Null keys match nothing and are spread likewise; other
    keys have salt 0.
    """
    columns = salt_from or [c for c in fact.columns if c != key]
    spread = F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")
    return (_marked(fact, key, keys)
            .withColumn(salt, F.when(F.col("_hot") | F.col(key).isNull(), spread).otherwise(F.lit(0)))
            .drop("_hot"))


def repeat_dimension(dim: DataFrame, key: str, keys: list, salt: str, buckets: int = 32) -> DataFrame:
    """The dimension for facts of :func:`spread_facts`: rows of a hot key stand once per value of ``salt``."""
    every = F.sequence(F.lit(0), F.lit(buckets - 1))
    return (_marked(dim, key, keys)
            .withColumn(salt, F.explode(F.when(F.col("_hot"), every).otherwise(F.array(F.lit(0)))))
            .drop("_hot"))


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str,
                keys: list, salt_buckets: int = 32, salt_from: list[str] | None = None) -> DataFrame:
    """Shuffle join of ``fact`` and ``dim`` on ``key`` with the hot ``keys`` spread over ``salt_buckets`` tasks."""
    spread = spread_facts(fact, key, keys, "_salt", salt_buckets, salt_from)
    return spread.join(repeat_dimension(dim, key, keys, "_salt", salt_buckets), [key, "_salt"], how).drop("_salt")


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   salt_buckets: int = 32, hot_share: float = 0.001,
                   fact_unique: bool = False) -> DataFrame:
    """Join a fact table to a dimension that is unique on ``key``.

    Null fact keys never match.  Small dimensions are broadcast (no fact
    shuffle); large ones use :func:`salted_join`.  When the fact side is
    itself unique on ``key`` (for example, pre-aggregated per key) no key
    can be hot, and a plain shuffle join is used.
    """
    small = checked_broadcast(dim, max_broadcast_rows)
    if small is not None:
        return fact.join(small, key, how)
    if fact_unique:
        return fact.join(dim, key, how)
    salt_from = ["sale_id"] if "sale_id" in fact.columns else None
    return salted_join(fact, dim, key, how, hot_keys(fact, key, hot_share),
                       salt_buckets=salt_buckets, salt_from=salt_from)


def denormalize(sales: DataFrame, customers: DataFrame, products: DataFrame,
                dates: DataFrame, how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The wide sales table: each sale with its customer, product and date attributes.

    ``how="left"`` keeps every sale (unmatched or null keys give null
    attributes); ``how="inner"`` keeps only sales whose three keys all
    match.  Dimensions must be unique on their key, so a left join
    preserves the fact row count and every amount.

    The customer dimension grows with the data and is the one that may
    need a shuffle join, so it is joined first: the shuffle then carries
    only the sale columns, not attributes added by the other joins.
    """
    wide = join_dimension(sales, customers.select("customer_id", "customer_name", "customer_city"),
                          "customer_id", how, max_broadcast_rows)
    wide = join_dimension(wide, products.select("product_id", "product_category"), "product_id",
                          how, max_broadcast_rows)
    wide = join_dimension(wide, dates.select("date_id", "year", "month"), "date_id", how,
                          max_broadcast_rows)
    return wide.select(*WIDE_COLUMNS)


def denormalize_dealt(sales: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame, how: str,
                      parts: list[str], keep: tuple[str, ...] = (), max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                      distinct: bool = False) -> DataFrame:
    """The rows of :func:`denormalize`, and the columns ``keep``, dealt out to the table partitions ``parts`` for a write.

    Rows are shuffled while they hold only keys and numbers; the names of dimensions
    small enough to broadcast are attached behind the shuffle, which more than halves it.
    With ``distinct`` copies of a row collapse there too: they meet in one task, as they
    belong to the same table partition and the same of its ``SALE_GROUPS`` groups of sales.
    """
    rows, small = sales.select(*SALE_COLUMNS, *keep), {}
    for key, dim in [("customer_id", customers.select("customer_id", "customer_name", "customer_city")),
                     ("product_id", products.select("product_id", "product_category"))]:
        small[key] = checked_broadcast(dim, max_broadcast_rows)
        if small[key] is None:
            rows = join_dimension(rows, dim, key, how, 0)
    rows = join_dimension(rows, dates.select("date_id", "year", "month"), "date_id", how, max_broadcast_rows)
    if distinct:
        group = F.pmod(F.xxhash64("sale_id"), F.lit(SALE_GROUPS))
        rows = rows.withColumn("_group", group).repartition(*parts, "_group").dropDuplicates()
    else:
        rows = rows.hint("rebalance", *parts)
    for key, dim in small.items():
        rows = rows if dim is None else rows.join(dim, key, how)
    return rows.select(*WIDE_COLUMNS, *keep)


def join_on_keys(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                 how: str = "inner") -> DataFrame:
    """Join on differently named keys and keep only the fact's key column."""
    joined = join_dimension(fact, dim.withColumnRenamed(dim_key, fact_key), fact_key, how)
    return joined.select(*fact.columns, *[c for c in dim.columns if c != dim_key])


def prefixed(df: DataFrame, prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prefix every column name except the join keys in ``keep``."""
    return df.withColumnsRenamed({c: prefix + c for c in df.columns if c not in keep})
