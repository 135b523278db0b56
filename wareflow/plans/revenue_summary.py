"""A revenue summary kept up to date from revisions, without reading all sales again.

The summary has a row per month, category and city.  A batch of revisions takes each
changed sale's old version out of its group and puts the new one in: counts and sums
change by the difference, and only where the largest sale leaves a group is that group's
maximum looked up again, in the sales of its month.

Each step writes the changed sales and groups to a new folder and becomes valid with one
row in the list of steps, so an interrupted batch leaves no trace and can be applied again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.operators.dedupe import distinct_rows, latest_by
from wareflow.operators.joins import join_dimension
from wareflow.operators.key_filter import possible_matches
from wareflow.plans.loads import INCREMENTAL_UPSERT_SQL
from wareflow.session import run_scratch
from wareflow.sources import tables
from wareflow.sources.history import append_history, read_history

KEYS = ["year", "month", "product_category", "customer_city"]
TOTALS = ["n_sales", "n_amounts", "revenue", "max_amount"]
VERSION = ["update_ts", "rev_id"]
STEPS_SCHEMA = "step int, is_base boolean, part string"
# A sale that moves to another month leaves a row there that is not live.
SALES_SCHEMA = ("sale_id long, update_ts double, rev_id long, live boolean, product_category string, customer_city string, "
                "amount decimal(12,2), year int, month int")
GROUPS_SCHEMA = ("year int, month int, product_category string, customer_city string, n_sales long, n_amounts long, "
                 "revenue decimal(22,2), max_amount decimal(12,2), step int")


def _same(left: DataFrame, right: DataFrame, keys: list[str] = KEYS) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _parts(spark: SparkSession, root: str) -> list[str]:
    """What makes up the present state: the last base and all later batches."""
    steps = read_history(spark, f"{root}/steps", STEPS_SCHEMA).orderBy("step").collect()
    bases = [i for i, s in enumerate(steps) if s["is_base"]]
    return [s["part"] for s in steps[bases[-1]:]]


def _publish(spark: SparkSession, root: str, step: int, is_base: bool, part: str) -> None:
    append_history(spark.createDataFrame([(step, is_base, part)], STEPS_SCHEMA).coalesce(1), f"{root}/steps", STEPS_SCHEMA)


def _path(root: str, kind: str, part: str) -> str:
    return f"{root}/{kind}/part={part}"


def _stored(spark: SparkSession, root: str, kind: str, schema: str, parts: list[str]) -> DataFrame:
    """The rows that some steps wrote, and no others."""
    return spark.read.schema(schema).option("basePath", f"{root}/{kind}").parquet(*[_path(root, kind, p) for p in parts]).drop("part")


def _stored_sales(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    return _stored(spark, root, "sales", SALES_SCHEMA, parts)


def _stored_groups(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    return latest_by(_stored(spark, root, "groups", GROUPS_SCHEMA, parts), KEYS, ["step"])


def _with_attributes(rows: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    wide = join_dimension(rows, customers.select("customer_id", "customer_city"), "customer_id", "left")
    wide = join_dimension(wide, products.select("product_id", "product_category"), "product_id", "left")
    wide = join_dimension(wide, dates.select("date_id", "year", "month"), "date_id", "left")
    return wide.select("sale_id", *VERSION, F.lit(True).alias("live"), "product_category", "customer_city", "amount", "year", "month")


def _summed(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*KEYS).agg(F.count("*").alias("n_sales"), F.count("amount").alias("n_amounts"),
                                    F.sum("amount").cast("decimal(22,2)").alias("revenue"), F.max("amount").alias("max_amount"))


def _write(sales: DataFrame, path: str) -> None:
    sales.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(path)


def _next(spark: SparkSession, root: str) -> int:
    return (read_history(spark, f"{root}/steps", STEPS_SCHEMA).agg(F.max("step")).first()[0] or 0) + 1


def start_summary(spark: SparkSession, root: str, sales: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> None:
    """Begin a summary below ``root`` from delivered sales, copies counting once; they are older than any revision."""
    first = distinct_rows(sales.select(*tables.SALE_COLUMNS)).withColumns({"update_ts": F.lit(0.0), "rev_id": F.lit(-1).cast("long")})
    part, step = f"base-{uuid.uuid4().hex[:12]}", _next(spark, root)
    _write(_with_attributes(first, customers, products, dates), _path(root, "sales", part))
    _summed(_stored_sales(spark, root, [part])).withColumn("step", F.lit(step)).write.parquet(_path(root, "groups", part))
    _publish(spark, root, step, True, part)


def condense_summary(spark: SparkSession, root: str) -> None:
    """Turn all steps so far into one new base, so that later reads open few folders."""
    parts, part, step = _parts(spark, root), f"base-{uuid.uuid4().hex[:12]}", _next(spark, root)
    live = latest_by(_stored_sales(spark, root, parts), ["sale_id"], [*VERSION, "live"]).where("live")
    _write(live, _path(root, "sales", part))
    _stored_groups(spark, root, parts).where("n_sales > 0").withColumn("step", F.lit(step)).write.parquet(_path(root, "groups", part))
    _publish(spark, root, step, True, part)


def _changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sales whose incoming version is later than the stored one: structs ``new`` and ``old`` (null for a new sale)."""
    touched = possible_matches(stored, ["sale_id"], incoming)
    old = latest_by(touched, ["sale_id"], [*VERSION, "live"]).select("sale_id", F.struct(*incoming.columns).alias("old"))
    both = incoming.select("sale_id", F.struct(*incoming.columns).alias("new")).join(old, "sale_id", "left")
    version = {side: F.struct(*[F.col(f"{side}.{c}") for c in VERSION]) for side in ("new", "old")}
    return both.where(F.col("old").isNull() | (version["new"] > version["old"])).select("new", "old")


def _new_totals(changes: DataFrame, groups: DataFrame) -> DataFrame:
    """Totals of the groups that changes touch; ``lost_max`` where the largest sale has left."""
    moves = changes.select("new.*", F.lit(1).alias("sign")).union(changes.where("old is not null").select("old.*", F.lit(-1).alias("sign")))
    amount = F.col("amount")
    delta = moves.groupBy(*KEYS).agg(
        F.sum("sign").alias("sales"), F.sum(F.when(amount.isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
        F.sum(F.coalesce(amount, F.lit(0)) * F.col("sign")).alias("sum"),
        F.max(F.when(F.col("sign") > 0, amount)).alias("arrived"), F.max(F.when(F.col("sign") < 0, amount)).alias("left"))
    found = delta.join(groups, _same(delta, groups), "left")
    count = F.coalesce("n_amounts", F.lit(0)) + F.col("amounts")
    return found.select(*[delta[k] for k in KEYS], (F.coalesce("n_sales", F.lit(0)) + F.col("sales")).alias("n_sales"), count.alias("n_amounts"),
                        F.when(count > 0, F.coalesce("revenue", F.lit(0)) + F.col("sum")).cast("decimal(22,2)").alias("revenue"),
                        F.when(count > 0, F.greatest("max_amount", "arrived")).alias("max_amount"),
                        ((count > 0) & F.coalesce(F.col("left") >= F.col("max_amount"), F.lit(False))).alias("lost_max"))


def apply_revisions(spark: SparkSession, root: str, revisions: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> None:
    """Apply a batch of revisions; of a sale's versions the one with the greatest update_ts, then rev_id, counts.

    Applying a batch again changes nothing.  Batches must be applied one after the other.
    """
    parts, part, step = _parts(spark, root), f"batch-{uuid.uuid4().hex[:12]}", _next(spark, root)
    latest = latest_by(revisions.select(*tables.SALE_COLUMNS, *VERSION), ["sale_id"], VERSION)
    _with_attributes(latest, customers, products, dates).write.parquet(_path(root, "incoming", part))
    incoming = spark.read.parquet(_path(root, "incoming", part))
    _changes(_stored_sales(spark, root, parts), incoming).write.parquet(_path(root, "changes", part))
    changes = spark.read.parquet(_path(root, "changes", part))
    elsewhere = ~F.struct("new.year", "new.month").eqNullSafe(F.struct("old.year", "old.month"))
    gone = changes.where(F.col("old").isNotNull() & elsewhere).select("old.*", *[F.col(f"new.{c}").alias(f"_{c}") for c in VERSION])
    gone = gone.withColumns({"live": F.lit(False), **{c: F.col(f"_{c}") for c in VERSION}}).drop(*[f"_{c}" for c in VERSION])
    _write(changes.select("new.*").unionByName(gone), _path(root, "sales", part))
    _new_totals(changes, _stored_groups(spark, root, parts)).write.parquet(_path(root, "totals", part))
    totals = spark.read.parquet(_path(root, "totals", part))
    lost = totals.where("lost_max")
    months = lost.select("year", "month").distinct()
    sales = _stored_sales(spark, root, [*parts, part])
    # At most one row per month of the calendar.
    sales = sales.join(F.broadcast(months), _same(sales, months, ["year", "month"]), "left_semi")
    # A sale may have left its group, so all versions of the groups' sales are compared, and no others.
    possible_matches(sales, KEYS, lost).select("sale_id").write.parquet(_path(root, "members", part))
    versions = possible_matches(sales, ["sale_id"], spark.read.parquet(_path(root, "members", part)))
    live = latest_by(versions, ["year", "month", "sale_id"], VERSION).where("live")
    again = live.join(lost, _same(live, lost), "left_semi").groupBy(*KEYS).agg(F.max("amount").alias("found"))
    done = totals.join(again, _same(totals, again), "left")
    largest = F.when(F.col("lost_max"), F.col("found")).otherwise(F.col("max_amount"))
    done.select(*[totals[k] for k in KEYS], "n_sales", "n_amounts", "revenue", largest.alias("max_amount"),
                F.lit(step).alias("step")).write.parquet(_path(root, "groups", part))
    _publish(spark, root, step, False, part)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary after the last complete step; groups without sales have no row."""
    return _stored_groups(spark, root, _parts(spark, root)).where("n_sales > 0").select(*KEYS, *TOTALS)


def run_maintain_revenue_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Start from the delivered sales, apply every revision batch in order and return the summary."""
    root = root or run_scratch(spark, "revenue-summary")
    sales, *dimensions = tables.warehouse_inputs(spark, data_dir)
    start_summary(spark, root, sales, *dimensions)
    revisions = tables.read_input(spark, data_dir, "sale_revisions")
    for (batch,) in revisions.select("batch_no").distinct().orderBy("batch_no").collect():
        apply_revisions(spark, root, revisions.where(F.col("batch_no") == batch), *dimensions)
    return read_summary(spark, root)


REVENUE_SUMMARY_SQL = f"""
SELECT year, month, product_category, customer_city, count(*) AS n_sales, count(amount) AS n_amounts,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, max(amount) AS max_amount
FROM ({INCREMENTAL_UPSERT_SQL}) u GROUP BY year, month, product_category, customer_city
"""
