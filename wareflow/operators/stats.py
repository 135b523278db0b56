"""Grouped statistics that scale with the data: exact quantiles, summaries, fits.

Exact quantiles need order statistics.  Spark's exact ``percentile``
aggregate keeps every distinct value of a group in one task, which does
not hold when one group has billions of rows.  :func:`exact_quantiles`
instead counts equal values first, so a very frequent one is a single row,
sorts the distinct values into blocks (a big group spans many), and looks only
into the blocks that hold a needed rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.session import checkpoint_root


def value_blocks(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each distinct non-null value of a group once: ``group``, ``value``, ``n`` and ``block``.

    ``group`` is a struct of ``keys`` (null keys form groups too), ``n`` the number
    of rows with the value.  Values of later blocks are larger.  The rows are
    checkpointed: block sizes and values must come from the same evaluation.
    """
    checkpoint_root(df.sparkSession)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(F.struct(*keys).alias("group"), F.col(value).alias("value"))
               .agg(F.count(F.lit(1)).alias("n")))
    return (counted.repartitionByRange(partitions, "group", "value")
            .withColumn("block", F.spark_partition_id()).checkpoint())


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Per group, each quantile by linear interpolation between closest ranks.

    For ``n`` values the q-quantile sits at 0-based position
    ``(n - 1) * q``; it interpolates the values at the floor and ceiling
    of that position (1, 2, 3, 4 give 1.75, 2.5, 3.25 for the quartiles).
    Null values are ignored.  Output: ``keys`` and one column ``q<prob>``
    per probability.
    """
    values = value_blocks(df, keys, value)
    group = Window.partitionBy("group")
    before = group.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (values.groupBy("group", "block").agg(F.sum("n").alias("size"))
              .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .withColumn("total", F.sum("size").over(group)))
    sides = []
    for number, q in enumerate(probs):
        at = (F.col("total") - 1) * F.lit(q)
        for side, rank in (("low", F.floor(at)), ("high", F.ceil(at))):
            sides.append(F.struct(F.lit(number).alias("number"), F.lit(side).alias("side"),
                                  (rank.cast("long") - F.col("start")).alias("rank"),
                                  (at - F.floor(at)).alias("fraction")))
    inside = F.filter(F.array(*sides), lambda s: (s["rank"] >= 0) & (s["rank"] < F.col("size")))
    asked = blocks.select("group", "block", inside.alias("asked")).where(F.size("asked") > 0)
    running = Window.partitionBy("group", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.join(asked, ["group", "block"]).withColumn("end", F.sum("n").over(running))
    here = F.filter("asked", lambda s: (s["rank"] >= F.col("end") - F.col("n")) & (s["rank"] < F.col("end")))
    found = ranked.select("group", F.col("value").cast("double").alias("value"), F.explode(here).alias("at"))

    def picked(number: int, side: str, column: str):
        return F.max(F.when((F.col("at.number") == number) & (F.col("at.side") == side), F.col(column)))

    results = []
    for number, q in enumerate(probs):
        low, high = picked(number, "low", "value"), picked(number, "high", "value")
        results.append((low + picked(number, "low", "at.fraction") * (high - low)).alias(f"q{q}"))
    return found.groupBy("group").agg(*results).select("group.*", *[f"`q{q}`" for q in probs])


def describe(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """pandas-style summary per group: count, mean, std, min, quartiles, max.

    ``std`` is the sample standard deviation (null for a single value).
    """
    base = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"), F.min(value).alias("min"), F.max(value).alias("max"))
    quartiles = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75]).select(
        F.struct(*keys).alias("_group"), F.col("`q0.25`").alias("p25"), F.col("`q0.5`").alias("p50"),
        F.col("`q0.75`").alias("p75"))
    # Structs of null keys are equal, null keys are not.
    return (base.withColumn("_group", F.struct(*keys)).join(quartiles, "_group")
            .select(*keys, "count", "mean", F.when(F.col("count") > 1, F.col("std")).alias("std"),
                    "min", "p25", "p50", "p75", "max"))


def linear_fit(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` per group.

    Uses one pass of moment aggregates.  With fewer than two distinct
    ``x`` values the fit is undefined and all three outputs are null.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_distinct(x).alias("_nx"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    ok = F.col("_nx") >= 2
    slope = F.col("_cxy") / F.col("_vx")
    return agg.select(
        *keys, "n_runs",
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok, slope).alias("slope"),
        F.when(ok & (F.col("_vy") > 0),
               F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"))
