"""Mix text sources to target weights by apportioning equal-token blocks.

Sources, and then the shards of each source, win blocks by highest quotients
(Sainte-Lague divisors 1, 3, 5, ...).  Within a shard, documents lie end to end
in a seeded random order; the shard's quota picks a seeded run of blocks from
that line, going round a second time where a source is over-sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Weigh sources by ``cycle``, repeating, in code point order with null last (one row per source)."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def capped_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt out by weight, at most ``most`` times a source's size.

    What a capped source can't take goes to the others by weight.  The sources
    that end up capped are the first ones in order of size per weight, so one
    pass over the (one row per source) table finds the final level.
    """
    whole = Window.partitionBy()
    order = whole.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(most)
    left = F.sum("source_size").over(whole) * F.lit(share) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(cap > left / weights * F.col("weight"), left / weights)
    leveled = sources.withColumn("cap", cap).withColumn("level", level)
    final = F.coalesce(F.max("level").over(whole) * F.col("weight"), F.col("cap"))
    return leveled.withColumn("target", F.least(F.col("cap"), final)).drop("cap", "level")


def apportion(parties: DataFrame, seats: Column, by: list[str], within: list[str]) -> DataFrame:
    """Deal ``seats`` to parties in proportion to ``votes`` by highest quotients votes / (2k - 1).

    ``by`` names the columns that identify a party, ``within`` those that share
    one pool of seats.  Only the few quotients around each party's exact share
    can decide the last seats, so two per party on average are ranked, whatever
    the number of seats.  Adds ``quota``.
    """
    pool = Window.partitionBy(*within)
    share = parties.withColumns({"_seats": seats, "_votes": F.sum("votes").over(pool), "_n": F.count("*").over(pool)})

    def rounded(total: Column) -> Column:
        exact = F.floor(F.col("votes") * total / F.col("_votes") + 0.5)
        return F.coalesce(F.greatest(exact, F.lit(0)), F.lit(0)).cast("long")

    sure = share.withColumn("_sure", F.greatest(rounded(F.col("_seats") - F.col("_n") / 2) - 1, F.lit(0)))
    sure = sure.withColumn("_open", F.col("_seats") - F.sum("_sure").over(pool))
    last = rounded(F.col("_seats") + F.col("_n") / 2) + 1
    offers = sure.select("*", F.explode(F.sequence(F.col("_sure"), last)).alias("_k"))
    best = pool.orderBy((F.col("votes") / (2 * F.col("_k") + 1)).desc(), *[F.col(c).asc_nulls_last() for c in by], "_k")
    won = offers.withColumn("_won", ((F.row_number().over(best) <= F.col("_open")) & (F.col("votes") > 0)).cast("long"))
    keep = [F.first(c).alias(c) for c in parties.columns if c not in by]
    return won.groupBy(*by).agg(*keep, (F.first("_sure") + F.sum("_won")).alias("quota"))


def mix_sources(sizes: DataFrame, targets: DataFrame, block_words: int = 50, shard_words: int = 500_000,
                seed: int = 7) -> DataFrame:
    """How many words the mix takes from each document.

    ``sizes`` has doc_id, source and size; ``targets`` one row per source with
    source_size and target (at most twice source_size).  Returns doc_id, source,
    size, source_size, target and ``taken`` (0 to 2 times size; repeats count).
    A null source is a source of its own; documents without words are taken 0
    times; the same seed gives the same mix however the rows are stored.
    """
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    known = targets.withColumn("_shards", shards).withColumnRenamed("source", "_source")
    placed = (sizes.join(known, sizes["source"].eqNullSafe(known["_source"])).drop("_source")
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_shards"))))

    per_shard = placed.groupBy("source", "shard").agg(F.sum("size").alias("votes"), F.first("target").alias("target"))
    sources = per_shard.groupBy("source").agg(F.first("target").alias("votes"))
    total = F.round(F.sum("votes").over(Window.partitionBy()) / block_words).cast("long")
    blocks = apportion(sources, total, ["source"], []).select(F.col("source").alias("_source"), F.col("quota").alias("_blocks"))
    quotas = apportion(per_shard.join(blocks, per_shard["source"].eqNullSafe(blocks["_source"])).drop("_source"),
                       F.col("_blocks"), ["source", "shard"], ["source"])
    quotas = quotas.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"),
                           F.col("votes").alias("_line"), "quota")

    n = F.greatest(F.ceil(F.col("_line") / block_words), F.lit(1)).cast("long")
    rounds = F.least(F.floor(F.col("quota") / n), F.lit(2))
    rest = F.when(rounds < 2, F.col("quota") % n).otherwise(F.lit(0))
    first = F.pmod(F.xxhash64(F.lit(seed + 1), "_source", "_shard"), n)
    quotas = quotas.select("_source", "_shard", rounds.alias("_rounds"), (first * block_words).alias("_from"),
                           ((first + rest) * block_words).alias("_to"), (n * block_words).alias("_end"))

    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 2), "doc_id"), "doc_id", "size")
    laid = placed.withColumn("_stop", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.col("_stop") - F.col("size")

    def overlap(a: Column, b: Column) -> Column:
        return F.greatest(F.least(F.col("_stop"), b) - F.greatest(start, a), F.lit(0))

    taken = (F.col("_rounds") * F.col("size") + overlap(F.col("_from"), F.col("_to"))
             + overlap(F.lit(0), F.col("_to") - F.col("_end")))
    joined = laid.join(quotas, laid["source"].eqNullSafe(quotas["_source"]) & (laid["shard"] == quotas["_shard"]))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Mix ``docs`` (doc_id, text, source) with the cyclic weights; see :func:`mix_sources`."""
    checkpoint_root(spark)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_sources(sizes, capped_targets(cyclic_weights(sources)))


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the target mix takes from every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_documents(spark, docs).select("doc_id", "size", "source_size", "target", "taken")
