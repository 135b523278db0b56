"""A bit filter over keys: which rows can have a partner is known before anything is shuffled.

A join of a large table with few keys would otherwise shuffle all of its rows.  The
filter has a bit for each hash value, so every row with a partner passes, and a few
percent of the others do as well; an exact join behind it settles those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits for every key, and the most in all (2**28, 32 MB): beyond that more rows pass, none is lost.
BITS_PER_KEY, MOST_BITS = 32, 28
SEGMENT_WORDS = 64


def _segments(keys: DataFrame, columns: list[str], size: int) -> DataFrame:
    """A filter of ``size`` bits as rows of ``SEGMENT_WORDS`` longs."""
    slots = keys.select(F.xxhash64(*columns).bitwiseAND(F.lit(size - 1)).alias("slot"))
    found = slots.select(F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bits"))
    # Words without a key count too: a word is found by its place in the segment.
    every = found.union(keys.sparkSession.range(size // 64).select("id", F.lit(0).cast("long")))
    words = every.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return words.groupBy(F.shiftright("word", 6).alias("_segment")).agg(ordered["bits"].alias("_words"))


def split_by_keys(rows: DataFrame, columns: list[str], keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have their ``columns`` in common with a row of ``keys``, and those that surely have not.

    Nulls equal nulls.  ``keys`` is read twice, so it should be stored; ``rows`` are not shuffled.
    """
    size = 1 << min(max((keys.count() * BITS_PER_KEY).bit_length(), 12), MOST_BITS)
    slot = F.xxhash64(*[rows[c] for c in columns]).bitwiseAND(F.lit(size - 1))
    marked = rows.withColumn("_slot", slot).withColumn("_segment", F.shiftright("_slot", 12))
    marked = marked.join(F.broadcast(_segments(keys, columns, size)), "_segment")
    passes = F.expr("shiftright(_words[cast(shiftright(_slot, 6) & 63 as int)], cast(_slot & 63 as int)) & 1 = 1")
    return marked.where(passes).select(*rows.columns), marked.where(~passes).select(*rows.columns)


def possible_matches(rows: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """The first part of :func:`split_by_keys`."""
    return split_by_keys(rows, columns, keys)[0]
