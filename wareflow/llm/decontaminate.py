"""Benchmark decontamination with spaced seeds.

A mask such as ``1101011`` hashes the words at its ones and ignores the others,
so a passage is still found when some of its words were replaced.  Hashes of the
benchmark and of the corpus are joined; around every hit the passage and the
document are then compared word by word.  Items shorter than a mask are looked
for as a whole.  DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.session import checkpoint_root

MASKS = ("1101011", "1110101", "1011101")
SPAN = len(MASKS[0])
# Scripts written without spaces (Thai to Lao, Burmese, Khmer, Kana, Han): each of their characters counts as a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
BROADCAST_ROWS = 1_000_000


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` bound to a variable, so that lambdas inside ``use`` don't repeat its work."""
    return F.transform(F.array(value), use)[0]


def word_codes(text: Column) -> Column:
    """Hash of every word: lower-cased runs of letters and digits, or one character of a script without spaces."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    words = F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` if its counted ``rows`` stay below the bound; else leave the join to shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _seed_rows(coded: DataFrame, place: str, masks: Sequence[str]) -> DataFrame:
    """Instead of ``codes``, a row for every mask at every place where it fits: the ``place`` and its seed.

    Places become rows before they are hashed: the hashes are then compiled
    expressions over one row, where a lambda over an array would be interpreted.
    """
    least = min(map(len, masks))
    last = F.size("codes") - least
    places = coded.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias(place))
    hashes = []
    for mask in masks:
        seed = F.xxhash64(F.lit(int(mask, 2)), *[F.get("codes", F.col(place) + i) for i, kept in enumerate(mask) if kept == "1"])
        hashes.append(seed if len(mask) == least else F.when(F.col(place) + len(mask) <= F.size("codes"), seed))
    return places.select(*[c for c in coded.columns if c != "codes"], place, F.explode(F.array(*hashes)).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, enough: int = 40) -> DataFrame:
    """Benchmark items (item_id, text) found inside documents (doc_id, text).

    Returns doc_id, item_id, item_words, matched (words equal at the best
    alignment), start (the item's first word, counted in the document's words) and
    doc_words for every pair in which ``share`` of the item's words, or ``enough`` of
    them, stand in the same order and distance.  Replaced words are tolerated,
    inserted or dropped ones end the alignment.  Items of fewer than ``SPAN`` words
    must stand in the document as they are; start is then their first occurrence.
    Null and empty items and texts can't be found.  Repeated items each get their row.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select("item_id", word_codes(F.col("text")).alias("codes")).withColumn("item_words", F.size("codes")).checkpoint()
    wanted = _seed_rows(items.where(F.col("item_words") >= SPAN), "item_at", MASKS)
    # There are at most SPAN - 1 such lengths.
    lengths = [r[0] for r in items.where(F.col("item_words").between(1, SPAN - 1)).select("item_words").distinct().collect()]
    for length in lengths:
        wanted = wanted.union(_seed_rows(items.where(F.col("item_words") == length), "item_at", ["1" * length]))
    wanted = wanted.checkpoint()
    coded = docs.select("doc_id", word_codes(F.col("text")).alias("codes"))
    corpus = _seed_rows(coded, "doc_at", [*MASKS, *["1" * length for length in lengths]])
    start = F.col("doc_at") - F.col("item_at")
    hits = corpus.join(_small(wanted, wanted.count()), "seed").select("doc_id", "item_id", "item_words", start.alias("start"))
    # Long items are compared at each start; of a short one the first occurrence is enough.
    apart = F.when(F.col("item_words") >= SPAN, F.col("start")).alias("apart")
    hits = hits.groupBy("doc_id", "item_id", "item_words", apart).agg(F.min("start").alias("start"))
    words = items.select("item_id", "item_words", F.col("codes").alias("item"))
    places = hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "start", "item_words")).alias("places")).checkpoint()
    found = docs.select("doc_id", "text").join(_small(places, places.count()), "doc_id")
    # Only the stretch of the document that faces the item travels on, not its whole text.
    facing = computed_once(word_codes(F.col("text")), lambda codes: F.transform("places", lambda p: F.struct(
        p["item_id"].alias("item_id"), p["start"].alias("start"), F.size(codes).alias("doc_words"),
        F.slice(codes, F.greatest(p["start"], F.lit(0)) + 1, p["item_words"]).alias("words"))))
    spots = found.select("doc_id", F.explode(facing).alias("spot")).select("doc_id", "spot.*").join(words, "item_id")
    skip = F.greatest(-F.col("start"), F.lit(0))
    same = F.size(F.filter(F.sequence(skip, F.col("item_words") - 1), lambda i: F.get("item", i) == F.get("words", i - skip)))
    best = (spots.select("doc_id", "item_id", "item_words", "doc_words", F.struct(same.alias("matched"), "start").alias("match"))
            .groupBy("doc_id", "item_id", "item_words", "doc_words").agg(F.max("match").alias("match")))
    needed = F.when(F.col("item_words") < SPAN, F.col("item_words")).otherwise(F.least(F.col("item_words") * share, F.lit(enough)))
    return (best.select("doc_id", "item_id", "item_words", "match.matched", "match.start", "doc_words")
            .where(F.col("matched") >= needed))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Items of fewer than ``SPAN`` words are often common phrases; a document goes for
    one only if the item makes up half of its words or more.
    """
    telling = (F.col("item_words") >= SPAN) | (F.col("item_words") * 2 >= F.col("doc_words"))
    leaked = find_leaks(docs, benchmark).where(telling).select("doc_id").distinct().checkpoint()
    return docs.join(_small(leaked, leaked.count()), "doc_id", "left_anti").select(docs.columns)


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that stand in the documents."""
    read = spark.read.parquet
    return find_leaks(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/benchmark.parquet"))
