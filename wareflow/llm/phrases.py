"""Phrase mining with stripes: every prefix keys an associative counter of its next words.

Tasks count next words per prefix, and stripes of the same prefix are merged
element by element.  The merged stripes give all that the scores need: an entry is
a longer phrase's count, a stripe's sum is its prefix's count, and its largest entry
tells whether a longer phrase makes the prefix redundant.  Most phrases are rare, so
hashes are counted first, and only phrases whose parts may be frequent get an entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.llm.arrays import lower_ascii, mix, packed, powers, prefix_sums, span_hash, text_slices, unpacked, word_spans
from wareflow.llm.jaccard_join import column_blocks
from wareflow.operators.joins import join_dimension
from wareflow.session import run_scratch

LONGEST = 5
# Phrases of up to so many words are looked up in a filter before they are counted by text.
FILTERED = 3
# Each filter has 2**FILTER_BITS bits, however many phrases are frequent: a full one only costs traffic.
FILTER_BITS = 25
# Rows of counts that are broadcast at most.
SHARED_ROWS = 50_000
STRIPES = "part string, prefix string, next array<string>, count array<int>"
BETWEEN, BREAKS = b" \t", b".,;:!?\n\v\f\r"


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans ``[starts, ends)`` of UTF-8 ``data`` as strings."""
    sizes = ends - starts
    bounds = np.r_[0, np.cumsum(sizes)]
    at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[at])).cast(pa.string())


class _Words:
    """Words of a slice of texts, lower-cased and one space apart, so that a phrase is one span."""

    def __init__(self, rows: pa.RecordBatch, raw: np.ndarray, offsets: np.ndarray):
        kind = np.full(256, ord("w"), np.uint8)
        kind[list(BETWEEN + BREAKS)] = ord(" ")
        starts, ends, bounds = word_spans(kind[raw], offsets)
        sizes = ends - starts
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        piece = np.r_[0, np.cumsum(np.isin(raw, list(BREAKS)))][starts] + self.row
        self.text = np.full(int(sizes.sum()) + len(sizes), ord(" "), np.uint8)
        inside = kind[raw] == ord("w")
        self.text[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = lower_ascii(raw)[inside]
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        # Words from each one to the end of its piece.
        self.left = np.searchsorted(piece, piece, side="right") - np.arange(len(piece))
        up, self.down = powers(len(self.text))
        self.sums = prefix_sums(self.text, up)

        names = rows.column("part").dictionary_encode()
        self.names, self.name = names.dictionary, names.indices.to_numpy()[self.row]
        marks = [int.from_bytes(sha256(name.encode()).digest()[:8], "big") for name in self.names.to_pylist()]
        self.mark = np.array(marks, np.uint64)[self.name]

    def keys(self, first: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words at ``first``, different in every part."""
        return mix(span_hash(self.sums, self.down, self.starts[first], self.ends[first + size - 1]) ^ self.mark[first])

    def likely(self, filters: list[np.ndarray], size: int) -> np.ndarray:
        """Where a phrase of ``size`` words begins that the filters don't rule out."""
        first = np.flatnonzero(self.left >= size)
        part = min(size, len(filters))
        for start in range(size - part + 1):
            slot = self.keys(first + start, part) >> np.uint64(64 - FILTER_BITS)
            first = first[(filters[part - 1][slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1]
        return first


def _hash_counts(size: int, block_bits: int, shared):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases of ``size`` words with likely parts: 32 bits of their hash and their count, by its first bits."""
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                words = _Words(rows, raw, offsets)
                able = np.zeros(len(words.left) + 1, bool)
                able[words.likely(shared.value, size - 1) if size > 1 else np.arange(len(words.left))] = True
                keys, counts = np.unique(words.keys(np.flatnonzero(able[:-1] & able[1:] & (words.left >= size))
                                                    if size > 1 else np.arange(len(words.left)), size), return_counts=True)
                if len(keys):
                    block = (keys >> np.uint64(64 - block_bits)).astype(np.int32)
                    heads = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
                    sizes = np.diff(np.r_[heads, len(keys)])
                    low = (keys >> np.uint64(32 - block_bits)).astype(np.uint32)
                    yield pa.RecordBatch.from_arrays([pa.array(block[heads]), packed(low, sizes), packed(counts.astype(np.int32), sizes)],
                                                     ["block", "low", "count"])
    return emit


def _frequent_bits(block_bits: int, least: int):
    def reduce(table: pa.Table) -> pa.Table:
        """Bits of the filter for all hashes of a block that occur ``least`` times."""
        low, counts = unpacked(table.column("low"), np.uint32), unpacked(table.column("count"), np.int32)
        order = np.argsort(low)
        low = low[order]
        heads = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        found = low[heads[np.add.reduceat(counts[order].astype(np.int64), heads) >= least]].astype(np.uint64)
        block = np.uint64(table.column("block")[0].as_py())
        slot = np.unique(((block << np.uint64(32)) | found) >> np.uint64(32 + block_bits - FILTER_BITS))
        word = slot >> np.uint64(6)
        heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(slot) else np.zeros(0, np.int64)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (slot & np.uint64(63)), heads) if len(slot) else slot
        return pa.table({"word": word[heads].astype(np.int64), "bits": bits.view(np.int64)})
    return reduce


def phrase_filters(texts: DataFrame, least: int) -> list[np.ndarray]:
    """Bit filters of the phrases of 1 to ``FILTERED`` words that may occur ``least`` times in their part.

    At most 2**(FILTER_BITS - 6) rows of bits reach the driver for each.  A filter passes
    every frequent phrase, and rare ones whose hash it can't tell from those.
    """
    block_bits = int(column_blocks(texts) - 1).bit_length()
    filters = []
    for size in range(1, FILTERED + 1):
        shared = texts.sparkSession.sparkContext.broadcast(filters)
        counted = texts.mapInArrow(_hash_counts(size, block_bits, shared), "block int, low binary, count binary")
        found = counted.groupBy("block").applyInArrow(_frequent_bits(block_bits, least), "word long, bits long")
        found = found.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        bits[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
        filters = [*filters, bits]
    return filters


def _stripes(shared):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Next words of every likely prefix; an empty one where the longer phrase is unlikely or the piece ends."""
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                words = _Words(rows, raw, offsets)
                prefixes = np.arange(len(words.left))
                for size in range(LONGEST):
                    longer = words.likely(shared.value, size + 1)
                    if len(prefixes):
                        yield _stripe_rows(words, prefixes, size, np.isin(prefixes, longer, assume_unique=True))
                    prefixes = longer
    return emit


def _stripe_rows(words: _Words, first: np.ndarray, size: int, more: np.ndarray) -> pa.RecordBatch:
    prefix = words.keys(first, size) if size else words.mark[first]
    follow = np.zeros(len(first), np.uint64)
    follow[more] = words.keys(first[more] + size, 1) | np.uint64(1)
    order = np.lexsort((follow, prefix))
    prefix, follow, first, more = (x[order] for x in (prefix, follow, first, more))
    fresh = np.r_[True, prefix[1:] != prefix[:-1]]
    entry = np.flatnonzero(fresh | np.r_[True, follow[1:] != follow[:-1]])
    heads = np.flatnonzero(fresh)
    bounds = pa.array(np.searchsorted(entry, np.r_[heads, len(first)]).astype(np.int32))
    count = pa.array(np.diff(np.r_[entry, len(first)]).astype(np.int32))
    at = np.minimum(first[entry] + size, len(words.starts) - 1)
    nexts = _strings(words.text, words.starts[at], np.where(more[entry], words.ends[at], words.starts[at]))
    begin = words.starts[first[heads]]
    texts = _strings(words.text, begin, words.ends[first[heads] + size - 1] if size else begin)
    return pa.RecordBatch.from_arrays([words.names.take(pa.array(words.name[first[heads]])), texts,
                                       pa.ListArray.from_arrays(bounds, nexts), pa.ListArray.from_arrays(bounds, count)],
                                      ["part", "prefix", "next", "count"])


def merged_stripes(texts: DataFrame, least: int) -> DataFrame:
    """Counts of the words that follow each prefix of up to ``LONGEST`` - 1 words in ``texts`` (part, text).

    Returns part, prefix, next and count; next words that occur fewer than ``least`` times
    after their prefix, and occurrences without one, add up under null.  The empty prefix
    has all words.  Prefixes that occur fewer than ``least`` times may be missing.
    """
    shared = texts.sparkSession.sparkContext.broadcast(phrase_filters(texts, least))
    entries = texts.mapInArrow(_stripes(shared), STRIPES)
    entries = entries.select("part", "prefix", F.explode(F.arrays_zip("next", "count")).alias("entry"))
    entries = entries.groupBy("part", "prefix", F.col("entry.next").alias("next")).agg(F.sum("entry.count").alias("count"))
    frequent = F.when((F.col("count") >= least) & (F.col("next") != ""), F.col("next"))
    return entries.groupBy("part", "prefix", frequent.alias("next")).agg(F.sum("count").alias("count"))


def _key(phrase: Column) -> Column:
    """Part and phrase as one key; a phrase has no line break."""
    return F.concat("part", F.lit("\n"), phrase)


def _cut_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with the lowest score of all ways to cut them in two, and both parts' counts."""
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    cuts = cuts.withColumn("first", _key(F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ")))
    cuts = cuts.withColumn("rest", _key(F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ")))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = join_dimension(cuts, counts.select(F.col("key").alias(side), F.col("count").alias(name)), side, "inner", SHARED_ROWS)
    exact = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.select("part", "phrase", "a", "n", "l", "r", "cut", (F.lit(1000) * exact["a"] * exact["n"]).alias("top"),
                       (exact["l"] * exact["r"]).alias("bottom"))
    best = F.min(F.struct(F.expr("top div bottom").alias("score"), "cut", "l", "r")).alias("best")
    return cuts.groupBy("part", "phrase", "a", "n").agg(best).select("part", "phrase", "a", "n", "best.l", "best.r", "best.score")


def mine_phrases(docs: DataFrame, part: str = "lang", text: str = "text", least: int = 100, top: int | None = 2000) -> DataFrame:
    """Collocations of 2 to ``LONGEST`` words, for each value of ``part`` (null: ``und``) by itself.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line breaks, pieces
    into words at spaces and tabs.  A phrase counts from ``least`` occurrences (a), all of
    them, overlapping ones too.  Its score compares them with the occurrences l and r of its
    two parts among n words, 1000 * a * n / (l * r) rounded down, for the cut where that is
    lowest.  Phrases that only occur inside one longer phrase are left out.  Returns the
    ``top`` phrases by score (all if None): part, rank, phrase, a, l, r, n, score; ties
    go to the more frequent, then to the first by its bytes.  Null and empty texts have no words.
    """
    spark, path = docs.sparkSession, run_scratch(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(part), F.lit("und")).alias("part"), F.col(text).alias("text"))
    merged_stripes(texts, least).write.parquet(path)
    stripes = spark.read.parquet(path)
    counts = stripes.groupBy("part", "prefix").agg(F.sum("count").alias("count"))
    totals = counts.where("prefix = ''").select("part", F.col("count").alias("n"))
    counts = counts.where("prefix != ''").select(_key(F.col("prefix")).alias("key"), "count")
    phrases = stripes.where("prefix != '' and next is not null")
    phrases = phrases.select("part", "prefix", F.concat_ws(" ", "prefix", "next").alias("phrase"), "count")
    tail = F.expr("substr(phrase, instr(phrase, ' ') + 1)")
    inside = F.explode(F.array("prefix", tail)).alias("phrase")
    longest = phrases.select("part", "count", inside).groupBy("part", "phrase").agg(F.max("count").alias("longer"))
    left = phrases.select("part", "phrase", F.col("count").alias("a")).join(longest, ["part", "phrase"], "left")
    left = left.where("longer is null or longer < a").drop("longer")
    scored = _cut_scores(join_dimension(left, totals, "part", "inner"), counts)
    order = Window.partitionBy("part").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.select(F.col("part").alias(part), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in ``documents``."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
