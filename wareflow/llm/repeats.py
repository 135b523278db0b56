"""Exact repeated-string removal with an anchored, enhanced suffix array.

Two equal strings of ``length`` bytes pick the same anchor, the ``GRAM`` bytes
with the smallest hash in them, so only suffixes that start at anchors need
sorting.  Anchors that occur once are dropped; the others are sorted with their
surroundings, a stack scan over the common-prefix lengths yields the tree of
common-prefix intervals, and inside each interval the texts to the left show how
far its members extend together and where they part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm.arrays import packed, powers, prefix_sums, span_hash, text_slices, unpacked
from wareflow.session import checkpoint_root

GRAM = 40
PLACE_BITS = np.uint64(30)
ANCHOR = np.dtype([("gram", "<u8"), ("around", "<u8"), ("id", "<i8"), ("at", "<i4"), ("left", "<i4"), ("right", "<i4")])
FOUND = "id long, at int, start int, stop int, repeat long, compare boolean"
SPANS = "id long, start int, stop int, repeat long"


def anchor_places(sums: np.ndarray, down: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Start of the leftmost smallest-hash gram of every ``length``-byte window inside one text."""
    total, reach = len(sums) - 1, length - GRAM + 1
    if total < length:
        return np.zeros(0, np.int64)
    begins = np.arange(total - GRAM + 1)
    hashes = span_hash(sums, down, begins, begins + GRAM)
    keys = (hashes >> PLACE_BITS << PLACE_BITS) | begins.astype(np.uint64)
    rows = -(-len(keys) // reach) + 1
    grid = np.full(rows * reach, np.iinfo(np.uint64).max, np.uint64)
    grid[:len(keys)] = keys
    grid = grid.reshape(rows, reach)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = total - length + 1
    least = np.minimum(behind[:windows], ahead[reach - 1:reach - 1 + windows])
    inside = np.zeros(total + 1, np.int32)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    least = least[np.cumsum(inside[:windows]) > 0]
    fresh = np.ones(len(least), bool)
    fresh[1:] = least[1:] != least[:-1]
    return np.unique((least[fresh] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64))


def _anchors(length: int, shards: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every anchor with a hash of all it could share a repeat with around it."""
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                up, down = powers(len(raw))
                sums = prefix_sums(raw, up)
                at = anchor_places(sums, down, offsets, length)
                if not len(at):
                    continue
                text = np.searchsorted(offsets, at, side="right") - 1
                start, stop = np.maximum(at - length + GRAM, offsets[text]), np.minimum(at + length, offsets[text + 1])
                found = np.empty(len(at), ANCHOR)
                found["gram"] = span_hash(sums, down, at, at + GRAM)
                found["left"], found["right"] = at - start, stop - at
                found["around"] = span_hash(sums, down, start, stop) + found["left"].astype(np.uint64)
                found["id"] = rows.column("id").to_numpy(zero_copy_only=False)[text]
                found["at"] = at - offsets[text]
                yield _sharded(found, shards)
    return emit


def _sharded(found: np.ndarray, shards: int) -> pa.RecordBatch:
    shard = (found["gram"] % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    keys, counts = np.unique(shard, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys), packed(found[order], counts)], ["shard", "entries"])


def _meet(table: pa.Table) -> pa.Table:
    """Settle anchors whose whole surroundings repeat; name one of each kind to compare with other kinds."""
    found = unpacked(table.column("entries"), ANCHOR)
    found = found[np.lexsort((found["at"], found["id"], found["around"], found["gram"]))]
    gram = np.r_[True, found["gram"][1:] != found["gram"][:-1]]
    kind = gram | np.r_[True, found["around"][1:] != found["around"][:-1]]
    in_kind = np.diff(np.r_[np.flatnonzero(kind), len(found)])
    kinds = np.add.reduceat(kind.astype(np.int64), np.flatnonzero(gram))
    copied = np.repeat(in_kind > 1, in_kind)
    compare = kind & np.repeat(kinds > 1, np.diff(np.r_[np.flatnonzero(gram), len(found)]))
    keep = copied | compare
    found, copied, compare = found[keep], copied[keep], compare[keep]
    start = np.where(copied, found["at"] - found["left"], 0)
    stop = np.where(copied, found["at"] + found["right"], 0)
    return pa.table({"id": found["id"], "at": found["at"], "start": start.astype(np.int32), "stop": stop.astype(np.int32),
                     "repeat": found["around"].view(np.int64), "compare": compare})


def _context_type(length: int) -> np.dtype:
    return np.dtype([("gram", "<u8"), ("id", "<i8"), ("at", "<i4"), ("left", "<i4"), ("right", "<i4"),
                     ("before", "u1", length - GRAM), ("after", "u1", length)])


def _contexts(length: int, shards: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text before (reversed) and after each anchor to compare, zero beyond the document's ends."""
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                places = rows.column("places")
                sizes = np.diff(places.offsets.to_numpy())
                text = np.repeat(np.arange(rows.num_rows), sizes)
                own = places.flatten().to_numpy().astype(np.int64)
                for part in range(0, len(own), 20_000):
                    yield one(rows, raw, offsets, text[part:part + 20_000], own[part:part + 20_000])

    def one(rows, raw, offsets, text, own):
        at, begin, end = own + offsets[text], offsets[text], offsets[text + 1]
        found = np.zeros(len(own), _context_type(length))
        found["id"], found["at"] = rows.column("id").to_numpy(zero_copy_only=False)[text], own
        found["left"], found["right"] = np.minimum(own, length - GRAM), np.minimum(end - at, length)
        back = at[:, None] - 1 - np.arange(length - GRAM)
        found["before"] = np.where(back >= begin[:, None], raw[np.maximum(back, 0)], 0)
        ahead = at[:, None] + np.arange(length)
        found["after"] = np.where(ahead < end[:, None], raw[np.minimum(ahead, len(raw) - 1)], 0)
        # The first bytes after an anchor name its group; equal ones meet in the same shard.
        words = np.ascontiguousarray(found["after"][:, :GRAM]).view("<u8")
        found["gram"] = np.bitwise_xor.reduce(words * np.arange(3, 3 + 2 * words.shape[1], 2, dtype=np.uint64)
                                              * np.uint64(0x9E3779B97F4A7C15), axis=1)
        found["gram"] ^= found["gram"] >> np.uint64(29)
        return _sharded(found, shards)
    return emit


def _shared(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of rows, at most ``most``."""
    differ = a != b
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])
    return np.minimum(first, most)


def prefix_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals (first row, row after the last, depth) of a sorted suffix list, children first.

    ``common[i]`` is what rows i and i + 1 share; intervals shallower than ``least`` are left out.
    """
    stack = []
    for row, depth in enumerate([*common.tolist(), 0]):
        start = row
        while stack and stack[-1][1] > depth:
            start, deep = stack.pop()
            yield start, row + 1, deep
        if depth >= least and (not stack or stack[-1][1] < depth):
            stack.append((start, depth))


def _scan(length: int):
    def reduce(table: pa.Table) -> pa.Table:
        """Spans of at least ``length`` bytes that each anchor shares with another one of its group."""
        found = unpacked(table.column("entries"), _context_type(length))
        after = np.ascontiguousarray(found["after"]).view(f"S{length}").ravel()
        order = np.lexsort((found["right"], after))
        found = found[order]
        common = _shared(found["after"][1:], found["after"][:-1], np.minimum(found["right"][1:], found["right"][:-1]))
        before = np.ascontiguousarray(found["before"]).view(f"S{length - GRAM}").ravel()
        by_left = np.lexsort((found["left"], before))
        rank = np.empty(len(found), np.int64)
        rank[by_left] = np.arange(len(found))
        reached, spans = np.full(len(found), -1, np.int64), []
        for first, last, depth in prefix_intervals(common, GRAM):
            rows = first + np.argsort(rank[first:last])
            texts, left = found["before"][rows], found["left"][rows]
            near = _shared(texts[1:], texts[:-1], np.minimum(left[1:], left[:-1]))
            extend = np.maximum(np.r_[near, 0], np.r_[0, near])
            better = (extend > reached[rows]) & (extend + depth >= length)
            if better.any():
                rows, extend = rows[better], extend[better]
                reached[rows] = extend
                spans.append((rows, extend, np.full(len(rows), depth)))
        rows, extend, depth = (np.concatenate(x) if spans else np.zeros(0, np.int64) for x in (zip(*spans) if spans else [()] * 3))
        names = [int.from_bytes(hashlib.blake2b(found["before"][r, :e][::-1].tobytes() + found["after"][r, :d].tobytes(),
                                                digest_size=8).digest(), "little", signed=True)
                 for r, e, d in zip(rows, extend, depth)]
        at = found["at"][rows]
        return pa.table({"id": found["id"][rows], "start": (at - extend).astype(np.int32),
                         "stop": (at + depth).astype(np.int32), "repeat": pa.array(names, pa.int64())})
    return reduce


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """Occurrences of repeated strings of ``length`` bytes or more, in all of ``texts`` (id, text).

    Returns id, start, stop (byte offsets, stop excluded) and repeat, a fingerprint
    equal for equal strings.  Every string of ``length`` bytes that starts in two
    places, of one text or of several, lies in a span of each place; nothing else
    does.  Spans reach at most ``length`` bytes to either side of an anchor, so longer
    repeats come as overlapping spans.  Null texts count as empty.
    """
    checkpoint_root(texts.sparkSession)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(64, -(-size // 12_000_000))
    met = (texts.select("id", "text").mapInArrow(_anchors(length, shards), "shard int, entries binary")
           .groupBy("shard").applyInArrow(_meet, FOUND).checkpoint())
    places = met.where("compare").groupBy("id").agg(F.collect_list("at").alias("places"))
    contexts = (texts.select("id", "text").join(places.hint("shuffle_hash"), "id")
                .mapInArrow(_contexts(length, shards), "shard int, entries binary"))
    edges = contexts.groupBy("shard").applyInArrow(_scan(length), SPANS)
    return met.where("stop > start").select("id", "start", "stop", "repeat").union(edges)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, raw, offsets in text_slices(batch):
            out = []
            for i, spans in enumerate(rows.column("spans").to_pylist()):
                own = raw[offsets[i]:offsets[i + 1]]
                edge = np.zeros(len(own) + 1, np.int32)
                if spans:
                    np.add.at(edge, [s["start"] for s in spans], 1)
                    np.add.at(edge, [s["stop"] for s in spans], -1)
                gone = np.cumsum(edge[:-1]) > 0
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                out.append((len(own), int(gone.sum()), runs, hashlib.sha256(own[~gone].tobytes()).hexdigest()))
            sizes, removed, runs, shas = zip(*out)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(runs, pa.int64()), pa.array(shas)],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def removal_digests(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of each document (doc_id, text) when every repeated byte is removed.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the remaining bytes.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    spans = repeated_spans(texts, length).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    ready = texts.join(spans.hint("shuffle_hash"), "id", "left")
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return ready.mapInArrow(_digest, schema).withColumnRenamed("id", "doc_id")


def run_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated strings of 200 bytes from the documents and digest the rest."""
    return removal_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
