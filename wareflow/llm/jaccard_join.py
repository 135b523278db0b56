"""Exact Jaccard self-join of documents on word n-grams, as a blocked sparse matrix product.

The document by n-gram incidence matrix is cut into column blocks.  Each block
counts in how many documents its n-grams occur; a document that shares too few
n-grams to reach the threshold with anyone is dropped there.  The remaining
rows are grouped into families that can hold links, and overlap counts are
accumulated block by block inside each family, skipping pairs whose sizes rule
a link out.  Links come back as a spanning set, never as all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm.arrays import lower_ascii, packed, shingles, text_slices, unpacked, word_hashes
from wareflow.llm.components import connected_components
from wareflow.session import checkpoint_root

BLOCK_BYTES = 24_000_000
CHUNK = 128
TILE = 8192
INCIDENCE = "block int, sized boolean, ids binary, counts binary, grams binary, levels binary"
SETS = "id long, n long, shared long, commonness double, prefix array<long>, grams binary"


def column_blocks(docs: DataFrame, least: int = 64) -> int:
    """Number of column blocks that keeps each at about ``BLOCK_BYTES``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(least, -(-size * 2 // BLOCK_BYTES))


def _incidence(size: int, blocks: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                words, bounds = word_hashes(lower_ascii(raw), offsets)
                grams, owner = shingles(words, bounds, size)
                yield from _by_block(rows.column("id").to_numpy(zero_copy_only=False).astype(np.int64), grams, owner, blocks)
    return emit


def _set_incidence(blocks: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                owner = np.repeat(np.arange(batch.num_rows), batch.column("n").to_numpy())
                yield from _by_block(batch.column("id").to_numpy(), unpacked(batch.column("grams"), np.uint64), owner, blocks)
    return emit


def _by_block(ids: np.ndarray, grams: np.ndarray, owner: np.ndarray, blocks: int) -> Iterator[pa.RecordBatch]:
    """Sizes of some sets, then their n-grams by column block; ``owner`` tells the set of each n-gram."""
    sizes = np.bincount(owner, minlength=len(ids)).astype(np.int32)
    yield _block_rows([int(ids[0]) % blocks], True, ids, sizes, [len(ids)], grams[:0], [0], grams[:0])
    if len(grams):
        column = ((grams >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(column, kind="stable")
        yield _grouped(column[order], owner[order], ids, grams[order], None)


def _grouped(key: np.ndarray, owner: np.ndarray, ids: np.ndarray, grams: np.ndarray,
             levels: np.ndarray | None) -> pa.RecordBatch:
    """Rows of (key, the ids with their counts, their n-grams) from entries sorted by key and owner."""
    runs = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])])
    lengths = np.diff(np.r_[runs, len(key)]).astype(np.int32)
    firsts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    per_key = np.diff(np.r_[np.searchsorted(runs, firsts), len(runs)])
    return _block_rows(key[firsts], False, ids[owner[runs]], lengths, per_key, grams,
                       np.diff(np.r_[firsts, len(key)]), levels)


def _block_rows(keys, sized, ids, counts, per_key, grams, gram_counts, levels) -> pa.RecordBatch:
    levels = np.zeros(0, np.uint8) if levels is None or not len(levels) else levels
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(keys, np.int32)), pa.array([sized] * len(keys)), packed(ids, per_key),
         packed(counts, per_key), packed(grams, gram_counts),
         packed(levels, gram_counts if len(levels) else np.zeros(len(keys), np.int64))],
        ["block", "sized", "ids", "counts", "grams", "levels"])


def _entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document id of every entry, its n-gram and its level."""
    ids, counts = unpacked(table.column("ids"), np.int64), unpacked(table.column("counts"), np.int32)
    return np.repeat(ids, counts), unpacked(table.column("grams"), np.uint64), unpacked(table.column("levels"), np.uint8)


def _count_columns(buckets: int):
    def reduce(table: pa.Table) -> pa.Table:
        """Keep the block's n-grams that occur in two or more documents, grouped by document bucket."""
        out = []
        flags = table.column("sized").to_numpy(zero_copy_only=False)
        sized = table.filter(pa.array(flags))
        if sized.num_rows:
            ids, sizes = unpacked(sized.column("ids"), np.int64), unpacked(sized.column("counts"), np.int32)
            key = (ids % buckets).astype(np.int32)
            order = np.argsort(key, kind="stable")
            firsts = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
            per_key = np.diff(np.r_[firsts, len(key)])
            none = np.zeros(len(firsts), np.int64)
            out.append(_block_rows(key[order][firsts], True, ids[order], sizes[order], per_key,
                                   np.zeros(0, np.uint64), none, None))
        ids, grams, _ = _entries(table.filter(pa.array(~flags)))
        if len(grams):
            order = np.argsort(grams)
            ranked = grams[order]
            firsts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
            found = np.diff(np.r_[firsts, len(ranked)])
            frequency = np.empty(len(grams), np.int64)
            frequency[order] = np.repeat(found, found)
            keep = frequency > 1
            ids, grams = ids[keep], grams[keep]
            levels = np.minimum(np.log2(frequency[keep]) * 8, 255).astype(np.uint8)
            if len(grams):
                key = (ids % buckets).astype(np.int32)
                order = np.lexsort((ids, key))
                ids = ids[order]
                names, owner = np.unique(ids, return_inverse=True)
                out.append(_grouped(key[order], owner, names, grams[order], levels[order]))
        empty = pa.RecordBatch.from_pylist([], schema=_INCIDENCE_SCHEMA)
        return pa.Table.from_batches([b.cast(_INCIDENCE_SCHEMA) for b in out] or [empty])
    return reduce


_INCIDENCE_SCHEMA = pa.schema([("block", pa.int32()), ("sized", pa.bool_()), ("ids", pa.binary()),
                               ("counts", pa.binary()), ("grams", pa.binary()), ("levels", pa.binary())])
_SETS_SCHEMA = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("shared", pa.int64()), ("commonness", pa.float64()),
                          ("prefix", pa.list_(pa.int64())), ("grams", pa.binary())])


def _gather_rows(percent: int):
    def reduce(table: pa.Table) -> pa.Table:
        """One row per document; those that can link keep their shared n-grams, rarest first."""
        flags = table.column("sized").to_numpy(zero_copy_only=False)
        sized = table.filter(pa.array(flags))
        ids, sizes = unpacked(sized.column("ids"), np.int64), unpacked(sized.column("counts"), np.int32).astype(np.int64)
        order = np.argsort(ids)
        ids, sizes = ids[order], sizes[order]
        owner, grams, levels = _entries(table.filter(pa.array(~flags)))
        owner = np.searchsorted(ids, owner)
        shared = np.bincount(owner, minlength=len(ids))
        able = (shared * 100 >= percent * sizes) & (sizes > 0)
        keep = able[owner]
        owner, grams, levels = owner[keep], grams[keep], levels[keep]
        order = np.lexsort((grams, levels, owner))
        owner, grams, levels = owner[order], grams[order], levels[order]
        counts = np.bincount(owner, minlength=len(ids))
        common = np.bincount(owner, weights=np.exp2(levels / 8.0), minlength=len(ids)) / np.maximum(sizes, 1)
        # Two linked sets share one of each other's first size - need + 1 n-grams; unshared ones come first of all.
        need = -(-sizes * percent // 100)
        first = np.where(able, np.minimum(np.maximum(sizes - need + 1 - (sizes - shared), 0), counts), 0)
        starts = np.cumsum(counts) - counts
        place = np.arange(len(grams)) - starts[owner]
        prefix = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(first)].astype(np.int32)),
                                          pa.array(grams[place < first[owner]].view(np.int64)))
        return pa.Table.from_arrays([pa.array(ids), pa.array(sizes), pa.array(np.where(able, shared, 0)),
                                     pa.array(common), prefix, packed(grams, counts)], schema=_SETS_SCHEMA)
    return reduce


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document (id, text): set size, and for those that may link their shared n-grams."""
    blocks = column_blocks(docs)
    return _weighed(docs.select("id", "text").mapInArrow(_incidence(size, blocks), INCIDENCE), blocks, percent)


def weighed_sets(sets: DataFrame, percent: int) -> DataFrame:
    """The same as :func:`shingle_sets` for given ``sets`` (id, n, grams); ids must be unique."""
    blocks = max(64, -(-(sets.agg(F.sum("n")).first()[0] or 0) * 16 // BLOCK_BYTES))
    return _weighed(sets.select("id", "n", "grams").mapInArrow(_set_incidence(blocks), INCIDENCE), blocks, percent)


def _weighed(emitted: DataFrame, blocks: int, percent: int) -> DataFrame:
    counted = emitted.groupBy("block").applyInArrow(_count_columns(blocks), INCIDENCE)
    return counted.groupBy("block").applyInArrow(_gather_rows(percent), SETS)


def linked(overlap: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with this overlap reach the similarity."""
    return (100 * overlap >= percent * (a + b - overlap)) & (overlap > 0)


def _link_to_hub(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, hubs = batch.column("grams").to_pylist(), batch.column("hub_grams").to_pylist()
            overlap = np.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
                                for x, y in zip(mine, hubs)], np.int64)
            n, m = (batch.column(c).to_numpy() for c in ("n", "hub_n"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(linked(overlap, n, m, percent))],
                                             ["id", "linked"])
    return check


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Overlap counts of all left with all right sets: a product over tiles of the columns they share."""
    a, b = np.concatenate(left), np.concatenate(right)
    columns = np.intersect1d(a, b)
    total = np.zeros((len(left), len(right)), np.float32)
    rows = [(np.repeat(np.arange(len(s)), [len(x) for x in s]), v) for s, v in ((left, a), (right, b))]
    places = []
    for row, value in rows:
        at = np.minimum(np.searchsorted(columns, value), max(len(columns) - 1, 0))
        hit = columns[at] == value if len(columns) else np.zeros(len(value), bool)
        places.append((row[hit], at[hit]))
    for start in range(0, len(columns), TILE):
        tiles = []
        for (row, at), side in zip(places, (left, right)):
            inside = (at >= start) & (at < start + TILE)
            tile = np.zeros((len(side), TILE), np.float32)
            tile[row[inside], at[inside] - start] = 1
            tiles.append(tile)
        total += tiles[0] @ tiles[1].T
    return total.astype(np.int64)


def _multiply_blocks(percent: int):
    def reduce(table: pa.Table) -> pa.Table:
        """A spanning set of the links between the open and all members of one pair of chunks."""
        side = table.column("open").to_numpy(zero_copy_only=False)
        ids, n = table.column("id").to_numpy(), table.column("n").to_numpy()
        grams = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        left, right = np.flatnonzero(side), np.flatnonzero(~side)
        edges = []
        if len(left) and len(right):
            links = linked(_overlaps([grams[i] for i in left], [grams[i] for i in right]),
                           n[left][:, None], n[right][None, :], percent)
            label, other = ids[left].copy(), ids[right].copy()
            top = np.iinfo(np.int64).max
            while True:
                merged = np.minimum(label, np.where(links, other[None, :], top).min(axis=1))
                spread = np.minimum(other, np.where(links, merged[:, None], top).min(axis=0))
                if (merged == label).all() and (spread == other).all():
                    break
                label, other = merged, spread
            edges = [(a, b) for own, got in ((ids[left], label), (ids[right], other)) for a, b in zip(own, got) if a != b]
        return pa.table({"a": pa.array([x[0] for x in edges], pa.int64()), "b": pa.array([x[1] for x in edges], pa.int64())})
    return reduce


def links_within(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """A spanning set (a, b) of all links between members of the same family.

    ``sets``: id, n, shared, commonness, grams; ``families``: id, component.  Every
    member is first compared with its family's most common set, which settles groups
    of edited copies in linear time.  Members that stay open, and could reach
    someone by size and shared n-grams, are multiplied with the whole family in
    chunk pairs spread over tasks.
    """
    members = sets.join(families, "id").select("id", "n", "shared", "commonness", "grams", "component").checkpoint()
    order = F.struct("commonness", "id")
    stats = members.groupBy("component").agg(F.max(order)["id"].alias("hub"), F.min("n").alias("least"),
                                             F.count("*").alias("members"))
    hubs = (stats.join(members.select(F.col("id").alias("hub"), F.col("n").alias("hub_n"),
                                      F.col("grams").alias("hub_grams")), "hub")
            .select("component", "hub", "hub_n", "hub_grams"))
    tested = (members.select("id", "n", "grams", "component").join(hubs, "component").where("id != hub")
              .select("id", "n", "grams", "hub_n", "hub_grams").mapInArrow(_link_to_hub(percent), "id long, linked boolean")
              .checkpoint())
    known = members.select("id", "component").join(stats, "component")
    found = tested.where("linked").join(known, "id").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    partner = F.greatest(F.col("least"), F.ceil(F.col("n") * percent / 100))
    reach = F.col("shared") * (100 + percent) >= percent * (F.col("n") + partner)
    unsettled = tested.where("not linked").select("id").join(members, "id").join(stats, "component").where(reach)
    unsettled = unsettled.select("id", "n", "grams", "component", "members").checkpoint()
    counts = unsettled.groupBy("component").agg(F.count("*").alias("opened"), F.first("members").alias("members"))
    counts = counts.select("component", F.ceil(F.col("opened") / CHUNK).alias("rows"),
                           F.ceil(F.col("members") / CHUNK).alias("columns"))
    chunk = F.xxhash64("id")
    sides = [("rows", "columns", True, unsettled.drop("members")), ("columns", "rows", False, members)]
    parts = []
    for own, across, flag, rows in sides:
        spread = rows.select("id", "n", "grams", "component").join(counts, "component")
        parts.append(spread.select("id", "n", "grams", "component", F.lit(flag).alias("open"),
                                   F.pmod(chunk, F.col(own)).alias("mine"),
                                   F.explode(F.sequence(F.lit(0), F.col(across) - 1)).alias("theirs")))
    left = parts[0].select("component", F.col("mine").alias("i"), F.col("theirs").alias("j"), "open", "id", "n", "grams")
    right = parts[1].select("component", F.col("theirs").alias("i"), F.col("mine").alias("j"), "open", "id", "n", "grams")
    rest = left.union(right).groupBy("component", "i", "j").applyInArrow(_multiply_blocks(percent), "a long, b long")
    return found.union(rest)


def links_to_first(equal: DataFrame, parts: int = 64) -> DataFrame:
    """A link (a, b) from every row but the smallest id of each group in ``equal`` (id, same).

    Groups are cut into ``parts`` first: members link to the smallest id of their
    part, and those to the group's, so no task meets all members of a large group.
    """
    placed = equal.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    nearest = placed.groupBy("same", "part").agg(F.min("id").alias("near"), F.max("id").alias("last"))
    within = placed.join(nearest.where("near < last"), ["same", "part"]).select(F.col("id").alias("a"), F.col("near").alias("b"))
    firsts = nearest.groupBy("same").agg(F.min("near").alias("first"), F.max("near").alias("last")).where("first < last")
    between = nearest.join(firsts.drop("last"), "same").select(F.col("near").alias("a"), F.col("first").alias("b"))
    return within.union(between).where("a != b")


def set_links(sets: DataFrame, percent: int) -> DataFrame:
    """A spanning set (a, b) of all links between ``sets``, as :func:`shingle_sets` returns them.

    Only sets that share one of their rarest n-grams, directly or through others, are
    compared: a passage that many sets have in common doesn't bring them together.
    """
    able = sets.where("shared > 0")
    # Equal sets collapse onto their smallest id; all their n-grams are shared, so the packed column is the whole set.
    whole = able.where("shared = n").select("id", F.struct(F.xxhash64("grams"), F.crc32("grams"), "n").alias("same"))
    copies = links_to_first(whole)
    copies = copies.checkpoint()
    distinct = able.join(copies, able["id"] == copies["a"], "left_anti")
    postings = distinct.select("id", F.explode("prefix").alias("gram"))
    roots = postings.groupBy("gram").agg(F.min("id").alias("root"), F.max("id").alias("last")).where("root < last")
    candidates = postings.join(roots, "gram").where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    families = connected_components(candidates).checkpoint()
    return copies.union(links_within(distinct, families, percent))


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                       percent: int = 75) -> DataFrame:
    """Near-copy components of documents: exact, whatever the sizes of the groups.

    A document's set holds its distinct runs of ``size`` words (A-Z lower-cased,
    split at space and U+0009 to U+000D), or its whole word sequence if shorter.
    Two documents link when intersection / union is ``percent`` / 100 or more.
    Returns ``key``, n_shingles and component_id, the smallest ``key`` reachable by
    links.  Null, empty and blank texts have no shingles and stay alone; keys must
    be unique and not null; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    sets = shingle_sets(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), size, percent).checkpoint()
    found = connected_components(set_links(sets, percent))
    joined = sets.select("id", "n").join(found, "id", "left")
    return joined.select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                         F.coalesce("component", "id").alias("component_id"))


def run_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy components of all documents."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
