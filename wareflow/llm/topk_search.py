"""Exact top-k inner-product search with MaxScore pruning.

Every vector dimension is a term, every component its impact.  Vectors are
sharded; in each shard a query adds up its essential terms, those with the
largest score bounds, for all vectors, and probes the other terms only for
vectors that can still reach the k best.  The shards' lists are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
QUERY_ROWS = 1024
PROBE_TERMS = 8


def whole_impacts(embedding: Column, scale: int = 1024) -> Column:
    """Components as whole numbers: floor(scale * component)."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(embedding: Column) -> Column:
    """True if a vector is not null and all its components are finite numbers."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embedding.isNotNull() & F.forall(embedding, finite)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Impacts as rows of equal width; shorter vectors end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def search_shard(vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the k best vectors; equal scores go to the earlier row."""
    ceilings = np.maximum(vectors.max(axis=0) * query, vectors.min(axis=0) * query)
    terms = np.argsort(-np.abs(ceilings), kind="stable")
    bounds = np.append(np.cumsum(ceilings[terms][::-1])[::-1], 0)
    essential = max(len(terms) // 2, 1)
    rows = np.arange(len(vectors))
    partial = vectors[:, terms[:essential]] @ query[terms[:essential]]
    seeds = np.argpartition(-partial, min(k, len(partial)) - 1)[:k]
    least = (vectors[seeds] @ query).min() if len(seeds) == k else np.iinfo(np.int64).min
    at = essential
    while at < len(terms):
        alive = partial + bounds[at] >= least
        rows, partial = rows[alive], partial[alive]
        probe = terms[at:at + PROBE_TERMS]
        partial = partial + vectors[np.ix_(rows, probe)] @ query[probe]
        at += PROBE_TERMS
    best = np.lexsort((rows, -partial))[:k]
    return rows[best], partial[best]


def _search(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if vectors.num_rows and queries.num_rows:
            width = max(int(np.diff(t.column("impacts").combine_chunks().offsets.to_numpy()).max())
                        for t in (vectors, queries))
            ids, mine = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, matrix = ids[order], _matrix(vectors.column("impacts"), width)[order]
            parts = []
            for own, query in zip(mine, _matrix(queries.column("impacts"), width)):
                rows, scores = search_shard(matrix, query, k + int((ids == own).sum()))
                others = ids[rows] != own
                parts.append((np.full(others.sum(), own), ids[rows][others], scores[others]))
            found = [np.concatenate(x) for x in zip(*parts)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for every query.

    Both inputs have vec_id and impacts (array<long>).  A query's own id is no
    candidate; ties go to the smaller vec_id; with fewer candidates all are
    returned.  Vectors and queries meet in blocks of bounded size.  Returns
    query_id, rank (from 1), vec_id, score.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.select("vec_id", "impacts", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    left = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", F.col("block").cast("long"))
    right = dealt(queries, "block", blocks, "shard", shards).groupBy(F.col("shard").cast("long"), "block")
    hits = left.cogroup(right).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_every_hundredth(embeddings: DataFrame) -> DataFrame:
    """Ten best partners of every vector whose id is divisible by 100, among all others."""
    ready = embeddings.where(usable(F.col("embedding"))).select("vec_id", whole_impacts(F.col("embedding")).alias("impacts"))
    return top_k(ready, ready.where("vec_id % 100 = 0"))


def run_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest vectors by inner product over ``embeddings``."""
    return search_every_hundredth(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
