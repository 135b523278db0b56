"""Seeded sampling of an exact number of rows, without a single-task funnel.

Every row gets a 63-bit priority hashed from the seed and the row's stable
identity; the sample is the ``k`` rows with the smallest priorities (ties
broken by the identity).  Finding the cut is done with histograms: count
rows per priority bucket, locate the bucket holding the k-th row, and
repeat inside that bucket until it is small.  Rows below the cut are kept
by a filter, so no step ever sorts or collects the sample itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.functions.hashing import uniform_bits

# Buckets per histogram pass; the calling process receives at most this many counts.
HISTOGRAM_BUCKETS = 1 << 18
# A boundary bucket at most this large is finished with an ordered limit.
FINAL_ROWS = 200_000
_TOP = 1 << 63


def _below(bound: int):
    """``_p < bound``; every priority is below 2**63."""
    return F.lit(True) if bound >= _TOP else F.col("_p") < F.lit(bound)


def sample_size(n: int, fraction: float) -> int:
    """``round(fraction * n)`` with halves to even."""
    return int(round(fraction * n))


def histogram_buckets(rows: int) -> int:
    """Buckets for a histogram over ``rows`` rows: about a thousand rows each, within bounds."""
    return max(1024, min(HISTOGRAM_BUCKETS, rows // 1000))


def exact_sample(df: DataFrame, k: int, seed: int, identity_cols: list[str],
                 rows: int | None = None) -> DataFrame:
    """Exactly ``min(k, rows)`` rows of ``df``, chosen uniformly by ``seed``.

    ``identity_cols`` must identify a row (for stored data, its file and
    row index), so that the choice does not depend on partitioning.  The
    result has the input's columns.
    """
    cols = df.columns
    units = df.withColumn("_p", uniform_bits(seed, "sample", *identity_cols))
    if k <= 0:
        return units.where(F.lit(False)).select(*cols)
    lo, hi, need = 0, _TOP, k
    buckets = histogram_buckets(rows if rows is not None else df.count())
    while True:
        in_range = units.where((F.col("_p") >= F.lit(lo)) & _below(hi))
        width = hi - lo
        bucket_width = max(1, -(-width // buckets))
        bucket = F.expr(f"(_p - {lo}) div {bucket_width}")
        counts = in_range.groupBy(bucket.alias("b")).count().collect()
        counts = sorted((int(r["b"]), int(r["count"])) for r in counts)
        total = sum(c for _, c in counts)
        if total <= need:
            return units.where(_below(hi)).select(*cols)
        below = 0
        for bucket, count in counts:
            if below + count >= need:
                break
            below += count
        remaining = need - below
        new_lo = lo + bucket * bucket_width
        new_hi = min(hi, new_lo + bucket_width)
        if count == remaining:
            return units.where(_below(new_hi)).select(*cols)
        lo, hi, need = new_lo, new_hi, remaining
        buckets = histogram_buckets(count)
        if count <= FINAL_ROWS or bucket_width == 1:
            edge = (units.where((F.col("_p") >= F.lit(lo)) & _below(hi))
                    .orderBy("_p", *identity_cols).limit(need))
            return units.where(F.col("_p") < F.lit(lo)).unionByName(edge).select(*cols)
