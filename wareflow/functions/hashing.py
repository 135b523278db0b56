"""Reproducible pseudo-random values computed from keys.

``rand(seed)`` depends on how rows are split into partitions.  Hashing a
seed, a tag and the row's key instead gives the same value for the same
row on any cluster, in any task, on every retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LONG = 0x7FFFFFFFFFFFFFFF


def uniform_bits(seed: int, tag: str, *keys: Column | str) -> Column:
    """A non-negative 63-bit integer, uniform over keys, fixed by seed and tag."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(seed), F.lit(tag), *cols).bitwiseAND(F.lit(_MAX_LONG))


def uniform_int(seed: int, tag: str, low: int | Column, high: int | Column,
                *keys: Column | str) -> Column:
    """An integer uniform in ``low..high`` inclusive."""
    lo = F.lit(low) if isinstance(low, int) else low
    hi = F.lit(high) if isinstance(high, int) else high
    span = (hi - lo + 1).cast("long")
    return (lo.cast("long") + F.pmod(uniform_bits(seed, tag, *keys), span))
