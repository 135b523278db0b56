"""Deduplication and latest-version selection.

All reductions are hash aggregations with map-side partial aggregation:
the latest version of a key is the maximum of a struct whose leading
fields are the ordering columns, so no window sort of a whole key group
is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal to nulls), for tables with few copies.

    Equal rows are brought together first, so a task holds only its share of the
    rows, however large the files are that it would otherwise collect rows from.
    """
    return df.repartition(*df.columns).dropDuplicates()


def counted_rows(df: DataFrame) -> DataFrame:
    """The rows of :func:`distinct_rows` with ``_n``, how often each occurs."""
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in two or more rows: ``n_rows`` and ``n_versions``.

    ``n_versions`` counts distinct rows among a key's rows, nulls equal.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(key)
            .agg(F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2))


def latest_by(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """For each ``keys`` group, the row with the greatest ``order_cols``.

    Remaining ties are broken by the other columns, so the choice is
    deterministic.  Output columns are the input's, in input order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    best = F.max(F.struct(*[F.col(c) for c in order_cols + rest])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col("_best." + c).alias(c) for c in order_cols + rest])
            .select(*df.columns))
