"""Numeric column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals (Spark's ``round``)."""
    return F.round(F.col(col) if isinstance(col, str) else col, places)


def money_literal(value) -> Column:
    """An exact decimal literal for comparisons with money columns."""
    return F.lit(Decimal(str(value)))


def money_sum(amount: str) -> Column:
    """The exact sum of a ``decimal(12,2)`` column as ``decimal(22,2)``; null if there is no value.

    Spark sums decimals of up to 8 digits as longs, several times faster than longer
    ones.  Nearly all amounts are that short; of the others whole units and cents are
    summed apart, as longs too.
    """
    short = F.col(amount).try_cast("decimal(8,2)")
    units = F.when(short.isNull(), F.col(amount).cast("long"))
    cents = F.when(short.isNull(), (F.col(amount) - F.col(amount).cast("long").cast("decimal(12,0)")).cast("decimal(4,2)"))
    parts = [F.sum(part).cast("decimal(21,2)") for part in (short, units, cents)]
    total = sum((F.coalesce(part, F.lit(0).cast("decimal(21,2)")) for part in parts[1:]), F.coalesce(parts[0], F.lit(0).cast("decimal(21,2)")))
    return F.when(parts[0].isNotNull() | parts[1].isNotNull(), total.cast("decimal(22,2)"))


def zero_money() -> Column:
    """0.00 as ``decimal(22,2)``, the type of a money sum."""
    return F.lit(Decimal("0.00")).cast("decimal(22,2)")
