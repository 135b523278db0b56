"""Efficiency scores that compare load runs and storage layouts.

Two scores exist because the warehouse reports two views:

* the absolute score ``E`` of one run, with load time in hours and
  throughput in hundreds of GB per hour;
* the relative score of a layout, with raw units, divided by the best
  layout's score so that the best layout reads 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of load time, query time and throughput in both scores.
LOAD_WEIGHT = 0.4
QUERY_WEIGHT = 0.3
THROUGHPUT_WEIGHT = 0.3


def throughput_gbh(scale_gb: Column, etl_sec: Column) -> Column:
    """GB per hour: ``scale_gb * 3600 / etl_sec``, 0 when the load took no time."""
    return (F.when(etl_sec.isNull(), F.lit(None).cast("double"))
            .when(etl_sec <= 0, F.lit(0.0))
            .otherwise(scale_gb.cast("double") * 3600.0 / etl_sec))


def absolute_score(etl_sec: Column, query_sec: Column, throughput: Column,
                   load_weight: float = LOAD_WEIGHT, query_weight: float = QUERY_WEIGHT,
                   throughput_weight: float = THROUGHPUT_WEIGHT) -> Column:
    """``E = 0.4 / (etl_sec / 3600) + 0.3 / query_sec + 0.3 * throughput / 100``.

    Null when a divisor is zero or missing.
    """
    ok = (etl_sec > 0) & query_sec.isNotNull() & (query_sec != 0)
    return F.when(ok, load_weight / (etl_sec / 3600.0) + query_weight / query_sec
                  + throughput_weight * throughput / 100.0)


def relative_raw_score(etl_time: Column, query_time: Column, throughput: Column,
                       load_weight: float = LOAD_WEIGHT, query_weight: float = QUERY_WEIGHT,
                       throughput_weight: float = THROUGHPUT_WEIGHT) -> Column:
    """``0.4 / etl_time + 0.3 / query_time + 0.3 * throughput`` before normalising."""
    ok = (etl_time != 0) & query_time.isNotNull() & (query_time != 0)
    return F.when(ok, load_weight / etl_time + query_weight / query_time
                  + throughput_weight * throughput)
