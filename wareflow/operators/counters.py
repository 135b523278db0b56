"""Cumulative counter series: rates, restarts, gaps and step-grid evaluation.

A series is one ``(instance, cpu, mode)`` counter.  Samples are cleaned
once (NaN values dropped, exact repeats kept once) and then each sample is
paired with its predecessor by a window over its own series; a series
holds one sample per scrape over a fixed time span, so a window group
stays small however many nodes report.

Evaluating "the rate from the last two samples inside the lookback" at
every step ``t`` of a grid does not need a range join: the pair
``(p, c)`` of consecutive samples is the last two at ``t`` exactly when
``c.ts <= t < next.ts`` and ``t < p.ts + lookback``.  Each pair is
expanded into the grid steps of that interval, then grouped by step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["instance", "cpu", "mode"]
LOOKBACK_SEC = 300


def clean_samples(counters: DataFrame) -> DataFrame:
    """Samples with a number, each ``(series, ts)`` once."""
    return (counters.where(~F.isnan("value"))
            .dropDuplicates([*SERIES, "ts"])
            .select(*SERIES, "ts", "value"))


def rate_expr(prev_value: Column, value: Column, prev_ts: Column, ts: Column) -> Column:
    """Per-second increase; after a drop (a restart) the new value is the increase."""
    increase = F.when(value < prev_value, value).otherwise(value - prev_value)
    return increase / (ts - prev_ts)


def with_neighbours(samples: DataFrame) -> DataFrame:
    """Each sample with the previous and next sample time of its series."""
    w = Window.partitionBy(*SERIES).orderBy("ts")
    return samples.select(*SERIES, "ts", "value",
                          F.lag("ts").over(w).alias("prev_ts"),
                          F.lag("value").over(w).alias("prev_value"),
                          F.lead("ts").over(w).alias("next_ts"))


def counter_rates(samples: DataFrame) -> DataFrame:
    """Rate between every pair of consecutive samples, at the later sample's ts."""
    pairs = with_neighbours(samples).where(F.col("prev_ts").isNotNull())
    return pairs.select(*SERIES, "ts", rate_expr(F.col("prev_value"), F.col("value"),
                                                F.col("prev_ts"), F.col("ts")).alias("rate"))


def counter_resets(samples: DataFrame) -> DataFrame:
    """Samples and restarts (a value below the previous one) per series."""
    flagged = with_neighbours(samples)
    return flagged.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(F.col("value") < F.col("prev_value"), F.lit(1))).alias("n_resets"))


def counter_gaps(samples: DataFrame, max_gap: int = LOOKBACK_SEC) -> DataFrame:
    """Consecutive samples of a series further apart than ``max_gap`` seconds."""
    pairs = with_neighbours(samples).where(F.col("ts") - F.col("prev_ts") > max_gap)
    return pairs.select(*SERIES, F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                        (F.col("ts") - F.col("prev_ts")).alias("gap_sec"))


def rates_at_steps(samples: DataFrame, start: int | Column, end: int | Column, step: int = 30,
                   lookback: int = LOOKBACK_SEC) -> DataFrame:
    """The rate of every series at every grid step ``start + step * i <= end``.

    A series has a rate at ``t`` when its last two samples with ts in
    ``(t - lookback, t]`` exist.  Output: series columns, ``step_ts``, ``rate``.
    """
    start_c = F.lit(start) if isinstance(start, int) else start
    end_c = F.lit(end) if isinstance(end, int) else end
    pairs = with_neighbours(samples).where(F.col("prev_ts").isNotNull())
    last = F.least(F.coalesce(F.col("next_ts") - 1, F.col("prev_ts") + lookback - 1),
                   F.col("prev_ts") + lookback - 1, end_c)
    first = F.greatest(F.col("ts"), start_c)
    lo = start_c + F.ceil((first - start_c) / step).cast("long") * step
    hi = start_c + F.floor((last - start_c) / step).cast("long") * step
    bounded = pairs.select(*SERIES, lo.cast("long").alias("_lo"), hi.cast("long").alias("_hi"),
                           rate_expr(F.col("prev_value"), F.col("value"), F.col("prev_ts"),
                                     F.col("ts")).alias("rate"))
    return (bounded.where(F.col("_lo") <= F.col("_hi"))
            .select(*SERIES, F.explode(F.sequence("_lo", "_hi", F.lit(step).cast("long"))).alias("step_ts"),
                    "rate"))


def utilisation_by_step(samples: DataFrame, start, end, step: int = 30,
                        lookback: int = LOOKBACK_SEC) -> DataFrame:
    """CPU utilisation per instance and step: ``100 - 100 * mean idle rate``."""
    idle = samples.where(F.col("mode") == "idle")
    rates = rates_at_steps(idle, start, end, step, lookback)
    return (rates.groupBy("instance", "step_ts")
            .agg(F.count(F.lit(1)).alias("n_cpus"), F.avg("rate").alias("_idle"))
            .select("instance", "step_ts", "n_cpus", (100.0 - 100.0 * F.col("_idle")).alias("cpu_util")))


def utilisation_summary(by_step: DataFrame) -> DataFrame:
    """Mean utilisation per instance over the steps that have one (unclamped)."""
    return by_step.groupBy("instance").agg(F.count(F.lit(1)).alias("n_steps"),
                                           F.avg("cpu_util").alias("cpu_util"))
