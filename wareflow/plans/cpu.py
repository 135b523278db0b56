"""CPU utilisation of the warehouse nodes from idle-time counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.operators import counters as ctr
from wareflow.sources import tables


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.clean_samples(tables.read_input(spark, data_dir, "cpu_counters"))


def time_span(df: DataFrame) -> tuple[int, int]:
    """First and last sample time (one small aggregate); 0 and 0 without samples."""
    row = df.agg(F.min("ts"), F.max("ts")).first()
    return int(row[0] or 0), int(row[1] or 0)


def cpu_utilisation(clean: DataFrame, end: int, minutes: int = 10, step: int = 30) -> DataFrame:
    """Mean utilisation per node over the ``minutes`` before ``end``, every 30 s."""
    start = end - 60 * minutes
    recent = clean.where((F.col("ts") > start - ctr.LOOKBACK_SEC) & (F.col("ts") <= end))
    by_step = ctr.utilisation_by_step(recent, start, end, step)
    return ctr.utilisation_summary(by_step)


def first_instance(summary: DataFrame) -> DataFrame:
    """The row of the instance whose name sorts first (code points)."""
    return summary.orderBy("instance").limit(1)


def cpu_during_loads(runs: DataFrame, clean: DataFrame, step: int = 30) -> DataFrame:
    """Mean utilisation of each load's node at the 30-second steps while it ran."""
    ok = runs.where((F.col("status") == "ok") & (F.col("etl_sec") > 0)).select(
        "run_id", "instance", (F.unix_micros("started_at") / 1e6).alias("_s"), "etl_sec")
    lo = (F.ceil(F.col("_s") / step) * step).cast("long")
    hi = (F.floor((F.col("_s") + F.col("etl_sec")) / step) * step).cast("long")
    steps = (ok.select("run_id", "instance", lo.alias("_lo"), hi.alias("_hi"))
             .where(F.col("_lo") <= F.col("_hi"))
             .select("run_id", "instance",
                     F.explode(F.sequence("_lo", "_hi", F.lit(step).cast("long"))).alias("step_ts")))
    first, last = time_span(clean)
    grid = ctr.utilisation_by_step(clean, (first // step) * step, last + ctr.LOOKBACK_SEC, step)
    during = (steps.join(grid.select("instance", "step_ts", "cpu_util"), ["instance", "step_ts"])
              .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_steps"), F.avg("cpu_util").alias("cpu_util")))
    return (ok.select("run_id", "instance").join(during, "run_id", "left")
            .select("run_id", "instance", F.coalesce("n_steps", F.lit(0)).cast("long").alias("n_steps"),
                    "cpu_util"))


# ------------------------------------------------------------ jobs on a data folder

def run_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.counter_rates(samples(spark, data_dir))


def run_counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr.counter_resets(samples(spark, data_dir))


def run_counter_gaps(spark: SparkSession, data_dir: str, max_gap: int = ctr.LOOKBACK_SEC) -> DataFrame:
    return ctr.counter_gaps(samples(spark, data_dir), max_gap)


def run_cpu_by_step(spark: SparkSession, data_dir: str, start: int | None = None,
                    end: int | None = None, step: int = 30) -> DataFrame:
    """Utilisation per node and step; the range defaults to the whole sample span."""
    clean = samples(spark, data_dir)
    if start is None or end is None:
        first, last = time_span(clean)
        start = first if start is None else start
        end = last if end is None else end
    return ctr.utilisation_by_step(clean, start, end, step)


def run_cpu_utilisation(spark: SparkSession, data_dir: str, end: int | None = None,
                        minutes: int = 10) -> DataFrame:
    """Trailing-window utilisation per node; ``end`` defaults to the newest sample.

    The window's time range filters the stored samples before copies are removed, so
    the scan skips older files and row groups.
    """
    stored = tables.read_input(spark, data_dir, "cpu_counters")
    end = time_span(stored.where(~F.isnan("value")))[1] if end is None else end
    recent = stored.where((F.col("ts") > end - 60 * minutes - ctr.LOOKBACK_SEC) & (F.col("ts") <= end))
    return cpu_utilisation(ctr.clean_samples(recent), end, minutes)


def run_cpu_first_instance(spark: SparkSession, data_dir: str, end: int | None = None,
                           minutes: int = 10) -> DataFrame:
    return first_instance(run_cpu_utilisation(spark, data_dir, end, minutes))


def run_cpu_during_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return cpu_during_loads(tables.read_input(spark, data_dir, "load_runs"), samples(spark, data_dir))


# Expected results as DuckDB SQL.  Parquet statistics carry no NaN count, and DuckDB's
# statistics propagation then drops a NaN test on a scanned column; testing
# the value after a round trip through text keeps the test honest.
CLEAN_SAMPLES_SQL = """
SELECT DISTINCT instance, cpu, mode, ts, value FROM cpu_counters WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))
"""

COUNTER_RATE_SQL = f"""
WITH s AS ({CLEAN_SAMPLES_SQL}),
p AS (SELECT *, lag(ts) OVER (PARTITION BY instance, cpu, mode ORDER BY ts) AS pts,
             lag(value) OVER (PARTITION BY instance, cpu, mode ORDER BY ts) AS pv FROM s)
SELECT instance, cpu, mode, ts,
       CASE WHEN value < pv THEN value ELSE value - pv END / (ts - pts) AS rate
FROM p WHERE pts IS NOT NULL
"""

COUNTER_RESETS_SQL = f"""
WITH s AS ({CLEAN_SAMPLES_SQL}),
p AS (SELECT *, lag(value) OVER (PARTITION BY instance, cpu, mode ORDER BY ts) AS pv FROM s)
SELECT instance, cpu, mode, count(*) AS n_samples, count(*) FILTER (WHERE value < pv) AS n_resets
FROM p GROUP BY instance, cpu, mode
"""

COUNTER_GAPS_SQL = f"""
WITH s AS ({CLEAN_SAMPLES_SQL}),
p AS (SELECT *, lag(ts) OVER (PARTITION BY instance, cpu, mode ORDER BY ts) AS pts FROM s)
SELECT instance, cpu, mode, pts AS gap_start, ts AS gap_end, ts - pts AS gap_sec
FROM p WHERE ts - pts > 300
"""


def utilisation_by_step_sql(start: str, end: str, step: int = 30) -> str:
    """Brute-force DuckDB statement: for every step, the last two samples in the lookback."""
    return f"""
WITH s AS (SELECT * FROM ({CLEAN_SAMPLES_SQL}) c WHERE mode = 'idle'),
steps AS (SELECT * FROM range({start}, ({end}) + 1, {step}) r(t)),
inwin AS (SELECT s.*, steps.t,
                 row_number() OVER (PARTITION BY instance, cpu, mode, t ORDER BY ts DESC) AS rn
          FROM s JOIN steps ON s.ts > steps.t - 300 AND s.ts <= steps.t),
two AS (SELECT a.instance, a.t,
               CASE WHEN a.value < b.value THEN a.value ELSE a.value - b.value END / (a.ts - b.ts) AS rate
        FROM inwin a JOIN inwin b ON a.instance = b.instance AND a.cpu = b.cpu AND a.mode = b.mode
                                  AND a.t = b.t AND a.rn = 1 AND b.rn = 2)
SELECT instance, t AS step_ts, count(*) AS n_cpus, 100 - 100 * avg(rate) AS cpu_util
FROM two GROUP BY instance, t
"""


CPU_BY_STEP_SQL = utilisation_by_step_sql(
    "(SELECT min(ts) FROM cpu_counters WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)))",
    "(SELECT max(ts) FROM cpu_counters WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)))")

CPU_UTILISATION_SQL = f"""
SELECT instance, count(*) AS n_steps, avg(cpu_util) AS cpu_util FROM ({utilisation_by_step_sql(
    "(SELECT max(ts) - 600 FROM cpu_counters WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)))",
    "(SELECT max(ts) FROM cpu_counters WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)))")}) u GROUP BY instance
"""

CPU_FIRST_INSTANCE_SQL = f"SELECT * FROM ({CPU_UTILISATION_SQL}) c ORDER BY instance LIMIT 1"

CPU_DURING_LOADS_SQL = f"""
WITH g AS ({utilisation_by_step_sql(
    "(SELECT CAST(floor(min(ts) / 30) * 30 AS BIGINT) FROM cpu_counters)",
    "(SELECT max(ts) + 300 FROM cpu_counters)")}),
r AS (SELECT run_id, instance, epoch_us(started_at) / 1e6 AS s, etl_sec FROM load_runs
      WHERE status = 'ok' AND etl_sec > 0),
st AS (SELECT r.run_id, r.instance, t.step_ts
       FROM r, LATERAL (SELECT unnest(range(CAST(ceil(r.s / 30) * 30 AS BIGINT),
                                            CAST(floor((r.s + r.etl_sec) / 30) * 30 AS BIGINT) + 1, 30))
                        AS step_ts) t)
SELECT r.run_id, r.instance, count(g.cpu_util) AS n_steps, avg(g.cpu_util) AS cpu_util
FROM r LEFT JOIN st ON r.run_id = st.run_id
       LEFT JOIN g ON g.instance = st.instance AND g.step_ts = st.step_ts
GROUP BY r.run_id, r.instance
"""
