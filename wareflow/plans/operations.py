"""Operational analytics of the warehouse: load runs and query timings.

Inputs are the load log (one row per load run) and the query timing log
(one row per timed execution of a benchmark query).  Timing log lines can
be written twice; a repeated ``timing_id`` counts once, and only non-null,
non-NaN durations are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.functions.numeric import round_half_away
from wareflow.functions.scoring import absolute_score, relative_raw_score, throughput_gbh
from wareflow.operators.stats import describe, linear_fit
from wareflow.sources import tables

HISTORY_COLUMNS = ["run_id", "scale_gb", "schema", "etl_sec", "throughput_gbh", "query_sec", "e_score"]


def valid_durations(timings: DataFrame) -> DataFrame:
    """Executions with a usable duration, each ``timing_id`` once."""
    return (timings.where(F.col("duration_sec").isNotNull() & ~F.isnan("duration_sec"))
            .dropDuplicates(["timing_id"]))


def load_report(runs: DataFrame) -> DataFrame:
    """Rows loaded, rounded duration and throughput in GB per hour of every run."""
    return runs.select(
        "run_id", "load_type", "schema", "scale_gb", "rows_loaded",
        round_half_away("etl_sec", 1).alias("duration_sec"),
        round_half_away(throughput_gbh(F.col("scale_gb"), F.col("etl_sec")), 1).alias("throughput_gbh"))


def latency_profile(timings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Latency summary per tier (or per ``keys``): count, mean, std, min, quartiles, max."""
    return describe(valid_durations(timings), keys or ["type"], "duration_sec")


def approx_latency_quantiles(timings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 per benchmark query from a bounded-size sketch.

    The sketch's rank error is at most ``n / accuracy`` per group.
    """
    valid = valid_durations(timings)
    return (valid.groupBy("type", "query_no")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy).alias("_q"))
            .select("type", "query_no", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def mean_latency_per_run(timings: DataFrame) -> DataFrame:
    return (valid_durations(timings).where(F.col("run_id").isNotNull())
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_executions"),
                                   F.avg("duration_sec").alias("mean_sec")))


def efficiency_absolute(runs: DataFrame, timings: DataFrame) -> DataFrame:
    """Score ``E`` of every full load run; the history rows of the experiment.

    ``query_sec`` is the run's mean count-query (query 1) latency.
    """
    full = runs.where((F.col("load_type") == "full") & F.col("etl_sec").isNotNull())
    count_query = (valid_durations(timings).where(F.col("query_no") == 1)
                   .groupBy("run_id").agg(F.avg("duration_sec").alias("query_sec")))
    scored = (full.join(count_query, "run_id", "left")
              .withColumn("throughput_gbh", throughput_gbh(F.col("scale_gb"), F.col("etl_sec"))))
    scored = scored.withColumn("e_score", absolute_score(F.col("etl_sec"), F.col("query_sec"),
                                                         F.col("throughput_gbh")))
    return scored.select(
        "run_id", "scale_gb", "schema",
        round_half_away("etl_sec", 1).alias("etl_sec"),
        round_half_away("throughput_gbh", 1).alias("throughput_gbh"),
        round_half_away("query_sec", 3).alias("query_sec"),
        round_half_away("e_score", 5).alias("e_score"))


def layout_measurements(runs: DataFrame, timings: DataFrame) -> DataFrame:
    """Per layout: mean load time, pooled mean query time, mean throughput."""
    full = runs.where((F.col("load_type") == "full") & (F.col("etl_sec") > 0))
    per_schema = full.groupBy("schema").agg(
        F.avg("etl_sec").alias("etl_time"),
        F.avg(F.col("scale_gb") * 3600.0 / F.col("etl_sec")).alias("throughput"))
    queries = (valid_durations(timings).join(full.select("run_id", "schema"), "run_id")
               .groupBy("schema").agg(F.avg("duration_sec").alias("query_time")))
    return per_schema.join(queries, "schema", "left").select("schema", "etl_time", "query_time", "throughput")


def efficiency_relative(measurements: DataFrame) -> DataFrame:
    """Relative score per layout: the weighted score divided by the best layout's.

    The best score is a window maximum over the few layout rows, so the plan runs once.
    """
    raw = measurements.withColumn("_raw", relative_raw_score(F.col("etl_time"), F.col("query_time"),
                                                             F.col("throughput")))
    relative = F.col("_raw") / F.max("_raw").over(Window.partitionBy(F.lit(0)))
    return raw.select("schema", "etl_time", "query_time", "throughput", relative.alias("e_relative"))


def layout_comparison(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per layout (or per ``keys``): number of runs and means of the scored figures."""
    return history.groupBy(*(keys or ["schema"])).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("e_score").alias("mean_e_score"), F.avg("etl_sec").alias("mean_etl_sec"),
        F.avg("throughput_gbh").alias("mean_throughput_gbh"), F.avg("query_sec").alias("mean_query_sec"))


def load_time_model(runs: DataFrame) -> DataFrame:
    """Least-squares load time as a function of rows loaded, per layout."""
    training = runs.where((F.col("status") == "ok") & (F.col("etl_sec") > 0))
    return linear_fit(training.select("schema", F.col("rows_loaded").cast("double").alias("x"),
                                      F.col("etl_sec").alias("y")), ["schema"], "x", "y")


# ------------------------------------------------------------ jobs on a data folder

def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_input(spark, data_dir, "load_runs")


def _timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_input(spark, data_dir, "query_timings")


def run_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_report(_runs(spark, data_dir))


def run_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_profile(_timings(spark, data_dir))


def run_latency_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_profile(_timings(spark, data_dir), ["type", "query_no"])


def run_approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_latency_quantiles(_timings(spark, data_dir))


def run_mean_latency_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_latency_per_run(_timings(spark, data_dir))


def run_efficiency_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency_absolute(_runs(spark, data_dir), _timings(spark, data_dir))


def run_efficiency_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    return efficiency_relative(layout_measurements(_runs(spark, data_dir), _timings(spark, data_dir)))


def run_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_comparison(run_efficiency_absolute(spark, data_dir))


def run_layout_comparison_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_comparison(run_efficiency_absolute(spark, data_dir), ["scale_gb", "schema"])


def run_load_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_time_model(_runs(spark, data_dir))


VALID_DURATIONS_SQL = """
SELECT DISTINCT ON (timing_id) * FROM query_timings
WHERE duration_sec IS NOT NULL AND NOT isnan(CAST(CAST(duration_sec AS VARCHAR) AS DOUBLE))
"""

LOAD_REPORT_SQL = """
SELECT run_id, load_type, schema, scale_gb, rows_loaded, round(etl_sec, 1) AS duration_sec,
       round(CASE WHEN etl_sec IS NULL THEN NULL WHEN etl_sec <= 0 THEN 0
                  ELSE scale_gb * 3600.0 / etl_sec END, 1) AS throughput_gbh
FROM load_runs
"""

LATENCY_PROFILE_SQL = f"""
SELECT type, count(*) AS count, avg(duration_sec) AS mean, stddev_samp(duration_sec) AS std,
       min(duration_sec) AS min, quantile_cont(duration_sec, 0.25) AS p25,
       quantile_cont(duration_sec, 0.5) AS p50, quantile_cont(duration_sec, 0.75) AS p75,
       max(duration_sec) AS max
FROM ({VALID_DURATIONS_SQL}) v GROUP BY type
"""

LATENCY_BY_QUERY_SQL = f"""
SELECT type, query_no, count(*) AS count, avg(duration_sec) AS mean, stddev_samp(duration_sec) AS std,
       min(duration_sec) AS min, quantile_cont(duration_sec, 0.25) AS p25,
       quantile_cont(duration_sec, 0.5) AS p50, quantile_cont(duration_sec, 0.75) AS p75,
       max(duration_sec) AS max
FROM ({VALID_DURATIONS_SQL}) v GROUP BY type, query_no
"""

MEAN_LATENCY_PER_RUN_SQL = f"""
SELECT run_id, count(*) AS n_executions, avg(duration_sec) AS mean_sec
FROM ({VALID_DURATIONS_SQL}) v WHERE run_id IS NOT NULL GROUP BY run_id
"""

EFFICIENCY_ABSOLUTE_SQL = f"""
WITH q AS (SELECT run_id, avg(duration_sec) AS query_sec FROM ({VALID_DURATIONS_SQL}) v
           WHERE query_no = 1 GROUP BY run_id),
r AS (SELECT l.run_id, l.scale_gb, l.schema, l.etl_sec, q.query_sec,
             CASE WHEN l.etl_sec <= 0 THEN 0 ELSE l.scale_gb * 3600.0 / l.etl_sec END AS tp
      FROM load_runs l LEFT JOIN q ON l.run_id = q.run_id
      WHERE l.load_type = 'full' AND l.etl_sec IS NOT NULL)
SELECT run_id, scale_gb, schema, round(etl_sec, 1) AS etl_sec, round(tp, 1) AS throughput_gbh,
       round(query_sec, 3) AS query_sec,
       round(CASE WHEN etl_sec > 0 AND query_sec IS NOT NULL AND query_sec <> 0
                  THEN 0.4 / (etl_sec / 3600) + 0.3 / query_sec + 0.3 * tp / 100 END, 5) AS e_score
FROM r
"""

EFFICIENCY_RELATIVE_SQL = f"""
WITH f AS (SELECT * FROM load_runs WHERE load_type = 'full' AND etl_sec > 0),
m AS (SELECT schema, avg(etl_sec) AS etl_time, avg(scale_gb * 3600.0 / etl_sec) AS throughput
      FROM f GROUP BY schema),
q AS (SELECT f.schema, avg(v.duration_sec) AS query_time
      FROM ({VALID_DURATIONS_SQL}) v JOIN f ON v.run_id = f.run_id GROUP BY f.schema),
s AS (SELECT m.schema, m.etl_time, q.query_time, m.throughput,
             CASE WHEN q.query_time IS NOT NULL AND q.query_time <> 0
                  THEN 0.4 / m.etl_time + 0.3 / q.query_time + 0.3 * m.throughput END AS raw
      FROM m LEFT JOIN q ON m.schema = q.schema)
SELECT schema, etl_time, query_time, throughput, raw / (SELECT max(raw) FROM s) AS e_relative FROM s
"""

LAYOUT_COMPARISON_SQL = f"""
SELECT schema, count(*) AS n_runs, avg(e_score) AS mean_e_score, avg(etl_sec) AS mean_etl_sec,
       avg(throughput_gbh) AS mean_throughput_gbh, avg(query_sec) AS mean_query_sec
FROM ({EFFICIENCY_ABSOLUTE_SQL}) h GROUP BY schema
"""

LAYOUT_COMPARISON_BY_SCALE_SQL = f"""
SELECT scale_gb, schema, count(*) AS n_runs, avg(e_score) AS mean_e_score,
       avg(etl_sec) AS mean_etl_sec, avg(throughput_gbh) AS mean_throughput_gbh,
       avg(query_sec) AS mean_query_sec
FROM ({EFFICIENCY_ABSOLUTE_SQL}) h GROUP BY scale_gb, schema
"""

LOAD_TIME_MODEL_SQL = """
SELECT schema, count(*) AS n_runs,
       CASE WHEN count(DISTINCT rows_loaded) >= 2 THEN regr_intercept(etl_sec, rows_loaded) END AS intercept,
       CASE WHEN count(DISTINCT rows_loaded) >= 2 THEN regr_slope(etl_sec, rows_loaded) END AS slope,
       CASE WHEN count(DISTINCT rows_loaded) >= 2 THEN regr_r2(etl_sec, rows_loaded) END AS r2
FROM load_runs WHERE status = 'ok' AND etl_sec > 0 GROUP BY schema
"""
