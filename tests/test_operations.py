"""Operational analytics: load reports, latency statistics, scores, fits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import MEDIUM, assert_close_rows, duck_rows
from wareflow.operators.stats import describe, exact_quantiles, linear_fit, value_blocks
from wareflow.plans import operations as ops
from wareflow.plans import revisions as rev


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("job,sql", [
    (ops.run_load_report, ops.LOAD_REPORT_SQL),
    (ops.run_latency_profile, ops.LATENCY_PROFILE_SQL),
    (ops.run_latency_by_query, ops.LATENCY_BY_QUERY_SQL),
    (ops.run_mean_latency_per_run, ops.MEAN_LATENCY_PER_RUN_SQL),
    (ops.run_efficiency_absolute, ops.EFFICIENCY_ABSOLUTE_SQL),
    (ops.run_efficiency_relative, ops.EFFICIENCY_RELATIVE_SQL),
    (ops.run_layout_comparison, ops.LAYOUT_COMPARISON_SQL),
    (ops.run_layout_comparison_by_scale, ops.LAYOUT_COMPARISON_BY_SCALE_SQL),
    (ops.run_load_time_model, ops.LOAD_TIME_MODEL_SQL),
    (rev.run_revision_latest, rev.REVISION_LATEST_SQL),
    (rev.run_revision_ties, rev.REVISION_TIES_SQL),
    (rev.run_late_revisions, rev.LATE_REVISIONS_SQL),
    (rev.run_revision_batch_summary, rev.REVISION_BATCH_SUMMARY_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_matches_duckdb(spark, job, sql):
    assert_close_rows(rows(job(spark, MEDIUM)), duck_rows(sql, MEDIUM), rel=1e-7)


def test_quartiles_interpolate_between_ranks(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [4, 1, 3, 2]] + [("b", 7.0)], "k string, v double")
    got = {r["k"]: r for r in describe(df.repartition(3), ["k"], "v").collect()}
    assert (got["a"]["p25"], got["a"]["p50"], got["a"]["p75"]) == (1.75, 2.5, 3.25)
    assert math.isclose(got["a"]["std"], 1.2909944487, rel_tol=1e-9)
    assert got["b"]["std"] is None and got["b"]["p50"] == 7.0


def test_exact_quantiles_span_many_partitions(spark):
    import numpy as np

    df = spark.range(0, 20001).select((F.col("id") % 3).alias("k"), F.rand(5).alias("v")).repartition(7)
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", [0.1, 0.5, 0.99]).collect()}
    local = {}
    for k, v in df.collect():
        local.setdefault(k, []).append(v)
    for k, values in local.items():
        for q in [0.1, 0.5, 0.99]:
            assert math.isclose(got[k][f"q{q}"], float(np.quantile(values, q)), rel_tol=1e-12)


def test_quantiles_of_a_group_with_mostly_equal_values(spark):
    import numpy as np

    # 90 % of the rows of one group share a value; another group has no key.
    df = spark.range(20_000).select(
        F.when(F.col("id") % 4 > 0, F.lit("hot")).alias("k"),
        F.when(F.col("id") % 10 > 0, F.lit(5.0)).otherwise(F.col("id") / 1000).alias("v"))
    local = {}
    for k, v in df.collect():
        local.setdefault(k, []).append(v)
    got = {r["k"]: r for r in describe(df, ["k"], "v").collect()}
    assert set(got) == {"hot", None}
    for k, values in local.items():
        assert got[k]["count"] == len(values)
        assert np.allclose([got[k][c] for c in ("p25", "p50", "p75")], np.quantile(values, [0.25, 0.5, 0.75]))
    tails = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", [0.0, 0.01, 0.97, 1.0]).collect()}
    for k, values in local.items():
        assert np.allclose(list(tails[k])[1:], np.quantile(values, [0.0, 0.01, 0.97, 1.0]))
    assert max(r["count"] for r in value_blocks(df, ["k"], "v").groupBy("block").count().collect()) < 2000


def test_approx_quantiles_within_rank_bound(spark):
    from tests.conftest import DATA_ROOT
    data = f"{DATA_ROOT}/sf0.1"
    got = ops.run_approx_latency_quantiles(spark, data).collect()
    valid = {}
    for r in ops.valid_durations(ops._timings(spark, data)).select("type", "query_no", "duration_sec").collect():
        valid.setdefault((r[0], r[1]), []).append(r[2])
    for r in got:
        values = sorted(valid[(r["type"], r["query_no"])])
        n = len(values)
        assert r["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(x - exact) for x in ranks) <= max(1, 0.01 * n)


def test_relative_score_example_rows(spark):
    # The three example measurements of the layout comparison.
    m = spark.createDataFrame([("star", 120.0, 0.5, 300.0), ("snowflake", 180.0, 1.2, 200.0),
                               ("normalized", 250.0, 1.8, 150.0)],
                              "schema string, etl_time double, query_time double, throughput double")
    got = {r["schema"]: r["e_relative"] for r in ops.efficiency_relative(m).collect()}
    assert [round(got[s], 6) for s in ["star", "snowflake", "normalized"]] == [1.0, 0.665011, 0.498528]


def test_absolute_score_and_zero_duration(spark):
    runs = spark.createDataFrame(
        [(1, 1, "star", "full", 120.0), (2, 1, "star", "full", 0.0)],
        "run_id long, scale_gb int, schema string, load_type string, etl_sec double")
    timings = spark.createDataFrame([(1, 1, 1, 0.5), (2, 2, 1, 0.5)],
                                    "timing_id long, run_id long, query_no int, duration_sec double")
    got = {r["run_id"]: r for r in ops.efficiency_absolute(runs, timings).collect()}
    assert got[1]["throughput_gbh"] == 30.0 and got[1]["e_score"] == 12.69
    assert got[2]["throughput_gbh"] == 0.0 and got[2]["e_score"] is None


def test_linear_fit_needs_two_distinct_x(spark):
    df = spark.createDataFrame([("a", 1.0, 3.0), ("a", 2.0, 5.0), ("a", 3.0, 7.0), ("b", 1.0, 2.0),
                                ("b", 1.0, 4.0)], "k string, x double, y double")
    got = {r["k"]: r for r in linear_fit(df, ["k"], "x", "y").collect()}
    assert math.isclose(got["a"]["slope"], 2.0) and math.isclose(got["a"]["intercept"], 1.0)
    assert math.isclose(got["a"]["r2"], 1.0)
    assert got["b"]["slope"] is None and got["b"]["n_runs"] == 2


def test_approx_distinct_customers_within_five_percent(spark):
    from tests.conftest import DATA_ROOT
    from pyspark.sql import functions as F

    from wareflow.plans import layouts
    from wareflow.sources import tables

    data = f"{DATA_ROOT}/sf0.1"
    got = {(r["year"], r["month"]): r for r in layouts.run_approx_distinct_customers_monthly(spark, data).collect()}
    exact = (tables.sales(spark, data).where(F.col("customer_id").isNotNull())
             .join(tables.dates(spark, data), "date_id")
             .groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d"))
             .collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r["year"], r["month"])]
        assert g["n_rows"] == r["n"]
        assert abs(g["n_customers"] - r["d"]) <= 0.05 * r["d"]


def test_top_products_counts_are_exact(spark):
    from tests.conftest import DATA_ROOT
    from pyspark.sql import functions as F

    from wareflow.plans import layouts
    from wareflow.sources import tables

    data = f"{DATA_ROOT}/sf0.1"
    got = [tuple(r) for r in layouts.run_approx_top_products(spark, data).collect()]
    counts = (tables.sales(spark, data).where(F.col("product_id").isNotNull())
              .groupBy("product_id").count().collect())
    expected = sorted(((r[0], r[1]) for r in counts), key=lambda p: (-p[1], p[0]))[:10]
    assert got == expected and got[0][0] == 1207
