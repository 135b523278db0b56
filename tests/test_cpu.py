"""CPU counters and saved replies, against brute-force DuckDB statements and hand cases."""

from __future__ import annotations

import math

import pytest

from tests.conftest import  assert_close_rows, duck_rows
from wareflow.operators import counters as ctr
from wareflow.plans import cpu


def rows(df):
    return [tuple(r) for r in df.collect()]


def _series(spark, points):
    return spark.createDataFrame([("n1", "0", "idle", ts, v) for ts, v in points],
                                 "instance string, cpu string, mode string, ts long, value double")


def test_step_rates_with_reset(spark):
    s = _series(spark, [(0, 100.0), (10, 108.0), (20, 3.0), (30, 9.0)])
    got = {r["step_ts"]: r["cpu_util"] for r in ctr.utilisation_by_step(s, 0, 30, 10).collect()}
    assert set(got) == {10, 20, 30}
    assert [round(got[t], 9) for t in (10, 20, 30)] == [20.0, 70.0, 40.0]
    summary = ctr.utilisation_summary(ctr.utilisation_by_step(s, 0, 30, 10)).first()
    assert summary["n_steps"] == 3 and math.isclose(summary["cpu_util"], 130 / 3)


def test_lookback_drops_stale_pair(spark):
    s = _series(spark, [(0, 100.0), (10, 108.0), (20, 3.0), (30, 9.0)])
    got = {r["step_ts"]: r["cpu_util"] for r in ctr.utilisation_by_step(s, 319, 320, 1).collect()}
    assert list(got) == [319] and math.isclose(got[319], 40.0)


def test_cpu_during_loads_counts_steps(spark):
    from tests.conftest import DATA_ROOT
    out = cpu.run_cpu_during_loads(spark, f"{DATA_ROOT}/sf0.01").collect()
    runs = spark.read.parquet(f"{DATA_ROOT}/sf0.01/load_runs.parquet")
    assert len(out) == runs.where("status = 'ok' AND etl_sec > 0").count()
    assert any(r["n_steps"] > 0 for r in out)
    assert all((r["cpu_util"] is None) == (r["n_steps"] == 0) for r in out)


def test_cpu_during_loads_matches_brute_force(spark):
    from tests.conftest import DATA_ROOT
    data = f"{DATA_ROOT}/sf0.01"
    assert_close_rows(rows(cpu.run_cpu_during_loads(spark, data)), duck_rows(cpu.CPU_DURING_LOADS_SQL, data),
                      rel=1e-9)
