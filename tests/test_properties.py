"""Property tests: stored files are sorted; step rates equal a brute-force scan."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import MEDIUM
from wareflow.operators import counters as ctr
from wareflow.plans import loads
from wareflow.plans import warehouse as wh


def test_stored_files_are_sorted_by_the_sort_key(spark):
    loads.run_rebuild_by_month(spark, MEDIUM, table="sorted_check")
    table = spark.table(f"{wh.DEFAULT_DATABASE}.sorted_check")
    files = [r[0] for r in table.select(table["_metadata.file_path"]).distinct().collect()]
    assert files
    for path in files:
        rows = pq.ParquetFile(path.replace("file:", "")).read(columns=["date_id", "customer_id", "product_id"]).to_pylist()
        keys = [(r["date_id"] is not None, r["date_id"] or 0, r["customer_id"] is not None,
                 r["customer_id"] or 0, r["product_id"] is not None, r["product_id"] or 0) for r in rows]
        assert keys == sorted(keys)


def brute_force(samples, start, end, step, lookback=300):
    """Per step, the rate from the last two samples with ts in (t - lookback, t]."""
    out = {}
    t = start
    while t <= end:
        window = sorted((ts, v) for ts, v in samples if t - lookback < ts <= t)
        if len(window) >= 2:
            (p_ts, p_v), (c_ts, c_v) = window[-2], window[-1]
            out[t] = (c_v if c_v < p_v else c_v - p_v) / (c_ts - p_ts)
        t += step
    return out


series = st.lists(st.tuples(st.integers(0, 2000), st.floats(0, 1e4, allow_nan=False)),
                  min_size=0, max_size=40, unique_by=lambda p: p[0])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=series, start=st.integers(0, 300), step=st.sampled_from([7, 30, 45]))
def test_step_rates_equal_brute_force(spark, points, start, step):
    end = 2100
    df = spark.createDataFrame([("n", "0", "idle", ts, v) for ts, v in points],
                               "instance string, cpu string, mode string, ts long, value double")
    got = {r["step_ts"]: r["rate"] for r in ctr.rates_at_steps(df, start, end, step).collect()}
    expected = brute_force(points, start, end, step)
    assert set(got) == set(expected)
    for t, rate in expected.items():
        assert math.isclose(got[t], rate, rel_tol=1e-12, abs_tol=1e-12)
