"""Hand-built edge cases: reply quarantine reasons, rounding, first-instance order."""

from __future__ import annotations

import math

from wareflow.operators import counters as ctr
from wareflow.plans import cpu, operations
from wareflow.sources import tables


def test_load_report_rounds_half_away_from_zero(spark):
    runs = spark.createDataFrame(
        [(1, 1, "star", "full", 0.25), (2, 1, "star", "full", None), (3, 10, "star", "full", 0.0),
         (4, 1, "star", "full", 0.35)],
        "run_id long, scale_gb int, schema string, load_type string, etl_sec double")
    got = {r["run_id"]: (r["duration_sec"], r["throughput_gbh"])
           for r in operations.load_report(runs.withColumn("rows_loaded", runs["run_id"])).collect()}
    assert got[1] == (0.3, 14400.0) and got[2] == (None, None)
    assert got[3] == (0.0, 0.0) and got[4][0] == 0.4


def test_first_instance_sorts_by_code_point(spark):
    # Made-up node names: upper case sorts before lower case, accented after ASCII.
    points = [(ts, 100.0 + ts) for ts in (0, 10, 20)]
    rows = [(inst, "0", "idle", ts, v) for inst in ("node-b", "Node-a", "ñode") for ts, v in points]
    samples = spark.createDataFrame(rows, tables.CPU_COUNTERS_SCHEMA)
    first = cpu.first_instance(cpu.cpu_utilisation(ctr.clean_samples(samples), 20, minutes=1, step=10)).first()
    assert first["instance"] == "Node-a" and first["n_steps"] == 2
