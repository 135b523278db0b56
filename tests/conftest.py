"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

from wareflow.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    extra = {"spark.sql.warehouse.dir": str(warehouse), "spark.driver.memory": "4g"}
    session = build_session("local[4]", "wareflow-tests", shuffle_partitions=8, extra_conf=extra)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL with every Parquet table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_rows_match(actual, expected, ordered: bool = False, places: int = 6):
    """Compare row lists; doubles to ``places`` decimals, decimals exactly."""
    a = [tuple(_norm(v, places) for v in r) for r in actual]
    e = [tuple(_norm(v, places) for v in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def _loose_key(row):
    return _key(tuple(float(f"{v:.6g}") if isinstance(v, float) and not math.isnan(v) else v
                      for v in row))


def assert_close_rows(actual, expected, rel: float = 1e-9, ordered: bool = False):
    """Compare row lists allowing a relative tolerance on doubles."""
    if not ordered:
        actual = sorted(actual, key=_loose_key)
        expected = sorted(expected, key=_loose_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for x, y in zip(actual, expected):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, f"{x} != {y}"
                elif math.isnan(u) or math.isnan(v):
                    assert math.isnan(u) and math.isnan(v), f"{x} != {y}"
                else:
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), f"{x} != {y}"
            elif isinstance(u, Decimal) or isinstance(v, Decimal):
                assert Decimal(u) == Decimal(v), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"
