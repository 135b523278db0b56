from __future__ import annotations

import math
import random

from wareflow.llm import topk_search

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute(rows, k=10):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:k]
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    return out


def found(spark, rows):
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    return {tuple(r) for r in topk_search.search_every_hundredth(df).collect()}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 4)
    rnd = random.Random(4)
    rows = [(i, [round(rnd.gauss(0, 0.2) * 64) / 64 for _ in range(24)]) for i in range(900)]
    rows += [(1000 + i, rows[300][1]) for i in range(60)]
    rows += [(2000, None), (2001, [None] * 24), (2002, [float("nan")] * 24), (2003, [float("inf")] * 24), (2100, [0.0] * 24)]
    assert found(spark, rows) == brute(rows)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, -0.5]), (1, [0.25, 0.0]), (2, [-1.0, 1.0])]
    assert found(spark, rows) == brute(rows)
    assert found(spark, [(100, [1.0])]) == set()
    assert found(spark, []) == set()
