"""Rows with a partner always pass the key filter, most others don't, and none gets lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from wareflow.operators import key_filter


def test_split_keeps_every_row_on_one_side(spark):
    rows = spark.range(20_000).select((F.col("id") - 5_000).alias("a"), F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("b"))
    for keys in (rows.where("a % 50 = 0"), rows.where("a = 3"), rows.where("false")):
        near, far = key_filter.split_by_keys(rows, ["a", "b"], keys)
        wanted = {tuple(r) for r in keys.collect()}
        near, far = [tuple(r) for r in near.collect()], [tuple(r) for r in far.collect()]
        assert wanted <= set(near) and len(near) <= len(wanted) + 0.05 * 20_000
        assert sorted(near + far, key=str) == sorted((tuple(r) for r in rows.collect()), key=str)


def test_full_filter_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MOST_BITS", 12)
    rows = spark.range(30_000)
    near, far = key_filter.split_by_keys(rows, ["id"], rows.where("id % 2 = 0"))
    assert near.where("id % 2 = 0").count() == 15_000 and near.count() + far.count() == 30_000
