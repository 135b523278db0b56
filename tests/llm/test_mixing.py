from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from wareflow.llm import mixing


def sainte_lague(votes: dict, seats: int) -> Counter:
    """Deal seats one by one to the highest quotient."""
    won = Counter()
    for _ in range(seats):
        won[max(sorted(votes), key=lambda p: votes[p] / (2 * won[p] + 1))] += 1
    return won


def test_apportion_equals_dealing_one_by_one(spark):
    votes = {"a": 5300.0, "b": 2400.0, "c": 2313.0, "d": 7.0, "e": 911.0, "f": 3.0, "g": 1000.0, "h": 0.0}
    for seats in (1, 3, 10, 37, 500):
        df = spark.createDataFrame([(1, p, v) for p, v in votes.items()], "pool int, party string, votes double")
        got = {r["party"]: r["quota"] for r in mixing.apportion(df, F.lit(seats), ["party"], ["pool"]).collect()}
        assert got == {p: sainte_lague(votes, seats)[p] for p in votes}


def test_targets_reshare_what_capped_sources_leave(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, "d": 0, None: 500}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: (r["weight"], r["target"]) for r in mixing.capped_targets(mixing.cyclic_weights(df)).collect()}
    assert {s: w for s, (w, _) in got.items()} == {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    targets = {s: t for s, (_, t) in got.items()}
    # 1610 words, 2415 to deal: a, c and d stop at 200, 20 and 0; b and null then get 1097.5 each, so null stops at 1000.
    assert targets == {"a": 200, "b": 1195, "c": 20, "d": 0, None: 1000}


def test_mix_meets_targets_and_is_repeatable(spark):
    rows = [(i, "w " * (1 + i * 37 % 400), ["x", "y", None][i % 3], "extra") for i in range(900)]
    rows += [(1000, None, "x", ""), (1001, "", "y", ""), (1002, "word " * 30_000, "z", ""), (1003, "\u00a0 a\tb\n", "x", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    first = mixing.mix_documents(spark, docs).collect()
    again = mixing.mix_documents(spark, docs.repartition(13)).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    assert len(first) == len(rows)
    by_id = {r["doc_id"]: r for r in first}
    assert (by_id[1000]["size"], by_id[1001]["size"], by_id[1003]["size"]) == (0, 0, 3)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in first)
    for source in ("x", "y", "z", None):
        mine = [r for r in first if r["source"] == source]
        assert sum(r["size"] for r in mine) == mine[0]["source_size"]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 200


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_documents(spark, docs).collect() == []
