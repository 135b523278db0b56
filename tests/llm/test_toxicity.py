from __future__ import annotations

import random
import zlib

import pytest

from wareflow.llm import toxicity

# Invented syllables and invented insults; no real language or person is meant.
SYLLABLES = {"aa": ["ba", "do", "ki", "lu", "me", "no"], "bb": ["ßer", "çon", "üth", "éra", "gör", "ñal"]}
INSULTS = {"aa": ["zworgik", "zworgum", "zworgat", "fnibbel"], "bb": ["qüxarn", "qüxarl", "xyloff", "xylorn"]}


def made_up(seed, count):
    rnd = random.Random(seed)
    for key in range(count):
        lang = rnd.choice(["aa", "bb"])
        words = ["".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 5))) for _ in range(rnd.choice([3, 30, 400]))]
        toxic = int(rnd.random() < 0.3)
        for _ in range(toxic * 2):
            words.insert(rnd.randrange(len(words) + 1), rnd.choice(INSULTS[lang]).title() + rnd.choice(["", ",", "!"]))
        yield key, " ".join(words), lang, toxic


@pytest.fixture(scope="module")
def scored(spark):
    rows = list(made_up(1, 1500))
    odd = [(-1, None), (-2, ""), (-3, "12 !"), (-4, "ba " * 40_000 + "zworgik fnibbel"), (-5, "ba do"), (-6, "ba do"), (-7, "ba " * 40_000)]
    docs = spark.createDataFrame([(*r[:3], 0.5) for r in rows] + [(*r, None, 0.5) for r in odd],
                                 "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(-3, None), (9_999, 1)], "doc_id long, toxic int")
    return rows, {r["doc_id"]: r for r in toxicity.score_documents(docs, labels).collect()}


def test_held_out_texts(scored):
    rows, found = scored
    assert len(found) == len(rows) + 7
    own = [(r[3], found[r[0]]["predicted"]) for r in rows if found[r[0]]["held_out"]]
    assert len(own) > 250 and sum(a == b for a, b in own) >= 0.98 * len(own)


def test_odd_texts(scored):
    _, found = scored
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in found.values())
    assert found[-1]["score"] == found[-2]["score"] == found[-3]["score"] < 0.5
    assert found[-4]["predicted"] == 1 and found[-7]["predicted"] == 0 and found[-5]["score"] == found[-6]["score"]


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "ba", None), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {r["predicted"] for r in toxicity.score_documents(docs, labels).collect()} == {0}
    assert toxicity.score_documents(docs.limit(0), labels).collect() == []


def test_long_texts_are_learned_from(spark):
    # Made up: the insult stands in long texts only, apart from those whose labels aren't learned from.
    rnd = random.Random(3)
    rows = []
    for key in range(600):
        toxic, held = key % 4 == 0, zlib.crc32(str(key).encode()) % 5 == 0
        words = ["".join(rnd.choices(SYLLABLES["aa"], k=3)) for _ in range(2500 if toxic and not held else 40)]
        rows.append((key, " ".join([*words[:20], *["zworgik"] * toxic, *words[20:]]), "aa", int(toxic), held))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_documents(docs, labels).collect()}
    assert {found[r[0]] == r[3] for r in rows if r[4]} == {True}


def test_thresholds_and_training_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_TEXTS", 300)
    rows = list(made_up(2, 1000))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    one, other = ({r["doc_id"]: r["score"] for r in toxicity.score_documents(docs.repartition(n), labels).collect()} for n in (2, 7))
    assert one == other and sum((one[r[0]] >= 0.5) == r[3] for r in rows) >= 0.98 * len(rows)
