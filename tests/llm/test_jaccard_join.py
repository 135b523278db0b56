from __future__ import annotations

import random
import re

from wareflow.llm import jaccard_join
from wareflow.llm.components import connected_components


def brute_components(rows, percent=75):
    sets = {}
    for key, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {(k, len(sets[k]), root(k)) for k in keys}


def corpus(seed: int):
    """Made-up documents: random texts, edited copies, chains of edits, shared passages, odd rows."""
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(300)]
    passage = " ".join(rnd.choices(vocab, k=40))
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three", "a b c d e", "É a b c d", "é a b c d"]
    for _ in range(12):
        base = rnd.choices(vocab, k=rnd.randint(20, 200))
        texts += [" ".join(base), passage + "\n" + " ".join(base), " ".join(base).upper()]
        for _ in range(12):
            copy = list(base) if rnd.random() < 0.5 else copy_of
            copy_of = list(copy)
            for _ in range(rnd.randint(1, 4)):
                copy_of[rnd.randrange(len(copy_of))] = rnd.choice(vocab)
            texts.append(" ".join(copy_of))
        copy_of = base
    return [(i * 3 + 1, t) for i, t in enumerate(rnd.sample(texts, len(texts)))]


def joined(spark, rows):
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, component string")
    return {tuple(r) for r in jaccard_join.jaccard_components(df).collect()}


def test_components_equal_all_pairs(spark):
    rows = corpus(1)
    assert joined(spark, rows) == brute_components(rows)


def test_large_edited_group_without_a_common_original(spark):
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(300):
        copy = list(base)
        for at in rnd.sample(range(90), rnd.randint(1, 5)):
            copy[at] = f"x{rnd.randrange(50)}"
        rows.append((i, " ".join(copy)))
    assert joined(spark, rows) == brute_components(rows)


def test_empty_table(spark):
    assert joined(spark, []) == set()


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 340)]
    df = spark.createDataFrame(chain + star + [(5, 5), (9, 8), (8, 9)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(df).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(300, 340)]} | {5: 5, 8: 8, 9: 8}
