from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

from tests.conftest import SMALL
from wareflow.llm import repeats


def brute(rows, length=200):
    seen = defaultdict(list)
    texts = {k: (t or "").encode() for k, t in rows}
    for key, text in texts.items():
        for i in range(len(text) - length + 1):
            seen[hashlib.md5(text[i:i + length]).digest()].append((key, i))
    gone = {k: bytearray(len(t)) for k, t in texts.items()}
    for places in seen.values():
        if len(places) > 1:
            for key, i in places:
                gone[key][i:i + length] = b"\1" * length
    return {(k, len(t), sum(gone[k]), len([x for x in bytes(gone[k]).split(b"\0") if x]),
             hashlib.sha256(bytes(c for c, g in zip(t, gone[k]) if not g)).hexdigest()) for k, t in texts.items()}


def found(spark, rows):
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, start int")
    return {tuple(r) for r in repeats.removal_digests(df).collect()}


def made_up(seed):
    rnd = random.Random(seed)

    def text(n):
        return "".join(rnd.choices("abcdefgh é\n", k=n))

    shared = [text(n) for n in (150, 199, 200, 201, 260, 700, 2000)]
    rows = [None, "", "x", "ab" * 300, "a" * 199, "a" * 200, "a" * 201, text(5000) + "a" * 1000, "\0" * 250 + text(40)]
    rows += ["\0" * 230 + "b"]
    for _ in range(90):
        parts = [text(rnd.randint(0, 400))]
        for _ in range(rnd.randint(0, 4)):
            piece = rnd.choice(shared)
            if rnd.random() < 0.6:
                at = rnd.randrange(len(piece))
                piece = piece[:at] + "#" + piece[at + 1:]
            a = rnd.choice([0, 0, rnd.randrange(60)])
            parts += [piece[a:], text(rnd.choice([0, 1, 50]))]
        rows.append("".join(parts))
    rows += rows[-3:]
    return list(enumerate(rows))


def test_equals_brute_force(spark):
    rows = made_up(1)
    assert found(spark, rows) == brute(rows)


def test_given_documents(spark):
    docs = spark.read.parquet(os.path.join(SMALL, "documents.parquet")).select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert {tuple(r) for r in repeats.removal_digests(docs).collect()} == brute(rows)


def test_empty_table(spark):
    assert found(spark, []) == set()
