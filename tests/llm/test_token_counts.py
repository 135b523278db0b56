from __future__ import annotations

import os
import random

import pytest

from wareflow.llm import token_counts


def greedy(pieces: set[bytes], word: bytes) -> int:
    word, at, count = b" " + word, 0, 0
    while at < len(word):
        size = next((n for n in range(len(word) - at, 0, -1) if word[at:at + n] in pieces), 0)
        if not size:
            return 1
        at, count = at + size, count + 1
    return count


def counted(spark, rows, pieces):
    df = spark.createDataFrame([(k, t, 0) for k, t in rows], "id long, text string, n_tokens int")
    return {r["id"]: (r["n_words"], r["n_tokens"], r["n_bytes"]) for r in token_counts.count_tokens(df, pieces).collect()}


def expected(rows, pieces):
    known = set(pieces)
    return {k: (len((t or "").encode().split()), sum(greedy(known, w) for w in (t or "").encode().split()),
                len((t or "").encode())) for k, t in rows}


def test_small_vocabulary_against_greedy_search(spark):
    rnd = random.Random(2)
    pieces = [b" ", b"a", b"b", b" ab", b"abcd", b"bc", b"c", b"cab", b" abcabd", b"bca", b"", b"a"]
    rows = [(i, " ".join("".join(rnd.choices("abcd", k=rnd.randint(1, 12))) for _ in range(30))) for i in range(30)]
    rows += [(90, None), (91, ""), (92, " \n"), (93, "x"), (94, "abca" * 3000)]
    assert counted(spark, rows, pieces) == expected(rows, pieces)


def test_public_vocabulary(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer files")
    pieces = token_counts.read_pieces(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rows = [(1, "Thestandard unbelievably tokenization étrange naïveté 12345!!! 你好"), (2, "the quick brown fox")]
    got = counted(spark, rows, pieces)
    assert got == expected(rows, pieces) and got[2] == (4, 4, 19)


def test_empty_table(spark):
    assert counted(spark, [], [b"a"]) == {}
