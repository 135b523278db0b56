from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import MEDIUM
from wareflow.llm import language


def greedy_phrases(sample: bytes, text: bytes) -> int:
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_automaton_parses_like_substring_search():
    rnd = random.Random(3)
    sample = bytes(rnd.choices(b"abc ", k=400))
    codes = language._codes([sample])
    table = language.suffix_automaton(codes[np.frombuffer(sample, np.uint8)], int(codes.max()) + 1)
    model = language.LanguageModel(["x"], codes, [table], np.ones(1))
    texts = [bytes(rnd.choices(b"abc ", k=n)) for n in (1, 7, 60, 250)]
    offsets = np.cumsum([0] + [len(t) for t in texts])
    got = language.phrase_counts(model, np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert got[:, 0].tolist() == [greedy_phrases(sample, t) for t in texts]


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(MEDIUM, "documents.parquet"))
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    row = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.97 and 0 <= row[1] <= row[2] <= 1


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(i, "the cat and the dog went to the house", "en", "clash") for i in range(9)]
    rows += [(10 + i, "der hund und die katze gehen zum haus", "de", None) for i in range(9)]
    rows += [(30, None, "en", None), (31, "", "en", None), (32, "12 !? €", "de", None), (33, "the cat " * 20_000, None, None)]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in
           language.identify_languages(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows)
    assert got[30] == got[31] == got[32] == ("und", 0.0)
    assert got[33][0] == got[0][0] == "en" and got[10][0] == "de"
    assert language.identify_languages(spark.createDataFrame([], schema)).collect() == []
    nameless = spark.createDataFrame([(1, "some text", None, None)], schema)
    assert language.identify_languages(nameless).first()["lang_pred"] == "und"
