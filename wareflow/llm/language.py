"""Language identification by cross-parsing entropy.

A suffix automaton per language recognises every substring of that language's
sample.  A text is cut greedily into the longest phrases the automaton knows;
the language that needs the fewest phrases, weighed by the bits it takes to
point into its sample, is the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow.llm.arrays import lower_ascii, text_slices

UNKNOWN = "und"
PIECE = 256


@dataclass(frozen=True)
class LanguageModel:
    """Suffix automata over one alphabet: ``tables[i][state, code]`` is the next state, 0 if none."""

    names: list[str]
    codes: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray


def _codes(samples: list[bytes]) -> np.ndarray:
    """Byte to alphabet code: A-Z lower-cased, other ASCII taken as space, bytes never seen as 0."""
    kinds = np.arange(256)
    folded = np.where((kinds >= 65) & (kinds <= 90), kinds + 32, kinds)
    folded = np.where((folded < 128) & ~((folded >= 97) & (folded <= 122)), 32, folded)
    seen = np.unique(folded[np.frombuffer(b"".join(samples) + b" ", np.uint8)])
    return np.where(np.isin(folded, seen), np.searchsorted(seen, folded) + 1, 0).astype(np.uint8)


def suffix_automaton(codes: np.ndarray, width: int) -> np.ndarray:
    """Transition table of the automaton that accepts exactly the substrings of ``codes``."""
    moves, length, link, last = [{}], [0], [-1], 0
    for code in codes.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            known = moves[at][code]
            if length[known] == length[at] + 1:
                link[new] = known
            else:
                split = len(moves)
                moves.append(dict(moves[known]))
                length.append(length[at] + 1)
                link.append(link[known])
                while at >= 0 and moves[at].get(code) == known:
                    moves[at][code] = split
                    at = link[at]
                link[known] = link[new] = split
        last = new
    table = np.zeros((len(moves), width), np.int32)
    for state, found in enumerate(moves):
        table[state, list(found)] = list(found.values())
    return table


def fit_language_model(labelled: DataFrame, texts_per_language: int = 48, chars_per_text: int = 700) -> LanguageModel:
    """Learn every non-null ``lang`` of ``labelled`` (key, text, lang) from a bounded sample.

    The sample holds up to ``texts_per_language`` texts per language, chosen by a
    hash of their key, and of each the middle ``chars_per_text`` characters; nothing
    else of the labelled rows reaches the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    ticket = F.xxhash64("key") / F.lit(2.0 ** 64) + 0.5
    rates = usable.groupBy("lang").agg((F.lit(3.0 * texts_per_language + 20) / F.count("*")).alias("rate"))
    drawn = usable.select("lang", "key", "text", ticket.alias("ticket")).join(F.broadcast(rates), "lang").where("ticket <= rate")
    order = Window.partitionBy("lang").orderBy("ticket", "key", "text")
    start = F.greatest(F.floor((F.length("text") - chars_per_text) / 2), F.lit(0)) + 1
    piece = F.substring("text", start.cast("int"), F.lit(chars_per_text))
    rows = (drawn.select("lang", "key", "ticket", piece.alias("text")).withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= texts_per_language).orderBy("lang", "place").select("lang", "text").collect())
    names = sorted({r["lang"] for r in rows})
    samples = [" ".join(r["text"] for r in rows if r["lang"] == name).encode() for name in names]
    codes = _codes(samples)
    coded = [codes[np.frombuffer(s, np.uint8)] for s in samples]
    return LanguageModel(names, codes, [suffix_automaton(c, int(codes.max()) + 1) for c in coded],
                         np.array([np.log2(len(c) + 1) for c in coded]))


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def phrase_counts(model: LanguageModel, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases that each document needs in each language (documents by languages).

    All texts advance together, one byte per step, in pieces of ``PIECE`` bytes;
    a phrase ends where its piece does.
    """
    sizes = np.diff(offsets)
    pieces = -(-sizes // PIECE)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[:-1][owner] + place * PIECE
    lengths = np.minimum(offsets[1:][owner] - starts, PIECE)
    order = np.argsort(-lengths, kind="stable")
    owner, starts, lengths = owner[order], starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(PIECE), side="left")
    codes = np.append(model.codes[raw], np.zeros(PIECE, np.uint8))
    steps = [codes[starts[:k] + t] for t, k in enumerate(active) if k]
    out = np.zeros((len(sizes), len(model.names)))
    for i, table in enumerate(model.tables):
        flat, width = table.ravel(), table.shape[1]
        state, count = np.zeros(len(owner), np.int64), np.ones(len(owner), np.int32)
        for code in steps:
            k = len(code)
            reached = flat[state[:k] * width + code]
            ended = reached == 0
            count[:k] += ended
            state[:k] = np.where(ended, table[0][code], reached)
        out[:, i] = np.bincount(owner, weights=count, minlength=len(sizes))
    return out


def predict_language(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text of ``texts`` (id, text).

    Returns id, lang_pred and score, the margin (0 to 1) by which the best language
    beats the second.  Null texts and texts without a letter are ``und`` with score
    0; equal languages go to the first by name.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                names, score = np.full(rows.num_rows, UNKNOWN, object), np.zeros(rows.num_rows)
                known = rows.column("known").to_numpy(zero_copy_only=False)
                if model.names:
                    cost = phrase_counts(model, lower_ascii(raw), offsets) * model.bits
                    ranked = np.sort(cost, axis=1)
                    names = np.where(known, np.array(model.names, object)[np.argmin(cost, axis=1)], UNKNOWN)
                    margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(model.names) > 1 else 1.0
                    score = np.where(known, margin, 0.0)
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(names, pa.string()), pa.array(score)],
                                                 ["id", "lang_pred", "score"])

    ready = texts.select("id", "text", has_letter(F.col("text")).alias("known"))
    kind = texts.schema["id"].dataType.simpleString()
    return ready.mapInArrow(predict, f"id {kind}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    """A third of the documents, by key, on which a model is not trained."""
    return F.crc32(key.cast("string")) % 3 == 1


def identify_languages(docs: DataFrame) -> DataFrame:
    """Train on two thirds of ``docs`` (doc_id, text, lang) and predict all of them."""
    part = docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", "lang")
    found = predict_language(docs.select(F.col("doc_id").alias("id"), "text"), fit_language_model(part))
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "lang_pred", "score")


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with the held-out third marked."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
