"""Toxicity scores by a small convolutional network over hashed word embeddings.

Filters of one to three words slide over the text, and each keeps its strongest
response anywhere in it, so one toxic passage counts in a text of any length.  All
labelled texts are learned from: tasks train copies of the network on their part of
them, and the copies are averaged.  Where a score turns into a verdict is set for
each language, which is told from the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm.arrays import lower_ascii, packed, powers, prefix_sums, span_hash, text_slices, unpacked, word_spans
from wareflow.llm.language import LanguageModel, fit_language_model, phrase_counts
from wareflow.operators.key_filter import possible_matches
from wareflow.session import temporary_folder

WIDTHS, FILTERS, DIMENSIONS, STEM = (1, 2, 3), 4, 8, 5
SIZE = len(WIDTHS) * FILTERS
STEM_SALT = np.uint64(0x9FB21C651E98DF25)
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
# Labelled texts of a language needed on both sides before it gets a threshold of its own.
LEAST_OF_CLASS = 10
# Texts that one copy of the network is trained on, about.
PART_TEXTS = 10_000
# Standard errors by which the log odds of a feature are lowered, so that chance finds in few texts don't count.
DOUBT, LEAST_ODDS = 1.5, 0.5
# Changes of the network are added up in units of 1 / UNIT, and logits are counted in steps of 1 / STEPS.
UNIT, STEPS = 1 << 24, 64
# Most texts are clean, so wrongly flagging a share of them costs more than missing that share of the toxic ones.
ALARM = 5


@dataclass
class ToxicityModel:
    """Known features (hashes of words and stems), the filters' responses to each, and how pooled responses add up.

    ``languages`` is broadcast once for all jobs that use the model.
    """

    hashes: np.ndarray
    responses: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    languages: Broadcast[LanguageModel]
    cuts: np.ndarray


def _features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word (a run of letters) and of its first ``STEM`` letters, and each text's offsets."""
    text = lower_ascii(raw)
    starts, ends, bounds = word_spans(np.where(LETTERS[raw], np.uint8(120), np.uint8(32)), offsets)
    letters = np.r_[np.flatnonzero((raw & 0xC0) != 0x80), np.full(STEM + 1, len(raw))]
    stems = np.minimum(letters[np.searchsorted(letters[:-STEM], starts) + STEM], ends)
    up, down = powers(len(raw))
    sums = prefix_sums(text, up)
    return np.stack([span_hash(sums, down, starts, ends), span_hash(sums, down, starts, stems) ^ STEM_SALT]), bounds


def _pooled(model: ToxicityModel, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Strongest response of every filter in every text, given each word's known features (0: unknown)."""
    base = np.maximum(model.bias, 0)
    out = np.tile(base, (len(bounds) - 1, 1))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(found.any(axis=0))
    # Windows without a known word respond alike, so only the others are computed.
    first = np.unique(np.concatenate([at - t for t in range(len(model.responses))]))
    first = first[first >= 0]
    if not len(first):
        return out
    total = np.tile(model.bias, (len(first), 1))
    for t, response in enumerate(model.responses):
        place = np.minimum(first + t, len(owner) - 1)
        inside = (first + t < len(owner)) & (owner[place] == owner[first])
        total += (response[found[0, place]] + response[found[1, place]]) * inside[:, None]
    heads = np.flatnonzero(np.r_[True, owner[first][1:] != owner[first][:-1]])
    texts = owner[first][heads]
    out[texts] = np.maximum(out[texts], np.maximum.reduceat(total, heads))
    return out


def _known(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted ``known`` ones, from 1; 0 if it is none of them."""
    likely = np.zeros(1 << 20, bool)
    likely[known >> np.uint64(44)] = True
    found = np.zeros(hashes.shape, np.int64)
    maybe = likely[hashes >> np.uint64(44)]
    asked = hashes[maybe]
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    found[maybe] = np.where(known[at] == asked, at + 1, 0)
    return found


def _logits(model: ToxicityModel, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    hashes, bounds = _features(raw, offsets)
    found = _known(model.hashes, hashes) if len(model.hashes) else np.zeros(hashes.shape, np.int64)
    return _pooled(model, found, bounds) @ model.weights + model.offset


def _languages(model: LanguageModel, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    if not model.names:
        return np.zeros(len(offsets) - 1, np.int64)
    return np.argmin(phrase_counts(model, lower_ascii(raw), offsets) * model.bits, axis=1)


class _Network:
    """The network while it is trained.

    All its numbers lie in ``flat``, so that tasks can train copies of it and average them.
    """

    def __init__(self, flat: np.ndarray, features: int):
        shapes = [(features + 1, DIMENSIONS), (max(WIDTHS), DIMENSIONS, SIZE), (SIZE,), (SIZE,), (1,)]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.flat, self.mask = flat, np.repeat(np.arange(max(WIDTHS))[:, None] < np.array(WIDTHS), FILTERS, axis=1)
        self.embeddings, self.kernel, self.bias, self.weights, self.offset = (
            part.reshape(shape) for part, shape in zip(np.split(flat[:ends[-1]], ends[:-1]), shapes))

    @classmethod
    def start(cls, odds: np.ndarray) -> _Network:
        rnd = np.random.default_rng(7)
        net = cls(np.zeros((len(odds) + 1) * DIMENSIONS + (max(WIDTHS) * DIMENSIONS + 2) * SIZE + 1, np.float32), len(odds))
        # The first dimension starts as the log odds of the class given the feature, which training then refines.
        net.embeddings[1:] = rnd.normal(0, 0.1, (len(odds), DIMENSIONS))
        net.embeddings[1:, 0] = odds * 0.5
        net.kernel[:] = rnd.normal(0, 0.2, net.kernel.shape) * net.mask[:, None, :]
        net.kernel[0, 0] = 1.0
        net.bias[:], net.weights[:], net.offset[:] = -1.0, 0.2, -1.0
        return net

    def step(self, index: np.ndarray, bounds: np.ndarray, labels: np.ndarray, costs: np.ndarray, docs: np.ndarray, rate: float) -> None:
        """One step down the gradient of the logistic loss over some texts, an error in each class weighing ``costs``."""
        sizes = np.diff(bounds)[docs]
        docs, sizes = docs[sizes > 0], sizes[sizes > 0]
        if not len(docs):
            return
        heads = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(bounds[docs] - heads, sizes)
        word = index[:, at]
        vectors = self.embeddings[word[0]] + self.embeddings[word[1]]
        end = np.repeat(heads + sizes, sizes)
        total = np.tile(self.bias, (len(at), 1))
        for t, kernel in enumerate(self.kernel):
            inside = np.arange(max(len(at) - t, 0)) + t < end[:max(len(at) - t, 0)]
            total[:len(inside)] += (vectors[t:] @ kernel) * inside[:, None]
        pooled = np.maximum.reduceat(total, heads)
        error = 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ self.weights + self.offset))) - labels[docs]
        error *= costs[labels[docs]]
        owner = np.repeat(np.arange(len(docs)), sizes)
        row, unit = np.nonzero(total == pooled[owner])
        _, once = np.unique(owner[row] * len(self.bias) + unit, return_index=True)
        row, unit = row[once], unit[once]
        live = pooled[owner[row], unit] > 0
        row, unit = row[live], unit[live]
        pull = error[owner[row]] * self.weights[unit]
        self.weights -= rate * np.maximum(pooled, 0).T @ error / len(docs)
        self.offset -= rate * error.mean()
        self.bias -= rate * np.bincount(unit, pull, len(self.bias)).astype(np.float32) / len(docs)
        for t in range(len(self.kernel)):
            some = (row + t < end[row]) & self.mask[t, unit]
            r, u, g = row[some] + t, unit[some], pull[some].astype(np.float32)[:, None]
            back = g * self.kernel[t][:, u].T
            np.add.at(self.kernel[t].T, u, -rate / len(docs) * g * vectors[r])
            for kind in word:
                np.add.at(self.embeddings, kind[r], -rate * 0.1 * back)
        self.embeddings[0] = 0


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of each slice every feature occurs."""
    for batch in batches:
        for rows, raw, offsets in text_slices(batch):
            hashes, bounds = _features(raw, offsets)
            owner = np.tile(np.repeat(np.arange(rows.num_rows), np.diff(bounds)), len(hashes))
            known, index = np.unique(hashes.ravel(), return_inverse=True)
            feature, text = np.divmod(np.unique(index * rows.num_rows + owner), rows.num_rows)
            label = rows.column("label").to_numpy()[text]
            counts = [pa.array(np.bincount(feature[label == y], minlength=len(known))) for y in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), *counts], ["feature", "toxic", "clean"])


def telling_features(texts: DataFrame, clean: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Features that mark toxic texts among all of ``texts`` (text, label), and their log odds.

    The odds are taken ``DOUBT`` standard errors lower than counted, and only features above
    ``LEAST_ODDS`` are returned, sorted by hash: others hardly raise a maximum.
    """
    counts = texts.mapInArrow(_feature_counts, "feature long, toxic long, clean long").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 0")
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - float(np.log((toxic + 1) / (clean + 1)))
    doubt = DOUBT * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    found = counts.select("feature", (odds - doubt).alias("odds")).where(F.col("odds") > LEAST_ODDS).toArrow()
    hashes = found.column("feature").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found.column("odds").to_numpy()[order]


def _telling_words(shared):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers of the known features (0: unknown) of all words that share a window with one.

        Every other window responds alike; the first word of a text stands for those.
        """
        reach = max(WIDTHS) - 1
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                hashes, bounds = _features(raw, offsets)
                found = _known(shared.value, hashes)
                at = np.flatnonzero(found.any(axis=0))
                near = np.clip(np.concatenate([at + t for t in range(-reach, reach + 1)]), 0, max(hashes.shape[1] - 1, 0))
                near = np.unique(np.r_[near, bounds[:-1][np.diff(bounds) > 0]])
                words = packed(found[:, near].T.astype(np.int32).ravel(), 2 * np.diff(np.searchsorted(near, bounds)))
                yield pa.RecordBatch.from_arrays([rows.column("part"), rows.column("id"), rows.column("label"), words],
                                                 ["part", "id", "label", "words"])
    return emit


def _train_part(shared, features: int, costs: np.ndarray, epochs: range, batch: int):
    def reduce(table: pa.Table) -> pa.Table:
        """Train a copy of the network on one part of the texts; what changed, times the number of texts."""
        table = table.sort_by([("id", "ascending"), ("label", "ascending"), ("words", "ascending")])
        index = unpacked(table.column("words"), np.int32).reshape(-1, 2).T
        bounds = np.r_[0, np.cumsum(pc.binary_length(table.column("words")).to_numpy() // 8)]
        labels = table.column("label").to_numpy()
        net = _Network(shared.value.copy(), features)
        for epoch in epochs:
            order = np.random.default_rng(epoch).permutation(len(labels))
            for start in range(0, len(order), batch):
                net.step(index, bounds, labels, costs, order[start:start + batch], 0.5 / (1 + epoch))
        change = net.flat - shared.value
        at = np.flatnonzero(change)
        # Whole numbers, so that the order of adding them doesn't matter.
        moved = np.round(change[at].astype(np.float64) * len(labels) * UNIT).astype(np.int64)
        return pa.table({"at": at, "moved": moved, "texts": np.full(len(at), len(labels))})
    return reduce


def train(words: DataFrame, odds: np.ndarray, costs: np.ndarray, rounds: int = 4, epochs: int = 2, batch: int = 64) -> _Network:
    """Fit the network on all ``words`` (part, id, label, words): parts train copies, which are averaged after each round."""
    net = _Network.start(odds)
    for number in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(net.flat)
        reduce = _train_part(shared, len(odds), costs, range(number * epochs, (number + 1) * epochs), batch)
        moved = words.groupBy("part").applyInArrow(reduce, "at long, moved long, texts long")
        # Parts that never met a feature have no say in it.
        moved = moved.groupBy("at").agg((F.sum("moved") / F.sum("texts") / UNIT).alias("change")).toArrow()
        flat = net.flat.copy()
        flat[moved.column("at").to_numpy()] += moved.column("change").to_numpy().astype(np.float32)
        net = _Network(flat, len(odds))
    return net


def _cut(levels: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the range of thresholds with the least cost, a share of false alarms costing ``ALARM`` times one of misses.

    ``toxic`` and ``clean`` count the texts at each of the ascending ``levels``.
    """
    missed = np.r_[0, np.cumsum(toxic)] / max(toxic.sum(), 1)
    passed = np.r_[0, np.cumsum(clean)] / max(clean.sum(), 1)
    cost = missed + ALARM * (1 - passed)
    edges = np.r_[levels[0] - 1, (levels[1:] + levels[:-1]) / 2, levels[-1] + 1]
    best = np.flatnonzero(cost <= cost.min() + 1e-9)
    return float((edges[best[0]] + edges[best[-1]]) / 2)


def _levels(model: ToxicityModel):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Language and rounded logit of every text."""
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                level = np.floor(np.clip(_logits(model, raw, offsets), -30, 30) * STEPS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(_languages(model.languages.value, raw, offsets)), pa.array(level),
                                                  rows.column("label")], ["spoken", "level", "label"])
    return emit


def set_thresholds(texts: DataFrame, model: ToxicityModel) -> None:
    """Set ``model.cuts`` from all of ``texts`` (text, label), by counts of texts at each level of the logit."""
    levels = texts.mapInArrow(_levels(model), "spoken long, level int, label int").groupBy("spoken", "level")
    found = levels.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).orderBy("level").toArrow()
    spoken, level, toxic, clean = (found.column(c).to_numpy() for c in ("spoken", "level", "toxic", "clean"))
    if not len(level):
        return
    distinct, at = np.unique(level, return_inverse=True)
    model.cuts[:] = _cut((distinct + 0.5) / STEPS, np.bincount(at, toxic), np.bincount(at, clean))
    for number in range(len(model.cuts)):
        own = spoken == number
        if min(toxic[own].sum(), clean[own].sum()) >= LEAST_OF_CLASS:
            model.cuts[number] = _cut((level[own] + 0.5) / STEPS, toxic[own], clean[own])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """Fit on every text of ``docs`` (id, text) with a label in ``labels`` (id, label; 1: toxic, 0: not).

    Three quarters of them, by a hash of their id, train the network, the others set the
    thresholds.  Only the features that mark toxic texts, the network and counts reach the
    driver.  Without texts of both classes, or features that tell them apart, nothing is
    learned, and every text scores below 0.5.
    """
    spark, kind = docs.sparkSession, docs.schema["id"].dataType
    known = labels.where("label in (0, 1)").select(F.col("id").cast(kind).alias("id"), F.col("label").cast("int").alias("label"))
    shared_languages = spark.sparkContext.broadcast(languages)
    with temporary_folder(spark, "toxicity") as path:
        known.distinct().write.parquet(f"{path}/labels")
        known = spark.read.parquet(f"{path}/labels")
        spared = F.pmod(F.xxhash64("id", F.lit("threshold")), F.lit(4)) == 0
        # Texts without a label are not shuffled.
        (possible_matches(docs.select("id", "text"), ["id"], known).join(known, "id").withColumn("spared", spared)
         .write.parquet(f"{path}/texts"))
        texts = spark.read.parquet(f"{path}/texts")
        used = texts.where("not spared")
        sizes = dict(used.groupBy("label").count().collect())
        hashes, odds = telling_features(used, sizes[0], sizes[1]) if len(sizes) == 2 else (np.zeros(0, np.uint64), np.zeros(0))
        if not len(hashes):
            return ToxicityModel(hashes, np.zeros((len(WIDTHS), 1, SIZE)), np.zeros(SIZE), np.zeros(SIZE), -4.0, shared_languages,
                                 np.zeros(max(len(languages.names), 1)))
        total = sizes[0] + sizes[1]
        part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(-(-total // PART_TEXTS))).cast("int")
        shared = spark.sparkContext.broadcast(hashes)
        (used.select(part.alias("part"), "id", "label", "text")
         .mapInArrow(_telling_words(shared), f"part int, id {kind.simpleString()}, label int, words binary").write.parquet(f"{path}/words"))
        # An error costs as much in all toxic texts together as in all clean ones.
        costs = total / 2 / np.array([sizes[0], sizes[1]])
        net = train(spark.read.parquet(f"{path}/words"), odds, costs)
        responses = np.stack([net.embeddings @ kernel for kernel in net.kernel])
        model = ToxicityModel(hashes, responses, net.bias, net.weights, float(net.offset[0]), shared_languages,
                              np.zeros(max(len(languages.names), 1)))
        set_thresholds(texts.where("spared"), model)
    return model


def score_toxicity(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``texts`` (id, text) with score, 0 to 1, and predicted, 1 from 0.5 on; the whole text counts.

    Null texts, empty ones and those without a letter get the score of a text without known words.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                above = _logits(model, raw, offsets) - model.cuts[_languages(model.languages.value, raw, offsets)]
                score = 1 / (1 + np.exp(-np.clip(above, -30, 30)))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(score.astype(np.float64)),
                                                  pa.array((score >= 0.5).astype(np.int32))], ["id", "score", "predicted"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(score, f"id {kind}, score double, predicted int")


def held_out(key: Column) -> Column:
    """A fifth of the documents, by key, whose labels are not learned from."""
    return F.crc32(key.cast("string")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from four fifths of ``labels`` (doc_id, toxic) and score all of ``docs`` (doc_id, text, lang)."""
    seen = docs.where(~held_out(F.col("doc_id")))
    languages = fit_language_model(seen.select(F.col("doc_id").alias("key"), "text", "lang"))
    known = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = fit_toxicity_model(seen.select(F.col("doc_id").alias("id"), "text"), known, languages)
    found = score_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), model)
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", "predicted")


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document in ``documents``, learned from ``labels``."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
