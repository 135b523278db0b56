"""Token counts by linear longest-match over a public tokenizer's vocabulary.

The vocabulary is a byte trie with failure links.  Each node knows how many
pieces are settled when matching falls back from it, so a word's greedy
longest-match length is counted in one pass, without building any piece.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm.arrays import powers, prefix_sums, span_hash, text_slices, word_spans


@dataclass(frozen=True)
class PieceCounter:
    """Trie edges as sorted (node * 256 + byte) keys, and per node what falling back yields."""

    keys: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    tail: np.ndarray


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def build_counter(pieces: list[bytes]) -> PieceCounter:
    """Automaton for greedy longest match over ``pieces``.

    ``failure`` is -1 where no fallback exists: the word can't be cut into pieces.
    """
    moves, whole = [{}], [False]
    for piece in pieces:
        node = 0
        for byte in piece:
            if byte not in moves[node]:
                moves[node][byte] = len(moves)
                moves.append({})
                whole.append(False)
            node = moves[node][byte]
        whole[node] = node > 0
    failure, popped, tail = [-1] * len(moves), [0] * len(moves), [-1] * len(moves)
    tail[0] = 0
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for byte, node in moves[parent].items():
            queue.append(node)
            if whole[node]:
                failure[node], popped[node] = 0, 1
            elif parent:
                back, count = failure[parent], popped[parent]
                while back >= 0 and byte not in moves[back]:
                    count += popped[back]
                    back = failure[back]
                if back >= 0:
                    failure[node], popped[node] = moves[back][byte], count
            if failure[node] >= 0 and tail[failure[node]] >= 0:
                tail[node] = popped[node] + tail[failure[node]]
    edges = sorted((node * 256 + byte, target) for node, found in enumerate(moves) for byte, target in found.items())
    keys, targets = np.array(edges, np.int64).reshape(-1, 2).T
    return PieceCounter(keys.astype(np.int32), targets.astype(np.int32), np.array(failure, np.int32),
                        np.array(popped, np.int32), np.array(tail, np.int32))


def piece_lengths(counter: PieceCounter, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of pieces of each word ``b" " + raw[start:end]``; 1 where a word can't be cut."""
    total = np.zeros(len(starts), np.int64)
    lane, at = np.arange(len(starts)), starts - 1
    node = np.zeros(len(starts), np.int64)
    while len(lane):
        byte = np.where(at < starts[lane], 32, raw[np.maximum(at, 0)])
        key = (node * 256 + byte).astype(np.int32)
        edge = np.minimum(np.searchsorted(counter.keys, key), len(counter.keys) - 1)
        moved = counter.keys[edge] == key
        total[lane] += np.where(moved, 0, counter.popped[node])
        node = np.where(moved, counter.targets[edge], counter.failure[node])
        at = at + moved
        lost, done = node < 0, at >= ends[lane]
        rest = counter.tail[node]
        finished = lane[done & ~lost]
        total[finished] = np.where(rest[done & ~lost] < 0, 1, total[finished] + rest[done & ~lost])
        total[lane[lost]] = 1
        going = ~(lost | done)
        lane, at, node = lane[going], at[going], node[going]
    return total


def count_tokens(texts: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Words, tokens and bytes of every whole text of ``texts`` (id, text).

    Words are runs other than space and U+0009 to U+000D; each is cut greedily into
    the longest pieces, the first of which may carry the leading space.  Equal words
    of a slice are counted once.  Null and empty texts have 0 of everything.
    """
    shared = texts.sparkSession.sparkContext.broadcast(build_counter(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                starts, ends, bounds = word_spans(raw, offsets)
                up, down = powers(len(raw))
                _, first, same = np.unique(span_hash(prefix_sums(raw, up), down, starts, ends),
                                           return_index=True, return_inverse=True)
                lengths = piece_lengths(shared.value, raw, starts[first], ends[first])[same]
                sums = np.zeros(len(lengths) + 1, np.int64)
                np.cumsum(lengths, out=sums[1:])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(np.diff(sums[bounds])),
                     pa.array(np.diff(offsets).astype(np.int64))], ["id", "n_words", "n_tokens", "n_bytes"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(count, f"id {kind}, n_words long, n_tokens long, n_bytes long")


def run_count_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document; ``vocabulary`` defaults to a rank file in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs.select(F.col("doc_id").alias("id"), "text"), read_pieces(path)).withColumnRenamed("id", "doc_id")
