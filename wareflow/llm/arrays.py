"""Vectorised text primitives shared by the operators that run NumPy inside Spark tasks.

Every function works on a handful of flat arrays for a whole slice of a batch
(bytes, word hashes, offsets per document), so no per-word Python runs.
Hashes depend only on the text, never on the process, so different tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _BASE)


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of about ``limit`` text bytes (one row at least).

    Yields the slice, its text as one byte array, and the offsets of each row's
    text in it.  A null text counts as empty.
    """
    texts = batch.column(column).cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
        stop = min(stop, len(texts))
        yield (batch.slice(start, stop - start), raw[ends[start]:ends[stop]], ends[start:stop + 1] - ends[start])
        start = stop


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions 0 to ``n``."""
    up, down = np.full(n + 1, _BASE), np.full(n + 1, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def prefix_sums(raw: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` reads any substring's hash from it."""
    sums = np.zeros(len(raw) + 1, _U)
    np.cumsum(_BYTE_CODES[raw] * up[:len(raw)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, down: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings ``[starts, ends)``."""
    return mix((sums[ends] - sums[starts]) * down[starts])


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte stays."""
    return raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32)


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each document's offsets into them.

    A word is a run of bytes other than space and U+0009 to U+000D; words
    never cross documents.
    """
    word = np.zeros(len(raw) + 1, bool)
    word[:-1] = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    begins, finishes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    finishes[:-1] &= ~word[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    begins[cuts] = word[cuts]
    finishes[cuts - 1] = word[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every document, and each document's offsets into them."""
    starts, ends, bounds = word_spans(raw, offsets)
    up, down = powers(len(raw))
    return span_hash(prefix_sums(raw, up), down, starts, ends), bounds


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per document, sorted within each.

    A document with fewer words has its whole sequence as its only shingle; one
    without words has none.  Returns the hashes and the index of each one's document.
    """
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), count)
    total = len(words)
    value = np.zeros(total, _U)
    length = np.minimum(count, size)[owner]
    place = np.arange(total) - bounds[:-1][owner]
    for k in range(size):
        shifted = np.zeros(total, _U)
        shifted[:total - k] = words[k:]
        value = np.where(k < length, value * _BASE + shifted, value)
    first = place <= count[owner] - length
    value, owner = mix(value[first] + length[first].astype(_U)), owner[first]
    cuts = np.searchsorted(owner, np.arange(len(count) + 1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        value[a:b].sort()
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[fresh], owner[fresh]


def packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per row, holding ``counts`` consecutive items of ``values``."""
    values = np.ascontiguousarray(values)
    ends = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=ends[1:])
    ends *= values.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(values)]).cast(pa.binary())


def unpacked(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """All items of a column of packed binaries, end to end."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = []
    for chunk in chunks:
        wide = chunk.cast(pa.large_binary())
        ends = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
        if len(ends) and ends[-1] > ends[0]:
            raw = np.frombuffer(wide.buffers()[2], np.uint8)[ends[0]:ends[-1]]
            parts.append(np.frombuffer(raw.tobytes(), dtype))
    return np.concatenate(parts) if parts else np.zeros(0, dtype)
