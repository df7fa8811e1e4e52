"""Words of whole texts as NumPy arrays: where they lie and a 64-bit hash of each.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are handled in blocks of whole
documents, so memory is bounded by a block or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_MASK = 4095
# One odd multiplier for each byte position in a word and each word position in a phrase.
_BYTE_KEYS = np.random.default_rng(1).integers(0, 2**63, _MASK + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_KEYS = np.random.default_rng(2).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of several texts; word i is data[start[i]:end[i]], text t has words first[t] to first[t + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices with about `limit` bytes of text, one row at least; null texts become empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text)
        column = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, text, column)
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large_string array without nulls, and the bounds of its texts in them."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None and bounds[-1] else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def find_words(texts: pa.Array, gaps: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that `gaps`, a table of 256 booleans, does not mark."""
    data, bounds = text_bytes(texts)
    inside = np.concatenate([[False], ~gaps[data], [False]])
    breaks = inside[1:] != inside[:-1]
    # Texts lie side by side: a word also ends where its text ends.
    joined = bounds[1:-1][inside[bounds[1:-1]] & inside[bounds[1:-1] + 1]]
    edges = np.flatnonzero(breaks)
    if len(joined):
        edges = np.sort(np.concatenate([edges, np.unique(joined), np.unique(joined)]), kind="stable")
    start, end = edges[::2], edges[1::2]
    return Words(data, start, end, np.searchsorted(start, bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, or of word hashes; no span is empty."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    first = np.cumsum(size) - size
    inner = np.arange(int(size.sum())) - np.repeat(first, size)
    value = data[inner + np.repeat(start, size)].astype(np.uint64) + np.uint64(1)
    value *= _BYTE_KEYS[inner & _MASK] + (inner >> 12).astype(np.uint64)
    return mix(np.add.reduceat(value, first))


def phrase_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words that start at each position; the array is n - 1 shorter."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k : k + len(total)] * _WORD_KEYS[k]
    return mix(total)
