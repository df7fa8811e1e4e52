"""Packs token ids of documents into training sequences of a fixed length.

Harmonic packing: pieces with lengths from capacity / (k + 1) to capacity / k
form class k, and k of them fill a sequence. Documents are first cut into pieces
of the whole capacity, then of its half, quarter and so on, whose classes fill
exactly; a rest below SHORTEST ids stays in one piece. Every task packs its
documents by itself and holds only the open sequence of each class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segtree.llm.token_files import with_end
from segtree.llm.tokens import encoder
from segtree.llm.words import blocks

SHORTEST = 64
PIECE = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: halves of the capacity, and a short rest."""
    pieces = [capacity] * (tokens // capacity)
    rest, size = tokens % capacity, capacity // 2
    while rest >= SHORTEST and size >= SHORTEST:
        if rest >= size:
            pieces.append(size)
            rest -= size
        size //= 2
    return pieces + [rest] * (rest > 0)


class Packer:
    """Places pieces in sequences as they come; finish() places what the open sequences hold."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        per_sequence = self.capacity // piece[2]
        members = self.open.setdefault(per_sequence, [])
        members.append(piece)
        if len(members) == per_sequence:
            yield from self._close(self.open.pop(per_sequence))

    def finish(self) -> Iterator[tuple]:
        """Long pieces first, each sequence takes what still fits from the rest."""
        left = sorted((p for members in self.open.values() for p in members), key=lambda p: -p[2])
        self.open = {}
        while left:
            taken, over, room = [], [], self.capacity
            for piece in left:
                fits = piece[2] <= room
                (taken if fits else over).append(piece)
                room -= piece[2] * fits
            yield from self._close(taken)
            left = over


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every text is encoded with the byte-level BPE file `tokenizer` and ends with
    `end_id`; a null or empty text is that id alone. A piece holds the ids from
    `start` of its document and lies at `offset` of its sequence. Sequences have
    `capacity` ids, a power of two, or fewer and then padding. Repeated rows are
    packed as documents of their own, and doc_id may be null.
    """

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * len(PIECE)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=PIECE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in blocks(batches):
            ids, bounds = with_end(*encoder(tokenizer).encode(batch["text"].to_pylist()), end_id)
            raw, placed = memoryview(ids.astype("<u4")).cast("B"), []
            for doc, a, b in zip(batch["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                at = a
                for size in cut_lengths(b - a, capacity):
                    crc = zlib.crc32(raw[4 * at : 4 * (at + size)])
                    placed += packer.add((doc, at - a, size, crc, b - a))
                    at += size
            yield rows(placed)
        yield rows(list(packer.finish()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{n} long" for n in PIECE.names))
