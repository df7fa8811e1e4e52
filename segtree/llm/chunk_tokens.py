"""Encodes and decodes a corpus, reusing the ids of chunks that documents share.

A rolling hash of the text cuts it into chunks, so that equal passages give
equal chunks wherever they stand. A task encodes each chunk once. The ids next
to a cut may be wrong for the joined text, so every join is encoded again over a
window that grows on both sides to the nearest place where no token can reach
across. From there on, the ids of the window and of the chunks are the same.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segtree.llm.tokens import TextEncoder, encoder
from segtree.llm.words import blocks, phrase_hashes, text_bytes

CHUNK_BYTES = 1024
ROLLING_BYTES = 8
CACHED_CHUNKS = 20_000
_AGREE = re.compile(r" (?=\S)")


def chunk_texts(texts: pa.Array) -> list[list[str]]:
    """The chunks of each text; their ends depend on the ROLLING_BYTES before them alone."""
    data, bounds = text_bytes(texts)
    rolling = phrase_hashes(data.astype(np.uint64), ROLLING_BYTES)
    cuts = np.flatnonzero(rolling % np.uint64(CHUNK_BYTES) == 0) + ROLLING_BYTES
    cuts = cuts[cuts < len(data)]
    cuts = cuts[(data[cuts] & 0xC0) != 0x80]  # not inside a character
    raw, found = data.tobytes(), []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        inner = cuts[np.searchsorted(cuts, a + ROLLING_BYTES) : np.searchsorted(cuts, b)].tolist()
        found.append([raw[x:y].decode() for x, y in zip([a, *inner], [*inner, b])])
    return found


def split_chunk(chunk: str) -> tuple[str, str, str]:
    """Head, settled middle and tail; tokens of the middle cannot depend on what stands beside the chunk."""
    first = _AGREE.search(chunk)
    if not first:
        return chunk, "", ""
    last = chunk.rfind(" ", 0, len(chunk) - 1)
    while chunk[last + 1].isspace():
        last = chunk.rfind(" ", 0, last)
    return chunk[: first.start()], chunk[first.start() : last], chunk[last:]


class ChunkEncoder:
    """Encodes texts by their chunks and remembers a bounded number of these."""

    def __init__(self, pieces: TextEncoder, cached: int = CACHED_CHUNKS):
        self.pieces, self.cached = pieces, cached
        self.known: dict[str, tuple[str, np.ndarray, str]] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        chunked = chunk_texts(texts)
        holds_added = self.pieces.holds_added  # such a token may lie across a cut
        chunked = [[t] if holds_added(t) else c for t, c in zip(texts.to_pylist(), chunked)]
        if len(self.known) > self.cached:
            self.known = {}
        new = [c for c in dict.fromkeys(c for chunks in chunked for c in chunks) if c not in self.known]
        parts = [("", c, "") if holds_added(c) else split_chunk(c) for c in new]
        ids, bounds = self.pieces.encode([middle for _, middle, _ in parts])
        for chunk, (head, _, tail), a, b in zip(new, parts, bounds, bounds[1:]):
            self.known[chunk] = (head, ids[a:b], tail)
        joins, middles = [], []
        for chunks in chunked:
            open_ = ""
            for chunk in chunks:
                head, middle, tail = self.known[chunk]
                open_ += head
                if len(middle) or tail:
                    joins.append(open_)
                    middles.append(middle)
                    open_ = tail
            joins.append(open_)
            middles.append(None)
        ids, bounds = self.pieces.encode(joins)
        found, parts = [], []
        for middle, a, b in zip(middles, bounds, bounds[1:]):
            parts.append(ids[a:b])
            if middle is None:
                found.append(np.concatenate(parts))
                parts = []
            else:
                parts.append(middle)
        return found


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row.

    The ids are those that the byte-level BPE file `tokenizer` gives for the
    whole text, without special tokens; a null text counts as empty. Hashed are
    the decimal ids joined by commas, and the text that the ids decode to.
    Repeated rows stay repeated, and doc_id may be null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ChunkEncoder(encoder(tokenizer))
        library = chunks.pieces.tokenizer
        digits = [str(i) for i in range(library.get_vocab_size())]
        for batch in blocks(batches):
            counts, hashes, decoded = [], [], []
            found = [ids.tolist() for ids in chunks.encode(batch["text"])]
            for ids, text in zip(found, library.decode_batch(found, skip_special_tokens=False)):
                counts.append(len(ids))
                hashes.append(hashlib.sha256(",".join([digits[i] for i in ids]).encode()).hexdigest())
                decoded.append(hashlib.sha256(text.encode()).hexdigest())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(hashes), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
