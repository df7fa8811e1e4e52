"""Removes passages that an earlier document already holds, by looking up blocks and windows of words.

The documents before a document are indexed twice. Blocks of about BLOCK_WORDS
words, cut where the text itself says so, find long copies: a block found in an
earlier document is a copy as a whole. Where no block matches, single windows
decide. A window can only repeat if its anchor does,
the smallest hash of its five-word phrases, so only windows with a repeated
anchor are looked up.

Equality is by 64-bit hashes of words and phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from segtree.llm.words import Words, blocks, find_words, phrase_hashes, span_hashes

BLOCK_WORDS = 32
ANCHOR_WORDS = 5


class Parsed:
    """Windows, anchors and reference blocks of some texts; keys of blocks are odd, of anchors even."""

    def __init__(self, texts: pa.Array, window: int):
        self.words: Words = find_words(texts)
        first, n = self.words.first, len(self.words.start)
        hashes = span_hashes(self.words.data, self.words.start, self.words.end)
        doc = self.words.doc
        self.window = phrase_hashes(hashes, window).view(np.int64)
        starts = len(self.window)
        self.doc = doc[:starts]
        self.whole = np.arange(starts) + window <= first[1:][self.doc]
        phrases = phrase_hashes(hashes, ANCHOR_WORDS)
        anchor = phrases[:starts].copy()
        for k in range(1, window - ANCHOR_WORDS + 1):
            np.minimum(anchor, phrases[k : k + starts], out=anchor)
        self.anchor = (anchor & ~np.uint64(1)).view(np.int64)
        # A block begins where a text does and at phrases that a fixed share of all phrases resemble.
        cut = np.zeros(n + 1, bool)
        cut[:starts] = self.whole & (phrases[:starts] % np.uint64(BLOCK_WORDS) == 0)
        cut[first] = True
        begin = np.flatnonzero(cut[:n])
        end = np.minimum(np.append(begin[1:], n) + window - 1, first[1:][doc[begin]])
        self.block = (span_hashes(hashes, begin, end) | np.uint64(1)).view(np.int64)
        self.block_size = np.diff(np.append(begin, n))
        self.block_doc = doc[begin]
        self.block_long = end - begin >= window

    def copied(self, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which windows begin in a block whose key is among its text's keys."""
        found = self.block_long & _among(self.block, self.block_doc, keys, bounds)
        return np.repeat(found, self.block_size)[: len(self.window)] & self.whole


def _among(values: np.ndarray, doc: np.ndarray, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each value of text doc is in keys[bounds[doc]:bounds[doc + 1]]."""
    found = np.zeros(len(values), bool)
    edges = np.searchsorted(doc, np.arange(len(bounds)))
    for d in np.flatnonzero(np.diff(bounds)):
        a, b = edges[d], edges[d + 1]
        found[a:b] = np.isin(values[a:b], keys[bounds[d] : bounds[d + 1]])
    return found


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and bounds of a column of long lists; a null list is empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _keyed(doc: np.ndarray, key: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    """Distinct (key, doc_id) rows."""
    order = np.lexsort((key, doc))
    doc, key = doc[order], key[order]
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])])[: len(doc)]
    return pa.RecordBatch.from_arrays([pa.array(key[new]), ids.take(pa.array(doc[new]))], ["key", "doc_id"])


def _repeated(keyed: DataFrame, condition: str) -> DataFrame:
    """(doc_id, keys): the keys of each document that meet a condition on the ids `before` and `after` among the key's documents."""
    order = Window.partitionBy("key").orderBy("doc_id")
    seen = keyed.withColumn("before", F.lag("doc_id").over(order)).withColumn("after", F.lead("doc_id").over(order))
    return seen.where(condition).groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def remove_repeats(docs: DataFrame, window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """(doc_id, text, n_words, n_removed, spans) of every row, without the words that repeat earlier documents.

    A word goes if a window of `window` consecutive words that covers it also
    starts in a document with a smaller doc_id. Windows are judged on the texts
    as they come in. `spans` lists the removed runs of words as (first, end)
    positions, and the text keeps its white space between the words that stay.
    Texts without repeats are returned unchanged; a null text counts as empty.
    Repetition within one document, or among rows with one doc_id, is no reason
    to remove anything. Rows without a doc_id are returned unchanged. Columns to
    `keep` are carried along in a struct named `kept`.
    """
    if window <= ANCHOR_WORDS:
        raise ValueError(f"a window has more than {ANCHOR_WORDS} words")
    carried = [F.struct(*keep).alias("kept")] if keep else []
    docs = docs.select(F.col("doc_id").cast("long"), "text", *carried)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            p = Parsed(batch["text"], window)
            doc = np.concatenate([p.doc[p.whole], p.block_doc[p.block_long]])
            yield _keyed(doc, np.concatenate([p.anchor[p.whole], p.block[p.block_long]]), batch["doc_id"])

    def boundary_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            p, keys = Parsed(batch["text"], window), _lists(batch["keys"])
            open_ = p.whole & ~p.copied(*keys)
            at = np.flatnonzero(open_)
            at = at[_among(p.anchor[at], p.doc[at], *keys)]
            yield _keyed(p.doc[at], p.window[at], batch["doc_id"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            p = Parsed(batch["text"], window)
            starts = p.copied(*_lists(batch["keys"])) | (p.whole & _among(p.window, p.doc, *_lists(batch["windows"])))
            found = _without(batch, p.words, starts, window)
            yield found.append_column("kept", batch["kept"]) if keep else found

    anchors = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(index, "key long, doc_id long")
    factors = _repeated(anchors, "before < doc_id or (key & 1 = 0 and after > doc_id)")
    parsed = docs.join(factors, "doc_id", "left")
    checked = parsed.select("doc_id", "text", "keys").mapInArrow(boundary_windows, "key long, doc_id long")
    windows = _repeated(checked, "before < doc_id").withColumnRenamed("keys", "windows")
    schema = StructType.fromDDL("doc_id long, text string, n_words long, n_removed long, spans array<struct<first:int,end:int>>")
    return parsed.join(windows, "doc_id", "left").mapInArrow(cut, StructType([*schema, *docs.schema[2:]]))


def _without(batch: pa.RecordBatch, words: Words, starts: np.ndarray, window: int) -> pa.RecordBatch:
    """The rows without the words covered by a window that begins at one of `starts`."""
    n = len(words.start)
    edge = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(starts)
    edge[at] += 1
    edge[at + window] -= 1
    gone = np.cumsum(edge)[:n] > 0
    texts, removed, spans = [], [], []
    for i, text in enumerate(batch["text"]):
        a, b = words.first[i], words.first[i + 1]
        own = np.concatenate([[False], gone[a:b], [False]])
        runs = np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2)
        spans.append([{"first": x, "end": y} for x, y in runs.tolist()])
        removed.append(int(own.sum()))
        if not len(runs):
            texts.append(text.as_py())
            continue
        raw = text.as_buffer().to_pybytes()
        zero = words.start[a] - len(raw[: len(raw) - len(raw.lstrip(b" \t\n\x0b\f\r"))])
        kept, done = [], 0
        for x, y in runs.tolist():
            kept.append(raw[done : words.start[a + x] - zero])
            done = words.start[a + y] - zero if a + y < b else len(raw)
        texts.append(b"".join([*kept, raw[done:]]).decode())
    counts = np.diff(words.first)
    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kind)],
        ["doc_id", "text", "n_words", "n_removed", "spans"],
    )
