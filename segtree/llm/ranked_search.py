"""Finds the documents that match each query best, by exact integer scores.

A term is a run of ASCII letters and digits and of other characters, in lower
case for A to Z. Its impact in a document grows with its occurrences there and
falls with the document's length; a score sums weight times impact over the
query's terms.

Every document's impacts are folded into a sketch: terms are hashed to SKETCH
places, and each place keeps the greatest impact. One matrix product of the
sketches of many documents and the weights of many queries gives upper bounds.
Documents are then scored exactly in descending order of their bounds, until the
bounds fall below the scores already found, so no document can be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segtree.llm.words import blocks, find_words, mix, span_hashes

SKETCH = 4096
QUERIES_PER_PASS = 2000
ROWS_AT_ONCE = 1000
SCORED_AT_ONCE = 64

_CODES = np.arange(256)
_UPPER = (_CODES >= ord("A")) & (_CODES <= ord("Z"))
_LOWER = np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint8)
_GAPS = ~(_UPPER | _UPPER[_CODES - 32] | ((_CODES >= ord("0")) & (_CODES <= ord("9"))) | (_CODES >= 128))


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and occurrences of every distinct term of each text, and the number of terms of each text."""
    found = find_words(texts, _GAPS)
    hashes, doc = span_hashes(_LOWER[found.data], found.start, found.end), found.doc
    _, first, times = np.unique(hashes ^ mix(doc.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return doc[first], hashes[first], times, np.diff(found.first)


def positions(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted vocabulary, and where they stand in it."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    return np.flatnonzero(known), at[known]


def _row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in _row_blocks(batches):
            _, hashes, _, sizes = terms(batch["text"])
            holding += np.bincount(positions(vocabulary, hashes)[1], minlength=len(vocabulary))
            filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum())
        held = np.flatnonzero(holding)
        yield pa.record_batch({"term": pa.array([None, *held.tolist()], pa.int32()), "docs": [filled, *holding[held].tolist()], "size": [total, *[0] * len(held)]})

    # The null term stands for any term. One row for each term of the queries reaches the driver.
    found = docs.select("text").mapInArrow(run, "term int, docs long, size long").groupBy("term").agg(F.sum("docs"), F.sum("size")).collect()
    holding, filled, total = np.zeros(len(vocabulary), np.int64), 0, 0
    for term, n, size in found:
        if term is None:
            filled, total = n, size
        else:
            holding[term] = n
    return filled, total, holding


class Searcher:
    """The best documents for every query among those it has seen."""

    def __init__(self, vocabulary: np.ndarray, queries: list[np.ndarray], counts: tuple[int, int, np.ndarray], k: int):
        self.vocabulary, self.queries, self.k = vocabulary, queries, k
        self.filled, self.total, holding = counts
        self.weights = np.array([math.floor(1000 * math.log((2 * self.filled + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        self.table = np.zeros((SKETCH, len(queries)), np.float32)
        for q, mine in enumerate(queries):
            np.add.at(self.table[:, q], vocabulary[mine] % np.uint64(SKETCH), self.weights[mine])
        self.scores = [np.zeros(0, np.int64) for _ in queries]
        self.docs = [np.zeros(0, np.int64) for _ in queries]
        self.least = np.ones(len(queries))  # a score that a document must reach to be among the best

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        doc, hashes, times, sizes = terms(texts)
        length = 10 + 90 * sizes * self.filled // max(self.total, 1)
        impact = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
        sketches = np.zeros((len(ids), SKETCH), np.float32)
        np.maximum.at(sketches.reshape(-1), doc * SKETCH + (hashes % np.uint64(SKETCH)).astype(np.int64), impact.astype(np.float32))
        bounds = sketches @ self.table
        bounds *= 1.001  # more than the rounding of SKETCH sums of single precision
        known, at = positions(self.vocabulary, hashes)
        keys, impact = doc[known] * len(self.vocabulary) + at, impact[known]
        order = np.argsort(keys)
        keys, impact = keys[order], impact[order]
        for q in np.flatnonzero((bounds >= self.least).any(axis=0)).tolist():
            likely = np.flatnonzero(bounds[:, q] >= self.least[q])
            likely = likely[np.argsort(-bounds[likely, q])]
            for step in range(0, len(likely), SCORED_AT_ONCE):
                some = likely[step : step + SCORED_AT_ONCE]
                if bounds[some[0], q] < self.least[q]:
                    break
                self._keep(q, ids[some], self._exact(q, some, keys, impact))

    def _exact(self, q: int, docs: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        wanted = docs[:, None] * len(self.vocabulary) + self.queries[q]
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        return (np.where(keys[at] == wanted, impact[at], 0) * self.weights[self.queries[q]]).sum(axis=1) if len(keys) else np.zeros(len(docs), np.int64)

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        found = scores >= self.least[q]
        scores, ids = np.concatenate([self.scores[q], scores[found]]), np.concatenate([self.docs[q], ids[found]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores[q], self.docs[q] = scores[best], ids[best]
        if len(best) == self.k:
            self.least[q] = scores[best[-1]]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the `k` best documents for each query, best first, ties to the smaller doc_id.

    `docs` has doc_id and text, `queries` item_id and text. Rows of one item_id
    are one query with all their terms. Documents that score 0 are not found, so
    queries without a known term have no rows. Documents without a doc_id count
    in the statistics and are not found; repeated rows are found each. Queries
    are searched in passes of about QUERIES_PER_PASS, each over all documents.
    """
    queries = queries.select(F.col("item_id").cast("long"), "text").where("text is not null")
    passes = -(-queries.count() // QUERIES_PER_PASS) or 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [_search(docs, queries.where(part == i).toArrow(), k) for i in range(passes)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    row, hashes, _, _ = terms(queries["text"].combine_chunks().cast(pa.large_string()))
    vocabulary = np.unique(hashes)
    items = queries["item_id"].to_pylist()
    mine: dict[int | None, list[np.ndarray]] = {}
    for i, item in enumerate(items):
        mine.setdefault(item, []).append(np.searchsorted(vocabulary, hashes[row == i]))
    asked = {item: np.unique(np.concatenate(parts)) for item, parts in mine.items()}
    schema = "item_id long, doc_id long, score long"
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], schema)
    counts = corpus_counts(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(vocabulary, list(asked.values()), counts, k)
        for batch in _row_blocks(batches):
            searcher.add(batch["doc_id"].to_numpy(), batch["text"])
        sizes = [len(s) for s in searcher.scores]
        found = [i for i, size in zip(asked, sizes) for _ in range(size)]
        columns = [pa.array(found, pa.int64()), pa.array(np.concatenate(searcher.docs)), pa.array(np.concatenate(searcher.scores))]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(run, schema)
