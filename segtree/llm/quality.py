"""A quality classifier: random-indexing word vectors, pooled, and a small network.

A word stands for itself if many of the sample's documents have it, else for its
shape: its kinds of characters, runs taken as one. A word that only repeats the
one before it stands for repetition. Every such token has a fixed
sparse random index vector, and its word vector is the sum of the index vectors
of its neighbours in the sample. A document is the mean of its words' vectors. A
network of two layers scores it, and a temperature fitted on documents that the
network has not seen makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segtree.llm.samples import labelled_sample
from segtree.llm.words import Words, blocks, find_words, span_hashes

SAMPLE_ROWS = 6000
SIZE = 64
HIDDEN = 32
NEIGHBOURS = 2
COMMON = 0.01  # share of the sample's documents that must have a word

# Letters, digits and bytes of other characters each count as one kind, marks as themselves.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a") : ord("z") + 1] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")


class Model(NamedTuple):
    words: np.ndarray  # sorted hashes of the words that stand for themselves
    shapes: np.ndarray  # sorted hashes of the known shapes
    vectors: np.ndarray  # of words, then shapes, then repetition, then a zero vector for what is unknown
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def _shape_hashes(words: Words) -> np.ndarray:
    size = words.end - words.start
    first = np.cumsum(size) - size
    kinds = _KIND[words.data[np.arange(int(size.sum())) + np.repeat(words.start - first, size)]]
    keep = np.concatenate([[True], kinds[1:] != kinds[:-1]])[: len(kinds)]
    keep[first] = True
    start = (np.cumsum(keep) - 1)[first]
    return span_hashes(kinds[keep], start, np.append(start[1:], int(keep.sum())))


def _place(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted array, or -1."""
    at = np.searchsorted(known, values)
    at[at == len(known)] = 0
    return np.where(known[at] == values, at, -1) if len(known) else np.full(len(values), -1)


def _tokens(words: Words, known: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Row of each word's vector."""
    hashes, doc = span_hashes(words.data, words.start, words.end), words.doc
    word, shape = _place(hashes, known), _place(_shape_hashes(words), shapes)
    all_known = len(known) + len(shapes)
    tokens = np.where(word >= 0, word, np.where(shape >= 0, shape + len(known), all_known + 1))
    tokens[1:][(hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])] = all_known
    return tokens


def _pool(vectors: np.ndarray, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean vector of each text's tokens; zero for a text without words."""
    pooled = np.zeros((len(first) - 1, vectors.shape[1]), np.float64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        pooled[full] = np.add.reduceat(vectors[tokens], first[full], axis=0) / np.diff(first)[full, None]
    return pooled


def _logits(layers: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = layers
    return np.maximum(x @ w1 + b1, 0) @ w2 + b2


def _common(hashes: np.ndarray, doc: np.ndarray, least: float) -> np.ndarray:
    pairs = np.unique(np.stack([hashes, doc.astype(np.uint64)], axis=1), axis=0)
    values, counts = np.unique(pairs[:, 0], return_counts=True)
    return values[counts >= least]


def _word_vectors(sample: list[Words], known: np.ndarray, shapes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    n = len(known) + len(shapes) + 2
    index = rng.choice([-1.0, 0.0, 1.0], p=[0.1, 0.8, 0.1], size=(n, SIZE)).astype(np.float32)
    index[-1] = 0
    total, seen = np.zeros((n, SIZE), np.float64), np.zeros(n)
    for words in sample:
        tokens, doc = _tokens(words, known, shapes), words.doc
        around = np.zeros((len(tokens), SIZE), np.float32)
        for step in range(1, NEIGHBOURS + 1):
            same = (doc[step:] == doc[:-step])[:, None]
            around[step:] += index[tokens[:-step]] * same
            around[:-step] += index[tokens[step:]] * same
        order = np.argsort(tokens, kind="stable")
        found, first = np.unique(tokens[order], return_index=True)
        if len(found):
            total[found] += np.add.reduceat(around[order], first, axis=0)
            seen += np.bincount(tokens, minlength=n)
    vectors = total / np.maximum(seen, 1)[:, None]
    vectors[-1] = 0
    return vectors.astype(np.float32)


def _fit_network(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, rounds: int = 60) -> tuple[np.ndarray, ...]:
    """Adam on the logistic loss."""
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 64):
            rows = order[at : at + 64]
            inner = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            wrong = (1 / (1 + np.exp(-(inner @ layers[2] + layers[3]))) - y[rows]) / len(rows)
            back = np.outer(wrong, layers[2]) * (inner > 0)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ wrong + 1e-4 * layers[2], wrong.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(layers, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.002 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 7) -> Model:
    """A model from at most `rows` labelled documents; label 1 is good and 0 is bad.

    Without labelled documents every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    table = labelled_sample(docs, labels, rows)
    y = table["label"].to_numpy().astype(float)
    sample = [find_words(b["text"]) for b in blocks(table.select(["text"]).to_batches())]
    sizes = np.cumsum([0, *(len(w.first) - 1 for w in sample)])
    empty = np.zeros(0, np.uint64)
    doc = np.concatenate([empty, *(w.doc + at for w, at in zip(sample, sizes))])
    least = max(2, COMMON * len(y))
    known = _common(np.concatenate([empty, *(span_hashes(w.data, w.start, w.end) for w in sample)]), doc, least)
    shapes = _common(np.concatenate([empty, *map(_shape_hashes, sample)]), doc, 2)
    vectors = _word_vectors(sample, known, shapes, rng)
    x = np.concatenate([np.zeros((0, SIZE)), *(_pool(vectors, _tokens(w, known, shapes), w.first) for w in sample)])
    if not len(x):
        silent = (np.zeros((SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))
        return Model(known, shapes, vectors, np.zeros(SIZE), np.ones(SIZE), silent, 1.0)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - mean) / scale
    aside = rng.random(len(x)) < 0.2
    layers = _fit_network(x[~aside], y[~aside], rng)
    unseen, truth = _logits(layers, x[aside]), y[aside]
    choices = np.geomspace(0.25, 16, 60)
    loss = [np.logaddexp(0, np.where(truth == 1, -unseen, unseen) / t).mean() if len(truth) else t for t in choices]
    return Model(known, shapes, vectors, mean, scale, layers, float(choices[int(np.argmin(loss))]))


def scorer(model: Model) -> Callable[[str], Column]:
    """A column function: the probability that a text is good.

    A text without words, empty or null, is scored as the mean of no words.
    """

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for batch in blocks([pa.RecordBatch.from_arrays([texts], ["text"])]):
            words = find_words(batch["text"])
            x = (_pool(model.vectors, _tokens(words, model.words, model.shapes), words.first) - model.mean) / model.scale
            scores.append(1 / (1 + np.exp(np.clip(-_logits(model.layers, x) / model.temperature, -500, 500))))
        return pa.array(np.concatenate(scores))

    return probability


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row; see `scorer`."""
    return docs.select(F.col("doc_id").cast("long"), scorer(model)("text").alias("score"))
