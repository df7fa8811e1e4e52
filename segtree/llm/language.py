"""Language of every word, and so of a text, by a linear-chain conditional random field.

A word's features are itself, its first and last two and three bytes, and its
three-byte sequences, all hashed into one table with a weight for each
language. Learned transition weights tie neighbouring words together. The
forward-backward algorithm gives each word's probability of every language, in
chains of CHAIN words; a text has the language with the largest sum.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segtree.llm.samples import labelled_sample
from segtree.llm.words import Words, blocks, find_words, mix, span_hashes

SAMPLE_ROWS = 1500
BUCKETS = 1 << 16
CHAIN = 64
SWITCH_WORDS = 24  # in training, the language may change after so many words
UNKNOWN = "und"
COMMON = 1e-5  # a three-byte sequence is familiar if it makes up so much of the training texts


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    transitions: np.ndarray
    familiar: np.ndarray  # which buckets hold familiar three-byte sequences


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Five buckets for each word; the buckets of all three-byte sequences, and where each word's begin."""
    start, end = words.start, words.end
    keys = [span_hashes(words.data, start, end)]
    for n in (2, 3):
        keys.append(span_hashes(words.data, start, np.minimum(start + n, end)) + np.uint64(n))
        keys.append(span_hashes(words.data, np.maximum(end - n, start), end) + np.uint64(8 * n))
    own = (np.stack(keys, axis=1) % np.uint64(BUCKETS)).astype(np.int32)
    size = np.maximum(end - start - 2, 1)
    first = np.cumsum(size) - size
    at = np.arange(int(size.sum())) + np.repeat(start - first, size)
    padded = np.concatenate([words.data, [32, 32]]).astype(np.uint64)
    grams = mix(padded[at] | padded[at + 1] << np.uint64(8) | padded[at + 2] << np.uint64(16)) % np.uint64(BUCKETS)
    return own, grams.astype(np.int32), first


def _emissions(weights: np.ndarray, own: np.ndarray, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.append(first, len(grams)))[:, None]
    return weights[own].sum(axis=1) + np.add.reduceat(weights[grams], first, axis=0) / sizes


def _marginals(emissions: np.ndarray, valid: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities (chain, word, language), and the expected number of each transition."""
    factor, move = np.exp(emissions - emissions.max(axis=2, keepdims=True)), np.exp(transitions)
    forward, back = np.empty_like(factor), np.ones_like(factor)
    forward[:, 0] = factor[:, 0] / factor[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, factor.shape[1]):
        now = forward[:, t - 1] @ move * factor[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    moves = np.zeros_like(move)
    for t in range(factor.shape[1] - 1, 0, -1):
        ahead = factor[:, t] * back[:, t]
        now = ahead @ move.T
        total = (forward[:, t - 1] * now).sum(axis=1, keepdims=True)
        go = valid[:, t, None]
        moves += (forward[:, t - 1] * go / total).T @ ahead * move
        back[:, t - 1] = np.where(go, now / now.sum(axis=1, keepdims=True), 1)
    found = forward * back
    return found / found.sum(axis=2, keepdims=True), moves


def _chains(emissions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Emissions in chains that never span two texts, which places hold a word, and the place of each word."""
    sizes = np.diff(first)
    padded = -(-sizes // CHAIN) * CHAIN
    place = np.arange(len(emissions)) + np.repeat(np.cumsum(padded) - padded - first[:-1], sizes)
    full = np.zeros((int(padded.sum()), emissions.shape[1]), emissions.dtype)
    valid = np.zeros(len(full), bool)
    full[place], valid[place] = emissions, True
    return full.reshape(-1, CHAIN, emissions.shape[1]), valid.reshape(-1, CHAIN), place


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, rounds: int = 30, seed: int = 7) -> Model:
    """A model from at most `rows` documents with a known language (doc_id, label).

    Every language has an equal share of them, as far as it has so many.
    The model has no languages if none of these documents has a word.
    The words are trained on in chains of spliced passages, so that languages change within them.
    """
    table = labelled_sample(docs, labels, rows, even=True)
    languages = sorted(set(table["label"].to_pylist()))
    code = np.array([languages.index(x) for x in table["label"].to_pylist()], np.int64)
    parts, of_words = [], []
    done = 0
    for batch in blocks(table.select(["text"]).to_batches()):
        words = find_words(pc.utf8_lower(batch["text"]))
        if len(words.start):
            parts.append(_features(words))
            of_words.append(code[done + words.doc])
        done += batch.num_rows
    weights, transitions = np.zeros((BUCKETS, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32)
    if not parts:
        return Model([], weights[:, :0], transitions[:0, :0], np.zeros(BUCKETS, bool))
    own = np.concatenate([p[0] for p in parts])
    grams = np.concatenate([p[1] for p in parts])
    first = np.concatenate([p[2] + at for p, at in zip(parts, np.cumsum([0, *(len(p[1]) for p in parts)]))])
    truth = np.concatenate(of_words)
    sizes = np.diff(np.append(first, len(grams)))
    pieces = np.random.default_rng(seed).permutation(-(-len(truth) // SWITCH_WORDS))
    order = (pieces[:, None] * SWITCH_WORDS + np.arange(SWITCH_WORDS)).ravel()
    order = order[order < len(truth)]
    whole = np.array([0, len(truth)])
    known = np.eye(len(languages), dtype=np.float32)[truth]
    seen = [np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)]
    for _ in range(rounds):
        chains, valid, place = _chains(_emissions(weights, own, grams, first)[order], whole)
        found, moves = _marginals(chains, valid, transitions)
        right, _, _ = _chains(known[order], whole)
        slope = np.empty_like(known)
        slope[order] = known[order] - found.reshape(-1, len(languages))[place]
        both = valid[:, 1:, None]
        change = np.einsum("ctl,ctm->lm", right[:, :-1] * both, right[:, 1:]) - moves
        by_bucket = np.stack(
            [
                sum(np.bincount(own[:, k], slope[:, j], BUCKETS) for k in range(own.shape[1]))
                + np.bincount(grams, np.repeat(slope[:, j] / sizes, sizes), BUCKETS)
                for j in range(len(languages))
            ],
            axis=1,
        )
        for p, g, v in zip((weights, transitions), (by_bucket - 0.1 * weights, change), seen):
            v += g * g
            p += (0.5 * g / np.sqrt(v)).astype(np.float32)
    return Model(languages, weights, transitions, np.bincount(grams, minlength=BUCKETS) >= max(1.0, COMMON * len(grams)))


def word_languages(texts: pa.Array, model: Model) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, in lower case, each word's probability of every language, and which share of it is familiar."""
    words = find_words(pc.utf8_lower(texts))
    if not len(words.start) or not model.languages:
        return words, np.zeros((len(words.start), len(model.languages)), np.float32), np.zeros(len(words.start))
    own, grams, first = _features(words)
    chains, valid, place = _chains(_emissions(model.weights, own, grams, first), words.first)
    found, _ = _marginals(chains, valid, model.transitions)
    familiar = np.add.reduceat(model.familiar[grams], first, dtype=np.float64) / np.diff(np.append(first, len(grams)))
    return words, found.reshape(-1, len(model.languages))[place], familiar


def tagger(model: Model) -> Callable[[str], Column]:
    """A column function: the language of a text, its score, and how familiar the text is.

    The score is the mean probability of the predicted language over all words.
    `familiar` is the share of three-byte sequences, in words without digits, that
    are usual in the training texts: high for any mix of the known languages, low for
    other languages and noise. A text without a letter, empty or null, has the
    language `und` and 0 for both, as has every text if the model has seen no
    language.
    """

    @F.arrow_udf("lang_pred string, score double, familiar double")
    def language(texts: pa.Array) -> pa.Array:
        langs, scores, familiar = [], [], []
        for batch in blocks([pa.RecordBatch.from_arrays([texts], ["text"])]):
            words, found, known = word_languages(batch["text"], model)
            digits = np.append(0, np.cumsum((words.data >= ord("0")) & (words.data <= ord("9"))))
            size = np.where(digits[words.end] > digits[words.start], 0, np.maximum(words.end - words.start - 2, 1))
            for text, a, b in zip(batch["text"].to_pylist(), words.first.tolist(), words.first[1:].tolist()):
                if model.languages and any(map(str.isalpha, text)):
                    mean = found[a:b].mean(axis=0, dtype=np.float64)
                    langs.append(model.languages[int(mean.argmax())])
                    scores.append(min(1.0, float(mean.max())))
                    familiar.append(float(known[a:b] @ size[a:b]) / max(1, int(size[a:b].sum())))
                else:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    familiar.append(0.0)
        columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(familiar, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "familiar"])

    return language


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) of every row; see `tagger`."""
    return docs.select(F.col("doc_id").cast("long"), tagger(model)("text").alias("found")).select("doc_id", "found.lang_pred", "found.score")
