"""Cleans texts line by line, and judges documents by what is left.

Every line has to pass rules on punctuation, navigation and boilerplate. Lines
that fail are removed, and a document that loses too much of its text is
rejected. Beside this stand counts over the whole text: words, symbols, repeated
lines and words in repeated windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segtree.llm.words import SPACE, Words, blocks, find_words, mix, phrase_hashes, span_hashes, text_bytes

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3
MOST_REMOVED = 0.5

SHORT_LINE_WORDS = 30
SENTENCE_END = tuple(".!?…:;。！？")
CLOSING = "\"'”’»)]*_"
SEPARATORS = frozenset("| || / // > >> » › • · - – — * ~".split())
SYMBOLS = "#*$%&|<>"
# Phrases of pages rather than of texts, in lower case.
BOILERPLATE = (
    "accept all cookies", "add to cart", "all rights reserved", "back to top", "click here", "continue reading",
    "cookie policy", "enable javascript", "follow us on", "forgot your password", "javascript is disabled",
    "leave a comment", "log in to", "lorem ipsum", "powered by", "privacy policy", "read more", "share this",
    "sign up for", "skip to content", "subscribe to", "terms of service", "terms of use", "use of cookies",
)

_SYMBOL_RUN = re.compile(f"[{re.escape(SYMBOLS)}]+")
_MARK_RUN = re.compile(r"[!?]{2,}(?=\s|$)")
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)))
_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))


def failed_rule(line: str) -> str | None:
    """The first rule that a line with a word fails: punctuation, navigation or boilerplate.

    * punctuation: runs of symbols, or of marks such as ``!!``, at more than a
      third of the words, or a short line without the end of a sentence;
    * navigation: two separators or more, at least one in five words;
    * boilerplate: a short line with a phrase that belongs to a web page.
    """
    words = line.split()
    separators = sum(w in SEPARATORS for w in words)
    if separators > 1 and separators * 5 >= len(words):
        return "navigation"
    if 3 * (len(_SYMBOL_RUN.findall(line)) + len(_MARK_RUN.findall(line))) > len(words):
        return "punctuation"
    if len(words) < SHORT_LINE_WORDS:
        if _BOILERPLATE.search(line.lower()):
            return "boilerplate"
        if not words[-1].rstrip(CLOSING).endswith(SENTENCE_END):
            return "punctuation"
    return None


def clean(text: str) -> tuple[str, int, int]:
    """The text without lines that fail a rule, how many these are, and their characters."""
    kept, lines, chars = [], 0, 0
    for line in text.split("\n"):
        if line and not line.isspace() and failed_rule(line):
            lines += 1
            chars += len(line)
        else:
            kept.append(line)
    return ("\n".join(kept) if lines else text), lines, chars


class Counts(NamedTuple):
    """One number for each text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more in their document, and which occur there before."""
    keys = hashes ^ mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def _repeated_words(words: Words, window: int) -> np.ndarray:
    """Marks the words in windows that occur twice or more in their document."""
    hashes, doc = span_hashes(words.data, words.start, words.end), words.doc
    marks = np.zeros(len(hashes) + 1, np.int32)
    if len(hashes) >= window:
        at = np.flatnonzero(doc[: len(doc) - window + 1] == doc[window - 1 :])
        again = at[_repeats(doc[at], phrase_hashes(hashes, window)[at])[0]]
        np.add.at(marks, again, 1)
        np.add.at(marks, again + window, -1)
    return np.cumsum(marks[:-1]) > 0


def count(texts: pa.Array, window: int = WINDOW_WORDS) -> Counts:
    """Counts over whole texts, a large_string array without nulls."""
    data, bounds = text_bytes(texts)
    words = find_words(texts)

    def total(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[at])

    # Lines lie between line feeds and the ends of texts; only those with a word count.
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_doc = np.searchsorted(bounds, start, side="right") - 1
    _, later = _repeats(line_doc, span_hashes(data, start, end))
    return Counts(
        np.diff(words.first),
        total(((data & 0xC0) != 0x80) & ~SPACE[data], bounds),
        total(_SYMBOL[data], bounds),
        np.bincount(line_doc[later], minlength=len(texts)),
        total(_repeated_words(words, window), words.first),
    )


def apply_rules(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, the cleaned text, the counts and the verdict.

    ``base_failed`` marks documents of fewer than LEAST_WORDS words, or with more
    than MOST_REPEATED of them in repeated windows. ``kept`` is false for these
    and for documents that lose more than MOST_REMOVED of their characters with
    ``n_removed_lines`` lines. A null text counts as empty, and so fails. Every
    row is judged alone; repeated rows stay, and doc_id may be null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            counts = count(batch["text"])
            texts = batch["text"].to_pylist()
            cleaned, lines, chars = zip(*map(clean, texts))
            words, repeated = counts.n_words, counts.n_repeat_words
            failed = (words < LEAST_WORDS) | (repeated > MOST_REPEATED * words)
            lost = np.array(chars) > MOST_REMOVED * np.array([len(t) for t in texts])
            found = {"text": pa.array(cleaned), "n_removed_lines": pa.array(lines, pa.int64())}
            found |= {name: pa.array(values, pa.int64()) for name, values in counts._asdict().items()}
            yield pa.record_batch({"doc_id": batch["doc_id"], **found, "base_failed": pa.array(failed), "kept": pa.array(~failed & ~lost)})

    numbers = ", ".join(f"{name} long" for name in ("n_removed_lines", *Counts._fields))
    schema = f"doc_id long, text string, {numbers}, base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
