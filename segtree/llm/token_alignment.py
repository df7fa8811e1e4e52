"""Aligns the tokens that two tokenizers cut the same text into.

Tokens are intervals of the text's bytes. Sorted by their start, they form a
group as long as the next one starts before the furthest end so far; a new group
begins where both tokenizers end a token. Within a group, tokens that share a
byte overlap, and those that also end at the same byte are linked.

Linked tokens end together, so one's bytes are the end of the other's. There are
therefore fewer possible pairs of linked ids than bytes in both vocabularies,
however large the corpus: their counts fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segtree.llm.tokens import TextEncoder, token_bytes
from segtree.llm.words import blocks

BLOCK_BYTES = 1_000_000
KNOWN_WORDS = 200_000
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class Vocabulary:
    """The bytes of every token id."""

    def __init__(self, tokens: dict[int, bytes]):
        self.size = max(tokens) + 1
        every = [tokens.get(i, b"") for i in range(self.size)]
        self.length = np.array([len(t) for t in every])
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(every), np.uint8)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of the ids."""
        length = self.length[ids]
        before = np.cumsum(length) - length
        return self.data[np.arange(length.sum()) + np.repeat(self.start[ids] - before, length)]


class Tokens(NamedTuple):
    """Tokens of several texts: their ids, where they end among the bytes of all texts, and the bounds of each text's tokens."""

    ids: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def start(self) -> np.ndarray:
        return np.concatenate([[0], self.end[:-1]]) if len(self.end) else self.end


def groups(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of every token, counted over all texts."""
    start, end = np.concatenate([a.start, b.start]), np.concatenate([a.end, b.end])
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate([[0], start[order][1:] >= reached[:-1]])[: len(order)])
    return group[: len(a.ids)], group[len(a.ids) :]


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that share a byte."""
    first = np.searchsorted(b.end, a.start, side="right")
    times = np.searchsorted(b.start, a.end, side="left") - first
    before = np.cumsum(times) - times
    return np.repeat(np.arange(len(a.ids)), times), np.arange(times.sum()) + np.repeat(first - before, times)


class Aligner:
    """A byte-level BPE file and a SentencePiece model side by side."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        self.bytes = TextEncoder(byte_bpe, plain=True)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        self.a = Vocabulary(token_bytes(self.bytes.tokenizer))
        self.b = Vocabulary({i: self._piece_bytes(i) for i in range(self.pieces.get_piece_size())})
        # Unless a piece holds a space after another character, words can be encoded one by one.
        self.by_word = not any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in range(self.b.size))
        self.words: dict[str, list[int]] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        code = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(code[1], 16)]) if code and self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    @cached_property
    def decimals(self) -> Vocabulary:
        """Every id in decimal digits and a comma, then all of them with a bar, then with a semicolon."""
        size = max(self.a.size, self.b.size)
        return Vocabulary({i + size * k: f"{i}{mark}".encode() for k, mark in enumerate(",|;") for i in range(size)})

    def piece_ids(self, texts: list[str]) -> list[list[int]]:
        """Ids of the SentencePiece model; words that were seen before are looked up."""
        apart = [self.by_word and "  " not in t and t == t.strip(" ") for t in texts]
        cut = [t.split(" ") if one else [] for t, one in zip(texts, apart)]
        if len(self.words) > KNOWN_WORDS:
            self.words = {}
        new = list(set(chain.from_iterable(cut)) - self.words.keys())
        self.words.update(zip(new, self.pieces.encode(new, num_threads=1)))
        whole = iter(self.pieces.encode([t for t, one in zip(texts, apart) if not one], num_threads=1))
        return [list(chain.from_iterable(map(self.words.__getitem__, words))) if one else next(whole) for words, one in zip(cut, apart)]

    def align(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens of both over a space and each text; none for texts that are empty or not spelled by both."""
        spaced = [f" {t}".encode() for t in texts]
        bounds = np.cumsum([0, *map(len, spaced)])
        data = np.frombuffer(b"".join(spaced), np.uint8)
        found = self.piece_ids(texts)
        first = np.cumsum([0, *map(len, found)])
        ids = np.fromiter(chain.from_iterable(found), np.int32, first[-1])
        sides = [(self.a, *self.bytes.encode([f" {t}" for t in texts])), (self.b, ids, first)]
        whole = np.array([t != "" for t in texts], bool)
        for vocabulary, ids, first in sides:
            whole &= np.diff(np.concatenate([[0], np.cumsum(vocabulary.length[ids])])[first]) == np.diff(bounds)
        for vocabulary, ids, first in sides:
            spelled = vocabulary.spelled(ids[np.repeat(whole, np.diff(first))])
            wrong = np.flatnonzero(np.repeat(whole, np.diff(bounds)))[spelled != data[np.repeat(whole, np.diff(bounds))]]
            whole[np.searchsorted(bounds, wrong, side="right") - 1] = False
        tokens = []
        for vocabulary, ids, first in sides:
            ids = ids[np.repeat(whole, np.diff(first))]
            tokens.append(Tokens(ids, np.cumsum(vocabulary.length[ids]), np.cumsum([0, *(np.diff(first) * whole)])))
        return tokens[0], tokens[1]


@lru_cache(maxsize=1)
def aligner(byte_bpe: str, piece_bpe: str) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(byte_bpe, piece_bpe)


def token_groups(a: Tokens, b: Tokens, vocabularies: Aligner) -> dict[str, pa.Array]:
    """Ids of both tokenizers, and the number of each token's group within its text."""
    found = {}
    for name, side, group in zip("ab", (a, b), groups(a, b)):
        opens = np.concatenate([group, [0]])[side.first[:-1]]
        bounds = pa.array(side.first, pa.int32())
        found[f"{name}_ids"] = pa.ListArray.from_arrays(bounds, pa.array(side.ids, pa.int32()))
        found[f"{name}_groups"] = pa.ListArray.from_arrays(bounds, pa.array(group - np.repeat(opens, np.diff(side.first)), pa.int32()))
    return found


TOKEN_GROUPS = "a_ids array<int>, a_groups array<int>, b_ids array<int>, b_groups array<int>"


def align(
    docs: DataFrame,
    byte_bpe: str,
    piece_bpe: str,
    derive: Callable[[Tokens, Tokens, Aligner], dict[str, pa.Array]] = token_groups,
    schema: str = TOKEN_GROUPS,
) -> DataFrame:
    """doc_id and, for every row, the ids of both tokenizers and the group of each token.

    `byte_bpe` is a byte-level BPE file, `piece_bpe` a SentencePiece model that
    puts a space before the text; both see that space. Special tokens' strings
    are plain text. A null or empty text has no tokens, nor has one that a
    tokenizer does not give back byte by byte. Repeated rows stay, and doc_id
    may be null. Where the tokens themselves are not wanted, `derive` makes
    other columns of `schema` from those of several texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_bpe, piece_bpe)
        for batch in blocks(batches, limit=BLOCK_BYTES):
            yield pa.record_batch({"doc_id": batch["doc_id"], **derive(*both.align(batch["text"].to_pylist()), both)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {schema}")


def groups_text(a: Tokens, b: Tokens, in_a: np.ndarray, in_b: np.ndarray, decimals: Vocabulary) -> list[str]:
    """Each text's groups as decimal ids: ``a1,a2|b1;a3|b2,b3``."""
    size, marked = decimals.size // 3, np.empty(len(in_a) + len(in_b), np.int64)
    many = int(in_a[-1]) + 1 if len(in_a) else 0
    sizes_a, sizes_b = np.bincount(in_a, minlength=many), np.bincount(in_b, minlength=many)
    # The A tokens of a group stand before its B tokens.
    marked[np.arange(len(in_a)) + (np.cumsum(sizes_b) - sizes_b)[in_a]] = a.ids + size * (np.diff(in_a, append=-1) != 0)
    marked[np.arange(len(in_b)) + np.cumsum(sizes_a)[in_b]] = b.ids + 2 * size * (np.diff(in_b, append=-1) != 0)
    raw = decimals.spelled(marked).tobytes().decode()
    ends = np.concatenate([[0], np.cumsum(decimals.length[marked])])[a.first + b.first].tolist()
    return [raw[x : max(x, y - 1)] for x, y in zip(ends, ends[1:])]


def group_digests(a: Tokens, b: Tokens, vocabularies: Aligner) -> dict[str, pa.Array]:
    """Numbers of tokens and groups, a digest of the groups, and a code for the pair of ids of each link."""
    i, j = overlaps(a, b)
    linked = a.end[i] == b.end[j]
    i, j = i[linked], j[linked]
    in_a, in_b = groups(a, b)
    ends = np.concatenate([[0], np.cumsum(np.diff(in_a, append=-1) != 0)])[a.first]
    texts = groups_text(a, b, in_a, in_b, vocabularies.decimals)
    codes = a.ids[i].astype(np.int64) * vocabularies.b.size + b.ids[j]
    return {
        "n_a": pa.array(np.diff(a.first), pa.int64()),
        "n_b": pa.array(np.diff(b.first), pa.int64()),
        "n_groups": pa.array(np.diff(ends), pa.int64()),
        "groups_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]),
        "links": pa.ListArray.from_arrays(pa.array(np.searchsorted(i, a.first), pa.int32()), pa.array(codes)),
        "b_size": pa.array(np.full(len(a.first) - 1, vocabularies.b.size), pa.int32()),
    }


GROUP_DIGESTS = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, b_size int"


def pair_counts(aligned: DataFrame) -> pa.Table:
    """How often each pair of ids is linked in the whole corpus, and whether no pair with the same B id is so more often.

    `aligned` has the columns of GROUP_DIGESTS.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new, times = np.unique(batch["links"].flatten().to_numpy(), return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(at, weights=np.concatenate([counts, times]), minlength=len(pairs)).astype(np.int64)
        yield pa.record_batch({"pair": pairs, "n": counts})

    size = aligned.agg(F.max("b_size")).first()[0] or 1
    found = aligned.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    n, b = found["n"].to_numpy(), found["pair"].to_numpy() % size
    most = np.zeros(size, np.int64)
    np.maximum.at(most, b, n)
    return found.append_column("best", pa.array(n == most[b]))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replaces the links by their number, how many are the best for their B id, and the sum of their pairs' counts.

    Reads `aligned` twice, so it should be a written table.
    """
    known = pair_counts(aligned)
    pairs, n, best = (known[c].to_numpy() for c in ("pair", "n", "best"))
    kept = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch["links"]
            at, bounds = np.searchsorted(pairs, links.flatten().to_numpy()), links.offsets.to_numpy() - links.offsets[0].as_py()
            sums = [np.diff(np.concatenate([[0], np.cumsum(v[at], dtype=np.int64)])[bounds]) for v in (best, n)]
            yield pa.record_batch({c: batch[c] for c in kept} | {"n_links": np.diff(bounds).astype(np.int64), "n_best": sums[0], "count_sum": sums[1]})

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return aligned.select(*kept, "links").mapInArrow(run, schema)
