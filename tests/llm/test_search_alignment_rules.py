"""Ranked search, token alignment and line rules against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from segtree.llm import line_rules, ranked_search, token_alignment
from segtree.llm.tokens import piece_model_path, tokenizer_path

SCHEMA = "doc_id long, text string, item_id long, n_words string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ASCII_LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeÉ", k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    texts = [_prose(rng, rng.randint(5, 300)) for _ in range(40)]
    texts += [texts[0]] * 15 + [None, "", " ", "\n\t", "?!", "x² Ünï-Code名前 <|endoftext|> a\x85b c", "two  spaces ", " \n  lead", "a▁b", "the " * 5000]
    return [*enumerate(texts), (3, texts[3]), (3, texts[3]), (None, texts[4])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(3)


def _terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(ASCII_LOWER))


def _ranked(rows, queries: dict, k: int) -> list[tuple]:
    counts = [(i, Counter(_terms(t))) for i, t in rows]
    filled, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, terms in queries.items():
        scored = []
        for i, c in counts:
            length = 100 - 90 + (90 * c.total() * filled) // total
            weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) for t in terms}
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length)) for t in terms if t in c)
            scored += [(-score, i)] if score and i is not None else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return found


@pytest.mark.parametrize("per_pass", [2, 2000])
def test_search_finds_the_best_documents(spark, docs, rows, monkeypatch, per_pass):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", per_pass)
    texts = [t for _, t in rows]
    asked = [(1, texts[0][:60]), (2, texts[7]), (2, texts[9]), (3, "unseenword"), (4, None), (5, ""), (6, texts[4].upper()), (None, texts[5])]
    queries = spark.createDataFrame([(i, t, i, "x") for i, t in asked], "item_id long, text string, doc_id long, score string")
    merged = {i: {t for j, text in asked if j == i for t in _terms(text)} for i, _ in asked}
    found = [tuple(r) for r in ranked_search.search(docs, queries, k=10).collect()]
    assert sorted(found, key=str) == sorted(_ranked(rows, merged, 10), key=str)


def test_search_of_empty_tables_finds_nothing(spark, docs):
    nothing = docs.limit(0)
    assert ranked_search.search(nothing, docs).count() == 0
    assert ranked_search.search(docs, nothing).count() == 0


def _aligned(text: str | None, library: Tokenizer, pieces: sentencepiece.SentencePieceProcessor):
    """Groups as (A ids, B ids), by walking over the ends of all tokens."""
    whole = f" {text}".encode()
    a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = pieces.encode(text) if text else []
    letters = {c: n for n, c in enumerate(_byte_letters())}
    sides = []
    for ids, spell in ((a, lambda i: bytes(letters[c] for c in library.id_to_token(i))), (b, lambda i: _piece(pieces, i))):
        ends, at = [], b""
        for i in ids:
            at += spell(i)
            ends.append((len(at), i))
        if at != whole:
            return []
        sides.append(ends)
    cuts = sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})
    return [tuple([i for e, i in side if before < e <= cut] for side in sides) for before, cut in zip([0, *cuts], cuts)]


def _byte_letters() -> list[str]:
    """The letter that byte-level files show for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def _piece(pieces: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    return bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()


def test_tokens_are_aligned_exactly(spark, docs, rows, scratch):
    library = Tokenizer.from_file(tokenizer_path())
    library.encode_special_tokens = True
    assert library.decoder is not None and isinstance(library.decoder, decoders.ByteLevel)
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    want = {i: _aligned(t, library, pieces) for i, t in rows if i is not None}
    found = token_alignment.align(docs, tokenizer_path(), piece_model_path()).collect()
    assert len(found) == len(rows)
    for r in (r for r in found if r.doc_id is not None):
        for ids, groups, side in ((r.a_ids, r.a_groups, 0), (r.b_ids, r.b_groups, 1)):
            assert ids == [i for g in want[r.doc_id] for i in g[side]]
            assert groups == [n for n, g in enumerate(want[r.doc_id]) for _ in g[side]]

    links = Counter((a[-1], b[-1]) for i, _ in rows for a, b in want[4 if i is None else i])
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    path = os.path.join(scratch, "aligned")
    digests = token_alignment.align(docs, tokenizer_path(), piece_model_path(), token_alignment.group_digests, token_alignment.GROUP_DIGESTS)
    digests.write.parquet(path)
    for r in token_alignment.with_link_counts(spark.read.parquet(path)).collect():
        groups = want[4 if r.doc_id is None else r.doc_id]
        own = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
        assert (r.n_best, r.count_sum) == (sum(links[p] == most[p[1]] for p in own), sum(links[p] for p in own))


def test_alignment_of_an_empty_table_is_empty(spark, docs, scratch):
    path = os.path.join(scratch, "aligned")
    token_alignment.align(docs.limit(0), tokenizer_path(), piece_model_path(), token_alignment.group_digests, token_alignment.GROUP_DIGESTS).write.parquet(path)
    assert token_alignment.with_link_counts(spark.read.parquet(path)).count() == 0


def _counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark, docs, rows):
    rng = random.Random(6)
    lines = [_prose(rng, 9) for _ in range(6)]
    texts = dict(rows) | {100 + i: "\n".join(rng.choices([*lines, "", " ", "a | b", "# x"], k=rng.randint(1, 12))) for i in range(50)}
    made = docs.unionAll(spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items() if i and i >= 100], SCHEMA))
    for r in line_rules.apply_rules(made).collect():
        counts = _counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, r.doc_id
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.kept and r.base_failed)


def test_lines_are_judged_one_by_one(spark):
    # Made-up pages: prose between the lines that web pages put around it.
    prose = "The river rose in the night, and by morning the lower fields stood under water.\n" "Nobody in the village had seen so much of it in a spring before."
    menu = "Home | News | Sport | Weather"
    page = f"{menu}\n{prose}\nAll rights reserved.\nshare"
    rules = {menu: "navigation", "All rights reserved.": "boilerplate", "share": "punctuation", "WIN!! NOW!! HERE!!": "punctuation", "He said: “Go.”": None}
    assert {line: line_rules.failed_rule(line) for line in rules} == rules
    assert line_rules.clean(page) == (prose, 3, len(menu) + 20 + 5)
    rows = [(1, page), (2, prose), (3, "\n".join([prose.split("\n")[0], *[f"{menu} | {i}" for i in range(9)]])), (4, None)]
    found = {r.doc_id: r for r in line_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.kept for i, r in found.items()} == {1: True, 2: True, 3: False, 4: False}
    assert found[1].text == found[2].text == prose and found[3].n_removed_lines == 9
