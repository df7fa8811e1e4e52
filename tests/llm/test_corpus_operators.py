"""The corpus operators against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segtree.llm import chunk_tokens, fingerprints, language, licences, neighbours, packing, quality, simhash, substring_dedup, token_files
from segtree.llm.components import components
from segtree.llm.samples import labelled_sample
from segtree.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, key string, n int"


def _passage(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    shared = _passage(rng, 60)
    rows = [_passage(rng, 80) for _ in range(6)]
    rows += [rows[0], f"{_passage(rng, 20)}\n{shared}", f"{shared}  {_passage(rng, 5)} ", rows[1] + " end", "same word " * 40, "same word " * 30]
    rows += [None, "", " \t\n", "one", "Don't  <|endoftext|>\x85 x² 名前\n\n ok", _passage(rng, 9000)]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "k", 1) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, list[int]]:
    library = Tokenizer.from_file(tokenizer_path())
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts}


def _windows(text: str | None) -> tuple[list[str], list[tuple[str, ...]]]:
    words = (text or "").encode().split()
    return words, [tuple(words[i : i + 13]) for i in range(len(words) - 12)]


def test_repeats_are_removed_exactly(docs, texts):
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    seen: set = set()
    for i, text in texts:
        words, windows = _windows(text)
        gone = {k for at, w in enumerate(windows) if w in seen for k in range(at, at + 13)}
        seen |= set(windows)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].text.encode().split() == [w for k, w in enumerate(words) if k not in gone]
        assert gone or found[i].text == (text or "")
        assert {k for s in found[i].spans for k in range(s.first, s.end)} == gone
    assert found[6].n_removed == 80 and found[8].n_removed == 60


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    base = _passage(rng, 400).split()
    rows = []
    for i in range(60):
        words = list(base)
        words[rng.randrange(400)] = "changed"
        rows.append((i, " ".join(words), "", 0))
    rows += [(100 + i, _passage(rng, 30), "", 0) for i in range(40)] + [(200, None, "", 0), (201, " ", "", 0), (202, rows[0][1], "", 0), (202, rows[0][1], "", 0)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = sorted({(r.doc_id, r.fp) for r in found})
    group = {d: d for d, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if ((x ^ y) & (2**64 - 1)).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group):
            break
    assert len(found) == len(rows) and {r.doc_id: r.component_id for r in found} == group
    assert group[201] == 200


def test_crowded_cells_are_split_without_losing_links(spark, monkeypatch):
    points = spark.createDataFrame([(2**i | 2**j, 64 * i + j) for i in range(12) for j in range(i)], "fp long, doc long")
    whole = components(simhash.close_links(points)).groupBy("component").count().collect()
    monkeypatch.setattr(simhash, "CELL_ROWS", 5)
    assert components(simhash.close_links(points)).groupBy("component").count().collect() == whole and len(whole) == 1


def test_components_of_a_path_and_of_nothing(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components(links).collect()} == {0} and components(links).count() == 41
    assert components(links.where("a < 0")).count() == 0


def test_ids_equal_the_library_on_random_text():
    rng = random.Random(5)
    rows = ["".join(rng.choices("aéZ9 \n\t'.,_!st²½\x1c名", k=rng.randint(0, 40))) for _ in range(3000)]
    rows += ["<|endoftext|>", "a  <|endoftext|>b", "x " * 3000]
    library = Tokenizer.from_file(tokenizer_path())
    want = [e.ids for e in library.encode_batch(rows, add_special_tokens=False)]
    found, bounds = encoder(tokenizer_path()).encode(rows)
    assert [found[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want
    joined = [" ".join(rows[i : i + 200]) for i in range(0, 3000, 200)]
    chunked = chunk_tokens.ChunkEncoder(encoder(tokenizer_path())).encode(pa.array(joined, pa.large_string()))
    assert [x.tolist() for x in chunked] == [library.encode(t, add_special_tokens=False).ids for t in joined]


def test_round_trip_digests(docs, texts, ids):
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    found = {r.doc_id: r for r in chunk_tokens.encode_and_decode(docs, tokenizer_path()).collect()}
    for i, text in texts:
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (len(ids[i]), digest(",".join(map(str, ids[i]))), digest(text or ""))


def test_token_files_keep_order_and_ids(spark, docs, ids, scratch):
    token_files.write_tokens(docs, f"{scratch}/ids", tokenizer_path(), end_id=0)
    start = 0
    for row in token_files.token_index(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        own = np.array(ids[row.doc_id] + [0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert token_files.read_tokens(spark, f"{scratch}/ids", [3]).first().ids == ids[3] + [0]


def test_packing_places_every_id_once(docs, ids):
    pieces = packing.pack(docs, tokenizer_path(), capacity=256, end_id=1).collect()
    for i, own in ids.items():
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(np.array((own + [1])[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(own) + 1
    filled: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 256


def test_sketches_estimate_and_merge(spark):
    rng = random.Random(6)
    a, b = _passage(rng, 3000), _passage(rng, 1000)
    rows = spark.createDataFrame([(1, a, a + " " + b, 0), (2, None, "", 0), (3, "x", "x y", 0)], SCHEMA)
    found = fingerprints.with_sketches(rows, {"text": "one", "key": "both"})
    one, both = F.col("one"), F.col("both")
    got = {r[0]: r[1:] for r in found.select("doc_id", fingerprints.resemblance(one, both), fingerprints.containment(one, both), fingerprints.distinct_shingles(one)).collect()}
    assert abs(got[1][0] - 0.75) < 0.12 and got[1][1] > 0.85 and abs(got[1][2] - 2996) < 900
    assert got[2] == (1.0, 1.0, 0.0) and got[3] == (0.0, 0.0, 1.0)


def test_quality_and_language_of_unseen_documents(spark):
    rng = random.Random(7)
    word = {"en": "the of and with that".split(), "de": "der und nicht ein ist".split()}
    rows = []
    for i in range(300):
        lang, good = rng.choice(["en", "de"]), rng.random() < 0.7
        words = [rng.choice(word[lang]) if rng.random() < 0.5 else _passage(rng, 1) for _ in range(60)]
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), lang, int(good)))
    docs = spark.createDataFrame(rows, SCHEMA)
    known = docs.where("doc_id % 3 > 0")
    model = quality.fit(known, known.selectExpr("doc_id", "n as label"))
    right = quality.score(docs, model).join(docs, "doc_id").where("doc_id % 3 = 0").selectExpr("avg(int((score >= 0.5) = (n = 1)))").first()[0]
    assert right > 0.95
    tongue = language.fit(known, known.selectExpr("doc_id", "key as label"))
    right = language.predict(docs, tongue).join(docs, "doc_id").where("doc_id % 3 = 0").selectExpr("avg(int(lang_pred = key))").first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None, "", 0), (2, "", "", 0), (3, "12 !!", "", 0)], SCHEMA)
    assert {(r.lang_pred, r.score) for r in language.predict(odd, tongue).collect()} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())
    mixed = pa.array([" ".join(word["en"] * 6 + word["de"] * 6)], pa.large_string())
    _, found, _ = language.word_languages(mixed, tongue)
    assert [tongue.languages[i] for i in found.argmax(axis=1)[[3, -3]]] == ["en", "de"]
    nothing = quality.fit(docs.where("false"), known.selectExpr("doc_id", "n as label"))
    assert {r.score for r in quality.score(odd, nothing).collect()} == {0.5}


def test_a_sample_has_one_text_for_each_document(spark):
    docs = spark.createDataFrame([(i % 5 if i < 50 else 7, f"text {i:03}", "en", 0) for i in range(200)], SCHEMA)
    labels = docs.selectExpr("doc_id", "key as label").distinct()
    assert labelled_sample(docs, labels, 10).select(["doc_id", "text"]).to_pylist() == [{"doc_id": i, "text": f"text {n:03}"} for i, n in ((0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (7, 50))]


def test_a_rare_language_is_learned(spark):
    word = {"en": "the of and with that".split(), "de": "der und nicht ein ist".split()}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(word[lang], k=20)), lang, 0) for i, lang in enumerate(["en"] * 3000 + ["de"] * 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.selectExpr("doc_id", "key as label")
    assert sorted(labelled_sample(docs, labels, 100, even=True)["label"].to_pylist()) == ["de"] * 3 + ["en"] * 97
    found = language.predict(docs.where("doc_id >= 2990"), language.fit(docs, labels, rows=100)).collect()
    assert {(r.doc_id, r.lang_pred) for r in found} == {(r[0], r[2]) for r in rows[2990:]}


def test_neighbours_against_all_pairs(spark):
    x = np.random.default_rng(8).normal(size=(400, 16)).round(3)
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()
    hits = 0
    for q in range(0, 400, 20):
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and all(abs(s - score[v]) < 1e-12 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best))
    assert hits >= 0.9 * 100 and {r.query_id for r in found} == set(range(0, 400, 20))


def test_neighbours_of_unequal_length_and_behind_many_copies(spark):
    rng = np.random.default_rng(6)
    table = lambda rows, first: spark.createDataFrame([(first + i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    queries = rng.normal(size=(40, 32))
    unequal = rng.normal(size=(4000, 32)) * rng.lognormal(sigma=0.7, size=(4000, 1))
    copies = rng.normal(size=(4000, 32))
    copies[:1500] = 0.01 * queries[0]
    for x, asked in ((unequal, queries), (copies, queries[0] + 0.3 * queries)):
        found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table(x, 0), table(asked, 10_000), k=20).collect()}
        best = {(10_000 + q, int(v)) for q, scores in enumerate(asked @ x.T) for v in np.argsort(-scores)[:20]}
        assert len(found & best) >= 0.97 * len(best)


def test_licences_in_other_spellings(spark):
    mit = (licences.TEXTS / "MIT.txt").read_text()
    changed = mit.replace("<year> <copyright holders>", "2031 Somebody Made Up").replace("sublicense", "sub-license").upper().replace('"', "'")
    rows = [(1, changed, "", 0), (2, "Text.\n  released under the MIT licence\nmore", "", 0), (3, None, "", 0), (4, mit + "\nAnd more.", "", 0), (5, "", "", 0)]
    known = licences.known_digests(licences.common_texts(spark))
    found = {tuple(r) for r in licences.scan(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert found == {(1, 0, "MIT"), (2, 2, "MIT")}


def test_licence_texts_and_their_wrapping(spark):
    names, rows = sorted(p.stem for p in licences.TEXTS.glob("*.txt")), []
    assert {"Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(names)
    for name in names:
        text = (licences.TEXTS / f"{name}.txt").read_text()
        rows.append((len(rows), text, name, 0))
        for width in (50, 61, 72, 79, 80, 100, 10_000):
            for spelt in (text, text.replace("copyright holder ", "copyright owner ").replace("COPYRIGHT HOLDER ", "COPYRIGHT OWNER ")):
                paragraphs = re.split(r"\n\s*\n", spelt)
                rows.append((len(rows), "\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in paragraphs), name, width))
    # A made-up break that puts the holders at the start of a line.
    mit = (licences.TEXTS / "MIT.txt").read_text()
    rows.append((len(rows), mit.replace("COPYRIGHT HOLDERS BE", "\nCOPYRIGHT HOLDERS BE"), "MIT", 0))
    known = licences.known_digests(licences.common_texts(spark))
    found = {(r.doc_id, r.licence) for r in licences.scan(spark.createDataFrame(rows, SCHEMA), known).where("line = 0").collect()}
    assert [r[2:] for r in rows if (r[0], r[2]) not in found] == [] and len(found) == len(rows)


def test_licence_notices(spark):
    notices = {
        "This library is distributed under the terms of the GNU Lesser General Public License, version 2.1 or later.": "LGPL-2.1",
        "Licensed under the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Released under the BSD 3-Clause License": "BSD-3-Clause",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    rows = [(i, f"Some text.\n{notice}\nMore text.", "", 0) for i, notice in enumerate(notices)]
    known = licences.known_digests(licences.common_texts(spark))
    found = {tuple(r) for r in licences.scan(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert found == {(i, 2, name) for i, name in enumerate(notices.values())}


@pytest.mark.parametrize("operator", [substring_dedup.remove_repeats, simhash.near_duplicates, lambda d: packing.pack(d, tokenizer_path())])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
