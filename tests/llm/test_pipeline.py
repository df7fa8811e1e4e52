"""The corpus pipeline on small made-up documents, odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and with that".split(), "de": "der und nicht ein ist".split()}


def _text(rng: random.Random, lang: str, n: int = 80) -> str:
    return " ".join(rng.choice(WORDS[lang]) if rng.random() < 0.5 else "".join(rng.choices("abcdefg", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        lang = rng.choice(["en", "de"])
        text = _text(rng, lang)
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), lang, "made up"))
    quality = [(i, int(i % 3 > 0), 0) for i in range(300)] + [(None, 1, 0), (5, None, None)]
    passage = _text(rng, "en", 60)
    rows += [(400, rows[1][1], "en", "copy"), (401, f"{_text(rng, 'en')} {passage}", None, None), (402, f"{passage} {_text(rng, 'en')}", "en", "made up")]
    rows += [(403, rows[2][1], "en", "repeated row")] * 2 + [(404, _text(rng, "de"), "de", "repeated row")] * 2
    rows += [(None, _text(rng, "de"), "de", "no id"), (405, None, None, None), (406, "", "en", "empty"), (407, "12 34", "en", "no letters")]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(quality, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, good = docs.columns, corpus_pipeline.good_quality(spark, docs, tables)
    ids = [r.doc_id for r in good.select("doc_id").collect()]
    own = {i for i in ids if i is not None and i < 300}
    assert len(own ^ {i for i in range(300) if i % 3}) <= 6 and None in ids and ids.count(404) == 2

    clean = docs.where("doc_id is null or doc_id % 3 > 0 or doc_id >= 400")
    known = [r.doc_id for r in corpus_pipeline.known_language(spark, clean, tables).select("doc_id").collect()]
    assert not {405, 406, 407} & set(known) and len(known) >= clean.count() - 3 - 6

    single = [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, clean, tables).select("doc_id").collect()]
    assert not {400, 403} & set(single) and {1, 2, 404, None} <= set(single) and single.count(404) == 2
    assert len({405, 406} & set(single)) == 1

    cut = corpus_pipeline.without_repeats(spark, clean, tables)
    found = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == columns and cut.count() == clean.count()
    assert len(found[401].text.split()) == 140 and len(found[402].text.split()) == 80
    assert (found[402].lang, found[402].source, found[402].n_chars) == ("en", "made up", len(found[402].text))
    assert found[None].source == "no id" and found[None].text


def test_texts_in_several_languages_are_kept(spark):
    rng = random.Random(4)
    words = WORDS | {"fr": "les des est une dans".split(), "es": "los del que una por".split()}
    say = lambda lang: " ".join(rng.choices(words[lang], k=30))
    rows = [(i, say(lang), lang, "made up", 0) for i, lang in enumerate(list(words) * 40)]
    rows += [(1000, " ".join(map(say, ["en", "de", "fr"])), None, "made up", 0), (1001, " ".join(map(say, words)), None, "made up", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    assert {1000, 1001} <= {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}


@pytest.mark.parametrize("lang", ["cast(null as string)", "if(text = ' ', concat('l', doc_id % 4), null)"])
def test_all_texts_are_kept_if_no_language_can_be_learned(spark, lang):
    docs = spark.createDataFrame([(i, " " if i % 2 else "some words", "", "made up", 0) for i in range(20)], DOCS).selectExpr("doc_id", "text", f"{lang} as lang")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 20


def test_the_whole_pipeline_packs_what_stays(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    packed = {p.doc_id for p in pieces}
    assert {401, 402, 404, None} <= packed and not {400, 403, 405, 406, 407} & packed
    assert all(p.offset + p.length <= 2048 for p in pieces)


def test_the_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_in_unknown_languages_are_dropped(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id % 3 > 0 and doc_id < 300")
    rng = random.Random(8)
    # Made-up texts: a mix of both known languages, and three that are like neither.
    mixed = " ".join(_text(rng, lang, 9) for lang in ("en", "de", "en", "de"))
    odd = ["昨天晚上我们去电影院看新电影", "Wczoraj wieczorem poszliśmy do kina zobaczyć nowy film", "xq7z kkvw zzqj 0x9f pqxw vvbn"]
    more = spark.createDataFrame([(500 + i, t, None, "made up", len(t)) for i, t in enumerate([mixed, *odd])], DOCS)
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs.unionAll(more), tables).select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.select("doc_id").collect()} | {500}
