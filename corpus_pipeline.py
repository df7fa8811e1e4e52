"""From raw documents to packed training sequences, in five stages.

Every stage is written as Parquet beside the checkpoints and read again by the
next, so a lost executor never costs more than the stage at hand.

A null text counts as empty. Rows that share a doc_id are one document given
several times: they stay or go together. Rows without a doc_id are judged by
their text alone, and are never taken for copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segtree.llm import language, packing, quality, simhash, substring_dedup
from segtree.llm.queries import held_out
from segtree.llm.tokens import tokenizer_path
from segtree.plans import table
from segtree.session import work_dir

FAMILIAR_TEXT = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out())
    return docs.where(quality.scorer(quality.fit(docs, labels))("text") >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the known languages, be it one or several; all documents if no language is known."""
    labels = docs.select("doc_id", F.col("lang").alias("label")).where(~held_out())
    model = language.fit(docs, labels)
    return docs.where(language.tagger(model)("text")["familiar"] >= FAMILIAR_TEXT) if model.languages else docs


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates."""
    found = simhash.near_duplicates(docs, shingle=4, max_distance=4)
    copies = found.groupBy("doc_id").agg(F.max(F.expr("doc_id = component_id")).alias("first")).where("not first")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold."""
    found = substring_dedup.remove_repeats(docs, window=13, keep=[c for c in docs.columns if c != "text"])
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(changed.get(c, F.col("kept")[c]).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the pieces of every document lie in training sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path(), capacity=2048, end_id=1)


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
