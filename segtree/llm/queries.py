"""Corpus jobs over a folder of tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segtree.llm import (
    chunk_tokens,
    language,
    licences,
    line_rules,
    neighbours,
    packing,
    quality,
    ranked_search,
    simhash,
    substring_dedup,
    token_alignment,
    token_files,
)
from segtree.llm.tokens import piece_model_path, tokenizer_path
from segtree.plans import table
from segtree.session import work_dir


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, at 4 differing bits."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, max_distance=4)
    return found.select("doc_id", simhash.hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once 13-word windows of earlier documents are removed."""
    found = substring_dedup.remove_repeats(table(spark, data_dir, "documents"), window=13)
    kept = F.trim(F.regexp_replace("text", r"[ \t\n\x0B\f\r]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def token_files_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and say from these files where each document lies."""
    path = work_dir(spark, "token-files")
    token_files.write_tokens(table(spark, data_dir, "documents"), path, tokenizer_path(), end_id=0)
    return token_files.token_index(spark, path)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return chunk_tokens.encode_and_decode(table(spark, data_dir, "documents"), tokenizer_path())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_path(), capacity=2048, end_id=1)


def held_out() -> Column:
    """A third of all documents, by checksum of the id, from which no label is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labels of the others."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    found = quality.score(docs, quality.fit(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the known languages of the others."""
    docs = table(spark, data_dir, "documents")
    found = language.predict(docs, language.fit(docs, docs.select("doc_id", F.col("lang").alias("label")).where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence text or notice."""
    return licences.scan(table(spark, data_dir, "documents"), F.broadcast(licences.known_digests(licences.common_texts(spark))))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, to look for leaked test texts."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are in the corpus."""
    path, docs = work_dir(spark, "aligned-tokens"), table(spark, data_dir, "documents")
    found = token_alignment.align(docs, tokenizer_path(), piece_model_path(), token_alignment.group_digests, token_alignment.GROUP_DIGESTS)
    found.write.parquet(path)
    return token_alignment.with_link_counts(spark.read.parquet(path))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it is kept once lines that fail a rule are removed."""
    return line_rules.apply_rules(table(spark, data_dir, "documents")).drop("text")
