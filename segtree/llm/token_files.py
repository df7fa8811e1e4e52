"""Token ids of a corpus as ORC files in document order.

ORC stores ids with its integer run-length encoding, keeps row indexes and a
Bloom filter on doc_id in every stripe, and lets a reader take stripes in
parallel or skip those that cannot hold a document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segtree.llm.tokens import encoder
from segtree.llm.words import blocks
from segtree.session import checkpoint_root

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
}


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with an end id after each document's own."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write (doc_id, ids) as ORC files whose names and rows follow ascending doc_id.

    `tokenizer` is the path of a byte-level BPE file. Every document ends with
    `end_id`; a null or empty text is that id alone. Rows without a doc_id come
    first, and rows with one doc_id are all written, in any order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids, bounds = with_end(*encoder(tokenizer).encode(batch["text"].to_pylist()), end_id)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "doc_id long, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, ids) of all documents, or of the given ones: stripes that cannot hold them are skipped."""
    tokens = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return tokens if doc_ids is None else tokens.where(F.col("doc_id").isin(doc_ids))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    `start` counts the ids of all documents before it. The checksum covers the
    ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            bounds = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            columns = [batch["file"], batch["doc_id"], pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "n_tokens", "ids_crc32"])

    checkpoint_root(spark)
    rows = read_tokens(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids")
    counted = rows.mapInArrow(run, "file string, doc_id long, n_tokens long, ids_crc32 long").checkpoint()
    # The numbers of part files ascend with doc_id, so files need one running total and rows one within their file.
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    before = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = counted.groupBy("file").agg(F.sum("n_tokens").alias("all")).withColumn("skipped", F.coalesce(F.sum("all").over(before), F.lit(0)))
    within = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return placed.join(files, "file").select("doc_id", (F.col("start") + F.col("skipped")).alias("start"), "n_tokens", "ids_crc32")
