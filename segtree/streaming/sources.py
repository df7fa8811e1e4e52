"""Streaming readers and idempotent sinks.

Every job keeps its progress (and any aggregation state) in a Structured
Streaming checkpoint.  Sinks are ``foreachBatch`` writers whose output is a
function of the batch id or is an absolute value, so a batch replayed after
a failure overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_files(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or a single file) as they arrive.

    A single file is matched through a one-file pattern, since a file
    stream source watches folders or patterns.
    """
    target = path.rstrip("/")
    if target.endswith(".parquet") and not any(ch in target for ch in "*?["):
        target = f"{target[:-1]}[{target[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(target)


def run_available(df_writer, checkpoint: str):
    """Process everything available now, then stop; progress goes to ``checkpoint``."""
    q = df_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")
