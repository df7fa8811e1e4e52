"""Ready-to-run jobs over a folder of tables.

Each job is a function ``(spark, data_dir)`` returning a DataFrame; it reads
``<data_dir>/<table>.parquet``.  Some take an ``out_dir`` to write their
side tables (quarantines, published reports, tree state).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir``, or a fresh folder for this run beside the session's checkpoints."""
    if out_dir:
        return out_dir
    from segtree.session import work_dir

    return work_dir(spark, name)
