"""Streaming jobs: running value counts, current state, daily counts and
assignments of arriving rows.

Each job takes the folder (or file) it streams from, an output folder and a
checkpoint folder.  Run again with the same folders, a job resumes after the
last committed batch; each returns its current result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segtree.functions.vectors import nearest_center
from segtree.operators import kmeans as K
from segtree.plans import table
from segtree.plans.admissions import CurrentState, spec_of
from segtree.functions.text import utc_date
from segtree.session import read_if_present, work_dir
from segtree.sources import admissions as A
from segtree.sources import matrix as M
from segtree.streaming.sources import batch_folder, run_available, stream_files

LATE_AFTER_DAYS = 30


def _dirs(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = out_dir or work_dir(spark, name)
    return base, checkpoint or os.path.join(base, "_checkpoint")


def _source(spark: SparkSession, data_dir: str, name: str, source: str | None, files_per_batch: int | None) -> DataFrame:
    path = source or os.path.join(data_dir, f"{name}.parquet")
    schema = table(spark, data_dir, name).schema
    return stream_files(spark, path, schema, files_per_batch)


def running_value_counts(spark: SparkSession, stream: DataFrame, features: list[str], out_dir: str, checkpoint: str) -> DataFrame:
    """Keep exact counts of every raw value of ``features`` as rows arrive.

    The counts are Spark's streaming aggregation state; after each batch the
    complete result replaces the published table.
    """
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features]
    counts = stream.select(F.explode(F.array(*pairs)).alias("_p")).groupBy("_p.feature", "_p.value").agg(
        F.count(F.lit(1)).alias("n")
    )
    target = os.path.join(out_dir, "counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(target)


def stream_raw_value_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running exact counts of every raw value of spec 1's features over arriving loads."""
    spec = spec_of(spark, data_dir, 1)
    out, ck = _dirs(spark, "stream-value-counts", out_dir, checkpoint)
    stream = _source(spark, data_dir, "admissions", source, files_per_batch)
    return running_value_counts(spark, stream, list(dict.fromkeys(spec.feature)), out, ck)


def stream_current_admissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The current state of every admission, upserting each arriving batch.

    Merging is idempotent and order-free, so a replayed batch changes
    nothing and an older row arriving late never replaces a newer one.
    """
    out, ck = _dirs(spark, "stream-current", out_dir, checkpoint)
    state = CurrentState(spark, os.path.join(out, "current"))
    stream = _source(spark, data_dir, "admissions", source, files_per_batch).select(*A.OUTPUT_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.merge(batch)

    run_available(stream.writeStream.foreachBatch(merge), ck)
    return state.current().drop("n_loads")


def stream_daily_site_admissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Distinct admissions per site and admission day, with those loaded late.

    Exact repeats are removed by streaming de-duplication on the row key;
    day counts are streaming aggregation state, so a late row updates its
    old day.  Updated days are upserted into the published table.
    """
    out, ck = _dirs(spark, "stream-daily", out_dir, checkpoint)
    target = os.path.join(out, "daily")
    stream = _source(spark, data_dir, "admissions", source, files_per_batch)
    late = F.col("loaded_at") > F.col("admit_time") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    daily = (
        stream.dropDuplicates(A.ROW_KEY)
        .groupBy("site_code", utc_date("admit_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Merge into the latest version written by an earlier batch; a replay
        # of this batch rewrites its own version.
        older = [v for v in _versions(spark, target) if v < batch_id]
        if older:
            prev = spark.read.parquet(batch_folder(target, older[-1]))
            batch = prev.join(batch.select("site_code", "day"), ["site_code", "day"], "left_anti").unionByName(batch)
        batch.write.mode("overwrite").parquet(batch_folder(target, batch_id))

    run_available(daily.writeStream.outputMode("update").foreachBatch(upsert), ck)
    versions = _versions(spark, target)
    if not versions:
        return spark.createDataFrame([], "site_code string, day date, n_rows long, n_late long")
    return spark.read.parquet(batch_folder(target, versions[-1]))


def _versions(spark: SparkSession, root: str) -> list[int]:
    df = read_if_present(spark, root)
    return [] if df is None else sorted(int(r[0]) for r in df.select("batch").distinct().collect())


def stream_matrix_assignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    set_id: int = 1,
) -> DataFrame:
    """Label arriving matrix lines with their nearest centre of a fixed set.

    Each batch writes its assignments and its malformed lines under its own
    batch id, so a replayed batch replaces its own output.
    """
    out, ck = _dirs(spark, "stream-matrix", out_dir, checkpoint)
    centers = (
        table(spark, data_dir, "start_centers")
        .filter(F.col("center_set_id") == set_id)
        .select(F.lit(1).alias("_one"), "cluster_id", F.col("center").cast("array<double>").alias("center"))
    )
    packed = F.broadcast(K.pack_centers(centers, ["_one"]))
    stream = _source(spark, data_dir, "matrix_lines", source, files_per_batch).select("row_no", "value")

    def score(batch: DataFrame, batch_id: int) -> None:
        parsed = M.parse_matrix(batch, 100)
        near = nearest_center(F.col("features"), F.col("centers"))
        (
            parsed.rows.withColumn("_one", F.lit(1))
            .join(packed, "_one")
            .select("row_no", near["cluster_id"].cast("int").alias("cluster_id"), near["distance_sq"].alias("distance_sq"))
            .write.mode("overwrite")
            .parquet(batch_folder(os.path.join(out, "assigned"), batch_id))
        )
        parsed.quarantine.write.mode("overwrite").parquet(batch_folder(os.path.join(out, "quarantine"), batch_id))

    run_available(stream.writeStream.foreachBatch(score), ck)
    assigned = read_if_present(spark, os.path.join(out, "assigned"))
    if assigned is None:
        return spark.createDataFrame([], "row_no long, cluster_id int, distance_sq double")
    return assigned.drop("batch")


def stream_segment_assignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Assign arriving admission loads to the leaves of the fitted admissions tree.

    The tree is fitted in batch by the first run and saved under ``out_dir``; later
    runs load it, so a restarted stream gives the same leaf ids.  Rows whose
    numerics cannot be typed are left out.
    """
    from segtree.operators import saved_tree
    from segtree.plans.admissions import clean_points
    from segtree.plans.segments import save_admissions_tree

    out, ck = _dirs(spark, "stream-segments", out_dir, checkpoint)
    tree = saved_tree.load(spark, os.path.join(out, "tree")) or save_admissions_tree(spark, data_dir, os.path.join(out, "tree"))
    stream = _source(spark, data_dir, "admissions", source, files_per_batch)

    def assign(batch: DataFrame, batch_id: int) -> None:
        points = clean_points(batch, tree.spec, keep=list(A.ROW_KEY))
        tree.label(points).select(*A.ROW_KEY, "leaf_id").write.mode("overwrite").parquet(
            batch_folder(os.path.join(out, "assigned"), batch_id)
        )

    run_available(stream.writeStream.foreachBatch(assign), ck)
    return spark.read.parquet(os.path.join(out, "assigned")).drop("batch").dropDuplicates(A.ROW_KEY)
