"""Add newly landed files to a published segmentation report without fitting it again.

New rows walk down the saved tree.  A leaf that outgrows the size limit is split
further, so segments that people already know keep their ids and centres.  Each
refresh writes its tables to the folder ``update-<number>`` of the report, from
which the next one goes on, and replaces ``results.json``.  A refresh that was cut
short left no ``nodes`` table there, and is written again.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segtree.operators import saved_tree
from segtree.operators.category_tree import tree_nodes
from segtree.operators.ranking import rank_within
from segtree.operators.saved_tree import SavedTree
from segtree.operators.tree import cluster_tree, node_profiles
from segtree.plans import output_dir, table
from segtree.plans.admissions import spec_of
from segtree.plans.segments import MAX_DEPTH, MAX_LEAF_SIZE, SEED, landed_rows, packed_doc, publish_report
from segtree.session import read_if_present
from segtree.sources.sinks import write_report, write_tables
from segtree.spec import FeatureSpec


def segment_report_refresh(spark: SparkSession, data_dir: str, spec_id: int = 1, out_dir: str | None = None) -> DataFrame:
    """Report on the first half of the landed files, by name, then add the others to it."""
    out = output_dir(spark, out_dir, "segment-report-refresh")
    landed, spec = table(spark, data_dir, "admission_lines"), spec_of(spark, data_dir, spec_id)
    files = rank_within(landed.select("file_name").distinct(), [], ["file_name"], "place")
    first = files.filter(F.col("place") <= (files.count() + 1) // 2)
    start_report(landed.join(first, "file_name", "left_semi"), spec, out)
    return add_files(landed, out)


def start_report(landed: DataFrame, spec: FeatureSpec, report: str) -> DataFrame:
    """Publish a report of landed CSV lines in the folder ``report``, to which files can be added later."""
    clean, _ = landed_rows(landed, spec)
    return publish_report(clean, spec, report, clean.columns)


def add_files(landed: DataFrame, report: str, max_leaf_size: int = MAX_LEAF_SIZE, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Add the files of landed CSV lines that the report does not hold yet; without any, nothing changes.

    One row per node, feature and value: ``n`` counts all rows, ``n_first`` those of
    the first report, and ``is_new`` marks nodes made since.
    """
    spark = landed.sparkSession
    saved, members, number = _latest(spark, report)
    fresh = landed.join(members.select("file_name").distinct(), "file_name", "left_anti").checkpoint()
    if fresh.isEmpty():
        return _rows(spark, report, number)
    clean, _ = landed_rows(fresh, saved.spec)
    labelled = saved.label(clean).drop("features").withColumn("added", F.lit(number + 1))
    members = members.unionByName(labelled).checkpoint()

    out = os.path.join(report, f"update-{number + 1}")
    members, centers = _split_outgrown(members, saved, max_leaf_size, max_depth)
    write_tables({"members": members, "centers": saved.centers.unionByName(centers)}, out)
    members = spark.read.parquet(os.path.join(out, "members"))
    profiles = node_profiles(members, list(saved.spec.feature), ["added"]).groupBy("node_id", "feature", "value").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("added") == 0, F.col("n")).otherwise(0)).alias("n_first")
    )
    nodes = tree_nodes(members.groupBy("leaf_id").agg(F.count("*").alias("w")))
    nodes = nodes.checkpoint()
    write_tables({"profiles": profiles}, out)
    write_report(packed_doc(nodes, spark.read.parquet(os.path.join(out, "profiles"))), report)
    # The nodes come last: their presence marks the refresh as finished.
    write_tables({"nodes": nodes}, out)
    return _rows(spark, report, number + 1)


def _latest(spark: SparkSession, report: str) -> tuple[SavedTree, DataFrame, int]:
    """The tree and its rows after the last refresh, and that refresh's number (0: none yet)."""
    first, number = saved_tree.load(spark, report), 0
    if first is None:
        raise ValueError(f"no report in {report}")
    while read_if_present(spark, os.path.join(report, f"update-{number + 1}", "nodes")) is not None:
        number += 1
    if not number:
        return first, spark.read.parquet(os.path.join(report, "members")).drop("path").withColumn("added", F.lit(0)), 0
    centers, members = (spark.read.parquet(os.path.join(report, f"update-{number}", t)) for t in ("centers", "members"))
    return replace(first, centers=centers), members, number


def _split_outgrown(members: DataFrame, saved: SavedTree, max_leaf_size: int, max_depth: int) -> tuple[DataFrame, DataFrame]:
    """Members with those of outgrown leaves moved to new leaves below, and the centres found there."""
    large = members.groupBy("leaf_id").count().filter((F.col("count") > max_leaf_size) & (F.size(F.split("leaf_id", r"\.")) <= max_depth))
    large = large.select("leaf_id").checkpoint()
    # Rows are many and vectors are wide, so only kinds of rows get a vector.
    columns = [*[f"{c}__value" for c in saved.spec.numeric], *saved.spec.categorical_in_order]
    kinds = members.join(large, "leaf_id", "left_semi").groupBy("leaf_id", *columns).agg(F.count(F.lit(1)).alias("_rows"))
    encoded = saved.encode(kinds).withColumnRenamed("leaf_id", "within").checkpoint()
    # Copies of one row cannot be split.
    mixed = encoded.groupBy("within").agg(F.min("features").alias("low"), F.max("features").alias("high")).filter("low != high").select("within").checkpoint()
    if mixed.isEmpty():
        return members, saved.centers.limit(0)
    outgrown = encoded.join(mixed, "within", "left_semi")
    points = outgrown.select("within", "features", "_rows")
    tree = cluster_tree(points, saved.spec.k, max_leaf_size, max_depth, seed=SEED, group_cols=["within"], weight="_rows")

    def below(node: str) -> Column:
        return F.concat("within", F.substring(node, 2, 1 << 20))

    # All leaves are split together, so nodes past the depth limit are cut off afterwards.
    leaf = F.array_join(F.slice(F.split(below("leaf_id"), r"\."), 1, max_depth + 1), ".")
    ends = tree.members(outgrown).select("within", leaf.alias("_leaf"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(columns)])
    same = [F.col("leaf_id") == F.col("within"), *[F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(columns)]]
    moved = members.join(ends, same).withColumn("leaf_id", F.col("_leaf")).select(*members.columns)
    kept = members.join(mixed.withColumnRenamed("within", "leaf_id"), "leaf_id", "left_anti").select(*members.columns)
    centers = tree.centers.withColumn("parent_id", below("parent_id")).filter(F.size(F.split("parent_id", r"\.")) <= max_depth)
    return kept.unionByName(moved), centers.select(*saved.centers.columns)


def _rows(spark: SparkSession, report: str, number: int) -> DataFrame:
    first = spark.read.parquet(os.path.join(report, "nodes"))
    folder = os.path.join(report, f"update-{number}") if number else report
    nodes, profiles = (spark.read.parquet(os.path.join(folder, t)) for t in ("nodes", "profiles"))
    if not number:
        profiles = profiles.withColumn("n_first", F.col("n"))
    old = first.select("node_id", F.lit(False).alias("is_new"))
    return nodes.join(old, "node_id", "left").fillna({"is_new": True}).join(profiles, "node_id").select(
        "node_id", "parent_id", "depth", "cluster_id", "n_rows", "is_leaf", "is_new", "feature", "value", "n", "n_first"
    )
