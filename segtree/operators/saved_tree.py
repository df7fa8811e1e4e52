"""Fitted segment trees that outlive the job that grew them.

A saved tree is a folder of small tables: ``spec`` (the features and k),
``slots`` (each category's place in the vector), ``centers`` and ``nodes``.
Labelling new rows needs nothing else, so segment ids stay the same between runs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segtree.functions import batches
from segtree.operators import encoding, kmeans
from segtree.operators.tree import prefixes_of
from segtree.session import checkpoint_root, read_if_present
from segtree.spec import FeatureSpec

SLOTS = "feature string, value string, idx int"

# A subtree with at most so many split nodes is walked in one task.
SUBTREE_SPLITS = 300

# Rows that reach one subtree are dealt out over groups of about so many coordinates.
GROUP_CELLS = 2_000_000


@dataclass
class SavedTree:
    spec: FeatureSpec
    slots: DataFrame
    centers: DataFrame
    nodes: DataFrame

    def label(self, points: DataFrame) -> DataFrame:
        """Add ``features`` and ``leaf_id`` to rows holding the categoricals and ``<numeric>__value`` columns.

        Rows with equal values walk down the tree as one.
        """
        checkpoint_root(points.sparkSession)
        points = points.checkpoint()
        columns = [*[f"{c}__value" for c in self.spec.numeric], *self.spec.categorical_in_order]
        kinds = descend(self.encode(points.select(*columns).distinct()), self.centers)
        same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(columns)]
        kinds = kinds.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(columns)], "features", "leaf_id")
        return points.join(kinds, same).select(*points.columns, "features", "leaf_id")

    def encode(self, points: DataFrame) -> DataFrame:
        """Add ``features``.  A category that the fit never saw has zeros in all its slots."""
        widths = encoding.dictionary_widths(self.slots)
        numeric = [f"{c}__value" for c in self.spec.numeric]
        return encoding.assemble(points, numeric, self.spec.categorical_in_order, self.slots, widths)


def tables_of(spec: FeatureSpec, slots: DataFrame | None, spark: SparkSession) -> dict[str, DataFrame]:
    """The tables that a saved tree holds beside its nodes and centres."""
    features = spark.createDataFrame(
        [(list(spec.feature), list(spec.categorical), spec.k)], "feature array<string>, categorical array<string>, k int"
    )
    found = slots.select("feature", "value", "idx") if slots is not None else spark.createDataFrame([], SLOTS)
    return {"spec": features, "slots": found}


def load(spark: SparkSession, path: str) -> SavedTree | None:
    """The tree saved under ``path``, or None where there is none."""
    nodes = read_if_present(spark, os.path.join(path, "nodes"))
    if nodes is None:
        return None
    slots, centers, spec = (spark.read.parquet(os.path.join(path, t)) for t in ("slots", "centers", "spec"))
    s = spec.first()
    return SavedTree(FeatureSpec(tuple(s["feature"]), tuple(s["categorical"]), k=s["k"]), slots, centers, nodes)


def descend(rows: DataFrame, centers: DataFrame) -> DataFrame:
    """Walk rows down a fitted tree, to the nearest child centre each time; adds ``leaf_id``.

    ``centers`` holds ``parent_id, cluster_id, n_rows, center``; clusters without
    rows made no node and are no candidates.  The nodes that have many splits below
    them are few and go to every task.  Rows that end up above a smaller subtree
    then meet its centres in groups of bounded size, however many rows crowd there.
    """
    cloudpickle.register_pickle_by_value(batches)
    checkpoint_root(rows.sparkSession)
    used = centers.filter("n_rows > 0").select("parent_id", "cluster_id", "center")
    packed = kmeans.pack_centers(used, ["parent_id"]).checkpoint()
    above = packed.select("parent_id", F.explode(prefixes_of("parent_id")).alias("subtree"))
    small = above.groupBy("subtree").count().filter(F.col("count") <= SUBTREE_SPLITS)
    highest = above.join(small, "subtree").groupBy("parent_id").agg(F.min_by("subtree", F.length("subtree")).alias("subtree"))
    placed = packed.join(highest, "parent_id", "left").checkpoint()

    reached = rows.withColumn("leaf_id", F.lit("r"))
    groups, _, values, ids = kmeans.center_array(placed.filter("subtree is null"), ["parent_id"])
    if groups:
        reached = rows.mapInArrow(batches.tree_leaves([g for (g,) in groups], values, ids), reached.schema)
    reached = reached.checkpoint()
    below = placed.filter("subtree is not null")
    on = F.col("leaf_id") == F.col("subtree")
    arrived = reached.groupBy(F.col("leaf_id").alias("subtree")).agg(F.ceil(F.sum(F.size("features")) / GROUP_CELLS).alias("_portions"))
    ends = below.select("subtree").distinct().join(arrived, "subtree").checkpoint()
    portion = F.pmod(F.xxhash64(*reached.columns), "_portions").alias("_portion")
    crowds = reached.join(ends, on).select(*reached.columns, portion).groupBy("leaf_id", "_portion")
    walks = below.join(ends, "subtree").withColumn("_portion", F.explode(F.expr("sequence(0L, _portions - 1)"))).groupBy("subtree", "_portion")
    moved = crowds.cogroup(walks).applyInArrow(batches.subtree_leaves, reached.schema)
    return reached.join(ends, on, "left_anti").unionAll(moved)
