"""Divisive k-means: split every node until its segments are small.

The tree grows one depth at a time, and every open node of a depth is
fitted together (see :mod:`segtree.operators.kmeans`), so the number of
Spark jobs depends on the depth of the tree, not on its width.  Equal
vectors are collapsed into weighted points first; thresholds use the summed
weights, which are row counts.

Rules:

* the root is always split, however small;
* a child is split again only when it holds more than ``max_leaf_size``
  rows, at least two distinct vectors, and lies above ``max_depth``;
* otherwise it is a leaf whose ``stop_reason`` is ``size``,
  ``unsplittable`` or ``max_depth``, checked in that order;
* cluster ids are local to the parent; empty clusters make no node.

Each finished depth is written as tables under ``state_dir``: the points of
the next depth (split into open and leaf points), the fitted centres and
the new nodes.  Later depths read those tables, which cuts the lineage, and
a stopped run started again with ``resume=True`` continues after the last
finished depth.
"""

from __future__ import annotations

import logging
import os
import time
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segtree.functions import batches
from segtree.operators import kmeans, local_tree
from segtree.session import read_if_present, work_dir

log = logging.getLogger("segtree.tree")

NODE_COLUMNS = ["node_id", "parent_id", "depth", "cluster_id", "n_rows", "is_leaf", "stop_reason"]


def path_of(node_id: str = "node_id"):
    """Cluster ids from the root's child down to the node, from a dotted id."""
    return F.transform(F.split(F.substring(F.col(node_id), 3, 1 << 20), r"\.", -1), lambda x: x.cast("int"))


def prefixes_of(node_id: str = "node_id"):
    """The node and all its ancestors as dotted ids: 'r', 'r.2', 'r.2.0'."""
    parts = F.split(F.col(node_id), r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "."))


@dataclass
class SegmentTree:
    """The fitted tree as tables.

    * ``nodes``: group columns, ``node_id, parent_id, depth, cluster_id,
      n_rows, n_distinct, is_leaf, stop_reason``
    * ``centers``: group columns, ``parent_id, cluster_id, n_rows, center``
    * ``leaves``: group columns, ``features, leaf_id, w``; one row per
      distinct vector, with its leaf
    """

    nodes: DataFrame
    centers: DataFrame
    leaves: DataFrame
    group_cols: tuple[str, ...]
    state_dir: str
    small_leaves: bool = False

    def node_table(self) -> DataFrame:
        return self.nodes.select(*self.group_cols, *NODE_COLUMNS)

    def members(self, rows: DataFrame) -> DataFrame:
        """Attach ``leaf_id`` and ``path`` to source rows, joined on the vector.

        Rows with equal vectors share a leaf.  The join is on the group and
        the vector itself, never on row position.  One vector may carry a
        large share of the rows, so the vector-to-leaf table is broadcast
        when its size is known to be small; beyond that AQE splits the hot
        key's partition.
        """
        lv = self.leaves.select(*self.group_cols, "features", "leaf_id")
        side = F.broadcast(lv) if self.small_leaves else lv
        return rows.join(side, [*self.group_cols, "features"]).withColumn("path", path_of("leaf_id"))

    def profiles(self, members: DataFrame, features: list[str]) -> DataFrame:
        """Count every feature's raw text values at every node, internal or leaf.

        Values are counted per leaf first (one partial aggregate over the
        rows), then each leaf's counts are added to all its ancestors: the
        explode touches leaves x depth, not rows x depth.
        """
        return node_profiles(members, features, list(self.group_cols))


def node_profiles(members: DataFrame, features: list[str], group_cols: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """``group..., node_id, feature, value, n`` from rows carrying ``leaf_id``; each counts ``weight`` times, or once."""
    group_cols = group_cols or []
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features]
    per_leaf = (
        members.select(*group_cols, "leaf_id", _weight(weight).alias("_n"), F.explode(F.array(*pairs)).alias("_p"))
        .groupBy(*group_cols, "leaf_id", "_p.feature", "_p.value")
        .agg(F.sum("_n").alias("n"))
    )
    return (
        per_leaf.select(*group_cols, F.explode(prefixes_of("leaf_id")).alias("node_id"), "feature", "value", "n")
        .groupBy(*group_cols, "node_id", "feature", "value")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def _weight(weight: str | None) -> Column:
    return F.col(weight).cast("long") if weight else F.lit(1).cast("long")


def _partitions(spark: SparkSession, n_points: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-n_points // kmeans.POINTS_PER_PARTITION))


# A node whose distinct points fit this many cells has its whole subtree grown
# inside one task (see segtree.operators.local_tree).  Besides its coordinates, a
# point takes room for its draws and its distances to the candidates for a start.
LOCAL_BUDGET_CELLS = 2_000_000
CELLS_PER_POINT = 16


def cluster_tree(
    points: DataFrame,
    k: int = 5,
    max_leaf_size: int = 100,
    max_depth: int = 32,
    max_iter: int = 10,
    seed: int = 42,
    group_cols: list[str] | tuple[str, ...] = (),
    state_dir: str | None = None,
    resume: bool = False,
    local_budget_cells: int = LOCAL_BUDGET_CELLS,
    weight: str | None = None,
) -> SegmentTree:
    """Grow a segment tree over ``points`` (``group_cols..., features``).

    A point stands for ``weight`` rows, or one.  With ``group_cols`` every
    group gets its own root and its own tree; all trees grow together.  A
    single root is always fitted on the distributed path; any other node whose
    distinct points fit ``local_budget_cells`` is finished in one task (0 keeps
    every node distributed).  The result is the same either way.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    spark = points.sparkSession
    groups = list(group_cols)
    keys = [*groups, "node_id"]
    state = state_dir or work_dir(spark, "segment-tree")
    p_points, p_nodes, p_centers, p_local = (os.path.join(state, t) for t in ("points", "nodes", "centers", "local"))

    t0 = time.time()
    done_nodes = read_if_present(spark, p_nodes) if resume else None
    if done_nodes is not None:
        level = int(done_nodes.agg(F.max("level")).first()[0])
    else:
        collapsed = points.groupBy(*groups, "features").agg(F.sum(_weight(weight)).alias("w")).checkpoint(eager=True)
        n_points, dim = _point_stats(collapsed)
        if n_points == 0:
            raise ValueError("no rows to segment")
        roots = collapsed.groupBy(*groups).agg(F.sum("w").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        root_pts = collapsed.withColumn("node_id", F.lit("r")).withColumn("state", F.lit("open"))
        if groups:
            fits = F.col("n_distinct") * F.lit(dim + CELLS_PER_POINT) <= F.lit(local_budget_cells)
            roots = roots.withColumn("state", F.when(fits, "local").otherwise("open")).checkpoint()
            own = roots.select(*[F.col(g).alias(f"_root_{g}") for g in groups], "state")
            same = [F.col(g).eqNullSafe(F.col(f"_root_{g}")) for g in groups]
            root_pts = root_pts.drop("state").join(own, same).select(*collapsed.columns, "node_id", "state")
        else:
            roots = roots.withColumn("state", F.lit("open"))
        root_pts.repartition(_partitions(spark, n_points)).write.mode("overwrite").partitionBy("state").parquet(
            f"{p_points}/level=0"
        )
        roots.select(
            *groups,
            F.lit("r").alias("node_id"),
            F.lit(None).cast("string").alias("parent_id"),
            F.lit(0).alias("depth"),
            F.lit(None).cast("int").alias("cluster_id"),
            "n_rows",
            "n_distinct",
            F.lit(False).alias("is_leaf"),
            F.lit(None).cast("string").alias("stop_reason"),
            "state",
        ).write.mode("overwrite").parquet(f"{p_nodes}/level=0")
        level = 0
    if done_nodes is not None:
        n_points, dim = _point_stats(spark.read.parquet(f"{p_points}/level=0"))

    # Ship the subtree code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(local_tree)
    cloudpickle.register_pickle_by_value(batches)
    grower = local_tree.subtree_grower(groups, kmeans.turns(k), k, max_leaf_size, max_depth, max_iter)
    log.debug("tree: roots written (%.1fs)", time.time() - t0)
    while level < max_depth:
        here = spark.read.parquet(f"{p_points}/level={level}")
        n_open, n_local = spark.read.parquet(f"{p_nodes}/level={level}").agg(
            F.count_if(F.col("state") == "open"), F.count_if(F.col("state") == "local")
        ).first()
        if n_local and read_if_present(spark, f"{p_local}/level={level}") is None:
            local_pts = here.filter(F.col("state") == "local").select(*keys, "features", "w", kmeans.draws(seed).alias("draws"))
            # Small tables can mean hours of work here, so tasks are not merged by size.
            n_tasks = min(n_local, 4 * max(spark.sparkContext.defaultParallelism, n_local // 1000))
            (
                local_pts.withColumn("depth", F.lit(level))
                .repartition(n_tasks, *keys)
                .groupBy(*keys)
                .applyInArrow(grower, _record_schema(points, groups))
                .write.mode("overwrite")
                .parquet(f"{p_local}/level={level}")
            )
            log.debug("tree: level %d local subtrees done (%.1fs)", level, time.time() - t0)
        if not n_open:
            break
        pts = here.filter(F.col("state") == "open").select(*keys, "features", "w").persist()
        small = kmeans.fits_tasks(n_open, k, dim)
        start = kmeans.init_centers(pts, keys, k, seed, "w", small)
        log.debug("tree: level %d init (%.1fs)", level, time.time() - t0)
        packed, n_iter = kmeans.lloyd(pts, start, keys, max_iter, "w", small)
        log.debug("tree: level %d lloyd %d iterations (%.1fs)", level, n_iter, time.time() - t0)
        centers = kmeans.unpack(packed, keys)
        assigned = kmeans.assign(pts, packed, keys, small).withColumn(
            "child_id", F.concat(F.col("node_id"), F.lit("."), F.col("cluster_id").cast("string"))
        )
        child_stats = assigned.groupBy(*groups, "node_id", "cluster_id", "child_id").agg(
            F.sum("w").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
        )
        depth = level + 1
        stop = (
            F.when(F.col("n_rows") <= max_leaf_size, "size")
            .when(F.col("n_distinct") < 2, "unsplittable")
            .when(F.lit(depth) >= max_depth, "max_depth")
        )
        fits = F.col("n_distinct") * F.lit(dim + CELLS_PER_POINT) <= F.lit(local_budget_cells)
        children = child_stats.select(
            *groups,
            F.col("child_id").alias("node_id"),
            F.col("node_id").alias("parent_id"),
            F.lit(depth).alias("depth"),
            F.col("cluster_id").cast("int").alias("cluster_id"),
            "n_rows",
            "n_distinct",
            stop.isNotNull().alias("is_leaf"),
            stop.alias("stop_reason"),
            F.when(stop.isNotNull(), "leaf").when(fits, "local").otherwise("open").alias("state"),
        ).checkpoint(eager=True)
        n_children, n_next = children.agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("state") != "leaf", F.col("n_distinct"))), F.lit(0))
        ).first()
        status = children.select(*groups, F.col("node_id").alias("child_id"), "state")
        status_side = F.broadcast(status) if kmeans.broadcast_ok(n_children, 1, 0) else status
        (
            assigned.join(status_side, [*groups, "child_id"])
            .select(*groups, F.col("child_id").alias("node_id"), "features", "w", "state")
            .repartition(_partitions(spark, int(n_next)))
            .write.mode("overwrite")
            .partitionBy("state")
            .parquet(f"{p_points}/level={depth}")
        )
        sizes = child_stats.select(*groups, "node_id", "cluster_id", "n_rows")
        (
            centers.join(sizes, [*keys, "cluster_id"], "left")
            .select(
                *groups,
                F.col("node_id").alias("parent_id"),
                F.col("cluster_id").cast("int").alias("cluster_id"),
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                "center",
            )
            .write.mode("overwrite")
            .parquet(f"{p_centers}/level={level}")
        )
        # The nodes table is written last: its presence marks the depth as finished.
        children.write.mode("overwrite").parquet(f"{p_nodes}/level={depth}")
        pts.unpersist()
        log.debug("tree: level %d written (%.1fs)", level, time.time() - t0)
        level = depth

    local = read_if_present(spark, p_local)
    node_cols = [*groups, "node_id", "parent_id", "depth", "cluster_id", "n_rows", "n_distinct", "is_leaf", "stop_reason"]
    center_cols = [*groups, "parent_id", "cluster_id", "n_rows", "center"]
    nodes = spark.read.parquet(p_nodes).select(*node_cols)
    centers_all = read_if_present(spark, p_centers)
    if centers_all is None:
        # Every tree was finished in a task.
        centers_all = local.limit(0)
    centers_all = centers_all.select(*center_cols)
    leaves = (
        spark.read.parquet(p_points)
        .filter(F.col("state") == "leaf")
        .select(*groups, "features", F.col("node_id").alias("leaf_id"), "w")
    )
    if local is not None:
        nodes = nodes.unionByName(local.filter(F.col("kind") == "node").select(*node_cols))
        centers_all = centers_all.unionByName(local.filter(F.col("kind") == "center").select(*center_cols))
        leaves = leaves.unionByName(
            local.filter(F.col("kind") == "leaf").select(*groups, "features", F.col("node_id").alias("leaf_id"), "w")
        )
    small_leaves = kmeans.broadcast_ok(n_points, 1, dim)
    return SegmentTree(nodes, centers_all, leaves, tuple(groups), state, small_leaves)


def _point_stats(points: DataFrame) -> tuple[int, int]:
    """Number of distinct points and their dimension."""
    r = points.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
    return int(r[0]), int(r[1] or 0)


def _record_schema(points: DataFrame, groups: list[str]) -> str:
    types = dict(points.dtypes)
    return ", ".join([*(f"{g} {types[g]}" for g in groups), local_tree.RECORD_SCHEMA])
