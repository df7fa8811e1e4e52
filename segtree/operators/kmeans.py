"""Euclidean k-means as DataFrame jobs.

Every group of points (a tree node, a site, or the whole table) is fitted at
once.  While the centres of all groups are known to be small they are sent to
the tasks, and one Lloyd iteration is one pass over the points: each task
returns exact sums per group and cluster, which the cluster adds up, so points
are never shuffled.  Beyond that bound the points are joined to their group's
centres and the sums are a grouped aggregate.

Coordinates are summed exactly, whatever their magnitude, so centres do not
depend on row order or partitioning.  Initial centres are chosen as in
k-means||, for all groups at once: two rounds each draw 2k points, likelier the
further they lie from those drawn before, and k of the drawn points that are
heavy and far apart start the fit.  Draws are hashes of the points, so they do
not depend on the partitioning either.
"""

from __future__ import annotations

import logging
import time

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segtree.functions import batches
from segtree.functions.vectors import bin_part, nearest_center
from segtree.session import checkpoint_root

log = logging.getLogger("segtree.kmeans")

# Centres up to this many bytes are sent to every task.
BROADCAST_CENTERS_BYTES = 64 << 20


# Distinct points per partition: the work per point is CPU-bound.
POINTS_PER_PARTITION = 50_000


def spread(points: DataFrame, n_points: int) -> DataFrame:
    """Spread points over enough partitions to use every core (and more as data grows)."""
    sc = points.sparkSession.sparkContext
    return points.repartition(max(sc.defaultParallelism, -(-n_points // POINTS_PER_PARTITION)))


def broadcast_ok(n_groups: int, k: int, dim: int, limit: int = BROADCAST_CENTERS_BYTES) -> bool:
    """Whether ``n_groups`` x ``k`` centres of ``dim`` doubles fit the broadcast budget."""
    return n_groups * k * (dim * 8 + 32) <= limit


# Distinct points drawn in each turn of the start, for k centres.
def turns(k: int) -> tuple[int, ...]:
    return 1, 2 * k, 2 * k


def fits_tasks(n_groups: int, k: int, dim: int) -> bool:
    """Whether the points drawn to start ``k`` centres per group can be sent to every task."""
    return broadcast_ok(n_groups, sum(turns(k)), dim)


def draws(seed: int) -> Column:
    """An exponentially distributed number per turn, the same wherever a point appears."""
    u = [(F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(t), "features"), 11) + F.lit(0.5)) / F.lit(2.0**53) for t in range(len(turns(1)))]
    return F.array(*[-F.log(x) for x in u])


def pack_centers(centers: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group: ``centers`` array<struct<cluster_id, center>> (k entries)."""
    return centers.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "center"))).alias("centers")
    )


def _group_name(keys: list[str]) -> Column:
    return F.to_json(F.struct(*keys)).alias("_group")


def center_array(packed: DataFrame, keys: list[str]) -> tuple[list, dict[str, int], np.ndarray, np.ndarray]:
    """Small packed centres on the driver: group keys, positions by name, centres and cluster ids (see :func:`batches.stacked`)."""
    rows = packed.select(_group_name(keys), F.struct(*keys).alias("_keys"), "centers").collect()
    centers, ids = batches.stacked([r["centers"] for r in rows])
    return [tuple(r["_keys"]) for r in rows], {r["_group"]: i for i, r in enumerate(rows)}, centers, ids


def assign(points: DataFrame, packed: DataFrame, keys: list[str], small: bool = True) -> DataFrame:
    """Label points with the nearest centre of their group (ties to the lowest id).

    Adds ``cluster_id`` and ``distance_sq``.  Points of a group without centres
    are left out.
    """
    if small:
        cloudpickle.register_pickle_by_value(batches)
        _, positions, centers, ids = center_array(packed, keys)
        schema = points.withColumns({"cluster_id": F.lit(0), "distance_sq": F.lit(0.0)}).schema
        return points.select("*", _group_name(keys)).mapInArrow(batches.center_labels(positions, centers, ids), schema)
    nearest = nearest_center(F.col("features"), F.col("centers"))
    return (
        points.join(packed, keys)
        .withColumn("_near", nearest)
        .select(*points.columns, F.col("_near.cluster_id").alias("cluster_id"), F.col("_near.distance_sq").alias("distance_sq"))
    )


def magnitudes(points: DataFrame) -> tuple[int, range]:
    """Dimension of the points, and the bins that their coordinates reach."""
    size = F.transform("features", lambda x: F.abs(x))
    least = F.array_min(F.filter(size, lambda x: x > 0))
    dim, low, high = points.agg(F.max(F.size("features")), F.min(least), F.max(F.array_max(size))).first()
    lowest = max(batches.bin_of((low or 1.0) * 2.0**-52), batches.LOWEST_BIN)
    return int(dim or 0), range(lowest, max(lowest, batches.bin_of(high or 1.0)) + 1)


def _sums(dim: int, bins: range, weight: str | None) -> list[Column]:
    w = (F.col(weight) if weight else F.lit(1)).cast("decimal(18,0)")
    sums = [F.sum(bin_part(F.col("features")[j], b).cast("decimal(13,0)") * w).alias(f"_s{j}_{b - bins[0]}") for j in range(dim) for b in bins]
    return [F.sum(w).cast("long").alias("n"), *sums]


def _center_expr(dim: int, bins: range) -> Column:
    def mean(j: int) -> Column:
        total = F.lit(0.0)
        for b in bins:
            total = total + F.col(f"_s{j}_{b - bins[0]}").cast("double") * F.lit(batches.bin_unit(b))
        return total / F.col("n").cast("double")

    return F.array(*map(mean, range(dim))).alias("center")


def exact_means(points: DataFrame, keys: list[str], dim: int, bins: range, weight: str | None = None) -> DataFrame:
    """The number and the mean of the points with equal keys: ``keys, n, center``."""
    center = _center_expr(dim, bins).cast("array<double>").alias("center")
    return points.groupBy(*keys).agg(*_sums(dim, bins, weight)).select(*keys, "n", center)


def pack_with_sizes(centers: DataFrame, keys: list[str]) -> DataFrame:
    """Packed centres with a size per centre: ``keys, centers`` of struct<cluster_id, center, n>."""
    n = F.col("n") if "n" in centers.columns else F.lit(0).cast("long")
    return centers.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "center", n.cast("long").alias("n")))).alias("centers")
    )


def unpack(packed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per centre: ``keys, cluster_id, center, n``."""
    return packed.select(*keys, F.explode("centers").alias("_c")).select(*keys, "_c.cluster_id", "_c.center", "_c.n")


def _moved_of(c: Column) -> Column:
    """The moved centre, if any, of a packed centre ``c`` (from the ``_m`` map)."""
    return F.element_at(F.col("_m"), c["cluster_id"])


def lloyd(
    points: DataFrame,
    centers: DataFrame,
    keys: list[str],
    max_iter: int = 10,
    weight: str | None = None,
    small: bool = True,
) -> tuple[DataFrame, int]:
    """Run Lloyd iterations for every group at once.

    ``centers`` has ``keys, cluster_id, center``.  Each iteration assigns
    points to the current centres and moves every centre to the mean of its
    points; a centre left without points keeps its place.  Stops after
    ``max_iter`` iterations or as soon as no centre moves, which cannot change
    the result.  Returns the packed final centres (``keys, centers`` of
    struct<cluster_id, center, n>, n the points assigned in the last
    iteration) and the number of iterations run.

    Past the size bound (``small`` false) centres stay packed one row per group.
    Each result is cached, checked for movement and checkpointed, so the plan
    does not grow.
    """
    checkpoint_root(points.sparkSession)
    packed = pack_with_sizes(centers, keys).checkpoint(eager=True)
    if small:
        return _lloyd_in_tasks(points, packed, keys, max_iter, weight)
    dim, bins = magnitudes(points)
    aggs, center = _sums(dim, bins, weight), _center_expr(dim, bins)
    nearest = nearest_center(F.col("features"), F.col("centers"))
    merged = F.transform(
        "centers",
        lambda c: F.struct(
            c["cluster_id"].alias("cluster_id"),
            F.coalesce(_moved_of(c)["center"], c["center"]).alias("center"),
            F.coalesce(_moved_of(c)["n"], F.lit(0).cast("long")).alias("n"),
        ),
    )
    moved_any = F.exists("centers", lambda c: F.coalesce(_moved_of(c)["center"] != c["center"], F.lit(False)))
    carried = [*keys, "features", *([weight] if weight else [])]
    done = 0
    for _ in range(max_iter):
        t0 = time.time()
        assigned = points.join(packed, keys).select(*carried, nearest["cluster_id"].alias("cluster_id"))
        moved = (
            assigned.groupBy(*keys, "cluster_id")
            .agg(*aggs)
            .select(*keys, "cluster_id", "n", center)
            .groupBy(*keys)
            .agg(F.map_from_entries(F.collect_list(F.struct("cluster_id", F.struct("center", "n")))).alias("_m"))
        )
        # Every group has points, so each packed row meets its moved centres.
        nxt = packed.join(moved, keys).select(*keys, merged.alias("centers"), moved_any.alias("_moved")).persist()
        t1 = time.time()
        changed = nxt.agg(F.max(F.col("_moved").cast("int"))).first()[0]
        t2 = time.time()
        fresh = nxt.drop("_moved").checkpoint(eager=True)
        nxt.unpersist()
        log.debug("lloyd: build %.2fs, step %.2fs, checkpoint %.2fs", t1 - t0, t2 - t1, time.time() - t2)
        packed = fresh
        done += 1
        if not changed:
            break
    return packed, done


def _lloyd_in_tasks(
    points: DataFrame, packed: DataFrame, keys: list[str], max_iter: int, weight: str | None
) -> tuple[DataFrame, int]:
    """:func:`lloyd` for centres that are small enough to send to every task."""
    cloudpickle.register_pickle_by_value(batches)
    groups, positions, centers, ids = center_array(packed, keys)
    n_groups, most, dim = centers.shape
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    weighted = points.select("features", w.alias("w"), _group_name(keys))
    sizes, done = np.zeros((n_groups, most), dtype=np.int64), 0
    while done < max_iter:
        sums = (
            weighted.mapInArrow(batches.center_sums(positions, centers), "slot long, dim int, bin int, total decimal(38,0)")
            .groupBy("slot", "dim", "bin")
            .agg(F.sum("total").cast("double").alias("total"))
            .toArrow()
            .sort_by("bin")
        )
        totals = np.zeros((n_groups * most, dim + 1))
        slot, at, b, total = (c.to_numpy() for c in sums.columns)
        unit = np.where(at == dim, 1.0, 2.0 ** (batches.BIN_BITS * b - batches.BIN_BITS // 2))
        np.add.at(totals, (slot, at), total * unit)
        totals = totals.reshape(n_groups, most, dim + 1)
        sizes, filled = totals[:, :, dim].astype(np.int64), totals[:, :, dim] > 0
        moved = centers.copy()
        moved[filled] = totals[filled][:, :dim] / totals[filled][:, dim:]
        same, centers, done = np.array_equal(moved, centers), moved, done + 1
        if same:
            break
    rows = [
        (*group, [(int(c), centers[i, j].tolist(), int(sizes[i, j])) for j, c in enumerate(ids[i]) if c >= 0])
        for i, group in enumerate(groups)
    ]
    return points.sparkSession.createDataFrame(rows, packed.schema), done


def init_centers(points: DataFrame, keys: list[str], k: int, seed: int = 42, weight: str | None = None, small: bool = True) -> DataFrame:
    """Start centres of every group: ``keys, cluster_id, center``.

    A group with fewer than ``k`` distinct points has fewer centres.  Only drawn
    points leave the tasks, so a hot group costs little more than any other.
    Past the size bound (``small`` false) the points drawn so far are joined to
    their group's points, with the same result; points must then be distinct.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    drawn = points.select(*keys, "features", w.alias("w"), draws(seed).alias("draws"))
    return _start_in_tasks(drawn, keys, k) if small else _start_by_join(drawn, keys, k)


def _start_in_tasks(points: DataFrame, keys: list[str], k: int) -> DataFrame:
    cloudpickle.register_pickle_by_value(batches)
    groups = points.select(*keys).distinct().select(_group_name(keys), F.struct(*keys).alias("_keys")).collect()
    positions = {r["_group"]: i for i, r in enumerate(groups)}
    dim = points.agg(F.max(F.size("features"))).first()[0] or 0
    named, chosen = points.select("features", "w", "draws", _group_name(keys)), np.zeros((len(groups), 0, dim))
    for turn, count in enumerate(turns(k)):
        order = Window.partitionBy("slot").orderBy("rank")
        found = (
            named.mapInArrow(batches.likely_points(positions, chosen, turn, count), "slot long, rank double, features array<double>")
            .dropDuplicates(["slot", "rank"])
            .withColumn("place", F.row_number().over(order) - 1)
            .filter(F.col("place") < count)
            .toArrow()
        )
        new = np.full((len(groups), count, dim), np.inf)
        new[found["slot"].to_numpy(), found["place"].to_numpy()] = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        chosen = np.concatenate([chosen, new], axis=1)
    found = named.mapInArrow(batches.center_weights(positions, chosen), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    weights = np.zeros(chosen.shape[0] * chosen.shape[1], np.int64)
    weights[found["slot"].to_numpy()] = found["n"].to_numpy()
    rows = []
    for group, candidates, n in zip(groups, chosen, weights.reshape(chosen.shape[:2])):
        candidates, n = candidates[n > 0], n[n > 0]
        rows += [(*group["_keys"], i, candidates[at].tolist()) for i, at in enumerate(batches.far_apart(candidates, n, k))]
    schema = points.select(*keys, F.lit(0).alias("cluster_id"), F.col("features").alias("center")).schema
    return points.sparkSession.createDataFrame(rows, schema)


def _start_by_join(points: DataFrame, keys: list[str], k: int) -> DataFrame:
    cloudpickle.register_pickle_by_value(batches)
    checkpoint_root(points.sparkSession)
    chosen, before = None, 0
    for turn, count in enumerate(turns(k)):
        near = points if chosen is None else points.join(pack_centers(chosen, keys), keys)
        far = F.lit(1.0) if chosen is None else nearest_center(F.col("features"), F.col("centers"))["distance_sq"]
        ranked = near.select(*keys, "features", (F.col("w") * far).alias("far"), F.col("draws")[turn].alias("draw")).filter("far > 0")
        order = Window.partitionBy(*keys).orderBy("rank", "features")
        new = ranked.withColumn("rank", F.col("draw") / F.col("far")).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count)
        new = new.select(*keys, (F.col("place") + before - 1).alias("cluster_id"), F.col("features").alias("center"))
        chosen, before = (new if chosen is None else chosen.unionAll(new)).checkpoint(), before + count
    near = nearest_center(F.col("features"), F.col("centers"))["cluster_id"]
    weights = points.join(pack_centers(chosen, keys), keys).groupBy(*keys, near.alias("cluster_id")).agg(F.sum("w").alias("n"))

    def choose(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("cluster_id")
        picked = batches.far_apart(np.stack(found["center"].to_numpy()), found["n"].to_numpy(), k)
        return found.iloc[picked].assign(cluster_id=np.arange(len(picked), dtype=np.int32)).drop(columns="n")

    return chosen.join(weights, [*keys, "cluster_id"]).groupBy(*keys).applyInPandas(choose, chosen.schema)


def kmeans_by_group(
    points: DataFrame,
    group_cols: list[str],
    k: int = 5,
    max_iter: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Fit and apply a separate k-means inside every group, all groups in one pass.

    ``points`` has ``group_cols`` and ``features``.  Equal points are
    collapsed into weights first.  Returns one row per group and non-empty
    cluster: ``cluster_id, n, center`` (n rows assigned to the final centres).
    """
    grouped = points.groupBy(*group_cols, "features").agg(F.count(F.lit(1)).alias("w"))
    collapsed = spread(grouped, grouped.count()).checkpoint(eager=True)
    n_groups = collapsed.select(*group_cols).distinct().count() if group_cols else 1
    dim = collapsed.agg(F.max(F.size("features"))).first()[0] or 0
    small = fits_tasks(n_groups, k, dim)
    init = init_centers(collapsed, group_cols, k, seed, "w", small)
    packed, _ = lloyd(collapsed, init, group_cols, max_iter, "w", small)
    final = assign(collapsed, packed, group_cols, small)
    sizes = final.groupBy(*group_cols, "cluster_id").agg(F.sum("w").cast("long").alias("n"))
    return sizes.join(unpack(packed, group_cols).select(*group_cols, "cluster_id", "center"), [*group_cols, "cluster_id"])


def kmeans_fit(
    points: DataFrame,
    k: int,
    max_iter: int = 10,
    seed: int = 42,
    init: str = "exact",
    init_centers_df: DataFrame | None = None,
    collapse: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Flat k-means over ``features``; returns ``cluster_id, n, center``.

    ``init="exact"`` starts from :func:`init_centers`, or ``init_centers_df``
    (``cluster_id, center``) when given.  ``init="parallel"`` hands the fit to
    MLlib's k-means|| with the seed, whose result varies with the partitioning.  With ``collapse`` equal points are
    first merged into weights (worth a shuffle only when points repeat
    often), and may stand for ``weight`` rows each; otherwise the points are cached
    as they are, each with weight 1.
    """
    if init == "parallel":
        return _mllib_fit(points, k, max_iter, seed)
    tagged = points.withColumn("_all", F.lit(0))
    if collapse:
        w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
        grouped = tagged.groupBy("_all", "features").agg(F.sum(w).alias("w"))
        base = spread(grouped, grouped.count()).checkpoint(eager=True)
    else:
        base = tagged.select("_all", "features", F.lit(1).cast("long").alias("w"))
        if base.rdd.getNumPartitions() < base.sparkSession.sparkContext.defaultParallelism:
            base = base.repartition(base.sparkSession.sparkContext.defaultParallelism)
        base = base.persist()
    if init_centers_df is not None:
        start = init_centers_df.select(F.lit(0).alias("_all"), "cluster_id", F.col("center").cast("array<double>").alias("center"))
    else:
        start = init_centers(base, ["_all"], k, seed, "w")
    packed, _ = lloyd(base, start, ["_all"], max_iter, "w")
    if not collapse:
        base.unpersist()
    return unpack(packed, ["_all"]).select("cluster_id", "n", "center")


def _mllib_fit(points: DataFrame, k: int, max_iter: int, seed: int) -> DataFrame:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    vec = points.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="k-means||").fit(vec)
    summary = model.summary
    sizes = summary.predictions.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
    centers = model.clusterCenters()
    spark = points.sparkSession
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(centers)]
    cdf = spark.createDataFrame(rows, "cluster_id int, center array<double>")
    return cdf.join(sizes.withColumnRenamed("prediction", "cluster_id"), "cluster_id", "left").select(
        "cluster_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "center"
    )


def clustering_cost(points: DataFrame, centers: DataFrame, set_col: str) -> DataFrame:
    """For each centre set: points scored and the sum of least squared distances.

    All sets are packed into one row (the sets are a small fixed table) and
    attached to every point with a broadcast join on a constant key, so each
    point meets each set once.
    """
    packed = pack_centers(centers, [set_col])
    all_sets = packed.agg(F.collect_list(F.struct(set_col, "centers")).alias("_sets")).withColumn("_one", F.lit(1))
    scored = points.withColumn("_one", F.lit(1)).join(F.broadcast(all_sets), "_one").select(
        F.explode(
            F.transform(
                "_sets",
                lambda s: F.struct(
                    s[set_col].alias(set_col),
                    nearest_center(F.col("features"), s["centers"])["distance_sq"].alias("d"),
                ),
            )
        ).alias("_x")
    )
    return scored.groupBy(F.col(f"_x.{set_col}").alias(set_col)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("_x.d").alias("cost")
    )
