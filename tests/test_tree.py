"""Segment tree: the laws of the tree, the stop rules, and independence from
partitioning and from where subtrees are finished."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segtree.operators import kmeans
from segtree.operators.tree import cluster_tree


def _points(spark, rows):
    return spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(rows)], "id long, features array<double>")


def _blobs(n_per_blob=60):
    centers = [(0, 0), (100, 0), (0, 100), (100, 100), (50, 300)]
    rows = []
    for cx, cy in centers:
        for i in range(n_per_blob):
            rows.append((cx + (i % 7) * 0.5, cy + (i // 7) * 0.5))
    return rows


def _nodes(tree):
    return {r.node_id: r for r in tree.node_table().collect()}


def _brute_force_lloyd(x, centers, iters):
    import numpy as np

    c = np.array(centers, dtype=float)
    for _ in range(iters):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        nxt = np.array([x[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(len(c))])
        if np.allclose(nxt, c, rtol=0, atol=0):
            break
        c = nxt
    return c, np.bincount(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1), minlength=len(c))


def test_five_blobs_from_one_start_per_blob(spark):
    import numpy as np

    rows = _blobs()
    starts = [rows[i * 60] for i in range(5)]
    start_df = spark.createDataFrame([(i, [float(v) for v in s]) for i, s in enumerate(starts)], "cluster_id int, center array<double>")
    fit = kmeans.kmeans_fit(_points(spark, rows).select("features"), 5, init_centers_df=start_df)
    got = {r.cluster_id: (r.n, r.center) for r in fit.collect()}
    assert sorted(n for n, _ in got.values()) == [60] * 5
    want, sizes = _brute_force_lloyd(np.array(rows, dtype=float), starts, 10)
    for j in range(5):
        assert np.allclose(got[j][1], want[j], atol=1e-9)


def test_small_root_is_still_split(spark):
    rows = [(float(i), 0.0) for i in range(20)]
    nodes = _nodes(cluster_tree(_points(spark, rows).select("features"), k=5))
    assert nodes["r"].is_leaf is False
    assert sum(1 for n in nodes.values() if n.parent_id == "r") == 5


def test_identical_points_are_unsplittable(spark):
    rows = [(1.0, 2.0)] * 150
    nodes = _nodes(cluster_tree(_points(spark, rows).select("features"), k=5))
    assert set(nodes) == {"r", "r.0"}
    assert nodes["r.0"].stop_reason == "unsplittable" and nodes["r.0"].n_rows == 150


def test_three_distinct_points_give_three_children(spark):
    rows = [(0.0,), (10.0,), (20.0,)]
    nodes = _nodes(cluster_tree(_points(spark, rows).select("features"), k=5))
    assert sorted(n.node_id for n in nodes.values() if n.parent_id == "r") == ["r.0", "r.1", "r.2"]


def test_child_split_only_above_threshold(spark):
    rows = [(float(i % 50), 0.0, float(i)) for i in range(100)] + [(1000.0 + i % 50, 0.0, float(i)) for i in range(101)]
    nodes = _nodes(cluster_tree(_points(spark, rows).select("features"), k=2))
    kids = {n.n_rows: n for n in nodes.values() if n.parent_id == "r"}
    assert kids[100].is_leaf and kids[100].stop_reason == "size"
    assert not kids[101].is_leaf


def test_k_below_two_and_empty_input_fail(spark):
    with pytest.raises(ValueError):
        cluster_tree(_points(spark, [(1.0,)]).select("features"), k=1)
    with pytest.raises(ValueError):
        cluster_tree(_points(spark, [(1.0,)]).filter("id < 0").select("features"), k=3)


def test_nearest_center_ties_go_to_lowest_id(spark):
    pts = spark.createDataFrame([("g", [1.0, 1.0])], "g string, features array<double>")
    centers = spark.createDataFrame([("g", 0, [0.0, 2.0]), ("g", 1, [2.0, 0.0])], "g string, cluster_id int, center array<double>")
    out = kmeans.assign(pts, kmeans.pack_centers(centers, ["g"]), ["g"]).first()
    assert out.cluster_id == 0 and out.distance_sq == 2.0


def _tree_rows(tree):
    return sorted((r.node_id, r.parent_id, r.n_rows, r.is_leaf, r.stop_reason) for r in tree.node_table().collect())


def test_same_tree_whatever_partitioning_or_finishing(spark, sf_dir):
    from segtree.plans.segments import encoded_admissions

    _, enc = encoded_admissions(spark, sf_dir)
    enc = enc.checkpoint(eager=True)
    pts = enc.select("features")
    hybrid = cluster_tree(pts, k=5)
    shuffled = cluster_tree(pts.repartition(7, F.rand(3)), k=5)
    assert _tree_rows(hybrid) == _tree_rows(shuffled)
    distributed = cluster_tree(pts, k=5, local_budget_cells=0, max_depth=4)
    capped = cluster_tree(pts, k=5, max_depth=4)
    assert _tree_rows(distributed) == _tree_rows(capped)
    nodes = _nodes(hybrid)
    members = hybrid.members(enc.select("hadm_id", "loaded_at", "features"))
    assert members.count() == enc.count() == nodes["r"].n_rows
    per_leaf = {r.leaf_id: r["count"] for r in members.groupBy("leaf_id").count().collect()}
    for node_id, n in nodes.items():
        kids = [c for c in nodes.values() if c.parent_id == node_id]
        if kids:
            assert sum(c.n_rows for c in kids) == n.n_rows
            assert len(kids) <= 5
        else:
            assert per_leaf[node_id] == n.n_rows
        if n.stop_reason == "size":
            assert n.n_rows <= 100
        if node_id != "r" and not n.is_leaf:
            assert n.n_rows > 100


def test_resume_continues_after_last_finished_depth(spark, scratch):
    pts = _points(spark, _blobs(40) + [(x * 3.0, 7.0) for x in range(150)]).select("features")
    full = cluster_tree(pts, k=3, local_budget_cells=0, state_dir=f"{scratch}/a")
    # A run stopped after depth 1: only its first finished levels exist.
    for table, levels in (("points", [0, 1]), ("nodes", [0, 1]), ("centers", [0])):
        for lv in levels:
            src = spark.read.parquet(f"{scratch}/a/{table}/level={lv}")
            if table == "points":
                src.write.partitionBy("state").parquet(f"{scratch}/b/{table}/level={lv}")
            else:
                src.write.parquet(f"{scratch}/b/{table}/level={lv}")
    resumed = cluster_tree(pts, k=3, local_budget_cells=0, state_dir=f"{scratch}/b", resume=True)
    assert _tree_rows(full) == _tree_rows(resumed)
    assert sum(1 for _ in _tree_rows(full)) > 4


def test_centres_are_the_same_in_tasks_and_by_join(spark):
    rows = [(i % 7, [float(i * i % 101), (i * 37 % 1000) / 8, float(i % 3)]) for i in range(900)]
    rows += [(0, [5.0, 5.0, 5.0])] * 50 + [(8, [1.0, 2.0, 3.0])]
    points = spark.createDataFrame(rows, "g int, features array<double>").groupBy("g", "features").count()
    starts = [kmeans.init_centers(points, ["g"], 4, weight="count", small=small) for small in (True, False)]
    assert sorted(map(tuple, starts[0].collect())) == sorted(map(tuple, starts[1].collect()))
    fits = [kmeans.lloyd(points, starts[0], ["g"], 10, "count", small) for small in (True, False)]
    in_tasks, by_join = [sorted(map(tuple, kmeans.unpack(packed, ["g"]).collect())) for packed, _ in fits]
    assert in_tasks == by_join and len(in_tasks) == 29
    labels = [sorted(map(tuple, kmeans.assign(points, fits[0][0], ["g"], small).collect())) for small in (True, False)]
    assert labels[0] == labels[1] and len(labels[0]) == points.count()


def test_sums_past_64_bits_stay_exact():
    import numpy as np

    from segtree.functions.batches import exact_sums

    found, sums = exact_sums(np.array([[2**61], [2**61], [3]]), np.array([4, 4, 1]), np.array([1, 1, 0]))
    assert found.tolist() == [0, 1] and [int(s) for s in sums[:, 0]] == [3, 2**64]


@pytest.mark.parametrize("scale", [1e-8, 1e15])
@pytest.mark.parametrize("small", [True, False])
def test_means_are_right_for_values_of_any_size(spark, scale, small):
    from fractions import Fraction

    x = [[scale * (1 + i / 7), -scale * i, 1e15 if i % 2 else 1e-8] for i in range(40)]
    points = spark.createDataFrame([(0, v, 1 + i % 3) for i, v in enumerate(x)], "g int, features array<double>, w long")
    one = spark.createDataFrame([(0, 0, x[0])], "g int, cluster_id int, center array<double>")
    weights = [1 + i % 3 for i in range(40)]
    want = [float(sum(Fraction(v[j]) * w for v, w in zip(x, weights)) / sum(weights)) for j in range(3)]
    found = {tuple(kmeans.unpack(kmeans.lloyd(points.repartition(n), one, ["g"], 10, "w", small)[0], ["g"]).first()["center"]) for n in (1, 5)}
    assert len(found) == 1 and list(found.pop()) == pytest.approx(want, rel=1e-15)


@pytest.mark.parametrize("values", [[1.3e-8 * i for i in range(50)] + [1.3e-6 + 1.3e-8 * i for i in range(50)], [1.7e15 + i for i in range(50)] + [1.8e15 + i for i in range(50)]])
def test_groups_of_tiny_and_huge_values_are_told_apart(spark, values):
    found = kmeans.kmeans_fit(_points(spark, [(v,) for v in values]).select("features"), k=2).collect()
    means = sorted([sum(values[:50]) / 50, sum(values[50:]) / 50])
    assert sorted(r.center[0] for r in found) == pytest.approx(means, rel=1e-12) and {r.n for r in found} == {50}
    assert len(_nodes(cluster_tree(_points(spark, [(v,) for v in values]).select("features"), k=2))) == 3


def test_start_meets_every_distant_group(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    blobs = [tuple(rng.normal(0, 1, 4) + 1e5 * (g + 1) * np.eye(4)[g % 4]) for g in range(5) for _ in range(2 if g else 900)]
    for parts in (1, 6):
        start = kmeans.init_centers(_points(spark, blobs).select(F.lit(0).alias("g"), "features").repartition(parts), ["g"], 5).collect()
        assert len({tuple(np.round(np.array(r.center) / 1e5)) for r in start}) == 5


def test_points_of_few_dimensions_count_their_working_memory(spark):
    points = spark.range(8_000).select(F.array((F.col("id") * F.col("id") % 100_003).cast("double")).alias("features"))
    tree = cluster_tree(points, k=5, max_depth=2, max_iter=2, local_budget_cells=20_000)
    finished_in_a_task = spark.read.parquet(f"{tree.state_dir}/nodes").filter("state = 'local'")
    assert (finished_in_a_task.agg(F.max("n_distinct")).first()[0] or 0) * 10 <= 20_000
    assert tree.leaves.agg(F.sum("w")).first()[0] == 8_000


def test_small_trees_of_groups_are_grown_in_tasks(spark):
    rows = [(g, [float(i * (g + 3) % 400), float(i % 5)], 1 + i % 2) for g in range(6) for i in range(60 * g + 1)]
    points = spark.createDataFrame(rows, "g int, features array<double>, n int")
    found = [cluster_tree(points, k=3, max_depth=4, group_cols=["g"], local_budget_cells=cells, weight="n") for cells in (0, 2_000_000)]
    nodes, centers = ([sorted(map(str, t.collect())) for t in tables] for tables in zip(*[(tree.node_table(), tree.centers) for tree in found]))
    assert nodes[0] == nodes[1] and centers[0] == centers[1]
    assert spark.read.parquet(f"{found[1].state_dir}/nodes").filter("state = 'open'").isEmpty()


def test_growing_a_subtree_takes_little_more_room_than_its_points():
    import tracemalloc

    import numpy as np

    from segtree.operators.local_tree import grow_subtree

    draw = np.random.default_rng(1)
    x = np.eye(100)[draw.integers(2, 100, 10_000)]
    x[:, 0] = draw.integers(0, 10_000, 10_000) / 10
    tracemalloc.start()
    try:
        grow_subtree("r", 0, x, np.ones(len(x), np.int64), draw.exponential(size=(len(x), 3)), (1, 10, 10), 5, 2_000, 32, 10)
        assert tracemalloc.get_traced_memory()[1] < 3 * x.nbytes
    finally:
        tracemalloc.stop()
