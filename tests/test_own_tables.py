"""Reports on tables of any shape, trees saved for later rows, and comparisons of segments."""

from __future__ import annotations

import json
import statistics
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from segtree.functions import batches
from segtree.operators import kmeans, report, saved_tree
from segtree.operators.tree import cluster_tree
from segtree.plans import segments

HEADER = 'key,a.b,Höhe (cm),leaf_id,comment'


def _write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _published(folder):
    with open(f"{folder}/results.json", encoding="utf-8") as f:
        return json.load(f)


def _config(folder, feature, categorical):
    return _write(folder, "config.json", json.dumps({"feature": feature, "categoricalFeature": categorical}))


def test_report_on_a_csv_with_any_column_names(spark, scratch):
    lines = [f'{i},"x, {i % 3}",{i % 40}.5,{" u" if i % 2 else "v"},' for i in range(400)]
    bad = ["900,,1.5,v,c", "901,x,NaN,v,c", "902,x,1.5,,c", ',"x, 0",1.5,v,no key']
    csv = _write(scratch, "own.csv", "\n".join([HEADER, *lines, *bad]) + "\n")
    config = _config(scratch, ["a.b", "Höhe (cm)", "leaf_id"], ["a.b", "leaf_id"])
    for _ in range(2):
        rows = segments.csv_report(spark, csv, config, 3, f"{scratch}/out").collect()
    root = {(r.feature, r.value): r.n for r in rows if r.node_id == "r"}
    assert root["a.b", "x, 0"] == 135 and root["leaf_id", " u"] == 200 and root["leaf_id", "v"] == 201
    assert {r.n_rows for r in rows if r.node_id == "r"} == {401}
    assert sum(r.n_rows for r in {(r.node_id, r.n_rows): r for r in rows if r.parent_id == "r"}.values()) == 401
    tree = _published(f"{scratch}/out")
    assert tree["name"] == "401" and tree["a.b"] == {"x, 0": 135, "x, 1": 133, "x, 2": 133}
    members = spark.read.parquet(f"{scratch}/out/members")
    assert members.count() == 401 and members.select("row.*").columns == HEADER.split(",")


@pytest.mark.parametrize(
    "feature, categorical, reason",
    [
        (["a.b", "a.b"], [], "repeated_feature"),
        (["a.b"], ["leaf_id"], "categorical_not_in_feature"),
        (["name"], [], "reserved_name"),
        (["missing"], [], "unknown_column"),
    ],
)
def test_unusable_configs_are_rejected(spark, scratch, feature, categorical, reason):
    csv = _write(scratch, "own.csv", f"{HEADER}\n1,2,3,4,5\n")
    with pytest.raises(ValueError, match=reason):
        segments.csv_report(spark, csv, _config(scratch, feature, categorical), 3, f"{scratch}/out")


@pytest.mark.parametrize("width", [1, 6])
def test_positional_report_takes_any_number_of_numerics(spark, scratch, width):
    rows = [(i, f"e{i % 2}", "p", "q", *[float(i % 30 + j) for j in range(width)]) for i in range(150)]
    rows += [(999, None, "p", "q", *[1.0] * width), (998, "e0", "p", "q", *[float("inf")] * width)]
    table = spark.createDataFrame(rows, ", ".join(["id int", "x string", "y string", "z string", *[f"n{j} double" for j in range(width)]]))
    found = {(r.feature, r.value): r.n for r in segments.positional_report(table, 3, scratch).filter("node_id = 'r'").collect()}
    assert found == {("eth", "ee0"): 75, ("eth", "ee1"): 75, ("payor", "pp"): 150, ("adm", "aq"): 150}
    assert _published(scratch)["eth"] == {"ee0": 75, "ee1": 75}


def test_saved_tree_gives_fitted_rows_their_leaves_again(spark, small_dir, scratch, monkeypatch):
    applied = segments.segment_model_apply(spark, small_dir, scratch)
    assert applied.filter("parent_id = 'r'").agg(F.sum("n_labelled")).first()[0] == spark.read.parquet(f"{scratch}/labels").count()
    tree = saved_tree.load(spark, scratch)
    fresh = segments.save_admissions_tree(spark, small_dir, f"{scratch}/tree")
    fitted = segments.segment_members(spark, small_dir).select("hadm_id", "loaded_at", "leaf_id")
    spec, rows = segments.encoded_admissions(spark, small_dir)
    rows = rows.drop("features")
    again = fresh.label(rows).select(*fitted.columns)
    assert again.count() == fitted.count() and again.exceptAll(fitted).count() == 0
    # A category that the fit never saw, and centres too large to send to every task.
    odd = rows.withColumn(spec.categorical[0], F.lit("never seen"))
    in_tasks = tree.label(odd).select(*fitted.columns).checkpoint()
    monkeypatch.setattr(kmeans, "broadcast_ok", lambda *_: False)
    by_join = tree.label(odd).select(*fitted.columns)
    assert in_tasks.count() == fitted.count() and by_join.exceptAll(in_tasks).count() == 0


def test_costs_of_every_cluster_count(spark, small_dir):
    found = segments.cluster_count_choice(spark, small_dir, most=4).collect()
    _, encoded = segments.encoded_admissions(spark, small_dir)
    x = np.array([r.features for r in encoded.select("features").collect()])
    overall = ((x - x.mean(axis=0)) ** 2).sum()
    for k in (2, 3, 4):
        rows = sorted((r for r in found if r.k == k), key=lambda r: r.cluster_id)
        d = np.stack([((x - np.array(r.center)) ** 2).sum(axis=1) for r in rows])
        assert [r.n for r in rows] == np.bincount(d.argmin(axis=0), minlength=len(rows)).tolist()
        assert sum(r.cost for r in rows) == pytest.approx(d.min(axis=0).sum()) and d.min(axis=0).sum() < overall


ENTRIES = [
    ("r", "stay", "4", 3), ("r", "stay", " 4.0", 1), ("r", "stay", "10", 4), ("r", "stay", "n/a", 9), ("r", "stay", "7", 0),
    ("r.0", "stay", "4", 2), ("r.0", "stay", "10", 1), ("r.1", "stay", "new", 1), ("r.1", "stay", "4", 1),
    ("r.1", "only here", "b", 1), ("r.1", "only here", "a", 1),
]


def test_numeric_summary_reads_values_as_numbers(spark):
    entries = spark.createDataFrame(ENTRIES, "node_id string, feature string, value string, n long")
    found = {r.node_id: r for r in report.numeric_summary(entries.filter("feature = 'stay'"), []).collect()}
    for node, numbers in {"r": [4.0] * 4 + [10.0] * 4, "r.0": [4.0, 4.0, 10.0], "r.1": [4.0]}.items():
        assert (found[node].n_values, found[node].mean, found[node].median) == (
            len(numbers), statistics.mean(numbers), statistics.median(numbers))


def test_distinctive_value_has_the_greatest_lead_over_the_root(spark):
    entries = spark.createDataFrame(ENTRIES, "node_id string, feature string, value string, n long")
    found = {(r.node_id, r.feature): r for r in report.distinctive_values(entries, []).collect()}
    assert {key: r.value for key, r in found.items()} == {("r.0", "stay"): "4", ("r.1", "stay"): "new", ("r.1", "only here"): "a"}
    assert found["r.0", "stay"].share == float(Fraction(2, 3)) and found["r.0", "stay"].root_share == float(Fraction(3, 17))


def test_measures_of_any_magnitude_are_described_by_ranges(spark):
    rows = [(1.7e15 + i % 150, 1e-9 * (i % 7)) for i in range(150)] + [(1.8e15, 5e-9)] * 120 + [(None, 1.0), (float("nan"), 1.0), (1.0, float("inf"))]
    nodes = {r.node_id: r for r in segments.measure_report(spark.createDataFrame(rows, "`a.b` double, c double"), ["a.b", "c"], k=2).collect()}
    root, kids = nodes["r"], [n for n in nodes.values() if n.parent_id == "r"]
    assert (root.n_rows, root.center, root.low, root.high) == (270, None, [1.7e15, 0.0], [1.8e15, 6 * 1e-9])
    assert {n.n_rows: n.mean for n in kids}[120] == pytest.approx([1.8e15, 5e-9], rel=1e-12)
    assert all(n.center == pytest.approx(n.mean, rel=1e-9) for n in kids)


def test_large_trees_are_walked_subtree_by_subtree(spark, monkeypatch):
    points = spark.range(3000).select("id", F.array((F.col("id") % 997).cast("double"), (F.col("id") % 3).cast("double")).alias("features"))
    tree = cluster_tree(points.select("features"), k=3, max_leaf_size=20)
    fitted = sorted(tree.members(points).select("id", "leaf_id").collect())
    for most in (1, 7, 10_000):
        monkeypatch.setattr(saved_tree, "SUBTREE_SPLITS", most)
        assert sorted(saved_tree.descend(points, tree.centers).select("id", "leaf_id").collect()) == fitted


def test_rows_that_crowd_below_one_subtree_are_dealt_out(spark, monkeypatch):
    points = spark.range(300).select("id", F.array(F.col("id").cast("double"), (F.col("id") % 3).cast("double")).alias("features"))
    tree = cluster_tree(points.select("features"), k=3, max_leaf_size=20)
    walk = batches.subtree_leaves

    def bounded(rows, nodes):
        assert len(rows) <= 100
        return walk(rows, nodes)

    monkeypatch.setattr(batches, "subtree_leaves", bounded)
    fitted = sorted(tree.members(points).select("id", "leaf_id").collect())
    for cells in (120, 4):
        monkeypatch.setattr(saved_tree, "GROUP_CELLS", cells, raising=False)
        assert sorted(saved_tree.descend(points, tree.centers).select("id", "leaf_id").collect()) == fitted
