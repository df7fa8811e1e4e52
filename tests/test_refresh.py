"""Files added to a published report."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from segtree.operators.saved_tree import SavedTree
from segtree.plans import refresh
from segtree.spec import FeatureSpec

HEADER = "key,ward,days"


def _landed(spark, files):
    lines = [(name, i, text) for name, rows in files.items() for i, text in enumerate([HEADER, *rows], 1)]
    return spark.createDataFrame(lines, "file_name string, line_no long, value string")


def _check(rows, wards, feature="ward"):
    """The laws of a report hold, and return its nodes."""
    nodes = {r.node_id: r for r in rows}
    counts = defaultdict(Counter)
    for r in rows:
        if r.feature == feature:
            counts[r.node_id][r.value] += r.n
    assert counts["r"] == wards
    for node in nodes.values():
        children = [c for c in nodes.values() if c.parent_id == node.node_id]
        assert sum(counts[node.node_id].values()) == node.n_rows and node.is_leaf == (not children)
        if children:
            assert sum((counts[c.node_id] for c in children), Counter()) == counts[node.node_id]
    return nodes


def test_files_are_added_once_and_outgrown_leaves_split(spark, scratch):
    first = {"a.csv": [f"{i},w{i % 3},{i % 60}" for i in range(300)]}
    # A ward that the first report lacks, many rows in one old leaf, and many copies of one row.
    later = {"b.csv": [f"{i},new,{i % 9}.5" for i in range(400)] + [f"{i},w1,500" for i in range(150)], "c.csv": ["1,w2,x", "2,,3", "3,w2,3"]}
    spec = FeatureSpec(("ward", "days"), ("ward",), k=3)
    before = {r.node_id: r for r in refresh.start_report(_landed(spark, first), spec, scratch).collect()}
    rows = refresh.add_files(_landed(spark, first | later), scratch).collect()
    nodes = _check(rows, Counter({"w0": 100, "w1": 250, "w2": 101, "new": 400}))
    assert {n for n, r in nodes.items() if not r.is_new} == before.keys() and any(r.is_new for r in nodes.values())
    for name, node in nodes.items():
        assert node.is_leaf or name == "r" or node.n_rows > 100
        held = sum(r.n_first for r in rows if r.node_id == name and r.feature == "ward")
        assert held == before[name].n_rows if name in before else held <= node.n_rows
        if node.is_leaf and node.n_rows > 100:
            assert len({r.value for r in rows if r.node_id == name and r.feature == "days"}) == 1
    with open(f"{scratch}/results.json", encoding="utf-8") as f:
        assert json.load(f)["name"] == "851"

    assert sorted(refresh.add_files(_landed(spark, later), scratch).collect()) == sorted(rows)
    more = refresh.add_files(_landed(spark, {"d.csv": [f"{i},w0,{i}" for i in range(200)]}), scratch).collect()
    assert _check(more, Counter({"w0": 300, "w1": 250, "w2": 101, "new": 400})).keys() >= nodes.keys()


def test_a_report_must_exist(spark, scratch):
    with pytest.raises(ValueError, match="no report"):
        refresh.add_files(_landed(spark, {}), f"{scratch}/none")


def test_repeated_rows_of_outgrown_leaves_are_encoded_once(spark, scratch, monkeypatch):
    sizes, encode = [], SavedTree.encode
    refresh.start_report(_landed(spark, {"a.csv": [f"{i},w{i % 3},{i % 60}" for i in range(300)]}), FeatureSpec(("ward", "days"), ("ward",), k=3), scratch)
    monkeypatch.setattr(SavedTree, "encode", lambda self, rows: sizes.append(rows.count()) or encode(self, rows))
    rows = refresh.add_files(_landed(spark, {"b.csv": [f"{i},w1,{i % 5}" for i in range(2000)]}), scratch).collect()
    _check(rows, Counter({"w0": 100, "w1": 2100, "w2": 100}))
    assert len(sizes) == 2 and max(sizes) <= 65
