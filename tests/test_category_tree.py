"""Segments of rows whose categories take many values."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from segtree.plans import segments

SCHEMA = "features array<double>, values array<string>"


def _leaves(df):
    return {(tuple(r["features"]), tuple(r["values"])): (r["leaf_id"], r["w"]) for r in df.collect()}


def test_report_of_a_table_with_many_categories(spark, scratch):
    data = [(float(i % 50), i % 1200, "x" if i % 3 else "y") for i in range(3000)]
    odd = [(None, 1, "x"), (float("nan"), 1, "x"), (1.0, None, "x"), (1.0, 1, "")]
    df = spark.createDataFrame(data + odd, "`a.b` double, code long, kind string")
    rows = segments.category_report(df, ["a.b"], ["code", "kind"], 5, f"{scratch}/out").collect()
    nodes = {r.node_id: r for r in rows}
    counts = defaultdict(Counter)
    for r in rows:
        counts[r.node_id, r.feature][r.value] += r.n
    assert counts["r", "code"] == Counter(str(c) for _, c, _ in data) and counts["r", "kind"] == Counter(v for _, _, v in data)
    for (node, _), found in counts.items():
        assert sum(found.values()) == nodes[node].n_rows
    for node in nodes.values():
        children = [c for c in nodes.values() if c.parent_id == node.node_id]
        assert node.is_leaf == (not children) and len(children) <= 5
        if children:
            assert sum(c.n_rows for c in children) == node.n_rows
            for feature in ("code", "kind"):
                assert sum((counts[c.node_id, feature] for c in children), Counter()) == counts[node.node_id, feature]
            assert node.node_id == "r" or node.n_rows > 100
