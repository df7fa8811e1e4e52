"""Segmentation jobs over admissions and landed lines: the laws of their outputs."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from segtree.operators.encoding import value_counts
from segtree.plans import segments as S


def _by_node(rows):
    out = defaultdict(lambda: defaultdict(int))
    for r in rows:
        out[r.node_id][(r.feature, r.value)] += r.n
    return out


def test_record_document_holds_every_record_once(spark, small_dir):
    tree = json.loads(S.record_leaf_document(spark, small_dir).first().doc)
    rows = S.admission_segments(spark, small_dir).rows
    records = []

    def check(node, first=True):
        """Records below a node; its histograms and those of its children must count them."""
        if "clusterId" not in node:
            records.append(node["name"])
            return 1
        assert (node["clusterId"] == "Initial Data") if first else node["clusterId"] >= 1
        below = sum(check(child, False) for child in node["children"])
        assert below == node["name"] and all(sum(node[h].values()) == below for h in ("gender", "adm", "payor"))
        assert all(set(node[h]) == set(tree[h]) for h in ("gender", "adm", "payor"))
        return below

    check(tree)
    assert sorted(records) == sorted(r.hadm_id for r in rows.select("hadm_id").collect())
    males = rows.where("sex__value = 1").count()
    assert tree["gender"]["M"] == males


def test_profiles_add_up(spark, small_dir):
    seg = S.admission_segments(spark, small_dir)
    nodes = {r.node_id: r for r in seg.tree.node_table().collect()}
    feats = list(dict.fromkeys(seg.spec.feature))
    prof = _by_node(seg.tree.profiles(seg.members(), feats).collect())
    root_counts = {(r.feature, r.value): r.n for r in value_counts(seg.rows, feats).collect()}
    assert dict(prof["r"]) == root_counts
    for nid, node in nodes.items():
        per_feature = defaultdict(int)
        for (f, _), n in prof[nid].items():
            per_feature[f] += n
        assert set(per_feature.values()) == {node.n_rows}
        kids = [k for k in nodes.values() if k.parent_id == nid]
        if kids:
            summed = defaultdict(int)
            for k in kids:
                for fv, n in prof[k.node_id].items():
                    summed[fv] += n
            assert dict(summed) == dict(prof[nid])


def test_members_leaves_and_weights(spark, small_dir):
    members = S.segment_members(spark, small_dir)
    leaves = {r.leaf_id: r for r in S.segment_leaf_members(spark, small_dir).collect()}
    weights = {r.leaf_id: r for r in S.leaf_weights(spark, small_dir).collect()}
    rows = members.collect()
    assert len({(r.hadm_id, r.loaded_at) for r in rows}) == len(rows)
    assert all(r.leaf_id == "r." + ".".join(str(p) for p in r.path) for r in rows)
    per_leaf = defaultdict(list)
    for r in rows:
        per_leaf[r.leaf_id].append(r.hadm_id)
    assert set(per_leaf) == set(leaves) == set(weights)
    for leaf, ids in per_leaf.items():
        assert leaves[leaf].hadm_ids == sorted(ids) and leaves[leaf].n_rows == len(ids)
        w = weights[leaf]
        assert 500 <= w.size_random <= 1000 and w.size_population == w.n_rows == len(ids)
    again = {r.leaf_id: r.size_random for r in S.leaf_weights(spark, small_dir).collect()}
    assert again == {k: v.size_random for k, v in weights.items()}


def test_kmeans_by_site_laws(spark, small_dir):
    out = S.kmeans_by_site(spark, small_dir).collect()
    _, enc = S.encoded_admissions(spark, small_dir)
    sizes = {r.site_code: r["count"] for r in enc.groupBy("site_code").count().collect()}
    per_site = defaultdict(list)
    for r in out:
        per_site[r.site_code].append(r)
    assert set(per_site) == set(sizes)
    bounds = {}
    for r in enc.select("site_code", "features").collect():
        lo, hi = bounds.get(r.site_code, (list(r.features), list(r.features)))
        bounds[r.site_code] = ([min(a, b) for a, b in zip(lo, r.features)], [max(a, b) for a, b in zip(hi, r.features)])
    for site, rows in per_site.items():
        assert len(rows) <= 5 and sum(r.n for r in rows) == sizes[site]
        lo, hi = bounds[site]
        for r in rows:
            assert all(lo[j] - 1e-9 <= r.center[j] <= hi[j] + 1e-9 for j in range(len(lo)))


def test_per_site_trees(spark, small_dir):
    out = S.segment_report_per_site(spark, small_dir)
    roots = {r.site_code: r.n_rows for r in out.filter(F.col("node_id") == "r").select("site_code", "n_rows").distinct().collect()}
    _, enc = S.encoded_admissions(spark, small_dir)
    sizes = {r.site_code: r["count"] for r in enc.groupBy("site_code").count().collect()}
    assert roots == sizes
    per = out.groupBy("site_code", "node_id", "feature").agg(F.sum("n").alias("s"), F.first("n_rows").alias("n_rows"))
    assert per.filter(F.col("s") != F.col("n_rows")).count() == 0


def _report_laws(rows, threshold=100):
    nodes = {}
    for r in rows:
        nodes[r.node_id] = r
    for nid, node in nodes.items():
        kids = [k for k in nodes.values() if k.parent_id == nid]
        if kids:
            assert sum(k.n_rows for k in kids) == node.n_rows
            assert len(kids) <= 5
        assert node.is_leaf == (not kids)
        if nid != "r" and kids:
            assert node.n_rows > threshold
        if nid != "r" and node.n_rows <= threshold:
            assert node.is_leaf
    return nodes


def test_configured_report(spark, small_dir, scratch):
    rows = S.segment_report_configured(spark, small_dir, out_dir=scratch).collect()
    nodes = _report_laws(rows)
    per = defaultdict(int)
    for r in rows:
        per[(r.node_id, r.feature)] += r.n
    for (nid, _), n in per.items():
        assert n == nodes[nid].n_rows
    import json

    doc = json.loads("".join(r.value for r in spark.read.text(f"{scratch}/results.json").collect()))
    assert doc["clusterId"] == "Initial Data" and doc["name"] == str(nodes["r"].n_rows)
    assert spark.read.parquet(f"{scratch}/members").count() == nodes["r"].n_rows


def test_positional_report(spark, small_dir, scratch):
    rows = S.segment_report_positional(spark, small_dir, out_dir=scratch).collect()
    nodes = _report_laws(rows)
    assert {r.feature for r in rows} == {"eth", "payor", "adm"}
    assert all(r.value[0] == {"eth": "e", "payor": "p", "adm": "a"}[r.feature] for r in rows)
    import json

    doc = json.loads("".join(r.value for r in spark.read.text(f"{scratch}/results.json").collect()))
    assert doc["name"] == nodes["r"].n_rows and sum(doc["adm"].values()) == doc["name"]


def test_tree_shares_and_layout(spark, small_dir):
    shares = S.segment_value_shares(spark, small_dir).collect()
    nodes = {r.node_id: r for r in S.segment_tree_admissions(spark, small_dir).collect()}
    for r in shares:
        total = nodes[r.node_id].n_rows
        assert r.pct == (200 * r.n + total) // (2 * total)
    layout = {r.node_id: r for r in S.segment_partition_layout(spark, small_dir).collect()}
    assert set(layout) == set(nodes) and layout["r"].x == 0.0 and layout["r"].dx == 1.0
    for nid in nodes:
        kids = sorted((layout[k] for k in nodes if nodes[k].parent_id == nid), key=lambda r: r.x)
        if kids:
            assert abs(sum(k.dx for k in kids) - layout[nid].dx) < 1e-9
            assert abs(kids[0].x - layout[nid].x) < 1e-9
            for a, b in zip(kids, kids[1:]):
                assert abs(a.x + a.dx - b.x) < 1e-9


def test_configured_report_carries_a_value_that_holds_a_comma(spark, small_dir, scratch):
    import json
    import os

    data = os.path.join(scratch, "data")
    spark.read.parquet(os.path.join(small_dir, "feature_specs.parquet")).write.parquet(os.path.join(data, "feature_specs.parquet"))
    header = "hadm_id,ethnicity_itemid,overall_payor_group_itemid,admission_type_itemid,sex,hospital_expire_flg,stay,freq"
    # Made-up landed lines; one categorical value is quoted and holds a comma.
    lines = [("f.csv", 1, header)]
    for i in range(150):
        eth = '"31,8006"' if i % 10 == 0 else "318006"
        lines.append(("f.csv", i + 2, f"{i},{eth},527101,640002,{i % 2},0,{1 + i % 40},1"))
    spark.createDataFrame(lines, "file_name string, line_no long, value string").write.parquet(
        os.path.join(data, "admission_lines.parquet")
    )
    out = os.path.join(scratch, "out")
    rows = S.segment_report_configured(spark, data, out_dir=out).collect()
    root = {(r.feature, r.value): r.n for r in rows if r.node_id == "r"}
    assert root[("ethnicity_itemid", "31,8006")] == 15 and root[("ethnicity_itemid", "318006")] == 135
    assert spark.read.parquet(os.path.join(out, "members")).count() == 150
    doc = json.loads("".join(r.value for r in spark.read.text(os.path.join(out, "results.json")).collect()))
    assert doc["name"] == "150" and doc["ethnicity_itemid"] == {"31,8006": 15, "318006": 135}


def test_tree_job_follows_changed_input_in_one_folder(spark, small_dir, scratch):
    import os

    out, half = os.path.join(scratch, "out"), os.path.join(scratch, "half")
    for name in ("admissions", "feature_specs"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        (rows.where("hadm_id % 2 = 0") if name == "admissions" else rows).write.parquet(os.path.join(half, f"{name}.parquet"))
    first = S.segment_tree_admissions(spark, half, out_dir=out).where("parent_id is null").first().n_rows
    second = S.segment_tree_admissions(spark, small_dir, out_dir=out).where("parent_id is null").first().n_rows
    assert first < second == spark.read.parquet(os.path.join(out, "members")).count()


def test_transitions_follow_each_patients_admissions(spark, small_dir):
    from segtree.plans.admissions import clean_points, spec_of

    rows = S.segment_transitions(spark, small_dir).collect()
    loads = spark.read.parquet(f"{small_dir}/admissions.parquet").orderBy("loaded_at").collect()
    latest = spark.createDataFrame(list({r.hadm_id: r for r in loads}.values()), spark.read.parquet(f"{small_dir}/admissions.parquet").schema)
    visits = clean_points(latest, spec_of(spark, small_dir, 1), ["hadm_id", "subject_id", "admit_time"]).collect()
    last = {}
    gaps = 0.0
    for v in sorted(visits, key=lambda v: (v.subject_id, v.admit_time, v.hadm_id)):
        if v.subject_id in last:
            gaps += (v.admit_time - last[v.subject_id]).total_seconds() / 86400
        last[v.subject_id] = v.admit_time
    assert sum(r.n for r in rows) == len(visits)
    assert sum(r.n for r in rows if r.to_segment is None) == len(last)
    assert all((r.mean_gap_days is None) == (r.to_segment is None) for r in rows)
    assert abs(sum(r.n * r.mean_gap_days for r in rows if r.to_segment is not None) - gaps) < 1e-3
