"""Saved-report jobs against a brute-force walk of the same JSON in Python."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pytest

from segtree.plans import documents as P

STRUCT = {"name", "clusterId", "size", "children"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def docs_dir(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.fixture(scope="module")
def walked(docs_dir):
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(docs_dir, "tree_documents.parquet")).to_pylist()
    nodes, entries = [], []
    for r in rows:
        if r["doc"] is None:
            continue
        try:
            root = json.loads(r["doc"])
        except ValueError:
            continue
        stack = [(root, "r", None, 0)]
        while stack:
            obj, nid, parent, depth = stack.pop()
            kids = [c for c in obj.get("children", []) if "clusterId" in c]
            recs = [c for c in obj.get("children", []) if "clusterId" not in c]
            size = None
            if not kids:
                size = sum(int(c["size"]) for c in recs) if recs else (int(obj["size"]) if "size" in obj else None)
            nodes.append(dict(doc=r, obj=obj, node_id=nid, parent_id=parent, depth=depth, kids=kids, recs=recs, size=size))
            for k, v in obj.items():
                if k in STRUCT:
                    continue
                if r["dialect"] == "packed":
                    if v == "":
                        continue
                    for e in v.split(","):
                        val, n = e.rsplit(":", 1)
                        entries.append((r["doc_id"], nid, k, val, int(n)))
                else:
                    for val, n in v.items():
                        entries.append((r["doc_id"], nid, k, val, int(n)))
            for c in kids:
                stack.append((c, f"{nid}.{c['clusterId']}", nid, depth + 1))
    return rows, nodes, entries


def _collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_node_table(spark, docs_dir, walked):
    _, nodes, _ = walked
    got = _collect(P.tree_documents_load(spark, docs_dir), ["doc_id", "node_id", "parent_id", "depth", "n_rows", "is_leaf", "size", "n_children"])
    want = sorted(
        (n["doc"]["doc_id"], n["node_id"], n["parent_id"], n["depth"], int(n["obj"]["name"]), not n["kids"], n["size"], len(n["kids"]))
        for n in nodes
    )
    assert got == want


def test_profiles_and_shares(spark, docs_dir, walked):
    _, _, entries = walked
    got = _collect(P.tree_document_profiles(spark, docs_dir), ["doc_id", "node_id", "feature", "value", "n"])
    assert got == sorted(entries)
    totals = defaultdict(int)
    for d, nid, f, v, n in entries:
        if n > 0:
            totals[(d, nid, f)] += n
    want = sorted((d, nid, f, v, n, (200 * n + totals[(d, nid, f)]) // (2 * totals[(d, nid, f)])) for d, nid, f, v, n in entries if n > 0)
    assert _collect(P.value_shares(spark, docs_dir), ["doc_id", "node_id", "feature", "value", "n", "pct"]) == want


def _weights(nodes):
    w = {}
    by = {(n["doc"]["doc_id"], n["node_id"]): n for n in nodes}
    for (d, nid), n in by.items():
        if not n["kids"]:
            parts = nid.split(".")
            for i in range(1, len(parts) + 1):
                key = (d, ".".join(parts[:i]))
                w[key] = w.get(key, 0) + (n["size"] or 0)
    return w


def test_weights_ranks_layout(spark, docs_dir, walked):
    _, nodes, _ = walked
    w = _weights(nodes)
    got = _collect(P.leaf_weight_rollup(spark, docs_dir), ["doc_id", "node_id", "weight"])
    assert got == sorted((d, nid, v) for (d, nid), v in w.items())
    ranks, x = {}, {}
    by_parent = defaultdict(list)
    for n in nodes:
        if n["parent_id"] is not None:
            by_parent[(n["doc"]["doc_id"], n["parent_id"])].append(n)
    for (d, p), kids in by_parent.items():
        kids.sort(key=lambda n: (-w[(d, n["node_id"])], int(n["obj"]["clusterId"])))
        for i, n in enumerate(kids):
            ranks[(d, n["node_id"])] = i + 1
    assert _collect(P.sibling_rank(spark, docs_dir), ["doc_id", "node_id", "rank"]) == sorted((d, nid, r) for (d, nid), r in ranks.items())
    maxd = defaultdict(int)
    for n in nodes:
        maxd[n["doc"]["doc_id"]] = max(maxd[n["doc"]["doc_id"]], n["depth"])
    for n in sorted(nodes, key=lambda n: n["depth"]):
        d, nid = n["doc"]["doc_id"], n["node_id"]
        if n["parent_id"] is None:
            x[(d, nid)] = 0.0
        else:
            sibs = by_parent[(d, n["parent_id"])]
            before = sum(w[(d, s["node_id"])] for s in sibs[: ranks[(d, nid)] - 1])
            x[(d, nid)] = x[(d, n["parent_id"])] + before / w[(d, "r")]
    for r in P.partition_layout(spark, docs_dir).collect():
        d = r.doc_id
        assert abs(r.x - x[(d, r.node_id)]) < 1e-12
        assert abs(r.dx - w[(d, r.node_id)] / w[(d, "r")]) < 1e-12
        assert abs(r.dy - 1 / (maxd[d] + 1)) < 1e-12 and abs(r.y - r.depth / (maxd[d] + 1)) < 1e-12


def test_captions_and_drilldown(spark, docs_dir, walked):
    _, nodes, _ = walked
    want = sorted(
        (
            n["doc"]["doc_id"],
            n["node_id"],
            f"Population: {n['obj']['name']},\n\r Cluster: {n['obj']['clusterId']}" + ("" if n["kids"] else ", Leaf Node"),
        )
        for n in nodes
    )
    assert _collect(P.node_captions(spark, docs_dir), ["doc_id", "node_id", "caption"]) == want
    sel = {}
    for n in nodes:
        if n["parent_id"] == "r":
            d = n["doc"]["doc_id"]
            key = (-int(n["obj"]["name"]), int(n["obj"]["clusterId"]))
            if d not in sel or key < sel[d][0]:
                sel[d] = (key, n["node_id"], n["depth"])
    want = sorted(
        (n["doc"]["doc_id"], n["node_id"], int(n["obj"]["name"]), n["depth"] - sel[n["doc"]["doc_id"]][2])
        for n in nodes
        if n["doc"]["doc_id"] in sel
        and (n["node_id"] == sel[n["doc"]["doc_id"]][1] or n["node_id"].startswith(sel[n["doc"]["doc_id"]][1] + "."))
    )
    assert _collect(P.largest_segment_drilldown(spark, docs_dir), ["doc_id", "node_id", "n_rows", "rel_depth"]) == want


def test_consistency_check(spark, docs_dir, walked):
    _, nodes, entries = walked
    hist = defaultdict(lambda: defaultdict(int))
    for d, nid, f, v, n in entries:
        hist[(d, nid)][(f, v)] += n
    want = set()
    for n in nodes:
        d, nid, name = n["doc"]["doc_id"], n["node_id"], int(n["obj"]["name"])
        if n["kids"] and sum(int(c["name"]) for c in n["kids"]) != name:
            want.add((d, nid, "children_rows", None))
        if not n["kids"] and n["recs"] and len(n["recs"]) != name:
            want.add((d, nid, "children_rows", None))
        per_f = defaultdict(int)
        for (f, v), c in hist[(d, nid)].items():
            per_f[f] += c
        for f, s in per_f.items():
            if s != name:
                want.add((d, nid, "histogram_sum", f))
        if n["kids"]:
            kid_sum = defaultdict(int)
            for c in n["kids"]:
                for fv, cnt in hist[(d, f"{nid}.{c['clusterId']}")].items():
                    kid_sum[fv] += cnt
            for fv in set(kid_sum) | set(hist[(d, nid)]):
                if kid_sum.get(fv, 0) != hist[(d, nid)].get(fv, 0):
                    want.add((d, nid, "children_histogram", fv[0]))
    got = set(_collect(P.tree_consistency_check(spark, docs_dir), ["doc_id", "node_id", "check", "feature"]))
    assert got == want


def test_packed_and_prefixed_histograms(spark, docs_dir, walked):
    _, nodes, _ = walked
    want = []
    for n in nodes:
        if n["doc"]["dialect"] == "packed":
            continue
        for f in ("eth", "payor", "adm", "gender"):
            if f in n["obj"]:
                items = sorted(n["obj"][f].items(), key=lambda kv: kv[0].encode())
                want.append((n["doc"]["doc_id"], n["node_id"], f, ",".join(f"{k}:{v}" for k, v in items)))
    got = _collect(P.packed_histogram_strings(spark, docs_dir), ["doc_id", "node_id", "feature", "hist"])
    assert got == sorted(want)
    want = []
    for n in nodes:
        if n["doc"]["dialect"] != "packed":
            continue
        out = []
        for src, p in (("ethnicity_itemid", "e"), ("overall_payor_group_itemid", "p"), ("admission_type_itemid", "a")):
            m = {}
            if n["obj"].get(src):
                for e in n["obj"][src].split(","):
                    v, c = e.rsplit(":", 1)
                    m[p + v] = m.get(p + v, 0) + int(c)
            out.append(json.dumps(dict(sorted(m.items(), key=lambda kv: kv[0].encode())), separators=(",", ":")))
        want.append((n["doc"]["doc_id"], n["node_id"], *out))
    got = _collect(P.prefixed_histogram_maps(spark, docs_dir), ["doc_id", "node_id", "eth", "payor", "adm"])
    assert got == sorted(want)


def _canonical(obj):
    out = {}
    for k, v in obj.items():
        if k == "children":
            out[k] = [_canonical(c) for c in sorted(v, key=lambda c: int(c["clusterId"]))]
        elif k in STRUCT or v == "":
            out[k] = v
        else:
            out[k] = ",".join(sorted(v.split(","), key=lambda e: e.rsplit(":", 1)[0].encode()))
    return out


def test_canonical_and_converted_documents(spark, docs_dir, walked):
    rows, _, _ = walked
    packed = {}
    for r in rows:
        if r["dialect"] == "packed" and r["doc"] is not None:
            try:
                packed[r["doc_id"]] = json.loads(r["doc"])
            except ValueError:
                pass
    got = {r.doc_id: json.loads(r.doc) for r in P.canonical_packed_documents(spark, docs_dir).collect()}
    assert got == {d: _canonical(o) for d, o in packed.items()}

    def convert(o, root=True):
        out = {"name": int(o["name"]), "clusterId": "Initial Data" if root else int(o["clusterId"])}
        for short, src, p in (("eth", "ethnicity_itemid", "e"), ("payor", "overall_payor_group_itemid", "p"), ("adm", "admission_type_itemid", "a")):
            m = {}
            if o.get(src):
                for e in o[src].split(","):
                    v, c = e.rsplit(":", 1)
                    m[p + v] = m.get(p + v, 0) + int(c)
            out[short] = m
        kids = [c for c in o.get("children", []) if "clusterId" in c]
        if kids:
            out["children"] = [convert(c, False) for c in sorted(kids, key=lambda c: int(c["clusterId"]))]
        else:
            out["size"] = int(o["size"])
        return out

    got = {r.doc_id: json.loads(r.doc) for r in P.packed_to_prefixed_documents(spark, docs_dir).collect()}
    assert got == {d: convert(o) for d, o in packed.items()}


def test_versions_and_duplicates(spark, docs_dir, walked):
    rows, _, _ = walked
    valid = []
    for r in rows:
        try:
            if r["doc"] is not None:
                json.loads(r["doc"])
                valid.append(r)
        except ValueError:
            pass
    by_src = defaultdict(list)
    for r in valid:
        by_src[r["source"]].append(r)
    want = sorted(
        (s, max(v, key=lambda r: (r["saved_at"], r["doc_id"]))["doc_id"], len(v)) for s, v in by_src.items()
    )
    assert _collect(P.latest_report_per_source(spark, docs_dir), ["source", "doc_id", "n_versions"]) == want
    by_text = defaultdict(list)
    for r in rows:
        if r["doc"] is not None:
            by_text[r["doc"]].append(r)
    want = []
    for group in by_text.values():
        first = min(group, key=lambda r: (r["saved_at"], r["doc_id"]))
        want += [(r["doc_id"], first["doc_id"]) for r in group if r["doc_id"] != first["doc_id"]]
    assert _collect(P.duplicate_reports(spark, docs_dir), ["doc_id", "first_doc_id"]) == sorted(want)


def test_numeric_series_order(spark, docs_dir, walked):
    _, _, entries = walked
    series = P.numeric_series(spark, docs_dir).collect()
    by = defaultdict(list)
    for r in series:
        by[(r.doc_id, r.node_id, r.feature)].append(r)
    for pts in by.values():
        pts.sort(key=lambda r: r.pos)
        assert [r.pos for r in pts] == list(range(1, len(pts) + 1))
        assert all((a.x, a.value) < (b.x, b.value) for a, b in zip(pts, pts[1:]))


@pytest.mark.parametrize("name", ["duplicate_reports", "latest_report_per_source"])
def test_report_versions_match_sql(spark, duck, sf_dir, name):
    from tests.compare import assert_same

    sql = {"duplicate_reports": P.DUPLICATE_REPORTS_SQL, "latest_report_per_source": P.LATEST_REPORT_PER_SOURCE_SQL}[name]
    assert_same(getattr(P, name)(spark, sf_dir), duck, sql)


def test_root_share_history(spark, docs_dir, walked):
    rows, nodes, entries = walked
    valid = {n["doc"]["doc_id"]: n["doc"] for n in nodes if n["node_id"] == "r"}
    shares = {}
    for d in valid:
        root = [(f, v, n) for dd, nid, f, v, n in entries if dd == d and nid == "r" and n > 0]
        tot = defaultdict(int)
        for f, v, n in root:
            tot[f] += n
        shares[d] = {(f, v): (200 * n + tot[f]) // (2 * tot[f]) for f, v, n in root}
    by_src = defaultdict(list)
    for d, r in valid.items():
        by_src[r["source"]].append(r)
    want = []
    for src, docs in by_src.items():
        docs.sort(key=lambda r: (r["saved_at"], r["doc_id"]))
        for i, r in enumerate(docs):
            prev = shares[docs[i - 1]["doc_id"]] if i else None
            for (f, v), pct in shares[r["doc_id"]].items():
                want.append((src, r["doc_id"], i + 1, f, v, pct, None if prev is None else prev.get((f, v), 0)))
    cols = ["source", "doc_id", "version", "feature", "value", "pct", "prev_pct"]
    got = sorted(tuple(r[c] for c in cols) for r in P.root_share_history(spark, docs_dir).collect())
    assert got == sorted(want, key=lambda t: tuple(t))


def test_labelled_counts_and_display(spark, docs_dir, walked):
    import pyarrow.parquet as pq

    _, nodes, entries = walked
    labels = {}
    for r in pq.read_table(os.path.join(docs_dir, "code_labels.parquet")).to_pylist():
        labels[(r["feature"], r["code"])] = r["label"]
    have = {(d, nid, f, v): n for d, nid, f, v, n in entries}
    want = []
    for n in nodes:
        if n["doc"]["dialect"] != "records":
            continue
        for (f, code), label in labels.items():
            if f in ("gender", "adm", "payor"):
                want.append((n["doc"]["doc_id"], n["node_id"], f, code, label, have.get((n["doc"]["doc_id"], n["node_id"], f, code), 0)))
    got = _collect(P.coded_label_counts(spark, docs_dir), ["doc_id", "node_id", "feature", "code", "label", "n"])
    assert got == sorted(want)
    spec = [r for r in pq.read_table(os.path.join(docs_dir, "feature_specs.parquet")).to_pylist() if r["spec_id"] == 1][0]
    rename = {}
    for e in spec["display_rename"] or []:
        rename.setdefault(e["feature"], e["label"])
    packed = {n["doc"]["doc_id"] for n in nodes if n["doc"]["dialect"] == "packed"}
    want = sorted(
        (d, nid, f, rename.get(f, f), v, n) for d, nid, f, v, n in entries if d in packed and f in (spec["display_features"] or [])
    )
    got = _collect(P.display_profiles(spark, docs_dir), ["doc_id", "node_id", "feature", "display_name", "value", "n"])
    assert got == want


def test_series_extent(spark, docs_dir, walked):
    _, nodes, entries = walked
    packed = {n["doc"]["doc_id"] for n in nodes if n["doc"]["dialect"] == "packed"}
    ext = {}
    for d, nid, f, v, n in entries:
        if d not in packed or f not in ("sex", "hospital_expire_flg", "stay", "freq"):
            continue
        try:
            x = float(v.strip())
        except ValueError:
            continue
        if not math.isfinite(x):
            continue
        lo = ext.get((d, nid, f))
        ext[(d, nid, f)] = (x, x, n, n) if lo is None else (min(lo[0], x), max(lo[1], x), min(lo[2], n), max(lo[3], n))
    got = _collect(P.series_extent(spark, docs_dir), ["doc_id", "node_id", "feature", "x_min", "x_max", "y_min", "y_max"])
    assert got == sorted((*k, *v) for k, v in ext.items())


def test_latest_reports_are_files_at_their_source_paths(spark, small_dir, scratch):
    for _ in range(2):
        latest = P.latest_report_per_source(spark, small_dir, out_dir=scratch).collect()
    texts = {r.doc_id: r.doc for r in spark.read.parquet(os.path.join(small_dir, "tree_documents.parquet")).collect()}
    assert latest
    for r in latest:
        with open(scratch + r.source, encoding="utf-8") as f:
            assert f.read().strip() == texts[r.doc_id].strip()


def _number(text):
    try:
        x = float(text)
    except ValueError:
        return None
    return x if math.isfinite(x) else None


def _kept_counts(entries):
    counts = defaultdict(lambda: defaultdict(Counter))
    for d, nid, f, v, n in entries:
        if n > 0:
            counts[d, nid][f][v] += n
    return counts


def test_split_feature_influence(spark, docs_dir, walked):
    _, nodes, entries = walked
    counts = _kept_counts(entries)

    def spread(node, feature):
        values = counts[node][feature]
        if feature not in P.NUMERIC_FEATURES:
            total = sum(values.values())
            return sum(n * ((1 - n / total) ** 2 + sum((m / total) ** 2 for w, m in values.items() if w != v)) for v, n in values.items())
        numbers = [(_number(v), n) for v, n in values.items() if _number(v) is not None]
        if not numbers:
            return None
        mean = sum(x * n for x, n in numbers) / sum(n for _, n in numbers)
        return sum(n * (x - mean) ** 2 for x, n in numbers)

    want = {}
    for node in nodes:
        d = node["doc"]["doc_id"]
        if node["doc"]["dialect"] == "packed" and node["kids"]:
            for f in list(counts[d, node["node_id"]]):
                if spread((d, node["node_id"]), f) is not None:
                    within = sum(spread((d, f"{node['node_id']}.{c['clusterId']}"), f) or 0.0 for c in node["kids"])
                    want[d, node["node_id"], f] = (spread((d, node["node_id"]), f), within)
    got = {(r.doc_id, r.node_id, r.feature): (r.spread, r.spread_within) for r in P.split_feature_influence(spark, docs_dir).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[key] == pytest.approx(want[key], rel=1e-9, abs=1e-7) for key in want)


def test_report_segment_alignment(spark, docs_dir, walked):
    _, nodes, entries = walked
    counts = _kept_counts(entries)
    shares = {}
    for node in nodes:
        key = node["doc"]["doc_id"], node["node_id"]
        shares[key] = {(f, v): n / sum(values.values()) for f, values in counts[key].items() for v, n in values.items()}
    newest = {}
    for node in nodes:
        doc = node["doc"]
        newest[doc["dialect"]] = max(newest.get(doc["dialect"], (doc["saved_at"], 0)), (doc["saved_at"], doc["doc_id"]))
    below = [(n["doc"]["dialect"], n["doc"]["doc_id"], n["node_id"]) for n in nodes if n["parent_id"]]
    got = {(r.doc_id, r.node_id): (r.distance, r.ref_node_id, r.ref_doc_id) for r in P.report_segment_alignment(spark, docs_dir).collect()}
    assert got.keys() == {(d, nid) for _, d, nid in below}
    references = {dialect: [nid for k, d, nid in below if k == dialect and d == doc] for dialect, (_, doc) in newest.items()}
    for dialect, d, nid in below[:: max(1, len(below) // 1500)]:
        mine, ref = shares[d, nid], newest[dialect][1]
        distances = {}
        for other in references[dialect]:
            theirs = shares[ref, other]
            distances[other] = sum(abs(mine.get(v, 0) - theirs.get(v, 0)) for v in mine.keys() | theirs.keys())
        distance, found, doc = got[d, nid]
        assert doc == ref and distance == pytest.approx(min(distances.values()), abs=2e-9)
        assert distances[found] == pytest.approx(distance, abs=2e-9)
        assert d != ref or distance == 0
