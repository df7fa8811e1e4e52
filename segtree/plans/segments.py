"""Segmentation jobs over the admissions table.

Input rows are the distinct admissions whose spec numerics all parse to
finite doubles, with categorical null as ''.  Their vectors are the
unscaled numerics followed by one-hot blocks fitted once over all those
rows.  The tree is grown by :func:`segtree.operators.tree.cluster_tree`.
"""

from __future__ import annotations

import logging
import hashlib
import os
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segtree.functions.text import csv_fields, finite_double
from segtree.operators import category_tree, kmeans, saved_tree
from segtree.operators.encoding import (
    MAX_ONE_HOT_WIDTH,
    assemble,
    category_dictionary,
    dictionary_widths,
)
from segtree.operators.ranking import with_next
from segtree.operators.saved_tree import SavedTree
from segtree.operators.tree import SegmentTree, cluster_tree, node_profiles, path_of, prefixes_of
from segtree.plans import output_dir, table
from segtree.plans.admissions import CATEGORICAL, clean_points, encode_kinds, encode_points, spec_of
from segtree.session import checkpoint_root
from segtree.sources.admissions import latest_per_admission
from segtree.sources.lines import scan_csv
from segtree.sources.sinks import read_report, write_report, write_tables
from segtree.spec import FeatureSpec, read_config

log = logging.getLogger("segtree.segments")

MAX_LEAF_SIZE = 100
MAX_DEPTH = 32
SEED = 42


@dataclass
class AdmissionSegments:
    """Clean rows, their kinds (see :func:`encode_kinds`) and the tree grown over these."""

    spec: FeatureSpec
    rows: DataFrame
    kinds: DataFrame
    slots: DataFrame | None
    tree: SegmentTree

    def members(self) -> DataFrame:
        """The rows with ``leaf_id`` and ``path``."""
        columns = [*self.tree.group_cols, *dict.fromkeys(self.spec.feature)]
        leaves = self.tree.members(self.kinds).select(*columns, "leaf_id")
        side = F.broadcast(leaves) if self.tree.small_leaves else leaves
        return self.rows.join(side, columns).select(*self.rows.columns, "leaf_id", path_of("leaf_id").alias("path"))

    def profiles(self) -> DataFrame:
        """Counts of every feature's raw text values at every node."""
        return node_profiles(self.tree.members(self.kinds), list(dict.fromkeys(self.spec.feature)), list(self.tree.group_cols), "_rows")


def segments_of(
    clean: DataFrame,
    spec: FeatureSpec,
    group_cols: tuple[str, ...] = (),
    state_root: str | None = None,
    max_leaf_size: int = MAX_LEAF_SIZE,
    max_depth: int = MAX_DEPTH,
) -> AdmissionSegments:
    """Grow the tree of clean rows: the categoricals and numerics as text, and ``<numeric>__value`` as doubles."""
    checkpoint_root(clean.sparkSession)
    rows = clean.checkpoint()
    kinds, slots = encode_kinds(rows, spec, group_cols)
    state_dir = None
    if state_root:
        state_dir = os.path.join(state_root, _fingerprint(kinds.select(*group_cols, "features", "_rows"), spec.k, max_leaf_size, max_depth, SEED))
    tree = cluster_tree(
        kinds.select(*group_cols, "features", "_rows"),
        k=spec.k,
        max_leaf_size=max_leaf_size,
        max_depth=max_depth,
        seed=SEED,
        group_cols=group_cols,
        state_dir=state_dir,
        resume=state_dir is not None,
        weight="_rows",
    )
    return AdmissionSegments(spec, rows, kinds, slots, tree)


def encoded_admissions(spark: SparkSession, data_dir: str, spec_id: int = 1) -> tuple[FeatureSpec, DataFrame]:
    """Clean admissions with their ``features`` vector, per a spec."""
    spec = spec_of(spark, data_dir, spec_id).validate()
    pts = clean_points(table(spark, data_dir, "admissions"), spec)
    encoded, _ = encode_points(pts, spec)
    return spec, encoded


def _fingerprint(rows: DataFrame, *parameters: object) -> str:
    """A name for the rows, in any order, and the parameters."""
    hashed = rows.select(F.xxhash64(*rows.columns).alias("h"))
    n, total, mixed = hashed.agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)")), F.sum(F.hash("h").cast("long"))).first()
    return hashlib.sha256(repr((n, str(total), mixed, rows.columns, parameters)).encode()).hexdigest()[:16]


def admission_segments(
    spark: SparkSession,
    data_dir: str,
    spec_id: int = 1,
    group_cols: tuple[str, ...] = (),
    state_root: str | None = None,
    max_leaf_size: int = MAX_LEAF_SIZE,
    max_depth: int = MAX_DEPTH,
) -> AdmissionSegments:
    """Grow the admissions segment tree (one per group when ``group_cols`` is given).

    With ``state_root`` a stopped run over the same rows and parameters is resumed.
    """
    spec = spec_of(spark, data_dir, spec_id).validate()
    return segments_of(clean_points(table(spark, data_dir, "admissions"), spec), spec, group_cols, state_root, max_leaf_size, max_depth)


def segment_tree_admissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Node structure of the admissions tree: sizes, parents and stop reasons.

    The tree's per-depth state lives under ``<out_dir>/state``, in a folder
    named for the encoded rows, so running again with the same ``out_dir`` and
    unchanged input resumes after the last finished depth;
    the nodes, centres and members tables are written under ``out_dir`` (a
    fresh run folder when not given).
    """
    out = output_dir(spark, out_dir, "segment-tree")
    seg = admission_segments(spark, data_dir, state_root=os.path.join(out, "state"))
    write_tables(
        {
            "nodes": seg.tree.node_table(),
            "centers": seg.tree.centers,
            "members": seg.members().select("hadm_id", "loaded_at", "path", "leaf_id"),
        },
        out,
    )
    return spark.read.parquet(os.path.join(out, "nodes"))


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean admission with its leaf and its path of cluster ids."""
    seg = admission_segments(spark, data_dir)
    return seg.members().select("hadm_id", "loaded_at", "path", "leaf_id")


def segment_leaf_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaf's admissions as a sorted id list.

    A leaf of size-stopped rows holds at most 100 ids; only a leaf of one
    repeated vector can be larger.
    """
    seg = admission_segments(spark, data_dir)
    return seg.members().groupBy("leaf_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("hadm_id")).alias("hadm_ids")
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw value counts of every spec feature at every node of the tree."""
    return admission_segments(spark, data_dir).profiles()


def segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of every fitted node, keyed by parent node and local cluster id."""
    return admission_segments(spark, data_dir).tree.centers


def leaf_weight(leaf_id: str = "leaf_id", seed: int = SEED):
    """A random-looking chart size from 500 to 1000 that depends only on leaf and seed."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(leaf_id))), 1, 8), 16, 10).cast("long")
    return (F.lit(500) + h % 501).cast("int")


def leaf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaf's chart size: seeded random in [500, 1000], and its population."""
    nodes = admission_segments(spark, data_dir).tree.nodes
    return nodes.filter("is_leaf").select(
        F.col("node_id").alias("leaf_id"),
        "n_rows",
        leaf_weight("node_id").alias("size_random"),
        F.col("n_rows").alias("size_population"),
    )


def segment_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent share of every raw value at every node of the admissions tree.

    The pie charts of a freshly built report: ``100 n / n_rows`` rounded
    half up in exact integer arithmetic.
    """
    from segtree.operators.report import value_shares

    return value_shares(admission_segments(spark, data_dir).profiles(), []).select("node_id", "feature", "value", "n", "pct")


def segment_partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Icicle rectangles of the admissions tree, weighted by population."""
    from segtree.operators.report import partition_layout

    nodes = admission_segments(spark, data_dir).tree.node_table()
    weights = nodes.select("node_id", F.col("n_rows").alias("weight"))
    return partition_layout(nodes, weights, [])


def kmeans_by_site(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 10) -> DataFrame:
    """A separate k-means inside every sending site, all sites in one pass.

    One-hot slots are fitted once over all rows, not per site.
    """
    _, encoded = encoded_admissions(spark, data_dir)
    out = kmeans.kmeans_by_group(encoded.select("site_code", "features"), ["site_code"], k, max_iter, SEED)
    return out.select("site_code", F.col("cluster_id").cast("int").alias("cluster_id"), "n", "center")


def segment_report_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate segment tree and profile for every site, all sites grown together."""
    seg = admission_segments(spark, data_dir, group_cols=("site_code",))
    nodes = seg.tree.nodes.select("site_code", "node_id", "n_rows")
    return seg.profiles().join(nodes, ["site_code", "node_id"]).select("site_code", "node_id", "n_rows", "feature", "value", "n")


def _node_rows(tree: SegmentTree, profiles: DataFrame) -> DataFrame:
    return tree.node_table().join(profiles, "node_id").select(
        "node_id", "parent_id", "depth", "cluster_id", "n_rows", "is_leaf", "stop_reason", "feature", "value", "n"
    )


def _node_place(node_id: str = "node_id", *more: Column) -> Column:
    """Where a node stands in its document: the cluster ids from the root down, then ``more``."""
    below_root = F.slice(F.split(node_id, r"\."), 2, 1 << 20)
    return F.concat(below_root.cast("array<long>"), F.array(*more).cast("array<long>"))


def _records_doc(
    nodes: DataFrame, members: DataFrame, profiles: DataFrame, domain: DataFrame, id_col: str, seed: int = SEED
) -> DataFrame:
    """A tree's document lines in the records dialect: one ``{name: id, size}`` child per row under its leaf.

    Cluster ids count from 1; every node's histograms list all values of
    ``domain`` (``feature, value``), zero counts kept.
    """
    from segtree.operators import documents as J

    features = [r[0] for r in domain.select("feature").distinct().collect()]
    per_node = nodes.select("node_id", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    full = (
        per_node.join(F.broadcast(domain), "feature")
        .join(profiles, ["node_id", "feature", "value"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
    )
    hists = J.object_histogram(full, [])
    own_hist = hists.groupBy("node_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.concat(F.regexp_extract(F.to_json(F.array("feature")), r"^\[(.*)\]$", 1), F.lit(":"), F.col("hist")))), ",").alias("_h")
    )
    cid = F.when(F.col("parent_id").isNull(), F.lit('"Initial Data"')).otherwise((F.col("cluster_id") + 1).cast("string"))
    own = F.concat(F.lit('{"name":'), F.col("n_rows").cast("string"), F.lit(',"clusterId":'), cid, F.lit(","), F.col("_h"), F.lit("}"))
    cluster_nodes = nodes.join(own_hist, "node_id").select("node_id", "parent_id", _node_place().alias("place"), own.alias("own"))
    # Rows may repeat an id, so each gets a number of its own after it.
    records = members.withColumn("_row", F.monotonically_increasing_id()).select(
        F.concat(F.col("leaf_id"), F.lit("#"), F.col("_row").cast("string")).alias("node_id"),
        F.col("leaf_id").alias("parent_id"),
        _node_place("leaf_id", F.col("_row")).alias("place"),
        F.concat(F.lit('{"name":'), F.col(id_col).cast("string"), F.lit(',"size":'), leaf_weight("leaf_id", seed).cast("string"), F.lit("}")).alias("own"),
    )
    return J.document_lines(cluster_nodes.unionByName(records))


def _codes_by_frequency(rows: DataFrame, col: str, prefix: str) -> DataFrame:
    """``value, code``: the column's values numbered from 1 by descending frequency, prefixed."""
    from segtree.operators.encoding import frequency_index

    idx = frequency_index(rows, [col])
    return idx.select(F.col("value").alias(col), F.concat(F.lit(prefix), (F.col("idx") + 1).cast("string")).alias(f"_{col}_code"))


def record_leaf_document(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The admissions tree as one records-dialect document, one child per admission row.

    Histograms are ``gender`` (sex 1 is ``M``, 0 is ``F``, other numbers count in
    neither), ``adm`` and ``payor`` (admission type and payor group numbered from
    1 by frequency, prefixed ``a`` and ``p``).  Published as ``results.json``.
    """
    seg = admission_segments(spark, data_dir)
    rows = seg.members()
    adm = _codes_by_frequency(seg.rows, "admission_type_itemid", "a")
    payor = _codes_by_frequency(seg.rows, "overall_payor_group_itemid", "p")
    coded = (
        rows.join(F.broadcast(adm), "admission_type_itemid")
        .join(F.broadcast(payor), "overall_payor_group_itemid")
        .select(
            "hadm_id",
            "leaf_id",
            F.when(F.col("sex__value") == 1.0, "M").when(F.col("sex__value") == 0.0, "F").alias("gender"),
            F.col("_admission_type_itemid_code").alias("adm"),
            F.col("_overall_payor_group_itemid_code").alias("payor"),
        )
    )
    profiles = node_profiles(coded, ["gender", "adm", "payor"]).filter("value is not null")
    codes = adm.select(F.lit("adm").alias("feature"), F.col("_admission_type_itemid_code").alias("value")).unionAll(
        payor.select(F.lit("payor"), "_overall_payor_group_itemid_code")
    )
    domain = codes.unionAll(spark.createDataFrame([("gender", "M"), ("gender", "F")], codes.schema))
    out = output_dir(spark, out_dir, "record-leaf-document")
    write_report(_records_doc(seg.tree.node_table(), coded, profiles, domain, "hadm_id"), out)
    return read_report(spark, out)


def packed_doc(nodes: DataFrame, profiles: DataFrame, seed: int = SEED) -> DataFrame:
    """The tree's document lines: names and sizes as strings, histograms as objects, which carry any value."""
    from segtree.operators import documents as J

    quoted = F.expr("substring(to_json(array(feature)), 2, length(to_json(array(feature))) - 2)")
    hists = J.object_histogram(profiles, []).withColumn("field", F.concat(quoted, F.lit(":"), "hist"))
    fields = hists.groupBy("node_id").agg(F.array_join(F.array_sort(F.collect_list("field")), ",").alias("fields"))
    base = nodes.select(
        "node_id",
        F.explode(
            F.array(
                F.struct(F.lit("name").alias("k"), F.col("n_rows").cast("string").alias("s")),
                F.struct(
                    F.lit("clusterId").alias("k"),
                    F.coalesce(F.col("cluster_id").cast("string"), F.lit("Initial Data")).alias("s"),
                ),
                F.struct(
                    F.lit("size").alias("k"),
                    F.when(F.col("is_leaf"), leaf_weight("node_id", seed).cast("string")).alias("s"),
                ),
            )
        ).alias("_f"),
    ).select("node_id", "_f.k", "_f.s").filter(F.col("s").isNotNull())
    plain = base.groupBy("node_id").agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "s"))))).alias("own"))
    own = plain.join(fields, "node_id", "left").select(
        "node_id", F.expr("if(fields is null, own, concat(substring(own, 1, length(own) - 1), ',', fields, '}'))").alias("own")
    )
    return J.document_lines(nodes.select("node_id", "parent_id", _node_place().alias("place")).join(own, "node_id"))


def _prefixed_doc(tree: SegmentTree, profiles: DataFrame, seed: int = SEED) -> DataFrame:
    """The tree's document lines in the prefixed dialect: numbers, and ``eth``/``payor``/``adm`` objects."""
    from segtree.operators import documents as J

    hists = J.object_histogram(profiles, [])
    pivot = hists.groupBy("node_id").agg(F.map_from_entries(F.collect_list(F.struct("feature", "hist"))).alias("_m"))
    nodes = tree.node_table().join(pivot, "node_id", "left")
    cid = F.when(F.col("parent_id").isNull(), F.lit('"Initial Data"')).otherwise(F.col("cluster_id").cast("string"))
    size = F.when(F.col("is_leaf"), F.concat(F.lit(',"size":'), leaf_weight("node_id", seed).cast("string"))).otherwise(F.lit(""))
    parts = [F.lit('{"name":'), F.col("n_rows").cast("string"), F.lit(',"clusterId":'), cid]
    for short in ("eth", "payor", "adm"):
        parts += [F.lit(f',"{short}":'), F.coalesce(F.try_element_at("_m", F.lit(short)), F.lit("{}"))]
    parts += [size, F.lit("}")]
    return J.document_lines(nodes.select("node_id", "parent_id", _node_place().alias("place"), F.concat(*parts).alias("own")))


def segment_report_configured(
    spark: SparkSession,
    data_dir: str,
    spec_id: int = 1,
    out_dir: str | None = None,
    max_leaf_size: int = MAX_LEAF_SIZE,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """The configured segmentation job, from landed CSV lines to a profiled tree.

    Header copies and lines with an empty interior field are dropped; lines
    with a wrong field count or non-finite numerics are quarantined; the
    spec is checked against the header before anything runs.  One row per
    node, feature and value present there.  The nodes, centres, members,
    profiles and quarantine tables are written under ``out_dir`` (a fresh run
    folder when not given) and the packed tree is published there as
    ``results.json``.
    """
    spec = spec_of(spark, data_dir, spec_id)
    clean, quarantine = landed_rows(table(spark, data_dir, "admission_lines"), spec)
    out = output_dir(spark, out_dir, "segment-report")
    write_tables({"quarantine": quarantine}, out)
    return publish_report(clean, spec, out, ["file_name", "line_no"], max_leaf_size, max_depth)


def landed_rows(landed: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, DataFrame]:
    """Clean rows of landed CSV lines, ready for :func:`publish_report`, and the lines kept out.

    The spec is checked against the files' headers first.
    """
    from segtree.sources import lines as L

    landed = landed.select(*L.LINE_COLUMNS)
    headers = L.file_headers(landed)
    known = {r[0] for r in headers.select(F.explode(csv_fields("header"))).distinct().collect()}
    spec.validate(known)
    parsed = L.parse_by_header(L.clean_lines(landed), list(spec.feature), headers=headers)
    numeric, cats = spec.numeric, spec.categorical_in_order
    bad = F.lit(False)
    for c in numeric:
        bad = bad | finite_double(c).isNull()
    rows = parsed.rows.withColumn("_bad", bad)
    quarantine = parsed.quarantine.unionByName(
        rows.filter("_bad").select("file_name", "line_no", F.lit("bad_numeric").alias("reason"), F.lit(None).cast("string").alias("value"))
    )
    clean = rows.filter(~F.col("_bad")).select(
        "file_name", "line_no", *cats, *numeric, *[finite_double(c).alias(f"{c}__value") for c in numeric]
    )
    return clean, quarantine


def publish_report(
    clean: DataFrame,
    spec: FeatureSpec,
    out: str,
    keep: list[str],
    max_leaf_size: int = MAX_LEAF_SIZE,
    max_depth: int = MAX_DEPTH,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Segment clean rows and write the report: its tables, ``results.json`` and the tree for later use.

    ``clean`` holds the categoricals and numerics as text and ``<numeric>__value``
    as doubles; ``keep`` lists the columns that the members table carries.
    ``names`` gives the features other names in everything written.
    """
    spark = clean.sparkSession
    seg = segments_of(clean, spec, max_leaf_size=max_leaf_size, max_depth=max_depth)
    tree, slots, members, profiles = seg.tree, seg.slots, seg.members(), seg.profiles()
    if names:
        profiles = profiles.replace(names, subset=["feature"])
        slots = slots.replace(names, subset=["feature"]) if slots is not None else None
        spec = replace(spec, feature=tuple(names[f] for f in spec.feature), categorical=tuple(names[c] for c in spec.categorical))
    tables = {
        "nodes": tree.node_table(),
        "centers": tree.centers,
        "members": members.select(*keep, "path", "leaf_id"),
        "profiles": profiles,
    }
    write_tables(tables | saved_tree.tables_of(spec, slots, spark), out)
    profiles = spark.read.parquet(os.path.join(out, "profiles"))
    write_report(packed_doc(tree.node_table(), profiles), out)
    return _node_rows(tree, profiles)


def cluster_report(table: DataFrame, spec: FeatureSpec, out_dir: str) -> DataFrame:
    """The segmentation report of any table, whatever its column names.

    Rows with a null or empty value in any column but the first and last are
    left out, as are rows whose numeric features are not finite.  Text is never
    trimmed, and repeated rows count.  The members table holds each row as a
    struct ``row``.  One row per node, feature and value there.
    """
    spec.validate(set(table.columns))
    names = {f"c{i}": name for i, name in enumerate(table.columns)}
    code = {name: c for c, name in names.items()}
    plain = table.toDF(*names)
    filled = plain.filter(F.forall(F.array(F.lit("-"), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in list(names)[1:-1]]), lambda v: v != ""))
    numeric = [code[f] for f in spec.numeric]
    finite = F.forall(F.array(F.lit(0.0), *[finite_double(F.col(c).cast("string")) for c in numeric]), lambda v: v.isNotNull())
    clean = filled.filter(finite).select(
        F.struct(*[F.col(c).alias(name) for c, name in names.items()]).alias("row"),
        *[F.coalesce(F.col(code[f]).cast("string"), F.lit("")).alias(code[f]) for f in spec.feature],
        *[finite_double(F.col(c).cast("string")).alias(f"{c}__value") for c in numeric],
    )
    coded = replace(spec, feature=tuple(code[f] for f in spec.feature), categorical=tuple(code[c] for c in spec.categorical))
    return publish_report(clean, coded, out_dir, ["row"], names=names)


def measure_report(table: DataFrame, measures: list[str], k: int = 5, max_leaf_size: int = MAX_LEAF_SIZE, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Segments of continuous measurements of any magnitude, described by ranges and means instead of raw values.

    Rows with a null, infinite or undefined measure are left out.  One row per
    node: its place in the tree, ``n_rows``, its k-means ``center`` (null at the
    root), and ``low``, ``mean`` and ``high`` of every measure, in order.
    """
    values = F.array(*[F.col(f"`{m}`").cast("double") for m in measures])
    finite = F.forall("features", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    tree = cluster_tree(table.select(values.alias("features")).filter(finite), k=k, max_leaf_size=max_leaf_size, max_depth=max_depth, seed=SEED)
    # Extents and sums per leaf first, so that only leaves are added to their ancestors.
    each = [(F.col("features")[j], f"_{j}") for j in range(len(measures))]
    per_leaf = tree.leaves.groupBy("leaf_id").agg(
        *[f(x).alias(name + n) for x, n in each for f, name in ((F.min, "low"), (F.max, "high"))],
        *[F.sum(x * F.col("w")).alias("sum" + n) for x, n in each],
    )
    per_node = per_leaf.withColumn("node_id", F.explode(prefixes_of("leaf_id"))).groupBy("node_id").agg(
        F.array(*[F.min("low" + n) for _, n in each]).alias("low"),
        F.array(*[F.sum("sum" + n) for _, n in each]).alias("sum"),
        F.array(*[F.max("high" + n) for _, n in each]).alias("high"),
    )
    centers = tree.centers.select("parent_id", "cluster_id", "center")
    return tree.node_table().join(centers, ["parent_id", "cluster_id"], "left").join(per_node, "node_id").select(
        "node_id", "parent_id", "depth", "cluster_id", "n_rows", "center",
        "low", F.transform("sum", lambda x: x / F.col("n_rows")).alias("mean"), "high",
    )


def category_report(
    table: DataFrame, numeric: list[str], categorical: list[str], k: int, out_dir: str, max_leaf_size: int = MAX_LEAF_SIZE, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """The segmentation report of a table whose categoricals may have any number of values, such as customer codes.

    Rows with a null or empty categorical or a numeric that is not finite are left
    out.  One row per node, categorical and value there.  The tables ``leaves``
    (each distinct row's numbers, values and segment), ``nodes`` and ``profiles``
    are written under ``out_dir``.
    """
    values = F.array(*[F.col(f"`{c}`").cast("string") for c in categorical]).cast("array<string>")
    numbers = F.array(*[F.col(f"`{c}`").cast("double") for c in numeric]).cast("array<double>")
    rows = table.select(numbers.alias("features"), values.alias("values")).filter(
        "forall(values, v -> v is not null and v != '') and forall(features, x -> x is not null and abs(x) < double('infinity'))"
    )
    leaves = category_tree.category_tree(rows, k, max_leaf_size, max_depth, seed=SEED)
    write_tables({"leaves": leaves, "nodes": category_tree.tree_nodes(leaves), "profiles": category_tree.value_profiles(leaves, categorical)}, out_dir)
    nodes, profiles = (table.sparkSession.read.parquet(os.path.join(out_dir, name)) for name in ("nodes", "profiles"))
    return nodes.join(profiles, "node_id").select(
        "node_id", "parent_id", "depth", "cluster_id", "n_rows", "is_leaf", "feature", "value", "n"
    )


def segment_report_many_categories(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Segments of orders by price, customer, status and priority, every customer being a category of its own."""
    categorical = ["o_custkey", "o_orderstatus", "o_orderpriority"]
    return category_report(table(spark, data_dir, "orders"), ["o_totalprice"], categorical, k, output_dir(spark, out_dir, "segment-report-many"))


def csv_report(spark: SparkSession, csv_path: str, config_path: str, k: int, out_dir: str) -> DataFrame:
    """:func:`cluster_report` of a headered CSV file or folder, set up by a JSON config file."""
    spec = replace(read_config(spark, config_path), k=k)
    return cluster_report(scan_csv(spark, csv_path), spec, out_dir).drop("stop_reason")


def save_admissions_tree(spark: SparkSession, data_dir: str, path: str) -> SavedTree:
    """Fit the admissions tree and save it under ``path`` for labelling later rows."""
    seg = admission_segments(spark, data_dir)
    # The nodes come last: their presence marks a whole tree.
    write_tables(saved_tree.tables_of(seg.spec, seg.slots, spark) | {"centers": seg.tree.centers, "nodes": seg.tree.node_table()}, path)
    return saved_tree.load(spark, path)


def segment_model_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label admissions with the tree saved by the configured report, and compare how both fill each segment.

    The labels (``hadm_id, loaded_at, node_id``) are written under ``out_dir``.
    """
    out = output_dir(spark, out_dir, "segment-model")
    segment_report_configured(spark, data_dir, out_dir=out)
    tree = saved_tree.load(spark, out)
    points = clean_points(table(spark, data_dir, "admissions"), tree.spec)
    write_tables({"labels": tree.label(points).select("hadm_id", "loaded_at", F.col("leaf_id").alias("node_id"))}, out)
    leaves = spark.read.parquet(os.path.join(out, "labels")).groupBy("node_id").count()
    labelled = leaves.select(F.explode(prefixes_of("node_id")).alias("node_id"), "count").groupBy("node_id").agg(F.sum("count").alias("n"))
    nodes = tree.nodes.filter("parent_id is not null").select("node_id", "parent_id", "cluster_id", F.col("n_rows").alias("n_fitted"))
    return (
        nodes.join(tree.centers.select("parent_id", "cluster_id", "center"), ["parent_id", "cluster_id"])
        .join(labelled, "node_id", "left")
        .select("node_id", "parent_id", "cluster_id", "center", "n_fitted", F.coalesce("n", F.lit(0)).cast("long").alias("n_labelled"))
    )


def cluster_count_choice(spark: SparkSession, data_dir: str, most: int = 10, max_iter: int = 10) -> DataFrame:
    """Flat k-means of the admissions for every k from 2 to ``most``: cluster sizes and costs, to choose k by.

    All fits run together, each k as its own group of the same points.
    """
    _, encoded = encoded_admissions(spark, data_dir)
    points = encoded.groupBy(F.lit(0).alias("all"), "features").agg(F.count("*").alias("w")).checkpoint()
    points = kmeans.spread(points, points.count()).persist()
    ks = F.explode(F.sequence(F.lit(2), F.lit(most))).alias("k")
    start = kmeans.init_centers(points, ["all"], most, SEED, "w").select(ks, "cluster_id", "center").filter("cluster_id < k")
    each = points.select(ks, "features", "w")
    packed, _ = kmeans.lloyd(each, start, ["k"], max_iter, "w")
    found = kmeans.assign(each, packed, ["k"]).groupBy("k", "cluster_id").agg(
        F.sum("w").alias("n"), F.sum(F.col("w") * F.col("distance_sq")).alias("cost")
    )
    return found.join(kmeans.unpack(packed, ["k"]).drop("n"), ["k", "cluster_id"]).select("k", "cluster_id", "center", "n", "cost")


def segment_transitions(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 10) -> DataFrame:
    """How patients who are admitted again move between segments, and after how many days on average.

    One row per pair of segments that follow each other; ``to_segment`` is null for
    each patient's last admission.  Patients may have any number of admissions.
    """
    spec = spec_of(spark, data_dir, 1).validate()
    latest = latest_per_admission(table(spark, data_dir, "admissions").drop("note"), with_load_count=False)
    checkpoint_root(spark)
    rows = clean_points(latest, spec, ["hadm_id", "subject_id", "admit_time"]).checkpoint()
    kinds, _ = encode_kinds(rows, spec)
    centers = kmeans.kmeans_fit(kinds, k, max_iter, SEED, collapse=True, weight="_rows").select(F.lit(0).alias("all"), "cluster_id", "center").checkpoint()
    near = kmeans.assign(kinds.withColumn("all", F.lit(0)), kmeans.pack_centers(centers, ["all"]), ["all"])
    columns = list(dict.fromkeys(spec.feature))
    visits = rows.join(near.select(*columns, F.col("cluster_id").alias("segment")).checkpoint(), columns)
    visits = with_next(visits.select("subject_id", F.unix_micros("admit_time").alias("time"), "hadm_id", "segment"), "subject_id", ["time", "hadm_id"])
    moves = visits.groupBy(F.col("segment").alias("from_segment"), F.col("next.segment").alias("to_segment")).agg(
        F.count("*").alias("n"), F.sum((F.col("next.time") - F.col("time")).cast("decimal(20,0)")).cast("double").alias("gap")
    )
    start = centers.select(F.col("cluster_id").alias("from_segment"), F.col("center").alias("from_center"))
    mean_days = F.col("gap") / F.col("n") / F.lit(86_400_000_000.0)
    return moves.join(F.broadcast(start), "from_segment").select("from_segment", "to_segment", "n", mean_days.alias("mean_gap_days"), "from_center")


def segment_report_prefixed_document(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The admissions tree as one document in the prefixed dialect, published as ``results.json``."""
    seg = admission_segments(spark, data_dir)
    profiles = seg.tree.profiles(_prefixed(seg.members(), *CATEGORICAL), ["eth", "payor", "adm"])
    out = output_dir(spark, out_dir, "segment-report-prefixed")
    write_report(_prefixed_doc(seg.tree, profiles), out)
    return read_report(spark, out)


def _prefixed(members: DataFrame, ethnicity: str, payor: str, admission: str, *keep: str) -> DataFrame:
    """``leaf_id``, ``keep`` and the three categoricals under their short names, values prefixed by a letter."""
    short = [("eth", "e", ethnicity), ("payor", "p", payor), ("adm", "a", admission)]
    return members.select("leaf_id", *keep, *[F.concat(F.lit(letter), F.col(c)).alias(name) for name, letter, c in short])


def segment_report_positional(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    out_dir: str | None = None,
    max_leaf_size: int = MAX_LEAF_SIZE,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """The positional segmentation job: column 0 an id, 1-3 categorical, the rest numeric.

    Categories are numbered in sorted order and their one-hot blocks follow
    the numerics in reverse column order (admission, payor, ethnicity).
    Nodes are profiled on the three categoricals, named ``eth``, ``payor``
    and ``adm`` with values prefixed ``e``, ``p`` and ``a``.  Ragged lines
    and lines with non-numeric values are quarantined, and the tree is
    published in the prefixed dialect, under ``out_dir`` (a fresh run folder
    when not given).
    """
    from segtree.sources import lines as L

    split = L.positional_split(table(spark, data_dir, "admission_lines").select(*L.LINE_COLUMNS))
    bad = F.exists("numerics", lambda x: x.isNull())
    clean = split.rows.filter(~bad).checkpoint(eager=True)
    out = output_dir(spark, out_dir, "segment-report-positional")
    split.quarantine.unionByName(
        split.rows.filter(bad).select("file_name", "line_no", F.lit("bad_numeric").alias("reason"), F.lit(None).cast("string").alias("value"))
    ).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return _publish_positional(clean, k, out, max_leaf_size, max_depth)


def positional_report(table: DataFrame, k: int, out_dir: str) -> DataFrame:
    """The positional report of any table: column 0 an id, 1-3 categorical, all later ones numeric.

    Rows with a null or empty categorical or a numeric that is not finite are left out.
    """
    columns = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
    numeric = [finite_double(F.col(c).cast("string")) for c in columns.columns[4:]]
    clean = columns.select(
        *[F.col(f"c{i}").cast("string").alias(name) for i, name in enumerate(("ethnicity", "payor", "admission"), 1)],
        F.array(*numeric).cast("array<double>").alias("numerics"),
    ).filter("ethnicity != '' and payor != '' and admission != '' and forall(numerics, x -> x is not null)")
    return _publish_positional(clean.checkpoint(), k, out_dir)


def segment_report_any_width(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The positional report of the parts table."""
    return positional_report(table(spark, data_dir, "part"), k, output_dir(spark, out_dir, "segment-report-any-width"))


def _publish_positional(
    clean: DataFrame, k: int, out: str, max_leaf_size: int = MAX_LEAF_SIZE, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Segment rows of three categoricals and an array ``numerics``, and publish the tree in the prefixed dialect."""
    cats = ["admission", "payor", "ethnicity"]
    slots = category_dictionary(clean, cats).checkpoint(eager=True)
    widths = dictionary_widths(slots)
    for c, w in widths.items():
        if w > MAX_ONE_HOT_WIDTH:
            raise ValueError(f"categorical column {c} has {w} values; over {MAX_ONE_HOT_WIDTH}")
    # Rows are many and vectors are wide, so only kinds of rows get a vector.
    kinds = clean.groupBy(*cats, "numerics").agg(F.count(F.lit(1)).alias("_rows"))
    blocks = assemble(kinds, [], cats, slots, widths, out="blocks")
    encoded = blocks.withColumn("features", F.concat("numerics", "blocks")).drop("blocks").checkpoint(eager=True)
    tree = cluster_tree(encoded.select("features", "_rows"), k=k, max_leaf_size=max_leaf_size, max_depth=max_depth, seed=SEED, weight="_rows")
    members = _prefixed(tree.members(encoded), "ethnicity", "payor", "admission", "_rows")
    profiles = node_profiles(members, ["eth", "payor", "adm"], weight="_rows").checkpoint(eager=True)
    write_report(_prefixed_doc(tree, profiles), out)
    return _node_rows(tree, profiles).drop("stop_reason")
