"""Jobs over saved segment-tree reports (all three JSON dialects)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segtree.operators import documents as J
from segtree.operators import report as R
from segtree.plans import output_dir, table
from segtree.session import checkpoint_root
from segtree.plans.admissions import spec_of
from segtree.sources import documents as D

KEY = ["doc_id"]
NUMERIC_FEATURES = ["sex", "hospital_expire_flg", "stay", "freq"]
# Histogram names of the prefixed and records dialects, and their key prefixes.
PREFIXED = [("eth", "ethnicity_itemid", "e"), ("payor", "overall_payor_group_itemid", "p"), ("adm", "admission_type_itemid", "a")]
RECORDS_FEATURES = ["gender", "adm", "payor"]


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.validate(table(spark, data_dir, "tree_documents")).valid


def _nodes(spark: SparkSession, data_dir: str, dialects: list[str] | None = None) -> DataFrame:
    checkpoint_root(spark)
    valid = _valid(spark, data_dir)
    if dialects:
        valid = valid.filter(F.col("dialect").isin(*dialects))
    return D.with_node_facts(D.flatten(valid)).checkpoint(eager=True)


def tree_documents_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate saved reports and flatten every tree into a node table.

    The quarantine (null or unparsable documents, with doc_id and reason)
    and the node table are written under ``out_dir`` (a fresh run folder
    when not given); the node table is returned as written.
    """
    docs = D.validate(table(spark, data_dir, "tree_documents"))
    nodes = D.node_table(D.flatten(docs.valid))
    out = output_dir(spark, out_dir, "tree-documents")
    docs.quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    nodes.write.mode("overwrite").parquet(os.path.join(out, "nodes"))
    return spark.read.parquet(os.path.join(out, "nodes"))


def tree_document_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every histogram entry of every node of every valid report."""
    return D.histogram_entries(_nodes(spark, data_dir)).select("doc_id", "node_id", "feature", "value", "n")


def tree_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nodes whose counts do not add up; one row per failed check."""
    nodes = _nodes(spark, data_dir)
    entries = D.histogram_entries(nodes).select("doc_id", "node_id", "feature", "value", "n")
    facts = nodes.select("doc_id", "node_id", "parent_id", "n_rows", "n_children", "n_records")
    child_sum = facts.filter(F.col("parent_id").isNotNull()).groupBy("doc_id", F.col("parent_id").alias("node_id")).agg(
        F.sum("n_rows").alias("_kids")
    )
    rows_check = (
        facts.join(child_sum, KEY + ["node_id"], "left")
        .filter((F.col("n_children") > 0) | (F.col("n_records") > 0))
        .withColumn("_got", F.when(F.col("n_children") > 0, F.col("_kids")).otherwise(F.col("n_records")))
        .filter(~F.col("_got").eqNullSafe(F.col("n_rows")))
        .select("doc_id", "node_id", F.lit("children_rows").alias("check"), F.lit(None).cast("string").alias("feature"))
    )
    hist_sum = (
        entries.groupBy("doc_id", "node_id", "feature")
        .agg(F.sum("n").alias("_s"))
        .join(facts, KEY + ["node_id"])
        .filter(~F.col("_s").eqNullSafe(F.col("n_rows")))
        .select("doc_id", "node_id", F.lit("histogram_sum").alias("check"), "feature")
    )
    parents = facts.filter(F.col("n_children") > 0).select("doc_id", "node_id")
    mine = entries.join(parents, KEY + ["node_id"]).select("doc_id", "node_id", "feature", "value", F.col("n").alias("_own"))
    theirs = (
        entries.join(facts.filter(F.col("parent_id").isNotNull()).select("doc_id", "node_id", "parent_id"), KEY + ["node_id"])
        .groupBy("doc_id", F.col("parent_id").alias("node_id"), "feature", "value")
        .agg(F.sum("n").alias("_kids"))
    )
    hist_children = (
        mine.join(theirs, KEY + ["node_id", "feature", "value"], "full")
        .join(parents, KEY + ["node_id"], "left_semi")
        .filter(F.coalesce("_own", F.lit(0)) != F.coalesce("_kids", F.lit(0)))
        .select("doc_id", "node_id", F.lit("children_histogram").alias("check"), "feature")
        .distinct()
    )
    return rows_check.unionByName(hist_sum).unionByName(hist_children)


def _weights(nodes: DataFrame) -> DataFrame:
    leaf = nodes.withColumn("leaf_weight", F.col("size"))
    return R.rollup_weights(leaf, KEY)


def leaf_weight_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report node's weight: the total size of the leaves beneath it."""
    nodes = _nodes(spark, data_dir)
    return nodes.join(_weights(nodes), KEY + ["node_id"]).select("doc_id", "node_id", "n_rows", "weight")


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each histogram entry as a whole percent of its node and feature."""
    entries = D.histogram_entries(_nodes(spark, data_dir)).select("doc_id", "node_id", "feature", "value", "n")
    return R.value_shares(entries, KEY)


def sibling_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's rank among its siblings by descending weight."""
    nodes = _nodes(spark, data_dir)
    return R.sibling_rank(nodes, _weights(nodes), KEY).select("doc_id", "node_id", "weight", "rank")


def partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The icicle-chart rectangle of every report node."""
    nodes = _nodes(spark, data_dir)
    return R.partition_layout(nodes, _weights(nodes), KEY)


def numeric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric histograms of packed reports as ordered (x, y) points."""
    entries = D.histogram_entries(_nodes(spark, data_dir, ["packed"]))
    return R.numeric_series(entries, KEY, NUMERIC_FEATURES)


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis ranges of each numeric series."""
    return R.series_extent(numeric_series(spark, data_dir), KEY)


def display_profiles(spark: SparkSession, data_dir: str, spec_id: int = 1) -> DataFrame:
    """Packed report histograms of a spec's display features, under readable names."""
    spec = spec_of(spark, data_dir, spec_id)
    entries = D.histogram_entries(_nodes(spark, data_dir, ["packed"]))
    shown = R.display_entries(entries, list(spec.display_features or []), list(spec.display_rename))
    return shown.select("doc_id", "node_id", "feature", "display_name", "value", "n")


def largest_segment_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's most populous top-level segment and everything below it."""
    return R.largest_child_drilldown(_nodes(spark, data_dir), KEY)


def node_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caption for every report node: population, cluster id and a leaf marker."""
    return R.captions(_nodes(spark, data_dir), KEY)


def coded_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records-dialect histograms under readable labels, zero for absent codes."""
    nodes = _nodes(spark, data_dir, ["records"])
    entries = D.histogram_entries(nodes)
    labels = table(spark, data_dir, "code_labels")
    return R.labelled_counts(nodes, entries, labels, KEY, RECORDS_FEATURES)


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose text equals an earlier one, with the first of their group.

    The first document of each text is found with one partial aggregate, so
    a text published very many times is combined map-side.
    """
    docs = table(spark, data_dir, "tree_documents").filter(F.col("doc").isNotNull()).select("doc_id", "saved_at", "doc")
    keyed = docs.withColumn("_h", F.sha2("doc", 256))
    first = keyed.groupBy("_h", "doc").agg(
        F.min_by("doc_id", F.struct("saved_at", "doc_id")).alias("first_doc_id")
    )
    return (
        keyed.join(first, ["_h", "doc"])
        .filter(F.col("doc_id") != F.col("first_doc_id"))
        .select("doc_id", "first_doc_id")
    )


DUPLICATE_REPORTS_SQL = """
SELECT doc_id, first_doc_id FROM (
  SELECT doc_id, first_value(doc_id) OVER (PARTITION BY doc ORDER BY saved_at, doc_id) AS first_doc_id
  FROM tree_documents WHERE doc IS NOT NULL)
WHERE doc_id <> first_doc_id
"""


def latest_report_per_source(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current report of every output path: its latest valid document.

    Each chosen document is published as the file that its source names below
    ``out_dir`` (a fresh run folder when not given), in place of an earlier one.
    """
    valid = _valid(spark, data_dir)
    latest = valid.groupBy("source").agg(
        F.max_by(F.struct("doc_id", "dialect", "doc"), F.struct("saved_at", "doc_id")).alias("_d"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    out = latest.select("source", "_d.doc_id", "_d.dialect", "n_versions", "_d.doc").checkpoint(eager=True)
    from segtree.sources.sinks import publish_files

    publish_files(out, "source", "doc", output_dir(spark, out_dir, "published-reports"))
    return out.drop("doc")


LATEST_REPORT_PER_SOURCE_SQL = """
SELECT source, arg_max(doc_id, (saved_at, doc_id)) AS doc_id, arg_max(dialect, (saved_at, doc_id)) AS dialect,
       count(*) AS n_versions
FROM tree_documents WHERE doc IS NOT NULL AND json_valid(doc) GROUP BY source
"""


def root_share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's root profile shifts between successive report versions."""
    from segtree.operators.ranking import rank_within

    valid = _valid(spark, data_dir)
    # One source may hold a large share of all reports, so versions are
    # numbered without gathering a source into one task.
    versions = rank_within(valid.select("source", "doc_id", "saved_at"), ["source"], ["saved_at", "doc_id"], out="version").select(
        "source", "doc_id", F.col("version").cast("int")
    )
    roots = D.flatten(valid).filter("parent_id is null")
    shares = R.value_shares(D.histogram_entries(roots).select("doc_id", "node_id", "feature", "value", "n"), KEY)
    cur = shares.join(versions, "doc_id")
    prev_docs = versions.select("source", F.col("doc_id").alias("_prev_doc"), (F.col("version") + 1).alias("version"))
    prev = shares.select(F.col("doc_id").alias("_prev_doc"), "feature", "value", F.col("pct").alias("_prev_pct"))
    return (
        cur.join(prev_docs, ["source", "version"], "left")
        .join(prev, ["_prev_doc", "feature", "value"], "left")
        .select(
            "source",
            "doc_id",
            "version",
            "feature",
            "value",
            "pct",
            F.when(F.col("version") == 1, F.lit(None).cast("int"))
            .otherwise(F.coalesce(F.col("_prev_pct"), F.lit(0)))
            .cast("int")
            .alias("prev_pct"),
        )
    )


def packed_histogram_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-style histograms of prefixed and records reports as packed strings."""
    nodes = _nodes(spark, data_dir, ["prefixed", "records"])
    entries = D.histogram_entries(nodes).filter(F.col("feature").isin("eth", "payor", "adm", "gender"))
    return J.packed_histogram(entries, KEY)


def _prefixed_maps(nodes: DataFrame) -> DataFrame:
    entries = D.histogram_entries(nodes)
    prefix = F.when(F.col("feature") == PREFIXED[0][1], F.lit(PREFIXED[0][2]))
    for _, src, p in PREFIXED[1:]:
        prefix = prefix.when(F.col("feature") == src, F.lit(p))
    wanted = entries.filter(F.col("feature").isin(*[src for _, src, _ in PREFIXED]))
    hists = J.object_histogram(wanted, KEY, prefix)
    name = F.when(F.col("feature") == PREFIXED[0][1], F.lit(PREFIXED[0][0]))
    for short, src, _ in PREFIXED[1:]:
        name = name.when(F.col("feature") == src, F.lit(short))
    pivot = hists.groupBy("doc_id", "node_id").agg(F.map_from_entries(F.collect_list(F.struct(name, "hist"))).alias("_m"))
    return nodes.select("doc_id", "node_id").join(pivot, KEY + ["node_id"], "left").select(
        "doc_id",
        "node_id",
        *[F.coalesce(F.try_element_at("_m", F.lit(short)), F.lit("{}")).alias(short) for short, _, _ in PREFIXED],
    )


def prefixed_histogram_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed histograms of the three categoricals as prefixed-key JSON objects."""
    return _prefixed_maps(_nodes(spark, data_dir, ["packed"]))


def canonical_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed reports rebuilt with children by cluster id and histogram entries by value."""
    nodes = _nodes(spark, data_dir, ["packed"])
    entries = D.histogram_entries(nodes)
    hists = J.packed_histogram(entries, KEY)
    fields = nodes.select(
        "doc_id", "node_id", F.explode(F.try_variant_get("v", "$", "map<string,string>")).alias("k", "s")
    ).filter(F.col("k") != "children")
    rebuilt = (
        fields.join(hists.withColumnRenamed("feature", "k"), KEY + ["node_id", "k"], "left")
        .select("doc_id", "node_id", "k", F.coalesce("hist", "s").alias("s"))
        .groupBy("doc_id", "node_id")
        .agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "s"))))).alias("own"))
    )
    shaped = nodes.select("doc_id", "node_id", "parent_id", "depth", F.coalesce("cluster_id", F.lit(-1)).alias("sort_key"))
    return J.fold(shaped.join(rebuilt, KEY + ["node_id"]), KEY)


def packed_to_prefixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed reports converted to the prefixed dialect."""
    nodes = _nodes(spark, data_dir, ["packed"])
    maps = _prefixed_maps(nodes)
    cid = F.when(F.col("parent_id").isNull(), F.lit('"Initial Data"')).otherwise(F.col("cluster_id").cast("string"))
    size = F.when(F.col("is_leaf"), F.concat(F.lit(',"size":'), F.col("size").cast("string"))).otherwise(F.lit(""))
    own = F.concat(
        F.lit('{"name":'),
        F.col("n_rows").cast("string"),
        F.lit(',"clusterId":'),
        cid,
        F.lit(',"eth":'),
        F.col("eth"),
        F.lit(',"payor":'),
        F.col("payor"),
        F.lit(',"adm":'),
        F.col("adm"),
        size,
        F.lit("}"),
    )
    shaped = nodes.join(maps, KEY + ["node_id"]).select(
        "doc_id", "node_id", "parent_id", "depth", F.coalesce("cluster_id", F.lit(-1)).alias("sort_key"), own.alias("own")
    )
    return J.fold(shaped, KEY)


def segment_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of every numeric feature at every node of the packed reports."""
    entries = D.histogram_entries(_nodes(spark, data_dir, ["packed"]))
    return R.numeric_summary(entries.filter(F.col("feature").isin(*NUMERIC_FEATURES)), KEY)


def segment_distinctive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets each segment of a report apart: per feature, its most over-represented value."""
    return R.distinctive_values(D.histogram_entries(_nodes(spark, data_dir)), KEY)


def split_feature_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features each split of a packed report rests on: their spread before and after it."""
    nodes = _nodes(spark, data_dir, ["packed"])
    return R.split_influence(nodes, D.histogram_entries(nodes), KEY, NUMERIC_FEATURES)


def report_segment_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment of the newest report of the same dialect that each saved segment resembles most."""
    nodes = _nodes(spark, data_dir)
    newest = nodes.filter("parent_id is null").groupBy("dialect").agg(F.max_by("doc_id", F.struct("saved_at", "doc_id")).alias("doc_id"))
    return R.align_nodes(nodes, D.histogram_entries(nodes), newest.select("doc_id"), KEY, "dialect")
