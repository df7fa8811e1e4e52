"""Saved segment-tree reports: validation and flattening.

A report is one JSON document per row, nested through ``children`` to any
depth, in one of three dialects (``packed``, ``prefixed``, ``records``).
Spark's parser says which documents are valid; each of these is then walked once,
in the task that holds it, and gives one row per node.

Node ids are dotted paths: ``r`` for the root, then the parent's id, a dot
and the child's ``clusterId`` as written.  Children without a ``clusterId``
(the per-record leaves of the ``records`` dialect) are not nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segtree.functions import report_walk

# Keys of a tree node that are structure, not histograms.
STRUCTURE_KEYS = ["name", "clusterId", "size", "children"]
DOC_COLUMNS = ["doc_id", "dialect", "saved_at", "source"]


@dataclass
class DocumentSet:
    valid: DataFrame
    quarantine: DataFrame


def validate(docs: DataFrame) -> DocumentSet:
    """Parse documents; null or invalid JSON goes to the quarantine with a reason."""
    parsed = docs.withColumn("v", F.try_parse_json("doc"))
    reason = F.when(F.col("doc").isNull(), "null_document").when(F.col("v").isNull(), "invalid_json")
    quarantine = parsed.filter(reason.isNotNull()).select("doc_id", "dialect", "source", reason.alias("reason"))
    valid = parsed.filter(F.col("v").isNotNull()).select(*DOC_COLUMNS, "doc", "v")
    return DocumentSet(valid, quarantine)


def flatten(valid: DataFrame) -> DataFrame:
    """One row per cluster node: ``doc columns, node_id, parent_id, depth, cid, v`` and what lies below it.

    ``cid`` is the ``clusterId`` as written (null at the root) and ``v`` the
    node's own fields.  ``n_children`` counts its cluster children, ``n_records``
    and ``record_size`` its per-record ones.
    """
    cloudpickle.register_pickle_by_value(report_walk)
    schema = StructType([*valid.select(*DOC_COLUMNS).schema, *StructType.fromDDL(report_walk.NODE_FIELDS)])
    nodes = valid.select(*DOC_COLUMNS, "doc").mapInArrow(report_walk.report_nodes(DOC_COLUMNS), schema)
    return nodes.withColumn("v", F.parse_json("own")).drop("own")


def with_node_facts(nodes: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``name_text``, ``cluster_id``, ``is_leaf`` and ``size``."""
    return (
        nodes.withColumn("n_rows", F.try_variant_get("v", "$.name", "bigint"))
        .withColumn("name_text", F.try_variant_get("v", "$.name", "string"))
        .withColumn("cluster_id", F.try_variant_get("v", "$.clusterId", "int"))
        .withColumn("is_leaf", F.col("n_children") == 0)
        .withColumn(
            "size",
            F.when(~F.col("is_leaf"), F.lit(None).cast("long"))
            .when(F.col("n_records") > 0, F.col("record_size"))
            .otherwise(F.try_variant_get("v", "$.size", "bigint")),
        )
    )


def node_table(nodes: DataFrame) -> DataFrame:
    """The flattened node table of saved reports."""
    return with_node_facts(nodes).select(
        "doc_id", "dialect", "node_id", "parent_id", "depth", "cluster_id", "n_rows", "is_leaf", "size", "n_children"
    )


def histogram_entries(nodes: DataFrame) -> DataFrame:
    """``doc_id, dialect, node_id, feature, value, n`` for every histogram entry.

    Packed histograms are ``value:count`` lists split at the last colon, so a
    value may itself hold colons; object histograms keep their keys as
    written, zero counts included.
    """
    fields = nodes.select(
        "doc_id", "dialect", "node_id", F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("feature", "fv")
    ).filter(~F.col("feature").isin(*STRUCTURE_KEYS))
    packed = (
        fields.filter(F.col("dialect") == "packed")
        .withColumn("_s", F.try_variant_get("fv", "$", "string"))
        .filter(F.col("_s").isNotNull() & (F.col("_s") != ""))
        .select("doc_id", "dialect", "node_id", "feature", F.explode(F.split("_s", ",", -1)).alias("_e"))
        .select(
            "doc_id",
            "dialect",
            "node_id",
            "feature",
            F.regexp_extract("_e", r"^(.*):([^:]*)$", 1).alias("value"),
            F.regexp_extract("_e", r"^(.*):([^:]*)$", 2).try_cast("long").alias("n"),
        )
    )
    objects = (
        fields.filter(F.col("dialect") != "packed")
        .select(
            "doc_id",
            "dialect",
            "node_id",
            "feature",
            F.explode(F.try_variant_get("fv", "$", "map<string,variant>")).alias("value", "_n"),
        )
        .select("doc_id", "dialect", "node_id", "feature", "value", F.try_variant_get("_n", "$", "bigint").alias("n"))
    )
    return packed.unionByName(objects)
