"""Feature specs: which columns to cluster, which are categorical, and how
to show them.

A spec is configuration, a handful of names, so it is read to the driver.
Its checks also run as a query over the whole spec table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Keys every tree node already uses; a feature with one of these names would
# collide with them in the JSON report.
RESERVED_NAMES = ["name", "clusterId", "size", "children"]


@dataclass(frozen=True)
class FeatureSpec:
    """Columns to cluster on, with ``categorical`` a subset of ``feature``."""

    feature: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    display_features: tuple[str, ...] | None = None
    display_rename: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    k: int = 5
    spec_id: int | None = None
    name: str | None = None

    @property
    def numeric(self) -> list[str]:
        """Numeric features in feature order: they open the vector."""
        cats = set(self.categorical)
        return [f for f in _distinct(self.feature) if f not in cats]

    @property
    def categorical_in_order(self) -> list[str]:
        """Categorical features in feature order: their one-hot blocks follow."""
        cats = set(self.categorical)
        return [f for f in _distinct(self.feature) if f in cats]

    def problem(self, known_columns: set[str] | None = None) -> str | None:
        """The first reason this spec cannot be run, or None."""
        if self.k < 2:
            return "k_below_2"
        if any(c not in self.feature for c in self.categorical):
            return "categorical_not_in_feature"
        if any(f in RESERVED_NAMES for f in self.feature):
            return "reserved_name"
        if len(set(self.feature)) != len(self.feature):
            return "repeated_feature"
        if known_columns is not None and any(f not in known_columns for f in self.feature):
            return "unknown_column"
        return None

    def validate(self, known_columns: set[str] | None = None) -> "FeatureSpec":
        reason = self.problem(known_columns)
        if reason is not None:
            raise ValueError(f"feature spec {self.spec_id or self.name or ''} is unusable: {reason}")
        return self


def _distinct(names) -> list[str]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def load_spec(spark: SparkSession, path: str, spec_id: int) -> FeatureSpec:
    """Read one spec row from a spec table (Parquet)."""
    rows = spark.read.parquet(path).filter(F.col("spec_id") == spec_id).collect()
    if len(rows) != 1:
        raise ValueError(f"spec {spec_id} not found")
    r = rows[0]
    rename = tuple((e["feature"], e["label"]) for e in (r["display_rename"] or []))
    return FeatureSpec(
        feature=tuple(r["feature"]),
        categorical=tuple(r["categorical_feature"]),
        display_features=None if r["display_features"] is None else tuple(r["display_features"]),
        display_rename=rename,
        k=int(r["cluster_num"]),
        spec_id=int(r["spec_id"]),
        name=r["spec_name"],
    )


def read_config(spark: SparkSession, path: str) -> FeatureSpec:
    """Read a spec from a JSON file with ``feature``, ``categoricalFeature`` and optional display settings."""
    config = json.loads(spark.read.text(path, wholetext=True).first()["value"])
    shown = config.get("displayFeatures")
    return FeatureSpec(
        feature=tuple(config["feature"]),
        categorical=tuple(config.get("categoricalFeature", ())),
        display_features=None if shown is None else tuple(shown),
        display_rename=tuple(config.get("displayFeaturesRename", {}).items()),
        name=path,
    )


def feature_roles(specs: DataFrame) -> DataFrame:
    """One row per spec and distinct feature: role and vector position.

    Numerics take positions 0, 1, ... in feature order, then categoricals
    continue the count in feature order.
    """
    exploded = specs.select(
        "spec_id", "categorical_feature", F.posexplode(F.array_distinct("feature")).alias("pos", "feature")
    )
    is_cat = F.array_contains("categorical_feature", F.col("feature"))
    t = exploded.withColumn("role", F.when(is_cat, "categorical").otherwise("numeric"))
    # array_distinct keeps first occurrences in order, so pos is the feature
    # order; the spec's numeric count offsets the categoricals.

    w = Window.partitionBy("spec_id", "role").orderBy("pos")
    per_role = t.withColumn("rank_in_role", F.row_number().over(w) - 1)
    numeric_count = per_role.groupBy("spec_id").agg(F.count_if(F.col("role") == "numeric").alias("_n_num"))
    return (
        per_role.join(numeric_count, "spec_id")
        .select(
            "spec_id",
            "feature",
            "role",
            F.when(F.col("role") == "numeric", F.col("rank_in_role"))
            .otherwise(F.col("rank_in_role") + F.col("_n_num"))
            .cast("int")
            .alias("position"),
        )
    )


def spec_validation(specs: DataFrame, known_columns: DataFrame) -> DataFrame:
    """One row per spec: ``valid`` and the first ``reason`` it is unusable.

    ``known_columns`` has one column ``name``; a feature not among them is
    an ``unknown_column``.  Names compare exactly.
    """
    feats = specs.select("spec_id", F.explode("feature").alias("name"))
    unknown = (
        feats.join(known_columns.select("name").distinct().withColumn("_known", F.lit(True)), "name", "left")
        .groupBy("spec_id")
        .agg(F.count_if(F.col("_known").isNull()).alias("_n_unknown"))
    )
    reserved = F.array(*[F.lit(n) for n in RESERVED_NAMES])
    reason = (
        F.when(F.col("cluster_num") < 2, "k_below_2")
        .when(F.size(F.array_except("categorical_feature", "feature")) > 0, "categorical_not_in_feature")
        .when(F.arrays_overlap("feature", reserved), "reserved_name")
        .when(F.size(F.array_distinct("feature")) != F.size("feature"), "repeated_feature")
        .when(F.coalesce(F.col("_n_unknown"), F.lit(0)) > 0, "unknown_column")
    )
    return (
        specs.join(unknown, "spec_id", "left")
        .select("spec_id", reason.isNull().alias("valid"), reason.alias("reason"))
    )
