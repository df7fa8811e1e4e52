"""Report views over a segment tree held as tables.

The inputs are a node table (``key columns, node_id, parent_id, depth,
cluster_id, n_rows, is_leaf``, plus a leaf weight) and histogram entries
(``key columns, node_id, feature, value, n``).  ``keys`` names the columns
that identify one tree (a document id, a site, or nothing).  Everything a
drill-down chart needs is computed here as ordinary DataFrames: weights,
shares, sibling order, the icicle layout, numeric series and captions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segtree.functions.text import finite_double
from segtree.operators.tree import prefixes_of


def rollup_weights(nodes: DataFrame, keys: list[str], leaf_weight: str = "leaf_weight") -> DataFrame:
    """``keys, node_id, weight``: a node's weight is the sum of its leaves' weights.

    Each leaf adds its weight to itself and every ancestor (leaves x depth
    rows), then one aggregate sums them.
    """
    leaves = nodes.filter(F.col("is_leaf")).select(*keys, "node_id", F.col(leaf_weight).cast("long").alias("_w"))
    return (
        leaves.select(*keys, F.explode(prefixes_of("node_id")).alias("node_id"), "_w")
        .groupBy(*keys, "node_id")
        .agg(F.sum("_w").cast("long").alias("weight"))
    )


def value_shares(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Each positive entry as a whole percent of its node and feature, rounded half up exactly."""
    pos = entries.filter(F.col("n") > 0)
    total = pos.groupBy(*keys, "node_id", "feature").agg(F.sum("n").alias("_total"))
    pct = F.expr("cast((200 * n + _total) div (2 * _total) as int)")
    return pos.join(total, [*keys, "node_id", "feature"]).withColumn("pct", pct).drop("_total")


def sibling_rank(nodes: DataFrame, weights: DataFrame, keys: list[str]) -> DataFrame:
    """Rank of every non-root node among its siblings: descending weight, then cluster id."""
    w = Window.partitionBy(*keys, "parent_id").orderBy(F.desc("weight"), F.asc("cluster_id"))
    return (
        nodes.filter(F.col("parent_id").isNotNull())
        .join(weights, [*keys, "node_id"])
        .withColumn("rank", F.row_number().over(w).cast("int"))
    )


def partition_layout(nodes: DataFrame, weights: DataFrame, keys: list[str]) -> DataFrame:
    """Icicle rectangles: ``x, dx`` from weights and sibling order, ``y, dy`` from depth.

    ``dx`` is weight over root weight.  A node starts where its earlier
    siblings end, so ``x`` is the sum, over the node and its ancestors, of
    the weight of the siblings ordered before each; all sums are exact
    integers and divided once by the root weight.
    """
    if not keys:
        one = F.lit(0).alias("_tree")
        out = partition_layout(nodes.select("*", one), weights.select("*", one), ["_tree"])
        return out.drop("_tree")
    ranked = sibling_rank(nodes, weights, keys)
    w = Window.partitionBy(*keys, "parent_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.select(*keys, "node_id", F.coalesce(F.sum("weight").over(w), F.lit(0)).cast("long").alias("_off"))
    starts = (
        nodes.select(*keys, "node_id", F.explode(prefixes_of("node_id")).alias("_anc"))
        .join(offsets.withColumnRenamed("node_id", "_anc"), [*keys, "_anc"], "left")
        .groupBy(*keys, "node_id")
        .agg(F.sum(F.coalesce("_off", F.lit(0))).cast("long").alias("_start"))
    )
    root = weights.filter(F.col("node_id") == "r").select(*keys, F.col("weight").alias("_root"))
    max_depth = nodes.groupBy(*keys).agg(F.max("depth").alias("_maxd"))
    return (
        nodes.join(weights, [*keys, "node_id"])
        .join(starts, [*keys, "node_id"])
        .join(root, keys)
        .join(max_depth, keys)
        .select(
            *keys,
            "node_id",
            "depth",
            (F.col("_start").cast("double") / F.col("_root").cast("double")).alias("x"),
            (F.col("weight").cast("double") / F.col("_root").cast("double")).alias("dx"),
            (F.col("depth").cast("double") / (F.col("_maxd") + 1).cast("double")).alias("y"),
            (F.lit(1.0) / (F.col("_maxd") + 1).cast("double")).alias("dy"),
        )
    )


def numeric_series(entries: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Histogram entries of numeric features as (x, y) points in ascending x.

    Values that do not parse as finite numbers are left out; equal x are
    ordered by the value text.
    """
    from segtree.functions.text import finite_double

    pts = entries.filter(F.col("feature").isin(*features)).withColumn("x", finite_double("value")).filter(F.col("x").isNotNull())
    w = Window.partitionBy(*keys, "node_id", "feature").orderBy("x", "value")
    return pts.select(*keys, "node_id", "feature", F.row_number().over(w).cast("int").alias("pos"), "value", "x", F.col("n").alias("y"))


def series_extent(series: DataFrame, keys: list[str]) -> DataFrame:
    """Least and greatest x and y of each series."""
    return series.groupBy(*keys, "node_id", "feature").agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max")
    )


def captions(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """'Population: <name>,' newline, carriage return, ' Cluster: <id>', and a leaf marker."""
    cid = F.when(F.col("parent_id").isNull(), F.lit("Initial Data")).otherwise(F.col("cid"))
    text = F.concat(
        F.lit("Population: "),
        F.col("name_text"),
        F.lit(",\n\r Cluster: "),
        cid,
        F.when(F.col("n_children") == 0, F.lit(", Leaf Node")).otherwise(F.lit("")),
    )
    return nodes.select(*keys, "node_id", text.alias("caption"))


def largest_child_drilldown(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """The root's most populous child and every node below it, with relative depth."""
    if not keys:
        return largest_child_drilldown(nodes.select("*", F.lit(0).alias("_tree")), ["_tree"]).drop("_tree")
    top = nodes.filter(F.col("parent_id") == "r").groupBy(*keys).agg(
        F.min_by("node_id", F.struct((-F.col("n_rows")).alias("a"), F.col("cluster_id").alias("b"))).alias("_sel")
    )
    sel_depth = F.lit(1)
    return (
        nodes.join(top, keys)
        .filter((F.col("node_id") == F.col("_sel")) | F.col("node_id").startswith(F.concat(F.col("_sel"), F.lit("."))))
        .select(*keys, "node_id", "n_rows", (F.col("depth") - sel_depth).cast("int").alias("rel_depth"))
    )


def labelled_counts(nodes: DataFrame, entries: DataFrame, labels: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Counts over a fixed code domain: one row per node, feature and labelled code, 0 when absent.

    The label table is small and fixed, so it is broadcast; nodes meet it
    through an equi-join on the feature.
    """
    lab = labels.filter(F.col("feature").isin(*features)).select("feature", "code", "label").distinct()
    per_node = nodes.select(*keys, "node_id", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    have = entries.select(*keys, "node_id", "feature", F.col("value").alias("code"), "n")
    return (
        per_node.join(F.broadcast(lab), "feature")
        .join(have, [*keys, "node_id", "feature", "code"], "left")
        .select(*keys, "node_id", "feature", "code", "label", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def display_entries(entries: DataFrame, display_features: list[str], rename: list[tuple[str, str]]) -> DataFrame:
    """Keep the display features and give each its readable name (the feature itself when unnamed)."""
    names: dict[str, str] = {}
    for feature, label in rename:
        names.setdefault(feature, label)
    mapping = F.create_map(*[x for kv in names.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) if names else None
    kept = entries.filter(F.col("feature").isin(*display_features) if display_features else F.lit(False))
    disp = F.coalesce(F.try_element_at(mapping, F.col("feature")), F.col("feature")) if mapping is not None else F.col("feature")
    return kept.withColumn("display_name", disp)


def numeric_summary(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Rows counted, mean and median per node and feature, from ``value, n`` entries.

    Values are read as numbers; entries without a finite number or a positive
    count are left out.
    """
    group = [*keys, "node_id", "feature"]
    numbers = entries.withColumn("x", finite_double("value")).filter("x is not null and n > 0")
    counts = numbers.groupBy(*group, "x").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group)
    placed = counts.withColumns({"upto": F.sum("n").over(whole.orderBy("x")), "total": F.sum("n").over(whole)})
    lower = F.min(F.when(F.expr("upto >= (total + 1) div 2"), F.col("x")))
    upper = F.min(F.when(F.expr("upto >= total div 2 + 1"), F.col("x")))
    return placed.groupBy(*group).agg(
        F.sum("n").alias("n_values"), (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("mean"), ((lower + upper) / 2).alias("median")
    )


def distinctive_values(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Per non-root node and feature, the value whose share exceeds its share at the root the most.

    Shares are compared exactly, as integer products; ties go to the lowest
    value in binary order.  A value that the root lacks has root share 0.
    """
    feature = [*keys, "feature"]
    counts = entries.filter("n > 0").groupBy(*keys, "node_id", "feature", "value").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy(*keys, "node_id", "feature")))
    root = counts.filter("node_id = 'r'")
    values = root.select(*feature, "value", F.col("n").alias("root_n"))
    totals = root.select(*feature, F.col("total").alias("root_total")).distinct()
    compared = (
        counts.filter("node_id != 'r'")
        .join(values, [*feature, "value"], "left")
        .join(totals, feature, "left")
        .fillna({"root_n": 0, "root_total": 1})
        .withColumn("behind", F.expr("cast(root_n as decimal(19,0)) * total - cast(n as decimal(19,0)) * root_total"))
    )
    first = F.min(F.struct("behind", "value", "n", "total", "root_n", "root_total")).alias("v")
    return compared.groupBy(*keys, "node_id", "feature").agg(first).select(
        *keys, "node_id", "feature", "v.value", "v.n", F.expr("v.n / v.total").alias("share"), F.expr("v.root_n / v.root_total").alias("root_share")
    )


def split_influence(nodes: DataFrame, entries: DataFrame, keys: list[str], numeric: list[str]) -> DataFrame:
    """How much each feature spreads a node's rows, and how much of that is left within its children.

    Spread is the sum of squared distances to the mean: of the values as numbers
    for the ``numeric`` features, else of one slot per value.  Entries without a
    positive count, or a finite number where one is due, are left out.  One row per
    node with children and feature: ``spread`` and ``spread_within``.
    """
    group = [*keys, "node_id", "feature"]
    is_number = F.col("feature").isin(*numeric)
    counts = entries.filter("n > 0").groupBy(*group, "value").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("x", F.when(is_number, finite_double("value"))).filter(~is_number | F.col("x").isNotNull())
    whole = Window.partitionBy(*group)
    total = F.sum("n").over(whole)
    placed = counts.withColumns({"total": total, "mean": F.sum(F.col("x") * F.col("n")).over(whole) / total})
    off = F.col("x") - F.col("mean")
    each = F.when(is_number, off * off).otherwise((F.col("total") - F.col("n")) / F.col("total"))
    spreads = placed.groupBy(*group).agg(F.sum(F.col("n") * each).alias("spread"))
    places = nodes.select(*keys, "node_id", "parent_id", "n_children")
    below = spreads.join(places, [*keys, "node_id"]).groupBy(*keys, F.col("parent_id").alias("node_id"), "feature").agg(F.sum("spread").alias("spread_within"))
    split = spreads.join(places.filter("n_children > 0").select(*keys, "node_id"), [*keys, "node_id"])
    return split.join(below, group, "left").fillna({"spread_within": 0.0}).select(*group, "spread", "spread_within")


def align_nodes(nodes: DataFrame, entries: DataFrame, references: DataFrame, keys: list[str], kind: str) -> DataFrame:
    """The most similar node of a reference tree for every non-root node.

    ``references`` holds the keys of one tree per ``kind``.  The distance of two
    nodes is the sum of the absolute differences of their values' shares, over all
    features, rounded to nine decimals; ties go to the lowest node id.  Adds ``ref_``
    keys, ``ref_node_id`` and ``distance``.

    Only pairs with a value in common are compared.  Without one, the distance is
    the number of features at both nodes, so the reference node with the fewest
    features is the nearest of those.
    """
    node = [kind, *keys, "node_id"]
    counts = entries.filter("n > 0").groupBy(*node, "feature", "value").agg(F.sum("n").alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(*node, "feature")))
    features = counts.groupBy(*node).agg(F.count_distinct("feature").alias("features"))
    below = nodes.filter("parent_id is not null").select(*node).join(features, node, "left").fillna({"features": 0})
    renamed = {c: f"ref_{c}" for c in [*keys, "node_id", "features", "share"]}
    shares = shares.join(below, node).checkpoint()
    theirs = shares.join(references, keys, "left_semi").select(kind, "feature", "value", *[F.col(c).alias(r) for c, r in renamed.items()])
    ref = [f"ref_{c}" for c in [*keys, "node_id"]]
    common = (
        shares.join(theirs, [kind, "feature", "value"])
        .groupBy(*node, "features", *ref, "ref_features")
        .agg(F.sum(F.least("share", "ref_share")).alias("common"))
    )
    fewest = below.join(references, keys, "left_semi").groupBy(kind).agg(F.min(F.struct(F.col("features").alias("ref_features"), "node_id", *keys)).alias("f"))
    apart = below.join(fewest, kind, "left").select(
        *node, "features", *[F.col(f"f.{c}").alias(f"ref_{c}") for c in [*keys, "node_id"]], "f.ref_features", F.lit(0.0).alias("common")
    )
    distance = F.abs(F.round(F.col("features") + F.col("ref_features") - 2 * F.col("common"), 9)).alias("distance")
    nearest = common.unionByName(apart).groupBy(*node).agg(F.min(F.struct(distance, "ref_node_id", *ref[:-1])).alias("near"))
    return nearest.select(*keys, "node_id", *[f"near.{c}" for c in ref], "near.distance")
