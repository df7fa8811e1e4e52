"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segtree.session import checkpoint_root


def _toward_lowest(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """(a, b, low): each neighbour b of a, and the lowest id among a and its neighbours."""
    low = neighbours.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a").withColumn("low", F.least("a", "low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    the lowest of them, until each component is a star. Rounds grow with the
    logarithm of the longest path. Minima are combined before the shuffle, and
    a node with very many links is a skewed join key that Spark can split. Links
    with a null end are left out.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        links = _toward_lowest(both, both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _toward_lowest(links, links)
        links = near.select("b", "low").union(near.select("a", "low")).toDF("a", "b").where("a != b").distinct().checkpoint()
