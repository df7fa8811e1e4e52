"""Vector arithmetic on ``array<double>`` columns, evaluated in the JVM.

Distances fold left to right over the dimensions, so a distance is the same
double whatever the partitioning, and NumPy code that loops over dimensions
in the same order reproduces it bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from segtree.functions.batches import bin_unit


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared coordinate differences, folded left to right."""
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def nearest_center(features: Column, centers: Column) -> Column:
    """Nearest of ``centers`` (array of struct<cluster_id int, center array<double>>).

    Returns struct<distance_sq double, cluster_id int>; equal distances go to
    the lowest cluster id, as MLlib's ``predict`` does.
    """
    scored = F.transform(
        centers,
        lambda c: F.struct(
            squared_distance(features, c["center"]).alias("distance_sq"),
            c["cluster_id"].alias("cluster_id"),
        ),
    )
    return F.array_min(scored)


def bin_part(x: Column, b: int) -> Column:
    """The integer that ``x`` holds in bin ``b`` (see :func:`segtree.functions.batches.binned`)."""
    return ((x % F.lit(bin_unit(b + 1))) / F.lit(bin_unit(b))).cast("long")
