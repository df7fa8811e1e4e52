"""Categorical dictionaries and vector assembly.

Dictionaries hold one row per feature and distinct value.  Before anything
is broadcast or sized on the driver, :func:`category_widths` checks the
one-hot width with an approximate distinct count, so a column with millions
of distinct values fails fast instead of flooding a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segtree.operators.ranking import rank_within

# Widest one-hot block the encoders accept.
MAX_ONE_HOT_WIDTH = 1000


def _as_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def long_values(df: DataFrame, cols: list[str], null_as_empty: bool = True) -> DataFrame:
    """Unpivot ``cols`` to ``feature, value`` rows (values as text)."""
    pairs = [F.struct(F.lit(c).alias("feature"), (_as_text(c) if null_as_empty else F.col(c).cast("string")).alias("value")) for c in cols]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.feature", "_p.value")


def value_counts(df: DataFrame, cols: list[str], null_as_empty: bool = True) -> DataFrame:
    """Exact frequency of each raw text value of each column: ``feature, value, n``.

    The unpivot and count run as one partial-plus-final hash aggregate, so
    hot values are combined map-side.
    """
    return long_values(df, cols, null_as_empty).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def category_widths(df: DataFrame, cols: list[str], rsd: float = 0.02) -> DataFrame:
    """Estimated distinct count per column: ``feature, width_est, too_wide``."""
    aggs = [F.approx_count_distinct(_as_text(c), rsd).alias(c) for c in cols]
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("width_est")) for c in cols]
    return wide.select(F.explode(F.array(*pairs)).alias("_p")).select(
        "_p.feature", "_p.width_est", (F.col("_p.width_est") > MAX_ONE_HOT_WIDTH).alias("too_wide")
    )


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values per column with the column's width: ``feature, value, width``."""
    d = value_counts(df, cols).select("feature", "value")
    widths = d.groupBy("feature").agg(F.count(F.lit(1)).alias("width"))
    return d.join(widths, "feature")


def category_dictionary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number each column's distinct values from 0 in ascending binary order.

    A column may have any number of values: no task ranks a whole column.
    """
    values = value_counts(df, cols).select("feature", "value")
    return rank_within(values, ["feature"], ["value"], "idx", start=0).withColumn("idx", F.col("idx").cast("int"))


def frequency_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """Index values by frequency: the most frequent is 0, ties by value ascending.

    A column may have any number of values: no task ranks a whole column.
    """
    indexed = rank_within(value_counts(df, cols), ["feature"], [F.desc("n"), "value"], "idx", start=0)
    return indexed.withColumn("idx", F.col("idx").cast("int"))


def index_counts(counts: DataFrame) -> DataFrame:
    """Number ``feature, value, n`` rows by descending n, ties by value ascending."""
    w = Window.partitionBy("feature").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def checked_frequency_index(df: DataFrame, cols: list[str], max_width: int = MAX_ONE_HOT_WIDTH) -> tuple[DataFrame, dict[str, int]]:
    """Frequency dictionary and widths of ``cols``, failing when a column is too wide.

    The exact counts are one distributed aggregate; only the per-feature
    widths reach the driver, and the ranking window runs after the check.
    """
    counts = value_counts(df, cols).checkpoint(eager=True)
    widths = {r["feature"]: int(r["w"]) for r in counts.groupBy("feature").agg(F.count(F.lit(1)).alias("w")).collect()}
    for c, w in widths.items():
        if w > max_width:
            raise ValueError(f"categorical feature {c} has {w} values; over {max_width}")
    return index_counts(counts), widths


def dictionary_widths(dictionary: DataFrame) -> dict[str, int]:
    """Width of every feature of a dictionary, read to the driver (one row per feature)."""
    return {r["feature"]: int(r["w"]) for r in dictionary.groupBy("feature").agg(F.count(F.lit(1)).alias("w")).collect()}


def one_hot(df: DataFrame, col: str, dictionary: DataFrame, width: int, out: str) -> DataFrame:
    """Add ``out``: one slot per category of ``col``, 1.0 at its index, none dropped.

    The dictionary is bounded by the width check, so it is broadcast.
    """
    d = dictionary.filter(F.col("feature") == col).select(F.col("value").alias("_v"), F.col("idx").alias("_idx"))
    joined = df.join(F.broadcast(d), _as_text(col) == F.col("_v"), "left")
    vec = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.when(i == F.col("_idx"), 1.0).otherwise(0.0))
    return joined.withColumn(out, vec).drop("_v", "_idx")


def assemble(
    df: DataFrame,
    numeric: list[str],
    categorical: list[str],
    dictionary: DataFrame,
    widths: dict[str, int],
    out: str = "features",
) -> DataFrame:
    """Concatenate unscaled numerics, then one one-hot block per categorical.

    Numerics are not scaled, so the widest one dominates the distances; that
    is the segmentation's documented behaviour.
    """
    t = df
    blocks = []
    for i, c in enumerate(categorical):
        name = f"_oh{i}"
        t = one_hot(t, c, dictionary, widths[c], name)
        blocks.append(F.col(name))
    nums = F.array(*[F.col(c).cast("double") for c in numeric]) if numeric else F.array().cast("array<double>")
    vec = F.concat(nums, *blocks) if blocks else nums
    return t.withColumn(out, vec).drop(*[f"_oh{i}" for i in range(len(categorical))])
