"""Landed CSV files held as one row per physical line.

The table has ``file_name``, ``line_no`` (1-based) and ``value``.  Line 1 of
every file is its header.  Header copies can appear anywhere in a file, so
they are matched against each file's own line 1 with a join on
``file_name``: the header table has one row per file, and AQE either
broadcasts it or splits a hot file's partition, so no file is ever gathered
into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segtree.functions.text import csv_fields, is_finite_double_text

LINE_COLUMNS = ["file_name", "line_no", "value"]


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder (``value`` column)."""
    return spark.read.text(path)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV file or folder as text columns named by its header, never trimmed."""
    return spark.read.csv(path, header=True, inferSchema=False, escape='"', enforceSchema=False)


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_name, header``: each file's line 1."""
    return lines.filter(F.col("line_no") == 1).select("file_name", F.col("value").alias("header"))


def with_header(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Lines with their file's header text attached (null when a file has no line 1).

    ``headers`` (``file_name, header``) defaults to the lines' own line 1s;
    pass it when the lines were already filtered.
    """
    return lines.join(headers if headers is not None else file_headers(lines), "file_name", "left")


def is_header_copy(value: Column | str = "value", header: Column | str = "header") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    h = F.col(header) if isinstance(header, str) else header
    return v.eqNullSafe(h)


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Remove every line exactly equal to its file's header, line 1 included."""
    return with_header(lines).filter(~is_header_copy()).select(*LINE_COLUMNS)


def drop_incomplete(lines: DataFrame, column: str = "value") -> DataFrame:
    """Remove lines holding an empty interior field (two consecutive commas).

    The test runs on the raw line, before any projection, so a gap in a
    column the job does not use still drops the row.  An empty first or
    last field, a blank field of spaces and an empty line survive.
    """
    return lines.filter(~F.col(column).contains(",,"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """The reports' cleaning step: header copies and incomplete lines removed."""
    return drop_incomplete(drop_header_rows(lines))


def needle_counts(lines: DataFrame, needles: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Per file: all lines, and lines containing each needle (case-sensitive)."""
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    aggs += [F.count_if(F.col("value").contains(n)).alias(f"n_with_{n}") for n in needles]
    return lines.groupBy("file_name").agg(*aggs)


@dataclass
class ParsedLines:
    """Result of parsing landed lines: named rows and rejected lines."""

    rows: DataFrame
    quarantine: DataFrame


def parse_by_header(
    lines: DataFrame, columns: list[str], quoted: bool = True, headers: DataFrame | None = None
) -> ParsedLines:
    """Split lines into the named string columns, by each file's header.

    Header copies are dropped.  A line whose field count differs from its
    header's (the empty line included) goes to the quarantine with
    ``file_name, line_no, reason, value``.  Fields keep their spacing; an
    empty field is ''.  A column its header does not name is null.
    """
    hdr = headers if headers is not None else file_headers(lines)
    hdr = hdr.withColumn("_names", csv_fields("header", quoted))
    tagged = (
        with_header(lines, hdr)
        .filter(~is_header_copy())
        .withColumn("_fields", csv_fields("value", quoted))
    )
    ragged = F.size("_fields") != F.size("_names")
    quarantine = tagged.filter(ragged).select(
        "file_name", "line_no", F.lit("field_count").alias("reason"), "value"
    )
    named = F.when(~ragged, F.map_from_arrays("_names", "_fields"))
    rows = tagged.filter(~ragged).select(
        "file_name", "line_no", *[F.try_element_at(named, F.lit(c)).alias(c) for c in columns]
    )
    return ParsedLines(rows, quarantine)


def positional_split(lines: DataFrame, n_fields: int = 8, n_categorical: int = 3, quoted: bool = True) -> ParsedLines:
    """Split clean lines by position, ignoring header names.

    Field 0 is the record label, the next ``n_categorical`` fields are
    categorical text and the rest are parsed as doubles after trimming; a
    field that is not a finite double becomes null in ``numerics``.  Lines
    with another field count are quarantined.
    """
    split = clean_lines(lines).withColumn("_fields", csv_fields("value", quoted))
    ragged = F.size("_fields") != n_fields
    quarantine = split.filter(ragged).select(
        "file_name", "line_no", F.lit("field_count").alias("reason"), "value"
    )
    cat_names = ["ethnicity", "payor", "admission"][:n_categorical]
    if len(cat_names) < n_categorical:
        cat_names += [f"category_{i}" for i in range(len(cat_names), n_categorical)]
    numerics = F.slice("_fields", n_categorical + 2, n_fields - n_categorical - 1)
    rows = split.filter(~ragged).select(
        "file_name",
        "line_no",
        F.col("_fields")[0].alias("label"),
        *[F.col("_fields")[i + 1].alias(name) for i, name in enumerate(cat_names)],
        F.transform(numerics, lambda x: F.when(is_finite_double_text(x), x.try_cast("double"))).alias("numerics"),
    )
    return ParsedLines(rows, quarantine)


def line_quality(lines: DataFrame, numeric_columns: list[str], expected_fields: int, quoted: bool = True) -> DataFrame:
    """Per file and reason, how many lines the cleaning would reject or keep.

    The first reason that applies wins: ``header`` (equal to the file's
    line 1), ``incomplete`` (holds ``,,``), ``ragged`` (field count differs
    from ``expected_fields``), ``bad_numeric`` (a named numeric field is not
    a finite double after trimming), else ``kept``.
    """
    t = with_header(lines).withColumn("_fields", csv_fields("value", quoted))
    names = csv_fields("header", quoted)
    named = F.when(F.size(names) == F.size("_fields"), F.map_from_arrays(names, F.col("_fields")))
    bad_numeric = F.lit(False)
    for c in numeric_columns:
        ok = F.coalesce(is_finite_double_text(F.try_element_at(named, F.lit(c))), F.lit(False))
        bad_numeric = bad_numeric | ~ok
    reason = (
        F.when(is_header_copy(), "header")
        .when(F.col("value").contains(",,"), "incomplete")
        .when(F.size("_fields") != expected_fields, "ragged")
        .when(bad_numeric, "bad_numeric")
        .otherwise("kept")
    )
    return t.groupBy("file_name", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def line_index(lines: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``idx``: a gap-free row number from 0 in ``order_by`` order.

    No global window: the rows are range-partitioned and sorted, each row
    takes its position inside its partition, and a tiny table of partition
    sizes gives every partition its starting offset.
    """
    from segtree.operators.ranking import rank_within

    return rank_within(lines, [], order_by, out="idx", start=0)
