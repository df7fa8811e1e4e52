"""Jobs over landed CSV lines: counting, cleaning, parsing and indexing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from segtree.plans import output_dir, table
from segtree.sources import lines as L

# Columns of a landed admissions file, in header order: an id, three
# categoricals, four numerics.
ADMISSION_LINE_COLUMNS = [
    "hadm_id",
    "ethnicity_itemid",
    "overall_payor_group_itemid",
    "admission_type_itemid",
    "sex",
    "hospital_expire_flg",
    "stay",
    "freq",
]
ADMISSION_LINE_NUMERICS = ["sex", "hospital_expire_flg", "stay", "freq"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "admission_lines").select(*L.LINE_COLUMNS)


def line_needle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: all lines, and the lines containing 'a' and 'b'."""
    return L.needle_counts(_lines(spark, data_dir))


LINE_NEEDLE_COUNTS_SQL = """
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE contains(value, 'a')) AS n_with_a,
       count(*) FILTER (WHERE contains(value, 'b')) AS n_with_b
FROM admission_lines GROUP BY file_name
"""


def header_copy_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line except those equal to their file's header (line 1 included)."""
    return L.drop_header_rows(_lines(spark, data_dir))


HEADER_COPY_REMOVAL_SQL = """
WITH h AS (SELECT file_name, value AS header FROM admission_lines WHERE line_no = 1)
SELECT l.file_name, l.line_no, l.value
FROM admission_lines l LEFT JOIN h USING (file_name)
WHERE h.header IS NULL OR l.value <> h.header
"""


def incomplete_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header copies and lines with an empty interior field removed."""
    return L.clean_lines(_lines(spark, data_dir))


INCOMPLETE_LINE_REMOVAL_SQL = """
WITH h AS (SELECT file_name, value AS header FROM admission_lines WHERE line_no = 1)
SELECT l.file_name, l.line_no, l.value
FROM admission_lines l LEFT JOIN h USING (file_name)
WHERE (h.header IS NULL OR l.value <> h.header) AND NOT contains(l.value, ',,')
"""


def admission_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free line number from 0 in file and line order: a row key."""
    return L.line_index(_lines(spark, data_dir), ["file_name", "line_no"]).select("file_name", "line_no", "idx")


ADMISSION_LINE_INDEX_SQL = """
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS idx
FROM admission_lines
"""


def admission_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, lines by the first reason the cleaning would reject them."""
    return L.line_quality(_lines(spark, data_dir), ADMISSION_LINE_NUMERICS, len(ADMISSION_LINE_COLUMNS))


def admission_lines_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines parsed into the header's named string columns.

    Header copies are dropped; ragged lines go to a quarantine table with
    their file and line number, written to ``<out_dir>/quarantine`` (a fresh
    run folder when ``out_dir`` is not given).
    """
    parsed = L.parse_by_header(_lines(spark, data_dir), ADMISSION_LINE_COLUMNS)
    out = output_dir(spark, out_dir, "admission-lines-parse")
    parsed.quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return parsed.rows


def positional_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines split by position: label, three categoricals, numerics."""
    return L.positional_split(_lines(spark, data_dir)).rows
