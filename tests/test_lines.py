"""Landed-line jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segtree.plans import lines as P
from segtree.sources import lines as L
from tests.compare import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (P.line_needle_counts, P.LINE_NEEDLE_COUNTS_SQL),
        (P.header_copy_removal, P.HEADER_COPY_REMOVAL_SQL),
        (P.incomplete_line_removal, P.INCOMPLETE_LINE_REMOVAL_SQL),
        (P.admission_line_index, P.ADMISSION_LINE_INDEX_SQL),
    ],
)
def test_line_jobs_match_sql(spark, duck, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def _made_up_lines(spark):
    # Invented lines of one landed file, covering each cleaning rule.
    rows = [
        ("f", 1, "id,c,x"),
        ("f", 2, "1,a,2"),
        ("f", 3, "id,c,x"),
        ("f", 4, "2,,3"),
        ("f", 5, ",b,4"),
        ("f", 6, "4,b,"),
        ("f", 7, '5,"p,q",6'),
        ("f", 8, "6, ,7"),
        ("f", 9, "7,a"),
        ("f", 10, "8,a,1,9"),
        ("f", 11, "9,a,abc"),
        ("f", 12, ""),
        ("f", 13, "ID,c,x"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_cleaning_rules(spark):
    kept = {r.line_no for r in L.clean_lines(_made_up_lines(spark)).collect()}
    assert kept == {2, 5, 6, 7, 8, 9, 10, 11, 12, 13}


def test_parse_by_header_quarantines_ragged_lines(spark):
    parsed = L.parse_by_header(_made_up_lines(spark), ["id", "c", "x"])
    rows = {r.line_no: (r.id, r.c, r.x) for r in parsed.rows.collect()}
    assert rows[7] == ("5", "p,q", "6")
    assert rows[8] == ("6", " ", "7")
    assert rows[4] == ("2", "", "3")
    assert rows[5] == ("", "b", "4")
    bad = {r.line_no for r in parsed.quarantine.collect()}
    assert bad == {9, 10, 12}


def test_line_quality_reasons(spark):
    q = {(r.reason): r.n for r in L.line_quality(_made_up_lines(spark), ["x"], 3).collect()}
    assert q == {"header": 2, "incomplete": 1, "ragged": 3, "bad_numeric": 3, "kept": 4}


def test_line_index_is_gap_free(spark, sf_dir):
    idx = P.admission_line_index(spark, sf_dir)
    stats = idx.agg(F.min("idx"), F.max("idx"), F.count("*"), F.countDistinct("idx")).first()
    assert stats[0] == 0 and stats[1] == stats[2] - 1 and stats[3] == stats[2]


def test_positional_split_of_made_up_lines(spark):
    header = "hadm_id,ethnicity_itemid,overall_payor_group_itemid,admission_type_itemid,sex,hospital_expire_flg,stay,freq"
    values = [header, '7,e1,"p,1",a1,1,0, 4.0,NaN', "8,e2,p2,a2,0,1,12", "9,e3,p3,a3,0,1,-,2"]
    lines = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")
    parsed = L.positional_split(lines)
    found = [tuple(r)[1:] for r in parsed.rows.orderBy("line_no").collect()]
    assert found == [(2, "7", "e1", "p,1", "a1", [1.0, 0.0, 4.0, None]), (4, "9", "e3", "p3", "a3", [0.0, 1.0, None, 2.0])]
    assert [(r.line_no, r.reason) for r in parsed.quarantine.collect()] == [(3, "field_count")]


def test_positional_records_nulls_bad_numerics(spark, sf_dir):
    recs = P.positional_records(spark, sf_dir)
    assert recs.filter(F.size("numerics") != 4).count() == 0
    assert "label" in recs.columns
