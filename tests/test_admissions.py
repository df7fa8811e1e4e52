"""Admission jobs: typing, current state, counts and encodings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segtree.operators import encoding as E
from segtree.plans import admissions as P
from segtree.sources import admissions as A
from tests.compare import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (P.admissions_quarantine, P.ADMISSIONS_QUARANTINE_SQL),
        (P.site_row_counts, P.SITE_ROW_COUNTS_SQL),
        (P.raw_value_counts, P.RAW_VALUE_COUNTS_SQL),
        (P.category_dictionary, P.CATEGORY_DICTIONARY_SQL),
        (P.frequency_index, P.FREQUENCY_INDEX_SQL),
        (P.distinct_category_values, P.DISTINCT_CATEGORY_VALUES_SQL),
        (P.record_labels, P.RECORD_LABELS_SQL),
        (P.admissions_clean_load, P.ADMISSIONS_CLEAN_LOAD_SQL),
        (P.admissions_current_upsert, P.ADMISSIONS_CURRENT_UPSERT_SQL),
        (P.one_hot_admission_type, P.ONE_HOT_ADMISSION_TYPE_SQL),
    ],
)
def test_admission_jobs_match_sql(spark, duck, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_clean_load_types_and_partitions_rows(spark, sf_dir):
    kept = P.admissions_clean_load(spark, sf_dir)
    bad = P.admissions_quarantine(spark, sf_dir)
    distinct = A.distinct_rows(P.table(spark, sf_dir, "admissions")).count()
    assert kept.count() + bad.count() == distinct
    assert dict(kept.dtypes)["stay"] == "double"
    assert kept.filter(F.isnan("stay") | F.col("stay").isNull()).count() == 0


def _made_up_loads(spark):
    # Invented loads: admission 1 is re-sent, admission 2 repeated exactly.
    cols = "hadm_id long, subject_id long, site_code string, ethnicity_itemid string, overall_payor_group_itemid string, admission_type_itemid string, sex string, hospital_expire_flg string, stay string, freq string, admit_time timestamp, loaded_at timestamp, source_file string"
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    rows = [
        (1, 10, "S01", "e", "p", "a", "0", "1", "4", "1", t, t + dt.timedelta(days=1), "x.csv"),
        (1, 10, "S01", "e", "p", "b", "0", "1", "9", "1", t, t + dt.timedelta(days=5), "x.csv.resend"),
        (2, 11, "S02", None, "p", "a", " 1", "0", "4.0", "2", t, t + dt.timedelta(days=2), "y.csv"),
        (2, 11, "S02", None, "p", "a", " 1", "0", "4.0", "2", t, t + dt.timedelta(days=2), "y.csv"),
        (3, 12, "S02", "e", "p", "a", "NaN", "0", "4", "2", t, t + dt.timedelta(days=3), "y.csv"),
    ]
    return spark.createDataFrame(rows, cols)


def test_typing_and_quarantine_on_odd_rows(spark):
    typed = A.type_admissions(_made_up_loads(spark))
    rows = {(r.hadm_id, r.stay, r.sex, r.ethnicity_itemid) for r in typed.rows.collect()}
    assert rows == {(1, 4.0, 0.0, "e"), (1, 9.0, 0.0, "e"), (2, 4.0, 1.0, "")}
    q = [(r.hadm_id, r.column, r.raw) for r in typed.quarantine.collect()]
    assert q == [(3, "sex", "NaN")]


def test_current_state_merge_is_idempotent_and_order_free(spark, scratch):
    loads = _made_up_loads(spark)
    late = loads.filter(F.col("source_file").endswith(".resend"))
    early = loads.filter(~F.col("source_file").endswith(".resend"))
    state = P.CurrentState(spark, scratch)
    state.merge(late)
    state.merge(early)
    state.merge(late)
    got = {(r.hadm_id, r.admission_type_itemid, r.n_loads) for r in state.current().collect()}
    direct = {(r.hadm_id, r.admission_type_itemid, r.n_loads) for r in A.latest_per_admission(loads).collect()}
    assert got == direct == {(1, "b", 2), (2, "a", 1), (3, "a", 1)}


def test_one_hot_admission_type(spark, sf_dir):
    oh = P.one_hot_admission_type(spark, sf_dir)
    assert oh.filter(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x) != 1.0).count() == 0
    assert oh.count() == A.distinct_rows(P.table(spark, sf_dir, "admissions")).count()


def test_assembled_vectors_layout(spark, sf_dir):
    vecs = P.assembled_feature_vectors(spark, sf_dir)
    widths = {r.feature: r.width for r in P.distinct_category_values(spark, sf_dir).select("feature", "width").distinct().collect()}
    assert widths
    sizes = {r[0] for r in vecs.select(F.size("features")).distinct().collect()}
    assert len(sizes) == 1


def test_vectors_hold_numerics_then_slots_by_frequency(spark):
    rows = [(1, 5.0, "b", "x"), (2, -1.5, "a", None), (3, 0.0, "b", "y"), (4, 2.0, "c", "y")]
    df = spark.createDataFrame(rows, "id int, size double, kind string, group string")
    dictionary, widths = E.checked_frequency_index(df, ["group", "kind"])
    found = {r.id: r.features for r in E.assemble(df, ["size"], ["group", "kind"], dictionary, widths).collect()}
    # Groups in order: y, none, x. Kinds in order: b, a, c.
    assert found == {
        1: [5.0, 0, 0, 1, 1, 0, 0],
        2: [-1.5, 0, 1, 0, 0, 1, 0],
        3: [0.0, 1, 0, 0, 1, 0, 0],
        4: [2.0, 1, 0, 0, 0, 0, 1],
    }


def test_spec_roles_and_validation(spark, sf_dir):
    roles = {(r.spec_id, r.feature): (r.role, r.position) for r in P.spec_feature_roles(spark, sf_dir).collect()}
    assert roles[(1, "sex")] == ("numeric", 0)
    assert roles[(1, "ethnicity_itemid")] == ("categorical", 4)
    assert roles[(3, "admission_type_itemid")] == ("categorical", 2)
    v = {r.spec_id: r.reason for r in P.feature_spec_validation(spark, sf_dir).collect()}
    assert v[1] is None
    assert v[7] == "categorical_not_in_feature"
    assert v[8] == "reserved_name"
    assert v[9] == "unknown_column"
    assert v[10] == "k_below_2"
    assert v[11] == "unknown_column"
    assert v[12] == "repeated_feature"


def test_approx_widths_close_to_exact(spark, sf_dir):
    est = {r.feature: r.width_est for r in P.approx_category_widths(spark, sf_dir).collect()}
    exact = P.table(spark, sf_dir, "admissions").agg(
        *[F.countDistinct(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in est]
    ).first()
    for c, v in est.items():
        assert abs(v - exact[c]) <= 0.05 * exact[c]
