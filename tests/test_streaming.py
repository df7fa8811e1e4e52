"""Streaming jobs: any batching, a stop and a resume give the batch answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from segtree.operators.encoding import value_counts
from segtree.plans import admissions as PA
from segtree.sources import admissions as A
from segtree.streaming import jobs as S


@pytest.fixture(scope="module")
def landing(spark, sf_dir):
    """The admissions table cut into four parts by load month, in load order."""
    adm = spark.read.parquet(os.path.join(sf_dir, "admissions.parquet"))
    months = [r[0] for r in adm.select(F.date_format("loaded_at", "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    step = len(months) // 4 + 1
    return [adm.filter(F.date_format("loaded_at", "yyyy-MM").isin(months[i : i + step])).coalesce(1) for i in range(0, len(months), step)]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _resumed(job, spark, sf_dir, landing, scratch, **kw):
    """Land two parts and run; land the rest and run again from the same checkpoint."""
    src, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    for i, part in enumerate(landing[:2]):
        part.write.parquet(os.path.join(src, f"part{i}"))
    job(spark, sf_dir, out_dir=out, checkpoint=ck, source=os.path.join(src, "*"), files_per_batch=1, **kw)
    for i, part in enumerate(landing[2:], start=2):
        part.write.parquet(os.path.join(src, f"part{i}"))
    return job(spark, sf_dir, out_dir=out, checkpoint=ck, source=os.path.join(src, "*"), files_per_batch=1, **kw)


def test_value_counts_after_resume(spark, sf_dir, landing, scratch):
    got = _resumed(S.stream_raw_value_counts, spark, sf_dir, landing, scratch)
    spec = PA.spec_of(spark, sf_dir)
    want = value_counts(PA.table(spark, sf_dir, "admissions"), list(spec.feature), null_as_empty=False)
    assert _rows(got, ["feature", "value", "n"]) == _rows(want, ["feature", "value", "n"])


def test_current_state_after_resume(spark, sf_dir, landing, scratch):
    got = _resumed(S.stream_current_admissions, spark, sf_dir, landing, scratch)
    want = A.latest_per_admission(PA.table(spark, sf_dir, "admissions").select(*A.OUTPUT_COLUMNS)).drop("n_loads")
    cols = ["hadm_id", "loaded_at", "stay", "admission_type_itemid"]
    assert _rows(got, cols) == _rows(want, cols)


def test_daily_counts_after_resume(spark, sf_dir, landing, scratch):
    got = _resumed(S.stream_daily_site_admissions, spark, sf_dir, landing, scratch)
    d = A.distinct_rows(PA.table(spark, sf_dir, "admissions"))
    late = F.col("loaded_at") > F.col("admit_time") + F.expr("INTERVAL 30 DAYS")
    want = d.groupBy("site_code", F.to_date("admit_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late")
    )
    cols = ["site_code", "day", "n_rows", "n_late"]
    assert _rows(got, cols) == _rows(want, cols)


def test_segment_assignment_reproduces_training_leaves(spark, small_dir, scratch):
    from segtree.plans.segments import segment_members

    got = S.stream_segment_assignment(spark, small_dir, out_dir=os.path.join(scratch, "o"), checkpoint=os.path.join(scratch, "c"))
    want = segment_members(spark, small_dir)
    cols = ["hadm_id", "loaded_at", "leaf_id"]
    assert _rows(got, cols) == _rows(want, cols)
