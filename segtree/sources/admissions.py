"""Admission extracts: typing, de-duplication, quarantine and current state.

Exact repeated rows share ``(hadm_id, loaded_at)``, so de-duplication is a
``dropDuplicates`` on that key: a hash shuffle on a near-unique key, which
stays balanced even when one site sends a large share of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segtree.functions.text import finite_double, is_finite_double_text
from segtree.session import checkpoint_root

ROW_KEY = ["hadm_id", "loaded_at"]
CATEGORICAL = ["ethnicity_itemid", "overall_payor_group_itemid", "admission_type_itemid"]
NUMERIC = ["sex", "hospital_expire_flg", "stay", "freq"]
OUTPUT_COLUMNS = [
    "hadm_id",
    "subject_id",
    "site_code",
    *CATEGORICAL,
    *NUMERIC,
    "admit_time",
    "loaded_at",
    "source_file",
]


def distinct_rows(admissions: DataFrame) -> DataFrame:
    """Collapse exact repeats to one row (they share ``hadm_id, loaded_at``)."""
    return admissions.dropDuplicates(ROW_KEY)


@dataclass
class TypedAdmissions:
    rows: DataFrame
    quarantine: DataFrame


def first_failing_numeric(numeric: list[str]):
    """Name of the first numeric column that is null, empty or not a finite double."""
    expr = None
    for c in reversed(numeric):
        bad = ~F.coalesce(is_finite_double_text(F.col(c)), F.lit(False))
        expr = F.when(bad, F.lit(c)) if expr is None else F.when(bad, F.lit(c)).otherwise(expr)
    return expr


def type_admissions(
    admissions: DataFrame,
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
    keep_columns: list[str] | None = None,
    store: bool = False,
) -> TypedAdmissions:
    """Distinct rows with numerics as doubles and categorical null as ''.

    A row whose numeric text is null, empty or not a finite double after
    trimming is not typed; it goes to the quarantine with the first failing
    column and its raw text.

    With ``store`` the distinct rows are checkpointed, so that a job which uses
    both results removes repeats only once.
    """
    numeric = NUMERIC if numeric is None else numeric
    categorical = CATEGORICAL if categorical is None else categorical
    keep = OUTPUT_COLUMNS if keep_columns is None else keep_columns
    needed = list(dict.fromkeys([*ROW_KEY, *keep, *numeric]))
    rows = distinct_rows(admissions.select(*needed)).withColumn("_bad", first_failing_numeric(numeric))
    if store:
        checkpoint_root(admissions.sparkSession)
        rows = rows.checkpoint()
    raw = F.lit(None).cast("string")
    for c in reversed(numeric):
        raw = F.when(F.col("_bad") == c, F.col(c)).otherwise(raw)
    quarantine = rows.filter(F.col("_bad").isNotNull()).select(
        *ROW_KEY, F.col("_bad").alias("column"), raw.alias("raw")
    )
    typed = rows.filter(F.col("_bad").isNull())
    exprs = []
    for c in keep:
        if c in numeric:
            exprs.append(finite_double(c).alias(c))
        elif c in categorical:
            exprs.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        else:
            exprs.append(F.col(c))
    return TypedAdmissions(typed.select(*exprs), quarantine)


def latest_per_admission(admissions: DataFrame, with_load_count: bool = True) -> DataFrame:
    """The current state: each ``hadm_id``'s row with the greatest ``loaded_at``.

    ``max_by`` over a struct is a partial aggregate, so a patient or site with
    very many loads is combined map-side instead of sorted in one task.
    ``n_loads`` counts distinct loads (exact repeats once).
    """
    cols = [c for c in admissions.columns if c != "hadm_id"]
    distinct = distinct_rows(admissions)
    aggs = [F.max_by(F.struct(*cols), F.col("loaded_at")).alias("_row")]
    if with_load_count:
        aggs.append(F.count(F.lit(1)).alias("n_loads"))
    out = distinct.groupBy("hadm_id").agg(*aggs).select("hadm_id", "_row.*", *(["n_loads"] if with_load_count else []))
    return out


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of loads into a current-state table keyed by ``hadm_id``.

    The state keeps, per admission, the latest row and the set of distinct
    ``loaded_at`` values seen, so merging is idempotent: re-running a batch
    or merging batches in any order gives the same table.
    """
    cols = [c for c in batch.columns if c not in ("hadm_id", "loads")]
    incoming = batch.groupBy("hadm_id").agg(
        F.max_by(F.struct(*cols), F.col("loaded_at")).alias("_row"),
        F.array_distinct(F.collect_list("loaded_at")).alias("loads"),
    )
    if current is not None:
        prior = current.select("hadm_id", F.struct(*cols).alias("_row"), "loads")
        incoming = incoming.unionByName(prior).groupBy("hadm_id").agg(
            F.max_by("_row", F.col("_row.loaded_at")).alias("_row"),
            F.array_distinct(F.flatten(F.collect_list("loads"))).alias("loads"),
        )
    return incoming.select("hadm_id", "_row.*", "loads")


def current_from_state(state: DataFrame) -> DataFrame:
    """Present a merged state table: ``n_loads`` from the seen loads."""
    return state.withColumn("n_loads", F.size("loads").cast("long")).drop("loads")


def site_row_counts(admissions: DataFrame) -> DataFrame:
    """Per site: rows, distinct rows, distinct admissions and re-sent admissions.

    Pre-aggregated per ``(site, hadm_id, loaded_at)`` first, so repeats are
    combined before the per-site totals.
    """
    per_load = admissions.groupBy("site_code", "hadm_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    per_adm = per_load.groupBy("site_code", "hadm_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_adm.groupBy("site_code").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_distinct").cast("long").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_admissions"),
        F.count_if(F.col("n_distinct") >= 2).alias("n_resent"),
    )
