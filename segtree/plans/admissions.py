"""Jobs over admission extracts: typing, current state, counts and encodings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segtree.operators import encoding as E
from segtree.plans import output_dir, table
from segtree.sources import admissions as A
from segtree.functions.text import csv_fields, finite_double
from segtree.sources.lines import file_headers
from segtree.spec import FeatureSpec, feature_roles, load_spec, spec_validation
from segtree.session import read_if_present

CATEGORICAL = A.CATEGORICAL
NUMERIC = A.NUMERIC


def _admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "admissions")


def spec_of(spark: SparkSession, data_dir: str, spec_id: int = 1) -> FeatureSpec:
    """Read one feature spec from the spec table."""
    return load_spec(spark, os.path.join(data_dir, "feature_specs.parquet"), spec_id)


def admissions_clean_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated admissions; rows whose numerics cannot be typed are quarantined.

    The typed table and the quarantine (with the failing column as reason)
    are written under ``out_dir`` (a fresh run folder when not given); the
    typed table is returned as written.
    """
    typed = A.type_admissions(_admissions(spark, data_dir), store=True)
    out = output_dir(spark, out_dir, "admissions-clean-load")
    typed.quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    typed.rows.write.mode("overwrite").parquet(os.path.join(out, "admissions"))
    return spark.read.parquet(os.path.join(out, "admissions"))


_FINITE = "regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim({c}) AS DOUBLE))"

ADMISSIONS_CLEAN_LOAD_SQL = f"""
WITH d AS (SELECT DISTINCT ON (hadm_id, loaded_at) * FROM admissions)
SELECT hadm_id, subject_id, site_code,
  coalesce(ethnicity_itemid, '') AS ethnicity_itemid,
  coalesce(overall_payor_group_itemid, '') AS overall_payor_group_itemid,
  coalesce(admission_type_itemid, '') AS admission_type_itemid,
  TRY_CAST(trim(sex) AS DOUBLE) AS sex, TRY_CAST(trim(hospital_expire_flg) AS DOUBLE) AS hospital_expire_flg,
  TRY_CAST(trim(stay) AS DOUBLE) AS stay, TRY_CAST(trim(freq) AS DOUBLE) AS freq,
  admit_time, loaded_at, source_file
FROM d
WHERE coalesce({_FINITE.format(c="sex")}, false) AND coalesce({_FINITE.format(c="hospital_expire_flg")}, false)
  AND coalesce({_FINITE.format(c="stay")}, false) AND coalesce({_FINITE.format(c="freq")}, false)
"""


def admissions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct admission rows that typing rejects, with the first failing column."""
    return A.type_admissions(_admissions(spark, data_dir)).quarantine


ADMISSIONS_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT ON (hadm_id, loaded_at) * FROM admissions),
t AS (
  SELECT hadm_id, loaded_at,
    CASE
      WHEN NOT coalesce(regexp_matches(trim(sex), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(try_cast(trim(sex) AS DOUBLE)), false) THEN 'sex'
      WHEN NOT coalesce(regexp_matches(trim(hospital_expire_flg), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(try_cast(trim(hospital_expire_flg) AS DOUBLE)), false) THEN 'hospital_expire_flg'
      WHEN NOT coalesce(regexp_matches(trim(stay), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(try_cast(trim(stay) AS DOUBLE)), false) THEN 'stay'
      WHEN NOT coalesce(regexp_matches(trim(freq), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(try_cast(trim(freq) AS DOUBLE)), false) THEN 'freq'
    END AS "column",
    sex, hospital_expire_flg, stay, freq
  FROM d)
SELECT hadm_id, loaded_at, "column",
  CASE "column" WHEN 'sex' THEN sex WHEN 'hospital_expire_flg' THEN hospital_expire_flg
                WHEN 'stay' THEN stay ELSE freq END AS raw
FROM t WHERE "column" IS NOT NULL
"""


def admissions_current_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest load of every admission, with the number of distinct loads.

    The loads are merged into a persistent current-state table under
    ``out_dir`` (a fresh run folder when not given; see :class:`CurrentState`).
    Merging the same loads again changes nothing.
    """
    rows = _admissions(spark, data_dir).select(*A.OUTPUT_COLUMNS)
    state = CurrentState(spark, os.path.join(output_dir(spark, out_dir, "admissions-current"), "current"))
    state.merge(rows)
    return state.current()


ADMISSIONS_CURRENT_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT ON (hadm_id, loaded_at) * EXCLUDE (note) FROM admissions)
SELECT hadm_id,
  arg_max(subject_id, loaded_at) AS subject_id, arg_max(site_code, loaded_at) AS site_code,
  arg_max(ethnicity_itemid, loaded_at) AS ethnicity_itemid,
  arg_max(overall_payor_group_itemid, loaded_at) AS overall_payor_group_itemid,
  arg_max(admission_type_itemid, loaded_at) AS admission_type_itemid,
  arg_max(sex, loaded_at) AS sex, arg_max(hospital_expire_flg, loaded_at) AS hospital_expire_flg,
  arg_max(stay, loaded_at) AS stay, arg_max(freq, loaded_at) AS freq,
  arg_max(admit_time, loaded_at) AS admit_time, max(loaded_at) AS loaded_at,
  arg_max(source_file, loaded_at) AS source_file, count(*) AS n_loads
FROM d GROUP BY hadm_id
"""


class CurrentState:
    """A current-state table of admissions kept as versioned Parquet folders.

    ``merge`` reads the latest version, merges a batch into it and writes the
    next version; merging is idempotent and order-free, so re-running a
    batch changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _versions(self) -> list[int]:
        df = read_if_present(self.spark, self.path)
        return [] if df is None else sorted(int(r[0]) for r in df.select("version").distinct().collect())

    def state(self) -> DataFrame | None:
        v = self._versions()
        if not v:
            return None
        return self.spark.read.parquet(os.path.join(self.path, f"version={v[-1]}"))

    def merge(self, batch: DataFrame) -> None:
        v = self._versions()
        nxt = (v[-1] + 1) if v else 1
        merged = A.merge_current(self.state(), batch)
        merged.write.mode("overwrite").parquet(os.path.join(self.path, f"version={nxt}"))

    def current(self) -> DataFrame:
        s = self.state()
        if s is None:
            raise ValueError("current-state table is empty")
        return A.current_from_state(s)


def site_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: rows, distinct rows, distinct admissions and re-sent admissions."""
    return A.site_row_counts(_admissions(spark, data_dir))


SITE_ROW_COUNTS_SQL = """
WITH per_load AS (SELECT site_code, hadm_id, loaded_at, count(*) AS n FROM admissions GROUP BY ALL),
per_adm AS (SELECT site_code, hadm_id, sum(n) AS n_rows, count(*) AS n_distinct FROM per_load GROUP BY ALL)
SELECT site_code, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_distinct) AS BIGINT) AS n_distinct_rows,
       count(*) AS n_admissions, count(*) FILTER (WHERE n_distinct >= 2) AS n_resent
FROM per_adm GROUP BY site_code
"""


def raw_value_counts(spark: SparkSession, data_dir: str, spec_id: int = 1) -> DataFrame:
    """Exact frequency of every raw text value of a spec's features (null its own value)."""
    spec = spec_of(spark, data_dir, spec_id)
    return E.value_counts(_admissions(spark, data_dir), list(dict.fromkeys(spec.feature)), null_as_empty=False)


RAW_VALUE_COUNTS_SQL = """
SELECT feature, value, count(*) AS n FROM (
  UNPIVOT (SELECT ethnicity_itemid, overall_payor_group_itemid, admission_type_itemid,
                  sex, hospital_expire_flg, stay, freq FROM admissions)
  ON COLUMNS(*) INTO NAME feature VALUE value) GROUP BY ALL
UNION ALL
SELECT feature, NULL, count(*) FROM (
  SELECT unnest(['ethnicity_itemid','overall_payor_group_itemid','admission_type_itemid',
                 'sex','hospital_expire_flg','stay','freq']) AS feature,
         unnest([ethnicity_itemid, overall_payor_group_itemid, admission_type_itemid,
                 sex, hospital_expire_flg, stay, freq]) AS v FROM admissions) WHERE v IS NULL GROUP BY ALL
"""


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorical feature's distinct values numbered from 0 in binary order."""
    return E.category_dictionary(_admissions(spark, data_dir), CATEGORICAL)


CATEGORY_DICTIONARY_SQL = """
WITH v AS (
  SELECT DISTINCT unnest(['ethnicity_itemid','overall_payor_group_itemid','admission_type_itemid']) AS feature,
         unnest([coalesce(ethnicity_itemid,''), coalesce(overall_payor_group_itemid,''), coalesce(admission_type_itemid,'')]) AS value
  FROM admissions)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "C") - 1 AS INTEGER) AS idx FROM v
"""


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values indexed by descending frequency, ties by value."""
    return E.frequency_index(_admissions(spark, data_dir), CATEGORICAL)


FREQUENCY_INDEX_SQL = """
WITH v AS (
  SELECT unnest(['ethnicity_itemid','overall_payor_group_itemid','admission_type_itemid']) AS feature,
         unnest([coalesce(ethnicity_itemid,''), coalesce(overall_payor_group_itemid,''), coalesce(admission_type_itemid,'')]) AS value
  FROM admissions),
c AS (SELECT feature, value, count(*) AS n FROM v GROUP BY ALL)
SELECT feature, value, n, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value COLLATE "C") - 1 AS INTEGER) AS idx FROM c
"""


def distinct_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each categorical feature with the feature's one-hot width."""
    return E.distinct_values(_admissions(spark, data_dir), CATEGORICAL).withColumn("width", F.col("width").cast("long"))


DISTINCT_CATEGORY_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT unnest(['ethnicity_itemid','overall_payor_group_itemid','admission_type_itemid']) AS feature,
         unnest([coalesce(ethnicity_itemid,''), coalesce(overall_payor_group_itemid,''), coalesce(admission_type_itemid,'')]) AS value
  FROM admissions)
SELECT feature, value, count(*) OVER (PARTITION BY feature) AS width FROM v
"""


def approx_category_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct count of each categorical feature, flagged when too wide to one-hot."""
    return E.category_widths(_admissions(spark, data_dir), [*CATEGORICAL, "site_code"])


def one_hot_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission type one-hot encoded per distinct row, slots by frequency over all rows."""
    adm = _admissions(spark, data_dir)
    col = "admission_type_itemid"
    index, widths = E.checked_frequency_index(adm, [col])
    rows = A.distinct_rows(adm).select(*A.ROW_KEY, col)
    return E.one_hot(rows, col, index, widths[col], "vec").select(*A.ROW_KEY, "vec")


ONE_HOT_ADMISSION_TYPE_SQL = """
WITH c AS (SELECT coalesce(admission_type_itemid, '') AS value, count(*) AS n FROM admissions GROUP BY 1),
i AS (SELECT value, row_number() OVER (ORDER BY n DESC, value COLLATE "C") - 1 AS idx, count(*) OVER () AS width FROM c),
d AS (SELECT DISTINCT ON (hadm_id, loaded_at) hadm_id, loaded_at, coalesce(admission_type_itemid, '') AS value FROM admissions)
SELECT d.hadm_id, d.loaded_at,
  list_transform(range(i.width), lambda k: CASE WHEN k = i.idx THEN 1.0 ELSE 0.0 END) AS vec
FROM d JOIN i USING (value)
"""


def clean_points(admissions: DataFrame, spec: FeatureSpec, keep: list[str] | None = None) -> DataFrame:
    """Distinct admissions whose spec numerics are all finite doubles, ready to encode.

    Categorical null becomes ''.  Each numeric feature is kept twice: its raw
    text under its own name (profiles count raw text) and its value as
    ``<name>__value``.  ``keep`` lists extra columns to carry.
    """
    numeric = spec.numeric
    cats = spec.categorical_in_order
    keep = keep if keep is not None else ["hadm_id", "loaded_at", "site_code"]
    d = A.distinct_rows(admissions).filter(A.first_failing_numeric(numeric).isNull()) if numeric else A.distinct_rows(admissions)
    return d.select(
        *keep,
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cats],
        *[F.col(c) for c in numeric],
        *[finite_double(c).alias(f"{c}__value") for c in numeric],
    )


def encode_points(points: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, DataFrame]:
    """Add ``features`` to clean points: numerics, then one-hot blocks by frequency.

    Returns the encoded rows and the frequency dictionary (fitted once on
    all given rows).
    """
    cats = spec.categorical_in_order
    points = points.checkpoint(eager=True)
    dictionary, widths = E.checked_frequency_index(points, cats) if cats else (None, {})
    encoded = E.assemble(points, [f"{c}__value" for c in spec.numeric], cats, dictionary, widths)
    return encoded, dictionary


def encode_kinds(rows: DataFrame, spec: FeatureSpec, group_cols: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame | None]:
    """Clean rows with equal features as one: their ``features`` vector and their number, ``_rows``.

    Rows are many and vectors are wide, so only kinds of rows get a vector.  Also
    returns the frequency dictionary, fitted on all rows.
    """
    cats, numbers = spec.categorical_in_order, [f"{c}__value" for c in spec.numeric]
    dictionary, widths = E.checked_frequency_index(rows, cats) if cats else (None, {})
    kinds = rows.groupBy(*group_cols, *dict.fromkeys(spec.feature), *numbers).agg(F.count(F.lit(1)).alias("_rows"))
    return E.assemble(kinds, numbers, cats, dictionary, widths).checkpoint(), dictionary


def assembled_feature_vectors(spark: SparkSession, data_dir: str, spec_id: int = 1) -> DataFrame:
    """The clustering vector of every clean admission (unscaled numerics, then one-hot blocks)."""
    spec = spec_of(spark, data_dir, spec_id)
    pts = clean_points(_admissions(spark, data_dir), spec, keep=list(A.ROW_KEY))
    encoded, _ = encode_points(pts, spec)
    return encoded.select(*A.ROW_KEY, "features")


def record_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and the three categoricals of each distinct admission joined by commas."""
    d = A.distinct_rows(_admissions(spark, data_dir))
    label = F.concat_ws(
        ",", F.col("hadm_id").cast("string"), *[F.coalesce(F.col(c), F.lit("")) for c in CATEGORICAL]
    )
    return d.select(*A.ROW_KEY, label.alias("label"))


RECORD_LABELS_SQL = """
SELECT DISTINCT hadm_id, loaded_at,
  concat_ws(',', CAST(hadm_id AS VARCHAR), coalesce(ethnicity_itemid,''), coalesce(overall_payor_group_itemid,''),
            coalesce(admission_type_itemid,'')) AS label
FROM admissions
"""


def spec_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spec's features with role and vector position (numerics first)."""
    return feature_roles(table(spark, data_dir, "feature_specs"))


def feature_spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spec's first problem, checked against the landed files' header fields."""
    lines = table(spark, data_dir, "admission_lines").select("file_name", "line_no", "value")
    known = file_headers(lines).select(F.explode(csv_fields("header")).alias("name")).distinct()
    return spec_validation(table(spark, data_dir, "feature_specs"), known)
