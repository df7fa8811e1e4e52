"""Repeated points, wide columns, big totals, time zones and reused folders."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from segtree.functions.text import utc_date
from segtree.operators import encoding, kmeans, report


def test_start_centres_look_past_repeated_points(spark):
    points = spark.range(240).select(F.array((F.col("id") % 6).cast("double"), F.lit(1.0)).alias("features"))
    assert kmeans.kmeans_fit(points, k=5).count() == 5


def test_dictionaries_take_any_number_of_values(spark):
    rows = spark.range(3003).select(F.format_string("v%04d", F.col("id") % 1001).alias("c"))
    found = {r.value: r.idx for r in encoding.category_dictionary(rows, ["c"]).collect()}
    assert found == {f"v{i:04d}": i for i in range(1001)}
    found = {r.value: r.idx for r in encoding.frequency_index(rows.union(rows.where("c = 'v0500'")), ["c"]).collect()}
    assert found["v0500"] == 0 and found["v0000"] == 1 and len(found) == 1001


def test_shares_are_exact_for_large_totals(spark):
    n = 10**16 // 200 * 3 - 1  # just below one and a half percent
    rows = spark.createDataFrame([("r", "f", "a", n), ("r", "f", "b", 10**16 - n)], "node_id string, feature string, value string, n long")
    assert {r.value: r.pct for r in report.value_shares(rows, []).collect()} == {"a": 1, "b": 99}


def test_utc_date_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        day = spark.sql("select timestamp '2020-01-01 20:00:00 UTC' as t").select(utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == dt.date(2020, 1, 1)
