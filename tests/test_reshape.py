"""Reshaping operators on small hand-built tables, including nulls and ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from servicelens.operators import reshape


def test_to_long_keeps_nulls_and_ordinals(spark):
    df = spark.createDataFrame([("k1", "1", None)], "k string, a string, b string")
    rows = [tuple(r) for r in reshape.to_long(df, ["k"], ["a", "b"], ordinal="pos").collect()]
    assert rows == [("k1", "a", "1", 1), ("k1", "b", None, 2)]


def test_to_wide_round_trip_and_repeated_cells(spark):
    df = spark.createDataFrame([("k1", "1", None), ("k2", "3", "4")], "k string, a string, b string")
    back = reshape.to_wide(reshape.to_long(df, ["k"], ["a", "b"]), ["k"], "name", "value", ["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    dup = spark.createDataFrame([("k", "a", "1"), ("k", "a", "2")], "k string, name string, value string")
    with pytest.raises(ValueError, match="repeated"):
        reshape.to_wide(dup, ["k"], "name", "value", ["a"])


def test_explode_list(spark):
    df = spark.createDataFrame([("s", " A, B,,C "), ("t", None)], "k string, ids string")
    raw = [r.ids for r in reshape.explode_list(df, "ids").collect()]
    assert raw == [" A", " B", "", "C "]
    assert [r.ids for r in reshape.explode_list(df, "ids", trim=True).collect()] == ["A", "B", "C"]


def test_latest_per_key_with_and_without_ties(spark):
    df = spark.createDataFrame([("p", "2022-2023", "b"), ("p", "2023-2024", "z"),
                                ("p", "2023-2024", "a"), ("q", None, "x")],
                               "k string, fy string, name string")
    one = sorted(tuple(r) for r in reshape.latest_per_key(df, ["k"], "fy").collect())
    assert one == [("p", "2023-2024", "a"), ("q", None, "x")]
    ties = reshape.latest_per_key(df, ["k"], "fy", ties=True).where("k = 'p'").count()
    assert ties == 2


def test_key_sets_and_numeric_ids(spark):
    a = spark.createDataFrame([("1",), ("2",), ("2",)], "k string")
    b = spark.createDataFrame([("2",), ("3",)], "k string")
    assert [r.k for r in reshape.common_keys(a, b, ["k"]).collect()] == ["2"]
    only_a, only_b = reshape.exclusive_keys(a, b, ["k"])
    assert [r.k for r in only_a.collect()] == ["1"] and [r.k for r in only_b.collect()] == ["3"]
    ids = spark.createDataFrame([("SRV12",), ("STAN7",), ("42",), ("X1",)], "v string")
    got = [r[0] for r in ids.select(F.expr(reshape.numeric_id_sql("v"))).collect()]
    assert got == [12, 7, 42, None]
