"""Diffs by digests and landing files read in blocks, against the plain ways over the same rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from layerflow.operators.diff import changed_groups, diff_large, diff_rows
from layerflow.sources import read_input

COMPARED = ["name", "age", "gender", "country_code"]


def _rows(df) -> Counter:
    return Counter(map(str, df.collect()))


def test_diff_by_digests_equals_the_full_diff(spark, odd):
    snaps = read_input(spark, odd, "people_snapshots")
    first, last = snaps.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    left, right = (snaps.where(F.col("snapshot_date") == day).drop("snapshot_date") for day in (first, last))
    for n_groups in (1, 16, 1 << 16):
        assert _rows(diff_large(left, right, ["person_id"], COMPARED, n_groups)) == _rows(diff_rows(left, right, ["person_id"], COMPARED))
    assert diff_large(left, left, ["person_id"], COMPARED).isEmpty()


def test_few_changes_move_few_rows(spark):
    left = spark.range(50_000).selectExpr("id", "id % 7 AS value")
    right = left.where("id != 11").selectExpr("id", "if(id = 4711, NULL, value) AS value")
    moved = changed_groups(left, right, ["id"], ["value"])
    assert all(0 < side.count() < 20 for side in moved)
    assert sorted(map(tuple, diff_large(left, right, ["id"], ["value"]).collect())) == [(11, 4, None), (4711, 0, None)]


@pytest.mark.parametrize("kind, one, other", [
    ("array<int>", "array(1, NULL)", "array(NULL, 1)"),
    ("struct<a:int,b:int>", "named_struct('a', 1, 'b', NULL)", "named_struct('a', NULL, 'b', 1)"),
    ("string", "''", "NULL"),
    ("array<timestamp>", "array(timestamp'2026-01-01 00:00:00.000001')", "array(timestamp'2026-01-01 00:00:00.000002')"),
])
def test_digests_tell_nulls_apart(spark, kind, one, other):
    side = lambda x: spark.range(3).selectExpr("id", f"CAST({x} AS {kind}) AS value")
    assert diff_large(side(one), side(other), ["id"], ["value"]).count() == 3
    assert diff_large(side(one), side(one), ["id"], ["value"]).isEmpty()


def test_repeated_rows_count(spark):
    """Two copies of one row against two of another, with a NULL key among them; made up for the test."""
    side = lambda *rows: spark.createDataFrame(rows, "id int, value string")
    left, right = side((1, "a"), (1, "a"), (None, "x")), side((1, "b"), (1, "b"), (None, "y"))
    assert _rows(diff_large(left, right, ["id"], ["value"])) == _rows(diff_rows(left, right, ["id"], ["value"]))
