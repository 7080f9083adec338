"""Property tests: stored round trips keep every row, a table never differs from itself,
and swapping the inputs of a row diff mirrors it."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from layerflow.jobs.layers import multiset_diff
from layerflow.operators.diff import diff_rows
from layerflow.sinks import append
from layerflow.storage import scratch_dir
from layerflow.tables import TableSpec

SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("s", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

# Made-up text for the tests: quotes, separators, line breaks, spaces, accents, CJK.
_TEXT = st.text(alphabet=st.sampled_from(list('ab ,;"\'\t\n\r\\ÉéÅ漢 ')), max_size=12)
_ROW = st.tuples(
    st.integers(0, 20),
    st.one_of(st.none(), _TEXT),
    st.one_of(st.none(), st.integers(-(2**40), 2**40)),
    st.one_of(st.none(), st.integers(0, 10**12).map(lambda us: datetime(2026, 1, 1) + timedelta(microseconds=us))),
)
_SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sorted(rows):
    return sorted(rows, key=repr)


@_SETTINGS
@given(rows=st.lists(_ROW, max_size=15), fmt=st.sampled_from(["parquet", "json", "csv"]))
def test_round_trip_keeps_rows(spark, rows, fmt):
    spec = TableSpec("t", SCHEMA, fmt, f"{scratch_dir(spark, 'prop')}/t", f"p_{uuid.uuid4().hex[:8]}")
    append(spark.createDataFrame(rows, SCHEMA), spec)
    back = [tuple(r) for r in spark.table(spec.qualified_name).collect()]
    assert _sorted(back) == _sorted(rows)


@_SETTINGS
@given(rows=st.lists(_ROW, max_size=15))
def test_table_never_differs_from_itself(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert multiset_diff(df, df).count() == 0


@_SETTINGS
@given(left=st.lists(_ROW, max_size=12), right=st.lists(_ROW, max_size=12))
def test_swapping_inputs_mirrors_the_diff(spark, left, right):
    lhs = spark.createDataFrame(left, SCHEMA)
    rhs = spark.createDataFrame(right, SCHEMA)
    forward = diff_rows(lhs, rhs, ["k"], ["s", "n", "ts"])
    backward = diff_rows(rhs, lhs, ["k"], ["s", "n", "ts"]).select(
        "k", "right_s", "left_s", "right_n", "left_n", "right_ts", "left_ts"
    )
    assert _sorted(map(tuple, forward.collect())) == _sorted(map(tuple, backward.collect()))
