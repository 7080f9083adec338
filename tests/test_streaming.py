"""Streaming jobs on small made-up streams, checked against plain Python."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import types as T

from layerflow.streaming.jobs import DEDUPED_SCHEMA, _totals_writer, dedupe_stream, enrich_stream, latest_totals


def _brute_force(rows):
    emitted, last = [], {}
    for rec, batch, ts, name, age in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        if rec not in last or ts - last[rec] > timedelta(days=7):
            emitted.append((rec, batch, ts, name, age))
            last[rec] = ts
    return sorted(emitted, key=str)


def _write_in_order(spark, rows, folder, chunks):
    """Write rows as ``chunks`` files in landing order, oldest first."""
    rows = sorted(rows, key=lambda r: r[2])
    size = -(-len(rows) // chunks)
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if part:
            spark.createDataFrame(part, DEDUPED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"chunk={i:03d}"))


def test_dedupe_stream_boundaries(spark):
    t0 = datetime(2026, 1, 5)
    day = timedelta(days=1)
    # Made-up deliveries for the test.
    rows = [
        (1, 10, t0, "a", 1), (1, 11, t0, "a2", 1),                 # equal time: smallest batch wins
        (1, 12, t0 + 7 * day, "a", 1),                             # exactly 7 days: a copy
        (1, 13, t0 + 7 * day + timedelta(microseconds=1), "a", 1),  # just over: emitted again
        (2, 20, t0 + day, "b", 2), (2, 21, t0 + 3 * day, "b", 2), (2, 22, t0 + 9 * day, "b", 2),
        (3, 30, t0 + 2 * day, None, None), (3, 31, t0 + 60 * day, None, None),  # long gap: state evicted
        (4, 40, t0 + 59 * day, "d", 4), (4, 41, t0 + 65 * day, "d", 4),
    ]
    rows += [(100 + i, 50, t0 + i * timedelta(hours=7), f"p{i}", i) for i in range(200)]
    root = tempfile.mkdtemp(prefix="layerflow-stream-test-")
    source = os.path.join(root, "source")
    _write_in_order(spark, rows, source, chunks=6)
    schema = T.StructType(list(DEDUPED_SCHEMA.fields) + [T.StructField("chunk", T.IntegerType())])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(source)
    q = dedupe_stream(stream, os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    got = sorted((tuple(r) for r in spark.read.parquet(os.path.join(root, "out")).select(*DEDUPED_SCHEMA.names).collect()), key=str)
    assert got == _brute_force(rows)


def test_late_copies_are_dropped(spark):
    """Deliveries made up for the test; the second run brings copies from behind the watermark."""
    t0, day = datetime(2026, 1, 5), timedelta(days=1)
    runs = [
        [(1, 1, t0, "a", 1), (2, 1, t0 + 60 * day, "b", 2)],
        [(1, 2, t0 + day, "a", 1), (3, 2, t0 + 2 * day, "c", 3), (2, 2, t0 + 61 * day, "b", 2), (2, 3, t0 + 90 * day, "b", 2)],
    ]
    root = tempfile.mkdtemp(prefix="layerflow-stream-test-")
    source = os.path.join(root, "source")
    for rows in runs:
        spark.createDataFrame(rows, DEDUPED_SCHEMA).write.mode("append").parquet(source)
        stream = spark.readStream.schema(DEDUPED_SCHEMA).parquet(source)
        dedupe_stream(stream, os.path.join(root, "out"), os.path.join(root, "checkpoint"), buckets=2).awaitTermination()
    got = spark.read.parquet(os.path.join(root, "out")).select("rec_id", "batch_id").collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 1), (2, 3)]


def test_totals_of_a_stopped_write_are_not_read(spark):
    root = tempfile.mkdtemp(prefix="layerflow-stream-test-")
    write = _totals_writer(root)
    write(spark.range(3), 0)
    write(spark.range(5), 1)
    spark.range(7).write.parquet(f"{root}/totals/stopped")
    assert latest_totals(spark, root).count() == 5


def test_enrich_stream_stamps_every_row_once(spark):
    root = tempfile.mkdtemp(prefix="layerflow-stream-test-")
    t0 = datetime(2026, 1, 5)
    rows = [(i, 1, t0 + timedelta(minutes=i), f"n{i}", i) for i in range(50)]
    source = os.path.join(root, "source")
    _write_in_order(spark, rows, source, chunks=3)
    schema = T.StructType(list(DEDUPED_SCHEMA.fields) + [T.StructField("chunk", T.IntegerType())])
    for _ in range(2):
        stream = spark.readStream.schema(schema).parquet(source)
        enrich_stream(stream.drop("chunk"), os.path.join(root, "out"), os.path.join(root, "checkpoint")).awaitTermination()
    out = spark.read.parquet(os.path.join(root, "out"))
    assert sorted(tuple(r) for r in out.drop("date").collect()) == sorted(rows)
    assert out.where("date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}$'").count() == 50
