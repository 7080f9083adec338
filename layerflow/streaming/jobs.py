"""Structured Streaming versions of the layer jobs.

Each function takes a streaming DataFrame (raw rows, or landing file rows
``path, modified_at, length, content``), a checkpoint folder and output folders, and
starts the query. Progress and state live in the checkpoint, so a stopped query
restarted with the same checkpoint neither loses nor repeats input:

* row outputs use Spark's file sink, whose commit log makes them exactly-once;
* running totals are re-emitted whole each micro-batch (complete mode) into a new
  folder of their own, which is listed once it is complete; :func:`latest_totals` reads
  the newest one listed, so a stopped or replayed micro-batch does no harm and nothing is
  ever overwritten or deleted.

``available_now=True`` processes everything available and stops, which is how a
scheduled job drains a landing area; otherwise the query keeps running.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from layerflow.functions.stamps import utc_text
from layerflow.jobs.landing import folder_totals
from layerflow.operators.landing import bad_records, good_records, parse_landing, source_of

# The per-key state function runs in Python workers; ship it by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How long after an emitted delivery of a record further deliveries count as copies.
DEDUPE_WINDOW = "7 days"
_DEDUPE_WINDOW_MS = 7 * 24 * 3600 * 1000


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# Columns of Spark's binary-file source.
_BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def landing_stream(spark: SparkSession, uri: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of an ingress folder as they land, as file rows (empty files carry no
    records and are skipped by the file source)."""
    reader = (
        spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(uri).selectExpr("path", "modificationTime AS modified_at", "length", "content")


def enrich_stream(raw: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stamp raw rows as they arrive and append them to enriched exactly once.

    ``date`` is the UTC time of the micro-batch that carried the row, as text; the
    timestamp is fixed per micro-batch by Spark.
    """
    stamped = raw.withColumn("date", utc_text(F.current_timestamp()))
    writer = stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return _start(writer.outputMode("append"), available_now)


DEDUPED_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)
# State of one hash bucket of record ids: the live records, the landing time (ns) of
# each one's last emitted delivery, and the newest landing time the bucket has seen.
_DEDUPE_STATE = T.StructType(
    [
        T.StructField("rec_ids", T.ArrayType(T.LongType())),
        T.StructField("last_emitted_ns", T.ArrayType(T.LongType())),
        T.StructField("newest_ns", T.LongType()),
    ]
)


def _first_deliveries(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a delivery unless one of the same record was emitted at most the window before it.

    Called once per bucket of record ids per micro-batch with all of the bucket's new
    rows. A record is forgotten once the bucket's newest landing time is two windows
    past its last emitted delivery: any later row lands at most one window before
    the watermark, so it is more than a window after that delivery and is emitted
    either way. A bucket without new rows is forgotten as a whole at that time. Times are
    the session's wall-clock nanoseconds, so the session time zone should be UTC.
    """
    if state.hasTimedOut:
        state.remove()
        return
    window_ns = _DEDUPE_WINDOW_MS * 1_000_000
    frames = [f for f in batches if len(f)]
    if not frames:
        return
    if state.exists:
        ids, lasts, newest = state.get
        last = dict(zip(ids, lasts))
    else:
        last, newest = {}, None
    rows = pd.concat(frames, ignore_index=True).sort_values(["rec_id", "landed_at", "batch_id"], kind="stable")
    stamps = rows["landed_at"].to_numpy(dtype="datetime64[ns]").astype("int64")
    keep = []
    for i, (rec, ts) in enumerate(zip(rows["rec_id"].to_numpy(), stamps)):
        seen = last.get(rec)
        if seen is None or ts - seen > window_ns:
            keep.append(i)
            last[rec] = int(ts)
    newest = int(stamps.max()) if newest is None else max(newest, int(stamps.max()))
    live = {k: v for k, v in last.items() if v >= newest - 2 * window_ns}
    state.update((list(map(int, live)), list(live.values()), newest))
    state.setTimeoutTimestamp(max(newest // 1_000_000 + 2 * _DEDUPE_WINDOW_MS, state.getCurrentWatermarkMs() + 1))
    if keep:
        yield rows.iloc[keep][DEDUPED_SCHEMA.names]


def dedupe_stream(
    raw: DataFrame, output: str, checkpoint: str, available_now: bool = True, buckets: int = 256
) -> StreamingQuery:
    """Drop re-deliveries of a record within the window after its last emitted delivery.

    Rows are grouped by a hash bucket of rec_id, so the Python state function runs once
    per bucket and micro-batch rather than once per record; each bucket's state holds
    only records whose last emitted delivery is recent enough to matter (at most two
    windows behind the bucket's newest row), so it stays bounded. At most ``buckets`` tasks
    work at once, so a large cluster wants several for each of its cores; a checkpoint keeps
    the number it began with. Event-time timeouts make Spark drop rows behind the watermark
    (landing time minus the window) before the state function sees them.
    """
    keyed = (
        raw.select(*DEDUPED_SCHEMA.names)
        .withWatermark("landed_at", DEDUPE_WINDOW)
        .withColumn("bucket", F.pmod(F.xxhash64("rec_id"), F.lit(buckets)))
    )
    deduped = keyed.groupBy("bucket").applyInPandasWithState(
        _first_deliveries,
        DEDUPED_SCHEMA,
        _DEDUPE_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    writer = deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return _start(writer.outputMode("append"), available_now)


def _totals_writer(output: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.parquet(f"{output}/totals/{attempt}")
        done = batch.sparkSession.range(1).select(F.lit(epoch_id).cast("long").alias("batch"), F.lit(attempt).alias("attempt"))
        done.write.mode("append").parquet(f"{output}/complete")

    return write


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The running totals of the newest micro-batch that a totals stream has written completely."""
    (attempt,) = spark.read.parquet(f"{output}/complete").agg(F.max_by("attempt", F.struct("batch", "attempt"))).first()
    return spark.read.parquet(f"{output}/totals/{attempt}")


def landing_counts_stream(files: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running files, bytes and modification range per landing folder."""
    totals = folder_totals(files.select("path", "length", "modified_at"))
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _start(writer.foreachBatch(_totals_writer(output)), available_now)


def quarantine_counts_stream(files: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of bad landing records per source system and reason."""
    bad = bad_records(parse_landing(files))
    counts = bad.groupBy(source_of(F.col("path")).alias("source"), "reason").agg(F.count(F.lit(1)).alias("n_records"))
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _start(writer.foreachBatch(_totals_writer(output)), available_now)


def landing_to_raw_stream(
    files: DataFrame, raw_output: str, quarantine_output: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Load landing files into raw as they arrive, quarantining bad records.

    Two file-sink queries over the same file stream, each with its own checkpoint
    under ``checkpoint``, store good and bad records exactly once across restarts.
    There is no watermark: files that land late are loaded like any other.
    """
    parsed = parse_landing(files)
    good = (
        good_records(parsed).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/raw").option("path", raw_output)
    )
    bad = (
        bad_records(parsed).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/quarantine").option("path", quarantine_output)
    )
    return _start(good, available_now), _start(bad, available_now)
