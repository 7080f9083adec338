"""Helpers that several corpus jobs use: stored intermediate tables and bounded caches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.storage import scratch_dir


#: Texts and shingle sets are long, so few rows are read at once, and few go to Python, where they take several times as much.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m", "spark.sql.parquet.columnarReaderBatchSize": "512"}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs inside reads and sends small batches; the session's own settings are put back afterwards."""
    before = {name: spark.conf.get(name) for name in SMALL_BATCHES}
    try:
        for name, value in SMALL_BATCHES.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once, as Parquet in the cluster's shared folder, and read back.

    The copy outlives the executors that made it, gives the planner its real size, and is
    deleted by the file system client when the application ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    with small_batches(spark):
        df.write.parquet(path)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(location)
    return spark.read.schema(df.schema).parquet(path)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task makes of them fits in memory."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


#: Up to so many ids, of 8 bytes each, are sent to every executor.
BROADCAST_IDS = 1_000_000


def rows_with_ids(docs: DataFrame, ids: DataFrame, found: bool = True) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among the stored, distinct ``ids (doc_id)``, or is not.

    A short list goes to the documents; for a longer one both sides are shuffled by id. Rows
    without an id are in no list.
    """
    short = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if short else ids, "doc_id", "left_semi" if found else "left_anti")


class Recent(dict):
    """Values of a function by argument; keeps between ``limit`` and twice as many of the latest.

    When ``limit`` new values have been added, the generation before them is let go. Values that
    are still in use are copied from the old generation, so frequent arguments stay.
    """

    def __init__(self, compute: Callable, limit: int = 300_000) -> None:
        super().__init__()
        self._compute, self._limit, self._old = compute, limit, {}

    def forget(self) -> None:
        """Lets go of all values, for a worker that may be idle or do other work from now on."""
        self.clear()
        self._old = {}

    def __missing__(self, key):
        value = self._old.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._limit:
            self._old = dict(self)
            self.clear()
        self[key] = value
        return value
