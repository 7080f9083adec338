"""Documents drawn by how much they resemble a target corpus.

Features are runs of one to three words, hashed into buckets. A bucket gains from being more
frequent in the target than in the documents, and a document weighs the sum of its features'
gains. Adding Gumbel noise to the weights and keeping the largest scores draws without replacement,
with chances in proportion to the exponential of the weights. The noise comes from a hash of the id,
so a draw can be repeated.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.shared import in_slices, stored

BUCKETS = 10_000
LONGEST_RUN = 3
#: Words are digits, a to z and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Draws are for so many thousandths of a gain's unit.
SCALE = 1000

_FOLD = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Longer texts are split piece by piece, which bounds the memory.
_PIECE = re.compile(rb".{1,1048576}[^ ]*", re.DOTALL)


@functools.cache
def _splitter():
    """An untrained pre-tokenizer that returns the words of a text with their offsets."""
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(WORD), "removed", invert=True).pre_tokenize_str


def feature_buckets(text: str) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the bucket of every run of up to three of them.

    A feature is its words joined by one space, with A-Z in lower case; its bucket is the checksum of
    its UTF-8 bytes modulo the number of buckets.
    """
    # With one space between words, a run of words is what lies between two offsets. Each byte is
    # given to the splitter as one character, so offsets count bytes.
    data = b" ".join(text.encode().translate(_FOLD).split())
    words, starts, ends, found = 0, [], [], [np.zeros(0, np.uint16)]
    for piece in _PIECE.finditer(data):
        known, base = len(starts), piece.start()
        for _, (start, end) in _splitter()(piece[0].decode("latin-1")):
            starts.append(base + start)
            ends.append(base + end)
        words += len(starts) - known
        sums = []
        for length in range(1, LONGEST_RUN + 1):
            first = max(0, known - length + 1)  # runs that end before this piece are counted already
            sums += [crc32(data[a:b]) for a, b in zip(starts[first:], ends[first + length - 1 :])]
        found.append((np.array(sums, np.uint32) % BUCKETS).astype(np.uint16))
        starts, ends = starts[1 - LONGEST_RUN :], ends[1 - LONGEST_RUN :]
    return words, np.concatenate(found)


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, buckets`` for every row of ``docs (doc_id, text)``, with the buckets as 16-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [feature_buckets(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in rows], pa.int64()), pa.array([x.tobytes() for _, x in rows], pa.binary())],
                ["doc_id", "n_words", "buckets"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_words long, buckets binary")


def _histogram(features: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket. Each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in in_slices(batches):
            counts += np.bincount(np.frombuffer(b"".join(batch.column("buckets").to_pylist()), np.uint16), minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held])], ["bucket", "n"])

    sums = features.select("buckets").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in sums.collect():  # one row a bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down; one feature is added to every bucket."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(x)) for x in ratios], np.int64)


def noise(doc_id: int, seed: int) -> int:
    """Gumbel noise in thousandths, rounded down, by a hash of the id."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _scores(features: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            held = [np.frombuffer(x, np.uint16) for x in batch.column("buckets").to_pylist()]
            weights = [int(gains[x].sum()) for x in held]
            scores = [None if i is None else w + noise(i, seed) for i, w in zip(batch.column("doc_id").to_pylist(), weights)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("n_words"), pa.array([len(x) for x in held], pa.int64()),
                    pa.array(weights, pa.int64()), pa.array(scores, pa.int64()),
                ],
                ["doc_id", "n_words", "n_features", "weight", "score"],
            )

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs (doc_id, text)``.

    ``target (text)`` is the corpus to resemble. Of the documents with ``least_words`` words, the
    ``percent`` with the highest scores are drawn, and ``rank`` numbers them from 1; ties go to the
    smaller doc_id, and ``rank`` is null for all others. A null text has no features and weighs 0. A
    row without an id counts in the statistics, but has no score and is never drawn. Repeated rows
    count and are drawn each for itself. Other columns are ignored.
    """
    features = stored(_features(docs), "resampling-features")
    aim = _histogram(_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text")))
    scored = stored(_scores(features, bucket_gains(_histogram(features), aim), seed), "resampling-scores")
    able = F.coalesce(F.col("score").isNotNull() & (F.col("n_words") >= least_words), F.lit(False))
    # Ranges of the order are numbered each for itself, and then moved by what comes before them.
    order = [F.col("score").desc(), F.col("doc_id")]
    ranges = stored(
        scored.where(able).repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "resampling-ranges"
    )
    sizes = ranges.groupBy("range").count().orderBy("range").collect()  # one row a partition
    drawn, before = percent * sum(n for _, n in sizes) // 100, 0
    starts = []
    for number, n in sizes:
        starts.append((number, before))
        before += n
    moved = F.broadcast(docs.sparkSession.createDataFrame(starts, "range int, before long"))
    rank = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = ranges.join(moved, "range").withColumn("rank", rank).select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.unionByName(scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))
