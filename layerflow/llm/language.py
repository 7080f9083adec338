"""Language identification by the nearest centroid.

A text is a vector of hashed three-byte sequences of its lower-cased letters, weighted by
TF-IDF and scaled to length one. Each language has a few centroids, found by clustering a bounded
sample of its labelled texts. The centroid with the largest cosine gives the language. A text much
further from it than the language's own texts of its length are is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.shared import in_slices, small_batches

FEATURES = 1 << 13
#: At most so many labelled texts of each language are learned from, chosen by a hash of their ids.
SAMPLE_PER_LANGUAGE = 300
CENTROIDS = 3
#: A text is rejected below this share of the cosine that all but ``FAR`` of the language's texts of its length reach.
REJECT_BELOW = 0.5
FAR = 0.05
#: Short texts are further from any centroid, so lengths are told apart, by powers of two of the features held.
LENGTHS = FEATURES.bit_length()
#: Lengths with fewer texts also take the next shorter ones. Where these are too few as well, nothing is rejected.
TEXTS_PER_LENGTH = 30
UNKNOWN = "und"

#: Letters of any language keep their bytes; all other ASCII characters become one separator.
_FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def features(text: str) -> np.ndarray:
    """``log(1 + count)`` of each hashed three-byte sequence of the whole text."""
    folded = _FOLD[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    codes = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    codes = codes[codes != 0x202020]
    hashed = (codes * np.uint32(2654435761)) >> np.uint32(32 - 13)
    return np.log1p(np.bincount(hashed, minlength=FEATURES)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of unit length, the language of each, and the cosines below which it rejects, by length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine from 0 to 1, and whether the text is too far from what was learned."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        held = features(text)
        cosines = self.centroids @ _unit(held * self.idf)
        best = int(np.argmax(cosines))
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], score, bool(score < self.least[best, _length(np.count_nonzero(held))])


def _length(held: int) -> int:
    return max(int(held).bit_length() - 1, 0)


def _bounds(cosines: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The least cosine of each length, from those of a language's texts to their nearest centroids.

    It is 0 for lengths at which too few texts are known to tell.
    """
    order = np.argsort(held, kind="stable")
    cosines, lengths = cosines[order], np.array([_length(x) for x in held[order]])
    least = np.zeros(LENGTHS)
    for length in range(LENGTHS):
        start, end = np.searchsorted(lengths, [length, length + 1])
        near = cosines[max(0, min(start, end - TEXTS_PER_LENGTH)):end]
        if len(near) >= TEXTS_PER_LENGTH:
            least[length] = REJECT_BELOW * np.quantile(near, FAR)
    return least


def _cluster(rows: np.ndarray, count: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; each further seed is the row furthest from the seeds before it.

    Returns the centroids and the cosine between each row and its nearest one.
    """
    seeds = [_unit(rows.mean(axis=0))]
    while len(seeds) < min(count, len(rows)):
        seeds.append(rows[np.argmin(np.max(rows @ np.array(seeds).T, axis=1))])
    centroids = np.array(seeds)
    for _ in range(rounds):
        nearest = np.argmax(rows @ centroids.T, axis=1)
        centroids = np.array([_unit(rows[nearest == i].mean(axis=0)) if (nearest == i).any() else c for i, c in enumerate(centroids)])
    nearest = np.argmax(rows @ centroids.T, axis=1)
    used = np.unique(nearest)
    return centroids[used], (rows @ centroids[used].T).max(axis=1)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learns from ``labelled (doc_id, text, lang)``; rows with a null text or language are ignored.

    The driver receives at most ``SAMPLE_PER_LANGUAGE`` vectors of each language.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_PER_LANGUAGE).select("doc_id").distinct()
    )

    def to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [features(x) for x in batch.column("text").to_pylist()]
            held = [np.flatnonzero(x) for x in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang"),
                    pa.array([x.astype(np.uint16).tobytes() for x in held], pa.binary()),
                    pa.array([r[x].tobytes() for r, x in zip(rows, held)], pa.binary()),
                ],
                ["lang", "places", "values"],
            )

    # The chosen ids are bounded by the sample size, so they are small enough to broadcast.
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    with small_batches(labelled.sparkSession):
        found = sample.select("lang", "text").mapInArrow(to_vectors, "lang string, places binary, values binary").collect()
    rows = np.zeros((len(found), FEATURES), np.float32)
    for row, x in zip(rows, found):
        row[np.frombuffer(x["places"], np.uint16)] = np.frombuffer(x["values"], np.float32)
    labels = np.array([x["lang"] for x in found], dtype=object)
    idf = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _unit(rows * idf)
    languages, centroids, least = [], [np.zeros((0, FEATURES), np.float32)], [np.zeros((0, LENGTHS))]
    for language in sorted(set(labels)):
        own = rows[(labels == language) & (rows.any(axis=1))]
        if len(own):
            places, cosines = _cluster(own, CENTROIDS)
            languages += [language] * len(places)
            centroids.append(places.astype(np.float32))
            least += [_bounds(cosines, np.count_nonzero(own, axis=1))[None]] * len(places)
    return LanguageModel(idf, np.concatenate(centroids), languages, np.concatenate(least))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``docs (doc_id, text)``.

    A null text, or one without letters, gives ``und``, score 0 and a rejection. Only the text is
    looked at; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [sent.value.predict(x) for x in batch.column("text").to_pylist()]
            columns = list(zip(*found)) if found else [[], [], []]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean"
    )
