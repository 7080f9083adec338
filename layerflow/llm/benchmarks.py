"""Benchmark items that leaked into documents, whole or nearly so.

Every window of an item's length that shares a shingle with the item gets a SimHash fingerprint.
An index over blocks of the fingerprints' bits finds all items within a Hamming radius: if two
fingerprints differ in at most ``RADIUS`` bits, some block of theirs differs in one bit at most.
Those items are compared exactly with the window, shingle by shingle with their multiplicity.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.shared import in_slices
from layerflow.llm.shingles import shingle_hashes, word_hashes

WORDS = 5
SIMILARITY = 0.8
#: Fingerprints of bags with a similarity of 0.8 differ in about 10 of 64 bits, with a deviation of 3.
BITS, RADIUS, BLOCKS = 64, 23, 12
#: The benchmark goes to the executors in parts of about so many bytes of text.
PART_BYTES = 8 << 20

#: ASCII characters other than letters and digits separate words.
_SEPARATE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_EDGES = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's five-word shingles in order, without regard to case and marks; a shorter text is one shingle."""
    return shingle_hashes(word_hashes(text.lower().encode().translate(_SEPARATE).decode()), WORDS)


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` shingles: each bit is the majority of the shingles' bits."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    majority = 2 * (sums[size:] - sums[:-size]) > size
    return np.packbits(majority, axis=1).view("<u8").ravel()


def overlap(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class Benchmark:
    """Items that can be looked up by shingle and by fingerprint."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids, self.bags, prints = [], [], []
        self.holders: dict[int, set[int]] = defaultdict(set)
        for item, text in items:
            hashes = shingles(text)
            if len(hashes):
                for x in hashes.tolist():
                    self.holders[x].add(len(self.ids))
                self.ids.append(item)
                self.bags.append(Counter(hashes.tolist()))
                prints.append(int(fingerprints(hashes, len(hashes))[0]))
        self.prints = prints
        self.known = np.array(sorted(self.holders), np.uint64)
        self.seen = np.zeros(1 << 20, bool)  # rules out most shingles with one look
        self.seen[self.known & np.uint64(0xFFFFF)] = True
        self.blocks: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(BLOCKS)]
        for number, value in enumerate(prints):
            for block, (low, high) in zip(self.blocks, zip(_EDGES, _EDGES[1:])):
                own = (value >> low) & ((1 << (high - low)) - 1)
                for near in [own, *(own ^ (1 << i) for i in range(high - low))]:
                    block[near].append(number)

    def near(self, value: int) -> set[int]:
        """All items whose fingerprint differs from ``value`` in at most ``RADIUS`` bits."""
        found = set()
        for block, (low, high) in zip(self.blocks, zip(_EDGES, _EDGES[1:])):
            found.update(block.get((value >> low) & ((1 << (high - low)) - 1), ()))
        return {i for i in found if (self.prints[i] ^ value).bit_count() <= RADIUS}

    def leaks(self, text: str) -> dict[int, float]:
        """Similarity of each item to the window most like it, where that reaches the threshold."""
        hashes = shingles(text)
        places = np.flatnonzero(self.seen[hashes & np.uint64(0xFFFFF)])
        if not len(places):
            return {}
        nearest = np.minimum(np.searchsorted(self.known, hashes[places]), len(self.known) - 1)
        places = places[self.known[nearest] == hashes[places]]
        hits: dict[int, list[int]] = defaultdict(list)  # places by the size of the items that share them
        for place in places.tolist():
            for size in {self.bags[i].total() for i in self.holders[int(hashes[place])]}:
                hits[size].append(place)
        best: dict[int, float] = {}
        for item_size, shared in hits.items():
            size = min(item_size, len(hashes))
            # Windows that hold a shared place start in a range before it; ranges are added up by their ends.
            last = np.minimum(shared, len(hashes) - size)
            first = np.maximum(np.array(shared) - size + 1, 0)
            open_ranges = np.bincount(first, minlength=len(hashes) + 1) - np.bincount(last + 1, minlength=len(hashes) + 1)
            starts = np.flatnonzero(np.cumsum(open_ranges))
            # Bags this similar share more than this part of their shingles.
            held = np.searchsorted(shared, starts + size) - np.searchsorted(shared, starts)
            for start in starts[held >= SIMILARITY / (1 + SIMILARITY) * size].tolist():
                window = hashes[start : start + size]
                near = self.near(int(fingerprints(window, size)[0]))
                bag = Counter(window.tolist()) if near else None
                for item in near:
                    alike = overlap(bag, self.bags[item])
                    if alike >= SIMILARITY and alike > best.get(self.ids[item], 0):
                        best[self.ids[item]] = alike
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_ids, similarity`` for every row of ``docs (doc_id, text)``.

    ``item_ids`` lists the items of ``benchmark (item_id, text)`` found in the text, in order, and
    ``similarity`` is the largest of theirs (null: none found). An item of fewer than five
    words is found where it is the whole text, as within longer ones it would match common phrases.
    Null texts and items, and those without words, match nothing. Repeated rows are judged alike, and
    other columns are ignored. Benchmarks too large to be
    sent at once are taken in parts, each against all documents.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).selectExpr("cast(item_id as long) item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // PART_BYTES
    found = docs.selectExpr("cast(doc_id as long) doc_id", "text", "cast(array() as array<long>) item_ids", "cast(null as double) similarity")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found = _add_leaks(found, Benchmark([(x["item_id"], x["text"]) for x in own.collect()]))
    return found.select("doc_id", F.array_sort(F.array_distinct("item_ids")).alias("item_ids"), "similarity")


def _add_leaks(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(benchmark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            ids, alike = [], []
            for text, item_ids, similarity in zip(*(batch.column(c).to_pylist() for c in ("text", "item_ids", "similarity"))):
                found = sent.value.leaks(text or "")
                ids.append([*item_ids, *found])
                alike.append(max([x for x in (similarity, *found.values()) if x is not None], default=None))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(ids, pa.list_(pa.int64())), pa.array(alike, pa.float64())],
                ["doc_id", "text", "item_ids", "similarity"],
            )

    return docs.mapInArrow(run, docs.schema)
