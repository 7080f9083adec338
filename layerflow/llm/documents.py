"""Near-duplicate documents: banded MinHash candidates, pruned by their posterior similarity.

Documents that share a band of their signatures are candidates. A candidate pair's signatures are
compared batch by batch, and the pair is dropped as soon as the chance that it is similar enough,
given the matches so far, falls below a chosen bound. What is left is verified on the full sets.

Only links that join groups matter, so candidates come in two steps: first each document with the
most similar of one document of each of its bands, then, across the groups found so far, every pair
that shares a band. A large group of copies thus costs a few comparisons a copy. Edited copies that
belong to no group have many shingles that no other document has, which bounds their similarity
to all others and leaves few of their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.shared import in_slices, rows_with_ids, stored
from layerflow.llm.shingles import distinct, mix, shingle_hashes, word_hashes
from layerflow.operators.identity import connected_components

#: A pair with a similarity of 0.8 shares none of the bands with a chance of 3 in a million.
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
BATCH = 32
#: With so many of its likeliest partners a document is compared in the first step.
NEAREST = 3
#: Groups of so many documents are compared with the rest in blocks of so many shingles, not by pairs.
LARGE, BLOCK = 128, 1_000_000
#: A pair is dropped once the chance that it reaches the threshold is below this.
MISS = 1e-5

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (HASHES, 1), np.uint32)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of the whole text; empty without words."""
    return distinct(shingle_hashes(word_hashes(text or ""), size))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that is not empty."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(folded), 2048):
        np.minimum(least, (folded[i : i + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def least_matches(threshold: float, miss: float = MISS) -> np.ndarray:
    """For each number of full batches, how many hashes must match for a pair to stay.

    With a uniform prior over the similarity, ``m`` matches of ``n`` leave a chance of less than
    ``miss`` that it is ``threshold`` or more, for every smaller ``m`` than the one returned. Hashes
    are compared by one byte, so a differing pair still matches once in 256.
    """
    similarity = (np.arange(20_000) + 0.5) / 20_000
    match = similarity + (1 - similarity) / 256
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            weight = m * np.log(match) + (n - m) * np.log1p(-match)
            weight = np.exp(weight - weight.max())
            if weight[similarity >= threshold].sum() >= miss * weight.sum():
                bounds.append(m)
                break
    return np.array(bounds)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bands, sketch``; the last three are null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            counts, digests, bands, sketches = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, size)
                counts.append(len(shingles))
                if not len(shingles):
                    digests.append(None), bands.append(None), sketches.append(None)
                    continue
                least = signature(shingles)
                banded = np.arange(BANDS, dtype=np.uint64)
                for column in least.reshape(BANDS, ROWS).T:
                    banded = mix(banded + column)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(banded.view(np.int64))
                sketches.append((least >> np.uint32(24)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def _likely(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` that survive the comparison of their sketches, with the number of matches."""
    bounds = least_matches(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("sketch_a", "sketch_b")
            )
            alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for i, bound in enumerate(bounds):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
                stays = matches >= bound
                alive, matches = alive[stays], matches[stays]
            kept = batch.take(pa.array(alive))
            yield pa.RecordBatch.from_arrays([kept.column("a"), kept.column("b"), pa.array(matches)], ["a", "b", "matches"])

    own = lambda side: sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    return pairs.join(own("a"), "a").join(own("b"), "b").mapInArrow(run, "a long, b long, matches long")


def _sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles``: the full set of each document in ``ids (doc_id)``, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [shingle_set(x, size).view(np.int64) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    texts = rows_with_ids(docs.selectExpr("cast(doc_id as long) doc_id", "text"), stored(ids.distinct(), "near-copies-ids"))
    return stored(texts.mapInArrow(run, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]), "near-copies-sets")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets share ``percent`` of their union at least, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            alike = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                both = np.sort(np.concatenate([a.values.to_numpy(), b.values.to_numpy()]))
                shared = int((both[1:] == both[:-1]).sum())
                alike.append(100 * shared >= percent * (len(both) - shared))
            kept = batch.filter(pa.array(alike, pa.bool_()))
            yield pa.RecordBatch.from_arrays([kept.column("a"), kept.column("b")], ["a", "b"])

    own = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}"))
    found = pairs.select("a", "b").join(own("a"), "a").join(own("b"), "b").mapInArrow(run, "a long, b long")
    return stored(found, "near-copies-links")


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs (doc_id, text)``.

    Two documents are linked if their sets of distinct ``shingle_words``-word shingles share at
    least ``percent`` of their union (A-Z count as a-z; a text with fewer words is one shingle).
    ``component_id`` is the smallest doc_id reachable over links, and ``kept`` marks the document
    that has it. Texts without words, null texts and null ids are linked with nothing. Rows that
    repeat a doc_id are expected to repeat its text. Other columns are ignored.
    """
    sketches = stored(_sketches(docs, shingle_words), "near-copies-sketches")
    first = stored(
        sketches.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("digest").agg(F.min("doc_id").alias("first")),
        "near-copies-equal",
    )
    # Equal sets take part once, as the document with the smallest id.
    distinct = stored(
        sketches.join(first, (F.col("doc_id") == F.col("first")) & (sketches["digest"] == first["digest"]), "left_semi")
        .select("doc_id", "bands", "sketch").dropDuplicates(["doc_id"]),
        "near-copies-distinct",
    )
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    # Each band picks its own centre by hash, so that a document meets many different partners.
    centres = banded.groupBy("band").agg(
        F.min_by("doc_id", F.struct(F.xxhash64("band", "doc_id"), "doc_id")).alias("centre"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    members = stored(banded.join(centres.select("band", "centre"), "band"), "near-copies-bands")

    stars = members.where("doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    likely = _likely(stars, distinct, percent / 100)
    best = F.slice(F.sort_array(F.collect_list(F.struct("matches", "b")), asc=False), 1, NEAREST)  # one a band at most
    nearest = likely.groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b"))
    nearest = stored(nearest, "near-copies-nearest")
    sets = _sets(docs, nearest.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle_words)
    links = _links(nearest, sets, percent)
    groups = stored(connected_components(links), "near-copies-groups")

    large = stored(groups.groupBy("label").count().where(F.col("count") >= LARGE).select("label"), "near-copies-large")
    mixed = _mixed_bands(members, groups, large)
    in_large = groups.join(large, "label").select(F.col("label").alias("largest"), F.col("node").alias("doc_id"))
    sets = _sets(docs, mixed.select("doc_id").union(in_large.select("doc_id")), shingle_words)
    able = _able_members(mixed, sets, percent)
    across = stored(_likely(_pairs_across(able, percent), distinct, percent / 100), "near-copies-across")
    further = stored(_links(across, sets, percent).union(_links_to_large(able, in_large, sets, percent)), "near-copies-further")
    if not further.isEmpty():
        joined = groups.select(F.col("node").alias("a"), F.col("label").alias("b"))
        groups = stored(connected_components(joined.unionByName(further)), "near-copies-groups")

    components = first.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("digest"), F.coalesce("label", "first").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.select("doc_id", "n_shingles", "digest").join(components, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _mixed_bands(members: DataFrame, groups: DataFrame, large: DataFrame) -> DataFrame:
    """``band, doc_id, own, largest, is_large`` of bands with documents of several groups.

    ``own`` is the document's group and ``largest`` the band's largest one, which ``is_large`` marks
    if it is among the ``large`` ones.
    """
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("label", "doc_id").alias("own")
    )
    largest = (
        grouped.groupBy("band", "own").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("band").agg(F.max_by("own", F.struct("n", "own")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").select("band", "largest")
        .join(large.select(F.col("label").alias("largest"), F.lit(True).alias("is_large")), "largest", "left")
    )
    return stored(grouped.join(largest.na.fill(False, ["is_large"]), "band"), "near-copies-mixed")


def _able_members(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows of ``mixed`` whose documents can be similar enough to any other, with ``size, common``.

    ``common`` counts the shingles that some other document has too. It bounds what they share.
    """
    alone = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")).where("n = 1")
        .groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone"))
    )
    sizes = sets.select("doc_id", F.size("shingles").alias("size")).join(alone, "doc_id", "left").select(
        "doc_id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common")
    )
    return stored(mixed.join(sizes.where(100 * F.col("common") >= percent * F.col("size")), "doc_id"), "near-copies-able")


def _pairs_across(able: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)`` that share a band but no group, and can be similar enough.

    In each band the largest group is only compared with the rest, never with itself; and not
    here if it is a large one.
    """
    rest = able.where("own <> largest").select(
        "band", F.col("doc_id").alias("a"), F.col("own").alias("own_a"), F.col("size").alias("size_a"), F.col("common").alias("common_a")
    )
    shared = F.least("common", "common_a")
    in_largest = F.col("own") == F.col("largest")
    # A pair within the rest would come up from both sides; the smaller id asks.
    return rest.join(able.where(~in_largest | ~F.col("is_large")), "band").where(
        (F.col("own") != F.col("own_a"))
        & (in_largest | (F.col("a") < F.col("doc_id")))
        & (100 * shared >= percent * (F.col("size") + F.col("size_a") - shared))
    ).select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct()


def shared_counts(own: list[np.ndarray], others: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set of ``own``, how many elements it shares with each of ``others``."""
    values, owner = np.concatenate(others), np.repeat(np.arange(len(others)), [len(x) for x in others])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    for wanted in own:
        first, last = np.searchsorted(values, wanted), np.searchsorted(values, wanted, side="right")
        lengths = last - first
        places = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
        yield np.bincount(owner[places], minlength=len(others))


def _links_to_large(able: DataFrame, in_large: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: one link at most from each document to each large group whose bands it shares.

    Both sides are cut into blocks by the size of their sets, and every pair of blocks is compared
    through an index of the group's shingles, without a row for each pair.
    """
    asking = able.where("is_large and own <> largest").select("largest", "doc_id").distinct().join(sets, "doc_id")
    held = in_large.join(asking.select("largest").distinct(), "largest", "left_semi").join(sets, "doc_id")
    blocks = lambda rows, name: rows.groupBy("largest").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK).cast("int").alias(name))
    counts = blocks(asking, "n").join(blocks(held, "m"), "largest")
    number = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = asking.join(counts, "largest").select("largest", number("n").alias("i"), every("m").alias("j"), "doc_id", "shingles", F.lit(True).alias("asks"))
    right = held.join(counts, "largest").select("largest", every("n").alias("i"), number("m").alias("j"), "doc_id", "shingles", F.lit(False).alias("asks"))

    def run(table: pa.Table) -> pa.Table:
        pairs = []
        own, others = table.filter(table["asks"]), table.filter(pa.compute.invert(table["asks"]))
        if len(own) and len(others):
            mine, theirs = ([x.values.to_numpy() for x in side["shingles"]] for side in (own, others))
            sizes, ids = np.array([len(x) for x in theirs]), others["doc_id"].to_numpy()
            for doc, wanted, shared in zip(own["doc_id"].to_pylist(), mine, shared_counts(mine, theirs)):
                alike = np.flatnonzero(100 * shared >= percent * (sizes + len(wanted) - shared))
                if len(alike):
                    pairs.append((doc, int(ids[alike[0]])))
        a, b = zip(*pairs) if pairs else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return left.unionByName(right).groupBy("largest", "i", "j").applyInArrow(run, "a long, b long")
