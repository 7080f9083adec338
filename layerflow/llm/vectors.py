"""Near-duplicate vectors: an exact range join over angles, partitioned by pivots.

Every vector belongs to the cell of its nearest pivot. By the triangle inequality, whatever lies
within the radius ``r`` of a cell's vectors is at most ``2 r`` further from the cell's pivot than
from its own, so each vector is copied to the cells for which that holds. Then every cell finds all
partners of its own vectors without the others. Large cells are joined block by block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.shared import stored
from layerflow.operators.identity import connected_components

#: Vectors a cell should hold, and the most pivots; cells beyond that size are split into blocks.
CELL, PIVOTS = 16_384, 256
BLOCK, STRIP = 8_192, 512


def _unit(values) -> np.ndarray | None:
    """The vector in double precision, scaled to length one; None if it has no direction."""
    if values is None or None in values:
        return None
    vector = np.array(values, np.float64)
    largest = np.abs(vector).max(initial=0)
    if not largest or not np.isfinite(largest):
        return None
    vector = vector / largest  # so that squares neither overflow nor vanish
    return vector / math.sqrt(vector @ vector)


def _directions(vectors: DataFrame) -> DataFrame:
    """``vec_id, size, digest, unit`` of every row; all but the id are null without a direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [_unit(x) for x in batch.column("embedding").to_pylist()]
            data = [None if x is None else x.tobytes() for x in units]
            digests = [None if x is None else hashlib.blake2b(x, digest_size=16).digest() for x in data]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"), pa.array([None if x is None else len(x) for x in units], pa.int32()),
                    pa.array(digests, pa.binary()), pa.array(data, pa.binary()),
                ],
                ["vec_id", "size", "digest", "unit"],
            )

    return vectors.selectExpr("cast(vec_id as long) vec_id", "embedding").mapInArrow(
        run, "vec_id long, size int, digest binary, unit binary"
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _to_cells(distinct: DataFrame, pivots: dict[int, np.ndarray], radius: float) -> DataFrame:
    """A row for each cell that needs the vector; ``own`` marks the cell it belongs to."""
    sent = distinct.sparkSession.sparkContext.broadcast(pivots)
    schema = "cell string, own boolean, vec_id long, copies long, unit binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                angles = np.arccos(np.clip(_matrix(part.column("unit")) @ sent.value[size].T, -1, 1))
                nearest = angles.argmin(axis=1)
                reached = angles <= angles.min(axis=1, keepdims=True) + 2 * radius + 1e-6
                rows, cells = np.nonzero(reached)
                part = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([f"{size}-{x}" for x in cells.tolist()], pa.string()), pa.array(nearest[rows] == cells),
                        part.column("vec_id"), part.column("copies"), part.column("unit"),
                    ],
                    ["cell", "own", "vec_id", "copies", "unit"],
                )

    return distinct.mapInArrow(run, schema)


def compare_blocks(own_ids, own, ids, copies, others, least: float):
    """Links between two blocks of unit vectors.

    Returns, for each vector of the first block, how many copies of the second one's vectors are
    linked to it, and edges that connect all linked vectors. Labels spread over the links until
    linked vectors agree, and each change of a label is an edge, so a dense group gives about one
    edge a vector.
    """
    counts, edges = np.zeros(len(own_ids), np.int64), []
    labels = ids.copy()
    rough, columns = own.astype(np.float32), others.astype(np.float32).T
    for start in range(0, len(own_ids), STRIP):
        close = rough[start : start + STRIP] @ columns >= least - 1e-5
        rows, cols = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        if not len(rows):
            continue
        linked = own[start + rows] @ others[cols].T >= least
        counts[start + rows] = linked @ copies[cols]
        row_labels, col_labels = own_ids[start + rows], labels[cols]
        top = np.iinfo(np.int64).max
        while True:
            new_rows = np.minimum(row_labels, np.where(linked, col_labels, top).min(axis=1))
            new_cols = np.minimum(col_labels, np.where(linked, new_rows[:, None], top).min(axis=0))
            for old, new in ((row_labels, new_rows), (col_labels, new_cols)):
                edges.append(np.stack([old, new])[:, old != new])
            if (new_rows == row_labels).all() and (new_cols == col_labels).all():
                break
            row_labels, col_labels = new_rows, new_cols
        labels[cols] = col_labels
    edges = np.unique(np.concatenate(edges, axis=1), axis=1) if edges else np.zeros((2, 0), np.int64)
    return counts, edges


def _join_cells(cells: DataFrame, least: float) -> DataFrame:
    """``a, b, n``: links of ``a`` in one block (``b`` null), or an edge between ``a`` and ``b``."""
    blocks = lambda count: F.ceil(count / BLOCK).cast("int")
    sizes = cells.groupBy("cell").agg(
        blocks(F.count(F.when(F.col("own"), 1))).alias("own_blocks"), blocks(F.count(F.lit(1))).alias("all_blocks")
    ).where("own_blocks > 0")
    sized = cells.join(sizes, "cell")
    numbered = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asking = sized.where("own").select("*", numbered("own_blocks").alias("i"), every("all_blocks").alias("j")).withColumn("own", F.lit(True))
    asked = sized.select("*", every("own_blocks").alias("i"), numbered("all_blocks").alias("j")).withColumn("own", F.lit(False))

    def run(table: pa.Table) -> pa.Table:
        own, others = table.filter(table["own"]), table.filter(pa.compute.invert(table["own"]))
        found = [np.zeros(0, np.int64)] * 3
        if len(own) and len(others):
            ids, other_ids = own["vec_id"].to_numpy(), others["vec_id"].to_numpy()
            counts, (a, b) = compare_blocks(
                ids, _matrix(own["unit"]), other_ids, others["copies"].to_numpy(), _matrix(others["unit"]), least
            )
            held = counts > 0
            found = [np.concatenate(x) for x in ((ids[held], a), (np.full(held.sum(), -1), b), (counts[held], np.zeros(len(a), np.int64)))]
        is_count = pa.array(found[2] > 0)
        return pa.table({"a": found[0], "b": pa.compute.if_else(is_count, None, pa.array(found[1], pa.int64())), "n": found[2]})

    together = asking.unionByName(asked).select("cell", "i", "j", "own", "vec_id", "copies", "unit")
    return together.groupBy("cell", "i", "j").applyInArrow(run, "a long, b long, n long")


def near_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors (vec_id, embedding)``.

    Two vectors of the same length are linked if their cosine is ``similarity`` or more; ``n_links``
    counts a vector's partners, ``component_id`` is the smallest vec_id reachable over links, and
    ``kept`` marks the vector that has it. Vectors that are null, empty, zero, or hold a null or
    non-finite component are linked with nothing. Other columns are ignored.
    """
    directions = stored(_directions(vectors), "near-vectors-directions")
    # Equal vectors take part once, with their number.
    equal = stored(
        directions.where("digest is not null and vec_id is not null").groupBy("digest")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")),
        "near-vectors-equal",
    )
    distinct = stored(
        directions.join(equal, ["digest", "vec_id"]).dropDuplicates(["vec_id"]).select("vec_id", "size", "copies", "unit"),
        "near-vectors-distinct",
    )
    pivots = {}
    for size, count in ((x["size"], x["count"]) for x in distinct.groupBy("size").count().collect()):
        wanted = min(PIVOTS, 1 + count // CELL)
        chosen = distinct.where(F.col("size") == size).orderBy(F.xxhash64("vec_id"), "vec_id").select("unit").limit(wanted)
        pivots[size] = np.array([np.frombuffer(x["unit"], np.float64) for x in chosen.collect()])

    cells = stored(_to_cells(distinct, pivots, math.acos(similarity)), "near-vectors-cells")
    found = stored(_join_cells(cells, similarity), "near-vectors-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    of_equal = equal.withColumnRenamed("vec_id", "first").join(counts, "first").join(
        groups.withColumnRenamed("node", "first"), "first", "left"
    ).select("digest", (F.col("n") - 1).alias("links"), F.coalesce("label", "first").alias("component"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return directions.select("vec_id", "digest").join(of_equal, "digest", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
