"""Passages repeated from earlier documents, found by suffix sorting and cut out.

A passage is a string of ``length`` bytes. Each of a document's passages is filed under the least
hash of the shorter strings in it, so equal passages are filed alike wherever they stand, and
neighbouring ones mostly share a key. Keys that one document alone has are dropped. The stretches of
text under the other keys are dealt out by key, and each part sorts the suffixes of its stretches,
which brings equal passages together.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.shared import rows_with_ids, stored
from layerflow.llm.shingles import string_hashes
from layerflow.llm.suffixes import equal_groups

LENGTH = 50
#: Keys are hashes of strings of this many bytes.
KEY_BYTES = 20
#: Bytes of all texts for each part of the keys, and of the stretches; this bounds a task's memory.
BYTES_PER_KEY_PART, BYTES_PER_PART = 16 << 20, 4 << 20
#: No UTF-8 text holds this byte.
BORDER = b"\xff"

SPANS = "doc_id long, start long, stop long"


def passage_keys(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, keys)`` of the runs of passages with the same key; both are empty below ``length`` bytes."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    size = min(KEY_BYTES, length)
    least, covered, wanted = string_hashes(data, size), 1, length - size + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return starts, least[starts]


def _any_part(batch: pa.RecordBatch, parts: int) -> int:
    """A part for what is known already, which every part passes on."""
    return hash(batch.column("doc_id")[0].as_py() if len(batch) else 0) % parts


def _pack(part, known: bool, *columns) -> tuple:
    return (int(part), known, *(np.ascontiguousarray(x).tobytes() for x in columns))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


def _shared_keys(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """``doc_id, keys``: the keys of each document that other documents have too.

    A key that several documents of a batch have is known to be shared, and stands in its part once
    for the batch, so a passage that very many documents hold does not fill a part.
    """
    schema = pa.schema([("part", pa.int32()), ("known", pa.bool_()), ("docs", pa.binary()), ("keys", pa.binary())])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(passage_keys(x.encode(), length)[1]) for x in batch.column("text").to_pylist()]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in found])
            keys = np.concatenate([*found, np.zeros(0, np.uint64)])
            order = np.argsort(keys, kind="stable")
            ids, keys = ids[order], keys[order]
            first = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
            shared = ~first
            shared[:-1] |= ~first[1:]
            rows = [_pack(_any_part(batch, parts), True, ids[shared], keys[shared])]
            ids, keys = ids[first], keys[first]
            own_part = keys % np.uint64(parts)
            order = np.lexsort((ids, own_part))
            cuts = np.searchsorted(own_part[order], np.arange(parts + 1))
            rows += [_pack(i, False, ids[order[a:b]], keys[order[a:b]]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield _rows(rows, schema)

    def compare(table: pa.Table) -> pa.Table:
        pairs = []
        for known in (True, False):
            own = table.filter(pa.compute.equal(table["known"], known))
            ids = np.frombuffer(b"".join(own["docs"].to_pylist()), np.int64)
            keys = np.frombuffer(b"".join(own["keys"].to_pylist()), np.uint64)
            if not known and len(keys):
                order = np.argsort(keys, kind="stable")
                ids, keys = ids[order], keys[order]
                same = keys[1:] == keys[:-1]
                shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
                ids, keys = ids[shared], keys[shared]
            pairs.append((ids, keys.view(np.int64)))
        ids, keys = (np.concatenate(x) for x in zip(*pairs))
        return pa.table({"doc_id": ids, "key": keys})

    collected = docs.mapInArrow(collect, "part int, known boolean, docs binary, keys binary")
    shared = collected.groupBy("part").applyInArrow(compare, "doc_id long, key long")
    return shared.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def _join_spans(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans by document and start, with touching and overlapping ones of a document made one."""
    if not len(ids):
        return ids, starts, stops
    order = np.lexsort((starts, ids))
    ids, starts, stops = ids[order], starts[order], stops[order]
    # Documents are set apart by an offset, so that one running maximum serves all.
    _, number = np.unique(ids, return_inverse=True)
    shift = number * (int(stops.max()) + 2)
    ends = np.maximum.accumulate(stops + shift)
    new = np.concatenate([[True], (starts + shift)[1:] > ends[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(ids) - 1]])
    return ids[new], starts[new], ends[last] - shift[new]


def _without_single_passages(data: bytes, is_start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of those passages whose hash another one shares, their starts in it, and where each byte came from.

    Sorting decides which of them are equal, so it does no harm that a few single ones stay.
    """
    starts = np.flatnonzero(is_start)
    hashes = string_hashes(data, length)[starts]
    ordered = np.sort(hashes)
    seen = np.zeros(1 << 24, bool)
    seen[ordered[1:][ordered[1:] == ordered[:-1]] & np.uint64(len(seen) - 1)] = True
    starts = starts[seen[hashes & np.uint64(len(seen) - 1)]]
    covered = np.zeros(len(data) + 1, np.int32)
    covered[starts] += 1
    covered[starts + length] -= 1  # no two passages end alike
    covered = np.cumsum(covered[:-1]) > 0
    # The byte after each run becomes a border, so that no passage reaches from one run to the next.
    after = np.flatnonzero(covered[:-1] & ~covered[1:]) + 1
    text = np.frombuffer(data, np.uint8).copy()
    text[after] = BORDER[0]
    covered[after] = True
    places = np.flatnonzero(covered)
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    return text[places], is_start[places], places


def covered_spans(stretches: list[tuple[bytes, int, int]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(doc_ids, starts, stops)`` of what repeats a passage of a stretch of a smaller doc_id.

    ``stretches`` holds ``(content, doc_id, start)``, each of ``length`` bytes at least.
    """
    data = b"".join(content + BORDER for content, _, _ in stretches)
    lengths = np.array([len(content) + 1 for content, _, _ in stretches])
    ids, starts = (np.array(x, np.int64) for x in list(zip(*stretches))[1:])
    begins = np.cumsum(lengths) - lengths
    is_start = np.zeros(len(data) + 1, np.int8)
    is_start[begins] += 1
    is_start[begins + lengths - length] -= 1
    text, is_start, places = _without_single_passages(data, np.cumsum(is_start[:-1], dtype=np.int8) > 0, length)
    if not len(text):
        return (np.zeros(0, np.int64),) * 3
    order, new = equal_groups(text, is_start, length)
    order = places[order]
    owner = np.searchsorted(begins, order, side="right") - 1
    least = np.minimum.reduceat(ids[owner], np.flatnonzero(new))[np.cumsum(new) - 1]
    repeated = least < ids[owner]
    order, owner = order[repeated], owner[repeated]
    at = order - begins[owner] + starts[owner]
    return _join_spans(ids[owner], at, at + length)


def _repeated_spans(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """``doc_id, start, stop`` of repeated text in ``docs (doc_id, text, keys)``; spans may overlap."""
    schema = pa.schema([("part", pa.int32()), ("known", pa.bool_()), ("docs", pa.binary()), ("starts", pa.binary()), ("stops", pa.binary()), ("text", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[int, dict[bytes, tuple[int, int]]] = defaultdict(dict)
            again = defaultdict(list)  # a stretch that its own document repeats
            repeated = []
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            # By id, so that the first document with a stretch is the one to compare others with.
            for i in sorted(range(len(ids)), key=ids.__getitem__):
                data = texts[i].encode()
                starts, keys = passage_keys(data, length)
                stops = np.concatenate([starts[1:], [len(data) - length + 1]]) + length - 1
                wanted = np.isin(keys, batch.column("keys")[i].values.to_numpy().view(np.uint64))
                own_parts = (keys[wanted] % np.uint64(parts)).tolist()
                for part, start, stop in zip(own_parts, starts[wanted].tolist(), stops[wanted].tolist()):
                    first = held[part].setdefault(data[start:stop], (ids[i], start))
                    if first[0] < ids[i]:
                        repeated.append((ids[i], start, stop))
                    elif first[1] != start:
                        again[part].append((data[start:stop], (ids[i], start)))
            spans = _join_spans(*np.array(repeated, np.int64).reshape(-1, 3).T)
            rows = [(*_pack(_any_part(batch, parts), True, *spans), b"")]
            for part, stretches in held.items():
                contents, places = zip(*stretches.items(), *again[part])
                places = np.array(places, np.int64).T
                rows.append((*_pack(part, False, places[0], places[1], np.zeros(0, np.int64)), BORDER.join(contents)))
            yield _rows(rows, schema)

    def compare(table: pa.Table) -> pa.Table:
        first: dict[bytes, list[int]] = {}
        spans, repeated, again = [np.zeros((3, 0), np.int64)], [], []
        for known, ids, starts, stops, text in zip(*(table[c].to_pylist() for c in schema.names[1:])):
            ids, starts, stops = (np.frombuffer(x, np.int64) for x in (ids, starts, stops))
            if known:
                spans.append(np.stack([ids, starts, stops]))
                continue
            for content, *place in zip(text.split(BORDER), ids.tolist(), starts.tolist()):
                held = first.setdefault(content, place)
                if place[0] < held[0]:
                    first[content], place, held = place, held, place
                if held[0] < place[0]:
                    repeated.append((*place, place[1] + len(content)))
                elif held is not place:
                    again.append((content, *place))
        spans.append(np.array(repeated, np.int64).reshape(-1, 3).T)
        if first:
            spans.append(np.stack(covered_spans([(content, *place) for content, place in first.items()] + again, length)))
        return pa.table(dict(zip(("doc_id", "start", "stop"), _join_spans(*np.concatenate(spans, axis=1)))))

    cut_out = docs.mapInArrow(cut, "part int, known boolean, docs binary, starts binary, stops binary, text binary")
    return cut_out.groupBy("part").applyInArrow(compare, SPANS)


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs (doc_id, text)``.

    A byte is removed if a string of ``length`` UTF-8 bytes covers it that also starts in a document
    with a smaller doc_id; texts are judged as they came. ``n_spans`` counts the runs of removed bytes, and
    ``kept_sha256`` is over the other bytes. A null text counts as empty; a row without an id loses
    nothing and takes nothing from others. ``with_text`` adds ``kept``, the remaining bytes. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    long_enough = docs.where((F.octet_length("text") >= length) & F.col("doc_id").isNotNull())
    keys = stored(_shared_keys(long_enough, length, 1 + size // BYTES_PER_KEY_PART), "passage-keys")
    sharing = rows_with_ids(long_enough, keys.select("doc_id")).join(keys, "doc_id")
    found = _repeated_spans(sharing, length, 1 + size // BYTES_PER_PART)
    spans = stored(
        found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "passage-spans"
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("spans")):
                data = text.encode()
                starts, stops = (own.values.field(i).to_numpy() for i in (0, 1))
                _, starts, stops = _join_spans(np.zeros(len(starts), np.int64), starts, stops)
                kept = b"".join(data[a:b] for a, b in zip([0, *stops.tolist()], [*starts.tolist(), len(data)]))
                row = (len(data), len(data) - len(kept), len(starts), hashlib.sha256(kept).hexdigest())
                rows.append((*row, kept))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)][: 5 if with_text else 4]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names[: len(arrays) + 1])

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else "")
    ids = spans.select("doc_id")
    cut = rows_with_ids(docs, ids).join(spans, "doc_id").select("doc_id", "text", "spans").mapInArrow(remove, schema)
    zero = F.lit(0).cast("long")
    whole = rows_with_ids(docs, ids, found=False).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"), *([F.encode("text", "UTF-8").alias("kept")] if with_text else []),
    )
    return cut.unionByName(whole)
