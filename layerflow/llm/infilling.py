"""Fill-in-the-middle examples, made from texts stored as seekable compressed frames.

A text is cut into frames of a fixed size, each compressed on its own and filed with the units and
characters that come before it. A unit is a word with the white space before it. To cut a text
after so many units, only the frame that holds the cut is unpacked. The example is then put
together from frames: whole ones are moved as they are, and only those with a cut are packed anew.
So a text of any length takes the memory of its compressed form and of one frame.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from layerflow.llm.shared import in_slices

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: In the order in which each form names its parts.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
#: Percent of the texts that are transformed, and of those the part with the suffix first.
RATE, SUFFIX_FIRST = 50, 80

_IS_SPACE = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])
FRAMES = "doc_id long, n_units long, n_chars long, marked boolean, frames array<struct<units: long, chars: long, data: binary>>"


def _unit_starts(data: bytes) -> np.ndarray:
    """Places after the first byte at which a unit starts: white space after something else."""
    space = _IS_SPACE[np.frombuffer(data, np.uint8)]
    return np.flatnonzero(space[1:] & ~space[:-1]) + 1


def _characters(data: bytes) -> int:
    """UTF-8 characters that begin in ``data``."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def pack_text(data: bytes, packer: zstandard.ZstdCompressor, size: int = FRAME_BYTES) -> tuple[int, int, list[dict]]:
    """Units and characters of a text, and its frames, each with those that begin before it."""
    units = chars = 0
    frames = []
    for at in range(0, len(data), size):
        part = data[at : at + size]
        frames.append({"units": units, "chars": chars, "data": packer.compress(part)})
        opens = at == 0 or (_IS_SPACE[part[0]] and not _IS_SPACE[data[at - 1]])
        units += len(_unit_starts(part)) + int(opens)
        chars += _characters(part)
    return units, chars, frames


def pack_texts(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """The texts of ``docs (doc_id, text)`` as frames; meant to be stored and read many times.

    A null text counts as empty and has no frames. ``marked`` says that a text holds one of the
    marks that name the parts of an example. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        kind = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
        for batch in in_slices(batches):
            texts = [(x or "").encode() for x in batch.column("text").to_pylist()]
            units, chars, frames = zip(*(pack_text(x, packer, frame_bytes) for x in texts)) if texts else ((), (), ())
            marked = [any(mark in x for mark in FORMS["psm"]) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(units, pa.int64()), pa.array(chars, pa.int64()), pa.array(marked, pa.bool_()), pa.array(frames, kind)],
                ["doc_id", "n_units", "n_chars", "marked", "frames"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, FRAMES)


class Frames:
    """A packed text that can be cut after any number of units."""

    def __init__(self, n_units: int, n_chars: int, frames: list[dict]) -> None:
        self._data = [x["data"] for x in frames]
        self._units = [x["units"] for x in frames] + [n_units]
        self._chars = [x["chars"] for x in frames] + [n_chars]
        self._open = zstandard.ZstdDecompressor().decompress

    def cut(self, units: int) -> tuple[int, int, int]:
        """``(frame, byte in it, characters before)`` of the end of the first ``units`` units."""
        if units == self._units[-1]:
            return len(self._data), 0, self._chars[-1]
        frame = bisect_right(self._units, units) - 1
        data = self._open(self._data[frame])
        starts = _unit_starts(data)
        if self._units[frame + 1] - self._units[frame] > len(starts):
            starts = np.concatenate([[0], starts])
        at = int(starts[units - self._units[frame]])
        return frame, at, self._chars[frame] + _characters(data[:at])

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int], mark: bytes, packer) -> Iterator[bytes]:
        """Frames of ``mark`` and the text between two cuts; whole frames are passed on as they are."""
        (frame, at, _), (last, stop, _) = start, end
        if frame == last:
            yield packer.compress(mark + (self._open(self._data[frame])[at:stop] if stop > at else b""))
            return
        yield packer.compress(mark + (self._open(self._data[frame])[at:] if at else b""))
        yield from self._data[frame + bool(at) : last]
        if stop:
            yield packer.compress(self._open(self._data[last])[:stop])

    def whole(self) -> list[bytes]:
        return self._data


def unpack(frames: Iterable[bytes]) -> Iterator[bytes]:
    """The frames' contents, one after the other."""
    return map(zstandard.ZstdDecompressor().decompress, frames)


def restore(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The text that an example was made from, piece by piece, out of the example's own frames."""
    if form == PLAIN:
        yield from unpack(frames)
        return
    parts: dict[bytes, list[bytes]] = {}
    for frame, data in zip(frames, unpack(frames)):
        if data[:3] in FORMS[form]:  # a text that holds a mark itself is never transformed
            own = parts[data[:3]] = []
        own.append(frame)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        for i, data in enumerate(unpack(parts[mark])):
            yield data[0 if i else len(mark) :]


def choose(doc_id: int | None, n_units: int, marked: bool, seed: int = 42) -> tuple[str, int, int]:
    """Form of an example, and the units before its two cuts, all by a hash of the id.

    Empty texts, texts that hold a mark and rows without an id stay plain.
    """
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    first, second, rate, order = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
    if doc_id is None or not n_units or marked or rate % 100 >= RATE:
        return PLAIN, 0, 0
    cuts = sorted((first % (n_units + 1), second % (n_units + 1)))
    return "spm" if order % 100 < SUFFIX_FIRST else "psm", *cuts


def fill_in_middle(packed: DataFrame, seed: int = 42, with_output: bool = False) -> DataFrame:
    """One example per row of ``packed``, which :func:`pack_texts` made.

    ``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256``: ``n`` counts the
    units; ``form`` is ``plain``, ``psm`` or ``spm``, and plain texts have no part lengths (null). The
    restored text is put together from the example alone. ``with_output`` adds the example as ``output``.
    Equal ids with equal texts give equal examples.
    """
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()][: 7 if with_output else 6]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256", "output"]

    def digest(parts: Iterable[bytes]) -> str:
        found = hashlib.sha256()
        for part in parts:
            found.update(part)
        return found.hexdigest()

    def example(row: dict, packer: zstandard.ZstdCompressor) -> tuple:
        text = Frames(row["n_units"], row["n_chars"], row["frames"])
        form, *units = choose(row["doc_id"], row["n_units"], row["marked"], seed)
        lengths, output = (None, None), text.whole()
        if form != PLAIN:
            start, (first, second), end = text.cut(0), map(text.cut, units), text.cut(row["n_units"])
            spans = {PREFIX: (start, first), MIDDLE: (first, second), SUFFIX: (second, end)}
            output = [frame for mark in FORMS[form] for frame in text.between(*spans[mark], mark, packer)]
            lengths = (first[2], second[2] - first[2])
        found = (row["n_units"], form, *lengths, digest(unpack(output)), digest(restore(output, form)))
        return (*found, b"".join(unpack(output)).decode()) if with_output else found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in in_slices(batches):
            rows = [example(row, packer) for row in batch.to_pylist()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names[: len(kinds) + 1]
            )

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return packed.mapInArrow(run, schema + (", output string" if with_output else ""))
