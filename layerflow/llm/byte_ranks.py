"""Byte-level BPE from a file of token ranks, encoded by a sentencepiece model made from them.

The file lists tokens as bytes, each with the rank at which merges make it. Every byte gets a
visible letter, so a token becomes a piece that sentencepiece can hold, scored by its negative
rank: merging the best-scored pair first is then merging the lowest rank first. Nothing is
trained, and the model changes no text. A text is split into words by a pattern, each word is
encoded on its own, and ids are decoded by turning the letters of their pieces back into bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from layerflow.llm.bpe import byte_letters
from layerflow.llm.shared import Recent, in_slices

#: Words of the vocabulary: contractions, letters, digits and marks, each with the space before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids are hashed in runs of so many words, which bounds the memory that a long text takes.
RUN = 1 << 16
#: No token has a space among its letters, so no word is spelled like this piece.
UNKNOWN = " unknown"


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ranks, which run from 0 without gaps."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks are missing in {path}")
    tokens = [ranks[i] for i in range(len(ranks))]
    if not {bytes([b]) for b in range(256)} <= set(tokens):
        raise ValueError(f"single bytes are missing in {path}, so not every text could be spelled")
    return tokens


def _spelling() -> dict[int, str]:
    """The letter for each byte, as a table for ``str.translate``."""
    return {byte: letter for letter, byte in byte_letters().items()}


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks of ``tokens``."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model, letters = proto.ModelProto(), _spelling()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(letters), score=-rank)
    model.pieces.add(piece=UNKNOWN, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.unk_piece = UNKNOWN
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class RankedBpe:
    """Encodes and decodes whole texts with a model from :func:`piece_model`."""

    def __init__(self, model: bytes, pattern: str = PATTERN) -> None:
        import regex
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._letters, as_bytes = _spelling(), byte_letters()
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size() - 1)]
        self.labels = [bytes(map(as_bytes.__getitem__, piece)) for piece in pieces]
        self.names = list(map(str, range(len(pieces))))
        # A word that is a token stands for itself, also where merges alone would not lead to it.
        self._unmerged = {piece: (i,) for i, (piece, ids) in enumerate(zip(pieces, self._model.encode(pieces, num_threads=1))) if ids != [i]}
        self._split = regex.compile(pattern)
        self._words = Recent(self._encode_word)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        spelled = word.encode().decode("latin-1").translate(self._letters)
        return self._unmerged.get(spelled) or tuple(self._model.encode(spelled))

    def forget(self) -> None:
        """Gives back the memory of the words that texts have added."""
        self._words.forget()

    def encode(self, text: str) -> Iterator[list[int]]:
        """The text's ids in order, in runs; none for an empty text."""
        words = map(itemgetter(0), self._split.finditer(text))
        while run := list(islice(words, RUN)):
            yield list(chain.from_iterable(map(self._words.__getitem__, run)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.labels.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _open(model: bytes, pattern: str) -> RankedBpe:
    return RankedBpe(model, pattern)


def encode_by_ranks(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, with_ids: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs (doc_id, text)``.

    ``ids_sha256`` is over the decimal ids joined by one space, ``decoded_sha256`` over the bytes that
    the ids decode to. ``with_ids`` adds ``ids``, an array of integers. A null text counts as empty and
    has no tokens. Rows are judged one by one, so repeated rows and null ids are returned as they
    come; other columns are ignored. The driver reads the rank file and sends the model made of it.
    """
    sent = docs.sparkSession.sparkContext.broadcast(piece_model(read_ranks(ranks_path)))

    def judge(bpe: RankedBpe, text: str) -> tuple:
        names, decoded, ids, count = hashlib.sha256(), hashlib.sha256(), [], 0
        for run in bpe.encode(text):
            names.update((" " * bool(count) + " ".join(map(bpe.names.__getitem__, run))).encode())
            decoded.update(bpe.decode(run))
            count += len(run)
            if with_ids:
                ids += run
        return (count, names.hexdigest(), decoded.hexdigest(), ids)[: 4 if with_ids else 3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _open(sent.value, pattern)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())][: 4 if with_ids else 3]
        for batch in in_slices(batches):
            rows = [judge(bpe, text or "") for text in batch.column("text").to_pylist()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: len(kinds) + 1],
            )
        bpe.forget()

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else "")
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)
