"""Encoding by ranks against the library that the rank files are made for."""

import base64
import hashlib
import os
import random
from itertools import chain

import pytest

from layerflow.llm import byte_ranks

FOLDER = os.environ.get("TOKENIZER_DIR", "")
NAMES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, NAMES[0])), reason="TOKENIZER_DIR names no rank files")

ODD = [
    "", " ", "  ", " a", "a ", "a  b", "a\n b", "   ", "\t\t\r\n x", "I'll don't 'S", "a" * 5000, "=" * 700, " " * 900,
    "日本語 テスト 😀😀 ́e", "12 ١٢٣ ½ Ⅷ", "\x00\x7f\x1c\x85", "<|endoftext|>", "<unk> unknown", "▁a ▁", "Ġthe",
]


def library(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_ranks.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", NAMES)
def test_ids_equal_the_librarys(name):
    path = os.path.join(FOLDER, name)
    theirs, ours = library(path), byte_ranks.RankedBpe(byte_ranks.piece_model(byte_ranks.read_ranks(path)))
    pick = random.Random(3)
    letters = "abcd tehin 'sér\n \t 0😀日<|>.-=_"
    texts = ODD + ["".join(pick.choices(letters, k=pick.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        ids = list(chain.from_iterable(ours.encode(text)))
        assert ids == theirs.encode_ordinary(text), text[:60]
        assert ours.decode(ids) == text.encode()


def test_tokens_that_merges_do_not_lead_to():
    """A word that is a token is that token, and only as a whole word."""
    tokens = [bytes([b]) for b in range(256)] + [b"abc"]
    bpe = byte_ranks.RankedBpe(byte_ranks.piece_model(tokens))  # no token joins two of the three letters
    assert list(bpe.encode("abc")) == [[256]]
    assert list(bpe.encode("abcd")) == [list(b"abcd")]


def test_over_rows(spark, monkeypatch):
    monkeypatch.setattr(byte_ranks, "RUN", 3)
    path = os.path.join(FOLDER, NAMES[0])
    long = "some words, then more. " * 50_000
    rows = [(1, "the end", "x"), (1, "the end", "x"), (2, None, "x"), (3, "", None), (None, "the end", "x"), (4, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = [tuple(r) for r in byte_ranks.encode_by_ranks(docs, path, with_ids=True).collect()]
    theirs = library(path)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for (doc_id, text, _), row in zip(rows, found):
        ids = theirs.encode_ordinary(text or "")
        assert row == (doc_id, len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode()), ids)
    assert byte_ranks.encode_by_ranks(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("lines", ["YQ== 0\nYg== 2\n", "YQ== 0\nYg== 1\n"])
def test_incomplete_rank_files_are_refused(tmp_path, lines):
    path = tmp_path / "own.tiktoken"
    path.write_text(lines)
    with pytest.raises(ValueError, match="missing"):
        byte_ranks.read_ranks(str(path))
