"""Encoding, decoding and counting against the tokenizers' own libraries."""

import hashlib
import itertools
import os
import random

import pytest

from layerflow.llm import bpe, tokens
from layerflow.llm.shared import Recent
from layerflow.llm.tokenizer_files import TokenizerFile, open_tokenizer
from layerflow.storage import scratch_dir

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")

ODD = [
    "", " ", "  ", " a", "a ", "a  b", "a\n b", "a \nb", "a\t\tb c\r\n", "x<|endoftext|> y", "<|endoftext|>", "\x1c \x85z",
    "I'll don't 'S", "a" * 3000, "=" * 700, "日本語 テスト 😀😀 ́e", "12 ١٢٣ ½", "aaa aaaa aaaaa", "\x00\x7f", "word. word, word",
]


def texts() -> list[str]:
    pick = random.Random(5)
    letters = "abcd tehin 'sér\n \t0😀<|>.-=_"
    return ODD + ["".join(pick.choices(letters, k=pick.randint(1, 40))) for _ in range(1500)]


def test_bpe_matches_the_library():
    file = TokenizerFile.read(PATH)
    ours, library = bpe.ByteBpe(file), open_tokenizer(file)
    for text in texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ",".join(map(str, ids)), text[:60]
        assert ours.decode(ours.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_every_short_mix_of_letters_and_white_space():
    file = TokenizerFile.read(PATH)
    ours, counter, library = bpe.ByteBpe(file), tokens.TokenCounter(file), open_tokenizer(file)
    mixes = ["".join(x) for size in range(1, 6) for x in itertools.product("a. \u00a0\t\n\x1c", repeat=size)]
    for text, found in zip(mixes, library.encode_batch(mixes, add_special_tokens=False)):
        assert ours.encode(text) == ",".join(map(str, found.ids)), repr(text)
        assert counter.count(text) == len(found.ids), repr(text)


def test_states_that_are_built_anew_change_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "STATES", 20)
    file = TokenizerFile.read(PATH)
    ours, library = bpe.ByteBpe(file), open_tokenizer(file)
    for text in texts()[:300]:
        assert ours.encode(text) == ",".join(map(str, library.encode(text, add_special_tokens=False).ids)), text[:60]


def test_forgetting_gives_memory_back_to_the_system():
    used = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    pick, ours = random.Random(7), bpe.ByteBpe(TokenizerFile.read(PATH))
    ours.forget()
    before = used()
    for _ in range(400):
        ours.encode(" ".join("".join(pick.choices("etaoinshrdlu", k=9)) for _ in range(200)))
    full = used()
    ours.forget()
    assert full - used() > 0.7 * (full - before) > 0


def test_bpe_over_rows(spark):
    docs = spark.createDataFrame([(1, "the <|endoftext|> end", 9), (2, None, 9), (3, "", 9)], "doc_id long, text string, n_tokens int")
    rows = {r.doc_id: r for r in bpe.encode_and_decode(docs, PATH, with_ids=True).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert (rows[2].n_tokens, rows[2].ids_sha256, rows[2].decoded_sha256, rows[2].ids) == (0, empty, empty, [])
    assert rows[3][1:] == rows[2][1:]
    assert rows[1].decoded == "the <|endoftext|> end" and rows[1].n_tokens == len(rows[1].ids)
    assert bpe.encode_and_decode(docs.limit(0), PATH).count() == 0


def test_merges_that_make_one_token_twice_are_refused():
    with pytest.raises(ValueError, match="two merges"):
        bpe.MergeAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("a", "a"), ("a", "aa"), ("aa", "a")])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library(name):
    file = TokenizerFile.read(os.path.join(os.path.dirname(PATH), name))
    counter, library = tokens.TokenCounter(file), open_tokenizer(file)
    for text in texts():
        ids = library.encode(text) if name.endswith("model") else library.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(ids), text[:60]


def test_only_distinct_texts_that_miss_the_cache_are_encoded(spark):
    cache = scratch_dir(spark, "test-token-counts")
    first = spark.createDataFrame([(1, "one two"), (2, "one two"), (2, "one two"), (3, None), (None, "x")], "doc_id long, text string")
    counted = tokens.count_tokens(first, PATH, cache)
    assert sorted(counted.collect(), key=str) == sorted([(1, 7, 2), (2, 7, 2), (2, 7, 2), (3, 0, 0), (None, 1, 1)], key=str)
    before = spark.read.parquet(cache).groupBy("text_digest").count().collect()
    second = first.union(spark.createDataFrame([(4, "three")], first.schema))
    assert tokens.count_tokens(second, PATH, cache).where("doc_id = 4").first().n_tokens == 1
    after = spark.read.parquet(cache).groupBy("text_digest").count().collect()
    assert len(after) == len(before) + 1
    assert tokens.count_tokens(first.limit(0), PATH, cache).count() == 0


def test_recent_values_survive_a_change_of_generation():
    calls = []
    recent = Recent(lambda x: calls.append(x) or x * 2, limit=3)
    assert [recent[x] for x in (1, 2, 3, 4, 1, 5, 1)] == [2, 4, 6, 8, 2, 10, 2]
    assert calls == [1, 2, 3, 4, 5] and len(recent) <= 3
