"""Draws that resemble a target corpus, against plain string code over all rows at once."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from layerflow.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least_words):
    buckets = lambda text: [crc32(x.encode()) % 10_000 for x in features(text)[1]]
    source, aim = (Counter(b for text in texts for b in buckets(text)) for texts in ([x for _, x in docs], target))
    S, T = source.total(), aim.total()
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (S + 10_000) / ((source[b] + 1) * (T + 10_000))))
    rows = []
    for doc_id, text in docs:
        weight, score = sum(map(gain, buckets(text))), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(features(text)[1]), weight, score, features(text)[0]))
    able = sorted((x for x in rows if x[3] is not None and x[4] >= least_words), key=lambda x: (-x[3], x[0]))
    ranks = {x[0]: i for i, x in enumerate(able[: percent * len(able) // 100], 1)}
    return sorted(((*x[:4], ranks.get(x[0])) for x in rows), key=str)


def test_draw_equals_plain_string_code(spark):
    pick = random.Random(2)
    words = ["The", "sea", "élan", "x1", "日本", "a-b", "over`all", "{brace}", "ÉTÉ"]
    texts = [None, "", "...", "one", "two words", "\x00a\x7fb"] + [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(300)]
    docs = [(i, text) for i, text in enumerate(texts)] + [(None, "the sea " * 30)]
    target = ["the sea the sea élan", None, "x1"]
    found = resampling.draw_like(
        spark.createDataFrame([(*x, 1.0) for x in docs], "doc_id long, text string, score double"),
        spark.createDataFrame([(x,) for x in target], "text string"), percent=20,
    )
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, target, 20, 20)


def test_texts_split_piece_by_piece(monkeypatch):
    text = "One two,  three four-FIVE six é " * 9
    whole = resampling.feature_buckets(text)
    for size in (1, 4, 9, 30):
        monkeypatch.setattr(resampling, "_PIECE", re.compile(rb".{1,%d}[^ ]*" % size, re.DOTALL))
        words, found = resampling.feature_buckets(text)
        assert words == whole[0] and Counter(found.tolist()) == Counter(whole[1].tolist())


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 20), (1, "a " * 20), (2, "b " * 20)], "doc_id long, text string")
    drawn = resampling.draw_like(docs, docs.select("text").limit(0), percent=100)
    assert sorted(r["rank"] for r in drawn.collect()) == [1, 2, 3]
    assert resampling.draw_like(docs.limit(0), docs).count() == 0
