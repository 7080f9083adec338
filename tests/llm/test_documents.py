"""Near-duplicate documents against a comparison of all pairs."""

import random

import pytest

from layerflow.llm import documents
from layerflow.llm.shingles import word_hashes


def brute_force(rows, size=4, percent=80):
    sets = {}
    for doc_id, text in rows:
        folded = (text or "").encode()
        words = bytes(b + 32 if 65 <= b <= 90 else b for b in folded).translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")).split(b" ")
        words = [w for w in words if w]
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def made_up(count: int, seed: int):
    """Invented texts: chains of edited copies, exact copies, shared passages and odd ones."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(1, 5)))
    passage = [word() for _ in range(40)]
    texts = [[word() for _ in range(pick.randint(1, 120))] for _ in range(count // 3)]
    while len(texts) < count:
        copy = list(pick.choice(texts))
        for _ in range(pick.randint(0, max(1, len(copy) // 25))):
            copy[pick.randrange(len(copy))] = word()
        texts.append(copy if pick.random() < 0.8 else passage + copy[:20])
    rows = [(i * 7 % 1009, pick.choice([" ", "  ", "\n"]).join(x)) for i, x in enumerate(texts)]
    return rows + [(2001, None), (2002, ""), (2003, " \n "), (2004, "One"), (2005, "one"), (2006, "É é"), (2007, "é é"), (2008, "x " * 9000)]


@pytest.mark.parametrize("seed,large", [(1, 128), (2, 3)])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, seed, large):
    monkeypatch.setattr(documents, "LARGE", large)
    monkeypatch.setattr(documents, "BLOCK", 100 * large)
    rows = made_up(400, seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as band", "1 as n_shingles")
    found = {r[0]: tuple(r)[1:] for r in documents.near_copies(docs, 4, 80).collect()}
    assert found == brute_force(rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert documents.near_copies(spark.createDataFrame([], schema)).count() == 0
    rows = documents.near_copies(spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (5, "A  b")], schema)).collect()
    assert sorted(map(tuple, rows), key=str) == [(4, 1, 4, True), (4, 1, 4, True), (5, 1, 4, False), (None, 1, None, True)]


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(f"w{i}" for i in range(500))
    whole = word_hashes(text)
    monkeypatch.setattr("layerflow.llm.shingles.PIECE", 64)
    assert (word_hashes(text) == whole).all() and len(whole) == 500


def test_pruning_keeps_pairs_at_the_threshold():
    bounds = documents.least_matches(0.8)
    expected = [0.8 * documents.BATCH * (i + 1) for i in range(len(bounds))]
    assert all(m < n for m, n in zip(bounds, expected)) and bounds[-1] > 0.6 * documents.HASHES
