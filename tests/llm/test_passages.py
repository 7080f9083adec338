"""Suffix order and repeated passages against direct comparisons."""

import hashlib
import random

import numpy as np
import pytest

from layerflow.llm import passages, suffixes


@pytest.mark.parametrize("letters,count", [("ab", 300), ("a", 200), ("abcdefgh", 1000), ("\x00a\xff", 400)])
def test_suffix_order(letters, count):
    data = "".join(random.Random(count).choices(letters, k=count)).encode("latin-1")
    order = suffixes.suffix_order(np.frombuffer(data, np.uint8), count)
    assert order.tolist() == sorted(range(count), key=lambda i: data[i:])


def test_shallow_order_keeps_equal_strings_together():
    data = ("abcab" * 90 + "b" * 100 + "abcab" * 50).encode()
    text, length = np.frombuffer(data, np.uint8), 20
    starts = np.arange(len(data)) <= len(data) - length
    order, new = suffixes.equal_groups(text, starts, length)
    assert sorted(order.tolist()) == np.flatnonzero(starts).tolist()
    assert new.sum() == len({data[i : i + length] for i in range(len(data) - length + 1)})


def brute_force(rows, length):
    first = {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i : i + length], doc_id)
    found = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < doc_id:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, x in zip(data, gone) if not x)
        runs = sum(x and not before for x, before in zip(gone, [False, *gone]))
        found[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("length,parts", [(50, None), (50, 900), (24, 300), (12, None)])
def test_removed_bytes_match_a_direct_search(spark, monkeypatch, length, parts):
    if parts:
        monkeypatch.setattr(passages, "BYTES_PER_KEY_PART", parts * 4)
        monkeypatch.setattr(passages, "BYTES_PER_PART", parts)
    pick = random.Random(length)
    prose = lambda n: "".join(pick.choices("abcdefghijé \n", k=n))
    shared = [prose(pick.randint(length - 3, 4 * length)) for _ in range(8)]
    rows = []
    for i in range(90):
        text = "".join(prose(pick.randint(0, 90)) + (pick.choice(shared)[pick.randint(0, 5) :] if pick.random() < 0.6 else "") for _ in range(4))
        rows.append((i * 11 % 97, text if i % 9 else pick.choice(shared)))
    rows += [(200, rows[5][1]), (201, rows[5][1]), (202, None), (203, ""), (204, "a" * 400), (205, "b" + "a" * 300), (206, "ab" * 200), (207, "x" + "ab" * 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as keys", "2 as spans").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in passages.remove_repeated_passages(docs, length).collect()}
    assert found == brute_force(rows, length)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert passages.remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = "a passage of more than fifty bytes that three rows hold"
    rows = passages.remove_repeated_passages(spark.createDataFrame([(None, text), (3, text), (3, text), (4, text)], schema), with_text=True)
    assert sorted((str(r.doc_id), r.n_removed, bytes(r.kept).decode()) for r in rows.collect()) == [
        ("3", 0, text), ("3", 0, text), ("4", len(text), ""), ("None", 0, text),
    ]
