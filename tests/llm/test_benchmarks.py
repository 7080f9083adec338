"""Benchmark leaks against a comparison of every item with every window of its size."""

import random

from layerflow.llm import benchmarks
from layerflow.llm.benchmarks import Benchmark, Counter, overlap, shingles


def brute_force(items, text):
    hashes, best = shingles(text).tolist(), {}
    for item, passage in items:
        bag = Counter(shingles(passage).tolist())
        size = min(bag.total(), len(hashes))
        if size:
            alike = max(overlap(bag, Counter(hashes[i : i + size])) for i in range(len(hashes) - size + 1))
            if alike >= benchmarks.SIMILARITY:
                best[item] = alike
    return best


def made_up():
    """Invented items, and texts that hold some of them cut short, edited or in other letters."""
    pick = random.Random(4)
    text = lambda n: [pick.choice(["alpha", "beta", "gamma", "delta", "É", "zu"]) + str(pick.randint(0, 60)) for _ in range(n)]
    items = [(i, " ".join(text(pick.randint(8, 60)))) for i in range(40)]
    docs = []
    for i in range(150):
        passage = pick.choice(items)[1].split()
        passage = passage[pick.randint(0, 3) : len(passage) - pick.randint(0, 4)]
        if pick.random() < 0.3:
            passage[pick.randrange(len(passage))] = "edited"
        words = text(pick.randint(0, 80)) + (passage if i % 3 else []) + text(pick.randint(0, 80))
        docs.append((i, pick.choice([" ", ", ", "\n"]).join(words).upper()))
    return items, docs


def test_leaks_match_a_full_comparison():
    items, docs = made_up()
    index, found = Benchmark(items), 0
    for _, text in docs:
        expected = brute_force(items, text)
        assert index.leaks(text) == expected
        found += len(expected)
    assert found > 30


def test_the_index_finds_everything_within_the_radius():
    pick = random.Random(9)
    index = Benchmark(made_up()[0])
    for number, value in enumerate(index.prints):
        for bits in range(benchmarks.RADIUS + 1):
            changed = value
            for i in pick.sample(range(64), bits):
                changed ^= 1 << i
            assert number in index.near(changed)


def test_rows(spark, monkeypatch):
    items, docs = made_up()
    schema = "doc_id long, text string"
    table = spark.createDataFrame([*docs, (900, None), (901, ""), (902, "Too short!"), (903, "this is too short"), (904, "?!")], schema).selectExpr("*", "1 as similarity")
    benchmark = spark.createDataFrame([*items, (70, None), (71, "too short"), (72, "...")], "item_id long, text string")
    whole = sorted(map(tuple, benchmarks.find_leaks(table, benchmark).collect()))
    assert whole == [(i, sorted(x := brute_force(items, t)), max(x.values(), default=None)) for i, t in docs] + [
        (900, [], None), (901, [], None), (902, [71], 1.0), (903, [], None), (904, [], None)
    ]
    monkeypatch.setattr(benchmarks, "PART_BYTES", 3000)
    assert sorted(map(tuple, benchmarks.find_leaks(table, benchmark).collect())) == whole
    assert benchmarks.find_leaks(table, benchmark.limit(0)).where("size(item_ids) > 0").count() == 0
