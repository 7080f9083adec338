"""Person resolution checked against hand-labelled people and a plain-Python union-find."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from layerflow.jobs import people
from layerflow.operators.identity import person_clusters
from layerflow.sources import read_input
from tests.test_operators import py_norm


def _strip(s):
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.category(ch).startswith("M"))


def _one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _misspellings(counts):
    """Every pair of names with the same surname compared."""
    by_surname = defaultdict(list)
    for name in counts:
        given, _, surname = name.rpartition(" ")
        if len(given) >= 4:
            by_surname[surname].append((given, name))
    found = {}
    for names in by_surname.values():
        for given, name in names:
            near = [(counts[n], n) for g, n in names if counts[n] >= 10 * counts[name] and _one_letter_apart(g, given)]
            if near:
                found[name] = max(near)[1]
    return found


class _Sets:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.parent[self.find(a)] = self.find(b)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = read_input(spark, folder, "raw_people").select("rec_id", "name", "age", "country_code").collect()
    plain = [_strip(py_norm(r.name)) if r.name is not None else "" for r in rows]
    meant = _misspellings(Counter(p for p in plain if p))
    sets, places = _Sets(), defaultdict(set)
    for r, name in zip(rows, plain):
        if name and r.age is not None and 0 <= r.age <= 130:
            sets.union(("r", r.rec_id), ("p", name, r.age))
            if r.country_code and re.fullmatch("[A-Z]{2}", r.country_code) and r.country_code != "XX":
                places[name].add((r.age, r.country_code))
    for name, frequent in meant.items():
        for age, _ in places[name] & places[frequent]:
            sets.union(("p", name, age), ("p", frequent, age))
    want = defaultdict(set)
    for r in rows:
        want[sets.find(("r", r.rec_id))].add(r.rec_id)

    got = defaultdict(set)
    for r in people.person_identity_clusters(spark, folder).select("rec_id", "person_id").collect():
        got[r["person_id"]].add(r["rec_id"])
    assert {frozenset(v) for v in got.values()} == {frozenset(v) for v in want.values()}
    assert all(person == min(records) for person, records in got.items())


def test_labelled_people(spark):
    """People made up for the test, labelled by hand with the person they are."""
    common = [("Zela Fairmoor", 40, "SE", "zela")] * 30 + [("Halen Fairmoor", 40, "SE", "halen")] * 30
    rows = common + [
        ("  ZELA  fairmoor", 40, None, "zela"), ("Zéla Fairmoor", 40, "NL", "zela"),
        ("Zella Fairmoor", 40, "SE", "zela"), ("Zola Fairmoor", 40, "SE", "zela"), ("Zel Fairmoor", 40, "SE", "zel"),
        ("Haben Fairmoor", 40, "SE", "halen"), ("Haben Fairmoor", 41, "SE", "haben, 41"), ("Zella Fairmoor", 40, "SE", "zela"),
        ("Aelis Fairmoor", 40, "SE", "aelis"), ("Zela Fairmoor", 71, "SE", "zela, 71"), ("Zola Northmoor", 40, "SE", "north"),
        ("Jo", 30, "SE", "jo"), ("Li", 30, "SE", "li"), ("J", 30, "SE", "j"), ("L", 30, "SE", "l"),
        (None, 40, "SE", "no name"), ("", 40, "SE", "empty"), ("Zela Fairmoor", None, "SE", "no age"), ("Zela Fairmoor", 917, "SE", "bad age"),
    ]
    table = [(i, 1, name, age, country) for i, (name, age, country, _) in enumerate(rows)]
    raw = spark.createDataFrame(table, "rec_id long, batch_id long, name string, age int, country_code string")
    want, got = defaultdict(set), defaultdict(set)
    for i, row in enumerate(rows):
        want[row[3]].add(i)
    for r in person_clusters(raw).collect():
        got[r.person_id].add(r.rec_id)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_components_on_synthetic_graphs(spark):
    import random

    from layerflow.operators.identity import connected_components

    rng = random.Random(3)
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(200)]
    rng.shuffle(chain)
    star = [("s000", f"s{i:03d}") for i in range(1, 50)]
    loose = [(f"r{rng.randrange(300):03d}", f"r{rng.randrange(300):03d}") for _ in range(250)]
    lonely = [("z1", "z1")]
    edges = chain + star + loose + lonely
    sets = _Sets()
    for a, b in edges:
        sets.union(a, b)
    want = defaultdict(set)
    for node in {x for e in edges for x in e}:
        want[sets.find(node)].add(node)
    got = defaultdict(set)
    df = spark.createDataFrame(edges, "a string, b string")
    for r in connected_components(df).collect():
        got[r["label"]].add(r["node"])
    assert {frozenset(v) for v in got.values()} == {frozenset(v) for v in want.values()}
    assert all(label == min(members) for label, members in got.items())


def test_names_are_normalised_once_per_spelling(spark, monkeypatch):
    from pyspark.sql import functions as F

    from layerflow.operators import identity

    calls = spark.sparkContext.accumulator(0)

    def counted(name):
        calls.add(1)
        return name.lower()

    monkeypatch.setattr(identity, "norm_name", F.udf(counted, "string"))
    raw = spark.range(3000).select(
        F.col("id").alias("rec_id"), F.lit(1).cast("long").alias("batch_id"), F.lit("Anna Bergstrom").alias("name"),
        (F.col("id") % 3 + 20).cast("int").alias("age"), F.lit("SE").alias("country_code"),
    )
    rows = person_clusters(raw).groupBy("person_id", "n_names").count().collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1000), (1, 1, 1000), (2, 1, 1000)]
    assert calls.value < 100
