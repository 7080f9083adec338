"""Near-duplicate vectors against the cosines of all pairs."""

import math

import numpy as np
import pytest

from layerflow.llm import vectors


def brute_force(rows, least=0.9):
    units = {}
    for i, x in rows:
        good = x is not None and len(x) and None not in x and all(map(math.isfinite, x)) and any(x)
        units[i] = np.array(x, float) / np.linalg.norm(np.array(x, float)) if good else None
    linked = lambda a, b: units[a] is not None and units[b] is not None and len(units[a]) == len(units[b]) and units[a] @ units[b] >= least
    links = {a: [b for b in units if b != a and linked(a, b)] for a in units}
    found = {}
    for a in sorted(units):
        reached, queue = {a}, [a]
        while queue:
            for b in links[queue.pop()]:
                if b not in reached:
                    reached.add(b)
                    queue.append(b)
        found[a] = (len(links[a]), min(reached), min(reached) == a)
    return found


@pytest.mark.parametrize("cell,block,strip", [(16_384, 8_192, 512), (40, 30, 7)])
def test_links_match_all_pairs(spark, monkeypatch, cell, block, strip):
    for name, value in (("CELL", cell), ("BLOCK", block), ("STRIP", strip)):
        monkeypatch.setattr(vectors, name, value)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8))
    rows = [(int(i), (centres[i % 12] + pick.normal(size=8) * 0.28).astype(np.float32).tolist()) for i in pick.permutation(260)]
    rows += [(1000 + i, rows[i % 5][1]) for i in range(40)]  # equal vectors
    rows += [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [1.0, None] * 4), (2004, [float("nan")] * 8), (2005, [float("inf")] + [1.0] * 7)]
    rows += [(3000, [1.0, 2.0]), (3001, [2.0, 4.0]), (3002, [1e-30, 2e-30])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as size", "'x' as digest")
    found = {r[0]: tuple(r)[1:] for r in vectors.near_vectors(table).collect()}
    assert found == brute_force(rows)


def test_no_rows(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
