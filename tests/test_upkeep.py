"""Recovery of both layers after a run that was killed at any of its renames."""

from __future__ import annotations

from collections import Counter

import pytest

from layerflow import sinks
from layerflow.jobs import ENRICHED_PEOPLE_SCHEMA, upkeep, workspace
from layerflow.operators.transforms import add_constants
from layerflow.plans.layers import DEFAULT_GENDER, LayerSet
from layerflow.sinks import append, overwrite
from layerflow.tables import TableSpec, forget
from tests.test_sinks import Killed, _dies_at


@pytest.mark.parametrize("renames", range(5))
def test_layers_agree_after_a_run_was_killed(spark, monkeypatch, renames):
    """Made-up people, one of them twice. Each table's old folder is renamed, then its new one."""
    root, suffix = workspace(spark, "test-recover")
    enriched = TableSpec("enriched_people", ENRICHED_PEOPLE_SCHEMA, "parquet", f"{root}/enriched/people", f"enriched{suffix}")
    gold = LayerSet.under(root, suffix).gold
    people = lambda *names: spark.createDataFrame([(x, 30, "2026-01-01 00:00:00.000000") for x in names], ENRICHED_PEOPLE_SCHEMA)
    as_gold = lambda rows: add_constants(rows.select("name"), {"gender": DEFAULT_GENDER})
    old, new = people("Ada", "Ada", "Bob"), people("Cleo", "Cleo", "Ada")
    append(old, enriched)
    append(as_gold(old), gold)
    with monkeypatch.context() as patch:
        _dies_at(patch, sinks, "move", renames)
        try:
            overwrite(new, enriched)
            overwrite(as_gold(new), gold)
            assert renames == 4
        except Killed:
            assert renames < 4
    names = lambda spec: Counter(x["name"] for x in spark.table(spec.qualified_name).collect())
    for _ in range(2):
        for spec in (enriched, gold):
            forget(spark, spec)  # as in a new session
        copies = upkeep.recover(spark, enriched, gold)
        assert names(enriched) == names(gold) == Counter(["Ada", "Ada", "Bob"] if renames < 2 else ["Cleo", "Cleo", "Ada"])
    assert len(copies) == len(upkeep.recover(spark, enriched, gold)) > 0
    append(people("Dan"), enriched)
    assert names(enriched)["Dan"] == 1 and names(enriched).total() == 4
