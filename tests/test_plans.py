"""Plan checks: column pruning, partition pruning, no shuffle in the layer steps, and
no Python evaluation in batch jobs."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from layerflow.jobs import layers, people
from layerflow.operators.identity import misspellings
from layerflow.sinks import append
from layerflow.sources import read_input
from layerflow.storage import scratch_dir
from layerflow.tables import TableSpec
from layerflow.jobs import PEOPLE_SNAPSHOTS_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layer_steps_do_not_shuffle(spark, sf001):
    for df in (layers.preview_raw_to_gold(spark, sf001),
               layers.raw_to_enriched(spark, sf001, dry_run=True),
               layers.enriched_to_gold(spark, sf001, dry_run=True)):
        plan = plan_of(df)
        assert "Exchange" not in plan and "Sort" not in plan, plan


def test_projection_reads_only_its_columns(spark, sf001):
    plan = plan_of(people.project_columns(spark, sf001))
    assert "ReadSchema: struct<name:string,batch_id:bigint>" in plan, plan
    gold = plan_of(layers.preview_raw_to_gold(spark, sf001))
    assert "ReadSchema: struct<name:string>" in gold, gold


def test_partition_filter_prunes(spark, sf001):
    root = scratch_dir(spark, "test-plans")
    spec = TableSpec("snaps", PEOPLE_SNAPSHOTS_SCHEMA, "parquet", f"{root}/snaps", f"t_{uuid.uuid4().hex[:8]}",
                     partition_by=("snapshot_date",))
    append(read_input(spark, sf001, "people_snapshots"), spec)
    df = spark.table(spec.qualified_name).where(F.col("snapshot_date") == F.lit("2026-03-09").cast("date"))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "(snapshot_date" in plan, plan
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_column_profile_does_not_sort_its_values(spark):
    from layerflow.jobs.people import profile_columns

    rows = spark.createDataFrame([("b", 1), ("a", 2), (None, 2)], "name string, age int")
    profile = profile_columns(rows)
    assert "SortAggregate(key=[i#" not in profile._jdf.queryExecution().executedPlan().toString()
    found = {tuple(x) for x in profile.collect()}
    assert found == {("name", 3, 1, 2, "a", "b"), ("age", 3, 0, 2, "1", "2")}


def test_patterns_of_names_are_made_once_and_in_many_tasks(spark):
    names = spark.createDataFrame([("anna berg", 20), ("amna berg", 1)], "plain string, n long")
    assert [tuple(x) for x in misspellings(names).collect()] == [("amna berg", "anna berg")]
    plan = plan_of(misspellings(names))
    assert plan.count("Generate explode(concat(") == 1, plan
    assert "REPARTITION_BY_NUM" in plan, plan
