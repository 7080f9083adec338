"""The standard raw -> enriched -> gold layer set and its two steps.

raw_to_enriched stamps every raw row with one run time; enriched_to_gold keeps the
name and adds a constant gender. Each run appends its whole source again, so after k
runs of both steps on N raw rows, enriched holds kN more rows and gold N*k(k+1)/2;
use an overwrite for repeatable runs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import types as T

from layerflow.operators.transforms import add_constants, project, stamp
from layerflow.plans.pipeline import Step
from layerflow.tables import TableSpec

# The fixed run time used when a caller gives none, so results are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 12, 12, 15, 16, 7, 777000, tzinfo=timezone.utc)
# Placeholder value of the gold layer's constant column; never inferred from data.
DEFAULT_GENDER = "male"

# Job names accepted by the entry point, and the step each one runs.
JOB_ACTIONS = {
    "enrich_raw_job": "enrich",
    "make_gold_job": "gold",
    "catalog_initialization": "provision",
}

RAW_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType(), False), T.StructField("age", T.IntegerType(), False)]
)
ENRICHED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("date", T.StringType(), False)])
GOLD_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType(), False), T.StructField("gender", T.StringType(), False)]
)


@dataclass(frozen=True)
class LayerSet:
    raw: TableSpec
    enriched: TableSpec
    gold: TableSpec

    @staticmethod
    def under(root: str, database_suffix: str = "") -> "LayerSet":
        """The standard three tables stored under ``root``."""
        return LayerSet(
            raw=TableSpec("raw_people", RAW_SCHEMA, "parquet", f"{root}/raw/raw_people",
                          f"raw_layer{database_suffix}", layer="raw"),
            enriched=TableSpec("enriched_people", ENRICHED_SCHEMA, "parquet",
                               f"{root}/enriched/enriched_people", f"enriched_layer{database_suffix}",
                               layer="enriched"),
            gold=TableSpec("gold_people", GOLD_SCHEMA, "parquet", f"{root}/enriched/gold_people",
                           f"enriched_layer{database_suffix}", layer="gold"),
        )

    def specs(self) -> list[TableSpec]:
        return [self.raw, self.enriched, self.gold]

    def with_raw_schema(self, schema: T.StructType) -> "LayerSet":
        return replace(self, raw=replace(self.raw, schema=schema))


def enrich_step(layers: LayerSet, run_time: datetime = DEFAULT_RUN_TIME) -> Step:
    return Step("enrich", layers.raw, lambda df: stamp(df, run_time, "date"), layers.enriched)


def gold_step(layers: LayerSet, gender: str = DEFAULT_GENDER) -> Step:
    return Step(
        "gold",
        layers.enriched,
        lambda df: add_constants(project(df, ["name"]), {"gender": gender}),
        layers.gold,
    )


def standard_steps(layers: LayerSet, run_time: datetime = DEFAULT_RUN_TIME,
                   gender: str = DEFAULT_GENDER) -> list[Step]:
    return [enrich_step(layers, run_time), gold_step(layers, gender)]
