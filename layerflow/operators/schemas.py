"""Contract checks of incoming batch schemas, as array expressions over schema listings.

A schema listing is an ``array<struct<name, type, nullable>>`` column. Checks run per
row with Spark's higher-order functions, so thousands of batches are checked in one
distributed pass, each against its target's declaration joined by table name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Verdicts, in the order they are decided.
VERDICTS = ("unknown_table", "duplicate_column", "empty", "dropped", "retyped", "evolve", "accept")


def _names(cols: Column) -> Column:
    return F.transform(cols, lambda c: c["name"])


def _joined(names: Column) -> Column:
    return F.array_join(F.array_sort(names), ",")


def duplicated_names(batch: Column) -> Column:
    names = _names(batch)
    return F.array_distinct(F.filter(names, lambda n: F.size(F.filter(names, lambda m: m == n)) > 1))


def dropped_names(batch: Column, declared: Column) -> Column:
    names = _names(batch)
    return F.filter(_names(declared), lambda n: ~F.array_contains(names, n))


def retyped_names(batch: Column, declared: Column) -> Column:
    return F.transform(
        F.filter(
            declared,
            lambda d: F.exists(batch, lambda b: (b["name"] == d["name"]) & (b["type"] != d["type"])),
        ),
        lambda d: d["name"],
    )


def added_columns(batch: Column, declared: Column) -> Column:
    names = _names(declared)
    return F.filter(batch, lambda b: ~F.array_contains(names, b["name"]))


def verdict_and_detail(batch: Column, declared: Column) -> tuple[Column, Column]:
    """``verdict`` and ``detail`` (sorted, comma-joined column names) of one batch.

    ``declared`` is NULL when the target has no spec. Names compare exactly, so a
    case-changed name is both dropped and added, hence 'dropped'. Nullability never
    decides.
    """
    dup = duplicated_names(batch)
    dropped = dropped_names(batch, declared)
    retyped = retyped_names(batch, declared)
    added = _names(added_columns(batch, declared))
    verdict = (
        F.when(declared.isNull(), "unknown_table")
        .when(F.size(dup) > 0, "duplicate_column")
        .when(F.size(batch) == 0, "empty")
        .when(F.size(dropped) > 0, "dropped")
        .when(F.size(retyped) > 0, "retyped")
        .when(F.size(added) > 0, "evolve")
        .otherwise("accept")
    )
    detail = (
        F.when(declared.isNull(), "")
        .when(F.size(dup) > 0, _joined(dup))
        .when(F.size(batch) == 0, "")
        .when(F.size(dropped) > 0, _joined(dropped))
        .when(F.size(retyped) > 0, _joined(retyped))
        .when(F.size(added) > 0, _joined(added))
        .otherwise("")
    )
    return verdict, detail


def check_batches(batches: DataFrame, specs: DataFrame) -> DataFrame:
    """``batch_id, table_name, verdict, detail, arrived_at`` for every batch.

    ``specs`` holds ``table_name, columns``; table names match exactly.
    """
    declared = specs.select("table_name", F.col("columns").alias("__declared"))
    joined = batches.join(declared, "table_name", "left")
    verdict, detail = verdict_and_detail(F.col("columns"), F.col("__declared"))
    return joined.select("batch_id", "table_name", verdict.alias("verdict"), detail.alias("detail"), "arrived_at")


def schema_differences(batch: Column, declared: Column) -> Column:
    """Rows ``(d1_name, d1_type, d2_name, d2_type)`` of a schema diff, as an array.

    A column on one side only, or a batch column whose type text differs from the
    declared one (one row per such occurrence); '' fills the absent side.
    """
    declared_names = _names(declared)
    batch_names = _names(batch)
    only_declared = F.transform(
        F.filter(declared, lambda d: ~F.array_contains(batch_names, d["name"])),
        lambda d: F.struct(d["name"].alias("d1_name"), d["type"].alias("d1_type"),
                           F.lit("").alias("d2_name"), F.lit("").alias("d2_type")),
    )
    only_batch = F.transform(
        F.filter(batch, lambda b: ~F.array_contains(declared_names, b["name"])),
        lambda b: F.struct(F.lit("").alias("d1_name"), F.lit("").alias("d1_type"),
                           b["name"].alias("d2_name"), b["type"].alias("d2_type")),
    )
    retyped = F.flatten(
        F.transform(
            batch,
            lambda b: F.transform(
                F.filter(declared, lambda d: (d["name"] == b["name"]) & (d["type"] != b["type"])),
                lambda d: F.struct(d["name"].alias("d1_name"), d["type"].alias("d1_type"),
                                   b["name"].alias("d2_name"), b["type"].alias("d2_type")),
            ),
        )
    )
    return F.concat(only_declared, retyped, only_batch)
