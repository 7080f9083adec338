"""Contract checks of incoming batch schemas against the declared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.jobs import session_tz
from layerflow.operators.schemas import added_columns, check_batches, schema_differences, verdict_and_detail
from layerflow.sources import read_input
from layerflow.storage import cut_lineage


def check_batch_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per incoming batch: accept, evolve or the reason to reject, with columns."""
    batches = read_input(spark, folder, "batch_schemas")
    specs = read_input(spark, folder, "table_specs")
    return check_batches(batches, specs).select("batch_id", "table_name", "verdict", "detail")


def schema_drift_history(spark: SparkSession, folder: str) -> DataFrame:
    """Batches per target table, UTC arrival day and verdict."""
    checked = check_batches(read_input(spark, folder, "batch_schemas"), read_input(spark, folder, "table_specs"))
    day = F.convert_timezone(F.lit(session_tz(spark)), F.lit("UTC"), F.col("arrived_at").cast("timestamp_ntz")).cast("date")
    return checked.groupBy("table_name", day.alias("day"), "verdict").agg(F.count(F.lit(1)).alias("n_batches"))


def schema_diff(spark: SparkSession, folder: str, table: str = "raw_people") -> DataFrame:
    """Per batch aimed at ``table``: columns on one side only, or retyped, against the declaration."""
    specs = read_input(spark, folder, "table_specs").where(F.col("table_name") == table).select(
        "table_name", F.col("columns").alias("__declared")
    )
    batches = read_input(spark, folder, "batch_schemas").where(F.col("table_name") == table)
    rows = batches.join(specs, "table_name").select(
        "batch_id", F.explode(schema_differences(F.col("columns"), F.col("__declared"))).alias("d")
    )
    return rows.select("batch_id", "d.d1_name", "d.d1_type", "d.d2_name", "d.d2_type")


def evolve_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each declared table's schema after folding in its accepted batches in arrival order.

    Batches are checked against the current schema, which only 'evolve' changes (by
    appending the batch's new columns, nullable, in batch order). Each round finds,
    for every table at once, the earliest batch after the last evolution that would
    evolve the current schema; rounds repeat until no table changes, so the number of
    distributed passes is the largest number of evolutions of one table.
    """
    specs = read_input(spark, folder, "table_specs")
    batches = read_input(spark, folder, "batch_schemas").select(
        "batch_id", "table_name", "columns", F.struct("arrived_at", "batch_id").alias("pos")
    )
    declared = F.transform(
        F.col("columns"),
        lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type"), c["nullable"].alias("nullable"),
                           F.lit(None).cast("bigint").alias("added_by_batch")),
    )
    state = specs.select("table_name", declared.alias("current"), F.lit(None).alias("after"))
    state = state.withColumn("after", F.col("after").cast("struct<arrived_at:timestamp,batch_id:bigint>"))
    while True:
        joined = batches.join(state, "table_name").where(
            F.col("after").isNull() | (F.col("pos") > F.col("after"))
        )
        verdict, _ = verdict_and_detail(F.col("columns"), F.col("current"))
        candidates = joined.where(verdict == "evolve")
        first = candidates.groupBy("table_name").agg(
            F.min_by(F.struct("batch_id", "columns", "pos"), F.col("pos")).alias("b")
        )
        if first.isEmpty():
            break
        grown = state.join(first, "table_name", "left").select(
            "table_name",
            F.when(
                F.col("b").isNull(), F.col("current")
            ).otherwise(
                F.concat(
                    F.col("current"),
                    F.transform(
                        added_columns(F.col("b.columns"), F.col("current")),
                        lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type"),
                                           F.lit(True).alias("nullable"),
                                           F.col("b.batch_id").alias("added_by_batch")),
                    ),
                )
            ).alias("current"),
            F.coalesce(F.col("b.pos"), F.col("after")).alias("after"),
        )
        state = cut_lineage(grown)
    return state.select("table_name", F.posexplode("current").alias("i", "c")).select(
        "table_name",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("c.name").alias("column_name"),
        F.col("c.type").alias("column_type"),
        F.col("c.nullable").alias("nullable"),
        F.col("c.added_by_batch").alias("added_by_batch"),
    )
