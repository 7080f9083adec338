"""Jobs that move the people layers through stored tables.

The raw and enriched inputs are read from ``<folder>/<table>.parquet`` with their
declared schemas; targets are created at their declared locations under a fresh
folder of the shared checkpoint area, in databases unique to the run.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions.texts import guarded, unguarded
from layerflow.jobs import ENRICHED_PEOPLE_SCHEMA, RAW_PEOPLE_SCHEMA, workspace
from layerflow.operators.diff import changed_groups
from layerflow.operators.transforms import stamp
from layerflow.plans.layers import DEFAULT_GENDER, DEFAULT_RUN_TIME, LayerSet, enrich_step, gold_step
from layerflow.plans.pipeline import run
from layerflow.sinks import append, overwrite, write_path
from layerflow.sources import read_input, read_path
from layerflow.tables import TableSpec, ensure_table, specs_from_listing, spec_named


def raw_input_spec(folder: str) -> TableSpec:
    """The raw layer as given: Parquet at ``<folder>/raw_people.parquet``, read by path."""
    return TableSpec("raw_people", RAW_PEOPLE_SCHEMA, "parquet", f"{folder.rstrip('/')}/raw_people.parquet")


def enriched_input_spec(folder: str) -> TableSpec:
    return TableSpec("enriched_people", ENRICHED_PEOPLE_SCHEMA, "parquet",
                     f"{folder.rstrip('/')}/enriched_people.parquet")


def scan_path(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored raw row read at its path with the declared schema (no inference)."""
    spec = raw_input_spec(folder)
    return read_path(spark, spec.location, spec.schema, spec.format)


SCAN_PATH_SQL = "SELECT * FROM raw_people"


def raw_to_enriched(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME, dry_run: bool = False
) -> DataFrame:
    """Stamp the whole raw layer with one run time and append it to the enriched table.

    The append matches columns by name and widens enriched with raw columns it lacks;
    a batch with NULL in a required column (name, age) is refused whole and the table
    stays as it was. The stamped batch is returned either way; a dry run writes nothing.
    """
    root, suffix = workspace(spark, "raw-to-enriched")
    layers = replace(LayerSet.under(root, suffix), raw=raw_input_spec(folder))
    if not dry_run:
        ensure_table(spark, layers.enriched)
    [result] = run(spark, [enrich_step(layers, run_time)], dry_run=dry_run, raise_on_refusal=False)
    return result.batch


RAW_TO_ENRICHED_SQL = "SELECT *, '2024-12-12 15:16:07.777000' AS date FROM raw_people"


def enriched_to_gold(
    spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER, dry_run: bool = False
) -> DataFrame:
    """Keep the enriched names, add the constant gender and append to gold.

    Gold is created at its declared location on first use. A batch with a NULL name is
    refused whole (name is required in gold). Returns the batch.
    """
    root, suffix = workspace(spark, "enriched-to-gold")
    layers = replace(LayerSet.under(root, suffix), enriched=enriched_input_spec(folder))
    [result] = run(spark, [gold_step(layers, gender)], dry_run=dry_run, raise_on_refusal=False)
    return result.batch


ENRICHED_TO_GOLD_SQL = "SELECT name, 'male' AS gender FROM enriched_people"


def valid_raw(raw: DataFrame) -> DataFrame:
    """Raw rows that meet the enriched layer's NOT NULL contract (name and age present)."""
    return raw.where(F.col("name").isNotNull() & F.col("age").isNotNull())


def enriched_layer_idempotent_rerun(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME, runs: int = 2
) -> DataFrame:
    """Replace the enriched layer with the stamped raw layer; rerunning never grows it.

    Each run overwrites through a checked staging copy, so a run that fails keeps the
    previous contents. The job runs ``runs`` times and returns the table as read back.
    """
    root, suffix = workspace(spark, "enriched-rerun")
    layers = LayerSet.under(root, suffix)
    batch = stamp(valid_raw(read_input(spark, folder, "raw_people")), run_time, "date")
    for _ in range(runs):
        overwrite(batch, layers.enriched)
    return spark.table(layers.enriched.qualified_name).select(*batch.columns)


ENRICHED_LAYER_IDEMPOTENT_RERUN_SQL = """
SELECT *, '2024-12-12 15:16:07.777000' AS date FROM raw_people WHERE name IS NOT NULL AND age IS NOT NULL
"""


def raw_to_enriched_by_country(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stamp valid raw rows into the country-partitioned enriched table declared in the specs."""
    root, suffix = workspace(spark, "enriched-by-country")
    spec = spec_named(specs_from_listing(read_input(spark, folder, "table_specs")), "enriched_people_by_country")
    spec = spec.rebased(root, suffix)
    batch = stamp(valid_raw(read_input(spark, folder, "raw_people")), run_time, "date").select(*spec.columns)
    append(guarded(batch, "country_code"), spec)
    return unguarded(spark.table(spec.qualified_name).select(*spec.columns), "country_code")


RAW_TO_ENRICHED_BY_COUNTRY_SQL = """
SELECT name, age, '2024-12-12 15:16:07.777000' AS date, country_code FROM raw_people
WHERE name IS NOT NULL AND age IS NOT NULL
"""


def _round_trip(spark: SparkSession, df: DataFrame, fmt: str, label: str) -> DataFrame:
    root, suffix = workspace(spark, label)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    spec = TableSpec(f"people_{fmt}", schema,
                     fmt, f"{root}/people_{fmt}", f"layer{suffix}")
    texts = [f.name for f in df.schema.fields if fmt == "csv" and isinstance(f.dataType, T.StringType)]
    append(guarded(df, *texts), spec)
    return unguarded(spark.table(spec.qualified_name).select(*df.columns), *texts)


def json_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw layer as a JSON-lines table and read it back with its schema."""
    return _round_trip(spark, read_input(spark, folder, "raw_people"), "json", "json-table")


def csv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the enriched layer as a CSV table with a header and read it back with its schema."""
    return _round_trip(spark, read_input(spark, folder, "enriched_people"), "csv", "csv-table")


JSON_TABLE_SQL = "SELECT * FROM raw_people"
CSV_TABLE_SQL = "SELECT * FROM enriched_people"


def partition_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per partition when the raw layer is written partitioned by country code.

    The partitioned copy is read back with the declared schema, so values such as
    '007' or 'de' keep their type and case, and NULL and '' stay apart.
    """
    root, _ = workspace(spark, "partition-layout")
    path = f"{root}/raw_people_by_country"
    write_path(guarded(read_input(spark, folder, "raw_people"), "country_code"), path, "parquet", partition_by=("country_code",))
    back = unguarded(read_path(spark, path, RAW_PEOPLE_SCHEMA, "parquet"), "country_code")
    return back.groupBy("country_code").agg(F.count(F.lit(1)).alias("n_rows"))


PARTITION_LAYOUT_SQL = "SELECT country_code, count(*) AS n_rows FROM raw_people GROUP BY country_code"


def multiset_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose copy counts differ between two tables, matched on every column.

    Both sides are tagged (+1 left, -1 right), unioned and counted in one
    aggregation over all columns; grouping treats NULL as equal to NULL. Output: the
    row, ``side`` ('left' or 'right', where the surplus copies are) and ``copies``
    (the surplus).
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("__side")).unionByName(
        right.select(*cols, F.lit(-1).alias("__side"))
    )
    diff = tagged.groupBy(*cols).agg(F.sum("__side").alias("__diff")).where(F.col("__diff") != 0)
    return diff.select(
        *cols,
        F.when(F.col("__diff") > 0, "left").otherwise("right").alias("side"),
        F.abs(F.col("__diff")).cast("bigint").alias("copies"),
    )


def table_self_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the raw layer against its own copy written and read back; finds nothing.

    Rows are only compared, and shuffled, for groups of records whose digests differ.
    """
    root, _ = workspace(spark, "self-diff")
    raw = read_input(spark, folder, "raw_people")
    path = f"{root}/raw_people"
    write_path(raw, path)
    back = read_path(spark, path, raw.schema)
    return multiset_diff(*changed_groups(raw, back, ["rec_id"], raw.columns)).select("rec_id", "side")


TABLE_SELF_DIFF_SQL = "SELECT rec_id, 'left' AS side FROM raw_people WHERE false"


def preview_raw_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of raw-to-enriched then enriched-to-gold on the raw layer, in memory.

    Nothing is written and no table or database is created: the enriched preview is
    handed straight to the gold step.
    """
    layers = replace(LayerSet.under("unused", ""), raw=raw_input_spec(folder))
    results = run(spark, [enrich_step(layers), gold_step(layers)], dry_run=True)
    return results[-1].batch


PREVIEW_RAW_TO_GOLD_SQL = "SELECT name, 'male' AS gender FROM raw_people"
