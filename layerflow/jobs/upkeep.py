"""Upkeep of stored layer tables: take back a run, recover from a killed one, erase a person, and turn text stamps into timestamps."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions.names import norm_name
from layerflow.functions.stamps import format_run_time, parse_stamp_utc
from layerflow.operators.transforms import add_constants, project
from layerflow.plans.layers import DEFAULT_GENDER
from layerflow.sinks import migrate, overwrite, remove_rows
from layerflow.storage import copies_beside
from layerflow.tables import TableSpec, ensure_table

STAMPED_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("date", T.TimestampType())])


def undo_run(spark: SparkSession, enriched: TableSpec, gold: TableSpec, run_time: datetime | None = None) -> DataFrame:
    """Take the rows stamped with one run time out of ``enriched`` and rebuild ``gold`` from the rest.

    ``run_time`` (naive times are UTC) defaults to the latest valid stamp. It matches every spelling
    of the instant; rows with other or invalid stamps stay. Each table is replaced as a whole or not
    at all. Gold comes first, so the run stays the latest one in ``enriched`` until all is done, and
    running an undo again completes one that was stopped.
    """
    rows = spark.table(enriched.qualified_name)
    micros = F.unix_micros(parse_stamp_utc(F.col("date")))
    if run_time is None:
        undone = rows.select(F.max(micros)).first()[0]
    else:
        text = datetime.fromisoformat(format_run_time(run_time)).replace(tzinfo=timezone.utc)
        undone = (text - datetime(1970, 1, 1, tzinfo=timezone.utc)) // datetime.resolution
    remaining = rows.where(~micros.eqNullSafe(F.lit(undone)) | micros.isNull())
    names = project(remaining, ["name"]).where(F.col("name").isNotNull())
    overwrite(add_constants(names, {"gender": DEFAULT_GENDER}), gold)
    overwrite(remaining, enriched)
    return spark.table(gold.qualified_name)


def recover(spark: SparkSession, enriched: TableSpec, gold: TableSpec) -> list[str]:
    """Bring ``enriched`` and ``gold`` in order after a run that replaces both was killed, at whatever moment.

    A table whose replacement was interrupted gets its former rows back; new rows that could already be
    read stay. Gold is rebuilt only if it does not hold one row for each named row of enriched, so
    recovering again changes nothing. Returns the folders with replaced or half-written copies beside
    the two tables, for the owner of the storage to delete.
    """
    for spec in (enriched, gold):
        ensure_table(spark, spec)
    names = project(spark.table(enriched.qualified_name), ["name"]).where(F.col("name").isNotNull())
    wanted = add_constants(names, {"gender": DEFAULT_GENDER})
    held = spark.table(gold.qualified_name).select(*wanted.columns)
    both = wanted.withColumn("n", F.lit(1)).unionByName(held.withColumn("n", F.lit(-1)))
    if not both.groupBy(*wanted.columns).agg(F.sum("n").alias("n")).where("n != 0").isEmpty():
        overwrite(wanted, gold)
    return [copy for spec in (enriched, gold) for copy in copies_beside(spark, spec.location)]


def erase_person(spark: SparkSession, tables: list[TableSpec], name: str) -> DataFrame:
    """Take every row of a person out of ``tables``, each of which has a ``name`` column.

    Rows match if their names differ from ``name`` in case, spacing or Unicode form at most. Returns
    ``table_name, n_erased, n_kept, old_files``. The last names the folder with the files that still
    hold the person, for the owner of the storage to delete; it is NULL where nothing was erased.
    """
    wanted = norm_name(F.lit(name))
    if not spark.range(1).select(wanted).first()[0]:
        raise ValueError("a name is needed to erase a person")
    found = []
    for spec in tables:
        n_erased, old_files = remove_rows(spark, spec, norm_name(F.col("name")) == wanted)
        found.append((spec.name, n_erased, spark.table(spec.qualified_name).count(), old_files))
    return spark.createDataFrame(found, "table_name string, n_erased long, n_kept long, old_files string")


def stamps_to_timestamps(spark: SparkSession, enriched: TableSpec, quarantine: TableSpec) -> TableSpec:
    """Rewrite ``enriched (name, age, date as text)`` as ``name, date`` with real timestamps.

    Rows without a valid stamp go to ``quarantine`` as they were, which they replace, so a run that
    failed can be repeated. Returns the table's new declaration, which later appends follow.
    """
    rows = spark.table(enriched.qualified_name)
    instant = parse_stamp_utc(F.col("date"))
    overwrite(rows.where(instant.isNull()), quarantine)
    migrated = replace(enriched, schema=STAMPED_SCHEMA)
    migrate(rows.where(instant.isNotNull()).select("name", instant.alias("date")), enriched, migrated)
    return migrated
