"""Regular refreshes of the whole lake: new landing files go to raw, enriched and gold exactly once.

Every table is partitioned by refresh, and a refresh only ever writes its own partitions. Its commit
record, one row for all tables together, is written last. A refresh that has one is never run again.
One that was stopped has none: running it again replaces what it had written, in every table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.jobs import RAW_PEOPLE_SCHEMA, session_tz, workspace
from layerflow.jobs.landing import landing_tables
from layerflow.operators.landing import bad_records, good_records, parse_landing
from layerflow.operators.transforms import add_constants, project, stamp
from layerflow.plans.layers import DEFAULT_GENDER, LayerSet
from layerflow.sinks import append, overwrite_partitions, replace_partition
from layerflow.sources import read_input
from layerflow.tables import TableSpec, ensure_table

REFRESH = T.StructField("refresh", T.StringType(), False)
COMMIT_SCHEMA = T.StructType(
    [
        REFRESH,
        T.StructField("n_files", T.LongType(), False),
        T.StructField("n_loaded", T.LongType(), False),
        T.StructField("n_quarantined", T.LongType(), False),
        T.StructField("gold_rows", T.LongType(), False),
        T.StructField("finished_at", T.TimestampType(), False),
    ]
)


@dataclass(frozen=True)
class RefreshedLake:
    """The tables that refreshes fill, and ``commits``, which lists the finished refreshes."""

    raw: TableSpec
    quarantine: TableSpec
    enriched: TableSpec
    gold: TableSpec
    commits: TableSpec

    @staticmethod
    def under(root: str, database_suffix: str = "") -> RefreshedLake:
        raw, quarantine = landing_tables(root, database_suffix)
        layers = LayerSet.under(root, database_suffix)
        by_refresh = (
            replace(spec, schema=T.StructType([*spec.schema.fields, REFRESH]), partition_by=("refresh",))
            for spec in (raw, quarantine, layers.enriched, layers.gold)
        )
        commits = TableSpec("refreshes", COMMIT_SCHEMA, "parquet", f"{root}/raw/refreshes", raw.database, layer="raw")
        return RefreshedLake(*by_refresh, commits)


def finished_rows(spark: SparkSession, lake: RefreshedLake, table: TableSpec) -> DataFrame:
    """The rows of ``table`` that finished refreshes wrote; those of one that is still running are left out."""
    return spark.table(table.qualified_name).join(spark.table(lake.commits.qualified_name).select("refresh"), "refresh", "left_semi")


def refresh(spark: SparkSession, files: DataFrame, lake: RefreshedLake, name: str, run_time: datetime | None = None) -> bool:
    """Load ``files`` into raw, stamp the loaded records for enriched and carry their names to gold.

    ``files`` is what landed since the last refresh, as ``path, modified_at, length, content``, and
    ``name`` names this one for good. Returns False, and changes nothing, if it is finished already. Bad
    records go to quarantine. Run one refresh at a time.
    """
    for spec in (lake.raw, lake.quarantine, lake.enriched, lake.gold, lake.commits):
        ensure_table(spark, spec)
    if not spark.table(lake.commits.qualified_name).where(F.col("refresh") == name).isEmpty():
        return False
    own = lambda spec: spark.table(spec.qualified_name).where(F.col("refresh") == name).drop("refresh")

    parsed = parse_landing(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_partition(good_records(parsed), lake.raw, name)
        replace_partition(bad_records(parsed), lake.quarantine, name)
    finally:
        parsed.unpersist()
    stamped = stamp(project(own(lake.raw), ["name", "age"]), run_time or datetime.now(timezone.utc))
    replace_partition(stamped, lake.enriched, name)
    replace_partition(add_constants(project(own(lake.enriched), ["name"]), {"gender": DEFAULT_GENDER}), lake.gold, name)

    counts = [files.count(), own(lake.raw).count(), own(lake.quarantine).count()]
    counts.append(finished_rows(spark, lake, lake.gold).count() + own(lake.gold).count())
    # A single row makes a single file, which appears as a whole or not at all.
    append(spark.createDataFrame([(name, *counts, datetime.now(timezone.utc))], COMMIT_SCHEMA).coalesce(1), lake.commits)
    return True


def _utc_date(spark: SparkSession, column: str) -> Column:
    return F.convert_timezone(F.lit(session_tz(spark)), F.lit("UTC"), F.col(column).cast("timestamp_ntz")).cast("date")


def refresh_by_month(spark: SparkSession, files: DataFrame, lake: RefreshedLake) -> DataFrame:
    """One refresh for each UTC month in which files were modified, in order; finished ones are left out.

    Returns ``month, n_files, n_loaded, n_quarantined, gold_rows`` of every finished refresh.
    """
    month = F.trunc(_utc_date(spark, "modified_at"), "month").cast("string")
    for (name,) in files.select(month.alias("month")).distinct().orderBy("month").collect():
        refresh(spark, files.where(month == name), lake, name)
    return spark.table(lake.commits.qualified_name).select(
        F.col("refresh").cast("date").alias("month"), "n_files", "n_loaded", "n_quarantined", "gold_rows"
    )


def incremental_lake_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """An empty lake filled month by month from the landing files, with what each refresh loaded."""
    root, suffix = workspace(spark, "refresh")
    return refresh_by_month(spark, read_input(spark, folder, "landing_files"), RefreshedLake.under(root, suffix))


DAY = T.StructField("day", T.DateType())


@dataclass(frozen=True)
class DailyRecords:
    """``records``, partitioned by the day they were recorded, and ``replaced``, the days that each refresh touched."""

    records: TableSpec
    replaced: TableSpec

    @staticmethod
    def under(root: str, database_suffix: str = "") -> DailyRecords:
        database = f"raw_layer{database_suffix}"
        schema = T.StructType([*RAW_PEOPLE_SCHEMA.fields, DAY])
        return DailyRecords(
            TableSpec("people_by_day", schema, "parquet", f"{root}/raw/people_by_day", database, "day"),
            TableSpec("replaced_days", T.StructType([DAY, REFRESH]), "parquet", f"{root}/raw/replaced_days", database, "refresh"),
        )


def merge_late_records(spark: SparkSession, landed: DataFrame, tables: DailyRecords, name: str) -> None:
    """Merge newly ``landed`` records into the days they were recorded; all other days keep their files.

    A day keeps the record of each ``rec_id`` that landed last. Records without a recording time are
    left out. All days are replaced or none, and a refresh may be run again under its ``name``.
    """
    for spec in (tables.records, tables.replaced):
        ensure_table(spark, spec)
    new = landed.withColumn("day", _utc_date(spark, "recorded_at")).where("day IS NOT NULL").select(*tables.records.columns)
    days = [x["day"] for x in new.select("day").distinct().collect()]  # so that only their partitions are read
    if not days:
        return
    both = new.unionByName(spark.table(tables.records.qualified_name).where(F.col("day").isin(days)))
    others = [c for c in both.columns if c not in ("day", "rec_id", "landed_at")]
    latest = both.groupBy("day", "rec_id").agg(F.max(F.struct("landed_at", *others)).alias("latest"))
    overwrite_partitions(latest.select("day", "rec_id", "latest.*"), tables.records)
    replace_partition(spark.createDataFrame([(x,) for x in days], T.StructType([DAY])), tables.replaced, name)


def refresh_late_days(spark: SparkSession, folder: str) -> DataFrame:
    """The raw layer by recording day, kept current month by month while records land late.

    Returns ``day, n_records, last_landed, n_refreshes``, the last being how often a day was replaced.
    """
    tables = DailyRecords.under(*workspace(spark, "late-days"))
    raw = read_input(spark, folder, "raw_people")
    month = F.trunc(_utc_date(spark, "landed_at"), "month").cast("string")
    for (name,) in raw.where("landed_at IS NOT NULL").select(month.alias("month")).distinct().orderBy("month").collect():
        merge_late_records(spark, raw.where(month == name), tables, name)
    ensure_table(spark, tables.records)
    ensure_table(spark, tables.replaced)
    days = spark.table(tables.records.qualified_name).groupBy("day").agg(F.count(F.lit(1)).alias("n_records"), F.max("landed_at").alias("last_landed"))
    return days.join(spark.table(tables.replaced.qualified_name).groupBy("day").agg(F.count(F.lit(1)).alias("n_refreshes")), "day")


REFRESH_LATE_DAYS_SQL = """
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT rec_id) AS n_records, max(landed_at) AS last_landed,
       count(DISTINCT date_trunc('month', landed_at AT TIME ZONE 'UTC')) AS n_refreshes
FROM raw_people WHERE recorded_at IS NOT NULL GROUP BY 1
"""
