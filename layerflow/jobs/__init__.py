"""Named jobs over a folder of layer tables.

Every job takes ``(spark, folder)``: ``folder`` holds the lake's tables as Parquet
files named ``<table>.parquet`` (``raw_people``, ``enriched_people``,
``people_snapshots``, ``landing_files``, ``ingest_ledger``, ``job_runs``,
``table_specs``, ``batch_schemas``). Jobs that store tables write under a fresh
folder inside ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from layerflow.storage import scratch_dir

# The raw layer as stored: one row per landed record.
RAW_PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
# The enriched layer as stored by earlier runs.
ENRICHED_PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("date", T.StringType()),
    ]
)
JOB_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("dry_run", T.BooleanType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
    ]
)
PEOPLE_SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def session_tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def workspace(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh storage root and a database-name suffix for one run of one job."""
    return scratch_dir(spark, label), f"_{uuid.uuid4().hex[:10]}"
