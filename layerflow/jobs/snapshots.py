"""Jobs over the keyed people snapshots: diffs, change logs, point-in-time views, upserts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.jobs import workspace
from layerflow.operators.diff import align_keys, diff_rows as diff_keyed_rows, fill_blanks as blank_nulls
from layerflow.operators.snapshots import as_of, merge_changes, representatives, snapshot_changes, versions
from layerflow.operators.transforms import add_constants as add_literal_columns
from layerflow.operators.transforms import stamp
from layerflow.plans.layers import DEFAULT_RUN_TIME
from layerflow.sinks import overwrite
from layerflow.sources import read_input
from layerflow.tables import spec_named, specs_from_listing

# The two snapshots compared by the diff jobs.
LEFT_DAY = date(2026, 3, 30)
RIGHT_DAY = date(2026, 4, 20)
COMPARED = ["name", "age", "gender", "country_code"]


def _snaps(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "people_snapshots")


def _day(snaps: DataFrame, day: date) -> DataFrame:
    return snaps.where(F.col("snapshot_date") == F.lit(day))


def stamp_run_time(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """person_id of every snapshot row with one run-time stamp as text."""
    return stamp(_snaps(spark, folder).select("person_id"), run_time, "date")


STAMP_RUN_TIME_SQL = "SELECT person_id, '2024-12-12 15:16:07.777000' AS date FROM people_snapshots"


def add_constants(spark: SparkSession, folder: str) -> DataFrame:
    """person_id of every snapshot row with constant origin 'crm' and revision 1."""
    return add_literal_columns(_snaps(spark, folder).select("person_id"), {"origin": "crm", "revision": 1})


ADD_CONSTANTS_SQL = "SELECT person_id, 'crm' AS origin, 1::INTEGER AS revision FROM people_snapshots"


def align_by_key(spark: SparkSession, folder: str, left_day: date = LEFT_DAY, right_day: date = RIGHT_DAY) -> DataFrame:
    """Pair the person keys of two snapshots, keeping keys only one side has."""
    snaps = _snaps(spark, folder)
    return align_keys(_day(snaps, left_day), _day(snaps, right_day), "person_id")


ALIGN_BY_KEY_SQL = """
SELECT a.person_id AS left_key, b.person_id AS right_key
FROM (SELECT person_id FROM people_snapshots WHERE snapshot_date = DATE '2026-03-30') a
FULL JOIN (SELECT person_id FROM people_snapshots WHERE snapshot_date = DATE '2026-04-20') b
ON a.person_id = b.person_id
"""


def diff_rows(spark: SparkSession, folder: str, left_day: date = LEFT_DAY, right_day: date = RIGHT_DAY) -> DataFrame:
    """Row diff of two snapshots: keys on one side only, or with a differing value."""
    snaps = _snaps(spark, folder)
    out = diff_keyed_rows(_day(snaps, left_day), _day(snaps, right_day), ["person_id"], COMPARED)
    return out.select(
        "person_id", "left_name", "right_name", "left_age", "right_age", "left_gender", "right_gender",
        "left_country_code", "right_country_code",
    )


DIFF_ROWS_SQL = """
SELECT coalesce(a.person_id, b.person_id) AS person_id, a.name AS left_name, b.name AS right_name,
       a.age AS left_age, b.age AS right_age, a.gender AS left_gender, b.gender AS right_gender,
       a.country_code AS left_country_code, b.country_code AS right_country_code
FROM (SELECT * FROM people_snapshots WHERE snapshot_date = DATE '2026-03-30') a
FULL JOIN (SELECT * FROM people_snapshots WHERE snapshot_date = DATE '2026-04-20') b
ON a.person_id = b.person_id
WHERE a.person_id IS NULL OR b.person_id IS NULL
   OR a.name IS DISTINCT FROM b.name OR a.age IS DISTINCT FROM b.age
   OR a.gender IS DISTINCT FROM b.gender OR a.country_code IS DISTINCT FROM b.country_code
"""


def fill_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot row diff with NULLs in string columns shown as ''."""
    return blank_nulls(diff_rows(spark, folder))


FILL_BLANKS_SQL = f"""
SELECT person_id, coalesce(left_name, '') AS left_name, coalesce(right_name, '') AS right_name,
       left_age, right_age, coalesce(left_gender, '') AS left_gender, coalesce(right_gender, '') AS right_gender,
       coalesce(left_country_code, '') AS left_country_code, coalesce(right_country_code, '') AS right_country_code
FROM ({DIFF_ROWS_SQL})
"""

# Representative row per (snapshot_date, person_id), shared by the snapshot oracles.
_REPRESENTATIVES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, person_id
    ORDER BY updated_at DESC NULLS LAST, age DESC NULLS LAST, name ASC NULLS LAST,
             gender ASC NULLS LAST, country_code ASC NULLS LAST) AS rn
  FROM people_snapshots) WHERE rn = 1
"""


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every person added, removed or changed between consecutive snapshots."""
    return snapshot_changes(_snaps(spark, folder)).select("snapshot_date", "person_id", "change")


SNAPSHOT_DIFF_SQL = f"""
WITH reps AS ({_REPRESENTATIVES_SQL}),
days AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
         FROM (SELECT DISTINCT snapshot_date FROM people_snapshots)),
cur AS (SELECT r.*, d.prev_date FROM reps r JOIN days d USING (snapshot_date) WHERE d.prev_date IS NOT NULL),
prev AS (SELECT r.*, d.snapshot_date AS next_date FROM reps r JOIN days d ON r.snapshot_date = d.prev_date)
SELECT coalesce(c.snapshot_date, p.next_date) AS snapshot_date, coalesce(c.person_id, p.person_id) AS person_id,
  CASE WHEN p.person_id IS NULL THEN 'added' WHEN c.person_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur c FULL JOIN prev p ON c.snapshot_date = p.next_date AND c.person_id = p.person_id
WHERE p.person_id IS NULL OR c.person_id IS NULL
   OR c.name IS DISTINCT FROM p.name OR c.age IS DISTINCT FROM p.age
   OR c.gender IS DISTINCT FROM p.gender OR c.country_code IS DISTINCT FROM p.country_code
"""


def snapshot_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """People added, removed and changed per snapshot."""
    return snapshot_diff(spark, folder).groupBy("snapshot_date", "change").agg(
        F.count(F.lit(1)).alias("n_people")
    )


SNAPSHOT_CHANGE_COUNTS_SQL = f"""
SELECT snapshot_date, change, count(*) AS n_people FROM ({SNAPSHOT_DIFF_SQL}) GROUP BY ALL
"""


def people_as_of(spark: SparkSession, folder: str, day: date = date(2026, 4, 1)) -> DataFrame:
    """Each person's representative row in the latest snapshot not after ``day``."""
    return as_of(_snaps(spark, folder), day).select(
        "person_id", "name", "age", "gender", "country_code", "updated_at", "snapshot_date"
    )


PEOPLE_AS_OF_SQL = f"""
SELECT person_id, name, age, gender, country_code, updated_at, snapshot_date FROM ({_REPRESENTATIVES_SQL})
WHERE snapshot_date = (SELECT max(snapshot_date) FROM people_snapshots WHERE snapshot_date <= DATE '2026-04-01')
"""


def gold_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Name and gender as stored, per person of the latest snapshot."""
    snaps = _snaps(spark, folder)
    latest = snaps.select(F.max("snapshot_date")).scalar()
    return representatives(_day(snaps, latest)).select("person_id", "name", "gender")


GOLD_FROM_SNAPSHOT_SQL = f"""
SELECT person_id, name, gender FROM ({_REPRESENTATIVES_SQL})
WHERE snapshot_date = (SELECT max(snapshot_date) FROM people_snapshots)
"""


def people_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every person's data, with the snapshot dates between which it held."""
    return versions(_snaps(spark, folder))


PEOPLE_HISTORY_SQL = f"""
WITH days AS (SELECT snapshot_date, row_number() OVER w AS n, lead(snapshot_date) OVER w AS next_date
              FROM (SELECT DISTINCT snapshot_date FROM people_snapshots) WINDOW w AS (ORDER BY snapshot_date)),
runs AS (SELECT r.*, d.n, d.next_date,
           d.n - row_number() OVER (PARTITION BY person_id, name, age, gender, country_code ORDER BY d.n) AS run
         FROM ({_REPRESENTATIVES_SQL}) r JOIN days d USING (snapshot_date))
SELECT person_id, min(snapshot_date) AS valid_from, arg_max_null(next_date, n) AS valid_to, name, age, gender, country_code
FROM runs GROUP BY person_id, run, name, age, gender, country_code
"""

# Columns of the current-people table kept by the upsert job.
CURRENT_PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("snapshot_date", T.DateType(), False),
    ]
)


def apply_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each snapshot, in date order, into the current-people table declared in the
    specs (created at its declared location, partitioned as declared; ``updated_at`` is
    added by the first merge).

    For snapshot d: people added or changed since the previous snapshot are inserted
    or replaced by d's representative row, removed people are deleted, and people
    present but unchanged are refreshed to d's row (their ``updated_at`` and
    ``snapshot_date`` move on). Every merge rewrites the table through a checked
    staging copy, so a failed merge keeps the previous state, and merging the same
    snapshot again changes nothing.
    """
    root, suffix = workspace(spark, "people-current")
    specs = specs_from_listing(read_input(spark, folder, "table_specs"))
    spec = spec_named(specs, "people_current").rebased(root, suffix)
    snaps = _snaps(spark, folder)
    cols = [f.name for f in CURRENT_PEOPLE_SCHEMA.fields]
    # Each snapshot's rows to upsert and keys to delete, computed once and stored by day,
    # so every merge reads just its own day.
    removed = snapshot_changes(snaps).where(F.col("change") == "removed").select(
        "person_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in CURRENT_PEOPLE_SCHEMA.fields[1:-1]],
        "snapshot_date", F.lit(True).alias("removed"),
    )
    events = representatives(snaps).select(*cols, F.lit(False).alias("removed")).unionByName(removed)
    staged = f"{root}/merge_inputs"
    events.write.partitionBy("snapshot_date").parquet(staged)
    events = spark.read.schema(events.schema).parquet(staged)
    days = [r[0] for r in events.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    if not days:
        return spark.createDataFrame([], CURRENT_PEOPLE_SCHEMA)
    first = _day(events, days[0])
    overwrite(first.where(~F.col("removed")).select(*cols), spec)
    for day in days[1:]:
        current = spark.table(spec.qualified_name).select(*cols)
        today = _day(events, day)
        merged = merge_changes(
            current, today.where(~F.col("removed")).select(*cols), today.where(F.col("removed")), "person_id"
        )
        overwrite(merged, spec)
    return spark.table(spec.qualified_name).select(*cols)
