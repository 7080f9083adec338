"""Keyed snapshots: representative rows, changes between consecutive snapshots, versions
over time, point-in-time views and merging changes into a current table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPARED = ("name", "age", "gender", "country_code")
_RN = "__rn"


def representatives(snaps: DataFrame, key: str = "person_id", day: str = "snapshot_date") -> DataFrame:
    """One row per (day, key): the largest ``updated_at``, then largest age, then smallest name,
    gender and country.

    NULLs lose ties. The filter on ``row_number() = 1`` lets Spark cut
    each group to one row before and after the shuffle.
    """
    w = Window.partitionBy(day, key).orderBy(
        F.col("updated_at").desc_nulls_last(),
        F.col("age").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("name", "gender", "country_code")],
    )
    return snaps.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def consecutive_days(snaps: DataFrame, day: str = "snapshot_date") -> DataFrame:
    """``(snapshot_date, prev_date)`` for every snapshot day after the first.

    The window runs over the distinct days only, one row per snapshot.
    """
    days = snaps.select(day).distinct()
    w = Window.orderBy(day)
    return days.withColumn("prev_date", F.lag(day).over(w)).where(F.col("prev_date").isNotNull())


def snapshot_changes(snaps: DataFrame, key: str = "person_id", compared=COMPARED) -> DataFrame:
    """Every key added, removed or changed between consecutive snapshots.

    Returns ``snapshot_date, <key>, change`` plus the current (``cur_<c>``) and previous
    (``prev_<c>``) values and ``cur_updated_at``. Unchanged keys are absent; two NULLs
    compare equal.
    """
    reps = representatives(snaps, key)
    days = consecutive_days(snaps)
    value_cols = list(compared) + ["updated_at"]
    cur = reps.join(days, "snapshot_date").select(
        "snapshot_date", key, *[F.col(c).alias(f"cur_{c}") for c in value_cols], F.lit(True).alias("__cur")
    )
    prev = reps.withColumnRenamed("snapshot_date", "prev_date").join(days, "prev_date").select(
        "snapshot_date", key, *[F.col(c).alias(f"prev_{c}") for c in value_cols], F.lit(True).alias("__prev")
    )
    joined = cur.join(prev, ["snapshot_date", key], "full")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"cur_{c}").eqNullSafe(F.col(f"prev_{c}"))
    change = (
        F.when(F.col("__prev").isNull(), "added")
        .when(F.col("__cur").isNull(), "removed")
        .when(~same, "changed")
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).drop("__cur", "__prev")


def versions(snaps: DataFrame, key: str = "person_id", compared=COMPARED) -> DataFrame:
    """``<key>, valid_from, valid_to`` and the compared values of every version of every key.

    A version lasts over consecutive snapshots in which the key is present with equal values (two
    NULLs are equal). ``valid_to`` is the first snapshot after it, NULL if it reaches the last one.
    All steps group by key, so the rows are shuffled once.
    """
    # One row per snapshot day, so the unpartitioned window is small.
    ordered = Window.orderBy("snapshot_date")
    days = snaps.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(ordered).alias("__n"), F.lead("snapshot_date").over(ordered).alias("__next")
    )
    rows = representatives(snaps.repartition(key), key).join(days, "snapshot_date")
    history = Window.partitionBy(key).orderBy("__n")
    goes_on = F.col("__n") == F.lag("__n").over(history) + 1
    for c in compared:
        goes_on = goes_on & F.col(c).eqNullSafe(F.lag(c).over(history))
    starts = F.when(goes_on, 0).otherwise(1)
    numbered = rows.withColumn("__starts", starts).withColumn("__version", F.sum("__starts").over(history))
    return numbered.groupBy(key, "__version", *compared).agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("__next", "__n").alias("valid_to")
    ).select(key, "valid_from", "valid_to", *compared)


def as_of(snaps: DataFrame, day: date, key: str = "person_id") -> DataFrame:
    """Representative rows of the latest snapshot not after ``day``, with their date."""
    latest = snaps.where(F.col("snapshot_date") <= F.lit(day)).select(F.max("snapshot_date")).scalar()
    return representatives(snaps.where(F.col("snapshot_date") == latest), key)


def merge_changes(current: DataFrame, upserts: DataFrame, removed: DataFrame, key: str = "person_id") -> DataFrame:
    """A keyed table after one merge: ``upserts`` insert or replace rows by key, keys in
    ``removed`` are deleted, other rows stay. Applying the same merge twice gives the
    same table.
    """
    touched = upserts.select(key).unionByName(removed.select(key)).distinct()
    kept = current.join(touched, key, "left_anti")
    return kept.unionByName(upserts.select(*current.columns))
