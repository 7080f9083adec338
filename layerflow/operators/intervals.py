"""Overlapping intervals per group, as a bucketed range join.

A plain self-join on the group key emits every pair inside a group, and one group may
hold a third of all rows. Two intervals overlap where the later one starts inside the
earlier one. So the intervals are filed under every fixed time bucket they touch and met,
on ``(group, bucket)``, with the intervals that start in that bucket; each overlapping pair
comes out exactly once. Open and far-reaching intervals run to just past the last start
seen in the data, which overlaps exactly what they would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target number of interval starts per bucket; buckets widen where starts are sparse.
STARTS_PER_BUCKET = 32


def overlapping_pairs(
    df: DataFrame,
    id_col: str,
    group_col: str,
    start_col: str,
    end_col: str,
    bucket_micros: int | None = None,
) -> DataFrame:
    """Pairs ``(run_a, run_b, group)`` with ``run_a < run_b`` whose ``[start, end)`` intersect.

    The bucket width defaults to the span of starts divided so that a bucket holds
    about ``STARTS_PER_BUCKET`` starts on average, at least one second.
    """
    stats = df.select(
        F.min(F.unix_micros(start_col)).alias("lo"),
        F.max(F.unix_micros(start_col)).alias("hi"),
        F.count(start_col).alias("n"),
    ).first()
    if stats["hi"] is None:
        return df.sparkSession.createDataFrame([], f"run_a bigint, run_b bigint, {group_col} string")
    last_start = stats["hi"]
    if bucket_micros is None:
        span = max(stats["hi"] - stats["lo"], 1)
        bucket_micros = max(1_000_000, span * STARTS_PER_BUCKET // max(stats["n"], 1))
    base = df.select(
        F.col(id_col).alias("id"),
        F.col(group_col).alias("grp"),
        F.unix_micros(start_col).alias("s"),
        F.least(F.unix_micros(end_col), F.lit(last_start + 1)).alias("e"),  # the horizon if there is no end
    ).where(F.col("e") > F.col("s"))
    bucket = lambda at: F.floor(at / F.lit(bucket_micros))
    held = base.select("*", F.explode(F.sequence(bucket(F.col("s")), bucket(F.col("e") - 1))).alias("bucket")).alias("a")
    starting = base.withColumn("bucket", bucket(F.col("s"))).alias("b")
    earlier = (F.col("a.s") < F.col("b.s")) | ((F.col("a.s") == F.col("b.s")) & (F.col("a.id") < F.col("b.id")))
    pairs = held.join(
        starting,
        (F.col("a.grp") == F.col("b.grp"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("b.s") < F.col("a.e"))
        & earlier,
    )
    return pairs.select(
        F.least("a.id", "b.id").alias("run_a"), F.greatest("a.id", "b.id").alias("run_b"), F.col("a.grp").alias(group_col)
    )


def first_end_since(df: DataFrame, at: str, runs: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: the earliest ``ended_at`` of the ``runs (started_at, ended_at)`` that started at or after ``at``.

    NULL without such a run, and where ``at`` is NULL. Instants are compared within their hour, and
    hours through one row each, so neither all runs nor all rows are ever sorted together.
    """
    asked = df.select(F.col(at).alias("t"), F.lit(None).cast("timestamp").alias("ended"))
    instants = asked.unionByName(runs.select(F.col("started_at").alias("t"), F.col("ended_at").alias("ended")))
    instants = instants.where("t IS NOT NULL").groupBy("t").agg(F.min("ended").alias("ended"))
    instants = instants.withColumn("hour", F.floor(F.unix_micros("t") / F.lit(3_600_000_000)))
    # Without a partition this window runs in one task; it has a row for each hour of the calendar at most.
    later = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("hour").agg(F.min("ended").alias("ended")).select("hour", F.min("ended").over(later).alias("later"))
    same_hour = F.min("ended").over(Window.partitionBy("hour").orderBy(F.desc("t")))
    ends = instants.withColumn("same_hour", same_hour).join(hours, "hour")
    return df.join(ends.select(F.col("t").alias(at), F.least("same_hour", "later").alias(name)), at, "left")
