"""Reports over the raw and enriched people layers.

Aggregations group first and look at names afterwards: a name's normal form is
computed once per distinct written name, not once per row, and counts are combined
map-side before any shuffle, so a hot name holding a large share of all rows costs
no more than any other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions.checks import raw_reason
from layerflow.functions.names import norm_name
from layerflow.functions.stamps import parse_stamp_utc, stamp_is_valid, utc_text
from layerflow.jobs import RAW_PEOPLE_SCHEMA, workspace
from layerflow.operators.identity import person_clusters
from layerflow.operators.transforms import stamp
from layerflow.plans.layers import DEFAULT_RUN_TIME, LayerSet
from layerflow.sinks import append
from layerflow.sources import read_input
from layerflow.storage import cut_lineage
from layerflow.tables import TableSpec, specs_from_listing, spec_named

# Register size of the HLL sketches: 2^12 registers, about 1.6% standard error; counts
# up to a few hundred are kept as exact coupon lists.
HLL_LG_K = 12
# Rank accuracy of the approximate percentiles: rank error about 1/10000 of the group.
PERCENTILE_ACCURACY = 10000


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Keep batch_id and name of every raw row; duplicates stay."""
    return read_input(spark, folder, "raw_people").select("batch_id", "name")


PROJECT_COLUMNS_SQL = "SELECT batch_id, name FROM raw_people"


def dedupe_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rec_id: its first delivery (earliest landed_at, then smallest batch_id).

    Rows that tie on both (exact copies, normally) are ordered by their remaining
    values, so the choice is deterministic. ``min`` over a struct is a hash aggregate
    with a map-side partial step: re-deliveries collapse before the shuffle instead of
    every row being sorted by key.
    """
    raw = read_input(spark, folder, "raw_people")
    order = ["landed_at", "batch_id", "name", "age", "country_code", "source_file", "recorded_at"]
    first = raw.groupBy("rec_id").agg(F.min(F.struct(*order)).alias("r"))
    return first.select(
        "rec_id", "r.name", "r.age", "r.country_code", "r.batch_id", "r.source_file", "r.recorded_at", "r.landed_at"
    )


DEDUPE_RAW_RECORDS_SQL = """
SELECT rec_id, name, age, country_code, batch_id, source_file, recorded_at, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY rec_id ORDER BY landed_at, batch_id, name NULLS FIRST,
        age NULLS FIRST, country_code NULLS FIRST, source_file NULLS FIRST, recorded_at NULLS FIRST) AS rn
      FROM raw_people)
WHERE rn = 1
"""


def name_counts(raw: DataFrame) -> DataFrame:
    """Rows per distinct written name (NULL left out), with its normal form."""
    counts = raw.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("norm_name", norm_name(F.col("name"))).where(F.col("norm_name") != "")


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Written names that share a normal form, with rows per written variant."""
    counts = name_counts(read_input(spark, folder, "raw_people"))
    w = Window.partitionBy("norm_name")
    return counts.select(
        "name", "norm_name", "n_rows", F.count(F.lit(1)).over(w).alias("n_variants")
    )


def top_names(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent normal forms of names, ties at the boundary kept.

    The k-th count is found with a top-k (a per-partition heap, then a merge), so no
    global sort runs over all distinct names; ranks come from the kept names' distinct
    counts.
    """
    raw = read_input(spark, folder, "raw_people")
    total = raw.select(F.count(F.lit(1))).scalar()
    norms = cut_lineage(name_counts(raw).groupBy("norm_name").agg(F.sum("n_rows").alias("n_rows")))
    threshold = norms.orderBy(F.col("n_rows").desc()).limit(k).select(F.min("n_rows")).scalar()
    kept = norms.where(F.col("n_rows") >= threshold)
    # Rank = 1 + names with a larger count. It is computed over the distinct counts of
    # the kept names (at most k of them), so ties at the boundary never meet in one task.
    levels = kept.groupBy("n_rows").agg(F.count(F.lit(1)).alias("tied"))
    above = Window.orderBy(F.col("n_rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("n_rows", (F.coalesce(F.sum("tied").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(ranks, "n_rows").select(
        "norm_name", "n_rows", (F.col("n_rows") / total).alias("share"), "rank"
    )


def approx_hot_names(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    """Written names holding at least ``phi`` of all raw rows, with their share.

    One pass over the rows: counts per written name (NULL as its own group) are
    combined map-side, so the shuffle carries one partial count per distinct name and
    partition whatever the skew; the total is the sum of those counts.
    """
    counts = cut_lineage(
        read_input(spark, folder, "raw_people").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("name").isNotNull() & (F.col("n") >= F.lit(phi) * total)).select(
        "name", (F.col("n") / total).alias("share_est")
    )


def approx_distinct_names_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct written names per batch, estimated with mergeable HLL sketches."""
    raw = read_input(spark, folder, "raw_people")
    return raw.groupBy("batch_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(F.col("name")), HLL_LG_K)).alias("approx_names")
    )


# Exact counts the estimates are measured against.
EXACT_DISTINCT_NAMES_PER_BATCH_SQL = """
SELECT batch_id, count(DISTINCT name) AS n_names FROM raw_people GROUP BY batch_id
"""


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate age percentiles per country code over plausible ages (0 to 130)."""
    probs = [0.25, 0.5, 0.75, 0.99]
    raw = read_input(spark, folder, "raw_people").where(F.col("age").between(0, 130))
    qs = raw.groupBy("country_code").agg(
        F.percentile_approx("age", probs, PERCENTILE_ACCURACY).alias("qs")
    )
    return qs.select(
        "country_code",
        F.posexplode("qs").alias("i", "age_q"),
    ).select(
        "country_code",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("age_q").cast("int").alias("age_q"),
    )


def sketch_key(c: F.Column) -> F.Column:
    """A string column as sketch input: the HLL sketch skips empty strings, so every
    value gets the same one-character prefix and '' counts like any other value."""
    return F.concat(F.lit("v"), c)


def _sketchable(field) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return sketch_key(c)
    if isinstance(field.dataType, T.BinaryType):
        return F.concat(F.lit(b"v"), c)
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        return c
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(field.dataType, (T.ShortType, T.ByteType)):
        return c.cast("int")
    return c.cast("string")


def column_profile_approx(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and HLL-estimated distinct values of every column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count(F.col(f.name)).alias(f"__nn{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(f), HLL_LG_K)).alias(f"__d{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                (F.col("__n") - F.col(f"__nn{i}")).alias("n_null"),
                F.col(f"__d{i}").alias("approx_distinct"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return one.select(F.col("__n").alias("n_rows"), F.explode(rows).alias("c")).select(
        F.lit(table_name).alias("table_name"),
        "c.column_name",
        "n_rows",
        F.col("c.n_null").cast("bigint").alias("n_null"),
        F.col("c.approx_distinct").cast("bigint").alias("approx_distinct"),
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate profile of every column of the three people layer tables."""
    parts = [
        column_profile_approx(read_input(spark, folder, t), t)
        for t in ("raw_people", "enriched_people", "people_snapshots")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_raw_rows(spark: SparkSession, folder: str, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """A uniform Bernoulli sample of raw rows; the same seed and input give the same rows."""
    return read_input(spark, folder, "raw_people").sample(False, fraction, seed)


def raw_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw batch: rows, distinct records, repeats and landing time range.

    A row repeats when its rec_id was first delivered in an earlier batch or earlier
    in the same batch; so repeats are the batch's rows minus the records whose first
    batch it is.
    """
    raw = read_input(spark, folder, "raw_people")
    per_batch = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("rec_id").alias("n_records"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    firsts = (
        raw.groupBy("rec_id").agg(F.min("batch_id").alias("batch_id"))
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_first"))
    )
    schemas = read_input(spark, folder, "batch_schemas").select("batch_id", "table_name")
    return (
        per_batch.join(firsts, "batch_id", "left")
        .join(schemas, "batch_id", "left")
        .select(
            "batch_id", "n_rows", "n_records",
            (F.col("n_rows") - F.coalesce(F.col("n_first"), F.lit(0))).alias("n_repeats"),
            "first_landed", "last_landed", "table_name",
        )
    )


RAW_BATCH_SUMMARY_SQL = """
WITH firsts AS (
  SELECT batch_id, count(*) AS n_first FROM (SELECT rec_id, min(batch_id) AS batch_id FROM raw_people GROUP BY rec_id)
  GROUP BY batch_id)
SELECT r.batch_id, count(*) AS n_rows, count(DISTINCT rec_id) AS n_records,
       count(*) - coalesce(max(f.n_first), 0) AS n_repeats,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed, max(s.table_name) AS table_name
FROM raw_people r LEFT JOIN firsts f ON r.batch_id = f.batch_id
LEFT JOIN batch_schemas s ON r.batch_id = s.batch_id
GROUP BY r.batch_id
"""


def late_rows_by_batch(spark: SparkSession, folder: str, lag_hours: float = 24.0) -> DataFrame:
    """Per batch: rows, rows recorded more than ``lag_hours`` before landing, largest lag."""
    raw = read_input(spark, folder, "raw_people")
    lag = F.unix_micros("landed_at") - F.unix_micros("recorded_at")
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(lag > F.lit(int(lag_hours * 3_600_000_000)), True)).alias("n_late"),
        (F.max(lag) / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
    )


LATE_ROWS_BY_BATCH_SQL = """
SELECT batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE recorded_at IS NOT NULL AND landed_at - recorded_at > INTERVAL 24 HOUR) AS n_late,
       max(epoch_us(landed_at) - epoch_us(recorded_at)) / 3600000000.0 AS max_lag_hours
FROM raw_people GROUP BY batch_id
"""


def null_violations_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and required column of the raw spec: NULLs found and the batch's rows."""
    specs = specs_from_listing(read_input(spark, folder, "table_specs"))
    required = spec_named(specs, "raw_people").required_columns
    raw = read_input(spark, folder, "raw_people")
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count(F.when(F.col(c).isNull(), True)).alias(f"__null_{i}") for i, c in enumerate(required)
    ]
    per_batch = raw.groupBy("batch_id").agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("n_null")) for i, c in enumerate(required)]
    )
    return (
        per_batch.select("batch_id", "n_rows", F.explode(pairs).alias("p"))
        .where(F.col("p.n_null") > 0)
        .select("batch_id", "p.column_name", "p.n_null", "n_rows")
    )


NULL_VIOLATIONS_BY_BATCH_SQL = """
SELECT * FROM (
  SELECT batch_id, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS n_null, count(*) AS n_rows
  FROM raw_people GROUP BY batch_id
  UNION ALL
  SELECT batch_id, 'age', count(*) FILTER (WHERE age IS NULL), count(*) FROM raw_people GROUP BY batch_id)
WHERE n_null > 0
"""


def classify_raw(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reason``: the first broken rule, or NULL when valid."""
    return raw.withColumn("reason", raw_reason(F.col("name"), F.col("age"), F.col("country_code")))


def quarantine_split(raw: DataFrame, enriched: TableSpec, quarantine: TableSpec,
                     run_time: datetime = DEFAULT_RUN_TIME) -> None:
    """Stamp the valid raw rows into ``enriched`` and store the others, with their
    reason, in ``quarantine``; the rows are classified once and kept for both writes."""
    classified = classify_raw(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append(stamp(classified.where(F.col("reason").isNull()).drop("reason"), run_time, "date"), enriched)
        append(classified.where(F.col("reason").isNotNull()), quarantine)
    finally:
        classified.unpersist()


def quarantine_table(root: str, suffix: str, raw_schema: T.StructType = RAW_PEOPLE_SCHEMA) -> TableSpec:
    """The quarantine table of raw rows: the raw columns plus ``reason``, partitioned by it."""
    schema = T.StructType(raw_schema.fields + [T.StructField("reason", T.StringType(), False)])
    return TableSpec("raw_people_quarantine", schema, "parquet", f"{root}/raw/raw_people_quarantine",
                     f"raw_layer{suffix}", partition_by=("reason",))


def quarantine_raw_rows(spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Split the raw layer into valid rows and quarantined rows with their reason.

    Valid rows go on to the enriched layer, stamped like the raw-to-enriched step; the
    others are stored in a quarantine table partitioned by reason. Returns every raw
    row's ``rec_id, batch_id, landed_at`` with its reason (NULL for valid).
    """
    root, suffix = workspace(spark, "quarantine")
    raw = read_input(spark, folder, "raw_people")
    quarantine_split(raw, LayerSet.under(root, suffix).enriched, quarantine_table(root, suffix), run_time)
    return classify_raw(raw).select("rec_id", "batch_id", "landed_at", "reason")


QUARANTINE_RAW_ROWS_SQL = """
SELECT rec_id, batch_id, landed_at,
  CASE WHEN name IS NULL THEN 'null_name'
       WHEN regexp_matches(name, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]*$') THEN 'blank_name'
       WHEN age IS NULL THEN 'null_age'
       WHEN age < 0 OR age > 130 THEN 'age_range'
       WHEN country_code IS NOT NULL AND (NOT regexp_matches(country_code, '^[A-Z]{2}$') OR country_code = 'XX') THEN 'bad_country'
  END AS reason
FROM raw_people
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of every raw column: rows, NULLs, distinct values, min and max as text.

    Numbers and times compare by value, strings by code point; timestamps print in UTC.
    Each row is unpivoted into one ``(column, value)`` pair per column and the pairs are
    counted with a map-side-combined hash aggregate, so the shuffle carries distinct
    values only; the per-column statistics then run over those distinct values.
    """
    raw = read_input(spark, folder, "raw_people")
    return profile_columns(raw)


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct values, min and max (as text) of every column of ``df``."""
    numeric = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DateType, T.TimestampType,
               T.TimestampNTZType, T.BooleanType)
    fields = list(df.schema.fields)

    def as_long(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            return F.unix_micros(c.cast("timestamp"))
        if isinstance(f.dataType, T.DateType):
            return F.unix_date(c).cast("bigint")
        return c.cast("bigint")

    pairs = F.array(*[
        F.struct(
            F.lit(i).alias("i"),
            (as_long(f) if isinstance(f.dataType, numeric) else F.lit(None).cast("bigint")).alias("l"),
            (F.lit(None).cast("string") if isinstance(f.dataType, numeric) else F.col(f.name).cast("string")).alias("s"),
        )
        for i, f in enumerate(fields)
    ])
    values = (
        df.select(F.inline(pairs))
        .groupBy("i", "l", "s")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    present = F.col("l").isNotNull() | F.col("s").isNotNull()
    stats = values.groupBy("i").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(~present, F.col("n")).otherwise(0)).alias("n_null"),
        F.count(F.when(present, True)).alias("n_distinct"),
        F.min("l").alias("lo_l"), F.max("l").alias("hi_l"),
    )
    # Spark sorts the rows of a grouped minimum over texts, but not of one over the whole table.
    texts = [(i, F.col(f.name).cast("string")) for i, f in enumerate(fields) if not isinstance(f.dataType, numeric)]
    if texts:
        ends = df.agg(F.array(*[
            F.struct(F.lit(i).alias("i"), F.min(c).alias("lo_s"), F.max(c).alias("hi_s")) for i, c in texts
        ]).alias("ends"))
        stats = stats.join(ends.select(F.inline("ends")), "i", "left")

    def text(prefix):
        out = None
        for i, f in enumerate(fields):
            lv, sv = F.col(f"{prefix}_l"), F.col(f"{prefix}_s")
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
                t = utc_text(F.timestamp_micros(lv))
            elif isinstance(f.dataType, T.DateType):
                t = F.date_from_unix_date(lv.cast("int")).cast("string")
            elif isinstance(f.dataType, T.BooleanType):
                t = (lv == 1).cast("string")
            elif isinstance(f.dataType, numeric):
                t = lv.cast("string")
            else:
                t = sv
            out = F.when(F.col("i") == i, t) if out is None else out.when(F.col("i") == i, t)
        return out

    names = F.element_at(F.array(*[F.lit(f.name) for f in fields]), F.col("i") + 1)
    return stats.select(
        names.alias("column_name"), "n_rows", "n_null", "n_distinct",
        text("lo").alias("min_value"), text("hi").alias("max_value"),
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """(name, age) pairs whose copy counts differ between raw and enriched.

    Both layers are tagged and unioned, then counted in one aggregation: grouping
    treats NULL as equal to NULL, so no NULL-safe join (and its extra shuffles) is
    needed, and partial counts are combined before the single shuffle.
    """
    raw = read_input(spark, folder, "raw_people").select("name", "age", F.lit(1).alias("in_raw"))
    enr = read_input(spark, folder, "enriched_people").select("name", "age", F.lit(0).alias("in_raw"))
    counts = raw.unionByName(enr).groupBy("name", "age").agg(
        F.sum("in_raw").alias("raw_rows"),
        F.sum(1 - F.col("in_raw")).alias("enriched_rows"),
    )
    return counts.where(F.col("raw_rows") != F.col("enriched_rows")).select(
        "name", "age", F.col("raw_rows").cast("bigint"), F.col("enriched_rows").cast("bigint")
    )


LAYER_RECONCILIATION_SQL = """
WITH r AS (SELECT name, age, count(*) AS raw_rows FROM raw_people GROUP BY ALL),
     e AS (SELECT name, age, count(*) AS enriched_rows FROM enriched_people GROUP BY ALL)
SELECT coalesce(r.name, e.name) AS name, coalesce(r.age, e.age) AS age,
       coalesce(raw_rows, 0) AS raw_rows, coalesce(enriched_rows, 0) AS enriched_rows
FROM r FULL JOIN e ON r.name IS NOT DISTINCT FROM e.name AND r.age IS NOT DISTINCT FROM e.age
WHERE coalesce(raw_rows, 0) <> coalesce(enriched_rows, 0)
"""


def enriched_stamp_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per distinct run stamp of the enriched layer, whether it is valid, and its time."""
    enr = read_input(spark, folder, "enriched_people")
    per = enr.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
    return per.select(
        "date", "n_rows", stamp_is_valid(F.col("date")).alias("valid"),
        parse_stamp_utc(F.col("date")).alias("run_time"),
    )


def latest_enriched_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid stamp and number of copies of each (name, age) in the enriched layer."""
    enr = read_input(spark, folder, "enriched_people").where(
        F.col("name").isNotNull() & F.col("age").isNotNull() & stamp_is_valid(F.col("date"))
    )
    return enr.groupBy("name", "age").agg(
        F.max(parse_stamp_utc(F.col("date"))).alias("last_run"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def gold_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows each enriched name would get from one enriched-to-gold run."""
    return read_input(spark, folder, "enriched_people").groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))


GOLD_NAME_COUNTS_SQL = "SELECT name, count(*) AS n_rows FROM enriched_people GROUP BY name"


def person_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve raw records into persons by name and age, with rare misspellings and re-delivered
    records joined to them (see :mod:`layerflow.operators.identity`)."""
    return person_clusters(read_input(spark, folder, "raw_people"))
