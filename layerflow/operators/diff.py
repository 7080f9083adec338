"""Table diffs by key: pair rows, keep differences, blank NULLs; schema diffs as data.

The pairing is one full outer equi-join on the key, planned by Spark as a sort-merge
join with both sides shuffled on the key (or a shuffled hash join), so it scales with
both inputs. Two NULLs compare equal in the value columns; presence flags, not NULL
values, tell a missing side from a NULL value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.sources.formats import text_format_options

_LEFT = "__left_present"
_RIGHT = "__right_present"


def align(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join by key keeping both sides' columns.

    Returns columns ``left_<c>`` and ``right_<c>`` for every column of each side plus
    two presence flags. Keys match NULL-safely. A key repeated on a side gives one row
    per combination.
    """
    lhs = left.select(*[F.col(c).alias(f"left_{c}") for c in left.columns]).withColumn(_LEFT, F.lit(True))
    rhs = right.select(*[F.col(c).alias(f"right_{c}") for c in right.columns]).withColumn(_RIGHT, F.lit(True))
    cond = None
    for k in keys:
        c = lhs[f"left_{k}"].eqNullSafe(rhs[f"right_{k}"])
        cond = c if cond is None else cond & c
    joined = lhs.join(rhs, cond, "full")
    return joined.withColumn(_LEFT, F.coalesce(F.col(_LEFT), F.lit(False))).withColumn(
        _RIGHT, F.coalesce(F.col(_RIGHT), F.lit(False))
    )


def align_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Pairs of keys: ``left_key``, ``right_key``; NULL on the side without a match."""
    aligned = align(left.select(key), right.select(key), [key])
    return aligned.select(F.col(f"left_{key}").alias("left_key"), F.col(f"right_{key}").alias("right_key"))


def diff_rows(left: DataFrame, right: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """Pairs where a side is absent or a compared value differs (NULL equals NULL).

    Output: the key columns (from whichever side has them) then ``left_<c>``,
    ``right_<c>`` for each compared column, NULL for an absent side.
    """
    cols = list(dict.fromkeys(keys + compare))
    aligned = align(left.select(*cols), right.select(*cols), keys)
    present_both = F.col(_LEFT) & F.col(_RIGHT)
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"left_{c}").eqNullSafe(F.col(f"right_{c}"))
    kept = aligned.where(~present_both | ~same)
    out = [F.coalesce(F.col(f"left_{k}"), F.col(f"right_{k}")).alias(k) for k in keys]
    for c in compare:
        out += [F.col(f"left_{c}"), F.col(f"right_{c}")]
    return kept.select(*out)


def _hashable(df: DataFrame, column: str) -> list[Column]:
    """What to hash of a column so that its different values differ, which hashes of NULLs don't by themselves."""
    nested = isinstance(df.schema[column].dataType, (T.ArrayType, T.StructType, T.VariantType))
    value = F.to_json(F.struct(column), text_format_options("json")) if nested else F.col(column)
    return [F.col(column).isNull(), value]


def changed_groups(left: DataFrame, right: DataFrame, keys: list[str], compare: list[str],
                   n_groups: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables whose keys fall in a group that the tables do not hold alike.

    Keys are dealt into ``n_groups`` groups by hash. Each table is reduced to one digest a group where it
    is read, which is all that moves: the number of rows and the sums of two 64-bit row hashes, so the
    order of rows has no part in it and repeated rows count. Equal rows always give equal digests.
    """
    cols = list(dict.fromkeys(keys + compare))
    group = F.pmod(F.xxhash64(*keys), F.lit(n_groups)).cast("int")

    def digests(df: DataFrame, sign: int) -> DataFrame:
        parts = reduce(lambda found, c: found + _hashable(df, c), cols, [])
        hashed = df.select(group.alias("group"), F.xxhash64(F.lit(1), *parts).alias("h1"), F.xxhash64(F.lit(2), *parts).alias("h2"))
        # Sums of half hashes stay within a long for two billion rows a group.
        halves = [half for h in ("h1", "h2") for half in (F.col(h).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
        return hashed.groupBy("group").agg(
            (F.count(F.lit(1)) * sign).alias("d0"), *[(F.sum(x) * sign).alias(f"d{i}") for i, x in enumerate(halves, 1)]
        )

    sums = [f"d{i}" for i in range(5)]
    both = digests(left, 1).unionByName(digests(right, -1)).groupBy("group").agg(*[F.sum(x).alias(x) for x in sums])
    changed = both.where(" OR ".join(f"{x} != 0" for x in sums)).select(F.col("group").alias("__group"))
    # At most n_groups integers, so a copy for each executor is small.
    return tuple(df.join(F.broadcast(changed), group == F.col("__group"), "left_semi") for df in (left, right))


def diff_large(left: DataFrame, right: DataFrame, keys: list[str], compare: list[str], n_groups: int = 1 << 16) -> DataFrame:
    """:func:`diff_rows` for large tables with few differences: only groups of keys that differ are shuffled.

    Both tables are read twice. Choose ``n_groups`` well above the number of changes that is expected.
    """
    return diff_rows(*changed_groups(left, right, keys, compare, n_groups), keys, compare)


def fill_blanks(df: DataFrame) -> DataFrame:
    """Replace NULL by '' in string columns only; other columns keep NULL."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna("", subset=strings) if strings else df


def schema_rows(schema: T.StructType) -> list[tuple[str, str]]:
    """A schema as ``(name, type text)`` rows, top-level columns only."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def diff_schema_frames(left: DataFrame, right: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Diff two ``(name, type)`` listings per optional group key.

    ``left`` has ``d1_name, d1_type``, ``right`` has ``d2_name, d2_type`` (plus the group
    columns on both). One row per name on one side only or with another type, with
    '' for the absent side. Names compare exactly, so case matters.
    """
    group = group or []
    lhs = left.withColumn(_LEFT, F.lit(True))
    rhs = right.withColumn(_RIGHT, F.lit(True))
    cond = lhs["d1_name"] == rhs["d2_name"]
    for g in group:
        cond = cond & (lhs[g] == rhs[g])
    joined = lhs.join(rhs, cond, "full")
    differs = (
        F.col(_LEFT).isNull() | F.col(_RIGHT).isNull() | ~F.col("d1_type").eqNullSafe(F.col("d2_type"))
    )
    keys = [F.coalesce(lhs[g], rhs[g]).alias(g) for g in group]
    out = joined.where(differs).select(*keys, "d1_name", "d1_type", "d2_name", "d2_type")
    return fill_blanks(out)


def schema_diff(spark: SparkSession, left: T.StructType, right: T.StructType) -> DataFrame:
    """Added, removed and retyped columns between two schemas; equal schemas give no rows.

    Order, nullability and metadata are ignored; a nested change reports the whole
    top-level column.
    """
    names = T.StructType([T.StructField("d1_name", T.StringType()), T.StructField("d1_type", T.StringType())])
    lhs = spark.createDataFrame(schema_rows(left), names)
    rhs = spark.createDataFrame(schema_rows(right), "d2_name string, d2_type string")
    return diff_schema_frames(lhs, rhs)
