"""Copies of stored tables for tests and outside analysts, without names or contact data.

A pseudonym is the keyed hash (HMAC with SHA-256) of a text's UTF-8 bytes. So one key gives one text
the same pseudonym in every table and run, copies still join on these columns, and nobody without the
key can compute a pseudonym, not even by trying all likely names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sinks import overwrite
from layerflow.tables import TableSpec

#: Text columns that are replaced by pseudonyms wherever a table has them.
PERSONAL_TEXTS = ("name", "full_name", "email", "phone")
#: Dates that are cut to 1 January of their year.
PERSONAL_DATES = ("birth_date",)

# The block size of SHA-256, and the bytes that HMAC mixes into the key for its inner and outer hash.
_BLOCK, _INNER, _OUTER = 64, 0x36, 0x5C


def pseudonyms(spark: SparkSession, key: bytes):
    """A function from a text column to its pseudonyms, 64 hex digits; NULL stays NULL, '' gets one.

    The key reaches the executors as the value of a subquery, so that no query plan or event log shows it.
    """
    if not key:
        raise ValueError("a secret key is needed")
    if len(key) > _BLOCK:
        raise ValueError(f"the key has more than {_BLOCK} bytes")
    pads = [bytes(x ^ mixed for x in key.ljust(_BLOCK, b"\0")) for mixed in (_INNER, _OUTER)]
    pad = spark.createDataFrame([tuple(pads)], "inner_pad binary, outer_pad binary")
    inner, outer = pad.select("inner_pad").scalar(), pad.select("outer_pad").scalar()

    def pseudonym(text: Column) -> Column:
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)

    return pseudonym


def pseudonymize(df: DataFrame, key: bytes) -> DataFrame:
    """``df`` row for row, with personal texts and dates replaced and all else unchanged."""
    pseudonym = pseudonyms(df.sparkSession, key)
    replaced = {c: pseudonym(F.col(c)) for c in PERSONAL_TEXTS if c in df.columns}
    replaced |= {c: F.trunc(c, "year") for c in PERSONAL_DATES if c in df.columns}
    return df.withColumns(replaced)


def copy_lake(copies: list[tuple[DataFrame, TableSpec]], key: bytes) -> DataFrame:
    """Store a pseudonymized copy of each table, in place of an earlier one, and count its pseudonyms.

    Returns ``table_name, column_name, pseudonym, n_rows`` for each value, NULL included, of each
    replaced text column, as read from the copies.
    """
    spark, counts = copies[0][0].sparkSession, []
    for rows, spec in copies:
        overwrite(pseudonymize(rows, key), spec)
        stored = spark.table(spec.qualified_name)
        texts = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("pseudonym")) for c in PERSONAL_TEXTS if c in stored.columns]
        if texts:
            counts.append(stored.select(F.lit(spec.name).alias("table_name"), F.inline(F.array(*texts))))
    if not counts:
        return spark.createDataFrame([], "table_name string, column_name string, pseudonym string, n_rows long")
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    return found.groupBy("table_name", "column_name", "pseudonym").agg(F.count(F.lit(1)).alias("n_rows"))
