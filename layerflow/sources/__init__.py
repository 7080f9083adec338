"""Scans: tables by path or by name, and the landing area as file rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.sources.formats import text_format_options
from layerflow.storage import stopped_exchange
from layerflow.tables import TableSpec, stored_schema, table_exists

__all__ = ["read_path", "read_table", "read_input", "read_landing", "read_landing_lines", "text_format_options"]


def read_path(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read every row stored at ``path`` with the declared schema (no inference)."""
    opts = text_format_options(fmt)
    opts.update(options)
    return spark.read.format(fmt).schema(schema).options(**opts).load(path)


def read_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read a declared table by name when registered, else at its declared location.

    Reading by name sees the table's current schema, including columns added since
    the declaration, and gives 0 rows for a table that has no files yet. Of a table whose
    overwrite was stopped half-way, the old rows are read; the next write puts them back.
    """
    replaced = stopped_exchange(spark, spec.location)
    if replaced:
        return read_path(spark, replaced, stored_schema(spark, replace(spec, location=replaced)), spec.format, **dict(spec.options))
    if table_exists(spark, spec):
        return spark.table(spec.qualified_name)
    return read_path(spark, spec.location, stored_schema(spark, spec), spec.format, **dict(spec.options))


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, uri: str, glob: str | None = None) -> DataFrame:
    """The landing area as rows ``path, modified_at, length, content``, one per file.

    Files are found recursively; ``glob`` narrows them by file name. Spark's
    binary-file source skips empty files: they hold no records, so loads are the
    same, but an inventory of a live folder does not count them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(uri).selectExpr(
        "path", "modificationTime AS modified_at", "length", "content"
    )


def read_landing_lines(spark: SparkSession, uri: str, glob: str = "*.{txt,json}") -> DataFrame:
    """The lines of landed text files: ``path, modified_at, block_start, line``.

    Unlike :func:`read_landing` this never holds a file in memory: Spark splits large ones into blocks
    at line breaks. ``block_start`` is the block's first byte. Paths are written as there.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n").text(uri)
    # The metadata's path is percent-encoded, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return lines.select(
        F.regexp_replace(path, "^file:/+", "file:/").alias("path"), F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line"),
    )
