"""Writes to declared tables and to bare paths, with contracts and save modes.

Appends go through a table registered at its declared location (``insertInto``),
never through ``saveAsTable(..., path=...)``, which replaces existing files when the
name is not yet registered. Columns are matched by name. A batch that drops a
column, changes a type or carries NULL in a required column is refused as a whole;
new columns widen the table first. Overwrites write the checked batch once, to a folder
beside the table, and then exchange the two folders by renaming them, so a failure at any
point leaves the old rows in place, and a table can be overwritten from a query on itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.contracts import (
    ContractViolation,
    check_schema,
    guard_not_null,
    has_null,
    is_null_guard_error,
    refuse_incompatible,
)
from layerflow.sources.formats import text_format_options
from layerflow.storage import file_system, files_below, move, moved_under
from layerflow.tables import TableSpec, ensure_table, forget, quote_ident, sql_string, table_schema

MODES = ("append", "overwrite", "errorifexists", "ignore")


class DataExists(RuntimeError):
    """The target already holds rows and the save mode forbids writing."""


def _prepare(df: DataFrame, spec: TableSpec, *, evolve: bool) -> DataFrame:
    """Check ``df`` against the table, widen the table if allowed, and select in table order."""
    spark = df.sparkSession
    ensure_table(spark, spec)
    current = table_schema(spark, spec)
    check = check_schema(current, df.schema)
    refuse_incompatible(check)
    required = [c for c in spec.required_columns if c in df.columns]
    text_partitions = [
        f.name for f in current.fields if f.name in spec.partition_by and isinstance(f.dataType, T.StringType)
    ]
    if check.added:
        if not evolve:
            raise ContractViolation("new_columns", [f.name for f in check.added])
        # Widening is a separate catalog change, so refuse a bad batch before making it.
        if has_null(df, required, text_partitions):
            raise ContractViolation("null_in_required", required)
        cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in check.added)
        spark.sql(f"ALTER TABLE {spec.qualified_name} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(spec.qualified_name)
        current = table_schema(spark, spec)
    ordered = [
        guard_not_null(
            F.col(quote_ident(f.name)), f.name,
            empty_is_null=f.name in text_partitions,
        )
        if f.name in required else F.col(quote_ident(f.name))
        for f in current.fields
    ]
    return df.select(*ordered)


def _save(out: DataFrame, spec: TableSpec, save) -> None:
    """Run ``save(rows)``; a NULL in a required column refuses the whole batch."""
    if spec.partition_by:
        # Few, even files per partition value; AQE splits a skewed value.
        out = out.hint("rebalance", *spec.partition_by)
    try:
        save(out)
    except Exception as exc:
        if is_null_guard_error(exc):
            raise ContractViolation("null_in_required", spec.required_columns) from None
        raise


def append(df: DataFrame, spec: TableSpec, *, evolve: bool = True) -> None:
    """Append ``df`` to the declared table, creating the table at its path if absent."""
    name = spec.qualified_name
    _save(_prepare(df, spec, evolve=evolve), spec, lambda rows: rows.write.insertInto(name))
    df.sparkSession.catalog.refreshTable(name)


def overwrite(df: DataFrame, spec: TableSpec, *, evolve: bool = True) -> None:
    """Replace the table's rows with ``df``, which is written once.

    The batch is checked and written in full to a folder beside the table's. Then the table's
    folder is renamed and the new one takes its place; if it cannot, the old one is put back.
    The replaced rows stay beside the table, in ``<location>.replaced-<id>``, for the owner of
    the storage to clear.
    """
    spark = df.sparkSession
    out = _prepare(df, spec, evolve=evolve)
    staged, replaced = _beside(spec)
    _save(out, spec, lambda rows: _write_files(rows, spec, staged))
    _exchange(spark, spec.location, staged, replaced)
    _see_new_files(spark, spec)


def overwrite_partitions(df: DataFrame, spec: TableSpec, *, evolve: bool = True) -> str:
    """Replace the partitions that ``df`` has rows for; all others keep their files.

    The batch is checked as for an append and written in full beside the table before any file is
    exchanged, so it may be a query on the table itself. A failure puts all partitions back, and after
    a process that died the next write or ``provision`` does. Returns the folder inside the table's
    that keeps the old files, which queries do not see, for the owner of the storage to clear.
    """
    if not spec.partition_by:
        raise ValueError(f"table {spec.name} has no partitions")
    spark, run = df.sparkSession, uuid.uuid4().hex[:16]
    staged = f"{spec.location.rstrip('/')}.staged-{run}"
    _save(_prepare(df, spec, evolve=evolve), spec, lambda rows: _write_files(rows, spec, staged))
    files, location = file_system(spark, spec.location)
    location, new_rows = files.makeQualified(location), files.makeQualified(file_system(spark, staged)[1])
    replaced = {moved_under(x, new_rows, location).getParent().toString() for x in files_below(files, new_rows)}
    held = [x for folder in replaced for x in files_below(files, spark._jvm.org.apache.hadoop.fs.Path(folder))]
    return _exchange_files(spark, spec, held, staged, run)


def replace_partition(df: DataFrame, spec: TableSpec, value: str) -> None:
    """Make ``df``, which lacks the partition column, all that the partition ``value`` of the table holds.

    Unlike :func:`overwrite_partitions` this also empties the partition if ``df`` has no rows.
    """
    (column,) = spec.partition_by
    rows = _prepare(df.withColumn(column, F.lit(value)), spec, evolve=False).drop(column)
    part = f"{quote_ident(column)} = {sql_string(value)}"
    try:
        df.sparkSession.sql(f"INSERT OVERWRITE TABLE {spec.qualified_name} PARTITION ({part}) SELECT * FROM {{rows}}", rows=rows)
    except Exception as exc:
        if is_null_guard_error(exc):
            raise ContractViolation("null_in_required", spec.required_columns) from None
        raise


def migrate(df: DataFrame, old: TableSpec, new: TableSpec) -> None:
    """Give a stored table the schema of ``new`` and the rows ``df``, converted from the old ones.

    ``new`` has the name and the location of ``old``. The rows are written beside the table, before
    it is touched; if it cannot then be registered anew, the old rows and the old schema are put
    back. The old files stay in ``<location>.replaced-<id>``.
    """
    if (new.qualified_name, new.location) != (old.qualified_name, old.location):
        raise ValueError("a migrated table keeps its name and its location")
    check = check_schema(new.schema, df.schema)
    refuse_incompatible(check)
    if check.added:
        raise ContractViolation("new_columns", [f.name for f in check.added])
    spark = df.sparkSession
    staged, replaced = _beside(new)
    out = df.select(*[
        guard_not_null(F.col(quote_ident(f.name)), f.name) if not f.nullable else F.col(quote_ident(f.name))
        for f in new.schema.fields
    ])
    _save(out, new, lambda rows: _write_files(rows, new, staged))
    _exchange(spark, old.location, staged, replaced)
    try:
        forget(spark, old)
        ensure_table(spark, new)
    except Exception:
        _exchange(spark, old.location, replaced, staged)
        forget(spark, new)
        ensure_table(spark, old)
        raise


def compact(spark: SparkSession, spec: TableSpec, target_bytes: int = 128 << 20) -> None:
    """Rewrite a table so that each partition has one file for every ``target_bytes`` it holds.

    The rows of a partition are dealt over its files by hash, so a large one is written by several
    tasks. As with :func:`overwrite`, the old files are replaced once the new ones are complete.
    """
    table = spark.table(spec.qualified_name)
    keys = list(spec.partition_by)
    files = table.select(*keys, "_metadata.file_path", "_metadata.file_size").distinct()
    counts = files.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
        F.ceil(F.sum("file_size") / target_bytes).alias("__files")
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    rows = table.join(counts, same)
    share = F.pmod(F.xxhash64(*[c for c in table.columns if c not in keys]), F.col("__files"))
    staged, replaced = _beside(spec)
    _write_files(rows.withColumn("__share", share).repartition(*keys, "__share").select(*table.columns), spec, staged)
    _exchange(spark, spec.location, staged, replaced)
    _see_new_files(spark, spec)


def remove_rows(spark: SparkSession, spec: TableSpec, unwanted: Column) -> tuple[int, str | None]:
    """Take the rows for which ``unwanted`` is true out of a table; only files that hold some are rewritten.

    Rows for which it is NULL stay. The other rows of those files are written in full beside the table
    before any file is exchanged, and a failure puts all files back. Returns the number of removed
    rows, and the folder inside the table's that keeps the old files, which queries do not see. It is
    for the owner of the storage to clear; None if no row was removed.
    """
    ensure_table(spark, spec)
    spark.catalog.refreshTable(spec.qualified_name)
    table, path = spark.table(spec.qualified_name), F.col("_metadata.file_path")
    held = table.where(unwanted).groupBy(path.alias("file")).count().collect()  # one row a file
    if not held:
        return 0, None
    run = uuid.uuid4().hex[:16]
    staged = f"{spec.location.rstrip('/')}.staged-{run}"
    kept = table.where(path.isin([x["file"] for x in held]) & ~F.coalesce(unwanted, F.lit(False)))
    _write_files(kept, spec, staged)

    as_path = lambda uri: spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    old = _exchange_files(spark, spec, [as_path(x["file"]) for x in held], staged, run)
    return sum(x["count"] for x in held), old


def _exchange_files(spark: SparkSession, spec: TableSpec, held: list, staged: str, run: str) -> str:
    """Put the files of ``staged`` in the place of the files ``held`` by the table, which go to the returned folder."""
    files, location = file_system(spark, spec.location)
    location, new_rows = files.makeQualified(location), files.makeQualified(file_system(spark, staged)[1])
    old = location.suffix(f"/_replaced-{run}")
    files.mkdirs(old)  # marks the exchange as begun, also where it replaces nothing
    moves = [(x, moved_under(x, location, old)) for x in held]
    moves += [(x, moved_under(x, new_rows, location, f"{run}-")) for x in files_below(files, new_rows)]
    done = []
    try:
        for source, target in moves:
            move(files, source, target)
            done.append((source, target))
    except Exception:
        for source, target in reversed(done):
            move(files, target, source)
        raise
    files.delete(new_rows, True)  # now without rows; as long as it is there, the exchange counts as stopped
    _see_new_files(spark, spec)
    return old.toString()


def _beside(spec: TableSpec) -> tuple[str, str]:
    """New folders beside the table's, for rows being written and for those they replace."""
    location, run = spec.location.rstrip("/"), uuid.uuid4().hex[:16]
    return f"{location}.staged-{run}", f"{location}.replaced-{run}"


def _write_files(rows: DataFrame, spec: TableSpec, path: str) -> None:
    options = text_format_options(spec.format) | dict(spec.options)
    rows.write.format(spec.format).options(**options).partitionBy(*spec.partition_by).save(path)


def _see_new_files(spark: SparkSession, spec: TableSpec) -> None:
    if spec.partition_by:
        spark.sql(f"MSCK REPAIR TABLE {spec.qualified_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(spec.qualified_name)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    files, path = file_system(spark, source)
    move(files, path, file_system(spark, target)[1])


def _exchange(spark: SparkSession, location: str, staged: str, replaced: str) -> None:
    """Put ``staged`` in the place of ``location``, whose files move to ``replaced``."""
    files, path = file_system(spark, location)
    held = files.exists(path)
    if held:
        _rename(spark, location, replaced)
    try:
        _rename(spark, staged, location)
    except Exception:
        if held:
            _rename(spark, replaced, location)
        raise


def has_rows(df_or_spec, spark=None) -> bool:
    if isinstance(df_or_spec, TableSpec):
        df_or_spec = spark.table(df_or_spec.qualified_name)
    return not df_or_spec.isEmpty()


def write(df: DataFrame, spec: TableSpec, mode: str = "append", *, evolve: bool = True) -> bool:
    """Write with a save mode; returns False when ``ignore`` skipped the write.

    ``errorifexists`` and ``ignore`` look for rows, not for the table: an existing
    but empty table counts as holding no data.
    """
    if mode not in MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {MODES}")
    if mode == "overwrite":
        overwrite(df, spec, evolve=evolve)
        return True
    if mode in ("errorifexists", "ignore"):
        spark = df.sparkSession
        ensure_table(spark, spec)
        if has_rows(spec, spark):
            if mode == "ignore":
                return False
            raise DataExists(f"table {spec.name} already holds rows")
    append(df, spec, evolve=evolve)
    return True


def write_path(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: tuple[str, ...] | list[str] = (),
    **options: str,
) -> None:
    """Write to a bare path without the catalog; by default refuse an existing path."""
    opts = text_format_options(fmt)
    opts.update(options)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


__all__ = [
    "append",
    "overwrite",
    "overwrite_partitions",
    "replace_partition",
    "migrate",
    "compact",
    "remove_rows",
    "write",
    "write_path",
    "has_rows",
    "DataExists",
    "ContractViolation",
    "MODES",
]
