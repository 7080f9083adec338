"""Declared tables and their provisioning.

A :class:`TableSpec` states a table once: name, database, format, storage location,
partition columns and the declared schema (with NOT NULL flags). Provisioning turns
specs into external tables of the session catalog at their declared locations; it is
repeatable and never touches stored rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from layerflow.storage import finish_stopped_exchange

# Formats this library can write as catalog tables. ``delta`` is added at runtime when
# its connector is on the classpath; ``binaryFile`` is a read-only file listing.
WRITABLE_FORMATS = ("parquet", "json", "csv", "orc")
READ_ONLY_FORMATS = ("binaryFile",)


def quote_ident(name: str) -> str:
    """Back-quote one identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ddl_of(schema: T.StructType) -> str:
    """Column list in DDL form, with NOT NULL left out (file tables do not keep it)."""
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def schema_from_columns(columns: Iterable[Mapping]) -> T.StructType:
    """Build a schema from ``(name, type, nullable)`` records with types in Spark SQL text."""
    fields = []
    for col in columns:
        data_type = T.DataType.fromDDL(col["type"])
        fields.append(T.StructField(col["name"], data_type, bool(col["nullable"])))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """One declared table."""

    name: str
    schema: T.StructType
    format: str = "parquet"
    location: str | None = None
    database: str = "default"
    partition_by: tuple[str, ...] | str = ()
    layer: str | None = None
    options: tuple[tuple[str, str], ...] = field(default=())
    #: A catalog configured in the session; without one, the session's current catalog.
    catalog: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.partition_by, str):  # a single column
            object.__setattr__(self, "partition_by", (self.partition_by,))

    @property
    def qualified_name(self) -> str:
        return f"{self.qualified_database}.{quote_ident(self.name)}"

    @property
    def qualified_database(self) -> str:
        return ".".join(quote_ident(part) for part in (self.catalog, self.database) if part)

    @property
    def required_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if not f.nullable]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def with_options(self, **opts: str) -> "TableSpec":
        merged = dict(self.options)
        merged.update(opts)
        return replace(self, options=tuple(sorted(merged.items())))

    def rebased(self, root: str, database_suffix: str = "") -> "TableSpec":
        """The same table stored under ``root`` instead of its declared bucket.

        ``s3a://bucket/a/b`` becomes ``<root>/bucket/a/b``. A suffix keeps the
        database names of separate deployments apart inside one catalog.
        """
        location = self.location or self.name
        tail = location.split("://", 1)[-1].lstrip("/")
        return replace(
            self,
            location=f"{root.rstrip('/')}/{tail}",
            database=f"{self.database}{database_suffix}",
        )

    @staticmethod
    def from_row(row: Mapping) -> "TableSpec":
        """Build a spec from one row of a table-spec listing."""
        return TableSpec(
            name=row["table_name"],
            schema=schema_from_columns(row["columns"]),
            format=row["format"],
            location=row["location"],
            database=row["database_name"],
            partition_by=tuple(row["partition_by"] or ()),
            layer=row["layer"],
        )


def specs_from_listing(listing: DataFrame) -> list[TableSpec]:
    """Turn a table-spec listing (a small metadata table) into specs, in listing order."""
    rows = listing.select(
        "table_name", "layer", "database_name", "format", "location", "partition_by", "columns"
    ).collect()
    return [TableSpec.from_row(r.asDict(recursive=True)) for r in rows]


def spec_named(specs: Iterable[TableSpec], name: str) -> TableSpec:
    for spec in specs:
        if spec.name == name:
            return spec
    raise KeyError(f"no table spec named {name!r}")


def table_exists(spark: SparkSession, spec: TableSpec) -> bool:
    return spark.catalog.tableExists(spec.qualified_name)


def format_is_writable(spark: SparkSession, fmt: str) -> bool:
    """Whether the session can write tables of this format."""
    if fmt in WRITABLE_FORMATS:
        return True
    if fmt in READ_ONLY_FORMATS:
        return False
    try:
        spark.read.format(fmt).load("/nonexistent-layerflow-probe")
    except AnalysisException as exc:
        return "DATA_SOURCE_NOT_FOUND" not in str(exc) and "Failed to find data source" not in str(exc)
    except Exception as exc:  # Py4J wraps a missing provider as ClassNotFoundException
        return "ClassNotFound" not in str(exc) and "DATA_SOURCE_NOT_FOUND" not in str(exc)
    return True


class FormatNotWritable(ValueError):
    """The session has no writer for a declared format."""


def ensure_database(spark: SparkSession, qualified_name: str, location: str | None = None) -> None:
    stmt = f"CREATE DATABASE IF NOT EXISTS {qualified_name}"
    if location:
        stmt += f" LOCATION {sql_string(location)}"
    spark.sql(stmt)


def ensure_table(spark: SparkSession, spec: TableSpec, *, merge_file_schemas: bool = True) -> bool:
    """Register ``spec`` as an external table at its location unless the name exists.

    Returns True when the table was created. Existing partitions under the location
    become visible at once. The stored Parquet files' schemas are merged with the
    declaration, so columns added since it was written are picked up when a table is
    registered again; ``merge_file_schemas=False`` registers the declaration as it is.
    """
    if not format_is_writable(spark, spec.format):
        raise FormatNotWritable(f"no writer for format {spec.format!r} of table {spec.name}")
    if spec.location is None:
        raise ValueError(f"table {spec.name} has no location")
    finish_stopped_exchange(spark, spec.location)
    # A layer's database lives beside its tables: the folder holding the first one.
    ensure_database(spark, spec.qualified_database, spec.location.rstrip("/").rsplit("/", 1)[0])
    if table_exists(spark, spec):
        return False
    schema = stored_schema(spark, spec) if merge_file_schemas else spec.schema
    stmt = f"CREATE TABLE IF NOT EXISTS {spec.qualified_name} ({ddl_of(schema)}) USING {spec.format}"
    if spec.partition_by:
        stmt += " PARTITIONED BY (" + ", ".join(quote_ident(c) for c in spec.partition_by) + ")"
    options = dict(_default_table_options(spec.format))
    options.update(dict(spec.options))
    if options:
        stmt += " OPTIONS (" + ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in options.items()) + ")"
    stmt += f" LOCATION {sql_string(spec.location)}"
    spark.sql(stmt)
    if spec.partition_by:
        try:
            spark.catalog.recoverPartitions(spec.qualified_name)
        except Exception as exc:
            # A new table has no folder yet, so there is nothing to recover.
            if "FileNotFound" not in str(exc) and "does not exist" not in str(exc):
                raise
    return True


def stored_schema(spark: SparkSession, spec: TableSpec) -> T.StructType:
    """The declared columns, then those that the table's Parquet files have besides."""
    if spec.format != "parquet":
        return spec.schema
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(spec.location).schema
    except AnalysisException:
        return spec.schema
    declared = {f.name for f in spec.schema.fields}
    extra = [f for f in stored.fields if f.name not in declared and f.name not in spec.partition_by]
    data_fields = [f for f in spec.schema.fields]
    return T.StructType(data_fields + [T.StructField(f.name, f.dataType, True) for f in extra])


def _default_table_options(fmt: str) -> dict[str, str]:
    from layerflow.sources.formats import text_format_options

    return text_format_options(fmt)


def table_schema(spark: SparkSession, spec: TableSpec) -> T.StructType:
    """The table's current schema as registered (partition columns last)."""
    return spark.table(spec.qualified_name).schema


def provision(spark: SparkSession, specs: Iterable[TableSpec]) -> list[tuple[TableSpec, str]]:
    """Create every declared database and table once.

    Returns ``(spec, status)`` in the given order, with status ``created``, ``exists``
    or ``refused`` (no writer for the declared format in this session). Running it
    again is a no-op. Table names are case-insensitive in the catalog, so specs that
    differ only in case name one table; the spec whose name is already in the
    catalog's lower-case form defines it, or else the first by code point, whatever the
    listing order.
    """
    specs = list(specs)
    order = sorted(range(len(specs)), key=lambda i: (specs[i].name != specs[i].name.lower(), specs[i].name))
    status: dict[int, str] = {}
    for i in order:
        try:
            status[i] = "created" if ensure_table(spark, specs[i]) else "exists"
        except FormatNotWritable:
            status[i] = "refused"
    return [(spec, status[i]) for i, spec in enumerate(specs)]


def forget(spark: SparkSession, spec: TableSpec) -> None:
    """Drop the catalog entry of an external table; its files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {spec.qualified_name}")
