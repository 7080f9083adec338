"""Schema and NOT NULL contracts checked before any row is written.

Spark's file tables keep neither NOT NULL flags nor type discipline: an append casts
``7.9`` into an ``int`` column and accepts NULLs in a required column. These checks
refuse such batches as a whole, before anything is stored.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker of the error raised inside a write when a required value is NULL.
NULL_GUARD_MARKER = "layerflow-not-null"


class ContractViolation(ValueError):
    """A batch breaks the target's declared contract; nothing was written."""

    def __init__(self, reason: str, columns: list[str] | tuple[str, ...] = ()):
        self.reason = reason
        self.columns = tuple(columns)
        super().__init__(f"{reason}: {', '.join(self.columns)}" if columns else reason)


def loosen(data_type: T.DataType) -> T.DataType:
    """The same type with nullability dropped at every depth."""
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, loosen(f.dataType), True) for f in data_type.fields])
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(loosen(data_type.elementType), True)
    if isinstance(data_type, T.MapType):
        return T.MapType(loosen(data_type.keyType), loosen(data_type.valueType), True)
    return data_type


def same_type(a: T.DataType, b: T.DataType) -> bool:
    return loosen(a) == loosen(b)


@dataclass
class SchemaCheck:
    """How a batch schema compares with a table schema, by exact column name."""

    dropped: list[str] = field(default_factory=list)
    retyped: list[str] = field(default_factory=list)
    added: list[T.StructField] = field(default_factory=list)
    duplicated: list[str] = field(default_factory=list)

    @property
    def compatible(self) -> bool:
        return not (self.dropped or self.retyped or self.duplicated)


def check_schema(table: T.StructType, batch: T.StructType) -> SchemaCheck:
    counts = Counter(f.name for f in batch.fields)
    batch_types = {f.name: f.dataType for f in batch.fields}
    table_names = {f.name for f in table.fields}
    check = SchemaCheck()
    check.duplicated = sorted(n for n, c in counts.items() if c > 1)
    for f in table.fields:
        if f.name not in batch_types:
            check.dropped.append(f.name)
        elif not same_type(f.dataType, batch_types[f.name]):
            check.retyped.append(f.name)
    check.added = [f for f in batch.fields if f.name not in table_names]
    return check


def refuse_incompatible(check: SchemaCheck) -> None:
    if check.duplicated:
        raise ContractViolation("duplicate_column", check.duplicated)
    if check.dropped:
        raise ContractViolation("dropped", check.dropped)
    if check.retyped:
        raise ContractViolation("retyped", check.retyped)


def guard_not_null(col: Column, name: str, empty_is_null: bool = False) -> Column:
    """The column, or a task error if a value is NULL; the write then commits nothing.

    With ``empty_is_null`` an empty string is refused too: a partition value '' is
    stored as the NULL partition, so in a required partition column it would become
    NULL on disk.
    """
    message = f"{NULL_GUARD_MARKER}: NULL in required column {name}"
    bad = (col.isNull() | (col == "")) if empty_is_null else col.isNull()
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(col).alias(name)


def has_null(df: DataFrame, columns: list[str], empty_too: list[str] | tuple[str, ...] = ()) -> bool:
    """Whether any of ``columns`` holds a NULL (or '' for those in ``empty_too``); stops
    at the first one found."""
    if not columns:
        return False
    cond = None
    for c in columns:
        bad = F.col(c).isNull() | (F.col(c) == "") if c in empty_too else F.col(c).isNull()
        cond = bad if cond is None else cond | bad
    return not df.where(cond).isEmpty()


def is_null_guard_error(exc: BaseException) -> bool:
    return NULL_GUARD_MARKER in str(exc)
