"""Row-preserving reshapes: run stamp, projection and constant columns."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.functions.stamps import format_run_time


def stamp(df: DataFrame, run_time: datetime, column: str = "date") -> DataFrame:
    """Put one run-time stamp, as text, on every row; replaces a column of that name."""
    return df.withColumn(column, F.lit(format_run_time(run_time)))


def project(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep the named columns; duplicate rows stay."""
    return df.select(*columns)


def add_constants(df: DataFrame, constants: Mapping[str, Any]) -> DataFrame:
    """Add literal columns to every row; values never depend on the row."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})
