"""Run-time stamps as text, and timestamps rendered or parsed in UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stamp text: date, time and always six fraction digits.
STAMP_FORMAT = "%Y-%m-%d %H:%M:%S.%f"
# A stamp as accepted back: YYYY-MM-DD HH:MM:SS with an optional 1-6 digit fraction.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def format_run_time(run_time: datetime) -> str:
    """The stamp text of one run time, in UTC; naive times are taken as UTC.

    The clock is read once by the caller, so every row of a run carries the same text
    and later actions on the result cannot change it.
    """
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
    return run_time.strftime(STAMP_FORMAT)


def stamp_is_valid(col: Column) -> Column:
    """True when the text is a real calendar date and time in stamp form."""
    return F.coalesce(col.rlike(STAMP_PATTERN) & _as_utc(col).isNotNull(), F.lit(False))


def _as_utc(col: Column) -> Column:
    """The text with its zone named, so that no local time is involved."""
    return F.concat(col, F.lit("Z")).try_cast("timestamp")


def parse_stamp_utc(col: Column) -> Column:
    """Parse stamp text as a UTC instant in any session zone; NULL when it is not a valid stamp."""
    return F.when(stamp_is_valid(col), _as_utc(col))


def utc_text(col: Column) -> Column:
    """Render a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC, whatever the session zone."""
    seconds = F.unix_micros(col).cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(7,6)")
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    text = wall.cast("string")
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
