"""Column functions: names, run stamps, time text and record checks.

Everything here returns a ``Column`` built from Spark's own functions, so it runs in
the JVM inside whole-stage code generation wherever Spark allows it.
"""
from layerflow.functions.stamps import (
    format_run_time,
    parse_stamp_utc,
    stamp_is_valid,
    utc_text,
)

__all__ = [
    "format_run_time",
    "parse_stamp_utc",
    "stamp_is_valid",
    "utc_text",
]
