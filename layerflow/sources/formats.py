"""Reader and writer options that make text formats round-trip exactly.

Spark's defaults lose information in JSON and CSV: timestamps drop digits of the
fraction, CSV writes trim spaces and cannot tell NULL from an empty string, and
quoted newlines split records. These options are used both when a table is created
and when files are read or written by path.
"""

from __future__ import annotations

# Timestamp text with all six fraction digits and an explicit offset.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Text that marks a NULL field in CSV files; an empty quoted field stays ''.
CSV_NULL = "\\N"


def text_format_options(fmt: str) -> dict[str, str]:
    if fmt == "json":
        return {
            "timestampFormat": TIMESTAMP_TEXT,
            "timestampNTZFormat": TIMESTAMP_NTZ_TEXT,
            "ignoreNullFields": "false",
        }
    if fmt == "csv":
        return {
            "header": "true",
            "multiLine": "true",
            "quote": '"',
            "escape": '"',
            "nullValue": CSV_NULL,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": TIMESTAMP_TEXT,
            "timestampNTZFormat": TIMESTAMP_NTZ_TEXT,
            "mode": "PERMISSIVE",
        }
    return {}
