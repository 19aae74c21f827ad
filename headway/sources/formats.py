"""Reader and writer options for the supported file formats."""

from __future__ import annotations

from uuid import uuid4

FILE_FORMATS = ("parquet", "csv")

# RFC 4180 quoting with no trimming or rounding. Nulls are empty fields; empty strings are "".
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # Without this option, the reader drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_CSV_ROWS_PER_FILE = 1_000_000


def get_write_options(file_format: str) -> dict[str, str]:
    if file_format == "csv":
        return {**_CSV_DIALECT, "maxRecordsPerFile": str(_CSV_ROWS_PER_FILE)}
    return {}


def get_read_options(file_format: str) -> dict[str, str]:
    if file_format == "csv":
        return {
            **_CSV_DIALECT,
            "multiLine": "true",
            "mode": "FAILFAST",
            # Despite its name, disabling this makes Spark validate the header of every file.
            "enforceSchema": "false",
            # Spark reads empty fields and strings equal to nullValue (default "") as null.
            # A random sentinel preserves empty strings.
            "nullValue": uuid4().hex,
        }
    return {}
