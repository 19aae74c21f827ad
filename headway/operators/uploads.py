"""Strict line-by-line CSV parsing.

Spark's CSV reader repairs stray quotes and accepts many number and timestamp formats. Ambiguous
data in result files must be rejected instead, so each line is validated against a grammar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from headway.sources.schemas import ID, INT, SCORE, TIME, UPLOAD_RECORD_SCHEMA

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent regex stack overflows on very long remarks.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'

# Required format for each declared type. Strings are unconstrained.
_TYPE_PATTERNS = {
    ID: r"[0-9]{1,18}",
    INT: r"[0-9]{4}",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    SCORE: r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
}


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and typed record fields, which are null unless it is ``ok``.

    Blank lines and headers are ``skipped``. A line with the wrong number of fields or misplaced
    quotes is ``malformed``. A line with no record ID or with an invalid value is ``bad_value``.
    """
    names = UPLOAD_RECORD_SCHEMA.names
    # Matching stops at the first misplaced quote, so the fields no longer reproduce the full line.
    fields_sql = rf"regexp_extract_all(line_text || ',', r'\G({_FIELD_PATTERN}),')"
    has_bad_value = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in names
    )
    status_sql = f"""CASE
        WHEN line_text IS NULL OR trim(line_text) = '' THEN 'skipped'
        WHEN startswith(line_text, 'record_id') THEN 'skipped'
        WHEN size(fields) != {len(names)} OR concat_ws(',', fields) != line_text THEN 'malformed'
        WHEN record_id IS NULL OR {has_bad_value} THEN 'bad_value'
        ELSE 'ok'
    END"""
    value_exprs = (f"if(status = 'ok', {name}, NULL) AS {name}" for name in names)
    return (
        lines.withColumn("fields", expr(fields_sql))
        .selectExpr(
            "*", *(_clean_field_sql(index, name) for index, name in enumerate(names))
        )
        .selectExpr("*", *(_cast_field_sql(field) for field in UPLOAD_RECORD_SCHEMA))
        .withColumn("status", expr(status_sql))
        .selectExpr(*lines.columns, "status", *value_exprs)
    )


def _clean_field_sql(index: int, name: str) -> str:
    """Return SQL that unquotes and trims a field, mapping empty strings and NA to null."""
    raw = f"get(fields, {index})"
    unquoted = f"""replace(substr({raw}, 2, length({raw}) - 2), '""', '"')"""
    trimmed = f"""trim(if(startswith({raw}, '"'), {unquoted}, {raw}))"""
    return f"nullif(nullif({trimmed}, ''), 'NA') AS {name}_text"


def _cast_field_sql(field: StructField) -> str:
    """Return SQL that casts a field to its declared type, or to null if its format is invalid."""
    text_col = f"{field.name}_text"
    if field.dataType not in _TYPE_PATTERNS:
        return f"{text_col} AS {field.name}"
    matches_pattern = rf"{text_col} RLIKE r'\A{_TYPE_PATTERNS[field.dataType]}\z'"
    cast_sql = f"try_cast({text_col} AS {field.dataType.simpleString()})"
    return f"if({matches_pattern}, {cast_sql}, NULL) AS {field.name}"
