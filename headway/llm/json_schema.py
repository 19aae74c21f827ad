"""Parse JSON into VARIANT values and validate them against a JSON Schema, using only Spark SQL."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    length,
    lit,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    try_parse_json,
    when,
)

# Maps each JSON type to a regex for the prefix of its ``schema_of_variant`` output.
_TYPES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}
# Keywords that describe a value without constraining it.
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def parse_json_strict(text: Column) -> Column:
    """Parse one JSON value, returning null for malformed JSON, duplicate keys or trailing content.

    Spark's parser stops at the end of the first value. To detect trailing content, the text is also
    parsed wrapped in an array and in an object, since no trailing content is valid in both.
    """
    in_array = try_parse_json(concat(lit("["), text, lit("]")))
    in_object = try_parse_json(concat(lit('{"":'), text, lit("}")))
    return when(in_array.isNotNull() & in_object.isNotNull(), try_parse_json(text))


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Check a VARIANT against a JSON Schema. Unsupported keywords raise ``ValueError``."""
    if isinstance(schema, bool):
        return lit(schema)
    return _all_of(
        _satisfies_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in _ANNOTATIONS
    )


def _satisfies_keyword(value: Column, keyword: str, schema: Mapping) -> Column:
    """Check one schema keyword. Type-specific keywords accept values of any other type."""
    constraint = schema[keyword]
    fields = value.try_cast("map<string,variant>")
    items = value.try_cast("array<variant>")
    compare = operator.ge if keyword.startswith("min") else operator.le
    match keyword:
        case "type":
            return _any_of(
                _is_type(value, name)
                for name in (
                    [constraint] if isinstance(constraint, str) else constraint
                )
            )
        case "enum" | "const":
            allowed_values = map(
                json.dumps, constraint if keyword == "enum" else [constraint]
            )
            return to_json(value).isin(
                [to_json(parse_json(lit(x))) for x in allowed_values]
            )
        case "anyOf":
            return _any_of(
                conforms_to_schema(value, subschema) for subschema in constraint
            )
        case "minimum" | "maximum":
            return _check_if_type(
                value, "number", compare(value.try_cast("double"), constraint)
            )
        case "minLength" | "maxLength":
            return _check_if_type(
                value, "string", compare(length(value.try_cast("string")), constraint)
            )
        case "pattern":
            return _check_if_type(
                value, "string", value.try_cast("string").rlike(constraint)
            )
        case "minItems" | "maxItems":
            return _check_if_type(value, "array", compare(size(items), constraint))
        case "items":
            return _check_if_type(
                value,
                "array",
                forall(items, lambda item: conforms_to_schema(item, constraint)),
            )
        case "required":
            return _check_if_type(
                value,
                "object",
                _all_of(fields[name].isNotNull() for name in constraint),
            )
        case "properties":
            property_checks = (
                fields[name].isNull()
                | conforms_to_schema(fields[name], constraint[name])
                for name in constraint
            )
            return _check_if_type(value, "object", _all_of(property_checks))
        case "additionalProperties":
            declared_names = list(schema.get("properties", ()))
            extra_values = map_values(
                map_filter(fields, lambda name, _: ~name.isin(declared_names))
            )
            return _check_if_type(
                value,
                "object",
                forall(
                    extra_values, lambda extra: conforms_to_schema(extra, constraint)
                ),
            )
    raise ValueError(f"the schema keyword {keyword} is not supported")


def _is_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return schema_of_variant(value).rlike(f"^(?:{_TYPES[json_type]})")


def _check_if_type(value: Column, json_type: str, condition: Column) -> Column:
    return ~_is_type(value, json_type) | condition


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
