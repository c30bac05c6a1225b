"""Strict parsing of payloads, each of which must be exactly one JSON array of objects.

Spark's JSON functions stop after the first value and ignore trailing content. To validate the
whole body, it is parsed as the first element of an outer array whose second element is a sentinel:
a random string that no sender can predict. The parser finds the sentinel in the second position
only if the body is a single, complete value.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Validation verdicts that allow a payload to replace a snapshot.
VALID_VERDICTS = ("ok", "empty")

# Prefix that ``parse_tagged_objects`` adds to every key and string value.
STRING_TAG = " "

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Maximum object nesting depth that ``split_payload`` can match.
_MAX_NESTING_DEPTH = 12
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of optimiser rewrites."""
    return F.transform(F.array(value), func)[0]


def _parse_json_array(body: Column, element_type: DataType) -> Column:
    """Parse ``body`` as exactly one JSON array of ``element_type``; return null if invalid."""
    schema = (
        StructType()
        .add(_SENTINEL, ArrayType(ArrayType(element_type)))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        body,
        F.lit(f',[{{"{_SENTINEL}":"{_SENTINEL}"}}]]}}'),
    )

    def unwrap(parsed: Column) -> Column:
        parts = parsed[_SENTINEL]
        has_sentinel = (F.size(parts) == 2) & F.get(parts, 1).cast("string").contains(
            _SENTINEL
        )
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull() & has_sentinel, F.get(parts, 0)
        )

    return _evaluate_once(F.from_json(wrapped, schema, _STRICT_JSON), unwrap)


def _parse_json_objects(body: Column, element_type: StructType | MapType) -> Column:
    """Parse ``body`` as exactly one JSON array containing only objects; return null if invalid."""

    def null_if_any_null(elements: Column) -> Column:
        return F.when(F.forall(elements, F.isnotnull), elements)

    return _evaluate_once(_parse_json_array(body, element_type), null_if_any_null)


def validate_payload(body: Column, schema: StructType | None = None) -> Column:
    """Validate a payload and return a struct of ``verdict`` and ``records`` (the record count).

    The verdict is ok, empty, bad_element or not_array. With a schema, a type mismatch in an object
    also gives bad_element. String columns accept any value, so they are skipped rather than
    decoded. A valid body is parsed only once.
    """
    typed_fields = [
        field for field in schema or () if not isinstance(field.dataType, StringType)
    ]

    def build_result(record_count: Column) -> Column:
        verdict = (
            F.when(record_count > 0, "ok")
            .when(record_count == 0, "empty")
            .when(_parse_json_array(body, StringType()).isNotNull(), "bad_element")
            .otherwise("not_array")
        )
        return F.struct(
            verdict.alias("verdict"), record_count.cast("bigint").alias("records")
        )

    objects = _parse_json_objects(
        body, StructType([*typed_fields, StructField(_SENTINEL, StringType())])
    )
    return _evaluate_once(F.array_size(objects), build_result)


def validate_response(
    status: Column, body: Column, schema: StructType | None = None
) -> Column:
    """Apply ``validate_payload`` to an HTTP 200 response; others get no_answer or http_error."""
    failure = F.when(status.isNull(), "no_answer").otherwise("http_error")
    return F.when(status == 200, validate_payload(body, schema)).otherwise(
        F.struct(failure.alias("verdict"), F.lit(None).cast("bigint").alias("records"))
    )


def split_payload(body: Column, max_records: int) -> Column:
    """Split a valid payload at object boundaries into chunks of at most ``max_records`` objects.

    Nothing is decoded, so values are preserved verbatim. An object that exceeds the maximum
    nesting depth ends up in one chunk with all the objects after it.
    """
    content = f'[^{{}}"]++|{_JSON_STRING}'
    record_pattern = rf"\{{(?:{content})*+\}}"
    for _ in range(_MAX_NESTING_DEPTH):
        record_pattern = rf"\{{(?:{content}|{record_pattern})*+\}}"
    chunk_pattern = (
        rf"(?s)\G[\s,\[]*+((?:[\s,]*+{record_pattern}){{1,{max_records}}}+|\{{.*\}})"
    )
    return F.regexp_extract_all(body, F.lit(chunk_pattern))


def parse_tagged_objects(body: Column) -> Column:
    """Parse a payload's objects as string maps, prefixing keys and strings with ``STRING_TAG``.

    The tag lets ``json_type`` distinguish a string from a number or object with the same text. It
    is inserted after every unescaped quote; after a closing quote it is harmless whitespace.
    Duplicate keys in an object are preserved in its map.
    """
    tagged = F.replace(body, F.lit('"'), F.lit(f'"{STRING_TAG}'))
    tagged = F.replace(tagged, F.lit(f'\\"{STRING_TAG}'), F.lit('\\"'))
    return _parse_json_objects(tagged, MapType(StringType(), StringType()))


def json_type(value: Column) -> Column:
    """Return the JSON type of a value produced by ``parse_tagged_objects``."""
    return (
        F.when(value.startswith(STRING_TAG), "string")
        .when(value.isNull(), "null")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
