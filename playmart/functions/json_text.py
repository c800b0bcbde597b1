"""Stricter JSON parsing than Spark's defaults, using only built-in Spark functions."""

from __future__ import annotations

import re
import uuid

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

JsonPath = tuple[str | int, ...]

_ERROR_FIELD = "_error"
# Random suffixes prevent collisions with the input data.
_OBJECTS, _END_MARK, _NUMBER_MARK = (
    f"{name}_{uuid.uuid4().hex[:12]}" for name in ("objects", "end", "number")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR_FIELD,
}

_PATH_STEP = re.compile(r"""\.([^.\[\]*]+)|\['([^']*)'\]|\["([^"]*)"\]|\[([0-9]+)\]""")

# Matches from the end of the previous match through the next number, skipping string literals and punctuation.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_KEY_OR_STRING = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")'


def parse_path(path: str) -> JsonPath | None:
    """Parse a JSON path such as ``$.a``, ``$['a']`` or ``$.a['b'][0]`` into keys and indexes, or None if invalid."""
    if not re.fullmatch(rf"\$(?:{_PATH_STEP.pattern})+", path):
        return None
    steps = tuple(
        int(match[4]) if match[4] else match[match.lastindex]
        for match in _PATH_STEP.finditer(path)
    )
    return steps if isinstance(steps[0], str) else None


def parse_with_sentinel(json_col: Column | str, schema: StructType | MapType) -> Column:
    """Parse JSON with a sentinel object appended. Pass the result to :func:`extract_single_object`.

    Spark stops reading at the end of the first JSON value, so it would silently drop the second of two concatenated
    records. The parser reaches the sentinel only if nothing else follows the object.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema.fields, StructField(_END_MARK, StringType())])
    envelope_schema = StructType(
        [
            StructField(_OBJECTS, ArrayType(schema)),
            StructField(_ERROR_FIELD, StringType()),
        ]
    )
    envelope_json = F.concat(
        F.lit(f'{{"{_OBJECTS}":['), json_col, F.lit(f',{{"{_END_MARK}":"."}}]}}')
    )
    return F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)


def extract_single_object(parsed_col: str) -> Column:
    """Return the object parsed by :func:`parse_with_sentinel`, or null unless the input was exactly one JSON object."""
    is_valid = f"{parsed_col}.{_ERROR_FIELD} IS NULL AND get({parsed_col}.{_OBJECTS}, 1)['{_END_MARK}'] IS NOT NULL"
    return F.expr(f"if({is_valid}, get({parsed_col}.{_OBJECTS}, 0), NULL)")


def extract_path_value(json_col: Column | str, path: JsonPath) -> Column:
    """Return the value at a JSON path as a string, or null if the path does not exist."""
    schema: DataType = StringType()
    for step in reversed(path):
        schema = (
            ArrayType(schema)
            if isinstance(step, int)
            else StructType([StructField(step, schema)])
        )
    value = F.from_json(json_col, schema, _STRICT_JSON_OPTIONS)
    for step in path:
        value = F.get(value, step) if isinstance(step, int) else value.getField(step)
    return value


def quote_numbers(json_col: Column | str) -> Column:
    """Convert each number in well-formed JSON to a marker-prefixed string, so parsing preserves its exact digits."""
    return F.regexp_replace(json_col, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')


def unquote_numbers_sql(value_expr: str) -> str:
    """Build SQL that reverses :func:`quote_numbers` in the text of a parsed value, at any nesting depth."""
    return f"""regexp_replace({value_expr}, '^{_NUMBER_MARK}|"{_NUMBER_MARK}([^"]*)"', '$1')"""


def blank_strings(json_col: Column | str) -> Column:
    """Empty each string value in well-formed JSON, so it cannot be mistaken for a value of another type."""
    return F.regexp_replace(json_col, _KEY_OR_STRING, "$1$2$3")
