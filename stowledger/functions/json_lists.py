"""Serialization, validation and parsing of JSON arrays of flat objects."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import StructType

_KEEP_NULLS_OPTIONS = "map('ignoreNullFields', 'false')"
_STRICT_PARSE_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_ALL_OBJECTS_PREDICATE = "items -> forall(items, item -> item IS NOT NULL)"


def to_json_object(fields: Sequence[str]) -> Column:
    """Serialize the columns as a compact JSON object, preserving order and nulls and leaving non-ASCII unescaped."""
    return expr(f"to_json(struct({', '.join(fields)}), {_KEEP_NULLS_OPTIONS})")


def is_json_array(json_col: str) -> Column:
    """Check whether the string is exactly one well-formed JSON array. The result is never null.

    Spark's parser stops after the first value and ignores trailing content, so the string is parsed
    twice: as the only element of an array and as the first member of an object. Trailing content can
    be valid in one of these contexts, but not in both.
    """
    starts_with_bracket = rf"startswith(trim(LEADING ' \t\r\n' FROM {json_col}), '[')"
    is_element = f"json_array_length(concat('[', {json_col}, ']')) = 1"
    is_member = f"""from_json(concat('{{"list":', {json_col}, ',"closed":true}}'), 'closed BOOLEAN', {_STRICT_PARSE_OPTIONS}).closed"""
    return expr(
        f"coalesce({starts_with_bracket} AND {is_element} AND {is_member}, false)"
    )


def parse_json_objects(json_col: str, fields: Sequence[str]) -> Column:
    """Parse untrusted JSON into an array of structs with string fields. Missing fields are null.

    Returns null unless the input is a well-formed JSON array whose elements are all objects.
    """
    return when(
        is_json_array(json_col),
        expr(
            f"get(filter(array({_parse(json_col, fields)}), {_ALL_OBJECTS_PREDICATE}), 0)"
        ),
    )


def compact_json(json_col: str, fields: Sequence[str]) -> Column:
    """Normalize the `fields` of untrusted JSON to this library's compact format; null where `parse_json_objects` is.

    Values keep their JSON types, so `"7"` and `7` remain distinct.
    """
    parsed = f"get(filter(array({_parse(json_col, fields, 'VARIANT')}), {_ALL_OBJECTS_PREDICATE}), 0)"
    return when(
        is_json_array(json_col), expr(f"to_json({parsed}, {_KEEP_NULLS_OPTIONS})")
    )


def add_json_spacing(json_col: str, fields: Sequence[str]) -> Column:
    """Add a space after every comma and colon outside the strings of a compact JSON array.

    `fields` lists the object keys in order. Plain string replacement is safe: quotes inside JSON strings
    are always escaped, so a quoted key next to a brace or comma can only be a real key.
    """
    first_field, *other_fields = fields
    sql = f"""replace(replace({json_col}, ',{{"{first_field}":', ', {{"{first_field}":'), '{{"{first_field}":', '{{"{first_field}": ')"""
    for field in other_fields:
        sql = f"""replace({sql}, ',"{field}":', ', "{field}": ')"""
    return expr(sql)


def reorder_json_keys(json_col: str, element_schema: StructType) -> Column:
    """Re-serialize a compact JSON array with its object keys in the order of `element_schema`."""
    return expr(
        f"to_json(from_json({json_col}, 'array<{element_schema.simpleString()}>'), {_KEEP_NULLS_OPTIONS})"
    )


def _parse(json_col: str, fields: Sequence[str], value_type: str = "STRING") -> str:
    element_ddl = ", ".join(f"{field} {value_type}" for field in fields)
    return f"from_json({json_col}, 'ARRAY<STRUCT<{element_ddl}>>')"
