"""Strict JSON parsing and serialisation on top of ``from_json`` and ``to_json``.

On its own ``from_json`` ignores trailing content after the first value, skips syntax errors inside
a field, normalises numbers parsed as strings (``1.50`` becomes ``1.5``) and cannot distinguish
``"1"`` from ``1``. These functions work around that by preprocessing the text before Spark parses
it, so execution stays in the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    call_function,
    coalesce,
    concat,
    exists,
    from_json,
    lit,
    map_from_arrays,
    map_keys,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from postyard.functions.columns import ColumnOrName, evaluate_once
from postyard.schemas import INT, TEXT, build_schema

_MEMBER_MAP_TYPE = MapType(TEXT, TEXT)

# Field names of the wrapper object, randomised so that a payload cannot close the wrapper early.
# The last is the corrupt record column, which Spark sets on skipping a mistyped or malformed value.
_VALUES, _END, _FLAW = (
    f"{name}_{uuid.uuid4().hex[:12]}" for name in ("values", "end", "flaw")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FLAW,
}

# Matches numbers that Spark may have normalised from a different literal.
_NORMALISED_NUMBER_PATTERN = r'\A(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'

# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def decode_payload(payload: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(call_function("string", payload))


def to_json_object(*columns: ColumnOrName) -> Column:
    """Serialise the columns as a JSON object, keeping nulls so that every field is present."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON value of any type."""

    def is_well_formed(wrapper: Column) -> Column:
        # Any value can be parsed as a string, so a corrupt record must be a syntax error.
        return _has_single_value(wrapper) & wrapper[_FLAW].isNull()

    return coalesce(
        evaluate_once(_parse_wrapped(text, TEXT), is_well_formed), lit(False)
    )


def parse_json(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a single JSON object into a struct, returning null for any other input.

    Missing and mistyped fields are null and unknown fields are ignored. A string field that holds
    another JSON type keeps that value's text.
    """
    string_fields = [field.name for field in schema if field.dataType == TEXT]

    def is_normalised(value: Column) -> Column:
        # The comparison short-circuits the regex for strings that start with a letter.
        return (value < ":") & value.rlike(_NORMALISED_NUMBER_PATTERN)

    def preserve_number_literals(record: Column) -> Column:
        values = {name: record[name] for name in schema.names}

        def restore(literals: Column) -> Column:
            restored = values | {
                name: when(is_normalised(values[name]), literals[name]).otherwise(
                    values[name]
                )
                for name in string_fields
            }
            return struct(*[value.alias(name) for name, value in restored.items()])

        needs_reparse = exists(
            array(*[values[name] for name in string_fields]), is_normalised
        )
        return when(
            needs_reparse, evaluate_once(parse_json_literals(text), restore)
        ).otherwise(record)

    record = _parse_single_value(text, schema)
    return evaluate_once(record, preserve_number_literals) if string_fields else record


def parse_json_literals(text: ColumnOrName) -> Column:
    """Parse a well-formed JSON object into a string map, preserving numeric literals exactly."""
    return from_json(
        regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'), _MEMBER_MAP_TYPE
    )


def parse_json_members(text: ColumnOrName) -> Column:
    """Parse a single JSON object into a map that preserves member types; other input gives null.

    Access the map with ``member_name``, ``member_key`` and ``member_type``. For duplicate keys,
    only the first value is kept.
    """
    # A space after each quote is ignored between tokens, but tags each string with a leading space.
    # Unicode-escaped quotes are normalised first, so that every quote is followed by a space.
    for old, new in [("\\\\", "\\u005c"), ("\\u0022", '\\"'), ('"', '" ')]:
        text = replace(text, lit(old), lit(new))

    def deduplicate_keys(members: Column) -> Column:
        keys = array_distinct(map_keys(members))
        deduplicated = map_from_arrays(keys, transform(keys, lambda key: members[key]))
        return when(array_size(keys) < size(members), deduplicated).otherwise(members)

    return evaluate_once(_parse_single_value(text, _MEMBER_MAP_TYPE), deduplicate_keys)


def member_name(key: ColumnOrName) -> Column:
    """Decode a ``parse_json_members`` map key into its field name."""
    return replace(substr(key, lit(2)), lit('" '), lit('"'))


def member_key(name: Column) -> Column:
    """Encode a field name as a ``parse_json_members`` map key."""
    return concat(lit(" "), replace(name, lit('"'), lit('" ')))


def member_type(value: Column, overflow_type: str = "integer") -> Column:
    """Return the JSON type of a ``parse_json_members`` map value.

    The type is string, integer, float, boolean, null, array or object. Integers that do not fit
    in 64 bits are reported as ``overflow_type``.
    """
    integer_type = when(value.try_cast("long").isNull(), overflow_type).otherwise(
        "integer"
    )
    return (
        when(value.startswith(" "), "string")
        .when(value.isNull(), "null")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), integer_type)
        .otherwise("float")
    )


def _parse_wrapped(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse the text wrapped as ``{"values": [text], "end": 0}``, so trailing content is an error."""
    wrapped = concat(lit(f'{{"{_VALUES}":['), text, lit(f'],"{_END}":0}}'))
    wrapper_schema = build_schema(
        **{_VALUES: ArrayType(data_type), _END: INT, _FLAW: TEXT}
    )
    return from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)


def _has_single_value(wrapper: Column) -> Column:
    return wrapper[_END].isNotNull() & (array_size(wrapper[_VALUES]) == 1)


def _parse_single_value(text: ColumnOrName, data_type: DataType) -> Column:
    def unwrap(wrapper: Column) -> Column:
        well_formed = wrapper[_FLAW].isNull() | is_json(text)
        return when(_has_single_value(wrapper) & well_formed, wrapper[_VALUES][0])

    return evaluate_once(_parse_wrapped(text, data_type), unwrap)
