"""Strict JSON parsing and typed value extraction.

Spark's parser stops after the first value and ignores trailing content. To detect it, the input is parsed as an
array element followed by its own hash as a sentinel. The sentinel is second only if the input is a single value.

Values of unknown type are parsed as variants, which distinguish 1 from "1" and from 1.0.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    try_reflect,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}
# Matches from the end of the previous match through the next NaN outside a string literal.
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one JSON value."""
    return _parse_with_sentinel(
        text, "string", _seal(text), lambda element: element
    ).isNotNull()


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse `text` as a struct, or return null unless it is exactly one JSON object matching `fields_ddl`.

    Missing keys and JSON nulls become null fields, and extra keys are ignored. Duplicate keys at any depth take
    their last value. Spark's parser can fail on the earlier values, so rejected input is retried without them.
    """

    def try_parse(json_text: Column) -> Column:
        sentinel = concat(lit('{"_seal":'), _seal(json_text), lit("}"))
        elements = _parse_with_sentinel(
            json_text,
            f"struct<{fields_ddl}, _seal: string>",
            sentinel,
            lambda element: element["_seal"],
        )
        return transform(elements, lambda element: element.dropFields("_seal"))[0]

    fallback = transform(array(_deduplicate_json_keys(text)), try_parse)[0]
    return coalesce(try_parse(text), when(is_json(text), fallback))


def has_key(text: Column, key: str) -> Column:
    """Check whether a JSON object has `key`, even with a null value. Return null if the text is not a JSON object."""
    return when(is_json(text), array_contains(json_object_keys(text), key))


def bare_nan_to_null(text: Column) -> Column:
    """Replace the unquoted NaN that some encoders emit with JSON null, leaving string literals unchanged."""
    return when(
        text.contains("NaN"), regexp_replace(text, _UNQUOTED_NAN_PATTERN, "$1null")
    ).otherwise(text)


def get_variant_field(value: Column, key: str) -> Column:
    """Return the variant at `key`, or SQL null if the key is missing or `value` is not an object."""
    return try_variant_get(value, f'$["{key}"]', "variant")


def get_variant_elements(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for any other value."""
    return value.try_cast("array<variant>")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for anything else, including quoted numbers and booleans."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(type_name.isin("DECIMAL", "BIGINT", "DOUBLE"), value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Return a 64-bit JSON integer (no fraction or exponent) as a bigint, or null for anything else."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for anything else."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _deduplicate_json_keys(text: Column) -> Column:
    """Round-trip JSON through Gson (bundled with Spark), keeping each key's last value and exact numeric literals."""
    return try_reflect(lit("com.google.gson.JsonParser"), lit("parseString"), text)


def _seal(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_with_sentinel(
    text: Column,
    element_type: str,
    sentinel: Column,
    extract_hash: Callable[[Column], Column],
) -> Column:
    """Parse the text and its JSON sentinel as an array. Return null on a parse error or sentinel mismatch."""
    wrapped_json = concat(lit('{"parts":['), text, lit(","), sentinel, lit("]}"))
    parsed = from_json(
        wrapped_json,
        f"parts array<{element_type}>, _fault string",
        _STRICT_JSON_OPTIONS,
    )

    def validate(result: Column) -> Column:
        elements = result["parts"]
        return when(
            result["_fault"].isNull() & (extract_hash(get(elements, 1)) == _seal(text)),
            elements,
        )

    # Bind the result to a lambda variable so that its three references share a single parse.
    return transform(array(parsed), validate)[0]
