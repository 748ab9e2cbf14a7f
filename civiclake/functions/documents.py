"""Helpers for parsing and querying JSON documents and features as Spark variants.

Variants keep member names case-sensitive and numbers exact, and need no schema, so schema drift
in a feed (renamed, retyped or added fields) does not fail a load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column, lookup_value

_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}

# Cast target for values that are only counted: unlike other casts, it never parses or recurses.
UNPARSED_TYPE = "binary"

_DOUBLE_TEXT_PATTERN = r"\A-?\d++\.(?:0|\d++E-?\d++)\z"
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340

# Options that make Spark's JSON reader as strict as its variant parser, except on string length.
_LARGE_STRING_JSON_OPTIONS = {
    "singleVariantColumn": "value",
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_document(text: ColumnOrName) -> Column:
    """Parse the first JSON value; return null if there is none or it exceeds a variant's 128 MiB.

    The variant parser has a fixed limit of 20 million characters per string, so rejected input
    falls back to the JSON reader, whose limit is configurable.
    """
    fallback = F.from_json(text, "value variant", _LARGE_STRING_JSON_OPTIONS)["value"]
    return F.coalesce(F.try_parse_json(text), fallback)


def parse_single_value(text: ColumnOrName) -> Column:
    """Parse a string containing exactly one JSON value; return null for any other input.

    Spark's parser stops after the first complete value and ignores trailing content. The input is
    therefore wrapped in an array, followed by its own hash as a sentinel. The sentinel is parsed
    as the second element only if the input was exactly one value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), as_column(text), F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return F.transform(
        F.array(parse_document(wrapped)),
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "long") == sentinel,
            F.try_variant_get(parsed, "$[0]", "variant"),
        ),
    )[0]


def require_parsed_document(document: Column, file_name: ColumnOrName) -> Column:
    """Return the parsed document, or raise an error with the file name if it is null."""
    return F.coalesce(
        document, F.raise_error(F.concat(F.lit("Not a JSON document: "), file_name))
    )


def has_member(value: ColumnOrName, name: str) -> Column:
    """Return true if the value is an object with the given member, even if that member is null."""
    return F.coalesce(F.array_contains(member_names(value), name), F.lit(False))


def array_length(value: ColumnOrName, path: str = "$") -> Column:
    """Return the length of the array at ``path``, or null if it is not an array."""
    return F.array_size(F.try_variant_get(value, path, f"array<{UNPARSED_TYPE}>"))


def member_names(value: ColumnOrName, path: str = "$") -> Column:
    """Return the keys of the object at ``path``, or null if it is not an object."""
    return F.map_keys(F.try_variant_get(value, path, f"map<string,{UNPARSED_TYPE}>"))


def member_count(value: ColumnOrName, path: str = "$") -> Column:
    """Count the members at ``path``, including nulls; return null if it is not an object."""
    return F.array_size(member_names(value, path))


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    return F.coalesce(lookup_value(_JSON_TYPES, spark_type), F.lit("number"))


def json_number(value: ColumnOrName, path: str) -> Column:
    """Return the number at ``path`` as a double; null for other types, even numeric strings."""
    return F.when(
        json_type(F.try_variant_get(value, path, "variant")) == "number",
        F.try_variant_get(value, path, "double"),
    )


def attribute_text(feature: ColumnOrName, name: str) -> Column:
    """Extract an attribute as a string, with numbers in plain notation; null if missing or null."""
    text = F.try_variant_get(feature, f'$.attributes["{name}"]', "string")
    return expand_scientific_notation(text, feature, F.lit(name))


def attribute_texts(feature: ColumnOrName, names: Iterable[str]) -> Column:
    """Extract the named feature attributes into a struct of strings in a single pass."""
    fields = ", ".join(f"`{name}`: string" for name in names)
    return F.try_variant_get(feature, "$.attributes", f"struct<{fields}>")


def expand_scientific_notation(
    text: Column, feature: ColumnOrName, name: Column
) -> Column:
    """Format attribute ``name`` in plain notation if it is a JSON number with an exponent.

    Variants render these numbers as "100000.0" or "1.0E21"; all others are already plain.
    """
    path = F.format_string('$.attributes["%s"]', name)
    # Strings are the only JSON values that can be cast to binary.
    is_unquoted = F.try_variant_get(feature, path, "binary").isNull()
    plain = F.call_function(
        "format_number", text.try_cast("double"), F.lit(_PLAIN_DECIMAL_FORMAT)
    )
    return F.when(text.rlike(_DOUBLE_TEXT_PATTERN) & is_unquoted, plain).otherwise(text)
