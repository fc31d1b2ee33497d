"""Strict JSON parsing for string columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlake.functions.expressions import bind_once
from threatlake.functions.text import strip

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match a decimal that has an exponent or may exceed double precision, and all JSON up to the next such number.
_LONG_NUMBER_PATTERN = r"-?(?:[0-9.]++[eE][-+]?[0-9]++|(?=[0-9]++\.)[0-9.]{17,}+)"
_UP_TO_LONG_NUMBER_PATTERN = rf"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER_PATTERN})[0-9.-]++)*+)({_LONG_NUMBER_PATTERN})"""
_LONG_NUMBER_PREFILTER = rf"[:,\[]\s*+{_LONG_NUMBER_PATTERN}"


def whole_object(text: Column) -> Column:
    """Return the trimmed text if it is exactly one valid JSON object, otherwise null."""
    return _parse_complete_value(text, "{", "}")


def whole_array(text: Column) -> Column:
    """Return the trimmed text if it is exactly one valid JSON array, otherwise null."""
    return _parse_complete_value(text, "[", "]")


def parse_object_array(
    text: Column, element_schema: str, array_field: str | None = None
) -> Column:
    """Parse a valid JSON array, or an object's `array_field`, into structs; the result is empty if there is no array.

    A single non-object element makes `from_json` return null for the whole array. In that case, fall back
    to parsing each element separately, which preserves the valid elements and their positions.
    """

    def parse_array(element_type: str) -> Column:
        array_type = f"array<{element_type}>"
        return (
            F.from_json(text, f"{array_field} {array_type}")[array_field]
            if array_field
            else F.from_json(text, array_type)
        )

    fallback = F.transform(
        parse_array("string"), lambda element: F.from_json(element, element_schema)
    )
    return F.when(
        text.isNotNull(),
        F.coalesce(parse_array(f"struct<{element_schema}>"), fallback, F.array()),
    )


def preserve_number_precision(
    text: Column, extract_fragments: Callable[[Column], Column]
) -> Column:
    """Apply `extract_fragments`, which returns an array of JSON strings from valid JSON, without losing precision.

    `from_json` converts decimals to doubles. The rare values that this could alter are quoted as strings,
    prefixed with a hash of the input as a marker, and unquoted after extraction.
    """
    marker = F.concat(F.xxhash64(text).cast("string"), F.lit(" "))
    quoted_json = F.regexp_replace(
        text,
        F.lit(_UP_TO_LONG_NUMBER_PATTERN),
        F.concat(F.lit('$1"'), marker, F.lit('$2"')),
    )
    quoted_number_pattern = F.concat(F.lit('"'), marker, F.lit('([^"]+)"'))

    def extract_and_unquote(pattern: Column) -> Column:
        return F.transform(
            bind_once(quoted_json, extract_fragments),
            lambda fragment: F.regexp_replace(fragment, pattern, "$1"),
        )

    return F.when(
        text.rlike(_LONG_NUMBER_PREFILTER),
        bind_once(quoted_number_pattern, extract_and_unquote),
    ).otherwise(extract_fragments(text))


def _parse_complete_value(text: Column, open_char: str, close_char: str) -> Column:
    """Return the trimmed text if it is exactly one valid JSON value with the given delimiters, otherwise null.

    `from_json` partially parses truncated input and ignores trailing content. To detect both, wrap the text in an
    array with its hash as a sentinel, which is parsed as the second element only if the text is one valid value.
    """

    def validate(value: Column) -> Column:
        sentinel = F.xxhash64(value).cast("string")
        elements = F.from_json(
            F.concat(F.lit("["), value, F.lit(","), sentinel, F.lit("]")),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        )
        return F.when(
            value.startswith(open_char) & (F.get(elements, 1) == sentinel), value
        )

    is_trimmed = text.startswith(open_char) & text.endswith(close_char)
    return bind_once(F.when(is_trimmed, text).otherwise(strip(text)), validate)
