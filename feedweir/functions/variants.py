"""Inspect JSON values stored as variants and convert them to typed columns.

Variants preserve distinctions that ``from_json`` loses: a missing key is SQL null, an explicit null
is a variant null, and ``7`` differs from ``"7"``. All ``as_*`` functions return null for invalid
input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    when,
)

from feedweir.functions.dates import parse_iso_date

# Strings accepted as booleans (case-insensitive).
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

# JSON values treated as empty, as serialized by Spark.
EMPTY_VALUES = ("null", '""', "0", "0.0", "-0.0", "false", "[]", "{}")

_ANY_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"\A{_ANY_NUMBER}\z"
_PLAIN_INTEGERS = r"\A\[(?:[0-9]{1,18}+[,\]])++\z"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'

# Variants store zero, and numbers of up to 38 digits without an exponent, exactly. Other numbers
# become doubles.
_EXACT_NUMBER = r"-?(?:[0-9.]{1,38}+(?![0-9.eE])|0(?:\.0++)?[eE][+-]?[0-9]++)"
_UP_TO_NEXT_INEXACT = (
    rf'\G((?:{_STRING}|[^"0-9-]++|{_EXACT_NUMBER})*+)({_ANY_NUMBER})(?=\s*+[,\]}}])'
)
# Prefix for inexact numbers escaped as strings. It is random to avoid collisions with input data.
_NUMBER_SENTINEL = "number-5f0c9a7e41d2b863:"

# Spark's JSON parser rejects this nesting depth, and strings, keys and numbers over these lengths.
_MAX_DEPTH = 1000
_MAX_STRING = 20_000_000
_MAX_KEY = 50_000
_MAX_DIGITS = 1000


def json_type(value: Column) -> Column:
    """Return the JSON type name, or SQL null if the value is missing.

    The name is ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``.
    """
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(value.isNotNull(), "number")
    )


def is_string(value: Column) -> Column:
    """Return whether the value is a JSON string."""
    return schema_of_variant(value) == "STRING"


def display_text(value: Column) -> Column:
    """Return strings and nulls unchanged, and other values as compact JSON with sorted keys."""
    return value.try_cast("string")


def json_unless_empty(value: Column) -> Column:
    """Serialize the value to JSON, or return null if it is missing, null, false, zero or empty."""
    text = to_json(value)
    return when(~text.isin(*EMPTY_VALUES), text)


def text_unless_empty(value: Column) -> Column:
    """Like :func:`json_unless_empty`, but return strings without JSON encoding."""
    raw_text = nullif(display_text(value), lit(""))
    return when(is_string(value), raw_text).otherwise(json_unless_empty(value))


def quote_numbers(json_text: Column) -> Column:
    """Quote every number in JSON text so that parsing preserves all its digits."""
    return regexp_replace(json_text, _UP_TO_NEXT_NUMBER, '$1"$2"')


def escape_inexact_numbers(json_text: Column) -> Column:
    """Replace the rare JSON numbers that parsing would round with sentinel-prefixed strings."""
    return regexp_replace(json_text, _UP_TO_NEXT_INEXACT, f'$1"{_NUMBER_SENTINEL}$2"')


def unescape_inexact_numbers(text: Column) -> Column:
    """Restore the original numbers escaped by :func:`escape_inexact_numbers` in serialized text."""
    return regexp_replace(text, f'"?{_NUMBER_SENTINEL}({_ANY_NUMBER})"?', "$1")


def exceeds_parser_limits(json_text: Column) -> Column:
    """Return whether the text looks like a JSON object but exceeds Spark's size or depth limits."""
    without_strings = regexp_replace(json_text, f'{_STRING[:-1]}"?', "")
    brackets = regexp_extract_all(without_strings, lit(r"[\[\]{}]"), 0)

    def update_depth(depth: Column, bracket: Column) -> Column:
        return depth + when(depth >= _MAX_DEPTH, 0).when(
            bracket.isin(*"[{"), 1
        ).otherwise(-1)

    exceeds_limit = (
        (length(json_text) > _MAX_STRING)
        | (aggregate(brackets, lit(0), update_depth) >= _MAX_DEPTH)
        | without_strings.rlike(rf"(?<![0-9])[0-9]{{{_MAX_DIGITS + 1}}}")
        | json_text.rlike(rf'"[^"]{{{_MAX_KEY + 1},}}+"\s*+:')
    )
    return json_text.rlike(r"\A\s*+\{") & json_text.rlike(r"\}\s*+\z") & exceeds_limit


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number literal as a double, returning null for any other text."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def as_text(value: Column) -> Column:
    """Return JSON strings unchanged, and null for any other type."""
    return when(is_string(value), value.try_cast("string"))


def as_date(value: Column) -> Column:
    """Convert valid date strings in strict ``yyyy-MM-dd`` format to dates."""
    return parse_iso_date(value.try_cast("string"))


def _boolean_to_long(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean").cast("long")
    )


def as_double(value: Column) -> Column:
    """Convert numbers, numeric strings and booleans (as 1 and 0) to doubles. Null if not finite."""
    text = value.try_cast("string")
    number = when(text.rlike(_NUMBER), text.try_cast("double")).otherwise(
        _boolean_to_long(value)
    )
    return when(F.abs(number) < float("inf"), number)


def as_long(value: Column) -> Column:
    """Convert to a long without losing precision.

    Accepts the same values as :func:`as_double`, provided they are integral and fit in 64 bits.
    """
    text = value.try_cast("string")
    long_value = text.try_cast("long")
    # A number with at most 19 significant digits fits this decimal exactly unless it is below 1.
    decimal_value = text.try_cast("decimal(38, 19)")
    int_part = decimal_value.try_cast("long")
    significant_digits = btrim(regexp_replace(text, "[eE].*|[-.]", ""), lit("0"))
    from_decimal = when(significant_digits == "", lit(0).cast("long")).when(
        (length(significant_digits) <= 19) & (int_part != 0) & (decimal_value % 1 == 0),
        int_part,
    )
    return (
        when(long_value.cast("string") == text, long_value)
        .when(text.rlike(_NUMBER), from_decimal)
        .otherwise(_boolean_to_long(value))
    )


def as_boolean(value: Column) -> Column:
    """Convert JSON booleans, the numbers 1 and 0, and recognized true/false strings to booleans."""
    text = lower(value.try_cast("string"))
    number = when(~is_string(value), value.try_cast("double"))
    return (
        when(text.isin(*TRUE_STRINGS), True)
        .when(text.isin(*FALSE_STRINGS), False)
        .when(number.isin(0, 1), number == 1)
    )


def as_long_array(value: Column) -> Column:
    """Convert an array with :func:`as_long`, preserving order. Null if any element is invalid."""
    elements = transform(value.try_cast("array<variant>"), as_long)
    # Higher-order functions are interpreted, so cast directly in the common case of plain integers.
    is_int_array = value.try_cast("string").rlike(_PLAIN_INTEGERS)
    return when(is_int_array, value.try_cast("array<bigint>")).when(
        forall(elements, isnotnull), elements
    )
