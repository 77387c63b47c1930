"""Validate raw JSON records against a schema in a single pass, without shuffles or Python UDFs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    try_parse_json,
    when,
)

from feedweir.functions import variants
from feedweir.operators.parsing import (
    evaluate_once,
    variant_object_schema,
    with_parsed_json,
)

ERRORS = "errors"
WHOLE_RECORD = "$"

NOT_OBJECT = "not_object"
TOO_LARGE = "too_large"
MISSING = "missing"
BAD_VALUE = "bad_value"
NOT_ALLOWED = "not_allowed"

_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "string": variants.as_text,
    "double": variants.as_double,
    "bigint": variants.as_long,
    "boolean": variants.as_boolean,
    "date": variants.as_date,
    "array<bigint>": variants.as_long_array,
}


@dataclass(frozen=True)
class Field:
    """The type and validation rules for one field of a record.

    Attributes:
        name: the output column name.
        sql_type: ``string``, ``double``, ``bigint``, ``boolean``, ``date`` or ``array<bigint>``.
        json_key: the case-sensitive JSON key to read. Defaults to ``name``.
        required: if true, an absent key or a null is reported as ``missing``.
        accepts_null: if false, an explicit null is a ``bad_value``; an absent key is still allowed.
        default: the value for an absent key. An explicit null stays null.
        rule: maps the converted value to its final form, or to null if it is ``not_allowed``.
    """

    name: str
    sql_type: str
    json_key: str | None = None
    required: bool = False
    accepts_null: bool = True
    default: object = None
    rule: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if self.sql_type not in _CONVERTERS:
            raise ValueError(
                f"{self.name}: {self.sql_type} is not one of {list(_CONVERTERS)}"
            )

    @property
    def key(self) -> str:
        """The JSON key that the field is read from."""
        return self.json_key or self.name


class RecordSchema:
    """The schema for one record type. Undeclared JSON keys are ignored."""

    def __init__(self, *fields: Field) -> None:
        self.fields = fields
        self.columns = [field.name for field in fields]
        self.keys = [field.key for field in fields]
        self.ddl = ", ".join(f"{field.name} {field.sql_type}" for field in fields)

    def validate(self, records: DataFrame, json_col: str = "raw_json") -> DataFrame:
        """Parse the JSON in ``json_col`` and add a typed column per field, plus ``errors``.

        ``errors`` lists a ``(field_name, error_code)`` for each invalid field, and is empty for a
        valid record. No rows are dropped; see :func:`filter_valid_rows` and :func:`explode_errors`.
        """
        records = records.withColumn("_text", col(json_col))
        parsed = with_parsed_json(
            records, "_record", col("_text"), variant_object_schema(self.keys)
        )
        converted = parsed.withColumns(self._sent).withColumns(self._converted)
        validated = evaluate_once(converted, self._outputs)
        return validated.drop("_text", "_record", *self._sent, *self._converted)

    @cached_property
    def _sent(self) -> dict[str, Column]:
        return {
            f"_sent_{field.name}": _get_lossless_value(field) for field in self.fields
        }

    @cached_property
    def _converted(self) -> dict[str, Column]:
        return {
            f"_as_{field.name}": _CONVERTERS[field.sql_type](col(f"_sent_{field.name}"))
            for field in self.fields
        }

    @cached_property
    def _outputs(self) -> dict[str, Column]:
        values, codes = zip(*map(_validate_field, self.fields), strict=True)
        field_errors = array(*map(error_entry, self.keys, codes))
        parse_error_code = get_parse_error_code(col("_text"))
        errors = (
            when(isnull("_record"), array(error_entry(WHOLE_RECORD, parse_error_code)))
            .when(coalesce(*codes).isNull(), array())
            .otherwise(
                F.filter(field_errors, lambda entry: entry["error_code"].isNotNull())
            )
        )
        return {**dict(zip(self.columns, values, strict=True)), ERRORS: errors}


def get_parse_error_code(text: Column) -> Column:
    """Return the error code for text that failed to parse as a JSON object."""
    return when(variants.exceeds_parser_limits(text), TOO_LARGE).otherwise(NOT_OBJECT)


def error_entry(field_name: str, code: Column) -> Column:
    """Build a ``(field_name, error_code)`` struct for the ``errors`` array."""
    return struct(lit(field_name).alias("field_name"), code.alias("error_code"))


def _get_lossless_value(field: Field) -> Column:
    """Return the field's value, reparsed as text in the rare case an integer became a double."""
    value = col("_record")[field.key]
    if "bigint" not in field.sql_type:
        return value
    quoted_json = try_parse_json(variants.quote_numbers(col("_text")))
    exact_value = quoted_json.try_cast(variant_object_schema([field.key]))[field.key]
    return when(value.try_cast("string").contains("."), exact_value).otherwise(value)


def _validate_field(field: Field) -> tuple[Column, Column]:
    raw_value = col("_record")[field.key]
    converted = col(f"_as_{field.name}")
    value = field.rule(converted) if field.rule else converted
    absent_code = MISSING if field.required else None
    null_code = absent_code if field.accepts_null else absent_code or BAD_VALUE
    code = (
        when(value.isNotNull(), None)
        .when(converted.isNotNull(), NOT_ALLOWED)
        .when(raw_value.isNull(), absent_code)
        .when(is_variant_null(raw_value), null_code)
        .otherwise(BAD_VALUE)
    )
    if field.default is not None:
        value = when(
            raw_value.isNull() & isnotnull("_record"), field.default
        ).otherwise(value)
    return value, code


def is_valid() -> Column:
    """Return a predicate that is true for validated rows with no errors."""
    return size(ERRORS) == 0


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, without the ``errors`` column."""
    return validated.filter(is_valid()).drop(ERRORS)


def explode_errors(validated: DataFrame, *columns: str) -> DataFrame:
    """Return one row per error, with ``field_name``, ``error_code`` and the given ``columns``."""
    return validated.select(*columns, inline(ERRORS))


def clear_valid_raw_text(validated: DataFrame, json_col: str = "raw_json") -> DataFrame:
    """Set the raw text of valid records to null, which halves the amount of data to cache."""
    return validated.withColumn(json_col, when(~is_valid(), col(json_col)))
