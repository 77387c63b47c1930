"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    transform,
    try_divide,
)

# In Spark regexes, whitespace is the space and the control characters from tab to carriage return.
WORD = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while preventing Spark from inlining it into downstream filters."""
    return df.select("*", explode(array(value)).alias(name))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    right_aliases = {key: unique_column_name(left, f"their_{key}") for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
