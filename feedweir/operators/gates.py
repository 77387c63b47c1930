"""Row count reconciliation and data quality gates for validated batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, format_string, lit, raise_error, when

from feedweir.operators.validation import is_valid

TOTAL = "total_records"
VALID = "valid_records"
INVALID = "invalid_records"


def assert_counts_match(total: Column) -> Column:
    """Return ``total``, failing the job if the valid and invalid counts do not sum to it."""
    message = format_string(
        "%d records came in, but %d are valid and %d invalid", total, VALID, INVALID
    )
    return when(total == col(VALID) + col(INVALID), total).otherwise(
        raise_error(message)
    )


def reconcile_counts(
    input_df: DataFrame,
    validated_df: DataFrame,
    keys: Sequence[str] = (),
    **predicates: Column,
) -> DataFrame:
    """Count each batch before and after validation, and fail if records were lost or duplicated.

    Each entry in ``predicates`` adds a count of the validated rows that satisfy it.
    """
    predicates = {VALID: is_valid(), INVALID: ~is_valid(), **predicates}
    after = validated_df.select(
        *keys, *(predicate.alias(name) for name, predicate in predicates.items())
    )
    before = input_df.select(*keys, lit(True).alias(TOTAL))
    combined = before.unionByName(after, allowMissingColumns=True)
    counts = combined.groupBy(*keys).agg(
        *(count_if(name).alias(name) for name in (TOTAL, *predicates))
    )
    return counts.withColumn(TOTAL, assert_counts_match(col(TOTAL)))


def within_tolerance(max_invalid_percent: int) -> Column:
    """Check that a batch is non-empty and its invalid rate is at most ``max_invalid_percent``."""
    return (col(TOTAL) > 0) & (col(INVALID) * 100 <= col(TOTAL) * max_invalid_percent)


def has_valid_records() -> Column:
    """Check that a batch has at least one valid record, regardless of its invalid rate."""
    return col(VALID) > 0
