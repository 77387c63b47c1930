"""MERGE and DELETE as DataFrame transformations that return the updated table.

Matched source values overwrite the target, even when null. Null keys never match. Duplicate source
keys fail the job, since the join would duplicate target rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from feedweir.operators.skew import Lookup, join_lookups

ACTION = "merge_action"


def assert_unique_key(
    value: Column, is_duplicate: Column, keys: Sequence[str]
) -> Column:
    """Return ``value``, failing the job with the offending key if ``is_duplicate`` is true."""
    message = concat(lit("several source rows for the key "), to_json(struct(*keys)))
    return when(is_duplicate, raise_error(message)).otherwise(value)


def _require_unique_keys(
    source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    grouped = source.dropna(subset=list(keys)).groupBy(*keys)
    unique_row = assert_unique_key(first(struct(*columns)), count("*") > 1, keys)
    return grouped.agg(unique_row.alias("_source"))


def overwrite_from(
    df: DataFrame, struct_name: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` with the fields of ``struct_name`` where that struct is not null."""
    source = col(struct_name)
    return df.withColumns(
        {
            name: when(source.isNotNull(), source[name]).otherwise(col(name))
            for name in columns
        }
    )


def source_column(column: str) -> Column:
    """Reference a source column in an :func:`upsert` update condition."""
    return col("_source")[column]


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | Mapping[str, Column],
) -> DataFrame:
    """Overwrite the ``update`` columns in matched rows, insert new rows, and keep all others.

    ``update`` may map each column to an update condition. ``target`` must be unique on ``keys``,
    and source rows with a null key are dropped. Adds a ``merge_action`` column set to ``update``,
    ``insert`` or ``keep``.
    """
    columns = [name for name in target.columns if name not in keys]
    unique_source = _require_unique_keys(source, keys, columns)
    joined = target.withColumn("_stored", lit(True)).join(
        unique_source, list(keys), "full"
    )
    is_new = isnull("_stored")
    in_source = isnotnull("_source")
    conditions = update if isinstance(update, Mapping) else dict.fromkeys(update, True)
    use_source = {
        name: is_new | (in_source & conditions.get(name, False)) for name in columns
    }
    merged = {
        name: when(use_source[name], source_column(name)).otherwise(col(name))
        for name in columns
    }
    action = when(is_new, "insert").when(in_source, "update").otherwise("keep")
    return joined.withColumns(merged).select(*target.columns, action.alias(ACTION))


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Overwrite the ``update`` columns in all matching target rows, without inserting new rows.

    ``spread_by`` lists the salting columns, which should distinguish target rows within a hot key.
    """
    unique_source = _require_unique_keys(source, keys, update).select(
        *keys, "_source.*"
    )
    joined = join_lookups(target, spread_by, _source=Lookup(unique_source, keys))
    return overwrite_from(joined, "_source", update).drop("_source")


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows for which ``condition`` is true. As in SQL, rows where it is null are kept."""
    return df.filter(~coalesce(condition, lit(False)))
