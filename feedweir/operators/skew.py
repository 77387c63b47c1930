"""Detect hot keys and mitigate join skew by salting them.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
The lookups here are usually aggregated on the join key and do not qualify, so they are salted.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedweir.errors import SchemaError
from feedweir.functions.names import quote_identifiers
from feedweir.session import shuffle_partitions

HOT_KEY_ROWS = "spark.feedweir.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

HotKeys = Mapping[tuple[str, ...], Column | None]

_SAMPLED_ROWS_PER_HOT_KEY = 100
_HOT_KEYS_PER_PARTITION = 4
# Salts are hash-partitioned, so balancing a few partitions takes many more salts than partitions.
_MIN_SALTS = 128


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold at which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[Column | None]:
    """Return a hot key predicate for each set of key columns, or None if the set has no hot keys.

    Key sizes are estimated from a sample in one pass over the key columns. Only hashes of the
    largest keys are collected, a few per shuffle partition, so any other key is smaller than an
    average partition. The predicates only affect partitioning, never query results.
    """
    spark = df.sparkSession
    threshold = hot_key_rows(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    hash_exprs = [f"xxhash64({quote_identifiers(keys)})" for keys in key_sets]
    top_keys = (
        df.sample(fraction, seed=0)
        .selectExpr(f"posexplode(array({', '.join(hash_exprs)})) AS (key_set, key)")
        .groupBy("key_set", "key")
        .count()
        .filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .take(_HOT_KEYS_PER_PARTITION * shuffle_partitions(spark) * len(key_sets))
    )
    predicates = []
    for key_set_index, hash_expr in enumerate(hash_exprs):
        in_list = ", ".join(
            f"{row.key}L" for row in top_keys if row.key_set == key_set_index
        )
        predicates.append(expr(f"{hash_expr} IN ({in_list})") if in_list else None)
    return predicates


def hot_keys_of(df: DataFrame, *key_sets: Sequence[str]) -> HotKeys:
    """Map each key set to its :func:`find_hot_keys` predicate, for reuse on the same table."""
    return dict(zip(map(tuple, key_sets), find_hot_keys(df, *key_sets), strict=True))


def _salt(is_hot: Column, spread_by: Sequence[str], num_salts: int) -> Column:
    return when(
        is_hot, pmod(xxhash64(*spread_by), lit(num_salts)).cast("int")
    ).otherwise(0)


def repartition_with_skew(
    df: DataFrame, keys: Sequence[str], is_hot: Column | None, spread_by: Sequence[str]
) -> DataFrame:
    """Repartition by key (e.g. to write one file per key), salting hot keys across partitions."""
    num_partitions = shuffle_partitions(df.sparkSession)
    salt = [] if is_hot is None else [_salt(is_hot, spread_by, num_partitions)]
    return df.repartition(num_partitions, *keys, *salt)


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is unique on ``keys``.

    Null keys never match unless ``match_nulls`` is set.
    """

    rows: DataFrame
    keys: Sequence[str]
    match_nulls: bool = False


def join_lookups(
    facts: DataFrame, spread_by: Sequence[str], **lookups: Lookup
) -> DataFrame:
    """Left join each lookup, adding its non-key columns as a struct that is null when unmatched.

    Hot keys are salted by hashing the ``spread_by`` columns, which should distinguish rows within
    a key. Only the lookup rows for hot keys are replicated per salt. The salt is deterministic, so
    a retried task sends every row to the same partition.
    """
    hot_key_predicates = find_hot_keys(
        facts, *(lookup.keys for lookup in lookups.values())
    )
    for (name, lookup), is_hot in zip(lookups.items(), hot_key_predicates, strict=True):
        facts = _join_lookup(facts, name, lookup, is_hot, spread_by)
    return facts


def _join_lookup(
    facts: DataFrame,
    name: str,
    lookup: Lookup,
    is_hot: Column | None,
    spread_by: Sequence[str],
) -> DataFrame:
    keys, lookup_df = list(lookup.keys), lookup.rows
    # Equal values of different types hash differently, so they would be salted differently.
    if mismatched_keys := [
        key for key in keys if dict(facts.dtypes)[key] != dict(lookup_df.dtypes)[key]
    ]:
        raise SchemaError(
            f"the lookup {name} has another type for {', '.join(mismatched_keys)}"
        )
    lookup_values = struct(
        *(column for column in lookup_df.columns if column not in keys)
    )
    if is_hot is not None:
        num_salts = max(_MIN_SALTS, shuffle_partitions(facts.sparkSession))
        all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
        facts = facts.withColumn("_salt", _salt(is_hot, spread_by, num_salts))
        lookup_df = lookup_df.withColumn("_salt", explode(all_salts))
        keys.append("_salt")
    key_aliases = {key: f"_their_{key}" for key in keys}
    lookup_df = lookup_df.select(*keys, lookup_values.alias(name)).withColumnsRenamed(
        key_aliases
    )
    equal = equal_null if lookup.match_nulls else operator.eq
    join_condition = reduce(
        operator.and_,
        (equal(col(key), col(alias)) for key, alias in key_aliases.items()),
    )
    return facts.join(lookup_df, join_condition, "left").drop(
        "_salt", *key_aliases.values()
    )
