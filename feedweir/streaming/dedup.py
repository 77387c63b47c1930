"""Deduplicate a stream, regardless of how late or how often duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    unix_micros,
)
from pyspark.sql.types import TimestampType

_NUM_DEDUP_BUCKETS = 256


def row_digest(df: DataFrame) -> Column:
    """Return a 32-byte SHA-256 hash of all columns, for null-safe row comparison."""
    lossless_cols = (
        (
            unix_micros(field.name)
            if isinstance(field.dataType, TimestampType)
            else field.name
        )
        for field in df.schema
    )
    return unhex(sha2(to_json(struct(*lossless_cols)), 256))


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on the full row and select ``columns``. State holds row hashes, not full rows.

    Spark shuffles all duplicates of a row to the same state partition. Deduplicating within buckets
    of input partitions first keeps a burst of redeliveries from skewing that partition.
    """
    bucket = (spark_partition_id() % _NUM_DEDUP_BUCKETS).alias("_lane")
    hashed_df = stream_df.select(
        *columns, row_digest(stream_df).alias("_digest"), bucket
    )
    return (
        hashed_df.dropDuplicates(["_digest", "_lane"])
        .dropDuplicates(["_digest"])
        .select(*columns)
    )
