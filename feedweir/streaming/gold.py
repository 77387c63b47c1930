"""Incrementally update the gold table from silver rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.plans.movies.gold import collapse_snapshots
from feedweir.storage.scratch import new_scratch_path
from feedweir.streaming.runner import stream_in_batches, upsert_stream


def maintain_gold(
    snapshots: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Upsert each batch into gold. A late, older row updates title and date but never metrics."""
    return upsert_stream(collapse_snapshots(snapshots), root, ["id"], every)


def stream_gold_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Stream the daily snapshots in micro-batches into a new, empty gold table."""
    snapshots = stream_in_batches(spark, data_dir, "movie_snapshots", batches)
    return maintain_gold(snapshots, new_scratch_path(spark, "gold"))
