"""Materialize intermediate results so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedweir.errors import StorageError
from feedweir.session import shuffle_partitions, temporary_settings

# Shuffle files are not reused once the result is materialized, so Spark can delete them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_BUCKETS = 100_000


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session, whose tasks all share one disk, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="feedweir-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory and return the result."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`truncate_lineage`, but as Parquet for compression, column pruning and size stats."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_bucketed_scratch_table(
    rows: DataFrame, prefix: str, join_key: str
) -> DataFrame:
    """Like :func:`write_scratch_table`, but bucketed so joins on ``join_key`` do not shuffle it.

    Spark keeps bucketing metadata only in the catalog, so the table is briefly registered there.
    """
    spark = rows.sparkSession
    table_name = f"feedweir_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(min(shuffle_partitions(spark), _MAX_BUCKETS), join_key)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, prefix))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
