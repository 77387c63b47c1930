"""Read tables as streams of size-limited micro-batches, and write streams to tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedweir.session import temporary_settings, get_unset_defaults
from feedweir.sources.tables import (
    SCHEMAS,
    parse_column_names,
    repartition_if_small,
    get_table_path,
)
from feedweir.storage import files
from feedweir.storage.table import DELETED_COL, KeyedTable, Table

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

_STATE = "spark.sql.streaming.stateStore"
# State has one entry per key and grows with the data, so store it in RocksDB, not on the heap.
_STATE_ON_DISK = {
    f"{_STATE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_files(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` in micro-batches sized to the cluster."""
    if files.is_file(spark, path):
        parent_dir, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{name}}}"  # The file source accepts a glob, but not a single file.
    byte_limit = max_batch_bytes or _get_max_batch_bytes(spark)
    # The default maxFileAge skips new files modified more than a week before the latest file.
    options = {"maxBytesPerTrigger": byte_limit, "maxFileAge": "36500d"}
    stream = spark.readStream.schema(schema).options(**options).parquet(path)
    return stream.selectExpr(*parse_column_names(schema))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table in place as a stream."""
    return stream_files(spark, get_table_path(data_dir, name), SCHEMAS[name])


def stream_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`stream_table`, but repartition small inputs to parallelize JSON parsing."""
    return repartition_if_small(
        stream_table(spark, data_dir, name), get_table_path(data_dir, name)
    )


def stream_in_batches(
    spark: SparkSession, data_dir: str, name: str, batches: int
) -> DataFrame:
    """Stream an input table in at least ``batches`` micro-batches, if it has that many files."""
    path = get_table_path(data_dir, name)
    bytes_per_batch = files.usage(spark, path).total_bytes // batches + 1
    return stream_files(
        spark, path, SCHEMAS[name], min(bytes_per_batch, _get_max_batch_bytes(spark))
    )


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def run_stream(
    stream: DataFrame,
    root: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None,
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and a batch label.

    A replayed batch gets the same label, and a batch is committed to the checkpoint only after
    ``write_batch`` returns. Spark fixes the number of state partitions at the session's
    ``spark.sql.shuffle.partitions`` when the query first starts.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
        )
        .option("checkpointLocation", f"{root}/position")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # A query captures the session settings at start, so they can be restored afterwards.
    with temporary_settings(spark, get_unset_defaults(spark, _STATE_ON_DISK)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _make_idempotent_writer(
    table: Table, write_batch: Callable[[DataFrame, str], object]
) -> Callable[[DataFrame, str], None]:
    def write_once(batch_df: DataFrame, batch_label: str) -> None:
        if table.is_replay(batch_label):
            # The batch is already written, but the state store only advances if it is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_label)

    return write_once


def append_stream(stream: DataFrame, root: str, every: str | None) -> DataFrame:
    """Append the stream's rows to the table under ``root``, and return its contents."""
    table = Table(stream.sparkSession, f"{root}/table").create_if_absent(stream.schema)
    run_stream(stream, root, _make_idempotent_writer(table, table.append_batch), every)
    return table.read()


def upsert_stream(
    stream: DataFrame, root: str, keys: Sequence[str], every: str | None
) -> DataFrame:
    """Upsert the stream's rows by key into the table under ``root``, and return its contents."""
    table = KeyedTable(
        stream.sparkSession, f"{root}/table", keys, stream.drop(DELETED_COL).schema
    )
    run_stream(stream, root, _make_idempotent_writer(table.table, table.apply), every)
    return table.read()
