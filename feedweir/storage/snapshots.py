"""File-based snapshots for recomputable output, overwritten on each rerun.

State that cannot be recomputed belongs in a :class:`~feedweir.storage.table.Table`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.errors import StorageError
from feedweir.storage import files


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so no Python worker is needed."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(1).select(null_cols).limit(0)


def observe_row_count(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count and ``metrics`` during the next action."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *metric_cols), observation


def check_safe_to_overwrite(rows: DataFrame, path: str, pattern: str) -> None:
    """Raise if ``path`` contains anything other than previous output files matching ``pattern``.

    Spark clears the target directory before reading, so ``rows`` must not be read from it either.
    """
    if not files.contains_only_matching(rows.sparkSession, path, pattern):
        raise StorageError(
            f"cannot replace {path}, which is not a folder of {pattern} files"
        )
    target_uri = files.to_uri(rows.sparkSession, path).rstrip("/") + "/"
    if any(input_file.startswith(target_uri) for input_file in rows.inputFiles()):
        raise StorageError(f"cannot replace {path} with rows that are read from it")


def read_snapshot(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a snapshot in ``schema`` column order. The result is empty if ``path`` is missing."""
    struct_type = to_struct_type(schema)
    if not files.exists(spark, path):
        return create_empty_df(spark, struct_type)
    return (
        spark.read.schema(struct_type)
        .format(file_format)
        .load(path)
        .select(struct_type.names)
    )


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet snapshot at ``path`` and return a DataFrame that reads it back."""
    check_safe_to_overwrite(rows, path, "part-*.parquet")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    *,
    emptied: Iterable[object] = (),
    file_format: str = "parquet",
) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite.

    ``emptied`` lists the partition values that this load covers but has no rows for. Those
    partitions are truncated to remove stale rows from earlier loads.
    """
    spark = rows.sparkSession
    writer = rows.write.format(file_format).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(column).save(path)
    for value in emptied:
        partition_path = f"{path}/{column}={value}"
        if files.exists(spark, partition_path):
            rows.drop(column).limit(0).write.format(file_format).mode("overwrite").save(
                partition_path
            )
