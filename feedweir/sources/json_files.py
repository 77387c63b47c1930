"""Readers that load raw JSON records as text and track their arrival order.

Every reader returns ``raw_json``, an ``arrival`` sort key, and the directory's partition
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    struct,
    to_json,
)

from feedweir.functions.text import natural_sort_key
from feedweir.functions.variants import escape_inexact_numbers, unescape_inexact_numbers
from feedweir.operators.parsing import with_parsed_json


def _build_arrival_key(file_path: Column, offset: Column, position: Column) -> Column:
    fields = {
        "file": natural_sort_key(file_path),
        "offset": offset,
        "position": position,
    }
    return struct(*(column.alias(name) for name, column in fields.items()))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one record per non-blank line, with ``arrival`` ordered by file name and line.

    Large files are split across tasks. Malformed lines are kept for validation to reject.
    """
    lines = spark.read.text(path).filter(col("value").rlike(r"\S"))
    metadata = col("_metadata")
    arrival = _build_arrival_key(
        metadata["file_path"],
        metadata["file_block_start"],
        monotonically_increasing_id(),
    )
    return lines.withColumn("arrival", arrival).withColumnRenamed("value", "raw_json")


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON array of records per file. Any other file content fails the job.

    Arrays are not splittable, so each file is read by one task; spread large inputs across files.
    """
    documents = spark.read.text(path, wholetext=True)
    documents = documents.withColumn("_file", col("_metadata.file_path"))
    text = escape_inexact_numbers(col("value"))
    parsed = with_parsed_json(documents, "_records", text, "array<variant>")
    parse_error = raise_error(concat(lit("not a JSON array: "), "_file"))
    elements = posexplode(coalesce("_records", parse_error)).alias(
        "_position", "_record"
    )
    arrival = _build_arrival_key(
        col("_file"), lit(0).cast("long"), col("_position").cast("long")
    )
    return (
        parsed.select("*", elements)
        .withColumns(
            {
                "raw_json": unescape_inexact_numbers(to_json("_record")),
                "arrival": arrival,
            }
        )
        .drop("value", "_file", "_records", "_position", "_record")
    )
