"""Read and write CSV worksheets: a single file, or a directory of files that each have a header.

These files are edited by hand, and Spark's CSV reader tolerates malformed input: an unclosed quote
silently consumes the following rows. This module parses them strictly, following RFC 4180.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    count,
    expr,
    format_string,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from feedweir.errors import SchemaError, StorageError
from feedweir.functions.text import natural_sort_key
from feedweir.operators.ordered import scan_keys
from feedweir.operators.parsing import evaluate_once
from feedweir.storage import files
from feedweir.storage.scratch import truncate_lineage, write_scratch_table
from feedweir.storage.snapshots import observe_row_count

SHEET_ROW = "sheet_row"
# Each file must be small enough to open in a spreadsheet and to fit in one task's memory.
MAX_ROWS_PER_FILE = 50_000

# Follow spreadsheet conventions: double the quotes, keep backslashes literal, preserve whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# On a local or mounted disk, Hadoop writes a checksum next to each file, so reads fail after a
# manual edit. The raw file system skips checksums. Other file systems ignore these options.
_RAW_FILESYSTEM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+)?+'
# Any unparseable remainder is consumed by one final match with an empty capture group.
_ROW_PATTERN = rf"\G(?:\A\uFEFF)?+(?!\z)(?:({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+(?:\r\n?+|\n|\z))|[\s\S]++)"
_NEXT_CELL_PATTERN = rf"\G,({_CELL_PATTERN})"


def write_worksheet(df: DataFrame, path: str, *, header: bool = True) -> int:
    """Overwrite the worksheet directory ``path`` and return the row count. Nulls are written blank.

    New files are written to a staging directory and then moved into place. The previous files are
    backed up in numbered directories under ``<path>.replaced``.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if not files.contains_only_matching(spark, path, "*.csv"):
        raise StorageError(
            f"cannot replace {path}, which is not a folder of *.csv files"
        )
    staging_path, (observed_df, observation) = (
        f"{path}.draft-{uuid.uuid4().hex[:8]}",
        observe_row_count(df),
    )
    writer = observed_df.write.options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, **_RAW_FILESYSTEM_OPTIONS
    )
    writer.csv(staging_path, header=header, quoteAll=True, **_CSV_OPTIONS)
    try:
        if files.exists(spark, path):
            backup_version = (
                max(
                    map(int, files.list_visible_names(spark, f"{path}.replaced")),
                    default=0,
                )
                + 1
            )
            files.move(spark, path, f"{path}.replaced/{backup_version:010d}")
        files.move(spark, staging_path, path)
    finally:
        restore_worksheet(spark, path)
    return observation.get["rows"]


def restore_worksheet(spark: SparkSession, path: str) -> None:
    """Restore the latest backup if an interrupted write left no worksheet at ``path``."""
    if not files.exists(spark, path):
        for latest_backup in files.list_visible_names(spark, f"{path}.replaced")[-1:]:
            files.move(spark, f"{path}.replaced/{latest_backup}", path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read all cells as strings, with column names from the header. Blank cells are ``''``."""
    header, df = _scan_worksheet(spark, path)
    return df.select(
        *(_unquote_cell(index).alias(name) for index, name in enumerate(header))
    )


def read_worksheet(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``columns`` and ``sheet_row`` from a worksheet.

    Fails fast if the header lacks one of ``columns``, or if any file has an unclosed quote or a row
    with the wrong number of cells. Header matching is case-insensitive, and ``aliases`` maps
    alternative names to canonical ones. If there is no ``sheet_row`` column, rows are numbered from
    2 in file and line order. The files are read once, eagerly, so they can be replaced afterwards.
    """
    header, df = _scan_worksheet(spark, path)
    canonical_names = {name.lower(): column for name, column in (aliases or {}).items()}
    column_indexes = {
        canonical_names.get(name.lower(), name.lower()): index
        for index, name in enumerate(header)
    }
    if missing := [column for column in columns if column not in column_indexes]:
        raise SchemaError(f"the worksheet at {path} has no column {', '.join(missing)}")
    selected_cols = [
        _unquote_cell(column_indexes[column]).alias(column) for column in columns
    ]
    if SHEET_ROW in column_indexes:
        return df.select(
            _unquote_cell(column_indexes[SHEET_ROW]).try_cast("long").alias(SHEET_ROW),
            *selected_cols,
        )
    return _with_row_numbers(df).select(SHEET_ROW, *selected_cols)


def _with_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``sheet_row``. Rows are already ordered within a file, so only the files are sorted."""
    file_stats_df = df.groupBy("_file").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    running_totals_df = scan_keys(
        file_stats_df.withColumns(
            {"_sheet": lit(0), "_file_order": natural_sort_key("_file")}
        ),
        ["_sheet"],
        ["_file_order", "_file"],
        # There is only one row per file, so the sheet does not need hot-key splitting.
        hot_keys={("_sheet",): None},
        running_sum={"_end": col("_rows")},
    )
    offsets_df = running_totals_df.select(
        "_file", (col("_end") + 1 - col("_last_id")).alias("_shift")
    )
    # Materialize the offsets so Spark knows their size and broadcasts them, avoiding a shuffle.
    joined_df = df.join(write_scratch_table(offsets_df, "sheet-files"), "_file")
    return joined_df.withColumn(SHEET_ROW, col("_id") + col("_shift"))


def _unquote_cell(index: int) -> Column:
    cell_expr = f"_cells[{index}]"
    unquoted_expr = (
        f"""replace(substr({cell_expr}, 2, length({cell_expr}) - 2), '""', '"')"""
    )
    return expr(f"""if(startswith({cell_expr}, '"'), {unquoted_expr}, {cell_expr})""")


def _scan_worksheet(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Parse and validate all files, and return the header and the ``_cells`` of each data row.

    Validation runs in the same pass that checkpoints the cells. Each ``_file`` is read by a single
    task, so ``_id`` values are consecutive within a file.
    """
    raw_df = spark.read.text(path, wholetext=True).withColumn(
        "_file", col("_metadata.file_path")
    )
    lines = regexp_extract_all("value", lit(_ROW_PATTERN))
    # Treat non-UTF-8 files as malformed, since decoding them would corrupt accented characters.
    utf8_lines = when(is_valid_utf8("value"), lines).otherwise(array(lit("")))
    rows_df = raw_df.select("_file", posexplode(utf8_lines).alias("_line", "_row"))
    cells = regexp_extract_all(concat(lit(","), "_row"), lit(_NEXT_CELL_PATTERN))
    rows_df = evaluate_once(
        rows_df.filter(~col("_row").isin("\n", "\r", "\r\n")), {"_cells": cells}
    )

    row_location = format_string("row %d of %s", col("_line") + 1, "_file")
    header_names = when(
        col("_line") == 0, transform("_cells", lambda cell: btrim(cell, lit('"')))
    )
    row_width = struct(size("_cells").alias("cells"), "_file", "_line")
    error_location = when(col("_row") == "", row_location)
    checks = struct(
        F.min(error_location),
        F.min(header_names),
        F.max(header_names),
        F.min(row_width),
        F.max(row_width),
    )
    observed_df, observation = observe_row_count(rows_df, checks=checks)
    data_df = observed_df.filter(col("_line") > 0).withColumn(
        "_id", monotonically_increasing_id()
    )
    checkpointed_df = truncate_lineage(data_df.select("_file", "_id", "_cells"))

    malformed_location, header, other_header, *width_bounds = observation.get["checks"]
    if malformed_location:
        raise SchemaError(
            f"{malformed_location} has an open or stray quote, or is not UTF-8"
        )
    if header is None or header != other_header:
        raise SchemaError(
            f"the files of the worksheet at {path} must start with the same header"
        )
    for cell_count, file, line in width_bounds:
        if cell_count != len(header):
            raise SchemaError(
                f"row {line + 1} of {file} has {cell_count} cells, not {len(header)}"
            )
    return header, checkpointed_df
