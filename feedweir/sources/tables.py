"""Input tables, each stored as a ``NAME.parquet`` file or directory in one data directory."""

from __future__ import annotations

import threading
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedweir.storage import files

# The timestamp that the built-in queries use as the current time, unless overridden.
DEFAULT_RUN_TIME = datetime(2024, 1, 31, 12, tzinfo=UTC)

_LISTING = """
    co_list_agent_direct_phone string, co_list_agent_full_name string, co_list_office_name string,
    list_agent_direct_phone string, mfr_current_price {price}, list_agent_email string,
    list_agent_full_name string, list_office_name string, list_price {price}, postal_code string,
    county_or_parish string, unparsed_address string, city string"""
_NOTES = (
    "exclude_from_calls string, already_called string, send_email string, notes string"
)

SCHEMAS = {
    # One row per request attempt to the movie feed, which is paginated by page number.
    "movie_pages": """
        response_id bigint, run_date date, page_no bigint, requested_at timestamp,
        http_status int, retry_after int, body_text string""",
    # One row per ingested raw movie record.
    "movie_bronze": "record_id bigint, run_date date, raw_json string",
    # One row per movie per daily silver snapshot; the release date is in epoch nanoseconds.
    "movie_snapshots": """
        id bigint, run_date date, title string, release_date bigint, popularity double,
        vote_average double, vote_count bigint""",
    # One row per movie ever loaded into silver.
    "movie_gold": """
        id bigint, title string, release_date date, popularity double, vote_average double,
        vote_count bigint""",
    # An external silver table with no enforced constraints.
    "movie_source": """
        id bigint, adult boolean, backdrop_path string, genre_ids array<bigint>,
        original_language string, original_title string, overview string, popularity double,
        poster_path string, release_date string, title string, video boolean,
        vote_average double, vote_count bigint""",
    # One row per request attempt to the cursor-paginated listing feed.
    "listing_pages": """
        response_id bigint, pull_id bigint, page_link string, requested_at timestamp,
        http_status int, body_text string""",
    # One row per listing version in the unfiltered change feed.
    "listing_feed": """
        record_id bigint, listing_key string, originating_system_name string,
        standard_status string, modification_ts timestamp, raw_json string""",
    # One row per listing per ingestion run.
    "sold_homes": (
        f"home_id bigint, {_LISTING.format(price='double')}, ingestion_ts timestamp, {_NOTES}"
    ),
    # One row per annotated worksheet row captured in each run.
    "note_history": f"""
        note_id bigint, list_agent_direct_phone string, unparsed_address string, {_NOTES},
        ts_job timestamp""",
    # The rows of the callers' worksheet, with every cell stored as a string.
    "call_sheet": f"sheet_row bigint, {_LISTING.format(price='string')}, {_NOTES}",
    # One row per delivery of a queued log message.
    "log_messages": "queue_id bigint, published_at timestamp, service_name string, payload binary",
}

_MIN_BYTES_PER_TASK = 256 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Jobs that share a session may register different DataFrames under the same view name.
_catalog_lock = threading.Lock()


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def parse_column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).names


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, regardless of its partition layout."""
    df = spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    return df.selectExpr(*parse_column_names(SCHEMAS[name]))


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a batch or streaming DataFrame read from ``path`` if it has too few splits.

    A table with fewer row groups than cores would leave most cores idle during JSON parsing,
    which is the most expensive step. Larger tables are not shuffled.
    """
    size_bytes, file_count = files.usage(df.sparkSession, path)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    num_splits = max(file_count, size_bytes // _ROW_GROUP_BYTES)
    return df.repartition(num_partitions) if num_partitions > 2 * num_splits else df


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition small tables to parallelize JSON parsing."""
    return repartition_if_small(
        read_table(spark, data_dir, name), get_table_path(data_dir, name)
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return the view. No data is copied."""
    with _catalog_lock:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)


def register_external_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the Parquet files at ``path`` as the view ``name``, inferring their schema."""
    return register_view(spark.read.parquet(path), name)
