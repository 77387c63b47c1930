"""Silver layer: validate and deduplicate each run, apply the quality gate and fill defaults.

These functions process any number of runs at once. Inputs have ``run_date``, ``raw_json`` and an
``arrival`` column that gives the ingestion order within a run.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, isnotnull, min_by, when

from feedweir.operators.gates import INVALID, TOTAL, VALID, within_tolerance
from feedweir.operators.ranking import first_per_key
from feedweir.operators.validation import (
    explode_errors,
    is_valid,
    filter_valid_rows,
    clear_valid_raw_text,
)
from feedweir.plans.movies.bronze import read_bronze, write_bronze
from feedweir.plans.movies.schema import MOVIE, MovieLake
from feedweir.session import run_concurrently
from feedweir.sources.tables import read_for_parsing
from feedweir.storage.scratch import cached, new_scratch_path
from feedweir.storage.snapshots import read_snapshot, replace_partitions, write_snapshot

log = logging.getLogger(__name__)

# A higher percentage of invalid records indicates a broken feed, so the run is rejected.
MAX_INVALID_PERCENT = 5
# Default values for fields that are null or missing in the feed.
DEFAULTS = {"title": "Unknown Title", "popularity": 0.0}

SILVER_SCHEMA = f"run_date date, {MOVIE.ddl}"


def read_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw records, using ``record_id`` as the arrival order."""
    records = read_for_parsing(spark, data_dir, "movie_bronze")
    return records.withColumn("arrival", col("record_id"))


def compute_run_stats(validated: DataFrame) -> DataFrame:
    """Compute each run's quality gate result and record counts by cleaning outcome."""
    per_movie = validated.groupBy(
        "run_date", when(is_valid(), col("id")).alias("id")
    ).agg(
        count("*").alias("copies"),
        min_by("release_date", "arrival").alias("release_date"),
    )
    return _aggregate_run_stats(per_movie, isnotnull("id"))


def _aggregate_run_stats(deduplicated: DataFrame, is_valid_row: Column) -> DataFrame:
    """Aggregate stats per run from each duplicate group's ``copies`` and first record's release date."""
    copies = col("copies")
    has_date = isnotnull("release_date")
    per_run = deduplicated.groupBy("run_date").agg(
        F.sum(copies).alias(TOTAL),
        F.sum(when(is_valid_row, copies).otherwise(0)).alias(VALID),
        F.sum(when(~is_valid_row, copies).otherwise(0)).alias(INVALID),
        F.sum(when(is_valid_row, copies - 1).otherwise(0)).alias("repeats_dropped"),
        count_if(is_valid_row & ~has_date).alias("undated_dropped"),
        count_if(is_valid_row & has_date).alias("cleaned"),
    )
    return per_run.select(
        "run_date",
        TOTAL,
        VALID,
        INVALID,
        (col(INVALID) / col(TOTAL)).alias("invalid_ratio"),
        within_tolerance(MAX_INVALID_PERCENT).alias("passed"),
        "repeats_dropped",
        "undated_dropped",
        "cleaned",
    )


def deduplicate_movies(valid_records: DataFrame) -> DataFrame:
    """Keep the first record by arrival order for each run and movie."""
    records = valid_records.select("run_date", *MOVIE.columns, "arrival")
    return first_per_key(records, ["run_date", "id"], ["arrival"]).drop("arrival")


def with_defaults(movies: DataFrame) -> DataFrame:
    """Fill null title and popularity values with defaults. Empty titles are left unchanged."""
    return movies.fillna(DEFAULTS)


def filter_dated_movies(movies: DataFrame) -> DataFrame:
    """Drop movies with a null release date."""
    return movies.dropna(subset=["release_date"])


def _deduplicate_valid_records(validated: DataFrame) -> DataFrame:
    """Keep all invalid records and the first valid record per run and movie, counting ``copies``."""
    reject_key = when(~is_valid(), col("arrival"))
    records = clear_valid_raw_text(validated).withColumn("reject", reject_key)
    keys = ["run_date", "id", "reject", "raw_json"]
    return first_per_key(records, keys, ["arrival"], copies=count("*")).drop("reject")


def build_silver(bronze: DataFrame, lake: MovieLake) -> list[Row]:
    """Quarantine all invalid records and overwrite the silver partition of each passing run.

    Deduplication precedes the release date filter, so a movie is dropped if its first record is
    undated. The counts and both outputs share one shuffle of the records. Returns per-run stats
    (see :func:`compute_run_stats`), oldest first. An empty run has no stats and writes nothing.
    """
    with cached(_deduplicate_valid_records(MOVIE.validate(bronze))) as records:
        runs = sorted(_aggregate_run_stats(records, is_valid()).collect())
        for run in runs:
            log.log(
                logging.INFO if run.passed else logging.WARNING,
                "gated %s",
                run.asDict(),
            )
        run_concurrently(
            bronze.sparkSession,
            lambda: _write_quarantine(records, runs, lake),
            lambda: _write_snapshots(
                records, [run for run in runs if run.passed], lake
            ),
        )
    return runs


def _write_quarantine(records: DataFrame, runs: list[Row], lake: MovieLake) -> None:
    errors = explode_errors(records, "run_date", "arrival", "raw_json")
    empty_partitions = [run.run_date for run in runs if not run[INVALID]]
    replace_partitions(errors, lake.quarantine, "run_date", emptied=empty_partitions)


def _write_snapshots(records: DataFrame, runs: list[Row], lake: MovieLake) -> None:
    run_records = records.filter(col("run_date").isin([run.run_date for run in runs]))
    empty_partitions = [run.run_date for run in runs if not run.cleaned]
    movies = filter_valid_rows(run_records).select("run_date", *MOVIE.columns)
    replace_partitions(
        filter_dated_movies(with_defaults(movies)),
        lake.silver,
        "run_date",
        emptied=empty_partitions,
    )


def read_silver(spark: SparkSession, lake: MovieLake) -> DataFrame:
    """Read all silver snapshots. Filtering on ``run_date`` enables partition pruning."""
    return read_snapshot(spark, lake.silver, SILVER_SCHEMA)


def read_validated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived raw records with their typed fields and validation errors."""
    return MOVIE.validate(read_landed_records(spark, data_dir))


def movie_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed movie records that pass schema validation, keeping duplicate ids."""
    valid_records = filter_valid_rows(read_validated_movies(spark, data_dir))
    return valid_records.select("record_id", "run_date", *MOVIE.columns)


def movie_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one quarantine row per validation error, including the record's raw JSON."""
    errors = explode_errors(
        read_validated_movies(spark, data_dir), "record_id", "run_date", "raw_json"
    )
    return write_snapshot(
        errors.select("record_id", "field_name", "run_date", "error_code", "raw_json"),
        new_scratch_path(spark, "movie-quarantine"),
    )


def movie_run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run is within the 5% invalid record threshold, with counts by outcome."""
    return compute_run_stats(read_validated_movies(spark, data_dir))


def movie_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived records to bronze, clean them and return the written silver table."""
    lake = MovieLake.under(new_scratch_path(spark, "movies"))
    archived = read_landed_records(spark, data_dir)
    write_bronze(archived.withColumn("arrival", array("arrival")), lake.bronze)
    build_silver(read_bronze(spark, lake.bronze), lake)
    return read_silver(spark, lake)


def movie_dedup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies dropped from silver because only a later duplicate has a release date."""
    dated_record_id = when(isnotnull("release_date"), col("record_id"))
    per_movie = (
        movie_validate(spark, data_dir)
        .groupBy("run_date", "id")
        .agg(
            count("*").alias("copies"),
            F.min("record_id").alias("first_record_id"),
            F.min(dated_record_id).alias("dated_record_id"),
            min_by("release_date", dated_record_id).alias("release_date"),
        )
    )
    return per_movie.filter(col("dated_record_id") > col("first_record_id"))
