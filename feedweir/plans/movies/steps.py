"""Individual movie pipeline steps, run on full tables to inspect each transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedweir.functions.dates import date_to_timestamp_ntz
from feedweir.operators import checks
from feedweir.operators.ordered import scan_keys
from feedweir.plans.movies import bronze, marts, silver
from feedweir.plans.movies.catalogue import is_discoverable
from feedweir.plans.movies.gold import SILVER_VIEW, with_release_day
from feedweir.plans.movies.quality import MOVIE_CHECKS
from feedweir.plans.movies.schema import METRICS
from feedweir.sources.responses import unnest_records
from feedweir.sources.tables import register_external_table, read_table, get_table_path
from feedweir.storage.scratch import truncate_lineage


def page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every parseable response into records, regardless of the retry policy."""
    pages = bronze.parse_pages(read_table(spark, data_dir, "movie_pages"))
    return unnest_records(pages, "response_id")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each run's successful pages, numbering records from 1 and keeping duplicates."""
    pages = bronze.get_page_outcomes(
        read_table(spark, data_dir, "movie_pages"), with_records=True
    )
    successful_pages = truncate_lineage(pages.filter(col("outcome") == bronze.SUPPLIED))
    record_count = col("record_count")
    running_totals = scan_keys(
        successful_pages,
        ["run_date"],
        ["page_no"],
        running_sum={"so_far": record_count},
    )
    pages_with_offsets = running_totals.withColumn(
        "offset", col("so_far") - record_count
    )
    records = unnest_records(pages_with_offsets, "run_date", "offset")
    record_no = (col("offset") + col("item_no") + 1).alias("record_no")
    return records.select("run_date", record_no, "raw_json")


def discover_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter adult titles and videos out of the source table."""
    return read_table(spark, data_dir, "movie_source").filter(is_discoverable())


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records with null title and popularity values replaced by defaults."""
    return silver.with_defaults(silver.movie_validate(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by run and movie, keeping the first valid record even without a release date."""
    valid_df = silver.movie_validate(spark, data_dir).withColumnRenamed(
        "record_id", "arrival"
    )
    return silver.deduplicate_movies(valid_df)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records that have a release date."""
    return silver.filter_dated_movies(silver.movie_validate(spark, data_dir))


def external_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver snapshot files through a temporary view, without copying them."""
    return register_external_table(
        spark, SILVER_VIEW, get_table_path(data_dir, "movie_snapshots")
    )


def epoch_nanos_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert snapshot release dates from epoch nanoseconds to dates, as the gold layer does."""
    snapshots = read_table(spark, data_dir, "movie_snapshots")
    return with_release_day(snapshots).select("id", "run_date", "release_date")


def stage_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging model, which retains rows with a null id."""
    return marts.stage(read_table(spark, data_dir, "movie_source"))


def safe_parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release dates parsed in staging, with null for malformed values."""
    return stage_movies(spark, data_dir).select("id", "release_date")


def coerce_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert release dates to midnight timestamps, for consumers that have no date type."""
    released_at = date_to_timestamp_ntz(col("release_date")).alias("released_at")
    return stage_movies(spark, data_dir).select("id", released_at)


def year_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged movie's release month as a year-month label."""
    return stage_movies(spark, data_dir).select("id", "yr_mo")


def numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged movie's metrics cast to their target types."""
    return stage_movies(spark, data_dir).select("id", *METRICS)


def popularity_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's popularity and popularity tier."""
    return marts.movie_facts(spark, data_dir).select(
        "id", "popularity", "popularity_tier"
    )


def rating_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's vote average and rating bucket."""
    return marts.movie_facts(spark, data_dir).select(
        "id", "vote_average", "rating_bucket"
    )


def years_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release date and its years/months label."""
    enriched = marts.enrich(stage_movies(spark, data_dir))
    return enriched.select("id", "release_date", "yr_mos_release")


def _get_failing_values(
    spark: SparkSession, data_dir: str, check_name: str
) -> DataFrame:
    models = marts.register_views(read_table(spark, data_dir, "movie_source"))
    models["facts"] = marts.fact_rows(models["enriched"])
    models["language"] = marts.language_rows(models["enriched"])
    selected_checks = [
        check for check in MOVIE_CHECKS if check.check_name == check_name
    ]
    return checks.find_failing_values(models, selected_checks).drop(
        "check_name", "severity"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that fail a not-null check in any model."""
    return _get_failing_values(spark, data_dir, checks.NOT_NULL)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids in each model."""
    return _get_failing_values(spark, data_dir, checks.UNIQUE)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the languages, tiers and buckets that fail an accepted-values check in any model."""
    return _get_failing_values(spark, data_dir, checks.ACCEPTED_VALUES)
