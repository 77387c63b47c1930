"""Analytics models: staging and enriched views over silver, plus the fact and language marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit

from feedweir.functions.dates import (
    month_label,
    months_since_year_zero,
    years_and_months,
)
from feedweir.operators.skew import find_hot_keys, repartition_with_skew
from feedweir.plans.movies.gold import with_release_day
from feedweir.plans.movies.schema import POPULARITY_TIERS, RATING_BUCKETS, MovieLake
from feedweir.session import run_concurrently, temporary_settings, get_unset_defaults
from feedweir.sources.tables import register_view, read_table
from feedweir.storage.scratch import new_scratch_path
from feedweir.storage.snapshots import read_snapshot, replace_partitions, write_snapshot

# SQL view name for each model.
VIEWS = {
    "source": "movies_source",
    "staging": "movies_staging",
    "enriched": "movies_enriched",
    "facts": "movies_facts",
    "language": "movies_language",
}

UNDATED = "undated"

_IDENTITY_COLUMNS = ("id", "title", "original_title", "original_language")
_SCORE_COLUMNS = (
    "popularity",
    "popularity_tier",
    "vote_average",
    "rating_bucket",
    "vote_count",
)
_DETAIL_COLUMNS = ("adult", "video", "poster_path", "backdrop_path")


def stage(source: DataFrame) -> DataFrame:
    """Cast silver columns to staging types and add the release month. Malformed dates become null."""
    return with_release_day(source).select(
        *_IDENTITY_COLUMNS,
        "overview",
        "release_date",
        month_label("release_date").alias("yr_mo"),
        col("popularity").cast("double"),
        col("vote_average").cast("double"),
        col("vote_count").cast("long"),
        *_DETAIL_COLUMNS,
        "genre_ids",
    )


def enrich(staged: DataFrame) -> DataFrame:
    """Drop rows with a null id and add the popularity tier, rating bucket and release label.

    The label is the release year and its completed months, so June 2024 is ``2024/5``.
    """
    return staged.filter(isnotnull("id")).withColumns(
        {
            "popularity_tier": POPULARITY_TIERS("popularity"),
            "rating_bucket": RATING_BUCKETS("vote_average"),
            "yr_mos_release": years_and_months(months_since_year_zero("release_date")),
        }
    )


def fact_rows(enriched: DataFrame) -> DataFrame:
    """Select the fact mart columns, returning one row per enriched row."""
    return enriched.select(
        *_IDENTITY_COLUMNS,
        "release_date",
        *_SCORE_COLUMNS,
        *_DETAIL_COLUMNS,
        "genre_ids",
    )


def language_rows(enriched: DataFrame, *extra: str) -> DataFrame:
    """Select distinct movie rows with their release month for the language mart."""
    return enriched.select(
        *_IDENTITY_COLUMNS, "yr_mos_release", *_SCORE_COLUMNS, *_DETAIL_COLUMNS, *extra
    ).distinct()


def register_views(silver: DataFrame) -> dict[str, DataFrame]:
    """Register the source, staging and enriched models as views without materializing them."""
    source = register_view(silver, VIEWS["source"])
    staging = register_view(stage(source), VIEWS["staging"])
    enriched = register_view(enrich(staging), VIEWS["enriched"])
    return {"source": source, "staging": staging, "enriched": enriched}


def build_marts(silver: DataFrame, lake: MovieLake) -> None:
    """Run a full refresh of the fact and language marts."""
    enriched = register_views(silver)["enriched"]
    run_concurrently(
        silver.sparkSession,
        lambda: write_snapshot(fact_rows(enriched), lake.fact_mart),
        lambda: write_snapshot(language_rows(enriched), lake.language_mart),
    )


def open_models(silver: DataFrame, lake: MovieLake) -> dict[str, DataFrame]:
    """Register all five models as views and return them by name. Marts are read from storage."""
    models = register_views(silver)
    marts = {
        "facts": (fact_rows, lake.fact_mart),
        "language": (language_rows, lake.language_mart),
    }
    for name, (build_rows, path) in marts.items():
        mart = read_snapshot(
            silver.sparkSession, path, build_rows(models["enriched"]).schema
        )
        models[name] = register_view(mart, VIEWS[name])
    return models


def refresh_months(enriched: DataFrame, path: str, load_no: int) -> None:
    """Overwrite the language mart partitions for the release months in ``enriched``.

    ``enriched`` must contain all rows for those months. Skewed months are split across tasks.
    """
    by_month = enriched.fillna({"yr_mo": UNDATED})
    (is_hot_key,) = find_hot_keys(by_month, ["yr_mo"])
    rows = language_rows(by_month, "yr_mo").withColumn("load_no", lit(load_no))
    replace_partitions(
        repartition_with_skew(rows, ["yr_mo"], is_hot_key, rows.columns), path, "yr_mo"
    )


def read_months(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a mart partitioned by month using the DDL string ``schema``."""
    # By default Spark starts one listing task per directory, and a century has 1,200 partitions.
    parallelism = str(spark.sparkContext.defaultParallelism)
    discovery_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with temporary_settings(spark, get_unset_defaults(spark, discovery_conf)):
        return read_snapshot(spark, path, schema)


def movie_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact mart rows lazily so that reports benefit from column pruning."""
    return fact_rows(enrich(stage(read_table(spark, data_dir, "movie_source"))))


def movie_enriched_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the source, staging and enriched views and return the enriched model."""
    return register_views(read_table(spark, data_dir, "movie_source"))["enriched"]


def movie_fact_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact mart and return the written snapshot."""
    rows = fact_rows(movie_enriched_model(spark, data_dir))
    return register_view(
        write_snapshot(rows, new_scratch_path(spark, "fact-mart")), VIEWS["facts"]
    )


def movie_language_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the language mart and return the written snapshot."""
    rows = language_rows(movie_enriched_model(spark, data_dir))
    return register_view(
        write_snapshot(rows, new_scratch_path(spark, "language-mart")),
        VIEWS["language"],
    )


def movie_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    loaded_before: date = date(2020, 1, 1),
    refreshed_from: date = date(2019, 1, 1),
) -> DataFrame:
    """Load older and undated movies by month, refresh recent months and return monthly counts.

    The refresh overlaps the initial load and runs twice to simulate a retry; neither creates
    duplicates. ``load_no`` identifies the load that wrote each partition.
    """
    enriched = movie_enriched_model(spark, data_dir)
    release_date = col("release_date")
    path = new_scratch_path(spark, "monthly-mart")
    refresh_months(
        enriched.filter(release_date.isNull() | (release_date < loaded_before)), path, 1
    )
    for _ in range(2):
        refresh_months(
            enriched.filter(release_date >= refreshed_from.replace(day=1)), path, 2
        )
    mart = read_months(spark, path, "yr_mo string, id bigint, load_no int")
    return mart.groupBy("yr_mo").agg(
        count("*").alias("mart_rows"),
        count_distinct("id").alias("movies"),
        F.max("load_no").alias("load_no"),
    )
