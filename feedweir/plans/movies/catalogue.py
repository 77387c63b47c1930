"""Summaries and rankings of the current catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode_outer,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    year,
)

from feedweir.functions.dates import floor_div
from feedweir.operators.quantiles import Histogram
from feedweir.operators.ranking import top_per_key
from feedweir.plans.movies.marts import movie_facts

PAGE_SIZE = 20


def is_discoverable() -> Column:
    """Check that a movie is not flagged as adult or video. Null flags count as false."""
    return ~col("adult").eqNullSafe(True) & ~col("video").eqNullSafe(True)


def is_rated() -> Column:
    """Check that a movie has a rating and votes; the feed rates unvoted movies 0. Never null."""
    return isnotnull("vote_average") & (coalesce("vote_count", lit(0)) > 0)


def movie_discover_top(
    spark: SparkSession, data_dir: str, num_pages: int = 3
) -> DataFrame:
    """Return the first ``num_pages`` pages by popularity, excluding adult and video titles."""
    sort_order = [desc_nulls_last("popularity"), "id"]
    top_movies = (
        movie_facts(spark, data_dir)
        .filter(is_discoverable())
        .groupBy("id")
        .agg(F.max("popularity").alias("popularity"))
        .orderBy(*sort_order)
        .limit(num_pages * PAGE_SIZE)
    )
    # The unpartitioned window only numbers the rows left after the limit.
    position = col("position")
    return top_movies.withColumn(
        "position", row_number().over(Window.orderBy(*sort_order)) - 1
    ).select(
        "id",
        (floor_div(position, PAGE_SIZE) + 1).cast("int").alias("page_no"),
        (position % PAGE_SIZE).alias("item_no"),
        "popularity",
    )


def movie_top_per_language(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top movies per original language, ranking each once by its peak popularity."""
    sort_key = struct(-col("popularity"), isnull("title"), "title")
    movies = (
        movie_facts(spark, data_dir)
        .filter(isnotnull("popularity"))
        .groupBy("original_language", "id")
        .agg(
            F.min(sort_key)["title"].alias("title"),
            F.max("popularity").alias("popularity"),
        )
    )
    top_movies = top_per_key(
        movies, ["original_language"], [desc("popularity"), "id"], top_n
    )
    return top_movies.select("original_language", "place", "id", "title", "popularity")


def movie_language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize movie counts, popularity and vote-weighted rating per original language."""
    votes = when(is_rated(), col("vote_count"))
    by_language = movie_facts(spark, data_dir).groupBy("original_language")
    return by_language.agg(
        count("*").alias("fact_rows"),
        count_distinct("id").alias("movies"),
        count_if(col("popularity_tier") == "high").alias("high_tier"),
        count_if(col("rating_bucket") == "well_rated").alias("well_rated"),
        avg("popularity").alias("mean_popularity"),
        coalesce(F.sum(votes), lit(0)).alias("votes"),
        (F.sum(votes * col("vote_average")) / F.sum(votes)).alias("weighted_rating"),
    )


def movie_genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize movies by genre and release decade. Movies with no genre are grouped under null."""
    group_keys = ["genre_id", "decade"]
    movie_genres = movie_facts(spark, data_dir).select(
        explode_outer(array_distinct(array_compact("genre_ids"))).alias("genre_id"),
        (floor_div(year("release_date"), 10) * 10).cast("int").alias("decade"),
        "id",
        "popularity",
        (col("rating_bucket") == "well_rated").alias("well_rated"),
    )
    totals = movie_genres.groupBy(struct(*group_keys).alias("key")).agg(
        count("*").alias("fact_rows"),
        count_distinct("id").alias("movies"),
        (count_if("well_rated") / count("*")).alias("well_rated_share"),
    )
    counts = movie_genres.groupBy(
        struct(*group_keys).alias("key"), "popularity"
    ).count()
    histogram = Histogram(counts, ["key"], "popularity", "count")
    medians = histogram.groups().agg(histogram.median().alias("median_popularity"))
    return totals.join(medians, "key").select("key.*", "*").drop("key")


def movie_release_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard totals over release year, language, tier and rating bucket.

    ``rolled_up`` is a bitmask with bits 8, 4, 2 and 1 set for the dimensions a row aggregates over.
    """
    dimensions = [
        "release_year",
        "original_language",
        "popularity_tier",
        "rating_bucket",
    ]
    totals = [F.sum(name).alias(name) for name in ("fact_rows", "votes")]
    per_movie = (
        movie_facts(spark, data_dir)
        .withColumn("release_year", year("release_date"))
        .groupBy("id", *dimensions)
        .agg(count("*").alias("fact_rows"), F.sum("vote_count").alias("votes"))
    )
    # Nearly all movies fall in one cell, so their counts are additive. Only the rest need an ID for
    # the distinct count; keeping every ID would shuffle the whole catalogue sixteen times.
    in_multiple_cells = count("*").over(Window.partitionBy("id")) > 1
    cells = (
        per_movie.withColumn("shared_id", when(in_multiple_cells, col("id")))
        .groupBy(*dimensions, "shared_id")
        .agg(*totals, count_if(isnull("shared_id")).alias("own_movies"))
    )
    cube = cells.cube(*dimensions).agg(
        *totals,
        grouping_id().cast("int").alias("rolled_up"),
        (F.sum("own_movies") + count_distinct("shared_id")).alias("movies"),
    )
    return cube.fillna({"votes": 0}).select(
        "rolled_up", *dimensions, "fact_rows", "movies", "votes"
    )
