"""Reports on the daily silver snapshots, which retain the history gold and the marts overwrite.

Movie IDs are unique per snapshot, so a movie has at most one row per day and plain windows suffice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    desc,
    exp,
    isnull,
    lag,
    lead,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    row_number,
    struct,
    unix_date,
    when,
)

from feedweir.operators.ranking import top_per_key
from feedweir.plans.movies.schema import METRICS, POPULARITY_TIERS, RATING_BUCKETS
from feedweir.sources.tables import read_table

MIN_TREND_SNAPSHOTS = 3


def _build_movie_history_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy(unix_date("run_date"))


def movie_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's SCD Type 2 tier and bucket history. Current rows have null ``valid_to``."""
    movie_window = _build_movie_history_window()
    bands = col("bands")
    banded = read_table(spark, data_dir, "movie_snapshots").withColumn(
        "bands",
        struct(
            POPULARITY_TIERS("popularity").alias("popularity_tier"),
            RATING_BUCKETS("vote_average").alias("rating_bucket"),
        ),
    )
    remaining_count = (
        count("*").over(Window.partitionBy("id")) - row_number().over(movie_window) + 1
    )
    period_starts = banded.withColumns(
        {
            "moved": ~bands.eqNullSafe(lag(bands).over(movie_window)),
            "remaining": remaining_count,
        }
    ).filter("moved")
    return period_starts.select(
        "id",
        col("run_date").alias("valid_from"),
        lead("run_date").over(movie_window).alias("valid_to"),
        "bands.*",
        (col("remaining") - lead("remaining", default=0).over(movie_window)).alias(
            "snapshots"
        ),
    )


def movie_snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and dropped movies between consecutive snapshots."""
    movie_window = _build_movie_history_window()
    metrics = struct(*METRICS)
    cohorts = (
        read_table(spark, data_dir, "movie_snapshots")
        .select(
            "run_date",
            lag("run_date").over(movie_window).alias("seen_on"),
            (metrics != lag(metrics).over(movie_window)).alias("changed"),
        )
        .groupBy("run_date", "seen_on")
        .agg(count("*").alias("members"), count_if("changed").alias("changed"))
    )
    run_stats = cohorts.groupBy("run_date").agg(
        F.sum("members").alias("movies"),
        F.sum(when(isnull("seen_on"), col("members")).otherwise(0)).alias("first_seen"),
        F.max(struct("seen_on", "members", "changed")).alias("latest_cohort"),
    )
    # An unpartitioned window is safe here because only one row per run date remains.
    run_window = Window.orderBy("run_date")
    cohort = col("latest_cohort")
    in_previous_run = cohort["seen_on"] == lag("run_date").over(run_window)
    retained_count = when(in_previous_run, cohort["members"]).otherwise(0)
    return run_stats.select(
        "run_date",
        "movies",
        "first_seen",
        retained_count.alias("stayed"),
        (col("movies") - col("first_seen") - retained_count).alias("returned"),
        (lag("movies", default=0).over(run_window) - retained_count).alias("dropped"),
        when(in_previous_run, cohort["changed"]).otherwise(0).alias("metrics_changed"),
    )


def movie_trending(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Rank each day's top movies by day-over-day popularity gain, with their prior 7-day mean."""
    movie_window = _build_movie_history_window()
    has_previous_day = lag("run_date").over(movie_window) == date_sub("run_date", 1)
    gain = when(
        has_previous_day, col("popularity") - lag("popularity").over(movie_window)
    )
    week_mean = avg("popularity").over(movie_window.rangeBetween(-7, -1))
    rising_movies = (
        read_table(spark, data_dir, "movie_snapshots")
        .withColumns({"gain": gain, "week_mean": week_mean})
        .filter(col("gain") > 0)
    )
    top_movies = top_per_key(rising_movies, ["run_date"], [desc("gain"), "id"], top_n)
    return top_movies.select(
        "run_date", "place", "id", "title", "popularity", "gain", "week_mean"
    )


def movie_popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's daily growth and its popularity on the day after the latest snapshot.

    The trend is a least-squares linear regression of log popularity on the run date.
    """
    snapshots = read_table(spark, data_dir, "movie_snapshots")
    forecast_date = lit(snapshots.agg(date_add(F.max("run_date"), 1)).first()[0]).cast(
        "date"
    )
    # Measure days relative to the forecast date so that the intercept gives the forecast.
    regression_args = (ln("popularity"), date_diff("run_date", forecast_date))
    trends = (
        snapshots.filter(col("popularity") > 0)
        .groupBy("id")
        .agg(
            count("*").alias("snapshots"),
            exp(regr_slope(*regression_args)).alias("daily_growth"),
            forecast_date.alias("forecast_date"),
            exp(regr_intercept(*regression_args)).alias("forecast_popularity"),
        )
    )
    return trends.filter(col("snapshots") >= MIN_TREND_SNAPSHOTS)
