"""Predict ratings for recent and unrated movies with a model trained on older, rated movies."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    lower,
    sqrt,
    transform,
    trim,
    when,
    year,
)

from feedweir.plans.movies.catalogue import is_rated
from feedweir.plans.movies.marts import movie_facts
from feedweir.plans.movies.schema import RATING_BUCKETS
from feedweir.storage.models import ModelDirectory
from feedweir.storage.scratch import new_scratch_path

# Large enough for all genres and languages, small enough for the one-pass normal equation solver.
_TAG_BUCKETS = 1024
_RIDGE_REG_PARAM = 0.02


def _build_numeric_features() -> dict[str, Column]:
    log_popularity = log1p(greatest("popularity", lit(0.0)))
    return {
        "decades": coalesce((year("release_date") - 2000) / 10, lit(0.0)),
        "log_popularity": log_popularity,
        "popularity_unknown": isnull("popularity").cast("double"),
        "genres": coalesce(array_size(array_distinct("genre_ids")), lit(0)),
    }


def _with_features(movies: DataFrame) -> DataFrame:
    genres = transform(array_compact("genre_ids"), lambda genre: genre.cast("string"))
    language = concat_ws("=", lit("language"), lower(trim("original_language")))
    tags = array_append(coalesce(genres, array()), language)
    return movies.withColumns({"tags": tags, **_build_numeric_features()})


def train_rating_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ``vote_average`` on genres, language, release year and popularity."""
    stages = [
        HashingTF(
            inputCol="tags",
            outputCol="tag_flags",
            numFeatures=_TAG_BUCKETS,
            binary=True,
        ),
        VectorAssembler(
            inputCols=["tag_flags", *_build_numeric_features()], outputCol="features"
        ),
        LinearRegression(
            labelCol="vote_average", regParam=_RIDGE_REG_PARAM, solver="normal"
        ),
    ]
    return Pipeline(stages=stages).fit(_with_features(train_df))


def predict_ratings(model: PipelineModel | None, movies: DataFrame) -> DataFrame:
    """Add ``predicted_rating``, clamped to [0, 10], and its bucket. Both are null without a model."""
    scored = movies
    rating = lit(None).cast("double")
    if model is not None:
        scored = model.transform(_with_features(movies))
        rating = least(greatest("prediction", lit(0.0)), lit(10.0))
    bucket = when(rating.isNotNull(), RATING_BUCKETS(rating))
    return scored.select(
        *movies.columns,
        rating.alias("predicted_rating"),
        bucket.alias("predicted_bucket"),
    )


def movie_rating_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2018, 1, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train on older rated movies, save the model and its RMSE, and score all other movies."""
    movies = movie_facts(spark, data_dir).withColumn("rated", is_rated())
    is_training_row = col("rated") & (col("release_date") < train_before).eqNullSafe(
        True
    )
    train_df = movies.filter(is_training_row)
    mean_rating = train_df.agg(avg("vote_average")).first()[0]
    model = None if mean_rating is None else train_rating_model(train_df)
    predictions = predict_ratings(model, movies.filter(~is_training_row))

    prediction_cols = {
        "model_rmse": col("predicted_rating"),
        "baseline_rmse": lit(mean_rating),
    }
    rmse_exprs = (
        sqrt(avg((prediction - col("vote_average")) ** 2)).alias(name)
        for name, prediction in prediction_cols.items()
    )
    model_dir = ModelDirectory(
        spark, model_path or new_scratch_path(spark, "rating-model")
    )
    model_dir.save_model(model)
    model_dir.report(predictions.filter("rated").agg(*rmse_exprs).first().asDict())
    return predictions.select(
        "id", "rated", "vote_average", "predicted_rating", "predicted_bucket"
    )
