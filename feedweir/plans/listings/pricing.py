"""Predict list prices from location and office to impute or sanity-check new listings' prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    exp,
    lit,
    ln,
    lower,
    percentile_approx,
    trim,
)

from feedweir.functions.dates import timestamp_literal, start_of_previous_day
from feedweir.functions.text import blank_to_null, postal_area
from feedweir.plans.listings.schema import is_priced, read_homes
from feedweir.sources.tables import DEFAULT_RUN_TIME
from feedweir.storage.models import ModelDirectory
from feedweir.storage.scratch import truncate_lineage, new_scratch_path

_RIDGE_REG_PARAM = 0.01
_MAX_ITERATIONS = 20
_BUCKETS_PER_CATEGORY = 32
_MAX_BUCKETS = 2**22


def build_categorical_features() -> dict[str, Column]:
    """Build trimmed, lowercase categorical features. Blanks become null, which the model ignores."""
    features = {
        "in_area": postal_area(trim("postal_code")),
        "in_city": col("city"),
        "in_county": col("county_or_parish"),
        "by_office": col("list_office_name"),
    }
    return {name: blank_to_null(lower(trim(value))) for name, value in features.items()}


def get_hash_bucket_count(category_count: int) -> int:
    """Return a bucket count that keeps hash collisions rare, capped to limit model size.

    Feature hashing avoids a vocabulary, which would have to be collected and grows with the data.
    """
    return min(
        _MAX_BUCKETS, 1 << (_BUCKETS_PER_CATEGORY * max(category_count, 1)).bit_length()
    )


def train_price_model(priced_homes: DataFrame) -> PipelineModel:
    """Fit a ridge regression of log price on location and office.

    Trains on the median of each feature combination, weighted by row count. This is robust to
    outliers such as prices entered with extra zeros, and the solver iterates over the combinations
    rather than individual listings.
    """
    feature_names = list(build_categorical_features())
    group_medians = truncate_lineage(
        priced_homes.withColumns(build_categorical_features())
        .groupBy(*feature_names)
        .agg(
            percentile_approx(ln("list_price"), 0.5).alias("label"),
            count("*").alias("weight"),
        )
    )
    category_count = sum(
        group_medians.agg(*map(approx_count_distinct, feature_names)).first()
    )
    stages = [
        FeatureHasher(
            inputCols=feature_names,
            outputCol="features",
            numFeatures=get_hash_bucket_count(category_count),
        ),
        LinearRegression(
            weightCol="weight",
            regParam=_RIDGE_REG_PARAM,
            solver="l-bfgs",
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(group_medians)


def predict_prices(model: PipelineModel | None, homes: DataFrame) -> DataFrame:
    """Add ``predicted_price``, which is null only when ``model`` is None."""
    if model is None:
        return homes.withColumn("predicted_price", lit(None).cast("double"))
    scored = model.transform(homes.withColumns(build_categorical_features()))
    return scored.select(*homes.columns, exp("prediction").alias("predicted_price"))


def listing_price_model(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    model_path: str | None = None,
) -> DataFrame:
    """Train on priced rows from before yesterday, save the model and metrics, and score the rest."""
    homes = read_homes(spark, data_dir)
    is_before_cutoff = col("ingestion_ts") < timestamp_literal(
        start_of_previous_day(run_time)
    )
    is_training_row = is_priced() & is_before_cutoff.eqNullSafe(True)
    training_data = homes.filter(is_training_row)
    median_price = training_data.agg(percentile_approx("list_price", 0.5)).first()[0]
    model = None if median_price is None else train_price_model(training_data)
    predictions = predict_prices(model, homes.filter(~is_training_row))

    estimates_by_metric = {
        "model_log_error": col("predicted_price"),
        "baseline_log_error": lit(median_price),
    }
    error_metrics = (
        avg(F.abs(ln(estimate / col("list_price")))).alias(name)
        for name, estimate in estimates_by_metric.items()
    )
    model_dir = ModelDirectory(
        spark, model_path or new_scratch_path(spark, "price-model")
    )
    model_dir.save_model(model)
    model_dir.report(
        predictions.filter(is_priced()).agg(*error_metrics).first().asDict()
    )
    return predictions.select("home_id", "list_price", "predicted_price")
