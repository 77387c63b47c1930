"""Models for call targeting: opt-out risk scoring and agent segmentation."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    ln,
    when,
)

from feedweir.functions.dates import timestamp_literal
from feedweir.functions.text import has_text
from feedweir.plans.listings.outreach import get_latest_per_listing
from feedweir.plans.listings.pricing import (
    get_hash_bucket_count,
    build_categorical_features,
)
from feedweir.plans.listings.schema import (
    CO_PHONE,
    LISTING_KEY,
    PHONE,
    is_priced,
    read_homes,
    read_notes,
)
from feedweir.plans.listings.sync import is_opted_out
from feedweir.storage.models import ModelDirectory
from feedweir.storage.scratch import truncate_lineage, new_scratch_path
from feedweir.storage.snapshots import write_snapshot

AGENT_FEATURES = ("log_rows", "mean_log_price", "colisted_share")

_RISK_CATEGORIES = ("in_area", "in_city", "by_office")
_DEFAULT_RISK = 0.5
_RISK_REG_PARAM = 0.1
# The price feature is the log ratio to this baseline, so a missing price can be imputed as 0.
_TYPICAL_PRICE = 400_000
_MAX_LOG_PRICE_RATIO = 2.0


def _with_risk_features(listings_df: DataFrame) -> DataFrame:
    categorical_features = {
        name: build_categorical_features()[name] for name in _RISK_CATEGORIES
    }
    log_ratio = when(is_priced(), ln(col("list_price") / _TYPICAL_PRICE)).otherwise(0.0)
    clipped_ratio = greatest(
        least(log_ratio, lit(_MAX_LOG_PRICE_RATIO)), lit(-_MAX_LOG_PRICE_RATIO)
    )
    return listings_df.withColumns(
        {**categorical_features, "price_level": clipped_ratio}
    )


def train_risk_model(labelled_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression of ``opted_out`` on office, location and price; None if no rows."""
    train_df = _with_risk_features(labelled_df).withColumn(
        "label", col("opted_out").cast("double")
    )
    counts_df = train_df.agg(count("*"), *map(approx_count_distinct, _RISK_CATEGORIES))
    row_count, *cardinalities = counts_df.first()
    if not row_count:
        return None
    hasher = FeatureHasher(
        inputCols=[*_RISK_CATEGORIES, "price_level"],
        outputCol="features",
        numFeatures=get_hash_bucket_count(sum(cardinalities)),
    )
    classifier = LogisticRegression(
        regParam=_RISK_REG_PARAM, maxIter=20, tol=1e-4, family="binomial"
    )
    return Pipeline(stages=[hasher, classifier]).fit(train_df)


def predict_risk(model: PipelineModel | None, listings_df: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability that a call ends in an opt-out."""
    if model is None:
        return listings_df.withColumn("risk", lit(_DEFAULT_RISK))
    scored_df = model.transform(_with_risk_features(listings_df))
    return scored_df.select(
        *listings_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def optout_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 1, 22, tzinfo=UTC),
    model_path: str | None = None,
) -> DataFrame:
    """Score every listing's opt-out risk, and save the model with its test ROC AUC.

    Listings first annotated before ``train_before`` form the training set, and those first
    annotated at or after it form the test set.
    """
    split = when(F.min("ts_job") < timestamp_literal(train_before), "train").otherwise(
        "test"
    )
    notes_by_listing = read_notes(spark, data_dir).groupBy(*LISTING_KEY)
    labels_df = notes_by_listing.agg(
        split.alias("data_split"), F.max(is_opted_out()).alias("opted_out")
    )
    feature_columns = ("list_office_name", "postal_code", "city", "list_price")
    listings_df = truncate_lineage(
        get_latest_per_listing(read_homes(spark, data_dir), *feature_columns)
        .join(labels_df, list(LISTING_KEY), "left")
        .fillna({"data_split": "unlabelled"})
    )
    model_dir = ModelDirectory(
        spark, model_path or new_scratch_path(spark, "risk-model")
    )
    model_dir.save_model(
        train_risk_model(listings_df.filter(col("data_split") == "train"))
    )
    # A freshly fitted classifier references its session, which Spark 4.1 cannot serialize for a
    # task once that session has observed a write. The reloaded model has no such reference.
    scored_df = predict_risk(model_dir.load_model(), listings_df)

    test_df = scored_df.filter(col("data_split") == "test")
    eval_df = test_df.select("risk", col("opted_out").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(eval_df)
    model_dir.report({"test_auc": auc})
    return scored_df.select(*LISTING_KEY, "data_split", "opted_out", "risk")


def build_agent_profiles(homes_df: DataFrame) -> DataFrame:
    """Compute each agent's priced row count, mean log price and share of co-listed rows."""
    homes_by_agent = homes_df.filter(is_priced() & has_text(PHONE)).groupBy(PHONE)
    return homes_by_agent.agg(
        count("*").alias("priced_rows"),
        avg(ln("list_price")).alias("mean_log_price"),
        (count_if(has_text(CO_PHONE)) / count("*")).alias("colisted_share"),
        ln(count("*")).alias("log_rows"),
    )


def with_segments(profiles_df: DataFrame, num_segments: int) -> DataFrame:
    """Add a zero-based ``segment``, assigned by k-means on the standardised features."""
    # Floating-point sums depend on summation order; round so scaling does not amplify that noise.
    feature_array = array(*(F.round(feature, 9) for feature in AGENT_FEATURES))
    features_df = truncate_lineage(profiles_df.withColumn("point", feature_array))
    if not features_df.agg(F.min("point") < F.max("point")).first()[0]:
        return features_df.select(*profiles_df.columns, lit(0).alias("segment"))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=0, maxIter=20, tol=0.02, predictionCol="segment"),
    ]
    vectors_df = features_df.withColumn("point", array_to_vector("point"))
    model = Pipeline(stages=stages).fit(vectors_df)
    return model.transform(vectors_df).select(*profiles_df.columns, "segment")


def agent_segments(
    spark: SparkSession,
    data_dir: str,
    num_segments: int = 5,
    centres_path: str | None = None,
) -> DataFrame:
    """Assign every agent to an outreach segment, and save each segment's centroid and size."""
    agents_df = with_segments(
        build_agent_profiles(read_homes(spark, data_dir)), num_segments
    )
    centroids_df = agents_df.groupBy("segment").agg(
        count("*").alias("agents"),
        *(avg(feature).alias(feature) for feature in AGENT_FEATURES),
    )
    write_snapshot(
        centroids_df, centres_path or new_scratch_path(spark, "segment-centres")
    )
    return agents_df.drop("log_rows")
