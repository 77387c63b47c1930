"""Test that ML models outperform their baselines on held-out rows and handle sparse data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from feedweir.plans.listings.pricing import listing_price_model, predict_prices
from feedweir.plans.listings.schema import ADDRESS, OPT_OUT, PHONE, read_homes
from feedweir.plans.listings.sync import annotation_sync
from feedweir.plans.listings.targeting import agent_segments, optout_risk_model
from feedweir.plans.movies.ratings import movie_rating_model
from feedweir.plans.movies.sql import MOVIE_FACT_MART
from feedweir.storage.models import ModelDirectory
from tests.support import (
    assert_same_rows,
    parse_utc,
    records,
    run_sql,
    stored_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.01")


def is_settled(home):
    has_price = (home["list_price"] or 0) > 0
    return (
        has_price
        and home["ingestion_ts"] is not None
        and home["ingestion_ts"] < parse_utc("30 00:00")
    )


def test_price_model_beats_median_baseline_and_matches_after_reload(
    spark, sample, tmp_path
):
    homes = stored_rows(sample, "sold_homes")
    predictions_df = listing_price_model(spark, sample, model_path=str(tmp_path))
    predictions_pdf = predictions_df.toPandas()
    assert sorted(predictions_pdf.home_id) == sorted(
        h["home_id"] for h in homes if not is_settled(h)
    )
    assert (
        np.isfinite(predictions_pdf.predicted_price)
        & (predictions_pdf.predicted_price > 0)
    ).all()

    priced_pdf = predictions_pdf[predictions_pdf.list_price > 0]
    median_price = np.median([home["list_price"] for home in homes if is_settled(home)])
    log_error = np.abs(
        np.log(priced_pdf.predicted_price / priced_pdf.list_price)
    ).mean()
    assert (
        log_error <= 0.7 * np.abs(np.log(median_price / priced_pdf.list_price)).mean()
    )

    model_dir = ModelDirectory(spark, str(tmp_path))
    assert model_dir.scores()["model_log_error"] == pytest.approx(log_error)
    holdout_df = read_homes(spark, sample).join(predictions_df, "home_id", "semi")
    rescored_df = predict_prices(model_dir.load_model(), holdout_df)
    assert_same_rows(
        records(rescored_df.select(predictions_df.columns)), records(predictions_df)
    )


def test_holdout_prices_do_not_leak_into_model(spark, test_data, tables):
    homes = stored_rows(test_data / "sf0.001", "sold_homes")
    repriced_homes = [
        home if is_settled(home) else {**home, "list_price": 0.0} for home in homes
    ]
    original_predictions, repriced_predictions = (
        records(listing_price_model(spark, tables(sold_homes=rows)).drop("list_price"))
        for rows in (homes, repriced_homes)
    )
    assert_same_rows(repriced_predictions, original_predictions)


def test_rating_model_beats_mean_baseline(spark, sample, tmp_path):
    movies = run_sql(MOVIE_FACT_MART, sample).to_pylist()
    pre_cutoff_movies = [
        movie
        for movie in movies
        if (movie["release_date"] or date.max) < date(2018, 1, 1)
    ]
    train_ratings = [
        m["vote_average"]
        for m in pre_cutoff_movies
        if m["vote_count"] and m["vote_average"] is not None
    ]
    predictions_pdf = movie_rating_model(
        spark, sample, model_path=str(tmp_path)
    ).toPandas()
    assert len(predictions_pdf) == len(movies) - len(train_ratings)
    assert predictions_pdf.predicted_rating.between(0, 10).all()
    assert (
        (predictions_pdf.predicted_bucket == "well_rated")
        == (predictions_pdf.predicted_rating >= 7)
    ).all()

    rated_pdf = predictions_pdf[predictions_pdf.rated]
    model_rmse = np.sqrt(
        ((rated_pdf.predicted_rating - rated_pdf.vote_average) ** 2).mean()
    )
    baseline_rmse = np.sqrt(
        ((np.mean(train_ratings) - rated_pdf.vote_average) ** 2).mean()
    )
    assert model_rmse <= 0.85 * baseline_rmse
    scores = ModelDirectory(spark, str(tmp_path)).scores()
    assert scores == pytest.approx(
        {"model_rmse": model_rmse, "baseline_rmse": baseline_rmse}
    )


def test_optout_risk_model_meets_auc_threshold(spark, sample, tmp_path):
    annotation_sync(
        spark, sample
    )  # Scoring must work in a session that has run other jobs.
    predictions_pdf = optout_risk_model(
        spark, sample, model_path=str(tmp_path)
    ).toPandas()
    contact_keys = {
        (home[PHONE], home[ADDRESS]) for home in stored_rows(sample, "sold_homes")
    }
    assert sorted(
        zip(predictions_pdf[PHONE], predictions_pdf[ADDRESS], strict=True)
    ) == sorted(filter(all, contact_keys))
    assert predictions_pdf.risk.between(0, 1).all()
    assert (
        (predictions_pdf.data_split == "unlabelled") == predictions_pdf.opted_out.isna()
    ).all()

    test_pdf = predictions_pdf[predictions_pdf.data_split == "test"]
    opted_out = test_pdf.opted_out.astype(bool)
    pairwise_diffs = np.subtract.outer(
        test_pdf.risk[opted_out].values, test_pdf.risk[~opted_out].values
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc >= 0.62
    assert ModelDirectory(spark, str(tmp_path)).scores()["test_auc"] == pytest.approx(
        auc, abs=0.01
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_at_least_half_of_the_variance(
    spark, test_data, tmp_path, scale
):
    centres_path = str(tmp_path / "centres")
    segments_pdf = agent_segments(
        spark, str(test_data / scale), centres_path=centres_path
    ).toPandas()
    features = segments_pdf.assign(priced_rows=np.log(segments_pdf.priced_rows)).iloc[
        :, 1:4
    ]
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        (features - features.groupby(segments_pdf.segment).transform("mean")) ** 2
    ).values.sum()
    assert within_cluster_sse <= 0.5 * (features**2).values.sum()
    segment_sizes = sorted(segments_pdf.segment.value_counts().items())
    assert (
        collect_sorted_tuples(spark.read.parquet(centres_path), "segment", "agents")
        == segment_sizes
    )
    assert [segment for segment, _ in segment_sizes] == [0, 1, 2, 3, 4]


def test_models_handle_empty_training_set(spark, tables):
    data_dir = tables(
        sold_homes=[{"home_id": 1, PHONE: "1", ADDRESS: "a"}], movie_source=[{"id": 1}]
    )
    assert collect_sorted_tuples(listing_price_model(spark, data_dir)) == [
        (1, None, None)
    ]
    assert collect_sorted_tuples(movie_rating_model(spark, data_dir)) == [
        (1, False, None, None, None)
    ]
    assert collect_sorted_tuples(optout_risk_model(spark, data_dir)) == [
        ("1", "a", "unlabelled", None, 0.5)
    ]
    assert collect_sorted_tuples(agent_segments(spark, data_dir)) == []


def test_models_train_on_single_row_with_missing_features(spark, tables):
    settled_fields = {"ingestion_ts": parse_utc("01 06:00"), "list_price": 100.0}
    rated_fields = {"release_date": "2001-01-01", "vote_average": 8.0, "vote_count": 1}
    data_dir = tables(
        sold_homes=[
            {"home_id": 1, PHONE: "1", ADDRESS: "a", **settled_fields},
            {
                "home_id": 2,
                PHONE: "2",
                ADDRESS: "b",
                "list_price": 100.0,
                "city": "unseen",
            },
        ],
        note_history=[
            {
                "note_id": 1,
                PHONE: "1",
                ADDRESS: "a",
                OPT_OUT: "x",
                "ts_job": parse_utc("02 06:00"),
            }
        ],
        movie_source=[
            {"id": 1, **rated_fields},
            {"id": 2, "popularity": -5.0, "genre_ids": [None, 9]},
        ],
    )
    assert collect_sorted_tuples(listing_price_model(spark, data_dir)) == [
        (2, 100.0, pytest.approx(100))
    ]
    assert collect_sorted_tuples(movie_rating_model(spark, data_dir)) == [
        (2, False, None, 8.0, "well_rated")
    ]
    assert all(
        0 <= risk <= 1
        for (risk,) in collect_sorted_tuples(optout_risk_model(spark, data_dir), "risk")
    )
    assert (
        len(set(collect_sorted_tuples(agent_segments(spark, data_dir), "segment"))) == 1
    )
