"""Data quality checks for the movie models."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedweir.operators import checks
from feedweir.operators.checks import ACCEPTED_VALUES, NOT_NULL, UNIQUE, Check
from feedweir.plans.movies.marts import VIEWS, build_marts, register_views, open_models
from feedweir.plans.movies.schema import POPULARITY_TIERS, RATING_BUCKETS, MovieLake
from feedweir.sources.tables import read_table
from feedweir.storage.scratch import new_scratch_path
from feedweir.storage.snapshots import write_snapshot

log = logging.getLogger(__name__)

# Original languages expected in the catalogue. Other values produce a warning, not a failure.
EXPECTED_LANGUAGES = (
    "en fr es de ja ko zh it pt ru hi tr ar th sv nl pl da fi no".split()
)

MOVIE_CHECKS = (
    *(
        Check(model, "id", check_name)
        for model in VIEWS
        for check_name in (NOT_NULL, UNIQUE)
    ),
    *(
        Check(model, column, NOT_NULL)
        for model in ("source", "staging")
        for column in ("title", "popularity")
    ),
    Check(
        "staging",
        "original_language",
        ACCEPTED_VALUES,
        EXPECTED_LANGUAGES,
        severity="warn",
    ),
    Check("enriched", "popularity_tier", ACCEPTED_VALUES, POPULARITY_TIERS.labels),
    Check("enriched", "rating_bucket", ACCEPTED_VALUES, RATING_BUCKETS.labels),
)


def check_models(
    models: Mapping[str, DataFrame], lake: MovieLake
) -> tuple[DataFrame, str]:
    """Run all checks, write the report and return it with its overall status."""
    report = write_snapshot(
        checks.check_report(models, MOVIE_CHECKS), lake.check_report
    )
    status = checks.overall_status(report)
    level = logging.INFO if status == checks.PASS else logging.WARNING
    log.log(level, "movie checks: %s, see %s", status, lake.check_report)
    return report, status


def movie_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run all 17 checks on them, and report pass, warn or fail for each."""
    lake = MovieLake.under(new_scratch_path(spark, "movies"))
    source = read_table(spark, data_dir, "movie_source")
    build_marts(source, lake)
    report, _ = check_models(open_models(source, lake), lake)
    return report


def movie_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the values that fail staging checks so that they can be fixed upstream."""
    models = register_views(read_table(spark, data_dir, "movie_source"))
    staging_checks = [check for check in MOVIE_CHECKS if check.model_name == "staging"]
    failures = checks.find_failing_values(models, staging_checks)
    return write_snapshot(
        failures.select("check_name", "column_name", "failing_value", "row_count"),
        new_scratch_path(spark, "check-failures"),
    )
