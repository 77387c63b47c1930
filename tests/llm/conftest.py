"""Fixtures for the corpus operators."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import make_edge_case_rows, documents


@pytest.fixture
def awkward(spark: SparkSession) -> DataFrame:
    return documents(spark, make_edge_case_rows())


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(test_data: Path) -> str:
    return str(test_data / "sf0.01")
