"""Declarative data quality checks over named models, all evaluated in one aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
PASS, WARN, FAIL = "pass", "warn", "fail"

_CHECK_METADATA_COLUMNS = ("model_name", "column_name", "check_name", "severity")


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. All checks except ``not_null`` ignore nulls.

    A failure of severity ``warn`` is reported but does not fail the run.
    """

    model_name: str
    column_name: str
    check_name: Literal["not_null", "unique", "accepted_values"]
    accepted: Sequence[object] = ()
    severity: Literal["error", "warn"] = "error"

    def suspects(self) -> Column:
        """Return a predicate for the rows that must be counted to evaluate the check."""
        value = col(self.column_name)
        if self.check_name == NOT_NULL:
            return value.isNull()
        if self.check_name == UNIQUE:
            return value.isNotNull()
        if self.check_name == ACCEPTED_VALUES:
            return value.isNotNull() & ~value.isin(*self.accepted)
        raise ValueError(f"unknown check: {self.check_name}")


def _count_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    def select_candidates(model_name: str) -> DataFrame:
        entries = [
            struct(
                lit(check_no).alias("check_no"),
                check.suspects().alias("suspect"),
                col(check.column_name).cast("string").alias("failing_value"),
            )
            for check_no, check in enumerate(checks)
            if check.model_name == model_name
        ]
        return models[model_name].select(inline(array(*entries))).filter("suspect")

    checked_models = dict.fromkeys(check.model_name for check in checks)
    candidates = reduce(DataFrame.unionByName, map(select_candidates, checked_models))
    counts = candidates.groupBy("check_no", "failing_value").agg(
        count("*").alias("row_count")
    )
    max_allowed = lit([int(check.check_name == UNIQUE) for check in checks])[
        col("check_no")
    ]
    return counts.filter(col("row_count") > max_allowed)


def _with_check_metadata(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    check_no = col("check_no")
    return df.withColumns(
        {
            field: lit([getattr(check, field) for check in checks])[check_no]
            for field in _CHECK_METADATA_COLUMNS
        }
    )


def find_failing_values(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check and failing value, with that value's row count."""
    failing = _with_check_metadata(_count_failures(models, checks), checks)
    return failing.select(*_CHECK_METADATA_COLUMNS, "failing_value", "row_count")


def check_report(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, including passing checks, with its failure count and verdict.

    ``not_null`` counts rows; the other checks count distinct values.
    """
    failing = _count_failures(models, checks)
    failure_count = when(isnull("failing_value"), col("row_count")).otherwise(1)
    all_checks = failing.sparkSession.range(0, len(checks), numPartitions=1).select(
        "id", lit(0)
    )
    totals = (
        failing.select("check_no", failure_count.alias("failures"))
        .union(all_checks)
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
    )
    verdict = when(col("failures") == 0, PASS).when(col("severity") == WARN, WARN)
    return _with_check_metadata(totals, checks).select(
        *_CHECK_METADATA_COLUMNS, "failures", verdict.otherwise(FAIL).alias("verdict")
    )


def overall_status(report: DataFrame) -> str:
    """Return the worst verdict in a :func:`check_report`. Only ``fail`` should stop the pipeline."""
    verdicts = {row.verdict for row in report.select("verdict").collect()}
    return next((verdict for verdict in (FAIL, WARN) if verdict in verdicts), PASS)
