"""Build small input tables, and compare results with each other and with DuckDB SQL."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.sources.tables import SCHEMAS, get_table_path
from feedweir.storage.snapshots import create_small_df

Record = Mapping[str, Any]

ABSENT = object()

# By default, AQE coalesces the shuffle partitions of small test tables into one.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class Stop(Exception):
    """Raised to simulate a failure partway through a job."""


def stop(*_: object, **__: object) -> None:
    """Raise ``Stop``. Patch this over a job step to fail the job there."""
    raise Stop


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp. Shorthand such as ``31 12:00`` is a day and time in January 2024."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-{text}").replace(
        tzinfo=UTC
    )


def payload(**overrides: Any) -> bytes:
    """Build a JSON log payload. ``overrides`` add or replace fields; ``ABSENT`` removes one."""
    entry = {
        "insertId": "a",
        "severity": "ERROR",
        "timestamp": "2024-01-05T10:00:00Z",
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in entry.items() if value is not ABSENT}
    ).encode()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a new session so that ``settings`` and temp views do not leak into other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def create_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, repartitioned to exercise Spark's code generation."""
    return create_small_df(spark, rows, schema).repartition(3)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def write_rows(path: Path, table: str, rows: Iterable[Record]) -> None:
    """Write one Parquet file for an input table, filling missing columns with nulls."""
    schema, rows = to_arrow_schema(StructType.fromDDL(SCHEMAS[table])), list(rows)
    assert {name for row in rows for name in row} <= set(schema.names)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **rows: Iterable[Record]) -> str:
    """Write every input table to ``data_dir``. Tables are empty unless rows are provided."""
    assert set(rows) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_rows(Path(get_table_path(data_dir, table)), table, rows.get(table, []))
    return str(data_dir)


def stored_rows(data_dir: Path | str, table: str) -> list[dict[str, Any]]:
    """Read the rows of an input table as dicts."""
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def records(rows: DataFrame) -> list[dict[str, Any]]:
    """Collect all rows as dicts, with timezone-aware timestamps in UTC."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    tuples = [tuple(row.values()) for row in records(rows.select(*columns or "*"))]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _normalize_rows(rows: Iterable[Record]) -> list[list[Any]]:
    def normalize_value(column: str, value: Any) -> Any:
        if column == "raw_json":
            try:
                return json.dumps(
                    json.loads(value, parse_float=_parse_number), sort_keys=True
                )
            except ValueError:
                return value
        return value

    def sort_key(row: list[Any]) -> tuple[str, list[float]]:
        exact_values = [
            "" if isinstance(item, float) else (item is None, str(item)) for item in row
        ]
        return repr(exact_values), [item for item in row if isinstance(item, float)]

    return sorted(
        ([normalize_value(*item) for item in row.items()] for row in rows), key=sort_key
    )


def _parse_number(text: str) -> float | int:
    number = float(text)
    return int(number) if number.is_integer() else number


def assert_same_rows(actual: Iterable[Record], expected: Iterable[Record]) -> None:
    """Assert rows match in any order, comparing doubles to nine digits and ``raw_json`` as JSON."""
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            both_doubles = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_equal = (
                math.isclose(actual_value, expected_value, abs_tol=1e-12)
                if both_doubles
                else actual_value == expected_value
            )
            assert (
                is_equal
            ), f"{actual_value!r:.200} is not {expected_value!r:.200} in {actual_row!r:.900}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(rows: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that column names, column types and rows match the DuckDB result of ``sql``."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    assert rows.dtypes == expected_dtypes, f"{rows.dtypes} is not {expected_dtypes}"
    assert_same_rows(records(rows), expected.to_pylist())


def capture_scans(
    spark: SparkSession, action: Callable[[], object], source: str = "parquet"
) -> list[tuple[str, int]]:
    """Run ``action`` and return the description and output row count of each ``source`` scan."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def list_executions() -> Any:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return as_java(status_store.executionsList())

    baseline_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    action()
    scans = {}
    for execution_id in [
        n
        for execution in list_executions()
        if (n := execution.executionId()) > baseline_id
    ]:
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toList())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith(f"Scan {source}"):
                (row_metric,) = (
                    m
                    for m in as_java(node.metrics())
                    if m.name() == "number of output rows"
                )
                if row_count := metric_values.get(row_metric.accumulatorId()):
                    scans[execution_id, row_metric.accumulatorId()] = node.desc(), int(
                        row_count.replace(",", "")
                    )
    return list(scans.values())
