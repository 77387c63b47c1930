"""Parquet tables with atomic commits, for jobs that read and update the same table.

Spark cannot overwrite Parquet files that the same plan reads, and an interrupted write leaves
partial output. Each write therefore goes to a new directory (a part), and a small commit file then
lists the table's active parts. Readers see either the old version or the new one, and existing
files are never modified or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from feedweir.errors import StorageError
from feedweir.functions.dates import period_index
from feedweir.operators.ranking import last_per_key
from feedweir.storage import files
from feedweir.storage.snapshots import (
    to_struct_type,
    observe_row_count,
    create_empty_df,
)

DELETED_COL = "_deleted"
# Writes are partitioned by this column's value, so filtering on it skips other days' files.
DAY_COL = "_day"
# Each micro-batch adds a part. Reaching this many parts triggers compaction.
MAX_PARTS = 64
SMALL_PART_ROWS = 1_000_000

_VERSION_COL = "_version"


def day_number(time: Column | str) -> Column:
    """Return the ``DAY_COL`` value for a timestamp."""
    return period_index(time, timedelta(days=1))


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    ``parts`` maps each active part to its row count. ``imported`` is the path of an external
    Parquet dataset still included in the table. ``keys`` are the key columns of a
    :class:`KeyedTable`. ``metrics`` were observed on the rows written by this commit.
    """

    version: int
    schema: dict[str, Any]
    keys: Sequence[str] = ()
    imported: str | None = None
    parts: dict[str, int] = field(default_factory=dict)
    label: str | None = None
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        """The number of rows written by this commit."""
        return self.metrics.get("rows", 0)


class Table:
    """A table that supports atomic appends and overwrites.

    ``label`` is an idempotency key: a write with the latest commit's label is skipped as a replay.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.head: Commit | None = next(self.history(), None)

    @property
    def next_version(self) -> int:
        """The version of the next commit. Table creation is version 0."""
        return self.head.version + 1 if self.head else 0

    def history(self) -> Iterator[Commit]:
        """Yield all commits, newest first."""
        for name in reversed(
            files.list_visible_names(self.spark, f"{self.path}/commits")
        ):
            yield Commit(**files.read_marker(self.spark, f"{self.path}/commits/{name}"))

    def is_replay(self, label: str | None) -> bool:
        """Return whether the latest commit has this ``label``."""
        return label is not None and self.head is not None and self.head.label == label

    def create_if_absent(
        self,
        schema: StructType | str,
        imported: str | None = None,
        keys: Sequence[str] = (),
    ) -> Table:
        """Create the table if absent, either empty or backed by the Parquet data at ``imported``.

        Imported data is read in place and never copied or modified; missing columns are null.
        """
        if self.head is None:
            imported_path = imported and files.qualify_path(self.spark, imported)
            self._commit(
                Commit(
                    0,
                    to_struct_type(schema).toNullable().jsonValue(),
                    keys,
                    imported_path,
                )
            )
        return self

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        if self.head is None:
            raise StorageError(f"there is no table at {self.path}")
        return self._read_parts(list(self.head.parts), self.head.imported)

    def read_last_write(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        return self._read_parts(list(self.head.parts)[-1:], None)

    def append(
        self, rows: DataFrame, label: str | None = None, **metrics: Column
    ) -> Commit:
        """Append ``rows``, conformed to the table schema, without rewriting existing data."""
        return self._write(rows, label, metrics, keep_stored=True)

    def append_batch(self, rows: DataFrame, label: str, **metrics: Column) -> Commit:
        """Append a micro-batch, first compacting small parts if there are ``MAX_PARTS`` or more."""
        parts = self.head.parts if self.head else {}
        small_parts = [
            part for part, row_count in parts.items() if row_count < SMALL_PART_ROWS
        ]
        if len(small_parts) >= MAX_PARTS and not self.is_replay(label):
            compacted_part, write_metrics = self._write_part(
                self._read_parts(small_parts, None), {}
            )
            active_parts = {
                part: row_count
                for part, row_count in parts.items()
                if part not in small_parts
            }
            active_parts[compacted_part] = write_metrics["rows"]
            compaction_commit = replace(self.head, label=None, metrics=write_metrics)
            self._commit(
                replace(
                    compaction_commit, version=self.next_version, parts=active_parts
                )
            )
        return self.append(rows, label, **metrics)

    def replace(
        self, rows: DataFrame, label: str | None = None, **metrics: Column
    ) -> Commit:
        """Overwrite the table with ``rows``, which may be derived from :meth:`read`."""
        return self._write(rows, label, metrics, keep_stored=False)

    def superseded(self) -> list[str]:
        """List inactive part paths from old or failed commits, which a retention job may delete."""
        active_parts = self.head.parts if self.head else {}
        return [
            f"{self.path}/data/{part}"
            for part in files.list_visible_names(self.spark, f"{self.path}/data")
            if part not in active_parts
            and int(part.partition("-")[0]) < self.next_version
        ]

    def _read_parts(self, parts: Sequence[str], imported: str | None) -> DataFrame:
        schema = StructType.fromJson(self.head.schema)
        dfs = []
        if imported:
            # Read the imported dataset separately, since its partition layout may differ.
            dfs.append(
                self.spark.read.schema(schema).parquet(imported).select(schema.names)
            )
        if part_paths := [f"{self.path}/data/{part}" for part in parts]:
            dfs.append(
                self.spark.read.schema(schema).parquet(
                    *part_paths, recursiveFileLookup=True
                )
            )
        return (
            reduce(DataFrame.union, dfs) if dfs else create_empty_df(self.spark, schema)
        )

    def _write(
        self,
        rows: DataFrame,
        label: str | None,
        metrics: dict[str, Column],
        keep_stored: bool,
    ) -> Commit:
        if self.is_replay(label):
            return self.head
        part, write_metrics = self._write_part(rows, metrics)
        base_commit = self.head or Commit(0, rows.schema.toNullable().jsonValue())
        if not keep_stored:
            base_commit = replace(base_commit, imported=None, parts={})
        parts = {**base_commit.parts, part: write_metrics["rows"]}
        return self._commit(
            replace(
                base_commit,
                version=self.next_version,
                parts=parts,
                label=label,
                metrics=write_metrics,
            )
        )

    def _write_part(
        self, rows: DataFrame, metrics: dict[str, Column]
    ) -> tuple[str, dict[str, Any]]:
        part = f"{self.next_version:010d}-{uuid.uuid4().hex[:8]}"
        partition_cols = {"day_folder": col(DAY_COL)} if DAY_COL in rows.columns else {}
        observed_df, observation = observe_row_count(
            rows.hint("rebalance", DAY_COL) if partition_cols else rows, **metrics
        )
        conformed_df = (
            observed_df.to(StructType.fromJson(self.head.schema))
            if self.head
            else observed_df
        )
        writer = conformed_df.withColumns(partition_cols).write.partitionBy(
            *partition_cols
        )
        writer.parquet(f"{self.path}/data/{part}")
        return part, observation.get

    def _commit(self, commit: Commit) -> Commit:
        commit_path = f"{self.path}/commits/{commit.version:010d}.json"
        files.write_marker(self.spark, commit_path, asdict(commit))
        self.head = commit
        return commit


class KeyedTable:
    """A merge-on-read table with one row per key, for jobs that update a few keys per batch.

    Each batch appends only its changes, and reads resolve the latest version of each key. The table
    is compacted only when change rows outnumber base rows, or it reaches ``MAX_PARTS`` parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        imported: str | None = None,
    ) -> None:
        storage_schema = (
            StructType(list(to_struct_type(schema)))
            .add(DELETED_COL, "boolean")
            .add(_VERSION_COL, "long")
        )
        self.keys = list(keys)
        self.table = Table(spark, path).create_if_absent(
            storage_schema, imported, self.keys
        )

    @property
    def is_new(self) -> bool:
        """Whether no batch has been applied yet."""
        return not self.table.head.parts

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the latest row of each non-deleted key, limited to keys in ``among`` if given."""
        return _read_current_rows(self.table, among)

    def apply(
        self, changes_df: DataFrame, label: str | None = None, **metrics: Column
    ) -> Commit:
        """Upsert one row per key, or delete the key where ``_deleted`` is true."""
        if DELETED_COL not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COL, lit(False))
        if self._is_overgrown() and not self.table.is_replay(label):
            self.table.replace(
                self._versioned(self.read().withColumn(DELETED_COL, lit(False)))
            )
        return self.table.append(self._versioned(changes_df), label, **metrics)

    def _is_overgrown(self) -> bool:
        head = self.table.head
        base_count, *change_counts = head.parts.values() or [0]
        changes_exceed_base = (
            not head.imported
            and len(change_counts) > 1
            and sum(change_counts) > base_count
        )
        return changes_exceed_base or len(head.parts) >= MAX_PARTS

    def _versioned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_VERSION_COL, lit(self.table.next_version))


def _read_current_rows(table: Table, among: DataFrame | None = None) -> DataFrame:
    df, head = table.read(), table.head
    if not head.keys:
        return df
    if among is not None:
        df = df.join(among, list(head.keys), "semi")
    if len(head.parts) + bool(head.imported) > 1:
        df = last_per_key(df, head.keys, [_VERSION_COL])
    return df.filter(~col(DELETED_COL).eqNullSafe(True)).drop(DELETED_COL, _VERSION_COL)


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a keyed or unkeyed table. Safe during a concurrent write."""
    return _read_current_rows(Table(spark, path)).drop(DAY_COL)
