"""Persist the progress of each daily run so an interrupted job can resume."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from feedweir.storage import files


class RunLedger:
    """Tracks a ``status`` and optional counts per run date. Updates are written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        version_files = files.list_visible_names(spark, path)
        self._version = (
            int(version_files[-1].removesuffix(".json")) if version_files else 0
        )
        stored_entries = (
            files.read_marker(spark, f"{path}/{version_files[-1]}")
            if version_files
            else {}
        )
        self.entries: dict[date, dict[str, Any]] = {
            date.fromisoformat(run_date): entry
            for run_date, entry in stored_entries.items()
        }

    def runs(self, *statuses: str) -> list[date]:
        """Return the run dates whose status is in ``statuses``, oldest first."""
        return sorted(
            run_date
            for run_date, entry in self.entries.items()
            if entry["status"] in statuses
        )

    def record(
        self, updates: Mapping[date, Mapping[str, Any]], *, afresh: bool = False
    ) -> None:
        """Merge ``updates`` into their run entries, or overwrite those entries if ``afresh``."""
        entries = dict(self.entries)
        for run_date, update in updates.items():
            entries[run_date] = {
                **({} if afresh else entries.get(run_date, {})),
                **update,
            }
        content = {
            run_date.isoformat(): entries[run_date] for run_date in sorted(entries)
        }
        files.write_marker(
            self._spark, f"{self._path}/{self._version + 1:010d}.json", content
        )
        self._version += 1
        self.entries = entries
