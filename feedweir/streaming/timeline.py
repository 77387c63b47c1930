"""Incrementally maintain order-dependent results per key when events arrive out of order.

Spark's session windows and per-key state would send a hot key to a single task, and require a
watermark that drops late rows. This module stores the events in a table instead. For each key in a
micro-batch, it recomputes the results that were not yet final at that key's earliest new event.

Events are partitioned by event day and results by the day they become final, with open results in
a separate partition. A micro-batch therefore reads only as far back as the days it affects,
regardless of the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence

from feedweir.operators.ranking import first_per_key
from feedweir.storage.scratch import truncate_lineage
from feedweir.storage.table import DAY_COL, DELETED_COL, KeyedTable, Table, day_number
from feedweir.streaming.runner import run_stream

_MAX_TIME_SENTINEL = 2**62


@dataclass(frozen=True)
class Timeline:
    """An incremental computation over each key's events in event-time order.

    Attributes:
        key: grouping column; null is treated as a regular key value.
        time: event-time column.
        start: column holding the time of a result's first event, unique within its key.
        end: SQL expression for the end of the event-time range that a result covers.
        settled: SQL expression for the time at which a result becomes final, so that later events
            cannot change it; null while the result is open.
        schema: DDL schema of the results.
        condense: reduces a micro-batch to the events that results depend on.
        derive: computes results from events, which may contain duplicates. Given the events since
            a time at which all earlier results are final, it must return all remaining results.
    """

    key: str
    time: str
    start: str
    end: str
    settled: str
    schema: str
    condense: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame], DataFrame]

    def maintain(self, stream: DataFrame, root: str, every: str | None) -> DataFrame:
        """Update the results table under ``root`` from ``stream``, and return its contents."""
        spark = stream.sparkSession
        keys = [self.key, self.start, DAY_COL]
        events = Table(spark, f"{root}/points")
        results = KeyedTable(
            spark, f"{root}/table", keys, f"{self.schema}, {DAY_COL} bigint"
        )

        def write_batch(batch_df: DataFrame, batch_label: str) -> None:
            with_day = self.condense(batch_df).withColumn(
                DAY_COL, day_number(self.time)
            )
            commit = events.append_batch(
                with_day, batch_label, first_day=F.min(DAY_COL)
            )
            if results.is_new:
                results.apply(self._filed_results(events.read()), batch_label)
            elif commit.rows and not results.table.is_replay(batch_label):
                results.apply(self._revisions(events, results), batch_label)

        run_stream(stream, root, write_batch, every)
        return results.read().drop(DAY_COL)

    def _filed_results(self, events: DataFrame) -> DataFrame:
        partition_day = coalesce(
            day_number(expr(self.settled)), lit(_MAX_TIME_SENTINEL)
        )
        return self.derive(events.drop(DAY_COL)).withColumn(DAY_COL, partition_day)

    def _revisions(self, events: Table, results: KeyedTable) -> DataFrame:
        is_recent = col(DAY_COL) >= events.head.metrics["first_day"]
        batch_min_times = self._earliest(
            events.read_last_write().select(self.key, self.time)
        )
        affected_results = self._from_on(
            results.read().filter(is_recent), expr(self.settled), batch_min_times
        )
        affected_results = truncate_lineage(affected_results)

        covered_day = explode(
            sequence(day_number(self.start), day_number(expr(self.end)))
        )
        affected_days = [
            day for (day,) in affected_results.select(covered_day).distinct().collect()
        ]
        recompute_from = self._earliest(
            batch_min_times.union(affected_results.select(self.key, self.start))
        )
        candidate_events = events.read().filter(
            is_recent | col(DAY_COL).isin(affected_days)
        )
        recomputed = self._filed_results(
            self._from_on(candidate_events, col(self.time), recompute_from)
        )
        changes = recomputed.withColumn(DELETED_COL, lit(False)).unionByName(
            affected_results.withColumn(DELETED_COL, lit(True))
        )
        return first_per_key(changes, results.keys, [DELETED_COL])

    def _earliest(self, keys_and_times: DataFrame) -> DataFrame:
        """Return the earliest time per key, materialized so AQE can split skewed joins on it."""
        grouped = keys_and_times.toDF("_key", "_since").groupBy("_key")
        return truncate_lineage(grouped.agg(F.min("_since").alias("_since")))

    def _from_on(
        self, df: DataFrame, time_col: Column, min_times: DataFrame
    ) -> DataFrame:
        in_range = time_col.isNull() | (time_col >= col("_since"))
        return df.join(
            min_times, col(self.key).eqNullSafe(col("_key")) & in_range, "semi"
        )
