"""Skew-tolerant window calculations over the ordered rows of each key.

A standard window processes an entire key in one task, so it is only used for non-hot keys. Hot keys
are range-partitioned into slices by sort order. Each slice is windowed separately and combined with
one carry row that summarizes the other slices. Both strategies produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from feedweir.functions.dates import to_micros, micros_between
from feedweir.operators.skew import HotKeys, hot_keys_of
from feedweir.storage.scratch import truncate_lineage

Measures = Mapping[str, Column]

_KEY, _SLICE = "_key", "_slice"


@dataclass(frozen=True)
class KeyOrder:
    """A window's partition keys and sort order, provided by :func:`apply_in_key_order`."""

    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    def scan(
        self,
        rows: DataFrame,
        *,
        previous: Measures | None = None,
        following: Measures | None = None,
        running_sum: Measures | None = None,
        key_sum: Measures | None = None,
    ) -> DataFrame:
        """Add window columns per key. Each keyword argument maps output names to expressions.

        ``previous`` and ``following`` return the nearest non-null value before or after the current
        row. ``running_sum`` sums up to and including the current row, and ``key_sum`` sums over the
        entire key. Summed values must not be null.
        """
        measures = (previous or {}, following or {}, running_sum or {}, key_sum or {})
        if self.sliced:
            return self._scan_slices(rows, *measures)
        return rows.withColumns(_window_columns(self.keys, self.order, *measures))

    def _scan_slices(
        self,
        rows: DataFrame,
        previous: Measures,
        following: Measures,
        running_sum: Measures,
        key_sum: Measures,
    ) -> DataFrame:
        rows = truncate_lineage(
            rows if _SLICE in rows.columns else self._cut_into_slices(rows)
        )
        sort_key = struct(*self.order)
        aggregates = {
            **{
                n: max_by(c, when(c.isNotNull(), sort_key)) for n, c in previous.items()
            },
            **{
                n: min_by(c, when(c.isNotNull(), sort_key))
                for n, c in following.items()
            },
            **{n: F.sum(c) for n, c in {**running_sum, **key_sum}.items()},
        }
        slices = rows.groupBy(_KEY, _SLICE).agg(
            *(c.alias(n) for n, c in aggregates.items())
        )

        # Apply the same windows to the per-slice aggregates to compute each slice's carry values.
        measure_groups = (previous, following, running_sum, key_sum)
        across_slices = _window_columns(
            [_KEY], [_SLICE], *({n: col(n) for n in group} for group in measure_groups)
        )
        across_slices.update(
            {name: across_slices[name] - col(name) for name in running_sum}
        )
        carry_struct = struct(
            *(column.alias(name) for name, column in across_slices.items())
        )
        with_carry = rows.join(
            slices.select(_KEY, _SLICE, carry_struct.alias("_carry")), [_KEY, _SLICE]
        )

        within_slice = _window_columns(
            [_KEY, _SLICE], self.order, previous, following, running_sum, {}
        )
        carry = col("_carry")
        columns = {
            **{
                name: coalesce(within_slice[name], carry[name])
                for name in (*previous, *following)
            },
            **{name: within_slice[name] + carry[name] for name in running_sum},
            **{name: carry[name] for name in key_sum},
        }
        return with_carry.withColumns(columns).drop("_carry")

    def _cut_into_slices(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows and tag each with its key and slice ID.

        Spark samples the range boundaries, so materialize the result before reading it twice.
        """
        partitioned = rows.repartitionByRange(*self.keys, *self.order)
        key = struct(*self.keys) if self.keys else lit(0)
        return partitioned.withColumns({_KEY: key, _SLICE: spark_partition_id()})


def _window_columns(
    keys: Sequence[str],
    order: Sequence[str],
    previous: Measures,
    following: Measures,
    running_sum: Measures,
    key_sum: Measures,
) -> dict[str, Column]:
    key_window = Window.partitionBy(*keys)
    running_window = key_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    # Reverse the sort to look ahead: a growing frame takes linear time, a shrinking one quadratic.
    following_window = preceding_window.orderBy(*map(desc, order))
    return {
        **{
            n: last(c, ignorenulls=True).over(preceding_window)
            for n, c in previous.items()
        },
        **{
            n: last(c, ignorenulls=True).over(following_window)
            for n, c in following.items()
        },
        **{n: F.sum(c).over(running_window) for n, c in running_sum.items()},
        **{n: F.sum(c).over(key_window) for n, c in key_sum.items()},
    }


def apply_in_key_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, KeyOrder], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply ``transform`` to hot and non-hot keys separately, then union the results.

    ``transform`` must process each key independently, and ``order`` must be unique within a key.
    Null is treated as a regular key. If ``keys`` is empty, the whole table is one sequence. Pass
    precomputed ``hot_keys`` to skip hot key detection.
    """

    def transform_sliced(hot_rows: DataFrame) -> DataFrame:
        return transform(hot_rows, KeyOrder(keys, order, sliced=True)).drop(
            _KEY, _SLICE
        )

    if not keys:
        return transform_sliced(rows)
    unsliced_order = KeyOrder(keys, order, sliced=False)
    is_hot = (hot_keys or hot_keys_of(rows, keys))[tuple(keys)]
    if is_hot is None:
        return transform(rows, unsliced_order)
    # Range partitioning reads its input twice, so materialize the hot rows to avoid a full rescan.
    hot_rows = truncate_lineage(rows.filter(is_hot))
    return transform(rows.filter(~is_hot), unsliced_order).unionByName(
        transform_sliced(hot_rows)
    )


def scan_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: HotKeys | None = None,
    **measures: Measures,
) -> DataFrame:
    """Apply a single :meth:`KeyOrder.scan` to every key."""
    return apply_in_key_order(
        rows,
        keys,
        order,
        lambda df, key_order: key_order.scan(df, **measures),
        hot_keys,
    )


def scan_large_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measures
) -> DataFrame:
    """Like :func:`scan_keys`, but range-partition every key. Use when any key may be large."""
    return KeyOrder(keys, order, sliced=True).scan(rows, **measures).drop(_KEY, _SLICE)


def stretches(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the first row of each run of consecutive equal ``values`` (gaps and islands).

    Adds ``stretch_no`` (1-based run number), ``stretch_rows`` (run length), ``last_row`` (order
    columns of the run's last row) and ``next_row`` (order and value columns of the row after it).
    """
    state = struct(*values)
    sort_key = struct(*order)

    def collapse_runs(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        numbered = key_order.scan(
            df,
            previous={"_before": state},
            following={"_after": state},
            running_sum={"_row_no": lit(1)},
        )
        is_start = ~state.eqNullSafe(col("_before"))
        is_end = ~state.eqNullSafe(col("_after"))
        end_marker = when(is_end, struct("_row_no", sort_key.alias("position")))
        boundaries = key_order.scan(
            numbered.filter(is_start | is_end),
            following={
                "_closing": end_marker,
                "next_row": when(is_start, struct(*order, *values)),
            },
            running_sum={"stretch_no": is_start.cast("int")},
        )
        run_end = coalesce(end_marker, "_closing")
        return boundaries.filter(is_start).select(
            *rows.columns,
            "stretch_no",
            (run_end["_row_no"] - col("_row_no") + 1).alias("stretch_rows"),
            run_end["position"].alias("last_row"),
            "next_row",
        )

    return apply_in_key_order(rows, keys, order, collapse_runs)


def with_session_start(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Add each row's session start time. The first ``order`` column must be the event time.

    Inactivity longer than ``gap`` starts a new session; inactivity of exactly ``gap`` does not.
    """
    event_time = col(order[0])

    def sessionize(df: DataFrame, key_order: KeyOrder) -> DataFrame:
        exceeds_gap = micros_between("_time_before", event_time) > to_micros(gap)
        session_start = when(coalesce(exceeds_gap, lit(True)), event_time)
        with_previous_time = key_order.scan(df, previous={"_time_before": event_time})
        with_previous_start = key_order.scan(
            with_previous_time, previous={output_col: session_start}
        )
        return with_previous_start.withColumn(
            output_col, coalesce(session_start, output_col)
        ).drop("_time_before")

    return apply_in_key_order(rows, keys, order, sessionize)
