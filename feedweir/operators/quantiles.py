"""Exact quantiles for groups of any size.

Spark's ``median`` and ``percentile`` hold all of a group's values in one task's memory. This module
uses counts per distinct value instead, and locates each rank from the cumulative count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedweir.functions.dates import floor_div
from feedweir.operators.ordered import scan_keys
from feedweir.storage.scratch import truncate_lineage


class Histogram:
    """A frequency table with one row per key and distinct ``value``, and its count in ``weight``.

    Null values are excluded from ranking. Other columns are preserved, so a single aggregation
    over :meth:`groups` can compute their totals alongside the quantiles.
    """

    def __init__(
        self, counts: DataFrame, keys: Sequence[str], value: str, weight: str
    ) -> None:
        self._keys = keys
        self._value = col(value)
        non_null_weight = when(self._value.isNotNull(), col(weight)).otherwise(0)
        self._ranked = scan_keys(
            truncate_lineage(counts),
            keys,
            [value],
            running_sum={"_highest_rank": non_null_weight},
            key_sum={"_ranks": non_null_weight},
        )

    def groups(self) -> GroupedData:
        """Group the rows by key for aggregation with :meth:`percentile` or :meth:`median`."""
        return self._ranked.groupBy(*self._keys)

    def percentile(self, percent: int) -> Column:
        """Return the lowest value with at least ``percent`` percent of the group at or below it."""
        return self._at_rank(floor_div(col("_ranks") * percent + 99, 100))

    def median(self) -> Column:
        """Return the middle value, or the mean of the two middle values for an even count."""
        upper_median = self._at_rank(floor_div(col("_ranks"), 2) + 1)
        return self.percentile(50) / 2 + upper_median / 2

    def _at_rank(self, rank: Column) -> Column:
        return F.min(when(col("_highest_rank") >= rank, self._value))
