"""As-of join: match each row to the nearest fact in time, without a per-key cross join."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from feedweir.operators.ordered import scan_keys
from feedweir.operators.skew import HotKeys


def join_as_of(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    row_order: tuple[str, str],
    fact_order: tuple[str, str],
    name: str,
    direction: Literal["backward", "forward"] = "backward",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a struct column ``name`` holding the nearest fact with the same ``keys``, or null.

    Each order is a time column and a unique integer id. ``backward`` finds the last fact at or
    before the row's time, and ``forward`` the first at or after it. Null keys and null times
    never match. Both sides are unioned into one timeline per key, so the cost is a single sort.
    """
    backward = direction == "backward"

    def with_sort_keys(
        side: DataFrame, order_cols: tuple[str, str], sorts_first: bool
    ) -> DataFrame:
        time_col, id_col = order_cols
        rank = lit(0 if sorts_first else 1)
        return side.withColumns(
            {"_time": col(time_col), "_side": rank, "_id": col(id_col)}
        )

    sort_keys = ["_time", "_side", "_id"]
    fact_struct = struct(*(column for column in facts.columns if column not in keys))
    valid_facts = with_sort_keys(
        facts.dropna(subset=[*keys, fact_order[0]]), fact_order, backward
    )
    timeline = with_sort_keys(df, row_order, not backward).unionByName(
        valid_facts.select(*keys, *sort_keys, fact_struct.alias("_fact")),
        allowMissingColumns=True,
    )
    scan_kwargs = {"previous" if backward else "following": {name: col("_fact")}}
    matched = scan_keys(timeline, keys, sort_keys, hot_keys, **scan_kwargs).filter(
        isnull("_fact")
    )
    return matched.select(*df.columns, when(isnotnull("_time"), col(name)).alias(name))
