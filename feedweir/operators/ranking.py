"""Select the first, last or top N rows per key.

Each task reduces its rows before the shuffle, so even a heavily skewed key sends only a few rows
per map task to the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from feedweir.functions.names import quote_identifiers


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, along with any per-key ``aggregates``.

    Null is treated as a regular key, and nulls sort first in ``order``.
    """
    return _one_per_key(df, keys, order, "max_by", aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`last_per_key`, but return the first row per key by ``order``."""
    return _one_per_key(df, keys, order, "min_by", aggregates)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_function: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        expr(
            f"{agg_function}(struct({quote_identifiers(value_columns)}), struct({quote_identifiers(order)})) AS _row"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = [
        ("" if name in keys else "_row.") + quote_identifiers([name])
        for name in df.columns
    ]
    return grouped.selectExpr(*columns, *aggregates)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based rank in ``place``."""
    ranked = df.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(place) <= limit)
