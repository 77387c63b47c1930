"""Throttle rows by key: emit one row, then suppress that key's rows for a cooldown period.

Whether a row is emitted depends on the last emitted row, so a window function cannot express it.
Instead, each timestamp is linked to the first one at least a full cooldown later, and the emitted
rows form the chain from the key's earliest timestamp. Hot keys are split across tasks at each step.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, unix_micros, when

from feedweir.functions.dates import to_micros
from feedweir.operators.chains import traverse_chains
from feedweir.operators.ordered import scan_keys
from feedweir.operators.ranking import first_per_key
from feedweir.storage.scratch import truncate_lineage


def throttle_with_cooldown(
    df: DataFrame, key: str, order_cols: tuple[str, str], cooldown: timedelta
) -> DataFrame:
    """Return the emitted rows, each with a count of the rows it ``suppressed``.

    ``order_cols`` is a time column and a tiebreaker. Emits each key's first row, then each row at
    least ``cooldown`` after the last emitted one. Null is treated as a regular key.
    """
    (time_col, tiebreaker), node_keys = order_cols, ["_owner", "node"]
    keyed_df = df.withColumns({"_owner": struct(key), "node": unix_micros(time_col)})
    nodes = truncate_lineage(
        first_per_key(keyed_df, node_keys, [tiebreaker], _rows=count("*"))
    )

    # Each node appears on the timeline twice: at its event time, and just before its cooldown ends.
    markers = f"stack(2, node, true, _rows, node + {to_micros(cooldown)}L, false, 0L) AS (time, real, rows)"
    is_event = col("real")
    running_count = col("so_far")
    timeline = scan_keys(
        nodes.selectExpr(*node_keys, markers),
        ["_owner"],
        ["time", "real"],
        following={"next": when(is_event, col("node"))},
        running_sum={"so_far": col("rows")},
    )
    preceding_count = F.min(running_count - col("rows"))
    links = timeline.groupBy(*node_keys).agg(
        F.max(when(~is_event, col("next"))).alias("successor"),
        (preceding_count == 0).alias("is_start"),
        (F.max(running_count) - preceding_count - 1).alias("suppressed"),
    )
    emitted = (
        traverse_chains(links, "_owner")
        .filter(isnotnull("step"))
        .select(*node_keys, "suppressed")
    )
    return nodes.join(emitted, node_keys).select(*df.columns, "suppressed")
