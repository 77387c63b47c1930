"""Traverse linked lists of any length, such as cursor-paginated results.

The input has one row per ``key`` and ``node``, with the node's ``successor`` or null, and
``is_start`` true for at most one node per key. Links may form cycles, merge or dangle.

Traversal uses pointer doubling: after k iterations every node points to the node 2**k links ahead,
and the first 2**k nodes of each chain are numbered. No key is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from feedweir.storage.scratch import truncate_lineage


def traverse_chains(links: DataFrame, key: str) -> DataFrame:
    """Add ``step``, the node's 1-based position in its chain, or null if it is unreachable.

    Also adds ``leads_on``: whether the successor exists. On the last node visited, that indicates a
    cycle. Each iteration shuffles three numbers per node, regardless of row width.
    """
    links = truncate_lineage(links.withColumn("_id", monotonically_increasing_id()))
    targets = links.select(key, "node", "_id").toDF(key, "successor", "ahead")
    nodes = links.join(targets, [key, "successor"], "left").selectExpr(
        "_id",
        "ahead",
        "if(is_start, 1L, NULL) AS step",
        "ahead IS NOT NULL AS leads_on",
    )
    nodes, stride = truncate_lineage(nodes), 1
    while not nodes.filter(f"step = {stride} AND leads_on").isEmpty():
        nodes = truncate_lineage(_pointer_jump(nodes, stride))
        stride = 2 * stride
    return links.join(nodes.drop("ahead"), "_id").drop("_id")


def _pointer_jump(nodes: DataFrame, stride: int) -> DataFrame:
    """Propagate ``step`` to the node ``stride`` links ahead, and double each pointer's distance.

    Where chains merge, many nodes share a target, which skews the join key. Both sides of the join
    are materialized, so adaptive query execution can split that key.
    """
    active = nodes.filter("ahead IS NOT NULL")
    jumped = active.join(active.selectExpr("_id AS ahead", "ahead AS further"), "ahead")
    updates = (
        nodes.selectExpr("_id", "NULL AS ahead", "step", "leads_on")
        .union(jumped.selectExpr("_id", "further", "NULL", "NULL"))
        .union(
            active.filter("step > 0").selectExpr(
                "ahead", "NULL", f"step + {stride}", "NULL"
            )
        )
    )
    agg_exprs = (
        "max(ahead) AS ahead",
        "min(step) AS step",
        "max(leads_on) AS leads_on",
    )
    return updates.groupBy("_id").agg(*map(expr, agg_exprs))
