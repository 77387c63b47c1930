"""Connected components and PageRank over undirected edges ``(a, b)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from feedweir.operators.skew import Lookup, hot_key_rows, join_lookups
from feedweir.storage.scratch import truncate_lineage, write_scratch_table

_ITERATIONS_PER_CHECKPOINT = 5


def _distinct_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(inline(array(*directions)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020), iterating until no edges remain.
    Each iteration merges every node into the neighbour with the lowest hash, which shrinks even a
    long chain by a constant factor. The minimum is partially aggregated before the shuffle, and
    both sides of every join are materialized, so adaptive query execution can split the edges of
    a high-degree node.
    """
    edges = write_scratch_table(_distinct_edges(edges), "edges")
    contractions = []
    while not edges.isEmpty():
        leaders = write_scratch_table(
            _choose_leaders(edges, len(contractions)), "leaders"
        )
        for endpoint in "ab":
            joined = edges.join(leaders.toDF(endpoint, "leader"), endpoint)
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = write_scratch_table(_distinct_edges(edges), "edges")
        contractions.append(leaders)

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for leaders in reversed(contractions):
        components = merge_components(leaders, components)
    return write_scratch_table(components, "components") if contractions else components


def merge_components(members: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Relabel each row whose ``component`` appears as a ``node`` in ``component_mapping``."""
    new_labels = component_mapping.select(
        col("node").alias("component"), col("component").alias("_merged")
    )
    joined = members.join(new_labels, "component", "left")
    return joined.withColumn("component", coalesce("_merged", "component")).select(
        members.columns
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    # Reuse each seed for the two iterations needed to contract a star. Seed 0 orders by node ID.
    seed = iteration // 2
    priorities = [
        struct(
            xxhash64(lit(seed), endpoint if seed else lit(0)).alias("lot"),
            col(endpoint).alias("node"),
        )
        for endpoint in ("node", "other")
    ]
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(least(*priorities))["node"].alias("component"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return the ``degree`` and PageRank ``score`` of each non-isolated ``node``. Scores sum to 1.

    To avoid skew, a high-degree node's edges are salted into buckets of bounded size and its score
    is replicated to each bucket. Incoming contributions are partially summed before the shuffle.
    """
    links = truncate_lineage(_symmetrize_edges(_distinct_edges(edges)))
    degrees = truncate_lineage(links.groupBy("node").agg(count("*").alias("degree")))
    num_nodes, max_degree = degrees.agg(count("*"), F.max("degree")).first()
    scores = degrees.withColumn("score", lit(1 / max(num_nodes, 1)))
    if not num_nodes:
        return scores

    bucket_size = hot_key_rows(edges.sparkSession)
    join_keys = ["node"]
    is_skewed = max_degree > bucket_size
    if is_skewed:
        with_degree = join_lookups(links, ["other"], sender=Lookup(degrees, ["node"]))
        salt = pmod(xxhash64("other"), ceil(col("sender.degree") / bucket_size))
        links = truncate_lineage(
            with_degree.select("node", "other", salt.alias("lane"))
        )
        join_keys.append("lane")

    contribution = (col("score") / col("degree")).alias("share")
    all_salts = explode(sequence(lit(0), ceil(col("degree") / bucket_size) - 1)).alias(
        "lane"
    )
    new_score = ((1 - damping) / num_nodes + damping * F.sum("share")).alias("score")
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            "node", contribution, *([all_salts] if is_skewed else [])
        )
        # A shuffle hash join on the narrow contributions avoids sorting the edges every iteration.
        incoming = links.join(contributions.hint("shuffle_hash"), join_keys)
        # Edges are symmetric, so a node's incoming contribution count equals its degree.
        scores = incoming.groupBy(col("other").alias("node")).agg(
            count("*").alias("degree"), new_score
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = truncate_lineage(scores)
    return scores
