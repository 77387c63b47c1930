"""Fuzzy matching within edit distance 2, without pairwise comparison inside each block.

Two strings that close need one edit at their first mismatch and one at their last. Conceptually,
a block's strings form a trie in which each node picks a random descendant to define its *heavy
path*. Where two strings diverge, at least one branches off the heavy path, and the edit is applied
to that one: substitute or insert the heavy-path character, or delete its own. If both branch off,
both substitute a wildcard. A second trie over the reversed strings handles the last mismatch, so
matching strings always share an edit variant that can serve as a join key.

With *n* strings, each is expected to branch off the heavy path at most ln *n* times regardless of
its length, so it has few variants (based on Cole, Gottlieb and Lewenstein, 2004). Candidates that
produce the same variant at the same cost are equally close through it, so only the first is kept.
This prevents a common variant from becoming a hot key in the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    left,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    reverse,
    right,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedweir.session import shuffle_partitions
from feedweir.storage.scratch import truncate_lineage

MAX_EDITS = 2

# Strings are lowercased before editing, so an uppercase wildcard cannot collide with the data.
_WILDCARD = "W"


def find_closest_match(
    queries: DataFrame, candidates: DataFrame, block: Sequence[str], text: str
) -> DataFrame:
    """Return the ``nearest`` candidate in each query's block and its edit ``distance``.

    Matching is case-insensitive. Both inputs must be distinct on ``block`` and ``text``. Ties are
    broken by code point order, and queries with no candidate within two edits are dropped.
    """

    def prepare_input(df: DataFrame, is_candidate: bool) -> DataFrame:
        columns = (struct(*block), text, lit(is_candidate))
        non_null = df.dropna(subset=[*block, text])
        return non_null.select(*columns).toDF("block", "text", "is_candidate")

    combined = prepare_input(queries, False).union(prepare_input(candidates, True))
    blocks = combined.groupBy("block").agg(
        (F.min("is_candidate") < F.max("is_candidate")).alias("two")
    )
    matchable = combined.join(truncate_lineage(blocks.filter("two")), "block", "semi")
    # IDs follow the text's sort order, so the lowest ID is the lexicographically first string.
    partitioned = matchable.repartitionByRange(
        shuffle_partitions(combined.sparkSession), "text", "block"
    )
    texts = partitioned.sortWithinPartitions("text").withColumn(
        "id", monotonically_increasing_id()
    )
    texts = truncate_lineage(texts)

    pairs = _meetings(texts).join(
        texts.selectExpr("id AS other", "text AS nearest"), "other"
    )
    return (
        pairs.join(texts, "id")
        .withColumn("distance", levenshtein(lower("text"), lower("nearest"), MAX_EDITS))
        .filter(col("distance") >= 0)
        .groupBy("id", "block", "text")
        .agg(F.min(struct("distance", "nearest")).alias("best"))
        .select("block.*", col("text").alias(text), "best.nearest", "best.distance")
    )


def _meetings(texts: DataFrame) -> DataFrame:
    """Pair each query ``id`` with the lowest candidate ID (``other``) per variant and cost."""
    with_branches = texts.join(_branch_points(texts), "id", "left")
    # Repartition explicitly: each row explodes into hundreds, so input size understates the work.
    with_branches = truncate_lineage(
        with_branches.repartition(shuffle_partitions(texts.sparkSession))
    )
    candidate_variants = _forms(with_branches.filter("is_candidate"), wildcard_cost=0)
    query_variants = _forms(with_branches.filter("NOT is_candidate"), wildcard_cost=1)
    min_id_by_cost = (
        F.min(when(col("cost") == cost, col("id"))) for cost in range(MAX_EDITS + 1)
    )
    variant_index = truncate_lineage(
        candidate_variants.groupBy("form").agg(array(*min_id_by_cost).alias("firsts"))
    )
    candidate_id = explode(F.slice("firsts", 1, MAX_EDITS + 1 - col("cost"))).alias(
        "other"
    )
    return (
        query_variants.join(variant_index, "form")
        .select("id", candidate_id)
        .dropna()
        .distinct()
    )


def _branch_points(texts: DataFrame) -> DataFrame:
    """Find where each string branches off the heavy path in the forward and reverse tries.

    Each branch point includes the next two characters of the heavy path.
    """
    lowercased = lower("text")
    bidirectional = texts.select(
        "id", "block", posexplode(array(lowercased, reverse(lowercased)))
    )
    depth, text = col("depth"), col("col")
    prefixes = bidirectional.withColumn(
        "depth", explode(sequence(lit(0), length(text)))
    ).select(
        "id",
        (col("pos") == 1).alias("from_end"),
        "depth",
        xxhash64("block", "pos", left(text, depth)).alias("node"),
        substring(text, depth + 1, 2).alias("own"),
    )
    trie_nodes = prefixes.groupBy("node").agg(
        min_by("own", xxhash64("id")).alias("main"),
        expr("min(left(own, 1)) < max(left(own, 1)) AS forks"),
    )
    branching_nodes = truncate_lineage(
        trie_nodes.filter("forks").select("node", "main")
    )
    branches = prefixes.join(branching_nodes, "node").filter(
        "left(own, 1) != left(main, 1)"
    )
    branch = struct("from_end", depth, "main")
    return branches.groupBy("id").agg(collect_list(branch).alias("turns"))


def _forms(texts: DataFrame, wildcard_cost: int) -> DataFrame:
    """Generate hashed edit variants and their ``cost``, with at most one edit from each end."""

    def build_edit(
        depth: Column | int, num_deleted: int, inserted: Column | str, cost: int
    ) -> Column:
        fields = {
            "kept": depth,
            "resumed": depth + num_deleted,
            "added": inserted,
            "cost": cost,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def explode_edits(from_end: bool) -> Column:
        def build_branch_edits(branch: Column) -> Column:
            heavy_char = substring(branch["main"], 1, 1)
            operations = [
                (1, heavy_char, 1),
                (0, heavy_char, 1),
                (1, "", 1),
                (1, _WILDCARD, wildcard_cost),
            ]
            # Two adjacent extra characters are both the first and the last mismatch.
            operations += [] if from_end else [(2, "", 2), (0, branch["main"], 2)]
            return array(
                *(build_edit(branch["depth"], *operation) for operation in operations)
            )

        branches = F.filter(
            coalesce("turns", array()), lambda branch: branch["from_end"] == from_end
        )
        return explode(
            array_append(
                flatten(transform(branches, build_branch_edits)),
                build_edit(0, 0, "", 0),
            )
        )

    lowercased = col("folded")
    head = col("head")
    tail = col("tail")
    middle_length = length(lowercased) - head["resumed"] - tail["resumed"]
    cost = head["cost"] + tail["cost"]
    variant = concat(
        left(lowercased, head["kept"]),
        head["added"],
        substring(lowercased, head["resumed"] + 1, middle_length),
        tail["added"],
        right(lowercased, tail["kept"]),
    )
    return (
        texts.withColumn("folded", lower("text"))
        .withColumn("head", explode_edits(from_end=False))
        .withColumn("tail", explode_edits(from_end=True))
        .filter((middle_length >= 0) & (cost <= MAX_EDITS))
        .select("id", xxhash64("block", variant).alias("form"), cost.alias("cost"))
    )
