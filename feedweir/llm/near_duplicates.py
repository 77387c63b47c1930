"""Cluster near-duplicate documents using LSH over banded DartMinHash signatures.

Two texts *match* if the weighted Jaccard similarity of their word shingles meets a threshold, and a
cluster is a connected component of the match graph. No step generates all pairs within a bucket,
regardless of its size:

1. Deduplicate identical texts into one *node*, then bucket the nodes by signature band.
2. Compute the exact similarity of each node to the leader (lowest node id) of each of its buckets.
   This resolves most nodes.
3. Where a bucket's other members still span multiple components, run an exact prefix-filter join
   to find matches between components. Texts that only share a passage are pruned without being
   paired.

Every step is materialized in shared scratch storage. Counts and minima are partially aggregated
before their shuffles, and the materialized results are joined back, which lets adaptive query
execution split a skewed bucket, text or cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
)

from feedweir.llm import dart_minhash
from feedweir.llm.arrays import to_list_array, byte_lengths, slice_by_size
from feedweir.llm.columns import null_to_empty, unique_column_name
from feedweir.llm.shingles import PARITY_WORDS, count_shingles, weighted_jaccard
from feedweir.operators.graphs import connected_components, merge_components
from feedweir.storage.scratch import write_scratch_table

# Bytes of text a task processes per slice, and the fixed overhead counted for each row.
_BYTES_AT_ONCE, _BYTES_PER_ROW = 2**20, 4096
# Floating-point tolerance, so that a pair exactly at the threshold is not excluded.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. Defaults miss a pair at the threshold with probability 3e-6."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    coordinates_per_band: int = 5


def find_duplicate_clusters(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's lowest id) and ``class_size`` (its row count).

    Full texts of any length are compared, ignoring case and whitespace. A text shorter than a
    shingle only matches equal texts, so null, empty and blank texts form one cluster. Each input
    row yields one output row, including duplicates; a cluster with only null ids has a null
    ``class_id``. Empty input yields empty output. Only ``doc_id`` and ``text`` are read.
    """
    members, clusters = _cluster_documents(documents, likeness)
    return members.join(clusters, "component").select(
        "identity.doc_id", col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster from :func:`find_duplicate_clusters`.

    Null ids sort last, and ties are broken by the lowest text digest. All columns pass through
    unchanged, regardless of their names.
    """
    _, clusters = _cluster_documents(documents, likeness)
    key_col = unique_column_name(documents, "identity")
    canonical_keys = clusters.select(col("first").alias(key_col))
    return _select_rows_by_key(documents, canonical_keys, key_col).drop(key_col)


def _document_key() -> Column:
    digest = unhex(substring(sha2(null_to_empty("text"), 256), 1, 32))
    return struct("doc_id", digest.alias("digest"))


def _min_document_key(key_col: str) -> Column:
    sort_key = struct(col(key_col)["doc_id"].isNull(), col(key_col).alias("identity"))
    return F.min(sort_key)["identity"]


def _select_rows_by_key(
    documents: DataFrame, keys: DataFrame, key_col: str
) -> DataFrame:
    """Select one row per key. Copies of a text have different ids, so the join is not skewed."""
    matched = documents.withColumn(key_col, _document_key()).join(keys, key_col)
    return matched.dropDuplicates([key_col])


def _cluster_documents(
    documents: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``identity`` and ``component`` per row, and the ``first`` key and size per cluster."""
    texts = documents.select("doc_id", "text")
    signatures = texts.select(_document_key(), _lsh_buckets("text", likeness)).toDF(
        "identity", "buckets"
    )
    signatures = write_scratch_table(signatures, "signatures")
    nodes = signatures.groupBy("identity.digest").agg(
        _min_document_key("identity").alias("identity"),
        any_value("buckets").alias("buckets"),
    )
    nodes = write_scratch_table(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    bucket_members = _find_shared_buckets(nodes)
    candidate_keys = nodes.select("node", "identity").join(
        bucket_members.select("node").distinct(), "node"
    )
    bodies = _select_rows_by_key(texts, candidate_keys, "identity").select(
        "node", "text"
    )
    components = _cluster_candidates(
        bucket_members, write_scratch_table(bodies, "texts"), likeness
    )

    by_digest = merge_components(
        nodes.selectExpr("digest", "node AS component"), components
    )
    members = signatures.select("identity", "identity.digest").join(by_digest, "digest")
    members = write_scratch_table(members.drop("digest"), "members")
    clusters = members.groupBy("component").agg(
        _min_document_key("identity").alias("first"), count("*").alias("class_size")
    )
    return members, write_scratch_table(clusters, "classes")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket's ``leader``."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("nodes")
    )
    shared_buckets = write_scratch_table(
        bucket_stats.filter("nodes > 1").select("bucket", "leader"), "buckets"
    )
    return write_scratch_table(entries.join(shared_buckets, "bucket"), "crowd")


def _cluster_candidates(
    bucket_members: DataFrame, bodies: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign a ``component`` to each ``node`` that shares a bucket."""
    non_leaders = bucket_members.filter("node != leader")
    leader_edges = _verified(
        non_leaders.selectExpr("node AS a", "leader AS b"), bodies, likeness
    )
    singletons = bodies.selectExpr("node", "node AS component")
    components = write_scratch_table(
        merge_components(singletons, connected_components(leader_edges)), "linked"
    )

    assigned = write_scratch_table(non_leaders.join(components, "node"), "followers")
    bucket_status = assigned.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("open")
    )
    unresolved_buckets = write_scratch_table(
        bucket_status.filter("open").select("bucket"), "open"
    )
    unresolved_nodes = (
        assigned.join(unresolved_buckets, "bucket")
        .select("node", "component")
        .distinct()
    )
    tokens = bodies.join(unresolved_nodes, "node").withColumn(
        "found", _shingle_tokens("text", likeness)
    )
    tokens = write_scratch_table(
        tokens.select("node", "component", "found.*"), "tokens"
    )
    prefixes = _prefix_tokens(tokens, likeness)
    parities = tokens.select("node", "parity")
    # Join against each token's best candidate first, so few nodes remain for the exhaustive join.
    for candidate_filter in (col("node") == col("favourite"), lit(True)):
        prefixes = _cross_component_prefixes(prefixes, components)
        pairs = _prefix_join(
            prefixes.join(parities, "node"), candidate_filter, likeness
        )
        component_edges = _verified(pairs, bodies, likeness).select(
            "component_a", "component_b"
        )
        merged = merge_components(
            components, connected_components(component_edges.toDF("a", "b"))
        )
        components = write_scratch_table(merged, "linked")
    return components


def _verified(
    pairs: DataFrame, bodies: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose exact similarity meets the threshold."""

    @arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        def compute_jaccard(*texts: pa.Array) -> pa.Array:
            return pa.array(weighted_jaccard(*texts, likeness.shingle_words))

        return _apply_in_slices(compute_jaccard, left, right)

    text_pairs = pairs.distinct()
    for side in "ab":
        text_pairs = text_pairs.join(bodies.toDF(side, f"text_{side}"), side)
    is_match = (
        similarity(_sanitize_text("text_a"), _sanitize_text("text_b"))
        >= likeness.threshold
    )
    return text_pairs.filter(is_match).select(pairs.columns)


def _prefix_tokens(tokens: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each text's rarest tokens, one of which any match must share (Xiao et al., 2008).

    With tokens sorted by ascending frequency, the overlap of two texts is at most the number of
    tokens ``left`` in each, starting at their first shared token. ``reach`` is the largest text
    size for which that overlap meets the threshold. Tokens that occur in only one component cannot
    connect components and are treated as the rarest.
    """
    min_similarity = likeness.threshold - _ROUNDING
    postings = tokens.selectExpr(
        "node", "component", "size(tokens) size", "explode(tokens) token"
    )
    token_counts = postings.groupBy("token").agg(
        count("*").alias("holders"), _spans_multiple_components()
    )
    shared_tokens = write_scratch_table(
        token_counts.filter("several").drop("several"), "bridging"
    )

    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("token")
    )
    ranked = postings.join(shared_tokens, "token").withColumn(
        "left", row_number().over(frequency_window)
    )
    max_match_size = (
        col("left") * (1 + min_similarity) / min_similarity - col("size")
    ).alias("reach")
    prefixes = ranked.filter(col("left") >= min_similarity * col("size"))
    return prefixes.select("node", "token", "size", max_match_size)


def _spans_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("several")


def _cross_component_prefixes(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the prefix tokens that could still match a node in another component.

    A token's ``anchor`` is the component in which it occurs most often, and its ``favourite`` is
    the node with the largest ``reach``.
    """
    assigned = prefixes.select("node", "token", "size", "reach").join(
        components, "node"
    )
    assigned = write_scratch_table(assigned, "prefixes")
    component_stats = assigned.groupBy("token", "component").agg(
        count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        max_by("node", "reach").alias("node"),
    )
    token_stats = component_stats.groupBy("token").agg(
        max_by("component", "holders").alias("anchor"),
        max_by("node", "reach").alias("favourite"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
        _spans_multiple_components(),
    )
    candidates = assigned.join(
        write_scratch_table(token_stats.filter("several"), "anchors"), "token"
    )
    return write_scratch_table(
        candidates.filter("smallest <= reach AND size <= furthest"), "contested"
    )


def _prefix_join(
    prefixes: DataFrame, candidate_filter: Column, likeness: SimilarityConfig
) -> DataFrame:
    """Generate cross-component candidate pairs in which one side passes ``candidate_filter``.

    A token's anchor component appears on only one side of the join, so the members of a large
    cluster are never paired with each other. Each differing parity bit implies a token found in
    only one of the texts, which prunes most pairs.
    """
    max_diff_ratio = (1 - likeness.threshold) / (1 + likeness.threshold) + _ROUNDING
    hamming_sql = " + ".join(
        f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(PARITY_WORDS)
    )
    join_condition = f"""a.token = b.token AND a.component != b.component
        AND a.size <= b.reach AND b.size <= a.reach AND {hamming_sql} <= {max_diff_ratio!r}D * (a.size + b.size)"""
    probes = prefixes.filter("component != anchor").alias("a")
    joined = probes.join(
        prefixes.filter(candidate_filter).alias("b"), expr(join_condition)
    )
    endpoints = [struct(f"{side}.node", f"{side}.component") for side in "ab"]
    ordered = joined.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    pairs = ordered.select("low.*", "high.*").toDF(
        "a", "component_a", "b", "component_b"
    )
    return write_scratch_table(pairs.distinct(), "pairs")


def _sanitize_text(text: str) -> Column:
    return make_valid_utf8(null_to_empty(text))


def _apply_in_slices(func: Callable[..., pa.Array], *texts: pa.Array) -> pa.Array:
    slices = slice_by_size(
        sum(map(byte_lengths, texts)) + _BYTES_PER_ROW, _BYTES_AT_ONCE
    )
    return pa.concat_arrays(
        [func(*(column[rows] for column in texts)) for rows in slices]
    )


def _lsh_buckets(text: str, likeness: SimilarityConfig) -> Column:
    def compute_bucket_keys(texts: pa.Array) -> pa.Array:
        shingles = count_shingles(texts, likeness.shingle_words)
        signatures = dart_minhash.signatures(
            shingles, likeness.bands * likeness.coordinates_per_band
        )
        keys = dart_minhash.compute_band_keys(signatures, likeness.bands)
        return to_list_array(np.full(len(keys), likeness.bands), keys.ravel())

    @arrow_udf("array<bigint>")
    def buckets(texts: pa.Array) -> pa.Array:
        return _apply_in_slices(compute_bucket_keys, texts)

    return buckets(_sanitize_text(text))


def _shingle_tokens(text: str, likeness: SimilarityConfig) -> Column:
    def tokenize(texts: pa.Array) -> pa.Array:
        shingles = count_shingles(texts, likeness.shingle_words)
        token_lists = to_list_array(
            shingles.totals().astype(int), shingles.tokens().view(np.int64)
        )
        parity = to_list_array(
            np.full(len(token_lists), PARITY_WORDS), shingles.parities()
        )
        return pa.StructArray.from_arrays([token_lists, parity], ["tokens", "parity"])

    @arrow_udf("struct<tokens: array<bigint>, parity: array<bigint>>")
    def tokens(texts: pa.Array) -> pa.Array:
        return _apply_in_slices(tokenize, texts)

    return tokens(_sanitize_text(text))
