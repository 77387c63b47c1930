"""Test DartMinHash similarity estimates and near-duplicate clusters against exact results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedweir.llm import near_duplicates
from feedweir.llm.dart_minhash import signatures
from feedweir.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from feedweir.llm.queries import near_duplicate_classes
from feedweir.llm.shingles import WeightedSetBatch, weighted_jaccard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    replace_words,
    split_words,
)
from tests.support import stored_rows, collect_sorted_tuples


def count_shingles(text):
    words = [word.lower() for word in split_words(text)]
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts):
    shingle_counts = [count_shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(shingle_counts):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    labels = list(range(len(texts)))
    for a, b in {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }:
        if (
            labels[a] != labels[b]
            and jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)]


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 900), (40, 0.01), (40, 3), (9000, 2)]
)
def test_signature_match_rate_estimates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    weights = rng.uniform(0.1, 1, (2, elements)) * scale
    hashes = rng.integers(0, 2**64, elements, np.uint64)
    batch = WeightedSetBatch(
        np.repeat([0, 1], elements), np.tile(hashes, 2), weights.ravel()
    )
    first, second = signatures(batch, 4000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(first == second) == pytest.approx(similarity, abs=0.03)
    unbatched = signatures(
        WeightedSetBatch(np.zeros(elements, int), hashes, weights[1]), 4000
    )
    assert np.isfinite(second).all() and (unbatched[0] == second).all()


def test_weighted_jaccard_matches_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "ha " * 44,
        "ONE",
        "a b c d e",
        "a b c d e f",
    ]
    left_texts, right_texts = zip(*combinations(texts, 2), strict=True)
    shingles = {text: count_shingles(text) for text in texts}
    expected = [
        jaccard(shingles[a], shingles[b])
        for a, b in zip(left_texts, right_texts, strict=True)
    ]
    assert (
        weighted_jaccard(pa.array(left_texts), pa.array(right_texts), 5).tolist()
        == expected
    )


def test_clusters_and_deduplicates_edge_case_rows(awkward, no_documents):
    expected = [
        (None, None, 1),
        (None, 0, 5),
        (0, 0, 1),
        *((n, 0, 5) for n in range(4)),
    ]
    expected += [
        *((n, n, 1) for n in range(4, 14)),
        (14, 14, 3),
        (15, 14, 3),
        (15, 14, 3),
    ]
    assert collect_sorted_tuples(find_duplicate_clusters(awkward)) == expected
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "identity") == [
        (n, "other") for n in (None, 0, 0, *range(4, 15))
    ]
    assert collect_sorted_tuples(find_duplicate_clusters(no_documents)) == []


def test_clusters_match_brute_force_near_similarity_threshold(spark):
    rng, texts = random.Random(0), []
    for seed in range(12):
        variants = [prose(seed, 150)]
        for step in range(24):
            positions = rng.sample(range(150), rng.randint(1, 5))
            variants.append(
                replace_words(rng.choice(variants), positions, f"step{step}x")
            )
        texts += variants
    # This pair is exactly at the threshold: 80 of 100 shingles are shared.
    texts += [prose(99, 104), " ".join(split_words(prose(99, 104))[:84])]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 30 < len({label for _, label, _ in expected}) < 200
    assert (
        collect_sorted_tuples(
            find_duplicate_clusters(create_documents_df(spark, texts))
        )
        == expected
    )


def test_large_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    near_copies = [
        replace_words(prose(0, 200), [n % 200], f"copy{n}x") for n in range(1000)
    ]
    shared_prefix_texts = [f"{prose(1, 160)} {prose(n, 30)}" for n in range(2, 1002)]
    pair_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda pairs_df, *args: pair_counts.append(pairs_df.distinct().count())
        or original_verify(pairs_df, *args),
    )
    clusters_df = find_duplicate_clusters(
        create_documents_df(spark, near_copies + shared_prefix_texts)
    )
    assert Counter(collect_sorted_tuples(clusters_df, "class_size")) == {
        (1000,): 1000,
        (1,): 1000,
    }
    assert sum(pair_counts) < 20 * 2000


def test_clusters_match_brute_force_on_stored_corpus(spark, corpus_dir):
    rows = sorted(stored_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"])
    expected = brute_force_clusters([row["text"] for row in rows])
    assert collect_sorted_tuples(near_duplicate_classes(spark, corpus_dir)) == expected
