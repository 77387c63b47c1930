"""Tests that fingerprints depend only on the multiset of paragraphs and are additive."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import concat_ws, lit

from feedweir.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    remove_paragraphs,
    add_paragraphs,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    prose,
    uses_python,
)
from tests.support import create_df, collect_sorted_tuples


def make_twenty_lines(start_seed):
    return "\n".join(prose(seed, 12) for seed in range(start_seed, start_seed + 20))


def test_fingerprints_match_iff_paragraph_multisets_match(awkward, no_documents):
    fingerprinted_df = awkward.withColumn("print", fingerprint("text"))
    rows = collect_sorted_tuples(fingerprinted_df, "text", "print")
    assert len(rows) == len(make_edge_case_rows()) and not uses_python(fingerprinted_df)

    def to_multiset(text):
        return Counter(filter(None, (text or "").replace("\r", "\n").split("\n")))

    for text, digest in rows:
        assert len(digest) == 512 and (set(digest) == {"0"}) == (not to_multiset(text))
        for other_text, other_digest in rows:
            assert (digest == other_digest) == (
                to_multiset(text) == to_multiset(other_text)
            )
    assert collect_sorted_tuples(no_documents.select(fingerprint("text"))) == []


def test_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nc", "c\n\na\r\nb\n", "a\nb\nc\na", "a\nb\nc\na\na", "a\nb\nC"]
    fingerprints = collect_sorted_tuples(
        create_documents_df(spark, texts).select("doc_id", fingerprint("text"))
    )
    assert (
        fingerprints[0][1] == fingerprints[1][1]
        and len({digest for _, digest in fingerprints}) == 4
    )


def test_incremental_updates_match_rehashing_even_on_lane_overflow(spark):
    rows = [("a\nb", "c\na"), ("", "a"), ("a", None), ("x\n" * 70_000, "x\n" * 70_000)]
    pairs = create_df(spark, rows, "old string, more string")
    old = fingerprint("old")
    new = fingerprint(concat_ws("\n", "old", "more"))
    matches_rehash = (add_paragraphs(old, "more") == new) & (
        remove_paragraphs(new, "more") == old
    )
    null_fingerprint = lit(None).cast("string")
    checks = pairs.select(
        matches_rehash,
        add_paragraphs(null_fingerprint, "more"),
        estimate_similarity(null_fingerprint, old),
    )
    assert collect_sorted_tuples(checks.toDF("a", "b", "c")) == [
        (True, None, None)
    ] * len(rows)


@pytest.mark.parametrize("shared", [0, 5, 15, 20])
def test_similarity_approximates_jaccard_index(spark, shared):
    rows = [
        (make_twenty_lines(n), make_twenty_lines(n + 20 - shared))
        for n in range(0, 6000, 100)
    ]
    pairs = create_df(spark, rows, "a string, b string")
    scores = [
        score
        for (score,) in collect_sorted_tuples(
            pairs.select(estimate_similarity(fingerprint("a"), fingerprint("b")))
        )
    ]
    assert 0 <= scores[0] <= scores[-1] <= 1
    assert sum(scores) / len(scores) == pytest.approx(shared / (40 - shared), abs=0.04)
