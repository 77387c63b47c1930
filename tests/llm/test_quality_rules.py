"""Test quality metrics against reference counts, and policies and ablations against failure bits."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from feedweir.llm import quality_rules as rules
from feedweir.llm.queries import quality_ledger
from feedweir.storage.scratch import write_scratch_table
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    get_physical_plan,
    prose,
    uses_python,
    split_words,
)
from tests.support import records, stored_rows, collect_sorted_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic low-quality texts, keyed by the rule each one fails.
LOW_QUALITY_TEXTS = {
    "few_words": prose(1, 19),
    "repeated_passages": f"{prose(2, 25)} {prose(2, 25)}",
    "many_symbols": prose(3).replace(" ", " | "),
    "few_letters": prose(4).replace(" ", "........ "),
    "shouting": prose(5).upper(),
    "short_words": " ".join(prose(6, 10)),
    "long_words": prose(7, 900).replace(" ", ""),
    "stuttering": " ".join(f"{word} {word} {word}" for word in prose(8).split()),
}


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_rows(awkward, no_documents):
    expected = Counter(reference_counts(*row[:2]) for row in make_edge_case_rows())
    assert (
        Counter(collect_sorted_tuples(rules.build_ledger(awkward), *BASE_COLUMNS))
        == expected
    )
    assert (
        collect_sorted_tuples(rules.compute_ablations(rules.build_ledger(no_documents)))
        == []
    )


def test_metrics_match_reference_on_overlapping_repeats(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(300)]
    expected = [reference_counts(*row) for row in enumerate(texts)]
    assert (
        collect_sorted_tuples(
            rules.build_ledger(create_documents_df(spark, texts)), *BASE_COLUMNS
        )
        == expected
    )


def test_each_low_quality_text_fails_expected_rule(spark):
    ledger_df = rules.build_ledger(
        create_documents_df(
            spark, [*LOW_QUALITY_TEXTS.values(), prose(8), prose(9, 20)]
        )
    )
    verdicts = collect_sorted_tuples(
        rules.apply_policy(ledger_df), "doc_id", "failed_rules", "kept"
    )
    assert [row[1:] for row in verdicts] == [
        (name, False) for name in LOW_QUALITY_TEXTS
    ] + 2 * [("", True)]
    assert (
        rules.apply_policy(ledger_df, rules.BASE_POLICY).filter("NOT kept").count() == 2
    )


def test_ablations_match_toggling_each_rule(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        prose(8),
        "SHORT AND LOUD",
        prose(9) + "\nagain" * 9,
    ]
    ledger_df = write_scratch_table(
        rules.build_ledger(create_documents_df(spark, texts)), "ledger"
    )
    failure_bits = [row["failure_bits"] for row in records(ledger_df)]
    report = {row["rule"]: row for row in records(rules.compute_ablations(ledger_df))}
    for rule in rules.RULES:
        masks = rules.STANDARD_POLICY.mask, rules.STANDARD_POLICY.mask ^ rule.mask
        before, after = (
            sum(not bits & mask for bits in failure_bits) for mask in masks
        )
        assert report[rule.name]["decided_documents"] == abs(after - before)
        assert report[rule.name]["failing"] == sum(
            bool(bits & rule.mask) for bits in failure_bits
        )
    assert report["shouting"]["overlap_bits"] & 1
    assert report["repeated_lines"]["decided_documents"] == 1


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        rules.ledger_entry("text", rules.BASE_RULES * 2)


def test_filter_preserves_columns_and_computes_metrics_once(awkward):
    filtered_df = rules.filter_by_policy(awkward)
    assert filtered_df.columns == awkward.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "entry") == [
        (n, "other") for n in (None, 0, 13, 14, 15, 15)
    ]
    assert get_physical_plan(filtered_df).count("Generate") == 1 and not uses_python(
        filtered_df
    )
    assert "regexp" not in next(
        line for line in get_physical_plan(filtered_df).split("\n") if "Filter" in line
    )


def test_rejects_only_low_quality_documents_in_stored_corpus(spark, corpus_dir):
    ledger_df = quality_ledger(spark, corpus_dir)
    rows = stored_rows(corpus_dir, "documents")
    assert collect_sorted_tuples(ledger_df, *BASE_COLUMNS) == sorted(
        reference_counts(row["doc_id"], row["text"]) for row in rows
    )
    verdicts = {row["doc_id"]: row for row in records(ledger_df)}
    for label in stored_rows(corpus_dir, "labels"):
        verdict = verdicts[label["doc_id"]]
        assert verdict["kept"] == (label["quality"] == 1 and not verdict["base_failed"])
