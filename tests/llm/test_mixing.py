"""Test that source mixtures meet capped targets with equal-sized, evenly interleaved blocks."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from feedweir.llm import mixing
from feedweir.llm.queries import source_mixture
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    prose,
    uses_python,
    split_words,
)
from tests.support import create_df, records, collect_sorted_tuples

WEIGHT_CYCLE = (5, 2, 1)
WEIGHT_FN = mixing.cyclic_weights(WEIGHT_CYCLE)


def reference_targets(sizes):
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: WEIGHT_CYCLE[n % 3] for n, name in enumerate(names)}
    capped = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(usage):
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = reference_targets(sizes)
    for row in usage:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(sampled_words[row["source"]] - row["target"]) <= 0.5
        assert 0 <= row["taken"] <= 3 * row["size"]


def test_plans_and_applies_mixture_on_edge_case_rows(awkward):
    mixture = mixing.plan_mixture(awkward, WEIGHT_FN, block_words=50)
    usage = records(mixture.usage())
    assert_meets_targets(usage)
    sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert Counter((row["doc_id"], row["size"]) for row in usage) == sizes
    assert not uses_python(mixture.usage())

    mixed_df = mixing.apply_mixture(awkward, mixture)
    expected_copies = Counter()
    for row in usage:
        expected_copies[row["doc_id"]] += row["size"] and int(
            row["taken"] / row["size"] + 0.5
        )
    assert mixed_df.columns == awkward.columns and mixed_df.subtract(awkward).isEmpty()
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id"))
        == expected_copies
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, "a", None), (2, " ", None, None, None)]]
)
def test_empty_or_blank_input_has_zero_usage(spark, rows):
    mixture = mixing.plan_mixture(documents(spark, rows), WEIGHT_FN)
    assert collect_sorted_tuples(mixture.usage(), "doc_id", "target", "taken") == [
        (row[0], 0, 0) for row in rows
    ]


def test_blocks_are_equal_sized_and_deterministic(spark, either_way):
    sources = ["hot", "hot", "hot", "é", "Z", None]
    rows = [(n, prose(n, 1 + n % 37), "en", sources[n % 6], 0) for n in range(240)]
    plans = [
        mixing.plan_mixture(documents(spark, ordered_rows), WEIGHT_FN, block_words=16)
        for ordered_rows in (rows, rows[::-1])
    ]
    assert_meets_targets(records(plans[0].usage()))
    columns = (
        "slot",
        "slot_offset",
        "source",
        "doc_id",
        "epoch",
        "first_word",
        "n_words",
    )
    spans, rerun_spans = (collect_sorted_tuples(plan.spans, *columns) for plan in plans)
    assert spans == rerun_spans
    slot_sizes = Counter()
    slot_sources = defaultdict(set)
    for slot, offset, source, *_, n_words in spans:
        assert offset == slot_sizes[slot]
        slot_sizes[slot] += n_words
        slot_sources[slot].add(source)
    assert max(map(len, slot_sources.values())) == 1
    assert (
        max(slot_sizes.values()) == 16
        and sum(size < 16 for size in slot_sizes.values()) <= 4
    )


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = {"a": 1500, "b": 400, "c": 97, None: 3}
    slots = collect_sorted_tuples(
        mixing.schedule_blocks(
            create_df(spark, block_counts.items(), "source string, blocks bigint")
        )
    )
    assert len({slot for slot, *_ in slots}) == len(slots) == 2000
    seen = Counter()
    for length, (_, source, block) in enumerate(slots, 1):
        assert block == seen[source]
        seen[source] += 1
        assert all(
            abs(seen[name] - length * count / 2000) < 5
            for name, count in block_counts.items()
        )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, prose(n, 10), "en", source, 0)
        for n, source in enumerate(["a", None, "c"] * 10)
    ]
    weights = mixing.named_weights({"a": 3.0, None: 1.0, "absent": 9.0})
    usage_df = mixing.plan_mixture(
        documents(spark, rows), weights, budget_share=0.4
    ).usage()
    assert collect_sorted_tuples(usage_df.groupBy("source").sum("taken")) == [
        (None, 30),
        ("a", 90),
        ("c", 0),
    ]


def test_mixture_meets_targets_on_stored_corpus(spark, corpus_dir):
    assert_meets_targets(records(source_mixture(spark, corpus_dir)))
