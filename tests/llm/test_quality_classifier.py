"""Test that the sparse rule ensemble trains only on supplied labels and generalizes to unseen text."""

from __future__ import annotations

import pytest

from feedweir.llm.quality_classifier import fit_rule_ensemble
from feedweir.llm.queries import quality_scores
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    prose,
    uses_python,
)
from tests.support import create_df, records, stored_rows, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def made_up_text(number):
    """Generate synthetic text. Every third text is low quality: uppercase or symbol-heavy."""
    text = prose(number, 30 + number % 50)
    return (
        text
        if number % 3
        else text.upper() if number % 2 else text.replace(" ", "### ")
    )


def test_rule_ensemble_generalizes_and_is_deterministic(spark, awkward):
    documents_df = create_documents_df(spark, map(made_up_text, range(450)))
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (9999, 0),
    ]
    model = fit_rule_ensemble(
        documents_df, create_df(spark, labels, LABEL_SCHEMA), max_training_rows=200
    )
    assert any("capital_share" in line for line in model.describe())
    scored_df = model.with_scores(documents_df)
    assert scored_df.columns == documents_df.columns and not uses_python(scored_df)
    assert all(
        (score >= 0.7) == (n % 3 > 0)
        for n, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    )

    reversed_labels_df = create_df(spark, labels[::-1], LABEL_SCHEMA)
    assert (
        fit_rule_ensemble(
            documents_df.repartition(5), reversed_labels_df, max_training_rows=200
        )
        == model
    )

    scores = dict(collect_sorted_tuples(model.with_scores(awkward), "text", "score"))
    assert scores[None] == scores[""] and all(
        0 < score < 1 for score in scores.values()
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 1 / 2), ([(15, 1)], 3 / 4), ([(4, 0), (4, 1), (5, None)], 1 / 3)],
)
def test_scores_are_constant_without_both_classes(spark, awkward, labels, expected):
    model = fit_rule_ensemble(awkward, create_df(spark, labels, LABEL_SCHEMA))
    scores = [
        score for (score,) in collect_sorted_tuples(model.with_scores(awkward), "score")
    ]
    assert scores == pytest.approx([expected] * len(make_edge_case_rows()))


def test_empty_input_returns_no_rows(spark, no_documents):
    model = fit_rule_ensemble(
        no_documents, create_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA)
    )
    assert collect_sorted_tuples(model.with_scores(no_documents)) == []


def test_held_out_accuracy_on_stored_corpus(spark, corpus_dir):
    scored_by_id = {
        row["doc_id"]: row for row in records(quality_scores(spark, corpus_dir))
    }
    held_out = [
        row
        for row in stored_rows(corpus_dir, "labels")
        if scored_by_id[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predictions = [
            scored_by_id[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0
