"""Test exact matching of license phrases and fuzzy matching of license notices."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from feedweir.llm.license_templates import BASE_PHRASES, NOTICES, exact_phrase
from feedweir.llm.licenses import scan_licenses
from feedweir.llm.queries import license_findings
from tests.llm.corpora import make_edge_case_rows, documents, create_documents_df, prose
from tests.support import capture_scans, stored_rows, collect_sorted_tuples


def reference_phrase_search(text):
    """Return the word count and the start index and label of each base phrase match."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, template.label)
        for template in BASE_PHRASES
        for phrase_words in [template.text.split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    return len(words), tuple(sorted(matches))


def test_phrase_search_matches_reference_on_edge_case_and_random_rows(spark):
    rng = random.Random(0)
    fragments = (
        "CC cc BY by- MIT license License_ licenseé GNU general public apache".split()
    )
    fragments.append("gnu\ngeneral")
    rows = make_edge_case_rows()
    rows += [
        (n, " ".join(rng.choices(fragments, k=60)), None, None, None)
        for n in range(200)
    ]
    rows += 2 * [(None, "cc by cc by GNU General Public License", None, None, None)]
    actual = Counter(
        (doc_id, n_words, tuple((span["first_word"], span["label"]) for span in spans))
        for doc_id, n_words, spans in scan_licenses(
            documents(spark, rows), BASE_PHRASES
        ).collect()
    )
    assert actual == Counter(
        (doc_id, *reference_phrase_search(text)) for doc_id, text, *_ in rows
    )


def test_each_notice_matches_only_its_own_template(spark):
    texts = [
        f"{prose(n, 30)} {template.text} {prose(n, 9)}"
        for n, template in enumerate(NOTICES)
    ]
    for doc_id, n_words, (span,) in collect_sorted_tuples(
        scan_licenses(create_documents_df(spark, texts), NOTICES)
    ):
        assert (span["label"], span["similarity"]) == (NOTICES[doc_id].label, 1)
        assert (span["first_word"], span["last_word"]) == (30, n_words - 10)


def test_notice_matching_tolerates_edits_but_not_reordering_or_truncation(spark):
    words = NOTICES[0].text.split()
    edited = [*words[:12], "or", "any", "company", *words[12:30], *words[32:]]
    reordered = [*words[36:], *words[24:36], *words[12:24], *words[:12]]
    texts = map(" ".join, (edited, words * 2, reordered, words[:20]))
    matches = [
        spans
        for _, _, spans in collect_sorted_tuples(
            scan_licenses(create_documents_df(spark, texts))
        )
    ]
    assert list(map(len, matches)) == [1, 2, 0, 0]
    assert 0.9 < matches[0][0]["similarity"] < 1 and matches[0][0]["first_word"] == 0


def test_handles_empty_input_and_rejects_short_templates(no_documents):
    assert collect_sorted_tuples(scan_licenses(no_documents)) == []
    with pytest.raises(ValueError, match="too few words"):
        scan_licenses(no_documents, [exact_phrase("mit", "MIT")])


def test_counts_words_per_row_with_null_and_duplicate_ids(spark):
    texts = [
        None,
        "",
        "?!",
        "mit",
        "MIT license",
        "see the MIT license",
        "cc by nc",
        "İ \u212a ß",
    ]
    texts += [f"a{chr(code)}b" for code in range(256)]
    rows = [
        (doc_id, text, None, None, None) for doc_id in (None, 1, 1) for text in texts
    ]
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, rows)), "doc_id", "n_words"
    )
    assert Counter(actual) == Counter(
        (doc_id, reference_phrase_search(text)[0]) for doc_id, text, *_ in rows
    )


def test_scans_input_once(spark, tmp_path):
    path = str(tmp_path / "documents")
    create_documents_df(spark, ["under the MIT license", prose(1), None]).write.parquet(
        path
    )
    scans = capture_scans(
        spark, lambda: collect_sorted_tuples(scan_licenses(spark.read.parquet(path)))
    )
    assert [row_count for _, row_count in scans] == [3]


def test_license_findings_match_reference_on_stored_corpus(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(corpus_dir, "documents")}
    findings = collect_sorted_tuples(license_findings(spark, corpus_dir))
    assert len(findings) == len(texts)
    for doc_id, *base_values, labels, score in findings:
        n_words, matches = reference_phrase_search(texts[doc_id])
        starts = [start for start, _ in matches] or [None]
        base_labels = {label for _, label in matches}
        assert base_values == [
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(base_labels)),
        ]
        assert base_labels <= set(labels.split(",")) and score == bool(labels)
        assert ("cc-by-nc" in labels) == ("CC BY-NC" in texts[doc_id])
