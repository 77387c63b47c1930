"""Tests that each corpus pipeline stage is applied, on both typical and edge-case input."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from feedweir.llm.sentence_pieces import PieceModel
from feedweir.sources.tables import get_table_path
from feedweir.storage.scratch import write_scratch_table
from tests.llm.corpora import documents, prose, replace_words
from tests.support import collect_sorted_tuples

EXPECTED_ROW_COUNTS = {
    "quality_rules": 6,
    "near_dedup": 14,
    "secret_scan": 20,
    # 11 rows from small sources are upsampled 3x, and 2 rows fill the large source's quota.
    "source_mixing": 35,
    "sentencepiece": 20,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(
    spark, awkward, no_documents, name, stage
):
    result = write_scratch_table(stage(spark, awkward, "unused"), name)
    assert result.count() == EXPECTED_ROW_COUNTS[name]
    assert stage is corpus_pipeline.tokenize or result.dtypes == awkward.dtypes
    assert stage(spark, no_documents, "unused").count() == 0


def test_pipeline_end_to_end(spark, tmp_path):
    texts = {n: prose(n) for n in range(15)}
    # The token is a fake credential created for this test.
    secret_template = prose(15, 117) + ' token = "{}"'
    texts[15] = secret_template.format("9f2c41d07be6a3558e10c4f7d2b96a0e3c57f1a8")
    rejected_texts = [
        "too short",
        prose(21).upper(),
        prose(1),
        replace_words(prose(2), [9]),
    ]
    indexed_texts = enumerate([*texts.values(), *rejected_texts])
    rows = [
        (n, text, "en", "large" if n < 15 else "Rare", len(text))
        for n, text in indexed_texts
    ]
    documents(spark, rows).write.parquet(get_table_path(tmp_path, "documents"))

    encoded = collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path)))
    decode = PieceModel.load().processor.decode
    texts[15] = secret_template.format("[REDACTED]")
    assert all(
        decode(ids) == texts[doc_id] and len(ids) == count
        for doc_id, ids, count, _ in encoded
    )
    copy_counts = Counter(doc_id for doc_id, *_ in encoded)
    assert copy_counts.pop(15) == 3 and list(copy_counts.values()) == [1] * 13
