"""Test that encoding deduplicated chunks matches SentencePiece's token IDs for the full text."""

from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest

from feedweir.llm import sentence_pieces
from feedweir.llm.queries import token_round_trip
from feedweir.llm.sentence_pieces import PieceModel, decode, encode
from tests.llm.corpora import make_edge_case_rows, create_documents_df
from tests.support import create_df, stored_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def encode_full_text(model, text):
    return model.processor.encode(text or "", add_bos=True, add_eos=True)


@pytest.mark.parametrize("block_bytes", [100, sentence_pieces.BLOCK_BYTES])
def test_round_trip_matches_reference_on_edge_case_rows(awkward, model, block_bytes):
    encoded_df = encode(awkward, model, ["ids", "decoded"], block_bytes)
    assert encoded_df.filter(decode("ids", model) != encoded_df["decoded"]).isEmpty()
    reference_rows = [
        (doc_id, encode_full_text(model, text))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, tuple(ids), model.processor.decode(ids))
        for doc_id, ids in reference_rows
    ]
    assert Counter(
        (doc_id, tuple(ids), text)
        for doc_id, ids, text in collect_sorted_tuples(encoded_df)
    ) == Counter(expected)


def test_encoding_matches_reference_with_random_whitespace(spark, model):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "ing",
        "é",
        "語",
        "9",
        ".",
        "́",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(600)]
    expected = [
        (doc_id, encode_full_text(model, text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(
            encode(create_documents_df(spark, texts), model, block_bytes=2000)
        )
        == expected
    )


def test_handles_empty_and_null_input(spark, no_documents, model):
    assert collect_sorted_tuples(encode(no_documents, model)) == []
    assert collect_sorted_tuples(
        encode(create_documents_df(spark, [None, ""]), model)
    ) == [(0, [1, 2]), (1, [1, 2])]
    empty_ids_df = create_df(spark, [(None,), ([],)], "ids array<int>")
    assert collect_sorted_tuples(empty_ids_df.select(decode("ids", model))) == [
        ("",),
        ("",),
    ]


def test_cache_segments_each_chunk_once(model, monkeypatch):
    segmented_chunks = []
    original_segment = model.segment
    monkeypatch.setattr(
        model,
        "segment",
        lambda chunks: segmented_chunks.extend(chunks.to_pylist())
        or original_segment(chunks),
    )
    cache = sentence_pieces._ChunkCache(model)
    cache.ids_of(pa.array([" a", " b", " a"]))
    actual = cache.ids_of(pa.array([" c", " b"]))
    assert segmented_chunks == [" a", " b", " c"]
    assert actual.to_pylist() == model.processor.encode(["c", "b"])


def test_rejects_model_with_pieces_crossing_word_boundaries(model, tmp_path):
    # Deliberately move one piece's word-boundary marker from its start to its end.
    piece, invalid_piece = (b"\x0a\x06" + text.encode() for text in ("▁the", "the▁"))
    model_path = tmp_path / "crossing.model"
    model_path.write_bytes(
        model.processor.serialized_model_proto().replace(piece, invalid_piece)
    )
    with pytest.raises(ValueError, match="on its own"):
        PieceModel.load(str(model_path))


def test_digests_match_reference_on_stored_corpus(spark, corpus_dir, model):
    def compute_digests(row):
        ids = encode_full_text(model, row["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            model.processor.decode(ids).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = sorted(map(compute_digests, stored_rows(corpus_dir, "documents")))
    assert collect_sorted_tuples(token_round_trip(spark, corpus_dir)) == expected
