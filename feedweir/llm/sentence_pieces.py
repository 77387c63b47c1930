"""SentencePiece encoding via a lookup table of the corpus's distinct chunks, and decoding.

A *chunk* is a word with its leading whitespace markers. If no piece crosses a chunk boundary, a
text's token ids are the concatenation of its chunks' ids. Encoding therefore has three steps:

1. Dictionary-encode each block of documents into its distinct chunks and their positions.
2. Hash-partition the distinct chunks of all blocks into buckets, and tokenize each exactly once.
3. Join the ids back to their blocks, without shuffling the blocks, and reassemble them by position.

A frequent word is shuffled once per block, so it is not a hot key. Chunks and ids are packed into
one row per block and bucket; a row per word would shuffle several times the size of the corpus.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedweir.llm.arrays import (
    to_list_array,
    byte_lengths,
    lengths_to_offsets,
    slice_by_size,
)
from feedweir.llm.columns import null_to_empty
from feedweir.session import shuffle_partitions
from feedweir.storage.scratch import write_bucketed_scratch_table

MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 16 * 2**20

_PACKED_BYTES_PER_BATCH = 2 * 2**20
_CHUNKS_PER_BATCH = 25_000
_PROBE = " Two  words,\nthen 3 more. "

# Each block has one layout row with a null bucket, plus one row per bucket its chunks hash to.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.string(),
        "bucket": pa.int32(),
        "chunks": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "positions": pa.binary(),
        "order": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"block": pa.string(), "bucket": pa.int32(), "ids": pa.binary()}
)
_OUTPUT_TYPES = {
    "ids": pa.list_(pa.int32()),
    "packed_ids": pa.binary(),
    "decoded": pa.string(),
}


class PieceModel:
    """A SentencePiece model whose pieces never cross a marker. Serialized in task closures."""

    def __init__(self, serialized: bytes) -> None:
        self._serialized = serialized
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self._lone_marker = self.processor.encode("a ")[
            len(self.processor.encode("a")) :
        ]

    def __reduce__(self) -> tuple[type[PieceModel], tuple[bytes]]:
        return PieceModel, (self._serialized,)

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load and validate the model at ``path``, by default the 32k one in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        model = cls(file.read_bytes())
        pieces = map(
            model.processor.id_to_piece, range(model.processor.get_piece_size())
        )
        crosses_marker = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        chunked_ids = model.segment(
            pa.array(re.findall(" +[^ ]*", f" {_PROBE}"))
        ).flatten()
        if crosses_marker or chunked_ids.to_pylist() != model.processor.encode(_PROBE):
            raise ValueError(f"{file} does not segment each marked word on its own")
        return model

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize each chunk, dropping its first space because SentencePiece adds that marker."""
        batches = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            words = [
                chunk[1:]
                for chunk in chunks[start : start + _CHUNKS_PER_BATCH].to_pylist()
            ]
            encoded = zip(
                words, self.processor.encode(words, num_threads=1), strict=True
            )
            id_lists = [ids if word else self._lone_marker for word, ids in encoded]
            flat_ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
            batches.append(
                to_list_array(np.fromiter(map(len, id_lists), np.int64), flat_ids)
            )
        return pa.concat_arrays(batches)

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null is treated as an empty list."""
        id_lists = (
            row.values.to_numpy().tolist() if row.is_valid else [] for row in rows
        )
        return pa.array(
            (self.processor.decode(ids) if ids else "" for ids in id_lists), pa.string()
        )


def encode(
    documents: DataFrame,
    model: PieceModel,
    formats: Sequence[str] = ("ids",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with the token ids of its full ``text``, wrapped in BOS and EOS ids.

    ``formats`` selects the output columns: ``ids`` as an array, ``packed_ids`` as little-endian
    32-bit integers for a training data loader, and ``decoded``, the text that the ids decode to.

    A null or empty text yields only BOS and EOS, and a text over ``block_bytes`` gets its own
    block. Each input row yields one output row, including null ids and duplicates; empty input
    yields no rows. Other columns are not read. There is one bucket per shuffle partition, and a
    task holds one bucket's lookup table at a time.
    """
    n_buckets = shuffle_partitions(documents.sparkSession)
    schema = pa.schema(
        {"doc_id": pa.int64()} | {fmt: _OUTPUT_TYPES[fmt] for fmt in formats}
    )

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(byte_lengths(batch["text"]), block_bytes):
                yield _index_block(batch[row_slice], n_buckets)
                _release_unused_memory()

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _ChunkCache(model)
        for batch in batches:
            for row_slice in slice_by_size(
                byte_lengths(batch["chunks"]), _PACKED_BYTES_PER_BATCH
            ):
                yield _encode_requests(batch[row_slice], cache)

    def reassemble_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                for doc_ids, ids in _reassemble_block(model, **block.as_py()):
                    columns = [
                        doc_ids,
                        *(_format_output(ids, fmt, model) for fmt in formats),
                    ]
                    yield pa.record_batch(columns, schema=schema)
                _release_unused_memory()

    texts = documents.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    indexed = texts.mapInArrow(index_blocks, from_arrow_schema(_BLOCK_SCHEMA))
    # Materialize the blocks so that a task retry cannot change their boundaries.
    blocks = write_bucketed_scratch_table(indexed, "chunks", "block")
    requests = blocks.where("bucket IS NOT NULL").select("block", "bucket", "chunks")
    layouts = blocks.where("bucket IS NULL").select(
        "block", "doc_ids", "positions", "order"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        encode_bucket, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    ordered_ids = sort_array(collect_list(struct("bucket", "ids")))["ids"].alias(
        "answers"
    )
    joined = layouts.join(
        responses.groupBy("block").agg(ordered_ids).hint("merge"), "block", "left"
    )
    return joined.drop("block").mapInArrow(reassemble_blocks, from_arrow_schema(schema))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text. Null is treated as an empty array."""

    @arrow_udf("string")
    def decode_udf(rows: pa.Array) -> pa.Array:
        return model.decode(rows)

    return decode_udf(ids)


class _ChunkCache:
    """A cache of token ids for the distinct chunks seen in one bucket."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._chunks = pa.array([], pa.string())
        self._ids = model.segment(self._chunks)

    def ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk, tokenizing any that are not yet cached."""
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._model.segment(self._chunks[n_cached:])]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])


def _split_chunks(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the chunk count per text and all chunks in order, with markers replaced by spaces."""
    normalized = pc.replace_substring(texts.cast(pa.string()), MARKER, " ")
    prefix = pc.if_else(pc.equal(normalized, ""), "", " ")
    lengths, data = _to_bytes(pc.binary_join_element_wise(prefix, normalized, ""))
    text_offsets = lengths_to_offsets(lengths)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return np.diff(np.searchsorted(offsets, text_offsets)), _to_strings(
        np.diff(offsets), data
    )


def _index_block(documents: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Dictionary-encode a block's chunks by first occurrence; ``order`` maps codes to buckets."""
    counts, chunks = _split_chunks(documents["text"])
    dict_encoded = chunks.dictionary_encode()
    distinct = dict_encoded.dictionary
    codes = dict_encoded.indices.to_numpy() + 1
    hashes = map(
        xxhash.xxh32_intdigest,
        distinct.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    bucket_ids = (np.fromiter(hashes, np.int64) % n_buckets).astype(np.int32)
    # A first occurrence always takes the next code, so store it as 0, which compresses better.
    codes[np.diff(np.maximum.accumulate(codes), prepend=np.int32(0)) > 0] = 0
    layout = {"positions": _pack(counts, codes), "order": _pack(counts[:0], bucket_ids)}

    block_id = uuid.uuid4().hex
    distinct = distinct.take(np.argsort(bucket_ids, stable=True))
    rows = [{"block": block_id, "doc_ids": documents["doc_id"].to_pylist(), **layout}]
    used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    for bucket, start, size in zip(
        used_buckets, lengths_to_offsets(sizes), sizes, strict=False
    ):
        packed = _pack(*_to_bytes(distinct[start : start + size]))
        rows.append({"block": block_id, "bucket": bucket, "chunks": packed})
    return pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def _encode_requests(requests: pa.RecordBatch, cache: _ChunkCache) -> pa.RecordBatch:
    chunks = [
        _to_strings(*_unpack(packed, np.uint8))
        for packed in requests["chunks"].to_pylist()
    ]
    encoded = to_list_array(
        np.array([len(part) for part in chunks]), cache.ids_of(pa.concat_arrays(chunks))
    )
    id_lists = (row.values for row in encoded)
    packed = [
        _pack(ids.value_lengths().to_numpy(), ids.flatten().to_numpy())
        for ids in id_lists
    ]
    return pa.record_batch(
        [requests["block"], requests["bucket"], packed], schema=_RESPONSE_SCHEMA
    )


def _reassemble_block(
    model: PieceModel,
    doc_ids: list,
    positions: bytes,
    order: bytes,
    answers: list[bytes] | None,
) -> Iterator[tuple[list, pa.ListArray]]:
    bos_eos = pa.array(
        [[model.processor.bos_id()], [model.processor.eos_id()]], pa.list_(pa.int32())
    )
    lookup = pa.concat_arrays(
        [*(to_list_array(*_unpack(ids, np.int32)) for ids in answers or []), bos_eos]
    )
    code_to_row = np.argsort(np.argsort(_unpack(order, np.int32)[1], stable=True))
    counts, codes = _unpack(positions, np.int32)
    codes = np.where(codes, codes, np.cumsum(codes == 0, dtype=np.int32))
    offsets = lengths_to_offsets(counts)
    bos_eos_rows = [len(lookup) - 2, len(lookup) - 1]
    for doc_slice in slice_by_size(counts, _CHUNKS_PER_BATCH):
        chunk_rows = code_to_row[
            codes[offsets[doc_slice.start] : offsets[doc_slice.stop]] - 1
        ]
        bounds = np.repeat(lengths_to_offsets(counts[doc_slice]), 2)[1:-1]
        token_ids = lookup.take(
            np.insert(chunk_rows, bounds, np.resize(bos_eos_rows, len(bounds)))
        )
        token_offsets = token_ids.offsets.take(
            lengths_to_offsets(counts[doc_slice] + 2)
        )
        yield doc_ids[doc_slice], pa.ListArray.from_arrays(
            token_offsets, token_ids.values
        )


def _format_output(ids: pa.ListArray, fmt: str, model: PieceModel) -> pa.Array:
    if fmt == "packed_ids":
        return pa.array([row.values.to_numpy().astype("<u4").tobytes() for row in ids])
    return model.decode(ids) if fmt == "decoded" else ids


def _release_unused_memory() -> None:
    """Release freed memory held by Arrow's pool, which adds up across an executor's workers."""
    pa.default_memory_pool().release_unused()


def _to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.diff(offsets), np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _to_strings(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _pack(lengths: np.ndarray, values: np.ndarray) -> bytes:
    """Compress a ragged integer array, split into byte planes since the high bytes rarely vary."""
    arrays = (lengths.astype(np.int32), values)
    planes = (
        array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes() for array in arrays
    )
    return zstandard.compress(b"".join([len(lengths).to_bytes(4), *planes]))


def _unpack(
    packed: bytes, value_type: type[np.integer]
) -> tuple[np.ndarray, np.ndarray]:
    def merge_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
        return planes.reshape(dtype.itemsize, -1).T.ravel().view(dtype)

    raw = zstandard.decompress(packed)
    lengths, values = np.split(
        np.frombuffer(raw, np.uint8)[4:], [4 * int.from_bytes(raw[:4])]
    )
    return merge_planes(lengths, np.dtype(np.int32)), merge_planes(
        values, np.dtype(value_type)
    )
