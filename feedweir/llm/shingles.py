"""Compute word shingles for a batch of texts as 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedweir.llm.arrays import enumerate_runs, lengths_to_offsets, splitmix64

PARITY_WORDS = 16


class WeightedSetBatch(NamedTuple):
    """Weighted sets as parallel arrays of set index (``owner``), ``element`` and ``weight``."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owner, self.weight)

    def tokens(self) -> np.ndarray:
        """Expand to unweighted sets, with one distinct hash per unit of integer weight."""
        element_idx, occurrence = enumerate_runs(self.weight)
        return splitmix64(self.element[element_idx] + occurrence.view(np.uint64))

    def parities(self) -> np.ndarray:
        """Return a parity bitmap per set, as 64-bit words. Each token flips the bit it hashes to."""
        n_bits = 64 * PARITY_WORDS
        n_sets = self.owner[-1] + 1
        bit_idx = (
            np.repeat(self.owner, self.weight) * n_bits
            + self.tokens().view(np.int64) % n_bits
        )
        return np.packbits(np.bincount(bit_idx, minlength=n_sets * n_bits) % 2).view(
            np.int64
        )


def count_shingles(texts: pa.Array, width: int) -> WeightedSetBatch:
    """Return each text's ``width``-word shingles, weighted by frequency. Texts must not be null.

    Words are split on ASCII whitespace and lowercased. A text with fewer than ``width`` words,
    including an empty one, yields a single shingle.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    dict_encoded = words.flatten().dictionary_encode()
    vocab = (
        pc.utf8_lower(dict_encoded.dictionary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)

    # Zero-pad each text so that its shingles do not cross into the next one.
    n_words = words.value_lengths().to_numpy()
    pad_positions = np.repeat(lengths_to_offsets(n_words)[1:], width - 1)
    padded = np.insert(hashes[dict_encoded.indices.to_numpy()], pad_positions, 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes = splitmix64(
            window_hashes ^ padded[shift : shift + len(window_hashes)]
        )

    n_shingles = np.maximum(n_words - width + 1, 1)
    text_idx, position = enumerate_runs(n_shingles)
    shingles = window_hashes[
        lengths_to_offsets(n_words + width - 1)[text_idx] + position
    ]
    offsets = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    return WeightedSetBatch(
        text_idx[starts], shingles[starts], np.diff(starts, append=len(shingles))
    )


def weighted_jaccard(left: pa.Array, right: pa.Array, width: int) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of the shingles of each pair of texts."""
    dict_encoded = pa.concat_arrays([left, right]).dictionary_encode()
    sets = count_shingles(dict_encoded.dictionary, width)
    tokens = np.split(
        sets.tokens(), lengths_to_offsets(sets.totals().astype(int))[1:-1]
    )
    pairs = dict_encoded.indices.to_numpy().reshape(2, -1)
    overlap = [
        len(np.intersect1d(tokens[a], tokens[b], assume_unique=True))
        for a, b in pairs.T
    ]
    return overlap / (sets.totals()[pairs].sum(axis=0) - overlap)
