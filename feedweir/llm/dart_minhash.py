"""DartMinHash signatures of weighted sets (Christiani, 2020).

For each element, hashing generates points ("darts") in the (weight, rank) plane at a density of one
per unit area. A dart hits a set if its weight coordinate is below that element's weight in the set.
Each dart is also hashed to a signature bucket, and each bucket keeps its lowest-ranked hit. Two
sets match in a bucket with probability equal to their weighted Jaccard similarity.

Darts are only generated up to a rank limit that is likely to fill every bucket. For ``k`` buckets,
the cost is therefore the set size *plus* ``k log k``, whereas the cost of standard MinHash is
multiplicative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from feedweir.llm.arrays import enumerate_runs, splitmix64
from feedweir.llm.shingles import WeightedSetBatch

# Poisson(1) CDF: the probability that a unit-area cell contains at most 0, 1, 2 ... darts.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)])


def required_dart_count(num_hashes: int) -> float:
    """Return the number of darts needed to fill every bucket with a probability of about 7/8."""
    return num_hashes * (math.log(num_hashes) + 2)


def signatures(sets: WeightedSetBatch, num_hashes: int) -> np.ndarray:
    """Compute one signature row per set, holding the minimum dart rank in each bucket.

    The rank also identifies the dart. Weights may be any positive numbers, and every set must be
    non-empty.
    """
    rank_limit = required_dart_count(num_hashes) / sets.totals()
    min_ranks = np.full((len(rank_limit), num_hashes), np.inf)
    while len(sets.owner):
        for set_idx, dart_hash, rank in _iter_dart_hits(sets, rank_limit[sets.owner]):
            bucket = (dart_hash % np.uint64(num_hashes)).view(np.int64)
            np.minimum.at(min_ranks.ravel(), set_idx * num_hashes + bucket, rank)
        retry_mask = np.isinf(min_ranks).any(axis=1)[sets.owner]
        sets, rank_limit = (
            WeightedSetBatch(*(array[retry_mask] for array in sets)),
            2 * rank_limit,
        )
    return min_ranks


def compute_band_keys(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key per set and band. Sets share a key if the entire band matches."""
    banded = signature_matrix.view(np.uint64).reshape(
        len(signature_matrix), num_bands, -1
    )
    return splitmix64(banded).sum(axis=2, dtype=np.uint64).view(np.int64)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53


def _iter_regions(
    extent: np.ndarray, entries: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level with the entries whose extent overlaps its region.

    A level's region starts at ``2**level - 1`` and has length ``2**level``.
    """
    for level in count():
        entries = entries[extent[entries] > 2**level - 1]
        if not len(entries):
            return
        yield level, entries


def _iter_dart_hits(
    sets: WeightedSetBatch, rank_limit: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the set index, hash and rank of every dart that hits an entry below its ``rank_limit``.

    The (weight, rank) plane is split into regions that double in size along both axes, and each
    region is split into unit-area cells.
    """
    for weight_level, weight_entries in _iter_regions(
        sets.weight, np.arange(len(rank_limit))
    ):
        for rank_level, entries in _iter_regions(rank_limit, weight_entries):
            width = 2.0 ** (weight_level - rank_level)
            min_rank = 2.0**rank_level - 1
            # Extent of each entry within the region, measured in cells.
            extent_x = np.minimum(
                (sets.weight[entries] - (2.0**weight_level - 1)) / width, 2**rank_level
            )
            extent_y = np.minimum(
                (rank_limit[entries] - min_rank) * width, 2**weight_level
            )
            num_cols = np.ceil(extent_x).astype(int)
            num_rows = np.ceil(extent_y).astype(int)
            region_hash = splitmix64(
                sets.element[entries] ^ np.uint64(weight_level << 56 | rank_level << 48)
            )

            entry, cell_pos = enumerate_runs(num_cols * num_rows)
            row, col = np.divmod(cell_pos, num_cols[entry])
            cell_hash = splitmix64(
                region_hash[entry] + (row << 32 | col).view(np.uint64)
            )
            cell, dart_pos = enumerate_runs(
                np.searchsorted(_POISSON_CDF, _hash_to_uniform(cell_hash))
            )

            dart_hash = splitmix64(cell_hash[cell] + dart_pos.view(np.uint64))
            entry = entry[cell]
            x = col[cell] + _hash_to_uniform(dart_hash)
            y = row[cell] + _hash_to_uniform(splitmix64(dart_hash))
            hits = np.flatnonzero((x < extent_x[entry]) & (y < extent_y[entry]))
            yield sets.owner[entries[entry[hits]]], dart_hash[hits], min_rank + y[
                hits
            ] / width
