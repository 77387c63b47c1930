"""Document fingerprints that ignore paragraph order and can be updated without the full text.

Each paragraph is hashed to a high-dimensional vector, and a document's fingerprint is the
element-wise sum of its paragraph vectors modulo 2**32: a homomorphic multiset hash (Bellare and
Micciancio, 1997). A paragraph contributes only a signed 16-bit value per dimension, so the sum is
also a random projection of the multiset and can be used to estimate the overlap of two documents.

All functions are plain column expressions that read only their arguments and preserve every row.
They are unaffected by null ids, duplicate rows, empty tables and the names of other columns. The
fingerprints distinguish documents, but are too short to resist deliberate collision attacks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat_ws,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sha2,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedweir.llm.columns import let, find_matches, null_to_empty

DIMENSIONS = 64
MODULUS = 2**32

_HEX_DIGITS_PER_DIMENSION = 8
_PARAGRAPH_BITS = 16
_SEEDS, _SEED_DIGITS = 4, 15


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text of any length, as 512 hexadecimal digits.

    Each non-empty line is a paragraph, and duplicates count once per occurrence. Null or empty text
    has no paragraphs, so its fingerprint is all zeros.
    """
    return _encode_fingerprint(_sum_paragraph_vectors(text))


def add_paragraphs(existing: Column, text: Column | str) -> Column:
    """Add the paragraphs of ``text`` to an existing fingerprint. A null fingerprint stays null."""
    vector = _add_vectors(_decode_fingerprint(existing), _sum_paragraph_vectors(text))
    return when(existing.isNotNull(), _encode_fingerprint(vector))


def remove_paragraphs(existing: Column, text: Column | str) -> Column:
    """Remove the paragraphs of ``text`` from a fingerprint. The document must contain them."""
    vector = _subtract_vectors(
        _decode_fingerprint(existing), _sum_paragraph_vectors(text)
    )
    return when(existing.isNotNull(), _encode_fingerprint(vector))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph-level Jaccard similarity (0 to 1) from two document fingerprints.

    Returns 1 for equal fingerprints and null if either is null. The standard error is below 0.08.
    """

    def tanimoto(pair: Column) -> Column:
        intersection = _dot(pair[0], pair[1])
        union = _dot(pair[0], pair[0]) + _dot(pair[1], pair[1]) - intersection
        return greatest(intersection / union, lit(0.0))

    estimate = let(
        array(_decode_fingerprint(left), _decode_fingerprint(right)), tanimoto
    )
    return when(left == right, 1.0).when(left != right, estimate)


def _sum_paragraph_vectors(text: Column | str) -> Column:
    paragraphs = find_matches(null_to_empty(text), r"[^\r\n]+")
    zeros = array_repeat(lit(0).cast("bigint"), DIMENSIONS)
    return aggregate(
        paragraphs, zeros, lambda acc, x: _add_vectors(acc, _paragraph_vector(x))
    )


def _parse_hex_integers(hex_string: Column, count: int, width: int) -> Column:
    def parse_chunks(digits: Column) -> Column:
        starts = sequence(lit(1), lit(count * width), lit(width))
        return transform(
            starts,
            lambda start: conv(substring(digits, start, width), 16, 10).cast("bigint"),
        )

    return let(hex_string, parse_chunks)


def _paragraph_vector(paragraph: Column) -> Column:
    def expand_seeds(seeds: Column) -> Column:
        return transform(
            sequence(lit(0), lit(DIMENSIONS - 1)),
            lambda dim: shiftright(
                xxhash64(seeds[dim % _SEEDS], dim), 64 - _PARAGRAPH_BITS
            ),
        )

    return let(
        _parse_hex_integers(sha2(paragraph, 256), _SEEDS, _SEED_DIGITS), expand_seeds
    )


def _add_vectors(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _subtract_vectors(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a - b)


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _encode_fingerprint(vector: Column) -> Column:
    digits = transform(
        vector, lambda n: lpad(F.hex(pmod(n, MODULUS)), _HEX_DIGITS_PER_DIMENSION, "0")
    )
    return lower(concat_ws("", digits))


def _decode_fingerprint(hex_string: Column) -> Column:
    unsigned = _parse_hex_integers(hex_string, DIMENSIONS, _HEX_DIGITS_PER_DIMENSION)
    half = MODULUS // 2
    return transform(unsigned, lambda n: (n + half) % MODULUS - half)
