"""A Bloom filter stored as a table, so that it can scale beyond the memory of a single machine.

Each value sets a few bits of one 64-bit word. Building the filter is an aggregation by word and
probing it is a join by word. It stores no raw values and has no false negatives; the false
positive rate is about 0.1%.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_VALUE = 24
BITS_SET_PER_VALUE = 7


def _word_index(value_col: str, n_words: int) -> Column:
    return pmod(xxhash64(lit("word"), value_col), lit(n_words))


def _bit_mask(value_col: str) -> Column:
    hashed = xxhash64(lit("bits"), value_col)
    # Each bit position needs six bits, so one hash is enough for all of them.
    positions = (
        shiftright(hashed, 6 * n).bitwiseAND(63) for n in range(BITS_SET_PER_VALUE)
    )
    one = lit(1).cast("long")
    single_bits = (
        call_function("shiftleft", one, pos.cast("int")) for pos in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), single_bits)


def build_bloom_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a filter of the non-null values: ``word_no``, ``bits`` and the word count ``words``."""
    non_null_df = df.filter(isnotnull(value_col))
    n_distinct = non_null_df.agg(approx_count_distinct(value_col)).first()[0]
    n_words = n_distinct * BITS_PER_VALUE // 64 + 16
    by_word = non_null_df.groupBy(_word_index(value_col, n_words).alias("word_no"))
    bloom = by_word.agg(bit_or(_bit_mask(value_col)).alias("bits"))
    return bloom.withColumn("words", lit(n_words).cast("long"))


def probe_bloom_filter(
    df: DataFrame, value_col: str, bloom: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, false if the value is definitely absent. Deduplicate the values first."""
    first_row = bloom.select("words").first()
    if first_row is None:
        return df.withColumn(output_col, lit(False))
    probed = df.join(
        bloom, _word_index(value_col, first_row.words) == col("word_no"), "left"
    )
    all_bits_set = (
        col("bits").bitwiseAND(_bit_mask(value_col)).eqNullSafe(_bit_mask(value_col))
    )
    return probed.select(*df.columns, all_bits_set.alias(output_col))
