"""Text quality metrics, computed per row without Python UDFs or a shuffle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedweir.llm.columns import WORD, let, find_matches, null_to_empty

REPEAT_WINDOW_WORDS = 8

# Both patterns expect every word to be followed by a single space.
_WINDOW = rf"\G(?=({'[^ ]++ ' * REPEAT_WINDOW_WORDS}))[^ ]++ "
_CONSECUTIVE_DUPLICATE_WORD = r" ([^ ]++)(?= \1 )"


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or empty text.

    ``n_words``: tokens delimited by ASCII whitespace.
    ``n_stutters``: words identical to the previous word.
    ``word_chars``: code points in words.
    ``n_letters``, ``n_capitals``, ``n_digits``, ``n_exclamations``: characters in each class.
    ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    ``n_repeat_words``: words covered by an 8-word window that occurs more than once in the text.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = struct(find_matches(text, WORD).alias("words"), lines.alias("lines"))

    def count_chars(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(tokens: Column) -> Column:
        words, lines = tokens["words"], tokens["lines"]
        word_chars = length(concat_ws("", words))
        normalized = concat_ws(" ", words, lit(""))
        windows = regexp_extract_all(normalized, lit(_WINDOW))
        metrics = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _has_duplicate_window_hash(words), let(windows, _count_repeated_words)
            ).otherwise(0),
            "n_stutters": regexp_count(
                concat(lit(" "), normalized), lit(_CONSECUTIVE_DUPLICATE_WORD)
            ),
            "n_lines": size(lines),
            "n_letters": word_chars - count_chars(r"[^\p{L}\s\p{M}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("[0-9]"),
            "n_exclamations": count_chars("!"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    return let(tokenized, build_metrics)


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether two windows share a hash. Few texts do, and only those need an exact count."""

    def double_window(width: int, values: Column) -> Column:
        def hash_pair(left: Column, right: Column) -> Column:
            if width == 1:
                return xxhash64(left, right)
            return shiftright(left, 3 * width).bitwiseXOR(right)

        return zip_with(values, F.slice(values, 1 + width, size(values)), hash_pair)

    hashes, width = words, 1
    while width < REPEAT_WINDOW_WORDS:
        hashes, width = let(hashes, partial(double_window, width)), 2 * width
    n_windows = greatest(size(words) - (REPEAT_WINDOW_WORDS - 1), lit(0))
    return size(array_distinct(F.slice(hashes, 1, n_windows))) < n_windows


def _count_repeated_words(windows: Column) -> Column:
    def get_starts_if_equal(left: Column, right: Column) -> Column:
        starts = array(left["start"], right["start"])
        return when(left["words"] == right["words"], starts).otherwise(array())

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        duplicate_pairs = zip_with(
            sorted_windows,
            F.slice(sorted_windows, 2, size(sorted_windows)),
            get_starts_if_equal,
        )
        return sort_array(array_distinct(flatten(duplicate_pairs)))

    indexed_windows = arrays_zip(windows, sequence(lit(1), size(windows)))
    sorted_windows = sort_array(
        indexed_windows.cast("array<struct<words: string, start: int>>")
    )
    return let(let(sorted_windows, find_duplicate_starts), _count_covered_words)


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(REPEAT_WINDOW_WORDS))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, n: acc + n
    )
