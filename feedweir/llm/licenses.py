"""Detect license names and notices using word n-gram matching and diagonal voting.

Each document's n-grams are hashed and joined to an index of template positions. A hit's diagonal is
*text position minus template position*. An exact copy has all its hits on one diagonal, and each
inserted or deleted word shifts the later hits to an adjacent one. Nearby diagonals are therefore
merged into a candidate span, which is then verified: its words must appear in template order and
cover enough of the template. Only the hits are shuffled, never the document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode_outer,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedweir.llm.columns import null_safe_join, find_matches, null_to_empty
from feedweir.llm.license_templates import TEMPLATES, Template
from feedweir.storage.scratch import truncate_lineage
from feedweir.storage.snapshots import create_small_df

# Listed individually because Java uses a lookup table for characters but checks ranges in sequence.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# A word is a run of ASCII alphanumeric or non-ASCII characters.
WORD = f"[^{_SEPARATORS}]+"
# Each template is indexed with the largest of these n-gram sizes that fits its word count.
NGRAM_SIZES = (2, 4)
# Limits the broadcast index to a few tens of megabytes.
MAX_TEMPLATE_NGRAMS = 250_000

_KELVIN_SIGN = "K"
_ROW_KEYS = ["doc_id", "text_hash"]
_TEMPLATE_COLUMNS = [
    "template",
    "label",
    "template_words",
    "k",
    "slack",
    "min_similarity",
]


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan each row's full ``text``; return ``doc_id``, ``n_words`` and sorted, verified ``spans``.

    Each span has zero-based ``first_word`` and ``last_word``, ``template``, ``label`` and a
    ``similarity`` from 0 to 1. Matching ignores case and punctuation. If a passage matches several
    notices, the best match is kept, including ties. Null or empty text has no words and no spans.
    The output has one row per input row, including null ids and duplicates, so empty input gives
    empty output. Other columns are not read. The text is scanned once, eagerly, and only the hits
    and word counts are materialized in scratch storage.
    """
    text = null_to_empty("text")
    texts = documents.select(
        "doc_id", xxhash64(text).alias("text_hash"), text.alias("text")
    )
    scanned = truncate_lineage(
        _find_ngram_hits(
            texts, _build_template_index(documents.sparkSession, templates)
        )
    )
    hits = scanned.filter(isnotnull("in_template"))
    end_markers = scanned.filter(isnull("in_template"))
    spans = _resolve_overlapping_spans(
        _verified(_merge_adjacent_diagonals(_count_diagonal_votes(hits)))
    )
    span = struct("first_word", "last_word", "template", "label", "similarity")
    spans_by_doc = spans.groupBy(*_ROW_KEYS).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    n_words = coalesce(col("in_text") + 1, lit(0)).cast("long")
    word_counts = end_markers.select(*_ROW_KEYS, n_words.alias("n_words"))
    return null_safe_join(word_counts, spans_by_doc, _ROW_KEYS, "left").select(
        "doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    ngrams = []
    for template in templates:
        words = re.findall(WORD, template.text.lower())
        if len(words) < min(NGRAM_SIZES):
            raise ValueError(f"the template {template.name!r} has too few words")
        k = max(size for size in NGRAM_SIZES if size <= len(words))
        slack = int((1 - template.min_similarity) * len(words))
        metadata = (
            template.name,
            template.label,
            len(words),
            k,
            slack,
            template.min_similarity,
        )
        ngrams += [
            (*metadata, pos, words[pos : pos + k]) for pos in range(len(words) - k + 1)
        ]
    if len(ngrams) > MAX_TEMPLATE_NGRAMS:
        raise ValueError(
            f"over {MAX_TEMPLATE_NGRAMS} words of templates; scan for them in parts"
        )
    schema = """template string, label string, template_words int, k int, slack int,
        min_similarity double, in_template int, gram array<string>"""
    return create_small_df(spark, ngrams, schema).withColumn("hash", xxhash64("gram"))


def _find_ngram_hits(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per n-gram hit, plus an end-marker row with a null template for each text.

    The marker's ``in_text`` is the position of the last word, or null if the text has no words.
    """
    # The Kelvin sign is the only non-ASCII character that lowercases to an ASCII letter.
    lowercased = lower(replace("text", lit(_KELVIN_SIGN), lit("�")))
    tokenized = texts.select(*_ROW_KEYS, find_matches(lowercased, WORD).alias("words"))
    field_names = [f"word_{offset}" for offset in range(max(NGRAM_SIZES))]
    shifted = (
        F.slice("words", n, F.size("words")).alias(name)
        for n, name in enumerate(field_names, 1)
    )
    exploded_windows = posexplode_outer(arrays_zip(*shifted)).alias("in_text", "window")
    words = [col("window")[name] for name in field_names]
    # N-grams have at least two words, so no hit can start at the last word.
    is_end = words[1].isNull()
    hashes = when(~is_end, array(*(xxhash64(*words[:k]) for k in NGRAM_SIZES)))
    ngrams = tokenized.select(*_ROW_KEYS, exploded_windows).withColumn(
        "gram_hash", explode_outer(hashes)
    )
    same_hash = col("gram_hash") == col("hash")
    same_words = F.slice(array(*words), 1, col("k")) == col("gram")
    joined = ngrams.join(broadcast(index), same_hash & same_words, "left")
    hits_and_markers = joined.filter(is_end | isnotnull("in_template"))
    return hits_and_markers.select(
        *_ROW_KEYS, *_TEMPLATE_COLUMNS, "in_text", "in_template"
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    diagonal = (col("in_text") - col("in_template")).alias("diagonal")
    votes = collect_set(struct("in_text", "in_template")).alias("votes")
    return hits.groupBy(*_ROW_KEYS, *_TEMPLATE_COLUMNS, diagonal).agg(votes)


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans, partitioning by document to avoid further shuffles."""
    window = Window.partitionBy(*_ROW_KEYS, "template").orderBy("diagonal")
    is_new_span = col("diagonal") - lag("diagonal").over(window) > col("slack")
    flagged = diagonals.repartition(*_ROW_KEYS).withColumn("apart", is_new_span)
    with_span_ids = flagged.withColumn("span", count_if("apart").over(window))
    votes = sort_array(flatten(collect_list("votes"))).alias("votes")
    return with_span_ids.groupBy(*_ROW_KEYS, *_TEMPLATE_COLUMNS, "span").agg(votes)


def _verified(spans: DataFrame) -> DataFrame:
    """Chain hits that advance in both text and template; keep spans that match enough words."""
    k, first_vote = col("k"), col("votes")[0]

    def extend_chain(chain: Column, vote: Column) -> Column:
        step = least(
            *(vote[field] - chain[field] for field in ("in_text", "in_template"))
        )
        extended = vote.withField("matched", chain["matched"] + least(step, k))
        return when(step > 0, extended).otherwise(chain)

    chained = spans.withColumn(
        "chain", aggregate("votes", first_vote.withField("matched", k), extend_chain)
    )
    first_word = first_vote["in_text"]
    last_word = col("chain.in_text") + k - 1
    max_length = greatest("template_words", last_word - first_word + 1)
    scored = chained.select(
        *_ROW_KEYS,
        *_TEMPLATE_COLUMNS,
        first_word.cast("bigint").alias("first_word"),
        last_word.cast("bigint").alias("last_word"),
        (col("chain.matched") / max_length).alias("similarity"),
    )
    return scored.filter(col("similarity") >= col("min_similarity"))


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep the best of overlapping matches, since related licenses differ by only a word or two."""
    partition_keys = [*_ROW_KEYS, col("min_similarity") < 1]
    window = Window.partitionBy(*partition_keys).orderBy(
        "first_word", "last_word", "template"
    )
    max_previous_end = F.max("last_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("apart", col("first_word") > max_previous_end)
    with_passage_ids = flagged.withColumn("passage", count_if("apart").over(window))
    max_similarity = F.max("similarity").over(
        Window.partitionBy(*partition_keys, "passage")
    )
    return with_passage_ids.withColumn("best", max_similarity).filter(
        col("similarity") == col("best")
    )
