"""Mine templates from unstructured log messages.

Numbers, IDs, paths, stack traces and JSON values are known to vary and are masked by pattern. Names
have no fixed pattern, so they are inferred: a token span is a variable if many distinct spans,
regardless of length, occur in the same context. Outcome words are never part of a variable.
Normalized messages are deduplicated first, so frequent and rare messages have equal weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    element_at,
    exists,
    flatten,
    get,
    get_json_object,
    inline,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from feedweir.functions.text import mask_numbers
from feedweir.operators.parsing import evaluate_once
from feedweir.operators.skew import Lookup, join_lookups
from feedweir.storage.scratch import truncate_lineage

WILDCARD = "<*>"
MIN_VARIANTS = 4
MAX_NAME_WORDS = 8

# Words that indicate a status or outcome. Messages that differ in one get separate templates.
OUTCOME_WORDS = """
    succeeded success successful ok passed completed finished done ended began started resumed
    restarted recovered restored accepted allowed granted enabled opened created updated connected
    failed failure failing error errored crashed aborted cancelled canceled killed stopped skipped
    paused stalled stuck timed timeout expired overdue exceeded denied refused rejected bounced lost
    missing invalid corrupt disabled closed deleted dropped disconnected unreachable unavailable
    healthy unhealthy degraded running pending retrying up down full empty not no cannot
""".split()

_STACK_TRACE_LINE = r"\r?\n[ \t]++[^\n]*+"
_URL_OR_PATH = r"""(?<![^\s"'=(\[])(?:[a-z]++:/)?/[^\s"',)\]]++"""
_WORD_PATTERN = r"(?:<\*>|[\p{L}\p{M}\p{N}_])++"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_OUTCOME_PATTERN = "|".join(OUTCOME_WORDS)
_JSON_VALUE_PATTERN = rf'(?<=":)\s*+(?:(?!"(?:{_OUTCOME_PATTERN})"){_JSON_STRING_PATTERN}|true|false|null|-?\d[\d.e+-]*+)'
_WILDCARD_SEQUENCE_PATTERN = r"<\*>(?:[ '-]<\*>)++"
# Names that share a first or last word are only partly masked in one pass; the next merges the rest.
_MASKING_PASSES = 2


def normalize_message(text: Column | str) -> Column:
    """Lowercase text, strip indented stack traces, mask paths and numbers, and collapse whitespace.

    For a JSON object, use its ``message`` field if present; otherwise mask its values.
    """
    json_message = when(ltrim(text).startswith("{"), get_json_object(text, "$.message"))
    without_stack_trace = regexp_replace(
        lower(coalesce(json_message, text)), _STACK_TRACE_LINE, ""
    )
    masked = regexp_replace(
        without_stack_trace, f"{_JSON_VALUE_PATTERN}|{_URL_OR_PATH}", WILDCARD
    )
    return trim(regexp_replace(mask_numbers(masked, WILDCARD), r"\s+", " "))


def _extract_candidate_spans(messages: DataFrame) -> DataFrame:
    """Return each token span ``[start, end)`` that could be a variable, with its context hash."""
    start = col("start")
    end = col("end")
    tokens = col("words")

    def build_span(index: Column, length: int) -> Column:
        span_tokens = F.slice(tokens, index + 1, length)
        before = get(tokens, index - 1)
        after = get(tokens, index + length)
        # At a message boundary, use a second token from the other side as context.
        extra_context = when(after.isNull(), get(tokens, index - 2)).when(
            before.isNull(), get(tokens, index + length + 1)
        )
        num_anchors = size(
            array_remove(array_compact(array(before, after, extra_context)), WILDCARD)
        )
        is_candidate = (size(span_tokens) == length) & (num_anchors >= min(length, 2))
        fields = {
            "start": index,
            "end": index + length,
            "context": xxhash64(
                before.isNull(), after.isNull(), before, after, extra_context
            ),
            "inside": span_tokens,
        }
        return when(
            is_candidate, struct(*(value.alias(name) for name, value in fields.items()))
        )

    def build_spans_at(_: Column, index: Column) -> Column:
        return array(
            *(build_span(index, length) for length in range(1, MAX_NAME_WORDS + 1))
        )

    spans = messages.select(
        "shape_id", inline(flatten(transform(tokens, build_spans_at)))
    )
    return spans.filter(
        ~exists("inside", lambda token: token.isin(OUTCOME_WORDS))
    ).select(
        "shape_id",
        start,
        end,
        "context",
        xxhash64("inside").alias("variant"),
        xxhash64(element_at("inside", 1)).alias("first"),
        xxhash64(element_at("inside", -1)).alias("last"),
    )


def _mask_variable_tokens(messages: DataFrame, min_variants: int) -> DataFrame:
    """Run one variable masking pass and return each ``shape_id`` with its updated ``shape``."""
    messages = evaluate_once(
        messages,
        {
            "words": regexp_extract_all("shape", lit(_WORD_PATTERN), 0),
            "gaps": split("shape", _WORD_PATTERN),
        },
    )
    spans = truncate_lineage(_extract_candidate_spans(messages))
    # A first or last token shared by all spans belongs to the template, not the variable.
    boundaries_vary = (F.min("first") < F.max("first")) & (
        F.min("last") < F.max("last")
    )
    is_slot = (boundaries_vary & (count_distinct("variant") >= min_variants)).alias(
        "is_slot"
    )
    slots = truncate_lineage(spans.groupBy("context").agg(is_slot).filter("is_slot"))
    matched_spans = spans.join(slots, "context").groupBy("shape_id")
    matched_spans = matched_spans.agg(
        collect_list(struct("start", "end")).alias("runs")
    )

    def is_innermost(span: Column) -> Column:
        def is_nested(other: Column) -> Column:
            return (
                (other != span)
                & (other["start"] >= span["start"])
                & (other["end"] <= span["end"])
            )

        return ~exists("runs", is_nested)

    def render_token(separator: Column, index: Column) -> Column:
        is_span_start = array_contains("names.start", index)
        is_continuation = exists(
            "names", lambda span: (span["start"] < index) & (index < span["end"])
        )
        token = when(is_span_start, WILDCARD).otherwise(get("words", index))
        return when(is_continuation, "").otherwise(concat_ws("", separator, token))

    variable_spans = matched_spans.select(
        "shape_id", F.filter("runs", is_innermost).alias("names")
    )
    masked = array_join(transform("gaps", render_token), "")
    template = regexp_replace(masked, _WILDCARD_SEQUENCE_PATTERN, WILDCARD).alias(
        "shape"
    )
    return messages.join(variable_spans, "shape_id", "left").select(
        "shape_id", template
    )


def with_templates(
    df: DataFrame,
    text_col: str,
    spread_by: Sequence[str],
    min_variants: int = MIN_VARIANTS,
) -> DataFrame:
    """Add each row's log ``template``, mined from all messages in ``text_col``.

    ``spread_by`` lists the salting columns, which should distinguish rows that have the same
    normalized message.
    """
    normalized = df.withColumn("shape", normalize_message(text_col))
    normalized = truncate_lineage(
        normalized.withColumn("shape_id", unhex(sha2("shape", 256)))
    )
    templates = normalized.select("shape_id", "shape").distinct()
    for _ in range(_MASKING_PASSES):
        templates = _mask_variable_tokens(truncate_lineage(templates), min_variants)
    joined = join_lookups(normalized, spread_by, found=Lookup(templates, ["shape_id"]))
    return joined.select(*df.columns, col("found.shape").alias("template"))
