"""Heuristic quality rules, with failures recorded as a bitmask in a ledger table.

Scanning the texts is the expensive step, so every rule is evaluated once and the ledger stores one
bit per rule alongside the text metrics. A policy is a mask over those bits. Evaluating another
policy or running a rule ablation then only needs the narrow ledger table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from feedweir.llm.columns import with_column_once, let, unique_column_name
from feedweir.llm.measurements import compute_text_metrics


@dataclass(frozen=True)
class Rule:
    """A check on text metrics. Stored ledgers depend on ``bit``, so never reassign it."""

    bit: int
    name: str
    fails: Callable[[Column], Column]

    @property
    def mask(self) -> int:
        """The bitmask with only this rule's bit set."""
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass."""

    version: int
    rules: Sequence[Rule]

    @property
    def mask(self) -> int:
        """The combined bitmask of the policy's rules."""
        return sum({rule.mask for rule in self.rules})

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        return failure_bits.bitwiseAND(self.mask) == 0


def _above_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] > percent * metrics[denominator]


def _below_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] < percent * metrics[denominator]


BASE_RULES = (
    Rule(0, "few_words", lambda metrics: metrics["n_words"] < 20),
    Rule(1, "repeated_passages", _above_percent("n_repeat_words", 30, "n_words")),
)
JUNK_RULES = (
    Rule(2, "many_symbols", _above_percent("n_symbols", 25, "n_words")),
    Rule(3, "few_letters", _below_percent("n_letters", 50, "word_chars")),
    Rule(4, "shouting", _above_percent("n_capitals", 60, "n_letters")),
    Rule(5, "short_words", _below_percent("word_chars", 200, "n_words")),
    Rule(6, "long_words", _above_percent("word_chars", 2000, "n_words")),
    Rule(7, "stuttering", _above_percent("n_stutters", 30, "n_words")),
)
STRICT_RULES = (
    Rule(8, "repeated_lines", _above_percent("n_dup_lines", 30, "n_lines")),
    Rule(9, "many_digits", _above_percent("n_digits", 15, "word_chars")),
    Rule(10, "short_lines", _below_percent("n_words", 400, "n_lines")),
)
RULES = BASE_RULES + JUNK_RULES + STRICT_RULES

BASE_POLICY = Policy(1, BASE_RULES)
STANDARD_POLICY = Policy(2, BASE_RULES + JUNK_RULES)
STRICT_POLICY = Policy(3, RULES)


def ledger_entry(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Add ``failure_bits`` to the :func:`~feedweir.llm.measurements.compute_text_metrics` struct."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")

    def add_failure_bits(metrics: Column) -> Column:
        failures = (when(rule.fails(metrics), rule.mask).otherwise(0) for rule in rules)
        return metrics.withField("failure_bits", sum(failures, lit(0).cast("bigint")))

    return let(compute_text_metrics(text), add_failure_bits)


def build_ledger(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, text metrics and ``failure_bits`` per row. Persist the result for reuse.

    Texts of any length are read in full; a null or empty text has no words and fails ``few_words``.
    Null ids and duplicate rows are preserved, and empty input yields empty output. Only ``doc_id``
    and ``text`` are read, so other column names cannot collide.
    """
    return documents.select("doc_id", inline(array(ledger_entry("text", rules))))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and comma-separated ``failed_rules`` for the policy."""
    bits = col("failure_bits")
    failed_names = (
        when(bits.bitwiseAND(rule.mask) != 0, rule.name) for rule in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_names),
        }
    )


def compute_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute the effect of adding each rule to the policy, or removing it, in isolation.

    ``failing`` counts the documents that fail the rule. ``decided_documents`` and ``decided_words``
    cover those that fail no other rule in the policy. ``overlap_bits`` is the bitmask of other
    rules failed by any failing document. The ledger is first aggregated to one row per bit pattern.
    An empty ledger yields no rows.
    """
    patterns = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs = (
        struct(
            lit(rule.name).alias("rule"), lit(rule.mask).cast("bigint").alias("mask")
        )
        for rule in rules
    )
    bits, mask = col("failure_bits"), col("mask")
    fails_rule = bits.bitwiseAND(mask) != 0
    other_failures = bits.bitwiseAND(bitwise_not(mask))
    is_only_failure = fails_rule & policy.keeps(other_failures)
    return (
        patterns.select("*", inline(array(*rule_structs)))
        .groupBy("rule", (mask.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("failing"),
            F.sum(when(is_only_failure, col("documents")).otherwise(0)).alias(
                "decided_documents"
            ),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            bit_or(when(fails_rule, other_failures).otherwise(0)).alias("overlap_bits"),
        )
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged and without a shuffle.

    Each row is evaluated only on its full ``text``, so null and empty texts are dropped, duplicate
    rows get the same result, and all other columns pass through regardless of name or value.
    """
    entry_col = unique_column_name(documents, "entry")
    evaluated = with_column_once(
        documents, entry_col, ledger_entry("text", policy.rules)
    )
    return evaluated.filter(policy.keeps(col(entry_col)["failure_bits"])).drop(
        entry_col
    )
