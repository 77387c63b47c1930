"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and
split into fixed-size blocks. The training order is a sequence of slots. Slot *n* maps to the point
``frac(n / golden ratio)``, which falls in one source's interval of the cumulative targets, and a
source's *r*-th slot is assigned its *r*-th block. The points are evenly distributed, so the sources
stay close to their target proportions in every range of the schedule as well as overall.

All running totals distribute large sources across tasks, and only scalars are collected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from feedweir.llm.columns import WORD, null_safe_join, null_to_empty, unique_column_name
from feedweir.operators.ordered import scan_keys, scan_large_keys
from feedweir.storage.scratch import write_scratch_table
from feedweir.storage.snapshots import create_small_df

MAX_EPOCHS = 3
BLOCK_WORDS = 2048

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_INVERSE_GOLDEN_RATIO = Decimal("0.618033988749894848")
_POINTS_PER_CELL = 64


@dataclass(frozen=True)
class Mixture:
    """A data mixture plan. Sizes are in words, and ``row`` is a unique id for each input row.

    ``sources``: ``source``, ``source_size``, ``weight`` and ``target``.
    ``documents``: ``row``, ``identity``, ``size`` and the ``offset`` within the shuffled source.
    ``spans``: assigns ``n_words`` words of ``doc_id``, starting at ``first_word``, to ``slot`` at
    ``slot_offset``. ``epoch`` is the pass over the source that the span belongs to.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its source's statistics, words ``taken`` and ``first_slot``."""
        usage_by_row = self.spans.groupBy("row").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        with_usage = self.documents.join(usage_by_row, "row", "left").fillna(
            {"taken": 0}
        )
        return null_safe_join(with_usage, self.sources, ["source"])


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        ranked = scan_keys(
            flagged, [], ["unnamed", "source"], running_sum={"place": lit(1)}
        )
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        weight = lit([float(weight) for weight in weights])[weight_index]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Look up each source's weight by name, defaulting to 0 for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = create_small_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return null_safe_join(sources, lookup, ["source"], "left").fillna(
            {"weight": 0.0}
        )

    return add_weights


def plan_mixture(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mixture:
    """Allocate ``budget_share`` of the total words to sources by weight and build the schedule.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. Each source meets its target to the nearest word, and the plan is deterministic.
    Null or empty text has no words and is never sampled; long text spans multiple blocks. Null is a
    valid source and id, duplicate rows count separately, and empty input gives an empty plan. Only
    ``doc_id``, ``text`` and ``source`` are read.
    """
    size = regexp_count(null_to_empty("text"), lit(WORD)).cast("bigint").alias("size")
    doc_sizes = write_scratch_table(
        documents.select("source", _document_key().alias("identity"), size), "sizes"
    )
    source_sizes = write_scratch_table(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sums"
    )
    sources = _allocate_targets(
        write_scratch_table(weight_fn(source_sizes), "weights"),
        budget_share,
        max_epochs,
    )
    sources = write_scratch_table(sources, "targets")

    with_sort_key = doc_sizes.withColumn("lot", xxhash64(lit(seed), "identity"))
    sum_columns = {"end": col("size")}
    cumulative = scan_large_keys(
        with_sort_key, ["source"], ["lot", "identity"], running_sum=sum_columns
    )
    doc_offsets = cumulative.select(
        monotonically_increasing_id().alias("row"),
        "identity.doc_id",
        *doc_sizes.columns,
        (col("end") - col("size")).alias("offset"),
    )
    doc_offsets = write_scratch_table(doc_offsets, "offsets")

    quotas = sources.select("source", F.round("target").cast("bigint").alias("quota"))
    quotas = quotas.filter(col("quota") > 0)
    spans = _split_into_blocks(
        doc_offsets, null_safe_join(sources, quotas, ["source"]), block_words
    )
    n_blocks = _integer_divide(col("quota") + block_words - 1, block_words).alias(
        "blocks"
    )
    slots = schedule_blocks(quotas.select("source", n_blocks))
    return Mixture(
        sources, doc_offsets, null_safe_join(slots, spans, ["source", "block"])
    )


def apply_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``documents`` according to the mixture planned from them, leaving rows unchanged.

    Text is never truncated: the partial copy at the end of a source's target is included if at
    least half of it is sampled. Rows with the same ``doc_id``, ``source`` and ``text`` are
    interchangeable. All columns are passed through regardless of their names.
    """
    key_col = unique_column_name(documents, "identity")
    copies_col = unique_column_name(documents, "copies")
    n_copies = F.sum(F.round(try_divide("taken", "size"))).cast("int").alias(copies_col)
    copy_counts = mixture.usage().groupBy(col("identity").alias(key_col)).agg(n_copies)
    copy_counts = write_scratch_table(copy_counts.filter(col(copies_col) > 0), "copies")
    selected = documents.withColumn(key_col, _document_key()).join(copy_counts, key_col)
    replicated = selected.dropDuplicates([key_col]).withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    )
    return replicated.drop(key_col, copies_col)


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each zero-based ``block``, given a ``blocks`` count per ``source``.

    A source may receive slightly more or fewer slots than it has blocks. Surplus slots stay empty
    and overflow blocks go after the last slot, so slot numbers are ordered but may have a few gaps.
    """
    intervals = scan_keys(sources, [], ["source"], running_sum={"high": col("blocks")})
    intervals = write_scratch_table(
        intervals.withColumn("low", expr("high - blocks")), "stretches"
    )
    total_blocks = intervals.agg(F.max("high")).first()[0] or 0

    fraction = col("id").cast("decimal(18, 0)") * lit(_INVERSE_GOLDEN_RATIO) % 1
    point = floor(fraction * lit(Decimal(total_blocks))).cast("bigint").alias("point")
    points = sources.sparkSession.range(total_blocks).select(
        col("id").alias("slot"), point
    )
    # Bin the points and intervals to turn the range join into an equi-join.
    bins = sequence(
        *(
            _integer_divide(expr(bound), _POINTS_PER_CELL)
            for bound in ("low", "high - 1")
        )
    )
    assignments = (
        points.withColumn("cell", _integer_divide(col("point"), _POINTS_PER_CELL))
        .join(intervals.withColumn("cell", explode(bins)), "cell")
        .filter("point >= low AND point < high")
    )
    assignments = write_scratch_table(
        assignments.select("source", "blocks", "slot"), "slots"
    )
    ranked = scan_large_keys(
        assignments, ["source"], ["slot"], running_sum={"rank": lit(1)}
    )
    filled_slots = ranked.filter("rank <= blocks").selectExpr(
        "slot", "source", "rank - 1 AS block"
    )

    slot_counts = assignments.groupBy("source").agg(count("*").alias("given"))
    with_slot_counts = null_safe_join(
        intervals, slot_counts, ["source"], "left"
    ).fillna({"given": 0})
    overflow_blocks = with_slot_counts.filter("given < blocks").withColumn(
        "block", explode(sequence("given", col("blocks") - 1))
    )
    overflow_slots = overflow_blocks.withColumn(
        "slot", total_blocks + col("low") + col("block")
    )
    return filled_slots.unionByName(overflow_slots.select(filled_slots.columns))


def _document_key() -> Column:
    return struct(
        "doc_id", xxhash64("source", isnull("source"), "text").alias("content")
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate capped targets by water-filling: find the words per unit weight that fill the budget.

    Sources reach their caps in order of size divided by weight. Each source yields a candidate
    level by capping all earlier sources and dividing the remaining budget by the remaining weight.
    Every candidate is either too low or exact, so the maximum is the solution.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = max_epochs * col("source_size")
    weight = col("weight")
    weighted_sources = sources.filter(weight > 0).withColumn("full_at", cap / weight)
    cumulative = scan_keys(
        weighted_sources,
        [],
        ["full_at", "source"],
        running_sum={"caps": cap, "weights": weight},
    )
    remaining_budget = budget_share * (total_words or 0) - (col("caps") - cap)
    level = cumulative.agg(
        F.max(try_divide(remaining_budget, lit(total_weight) - col("weights") + weight))
    )
    target = least(cap.cast("double"), weight * (level.first()[0] or 0.0))
    return sources.withColumn("target", target)


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int
) -> DataFrame:
    """Split documents into spans at block boundaries, up to ``quota`` words per source."""
    offset = col("offset")
    quota = col("quota")
    source_size = col("source_size")
    within_quota = null_safe_join(documents, sources, ["source"]).filter(
        "size > 0 AND offset < quota"
    )
    last_epoch = _integer_divide(quota - 1 - offset, source_size)
    copies = within_quota.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    start = col("epoch") * source_size + offset
    end = least(start + col("size"), quota)
    blocks = sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return copies.withColumn("block", explode(blocks)).select(
        "source",
        "block",
        (span_start - block_start).alias("slot_offset"),
        "row",
        "doc_id",
        "epoch",
        (span_start - start).alias("first_word"),
        (least(end, block_start + block_words) - span_start).alias("n_words"),
    )
