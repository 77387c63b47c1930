"""Detect and redact credentials. High-recall patterns generate candidates, and a random forest
trained on labelled findings filters out false positives: digests, placeholders and long words.

The forest is compiled to SQL, so scanning and redaction take a single pass over the texts, with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    size,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedweir.llm.columns import (
    with_column_once,
    let,
    null_to_empty,
    unique_column_name,
)
from feedweir.llm.secret_candidates import CANDIDATE, describe, find_candidates
from feedweir.llm.trees import Tree, build_training_set, extract_trees, ensemble_to_sql

MAX_TRAINING_ROWS = 50_000
REDACTION = "[REDACTED]"

_FEATURES_TYPE = pa.list_(pa.float64())
_CANDIDATE_FIELDS = {
    "start": pa.int32(),
    "length": pa.int32(),
    "kind": pa.string(),
    "features": _FEATURES_TYPE,
}
_CANDIDATES_TYPE = pa.list_(pa.struct(_CANDIDATE_FIELDS))


def fit_secret_forest(
    findings: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS, n_trees: int = 25
) -> Sequence[Tree]:
    """Train a forest to predict ``is_secret`` from ``candidate``, ``before``, ``after``, ``path``.

    Samples at most ``max_training_rows`` findings by hash. Null texts are treated as empty and
    unlabelled findings are ignored. With no training rows, every candidate is classed as a secret.
    """

    @arrow_udf(from_arrow_type(_FEATURES_TYPE))
    def features_udf(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array([list(describe(*row).values()) for row in rows], _FEATURES_TYPE)

    text_cols = [
        null_to_empty(name) for name in ("candidate", "before", "after", "path")
    ]
    labelled = findings.where(col("is_secret").isNotNull())
    sample = labelled.orderBy(xxhash64(*text_cols, "is_secret")).limit(
        max_training_rows
    )
    training_df = build_training_set(sample, features_udf(*text_cols), col("is_secret"))
    if training_df.isEmpty():
        return (1.0,)
    return extract_trees(
        RandomForestClassifier(numTrees=n_trees, maxDepth=8, seed=0).fit(training_df)
    )


def scan_secrets(
    documents: DataFrame,
    forest: Sequence[Tree],
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates`` and ``secrets``, the candidates whose mean tree vote is >= ``threshold``.

    Each secret has a 0-based ``start`` and a ``length`` in code points, a ``kind`` and a ``score``;
    its value is omitted. ``path`` names the column holding the document's source path. Texts are
    never truncated, and a null text or path is treated as empty. All rows are kept, including
    duplicates. Existing columns with either output name are replaced; all others pass through.
    """
    scored, candidates_col = _with_candidates(documents, forest, path)
    secrets = F.filter(
        candidates_col, lambda candidate: candidate["score"] >= threshold
    )
    new_cols = {"n_candidates": size(candidates_col).cast("bigint"), "secrets": secrets}
    return scored.withColumns(new_cols).drop(candidates_col)


def redact_secrets(
    documents: DataFrame,
    forest: Sequence[Tree],
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` finds in ``text`` with ``[REDACTED]``.

    All rows are kept. Null texts, texts without secrets and all other columns are left
    unchanged.
    """
    scored, candidates_col = _with_candidates(documents, forest, path)
    secrets = F.filter(
        candidates_col, lambda candidate: candidate["score"] >= threshold
    )
    return scored.withColumn("text", redact_text(col("text"), secrets)).drop(
        candidates_col
    )


def redact_text(text: Column, secrets: Column) -> Column:
    """Replace the ``secrets`` in ``text`` with ``[REDACTED]``. They must be sorted by position."""

    def redact_spans(spans: Column) -> Column:
        ends = transform(spans, lambda span: span["start"] + span["length"])
        clean_segments = zip_with(
            array_prepend(ends, 0),
            array_append(spans["start"], length(text)),
            lambda start, end: substring(text, start + 1, end - start),
        )
        return when(size(spans) == 0, text).otherwise(
            array_join(clean_segments, REDACTION)
        )

    return let(secrets, redact_spans)


def _with_candidates(
    documents: DataFrame, forest: Sequence[Tree], path: str | None
) -> tuple[DataFrame, str]:
    """Add a column of scored candidates, and return the DataFrame and that column's name."""

    @arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def candidates_udf(texts: pa.Array, paths: pa.Array) -> pa.Array:
        candidates = [[]] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, CANDIDATE)
        ).to_pylist():
            candidates[i] = list(find_candidates(texts[i].as_py(), paths[i].as_py()))
        return pa.array(candidates, _CANDIDATES_TYPE)

    name = unique_column_name(documents, "candidates")
    path_col = col(path) if path else lit("")
    inputs = (make_valid_utf8(null_to_empty(column)) for column in ("text", path_col))
    fields = f"found.start, found.length, found.kind, {ensemble_to_sql(forest, 'found.features')} AS score"
    scored = expr(f"transform({name}, found -> struct({fields}))")
    return (
        with_column_once(documents, name, candidates_udf(*inputs)).withColumn(
            name, scored
        ),
        name,
    )
