"""Allow or block URLs by rule, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from feedweir.llm.columns import (
    let,
    find_matches,
    null_to_empty,
    share,
    unique_column_name,
)
from feedweir.llm.trees import build_training_set
from feedweir.storage.scratch import write_scratch_table

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_ROWS = 20_000

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "poker", "slots", "jackpot"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("ads", "adserver", "tracker", "spam", "warez", "phishing"),
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Smoothing prior: at this many URLs, a suffix's block rate and the overall rate have equal weight.
_SUFFIX_PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, the suffix statistics they use as features, and the overall block rate."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    raw_host = regexp_extract(null_to_empty(url), "://([^/?#]*)", 1)
    return translate(raw_host, _UPPER, _UPPER.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Return ``url`` with a weak ``blocked`` label, for use when no URLs have been reviewed yet."""
    has_keyword = arrays_overlap(
        find_matches(extract_host("url"), "[a-z]+"), lit(list(words))
    )
    return pages.select("url", has_keyword.alias("blocked"))


def fit_url_model(
    labelled: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS, n_trees: int = 15
) -> UrlModel:
    """Train a model to predict the boolean ``blocked`` from lexical features of ``url``.

    Suffix statistics cover all rows. The trees are trained on at most ``max_training_rows`` rows,
    sampled by URL hash. Rows with a null in either column are ignored, and duplicates are kept.
    Unless both classes are present, every URL scores the overall block rate, which is 0 for empty
    input.
    """
    valid_df = labelled.select("url", "blocked").dropna()
    counts = valid_df.groupBy(_suffix(col("url")).alias("suffix")).agg(
        count("*").alias("urls"), count_if("blocked").alias("blocked_urls")
    )
    counts = write_scratch_table(counts, "suffixes")
    total, blocked = counts.agg(F.sum("urls"), F.sum("blocked_urls")).first()
    rate = blocked / total if total else 0.0
    n_urls, prior = col("urls"), _SUFFIX_PRIOR_URLS
    stats = array(
        (col("blocked_urls") + prior * rate) / (n_urls + prior), n_urls / (total or 1)
    )
    model = UrlModel(None, counts.select("suffix", stats.alias("suffix_figures")), rate)

    sample = valid_df.orderBy(xxhash64("url"), "url", "blocked").limit(
        max_training_rows
    )
    training_df = build_training_set(
        _with_features(sample, model), col("numbers"), col("blocked")
    )
    if training_df.select("label").distinct().count() < 2:
        return model
    classifier = GBTClassifier(maxIter=n_trees, maxDepth=4, stepSize=0.3, seed=0)
    return UrlModel(classifier.fit(training_df), model.suffixes, rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``score`` and the ``verdict``.

    The longest matching rule applies; ties go to the longer host, then to a block rule. If none
    matches, a URL is blocked when its score is at least ``threshold``. A null or empty ``url``, or
    one without ``://``, has an empty host and path and is classified by the model. URLs are never
    truncated. All rows are kept, including duplicates. Existing columns with any of the five output
    names are replaced; all others pass through.
    """
    row_col = unique_column_name(pages, "page")
    df = _with_features(pages.select(struct("*").alias(row_col), "url"), model)
    score = lit(model.block_rate)
    if model.trees:
        df = model.trees.transform(df)
        score = vector_to_array("probability")[1]
    parsed = df.select(
        row_col,
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        score.alias("score"),
    )
    matched_rule = _longest_matching_rule(rules, col("host"), col("path"))
    model_verdict = when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    new_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": matched_rule[0],
        "verdict": coalesce(matched_rule[1], model_verdict),
        "score": col("score"),
    }
    input_cols = {
        name: col(row_col)[name]
        for name in pages.columns
        if name.lower() not in new_cols
    }
    return parsed.select(
        *(column.alias(name) for name, column in (input_cols | new_cols).items())
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the name and verdict of the highest-precedence matching rule, or null."""

    def precedence(rule: UrlRule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = lit([rule.host + rule.path, rule.verdict])
        return when(host_matches & path.startswith(rule.path), result)

    ranked = sorted(rules, key=precedence, reverse=True)
    return coalesce(*map(match_rule, ranked), lit(None).cast("array<string>"))


def _suffix(url: Column) -> Column:
    return substring_index(substring_index(extract_host(url), ".", -1), ":", 1)


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character."""

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, char: Column) -> Column:
            probability = 1 - share(length(replace(value, char)), length(value))
            return acc - probability * log2(probability)

        return aggregate(
            array_distinct(find_matches(value, "(?s).")), lit(0.0), add_term
        )

    return let(text, compute_entropy)


def _lexical_features(url: Column) -> dict[str, Column]:
    host, path = extract_host(url), extract_path(url)
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": share(count_matches(url, "[0-9]"), length(url)),
        "host_digit_ratio": share(count_matches(host, "[0-9]"), length(host)),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
        "suffix_length": length(_suffix(url)),
    }


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    """Add lexical and suffix features.

    The suffix table is materialized, so Spark broadcasts it if it is small and otherwise splits
    skewed partitions.
    """
    url = null_to_empty("url")
    joined = df.withColumn("suffix", _suffix(url)).join(
        model.suffixes, "suffix", "left"
    )
    lexical = array(
        *(value.cast("double") for value in _lexical_features(url).values())
    )
    features = concat(lexical, coalesce("suffix_figures", lit([model.block_rate, 0.0])))
    return joined.withColumns(
        {"numbers": features, "features": array_to_vector(features)}
    )
