"""Test rule-based URL filtering and the tree model fallback. All hosts are fictitious."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from feedweir.llm.queries import URL_RULES, url_verdicts
from feedweir.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.llm.corpora import create_documents_df, prose, uses_python
from tests.support import create_df, collect_sorted_tuples

LABELLED_URL_SCHEMA = "url string, blocked boolean"
LONG_PATH = "/" + "a" * 100_000
CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("example.com/en/", "", "", None, ALLOW),
    ("://", "", "", None, ALLOW),
    ("http://example.com", "example.com", "", None, ALLOW),
    ("http://example.com?x=/en/", "example.com", "", None, ALLOW),
    ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
    (
        "http://A.Example.COM/en/X#a?b",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        BLOCK,
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://É.net/fr/\na", "É.net", "/fr/\na", "net/fr/", BLOCK),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, ALLOW),
    ("x?u=ftp://net/es/?v=http://com/", "net", "/es/", "net/es/", BLOCK),
    (f"http://a.com{LONG_PATH}", "a.com", LONG_PATH, "com/", ALLOW),
]


def pages(spark, urls):
    return create_documents_df(spark, urls).withColumnRenamed("text", "url")


def made_up_url(number):
    """Generate a URL. Every third one is spam: a random host or a deep path with many parameters."""
    rng = random.Random(number)
    words = prose(number, 8).split()
    host = f"{words[0]}.{rng.choice(['com', 'org', 'xyz'])}"
    path = "/".join(words[1:3])
    if number % 6 == 0:
        host = f"{rng.getrandbits(64):x}.{rng.choice(['xyz', 'top', 'com'])}"
    if number % 6 == 3:
        path = (
            "/".join(words) + "?" + "&".join(f"p{n}={rng.random()}" for n in range(4))
        )
    return f"https://{host}/{path}"


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        create_df(spark, [(None, True), ("http://a.com/", None)], LABELLED_URL_SCHEMA)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, untrained):
    input_df = pages(spark, [url for url, *_ in CASES] * 2)
    classified_df = classify_urls(input_df, untrained, URL_RULES)
    assert Counter(
        collect_sorted_tuples(classified_df, "url", "host", "path", "rule", "verdict")
    ) == Counter(CASES * 2)
    assert sorted(classified_df.columns) == sorted(input_df.columns)
    assert set(collect_sorted_tuples(classified_df, "page", "suffix", "features")) == {
        ("other",) * 3
    }
    assert collect_sorted_tuples(classify_urls(input_df.limit(0), untrained)) == []


def test_rule_tie_breaking(spark, untrained):
    rules = [UrlRule(BLOCK, "com", "/ab"), UrlRule(ALLOW, "a.com")]
    rules += [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "org")]
    classified_df = classify_urls(
        pages(spark, ["http://a.com/ab", "http://a.org/"]), untrained, rules
    )
    assert collect_sorted_tuples(classified_df, "rule", "verdict") == [
        ("a.com/", ALLOW),
        ("org/", BLOCK),
    ]


def test_accuracy_on_held_out_urls(spark):
    training_df = create_df(
        spark, [(made_up_url(n), n % 3 == 0) for n in range(900)], LABELLED_URL_SCHEMA
    )
    model = fit_url_model(training_df, max_training_rows=600)
    held_out_df = pages(
        spark, [*map(made_up_url, range(900, 1200)), *(url for url, *_ in CASES)]
    )
    classified_df = classify_urls(held_out_df, model)
    predictions = collect_sorted_tuples(classified_df, "doc_id", "verdict", "score")
    assert (
        sum((verdict == BLOCK) == (n % 3 == 0) for n, verdict, _ in predictions[:300])
        >= 294
    )
    assert all(0 <= score <= 1 for *_, score in predictions) and not uses_python(
        classified_df
    )


def test_model_classifies_stored_pages_with_no_matching_rule(spark, corpus_dir):
    unmatched_df = url_verdicts(spark, corpus_dir).filter("rule IS NULL")
    spam_keywords = ("casino", "pills", "adult", "spam", "bets", "ads")
    predictions = collect_sorted_tuples(unmatched_df, "host", "verdict")
    assert {verdict for _, verdict in predictions} == {ALLOW, BLOCK}
    for host, verdict in predictions:
        assert (verdict == BLOCK) == any(word in host for word in spam_keywords)
