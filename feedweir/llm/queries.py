"""Queries that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from feedweir.llm import quality_rules
from feedweir.llm.html_text import extract_main_text
from feedweir.llm.license_templates import BASE_PHRASES
from feedweir.llm.licenses import scan_licenses
from feedweir.llm.mixing import plan_mixture, cyclic_weights
from feedweir.llm.near_duplicates import find_duplicate_clusters
from feedweir.llm.quality_classifier import fit_rule_ensemble
from feedweir.llm.secret_examples import generate_synthetic_findings
from feedweir.llm.secret_scan import fit_secret_forest, redact_text, scan_secrets
from feedweir.llm.sentence_pieces import PieceModel, encode
from feedweir.llm.tables import read_corpus_table
from feedweir.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from feedweir.storage.scratch import write_scratch_table

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIN_QUALITY_SCORE = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def token_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of the ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode(
        documents, PieceModel.load(model_path), ["packed_ids", "decoded"]
    ).select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the standard policy."""
    ledger = quality_rules.build_ledger(read_corpus_table(spark, data_dir, "documents"))
    return quality_rules.apply_policy(write_scratch_table(ledger, "ledger")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE_POLICY.keeps(col("failure_bits"))).alias("base_failed"),
        *("kept", "policy_version", "failure_bits", "failed_rules"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and where the four base phrases occur."""

    def concat_labels(spans: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(spans["label"])))

    spans = col("spans")
    base_spans = F.filter(
        spans,
        lambda span: span["template"].isin([phrase.name for phrase in BASE_PHRASES]),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        concat_labels(base_spans).alias("base_labels"),
        concat_labels(spans).alias("labels"),
        coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and the hash of its redacted text."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), forest, "source"
    ).select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("bigint").alias("n_secrets"),
        "secrets",
        sha2(redact_text(col("text"), col("secrets")), 256).alias("redacted_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out the labels of one of four folds for testing."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_rule_ensemble(documents, labels.filter(~held_out))
    scored = model.with_scores(documents).select(
        "doc_id", held_out.alias("held_out"), "score"
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using five-word shingles and a similarity threshold of 0.8."""
    return find_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a model of unwanted hosts."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, fit_url_model(label_by_host_words(pages)), URL_RULES
    ).drop("url")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mixture the size of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    usage = plan_mixture(documents, cyclic_weights(SOURCE_WEIGHT_CYCLE)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))
