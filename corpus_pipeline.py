"""Turn raw documents into token ids for training: filter, deduplicate, redact, mix and tokenize.

Each stage reads the previous stage's full output, and its result is written as Parquet under
``spark.checkpoint.dir`` before the next stage starts. All stages but the last preserve their input
columns, including any extra ones, and all of them handle empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from feedweir.llm.mixing import apply_mixture, plan_mixture, cyclic_weights
from feedweir.llm.near_duplicates import drop_near_duplicates
from feedweir.llm.quality_rules import filter_by_policy
from feedweir.llm.queries import SOURCE_WEIGHT_CYCLE
from feedweir.llm.secret_examples import generate_synthetic_findings
from feedweir.llm.secret_scan import fit_secret_forest, redact_secrets
from feedweir.llm.sentence_pieces import PieceModel, encode
from feedweir.llm.tables import read_corpus_table
from feedweir.session import build_session
from feedweir.storage.scratch import write_scratch_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy or have null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_policy(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row per group: the lowest id, nulls last.

    Null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept; null text stays null."""
    redacted_df = redact_secrets(
        docs, fit_secret_forest(generate_synthetic_findings(spark)), path="source"
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix. Each row appears up to three times and keeps its id.

    A null source is treated as its own group. Rows with null or empty text are never sampled.
    """
    return apply_mixture(docs, plan_mixture(docs, cyclic_weights(SOURCE_WEIGHT_CYCLE)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and the SHA-256 of the decoded text for each row.

    Null or empty text yields only the BOS and EOS ids. Duplicate rows are preserved.
    """
    return encode(docs, PieceModel.load(), ["ids", "decoded"]).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_copies),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from a shell or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents.parquet"
    )
    parser.add_argument("--out", required=True, help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session("feedweir corpus"), args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
