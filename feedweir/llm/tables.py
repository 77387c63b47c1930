"""Schemas and reader for the corpus tables, stored in a data directory like other input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.sources.tables import repartition_if_small, get_table_path

SCHEMAS = {
    # One row per corpus document.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Annotator labels for one document; 1 is yes and 0 is no.
    "labels": "doc_id bigint, quality int, toxic int",
    # One row per raw fetched web page.
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, repartitioning it if it is one small file."""
    path = get_table_path(data_dir, name)
    return repartition_if_small(spark.read.schema(SCHEMAS[name]).parquet(path), path)
