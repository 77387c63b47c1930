"""Parse JSON text strictly, and only once per row. Works on batches and streams."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from feedweir.functions.names import quote_identifiers


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns that downstream filters can use without recomputing them.

    Predicate pushdown inlines a projection's expressions into each filter, which would parse a
    record once per filtered field. A generator blocks pushdown for these columns, while filters
    on other columns still reach the scan.
    """
    names = quote_identifiers(columns)
    return df.withColumns(dict(columns)).selectExpr(
        f"* EXCEPT ({names})", f"inline(array(struct({names})))"
    )


def variant_object_schema(keys: Iterable[str]) -> str:
    """Build a struct schema string that reads the given JSON object ``keys`` as variants."""
    fields = ", ".join(f"{quote_identifiers([key])}: variant" for key in keys)
    return f"struct<{fields}>"


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Add ``text`` parsed as the SQL type ``schema``, or null if it is malformed or does not match.

    Spark's parser ignores trailing content after the first value. To reject such input, the text
    is wrapped in an array followed by its checksum, which must then parse as the second element.
    """
    checksum = xxhash64("_json")
    pair = try_parse_json(concat(lit("["), "_json", lit(","), checksum, lit("]")))
    checksum_matches = try_variant_get("_pair", "$[1]", "long") == checksum
    parsed = when(checksum_matches, try_variant_get("_pair", "$[0]", schema))
    with_pair = df.withColumn("_json", text).withColumn("_pair", pair)
    return evaluate_once(with_pair, {output_col: parsed}).drop("_json", "_pair")
