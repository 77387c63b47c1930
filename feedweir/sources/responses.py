"""Parsing of HTTP response logs (one row per attempt) and the retry policy shared by both feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    to_json,
    transform,
    when,
)

from feedweir.functions.variants import escape_inexact_numbers, unescape_inexact_numbers
from feedweir.operators.parsing import with_parsed_json
from feedweir.operators.ranking import top_per_key

OK = 200
UNAUTHORIZED = 401
# Transient HTTP statuses that are retried after a backoff.
BUSY_STATUSES = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = 3

# The JSON key that holds the next-page link in a cursor-paginated response.
NEXT_LINK_KEY = "@odata.nextLink"


def with_body(responses: DataFrame, schema: str) -> DataFrame:
    """Add ``body``: a 200 response's JSON object parsed with ``schema``, otherwise null."""
    text = when(col("http_status") == OK, escape_inexact_numbers(col("body_text")))
    return with_parsed_json(responses, "body", text, schema)


def get_effective_attempts(
    responses: DataFrame, page_keys: Sequence[str], is_final: Column
) -> DataFrame:
    """Return each page's attempts through the first where ``is_final`` is true, three at most.

    The ``attempt`` column numbers them from 1, ordered by ``response_id``.
    """
    attempt = col("attempt")
    capped_attempts = top_per_key(
        responses, page_keys, ["response_id"], MAX_ATTEMPTS, place="attempt"
    )
    final_attempt = F.min(when(is_final, attempt)).over(Window.partitionBy(*page_keys))
    flagged_attempts = capped_attempts.withColumn(
        "_used", attempt <= coalesce(final_attempt, lit(MAX_ATTEMPTS))
    )
    return flagged_attempts.filter("_used").drop("_used")


def extract_record_json(array_key: str) -> Column:
    """Serialize each element of ``body[array_key]`` to JSON without losing numeric precision.

    Returns null if the key is missing or its value is not an array.
    """
    return transform(
        col("body")[array_key], lambda record: unescape_inexact_numbers(to_json(record))
    )


def unnest_records(pages: DataFrame, *columns: str) -> DataFrame:
    """Explode ``records`` into one row per element, with ``raw_json`` and a 0-based ``item_no``."""
    return pages.select(*columns, posexplode("records").alias("item_no", "raw_json"))
