"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedweir.llm.tables import SCHEMAS
from tests.support import create_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    entry identity copies candidates secrets n_candidates size lot row block bucket ids words hash
    node component digest tokens features label score kept failure_bits n_words text_hash page host
    path rule verdict suffix numbers probability prediction good statistics found first weight
""".split()


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 120) -> str:
    """Generate seeded random text with 30 words per line."""
    rng = random.Random(seed)
    syllables = "an be co dé el fa gi ho in ju ka lo mü no pa ri se tu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 30]) for start in range(0, n_words, 30)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "new") -> str:
    """Replace the word at each of ``positions`` with ``prefix`` followed by its index."""
    position_set = set(positions)
    return " ".join(
        f"{prefix}{n}" if n in position_set else word
        for n, word in enumerate(split_words(text))
    )


EDGE_CASE_TEXTS = (
    *(None, "", " ", "\n\t\r\x0b\x0c", "one", " two  spaces   three ", "a\x00b c d"),
    *(
        "😀 日本語 İK ﬁ ▁marker▁▁",
        "<s> </s> <unk> <0x0A>",
        "line\r\nline\r\n\nline\nline\n",
    ),
    *("ha " * 50, "x" * 70_000, " " * 41 + "end", prose(1, 40_000), prose(2), prose(2)),
)


def make_edge_case_rows() -> list[tuple[Any, ...]]:
    """Build rows with nulls in every column, unusual and long texts, and a duplicate row and ID."""
    rows = [
        (n, text, "en", f"src{n % 3}", len(text or ""))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    malformed_rows = [
        (None, prose(3), None, None, None),
        (None,) * 5,
        (0, prose(4), "en", "", 1),
    ]
    return [*rows, rows[-1], *malformed_rows]


def documents(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a documents DataFrame from ``rows``, adding all ``CONFLICTING_COLUMN_NAMES``."""
    conflicting_cols = {name: lit("other") for name in CONFLICTING_COLUMN_NAMES}
    return create_df(spark, rows, SCHEMAS["documents"]).withColumns(conflicting_cols)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    return documents(spark, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
