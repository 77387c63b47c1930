"""Movie record schema, score bands and data lake paths."""

from __future__ import annotations

from dataclasses import dataclass

from feedweir.functions.bands import ScoreBands
from feedweir.operators.validation import Field, RecordSchema

# Schema of a movie feed record.
MOVIE = RecordSchema(
    Field("id", "bigint", required=True),
    Field("adult", "boolean"),
    Field("backdrop_path", "string"),
    Field("genre_ids", "array<bigint>"),
    Field("original_language", "string"),
    Field("original_title", "string"),
    Field("overview", "string"),
    Field("popularity", "double"),
    Field("poster_path", "string"),
    Field("release_date", "date"),
    Field("title", "string"),
    Field("video", "boolean"),
    Field("vote_average", "double"),
    Field("vote_count", "bigint"),
)

# Fields whose values change daily.
METRICS = ("popularity", "vote_average", "vote_count")

# Inclusive lower bounds for each popularity tier and rating bucket.
POPULARITY_TIERS = ScoreBands((("high", 100), ("medium", 20)), lowest="low")
RATING_BUCKETS = ScoreBands((("well_rated", 7), ("average", 5)), lowest="low_rated")


@dataclass(frozen=True)
class MovieLake:
    """Output directories owned by the movie jobs."""

    page_report: str
    bronze: str
    quarantine: str
    silver: str
    gold: str
    fact_mart: str
    language_mart: str
    check_report: str
    ledger: str

    @classmethod
    def under(cls, root: str) -> MovieLake:
        """Create a ``MovieLake`` with each path set to ``<root>/<field name>``."""
        return cls(**{name: f"{root}/{name}" for name in cls.__dataclass_fields__})
