"""Bucket numeric scores into labeled bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, when


@dataclass(frozen=True)
class ScoreBands:
    """Thresholds that map a score to a label.

    ``floors`` holds (label, minimum score) pairs, highest first. ``lowest`` is the fallback label.
    """

    floors: tuple[tuple[str, float], ...]
    lowest: str

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels, highest band first."""
        return (*(label for label, _ in self.floors), self.lowest)

    def __call__(self, score: Column | str) -> Column:
        """Return the band label for ``score``.

        Null and NaN map to the lowest band, even though Spark orders NaN above all other values.
        """
        clean_score = nanvl(score, lit(float("-inf")))
        label = lit(self.lowest)
        for name, min_score in reversed(self.floors):
            label = when(clean_score >= min_score, name).otherwise(label)
        return label
