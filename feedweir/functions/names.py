"""Quote column names for use in SQL strings.

Building a wide expression with the Column API takes several JVM calls per column, so the few
operators used by nearly every job pass their expressions as a single SQL string instead.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifiers(names: Iterable[str]) -> str:
    """Return ``names`` as comma-separated, backtick-quoted SQL identifiers."""
    return ", ".join(f"`{name.replace('`', '``')}`" for name in names)
