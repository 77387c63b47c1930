"""Helpers for the ``sql`` modules, which define each query's expected result in DuckDB SQL.

The reference SQL is written for clarity rather than scale. It shares no code with the Spark jobs,
and the tests compare their results.
"""

from __future__ import annotations

_IS_NUMBER = (
    r"regexp_full_match({text}, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
)
_BOOLEAN_TO_INT = (
    "WHEN json_type({value}) = 'BOOLEAN' THEN CAST({text} = 'true' AS INTEGER)"
)

_CONVERSIONS = {
    "string": "CASE WHEN json_type({value}) = 'VARCHAR' THEN {text} END",
    "double": f"CASE {_BOOLEAN_TO_INT} WHEN {_IS_NUMBER} THEN TRY_CAST({{text}} AS DOUBLE) END",
    "bigint": f"""
        CASE {_BOOLEAN_TO_INT}
             WHEN {_IS_NUMBER} AND TRY_CAST({{text}} AS DECIMAL(38, 18)) % 1 = 0
             THEN TRY_CAST(TRY_CAST({{text}} AS DECIMAL(38, 18)) AS BIGINT) END""",
    "boolean": """
        CASE WHEN lower({text}) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
             WHEN lower({text}) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
             WHEN json_type({value}) = 'DOUBLE' AND TRY_CAST({text} AS DOUBLE) IN (0, 1)
             THEN TRY_CAST({text} AS DOUBLE) = 1 END""",
    "date": r"""
        CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} NOT LIKE '0000%'
             THEN TRY_CAST({text} AS DATE) END""",
}


def json_object_or_null_sql(text: str) -> str:
    """Return SQL that parses ``text`` as JSON, yielding null unless it is an object."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN CAST({text} AS JSON) END"


def try_cast_sql(value: str, sql_type: str) -> str:
    """Return SQL that casts the JSON ``value`` to ``sql_type``, yielding null on failure."""
    if sql_type == "array<bigint>":
        element = try_cast_sql("e", "bigint")
        elements = f"list_transform(json_extract({value}, '$[*]'), lambda e: {element})"
        is_valid_array = (
            f"json_type({value}) = 'ARRAY' AND list_count({elements}) = len({elements})"
        )
        return f"CASE WHEN {is_valid_array} THEN {elements} END"
    text = f"json_extract_string({value}, '$')"
    return _CONVERSIONS[sql_type].format(value=value, text=text)


def has_text_sql(column: str) -> str:
    """Return a SQL predicate that is true when ``column`` is neither null nor empty."""
    return f"(coalesce({column}, '') <> '')"
