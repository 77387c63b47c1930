"""Generate edge-case copies of the sample tables that still satisfy their data contracts.

A third of the rows share a hot key, every nullable column contains some nulls, timestamps tie,
rows are duplicated where allowed, and row order is randomized. The malformed text is synthetic.
"""

from __future__ import annotations

import json
import random
from pathlib import Path
from typing import Any

from feedweir.sources.tables import SCHEMAS
from tests.support import stored_rows, write_tables

HOT_PHONE = "555-999-0100"
HOT_ADDRESS = "1 Crowded Way"

_HOT_KEY = {"list_agent_direct_phone": HOT_PHONE, "unparsed_address": HOT_ADDRESS}
_NOTE_COLUMNS = ("already_called", "send_email", "notes")
_EDGE_CASE_STRINGS = (
    "a\r\nb",
    "\r",
    '"',
    '""',
    "\\",
    '\\"',
    "#x",
    ",",
    "\t",
    "NULL",
    " é 😀 ",
    "\n",
)

_NULLABLE_COLUMNS = {
    "movie_pages": ("retry_after",),
    "movie_snapshots": ("vote_average", "vote_count"),
    "movie_gold": ("title", "release_date", "popularity", "vote_average", "vote_count"),
    "listing_pages": ("http_status", "body_text"),
    "listing_feed": ("originating_system_name", "standard_status", "modification_ts"),
    "note_history": (*_HOT_KEY, "exclude_from_calls", *_NOTE_COLUMNS),
}


def _inject_key_skew(table: str, row: dict[str, Any], rng: random.Random) -> None:
    if table in ("sold_homes", "note_history", "call_sheet"):
        row.update(_HOT_KEY)
        if rng.random() < 0.3:
            row["unparsed_address"] += f" #{rng.randrange(3000)}"
    elif table == "listing_feed":
        row["listing_key"] = "crowded"
    elif table == "movie_source":
        row["id"] = 7
    elif table == "movie_bronze":
        record = json.loads(row["raw_json"])
        if isinstance(record, dict) and isinstance(record.get("id"), int):
            row["raw_json"] = json.dumps({**record, "id": 7})


def _make_edge_case_messages(
    rows: list[dict[str, Any]], rng: random.Random
) -> list[dict[str, Any]]:
    for row in rows:
        message_rng = random.Random(row["queue_id"])
        row["service_name"] = message_rng.choices(
            [row["service_name"], "crowded", None], [6, 3, 1]
        )[0]
        if message_rng.random() < 0.5:
            row["published_at"] = row["published_at"].replace(
                minute=message_rng.choice([0, 30]), second=0, microsecond=0
            )
    return rows + [rng.choice(rows)] * (len(rows) // 2)


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> str:
    """Write edge-case copies of the tables in ``source_dir`` to ``output_dir``."""
    rng, tables = random.Random(0), {}
    for table in SCHEMAS:
        rows = stored_rows(source_dir, table)
        columns = list(rows[0])
        nullable = {
            **_NULLABLE_COLUMNS,
            "movie_source": columns,
            "sold_homes": columns[1:],
        }.get(table, ())
        for row in rows:
            if rng.random() < 1 / 3:
                _inject_key_skew(table, row, rng)
            if "notes" in row and rng.random() < 0.1:
                row[rng.choice([*_NOTE_COLUMNS, "unparsed_address"])] = rng.choice(
                    _EDGE_CASE_STRINGS
                )
            row.update({name: None for name in nullable if rng.random() < 0.03})
        if table == "log_messages":
            rows = _make_edge_case_messages(rows, rng)
        if table == "movie_source":
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        tables[table] = rows
    return write_tables(output_dir, **tables)
