"""Tests that worksheet and JSON file sources preserve content and row order."""

from __future__ import annotations

import csv
import json
import random
from datetime import date

import pytest

from feedweir.errors import SchemaError
from feedweir.plans.listings.notes import read_sheet_notes
from feedweir.plans.movies.bronze import read_bronze
from feedweir.sources.json_files import read_json_arrays, read_json_lines
from feedweir.sources.worksheet import (
    read_cells,
    read_worksheet,
    restore_worksheet,
    write_worksheet,
)
from feedweir.storage import files
from tests.support import (
    Stop,
    create_df,
    create_isolated_session,
    collect_sorted_tuples,
)


def test_worksheet_round_trip_preserves_cells(spark, either_way, tmp_path):
    rng = random.Random(0)
    tokens = [*"\",\\\n\r\t #'é😀\x00\ufeff x", "\r\n", '""', "null", "NULL", "\\N"]
    cells = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)]
    rows = list(zip(cells[::2], cells[1::2], strict=True))
    rows += [("", ""), (None, None), ("x" * 100_000, " ")]
    numbered_rows = [(row_number, *row) for row_number, row in enumerate(rows, 2)]
    sheet_df = create_df(
        spark, numbered_rows, "n int, a string, b string"
    ).repartitionByRange(12, "n")
    path = str(tmp_path / "sheet")
    for _ in range(2):
        assert write_worksheet(
            sheet_df.sortWithinPartitions("n").drop("n"), path
        ) == len(rows)
    expected = [(row_number, a or "", b or "") for row_number, a, b in numbered_rows]
    assert collect_sorted_tuples(read_worksheet(spark, path, ["a", "b"])) == expected


def test_reads_spreadsheet_export_with_feed_column_names(spark, tmp_path):
    header = ["ListAgentDirectPhone", "City", "UnparsedAddress"]
    header += ["EXCLUDE_FROM_CALLS", "ALREADY_CALLED", "SEND_EMAIL", "NOTES"]
    rows = [
        ["007", "x", "1 Elm", "", " ", "", 'said "no",\nthen yes'],
        [""] * 7,
        ["a\r\nb"] * 7,
    ]
    with open(tmp_path / "sheet.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([header, *rows])
    assert collect_sorted_tuples(
        read_sheet_notes(spark, str(tmp_path / "sheet.csv"))
    ) == [(row_number, row[0], *row[2:]) for row_number, row in enumerate(rows, 2)]


@pytest.mark.parametrize("tasks", [1, 8])
def test_row_numbering_handles_blank_lines_duplicates_and_empty_files(
    spark, tmp_path, tasks
):
    texts = {
        2: "a,b\n1,\n\n\r\n1,\n,\n",
        3: "a,b\n",
        4: "",
        10: 'a,b\n\n"2\n\n",',
        11: "a,b\n3,\n",
    }
    for part_number, text in texts.items():
        (tmp_path / f"part-{part_number}.csv").write_text(text, newline="")
    session = create_isolated_session(
        spark, {"spark.sql.files.minPartitionNum": str(tasks)}
    )
    numbered_rows = collect_sorted_tuples(read_worksheet(session, str(tmp_path), ["a"]))
    assert numbered_rows == list(enumerate(["1", "1", "", "2\n\n", "3"], 2))


@pytest.mark.parametrize(
    "texts", [[], [""], ["\n\n"], ["a,b\n1,2\n", "a,c\n1,2\n"]], ids=range(4)
)
def test_rejects_missing_or_mismatched_headers(spark, tmp_path, texts):
    for part_number, text in enumerate(texts):
        (tmp_path / f"part-{part_number}.csv").write_text(text)
    with pytest.raises(SchemaError, match="same header"):
        read_worksheet(spark, str(tmp_path), ["a"])


def test_header_only_worksheet_is_empty(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("a,b\n")
    assert collect_sorted_tuples(read_worksheet(spark, str(tmp_path), ["a"])) == []


def test_schema_error_names_missing_column(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("a,b\n1,2\n")
    with pytest.raises(SchemaError, match="no column notes"):
        read_worksheet(spark, str(tmp_path), ["a", "notes"])


def test_failed_export_preserves_previous_worksheet(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "sheet")
    original_move = files.move
    write_worksheet(spark.range(1), path)
    with pytest.raises(Exception, match="disk full"):
        write_worksheet(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), 1)"), path
        )
    assert collect_sorted_tuples(read_cells(spark, path)) == [("0",)]

    def fail_on_final_move(spark, source, target):
        if target == path:
            raise Stop
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "move", fail_on_final_move)
        write_worksheet(spark.range(9), path)
    restore_worksheet(spark, path)
    assert collect_sorted_tuples(read_cells(spark, path)) == [("0",)]


def collect_in_arrival_order(df):
    return [row.raw_json for row in df.orderBy("arrival").collect()]


def test_json_lines_preserve_order_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = [json.dumps({"id": -n}) for n in range(600)] + ['{"cut off']
    for part_number, start in ((2, 0), (10, 250), (11, 500)):
        text = "\n".join(lines[start : start + 250])
        (tmp_path / f"part-{part_number}.json").write_text(f"{text}\n\n")
    assert collect_in_arrival_order(read_json_lines(session, str(tmp_path))) == lines


def test_json_arrays_preserve_order_and_mixed_type_elements(spark, tmp_path):
    elements = [{"id": 2, "title": "é"}, None, "text", [1], {"id": 2**60 + 1}]
    (tmp_path / "a.json").write_text(json.dumps(elements[:3], indent=4))
    (tmp_path / "b.json").write_text(json.dumps(elements[3:]))
    (tmp_path / "c.json").write_text("[]")
    json_strings = collect_in_arrival_order(read_json_arrays(spark, str(tmp_path)))
    assert list(map(json.loads, json_strings)) == elements


def test_json_arrays_preserve_numbers_not_representable_as_double(spark, tmp_path):
    elements = ['{"id":9007199254740993e0}', "1e400", "9" * 42]
    (tmp_path / "a.json").write_text(f"[{', '.join(elements)}]")
    assert collect_in_arrival_order(read_json_arrays(spark, str(tmp_path))) == elements


@pytest.mark.parametrize("text", ['[{"id": 1}', '{"id": 1}', "[1] [2]"])
def test_rejects_file_that_is_not_a_single_json_array(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(Exception, match="not a JSON array: .*broken.json"):
        read_json_arrays(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("layout", "text"), [("lines", '{"id":1}'), ("arrays", '[{"id":1}]')]
)
def test_external_bronze_infers_run_date_from_partition_path(
    spark, tmp_path, layout, text
):
    (tmp_path / "run_date=2024-01-05").mkdir()
    (tmp_path / "run_date=2024-01-05" / "raw.json").write_text(text)
    bronze_df = read_bronze(spark, str(tmp_path), layout)
    assert collect_sorted_tuples(bronze_df, "run_date", "raw_json") == [
        (date(2024, 1, 5), '{"id":1}')
    ]
